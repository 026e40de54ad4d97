"""Tests for detector metrics against a reference that greedily matches predictions to ground truth."""

import random
from collections import Counter, defaultdict

import pytest

from siftworks.plans.images.validation import IOU_THRESHOLDS, detector_validation
from tests.support import (
    NAN,
    assert_same_rows,
    index_by_key,
    deliver,
    latest_run_dir,
    assign_ids,
    read_json_lines,
)

CLASSES = {
    "weapon": ["Gun", "Knife"],
    "person": ["Knife", "Never found", "Gun", "Never marked", None],
}
SIZE = 64
INVALID_BOXES = [
    None,
    {"label": "Gun", "confidence": NAN, "coordinates": [0.0, 0.0, 9.0, 9.0]},
    {"label": "Gun", "confidence": 0.9, "coordinates": [0.0, None, 9.0, 9.0]},
    {"label": "Gun", "confidence": 0.9, "coordinates": [0.0]},
]


@pytest.fixture(scope="module")
def scenes():
    """Generate synthetic scenes: ground-truth (class ID, corners) pairs and jittered predictions per detector."""
    rng, scenes = random.Random(0), []

    def make_prediction(corners):
        jittered = [float(value + rng.randint(-3, 3)) for value in corners]
        label = rng.choice(["Gun", "Knife", "Other"])
        return {
            "label": label,
            "confidence": rng.randint(1, 9) / 10,
            "coordinates": jittered,
        }

    for _ in range(60):
        origins = [
            (rng.randrange(40), rng.randrange(40)) for _ in range(rng.randrange(4))
        ]
        objects = [(rng.randrange(3), (x, y, x + 20, y + 16)) for x, y in origins]
        candidates = [corners for _, corners in objects] + [(5, 5, 5, 5)]
        predictions = {
            name: [make_prediction(corners) for corners in rng.choices(candidates, k=4)]
            for name in ("weapon", "person")
        }
        scenes.append((objects, predictions))
    return scenes


@pytest.fixture(scope="module")
def data_dir(spark, scenes, tmp_path_factory):
    def format_annotation(objects):
        lines = [
            " ".join(map(str, [class_id, *[value / SIZE for value in corners]]))
            for class_id, corners in objects
        ]
        return "\n".join([*lines, "0 broken"])

    images = [
        {
            "detector": name,
            "annotation": format_annotation(objects),
            "boxes": boxes + INVALID_BOXES,
        }
        for objects, predictions in scenes
        for name, boxes in predictions.items()
    ]
    invalid_images = [
        {**images[0], **overrides}
        for overrides in ({"annotation": None}, {"width": None})
    ]
    rows = assign_ids(
        "image_id",
        images + invalid_images,
        split="val",
        file_name="a.png",
        width=SIZE,
        height=SIZE,
    )
    classes = [
        {"detector": name, "class_names": class_names}
        for name, class_names in CLASSES.items()
    ]
    return deliver(
        tmp_path_factory.mktemp("scenes"),
        validation_images=rows,
        detector_classes=classes,
    )


def box_pixels(corners):
    x1, y1, x2, y2 = map(int, corners)
    return {
        (x, y)
        for x in range(min(x1, x2), max(x1, x2))
        for y in range(min(y1, y2), max(y1, y2))
    }


def get_class_label(detector, class_id):
    return dict(enumerate(CLASSES[detector])).get(class_id)


def reference_match_boxes(scenes, threshold):
    outcomes = defaultdict(
        list,
        {(name, label): [] for name in CLASSES for label in CLASSES[name] if label},
    )
    for objects, predictions in scenes:
        for detector, boxes in predictions.items():
            matched = set()
            for box in sorted(boxes, key=lambda box: -box["confidence"]):
                pixels = box_pixels(box["coordinates"])
                overlaps = [
                    (
                        len(pixels & box_pixels(corners))
                        / len(pixels | box_pixels(corners)),
                        object_index,
                    )
                    for object_index, (class_id, corners) in enumerate(objects)
                    if get_class_label(detector, class_id) == box["label"]
                ]
                iou, object_index = max(overlaps, default=(0, None))
                outcomes[detector, box["label"]].append(
                    (
                        box["confidence"],
                        iou >= threshold and object_index not in matched,
                    )
                )
                matched.update([object_index] if iou >= threshold else [])
    return outcomes


def test_metrics_match_greedy_reference_implementation(
    spark, scenes, data_dir, tmp_path
):
    class_ids = [class_id for objects, _ in scenes for class_id, _ in objects]
    expected = []
    ground_truth_counts = Counter(
        (name, get_class_label(name, class_id))
        for name in CLASSES
        for class_id in class_ids
    )
    for threshold in IOU_THRESHOLDS:
        for (detector, label), outcomes in reference_match_boxes(
            scenes, threshold
        ).items():
            hits_at_cutoffs = [
                [hit for score, hit in outcomes if score >= cutoff]
                for cutoff, is_hit in outcomes
                if is_hit
            ]
            n_objects = ground_truth_counts[detector, label]
            precisions = [sum(hits) / len(hits) for hits in hits_at_cutoffs]
            expected.append(
                {
                    "detector": detector,
                    "split": "val",
                    "label": label,
                    "iou_threshold": threshold,
                    "n_objects": n_objects,
                    "n_boxes": len(outcomes),
                    "n_hits": len(hits_at_cutoffs),
                    "precision": (
                        len(hits_at_cutoffs) / len(outcomes) if outcomes else None
                    ),
                    "recall": len(hits_at_cutoffs) / n_objects if n_objects else None,
                    "average_precision": (
                        sum(precisions) / n_objects if n_objects else None
                    ),
                }
            )
    assert_same_rows(detector_validation(spark, data_dir, str(tmp_path)), expected)

    mean_ap = index_by_key(
        read_json_lines(latest_run_dir(tmp_path) / "mean_average_precision"), "detector"
    )
    person_ap = [
        row["average_precision"]
        for row in expected
        if row["detector"] == "person" and row["n_objects"]
    ]
    assert person_ap[1] == 0 and mean_ap["person"]["map_50"] == pytest.approx(
        sum(person_ap[:3]) / 3
    )
    assert mean_ap["person"]["map_50_95"] == pytest.approx(sum(person_ap) / 30)
