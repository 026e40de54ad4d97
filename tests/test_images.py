"""Tests for object detection, image contexts and ground-truth annotations."""

import csv
import json
import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest

from siftworks.plans.images import annotations, detections, duckdb_sql, inference
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    latest_run_dir,
    assign_ids,
    records,
    read_sample_rows,
    read_table_rows,
    write_files,
)

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


def box(label, confidence, coordinates=(1.0, 2.0, 30.0, 40.0)):
    return {"label": label, "confidence": confidence, "coordinates": coordinates}


EDGE_CASE_IMAGES = assign_ids(
    "image_id",
    [
        {"file_name": "nothing.JPeG"},
        {
            "weapon_boxes": [
                None,
                box("Gun", NAN),
                box("Gun", 0.45),
                box("gun", 0.45),
                box(None, 0.5, None),
            ]
        },
        {
            "weapon_boxes": [
                box("Gun", 0.6),
                box("Bazooka", 0.7),
                box("Knife", 0.8),
                box("Pistol", 0.5),
            ]
        },
        {
            "file_name": "a&b.png",
            "person_boxes": [box("<odd>", None), box("NoTerrorist", 0.4, [1.0, None])],
        },
        {"file_name": "other.png.gif", "symbol_boxes": [box("Terrorist_symbol", 0.9)]},
        {
            "annotation": "\n 007\t0 1 .5 0.999\r\n1 0.5\n2 0,5 0,5\n3 1.1 0\n-4 0 0\n5\n1234567890 0 0\n6 1e-1 0"
        },
        {"annotation": "8 0.5 0.5", "width": None},
    ],
    file_name="odd.png",
    width=100,
    height=57,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("images"),
        image_files=read_sample_rows("image_files") + EDGE_CASE_IMAGES,
    )


def test_detection_filter_matches_sql(spark, data_dir):
    assert_matches_sql(
        detections.detection_filter(spark, data_dir),
        duckdb_sql.CONFIDENT_BOXES,
        data_dir,
    )


def test_contexts_match_sql_and_are_written_as_csv(spark, data_dir, tmp_path):
    contexts_df = detections.image_context(spark, data_dir, str(tmp_path / "new"))
    assert_matches_sql(contexts_df, duckdb_sql.IMAGE_CONTEXTS, data_dir)
    part_files = (latest_run_dir(tmp_path / "new") / "contexts").glob("*.csv")
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert_same_rows(contexts_df.select("file_name", "context"), csv_rows)


def test_polygons_match_sql(spark, data_dir):
    assert_matches_sql(
        annotations.annotation_polygons(spark, data_dir), duckdb_sql.POLYGONS, data_dir
    )


def test_label_files_are_matched_to_images_by_name(spark, data_dir, tmp_path):
    labels_dir = write_files(
        tmp_path, {"nothing.txt": b"3 0.5 1\n", "unknown.txt": b"4 0 0\n"}
    )
    actual = records(
        annotations.annotation_polygons(spark, data_dir, labels_dir=labels_dir)
    )
    assert actual == [
        {
            "image_id": EDGE_CASE_IMAGES[0]["image_id"],
            "line_no": 1,
            "class_id": 3,
            "xs": [50],
            "ys": [57],
        }
    ]


def test_class_samples_belong_to_their_class_and_are_independent_of_row_order(
    spark, data_dir, tmp_path
):
    images = read_table_rows(data_dir, "image_files")
    image_ids_by_class = defaultdict(list)
    for image in images:
        for line in (image["annotation"] or "").split("\n"):
            if class_match := re.match(r"\s*([0-9]{1,9})(\s|$)", line):
                image_ids_by_class[int(class_match[1])].append(image["image_id"])
    actual = index_by_key(
        annotations.annotation_class_samples(spark, data_dir), "class_id"
    )
    assert actual.keys() == image_ids_by_class.keys()
    for class_id, image_ids in image_ids_by_class.items():
        row = actual[class_id]
        assert (row["n_lines"], row["n_images"]) == (
            len(image_ids),
            len(set(image_ids)),
        )
        assert row["sample_ids"] == sorted(set(row["sample_ids"]) & set(image_ids))
        assert len(row["sample_ids"]) == min(2, row["n_images"])
    resampled_df = annotations.annotation_class_samples(
        spark, deliver(tmp_path, image_files=images[::-1])
    )
    assert index_by_key(resampled_df, "class_id") == actual


def test_all_valid_boxes_are_rendered_in_well_formed_svg(spark, data_dir):
    actual = index_by_key(inference.image_object_detection(spark, data_dir), "image_id")
    images = [
        row
        for row in read_table_rows(data_dir, "image_files")
        if re.search(r"(?i)\.(jpe?g|png)$", row["file_name"])
    ]
    assert actual.keys() == {image["image_id"] for image in images}
    for image in images:
        row = actual[image["image_id"]]
        boxes = [
            bbox
            for name in detections.DETECTORS
            for bbox in image[f"{name}_boxes"] or []
            if bbox
        ]
        assert row["n_boxes"] == len(boxes)
        if image["width"] is None or image["height"] is None:
            assert row["svg"] is None
        else:
            valid_coords = [
                [x for x in bbox["coordinates"] or [] if x is not None and x == x]
                for bbox in boxes
            ]
            assert len(
                ElementTree.fromstring(row["svg"]).findall(f"{SVG_NAMESPACE}g")
            ) == list(map(len, valid_coords)).count(4)


def test_detection_on_image_directory_produces_input_for_downstream_jobs(
    spark, tmp_path
):
    # The fake image files contain the JSON that the stub detector should return.
    fake_image = json.dumps(
        {"width": 64, "height": 48, "weapon_boxes": [box("Gun", 0.9)]}
    ).encode()
    input_dir = write_files(
        tmp_path / "in",
        {"a b.JPG": fake_image, "unreadable.png": b"null", "notes.txt": b"{"},
    )

    def load_stub_detectors():
        return lambda images: [json.loads(image) for image in images]

    output_dir = str(tmp_path / "out")
    actual = index_by_key(
        inference.image_object_detection(
            spark, input_dir, output_dir, detectors=load_stub_detectors
        ),
        "file_name",
    )
    assert {name: row["n_boxes"] for name, row in actual.items()} == {
        "a b.JPG": 1,
        "unreadable.png": 0,
    }
    image_element, (rect, caption) = ElementTree.fromstring(actual["a b.JPG"]["svg"])
    assert (image_element.get("href"), rect.get("width"), caption.text) == (
        "a%20b.JPG",
        "29",
        "Gun (0.90)",
    )
    contexts_df = detections.image_context(spark, str(latest_run_dir(output_dir)))
    assert (
        index_by_key(contexts_df, "file_name")["a b.JPG"]["context"] == "Terroristico"
    )
