"""Evaluate predicted bounding boxes against ground-truth annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.stats import is_finite, ratio
from siftworks.operators.frames import broadcast_if_small
from siftworks.operators.probability import count_by_threshold
from siftworks.plans.images.annotations import load_annotations, parse_polygons
from siftworks.plans.images.detections import has_corners
from siftworks.session import materialize
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

# Intersection over union (IoU) thresholds at which a box matches a ground-truth object.
IOU_THRESHOLDS = tuple(percent / 100 for percent in range(50, 100, 5))

_DATASET_KEYS = ("detector", "split")


def overlap(a: Column, b: Column) -> Column:
    """Compute the intersection over union (IoU) of two boxes; 0 if both have zero area."""

    def overlap_length(start: str, end: str) -> Column:
        return F.greatest(
            F.least(a[end], b[end]) - F.greatest(a[start], b[start]), F.lit(0.0)
        )

    def area(box: Column) -> Column:
        return (box["x2"] - box["x1"]) * (box["y2"] - box["y1"])

    intersection = overlap_length("x1", "x2") * overlap_length("y1", "y2")
    return F.nanvl(ratio(intersection, area(a) + area(b) - intersection), F.lit(0.0))


def extract_ground_truth_objects(images: DataFrame) -> DataFrame:
    """Return the ``label`` and bounding box (``extent``) of each annotated polygon with a known class name."""
    label = F.get("class_names", F.col("class_id"))
    bbox = _bounding_box(F.col("xs"), F.col("ys"))
    polygons = parse_polygons(images).join(
        images.select("image_id", *_DATASET_KEYS, "class_names"), "image_id"
    )
    ground_truth = polygons.select(
        "image_id",
        *_DATASET_KEYS,
        "line_no",
        label.alias("label"),
        bbox.alias("extent"),
    )
    return ground_truth.dropna(subset="label")


def match_boxes_to_ground_truth(
    images: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return one row per box and ``iou_threshold``, with confidence as ``prob`` and ``truth`` 1 for a true positive.

    Each box is matched to the same-label ground-truth object with the highest IoU. It is a true positive
    if that IoU meets the threshold and no higher-confidence box has matched the object at that threshold.
    """
    # Each image's objects come from a single annotation, which bounds the size of the collected list.
    objects_by_image = ground_truth.groupBy("image_id").agg(
        F.collect_list(F.struct("line_no", "label", "extent")).alias("objects")
    )
    box = F.col("box")
    corners = F.col("box.coordinates")
    boxes = (
        images.join(objects_by_image, "image_id", "left")
        .select(
            "image_id",
            *_DATASET_KEYS,
            "objects",
            F.posexplode("boxes").alias("box_idx", "box"),
        )
        .filter(has_corners(box) & is_finite(box.confidence))
        .withColumns(
            {
                "label": box.label,
                "prob": box.confidence,
                "extent": _bounding_box(
                    F.array(corners[0], corners[2]), F.array(corners[1], corners[3])
                ),
            }
        )
        .dropna(subset="label")
    )

    def score_candidate(candidate: Column) -> Column:
        iou = F.when(
            candidate.label == F.col("label"),
            overlap(candidate.extent, F.col("extent")),
        ).otherwise(0.0)
        return F.struct(iou.alias("iou"), candidate.line_no.alias("line_no"))

    object_window = Window.partitionBy("image_id", "claim.line_no")
    preceding_window = object_window.orderBy(F.desc("prob"), "box_idx").rowsBetween(
        Window.unboundedPreceding, -1
    )
    threshold = F.col("iou_threshold")
    is_true_positive = (F.col("claim.iou") >= threshold) & (
        F.coalesce("taken_at", F.lit(0.0)) < threshold
    )
    return (
        boxes.withColumn("claim", F.array_max(F.transform("objects", score_candidate)))
        .withColumn("taken_at", F.max("claim.iou").over(preceding_window))
        .withColumn("iou_threshold", F.explode(F.lit(list(IOU_THRESHOLDS))))
        .select(
            *_DATASET_KEYS,
            "label",
            threshold,
            "prob",
            is_true_positive.eqNullSafe(True).cast("int").alias("truth"),
        )
    )


def detection_metrics(
    predictions: DataFrame, ground_truth: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute precision, recall and uninterpolated average precision for ``classes`` and any other predicted label."""
    keys = [*_DATASET_KEYS, "label", "iou_threshold"]
    positives = F.col("positives")
    tp = F.col("tp")
    prediction_totals = (
        count_by_threshold(predictions, keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives + F.col("negatives")).alias("n_boxes"),
            F.sum(positives).alias("n_hits"),
            F.sum(positives * tp / (tp + F.col("fp"))).alias("summed_precision"),
        )
    )
    ground_truth_counts = (
        classes.unionByName(
            ground_truth.select(*classes.columns, "line_no"), allowMissingColumns=True
        )
        .groupBy(*classes.columns)
        .agg(F.count("line_no").alias("n_objects"))
        .withColumn("iou_threshold", F.explode(F.lit(list(IOU_THRESHOLDS))))
    )
    counts = ground_truth_counts.join(prediction_totals, keys, "full").fillna(0)
    return counts.select(
        *keys,
        "n_objects",
        "n_boxes",
        "n_hits",
        F.try_divide("n_hits", "n_boxes").alias("precision"),
        F.try_divide("n_hits", "n_objects").alias("recall"),
        F.try_divide("summed_precision", "n_objects").alias("average_precision"),
    )


def _bounding_box(xs: Column, ys: Column) -> Column:
    corners = {
        "x1": F.array_min(xs),
        "y1": F.array_min(ys),
        "x2": F.array_max(xs),
        "y2": F.array_max(ys),
    }
    return F.struct(
        *[value.cast("double").alias(name) for name, value in corners.items()]
    )


@job
def detector_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labels_dir: str | None = None,
) -> DataFrame:
    """Evaluate each detector on its held-out images, by split and class, at IoU thresholds from 0.50 to 0.95.

    Unlabelled images are excluded. A class that is annotated but never detected scores 0. Recall and average
    precision are null for labels with no ground truth, and precision is null for labels with no predictions.
    Also writes the mean average precision (mAP) over the annotated classes.
    """
    class_names = broadcast_if_small(read_table(spark, data_dir, "detector_classes"))
    labelled = load_annotations(
        read_table(spark, data_dir, "validation_images", spread=True), labels_dir
    )
    images = labelled.dropna(subset=["width", "height"]).join(
        class_names, "detector", "left"
    )
    classes = (
        images.select(*_DATASET_KEYS, "class_names")
        .distinct()
        .select(*_DATASET_KEYS, F.explode("class_names").alias("label"))
    )
    ground_truth = materialize(extract_ground_truth_objects(images))
    output = Output.new_run(spark, output_dir, "detector-validation")
    metrics = output.parquet(
        detection_metrics(
            match_boxes_to_ground_truth(images, ground_truth),
            ground_truth,
            classes.dropna(),
        ),
        "metrics",
    )
    average_precision = F.col("average_precision")
    mean_average_precision = metrics.groupBy(*_DATASET_KEYS).agg(
        F.avg(
            F.when(F.col("iou_threshold") == IOU_THRESHOLDS[0], average_precision)
        ).alias("map_50"),
        F.avg(average_precision).alias("map_50_95"),
    )
    output.json_lines(mean_average_precision, "mean_average_precision")
    return metrics
