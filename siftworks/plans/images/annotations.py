"""Parse manual segmentation labels: each line is a class ID followed by normalized x and y coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.functions.hashing import DEFAULT_SEED
from siftworks.operators.frames import with_columns_once
from siftworks.operators.sampling import sample_per_group
from siftworks.sources.files import read_source_files, decode_utf8_lenient
from siftworks.sources.tables import read_table

SAMPLES_PER_CLASS = 2


def load_annotations(images: DataFrame, labels_dir: str | None) -> DataFrame:
    """Return images with an ``annotation``, read from the matching .txt file if ``labels_dir`` is set."""
    if not labels_dir:
        return images.filter(F.col("annotation").isNotNull())
    stem = F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("stem")
    files = read_source_files(images.sparkSession, labels_dir, "labels", ".txt")
    labels = files.select(
        stem, decode_utf8_lenient(F.col("file_bytes")).alias("annotation")
    )
    return images.drop("annotation").select("*", stem).join(labels, "stem").drop("stem")


def parse_class_lines(images: DataFrame) -> DataFrame:
    """Parse lines that start with a class ID into ``line_no``, ``class_id`` and the remaining ``fields``."""
    lines = images.select(
        "image_id", "width", "height", F.posexplode(F.split("annotation", "\n"))
    )
    fields = F.col("fields")
    return (
        with_columns_once(lines, fields=F.split(text.normalize_whitespace("col"), " "))
        .filter(text.matches(fields[0], "[0-9]{1,9}"))
        .select(
            "image_id",
            "width",
            "height",
            (F.col("pos") + 1).alias("line_no"),
            fields[0].cast("int").alias("class_id"),
            F.slice(fields, 2, F.size(fields)).alias("fields"),
        )
    )


def parse_polygons(images: DataFrame) -> DataFrame:
    """Parse valid label lines into pixel coordinates ``xs`` and ``ys``, skipping images of unknown size."""
    images_with_size = images.dropna(subset=["width", "height"])
    normalized_coords = F.col("shares")

    def to_pixels(axis: int, size_col: str) -> Column:
        axis_coords = F.filter(normalized_coords, lambda _, index: index % 2 == axis)
        return F.transform(
            axis_coords, lambda coord: (coord * F.col(size_col)).cast("int")
        )

    in_range = F.forall(normalized_coords, lambda coord: coord.between(0.0, 1.0))
    return (
        with_columns_once(
            parse_class_lines(images_with_size),
            shares=F.transform("fields", text.plain_decimal),
        )
        .filter(
            (F.size(normalized_coords) > 0)
            & (F.size(normalized_coords) % 2 == 0)
            & in_range
        )
        .select(
            "image_id",
            "line_no",
            "class_id",
            to_pixels(0, "width").alias("xs"),
            to_pixels(1, "height").alias("ys"),
        )
    )


@job
def annotation_polygons(
    spark: SparkSession, data_dir: str, *, labels_dir: str | None = None
) -> DataFrame:
    """Parse label lines into polygons in pixel coordinates; malformed lines are skipped."""
    return parse_polygons(
        load_annotations(read_table(spark, data_dir, "image_files"), labels_dir)
    )


@job
def annotation_class_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    labels_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count label lines and images per class, and sample two images per class for visual inspection."""
    images = load_annotations(read_table(spark, data_dir, "image_files"), labels_dir)
    line_counts = parse_class_lines(images).groupBy("class_id", "image_id").count()
    totals = line_counts.groupBy("class_id").agg(
        F.sum("count").alias("n_lines"), F.count("*").alias("n_images")
    )
    sampled = sample_per_group(
        line_counts,
        ["class_id"],
        ["class_id", "image_id"],
        SAMPLES_PER_CLASS,
        seed,
        "draw",
    )
    sample_ids = sampled.groupBy("class_id").agg(
        F.sort_array(F.collect_list("image_id")).alias("sample_ids")
    )
    return totals.join(sample_ids, "class_id")
