"""Filter the bounding boxes from three object detectors and classify each image's context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.stats import array_sum, is_finite
from siftworks.functions.text import lookup
from siftworks.operators.frames import with_columns_once, explode_rows
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

DETECTORS = ("weapon", "symbol", "person")
# Minimum confidence per label (case-sensitive). The weapon detector capitalizes its labels,
# so its boxes use the default threshold unless these keys are changed to match.
THRESHOLDS = {
    "Terrorist_symbol": 0.25,
    "NoTerrorist_symbol": 0.25,
    "Terrorist": 0.4,
    "NoTerrorist": 0.4,
    "bazooka": 0.4,
    "knife": 0.4,
    "pistol": 0.4,
    "gun": 0.45,
    "grenade": 0.45,
}
DEFAULT_THRESHOLD = 0.5

HEAVY_WEAPONS = ("Gun", "Bazooka")
LIGHT_WEAPONS = ("Pistol", "Grenade", "Knife")
WEAPON_WEIGHT = 1.5
SCORE_TOLERANCE = 1e-9
TERRORIST = "Terroristico"
NOT_TERRORIST = "No Terroristico"
AMBIGUOUS = "Ambiguo"


def is_image_file(file_name: Column) -> Column:
    """Check whether a file name has a JPEG or PNG extension."""
    return file_name.rlike(r"(?i)\.(jpe?g|png)\z")


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``image_files`` table, filtered to JPEG and PNG files."""
    return read_table(spark, data_dir, "image_files").filter(
        is_image_file(F.col("file_name"))
    )


def all_boxes() -> Column:
    """Concatenate the boxes from all detectors into one array."""
    return F.flatten(F.array_compact(F.array(*[f"{name}_boxes" for name in DETECTORS])))


def explode_boxes_by_detector() -> Column:
    """Return a generator expression that emits one row per ``detector`` with its ``boxes``."""
    return explode_rows(
        *[{"detector": name, "boxes": F.col(f"{name}_boxes")} for name in DETECTORS]
    )


def has_corners(box: Column) -> Column:
    """Check whether a box has exactly four coordinates, all finite."""
    return (F.size(box.coordinates) == 4) & F.forall(box.coordinates, is_finite)


def threshold(box: Column) -> Column:
    """Return the confidence threshold for a box's label."""
    return lookup(box.label, THRESHOLDS, DEFAULT_THRESHOLD)


def is_confident(box: Column) -> Column:
    """Check whether a box meets its confidence threshold."""
    return (box.confidence >= threshold(box)) & ~F.isnan(box.confidence)


@job
def detection_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the boxes from all three detectors and keep those that meet their label's confidence threshold."""
    box = F.col("box")
    return (
        read_images(spark, data_dir)
        .select("image_id", explode_boxes_by_detector())
        .select("image_id", "detector", F.posexplode("boxes").alias("box_idx", "box"))
        .filter(is_confident(box))
        .withColumn("threshold", threshold(box))
        .select(
            "image_id",
            "detector",
            "box_idx",
            "box.label",
            "box.confidence",
            "threshold",
            "box.coordinates",
        )
    )


def with_context(images: DataFrame) -> DataFrame:
    """Add weapon scores and the ``context`` label. Symbols take precedence, then people, then weapons."""
    filtered = with_columns_once(images, boxes=F.filter(all_boxes(), is_confident))

    def score_weapons(labels: tuple[str, ...]) -> Column:
        weapons = F.filter("boxes", lambda box: box.label.isin(*labels))
        return WEAPON_WEIGHT * array_sum(F.sort_array(weapons.confidence))

    def has_label(label: str) -> Column:
        return F.array_contains("boxes.label", label)

    score_diff = F.col("heavy_score") - F.col("light_score")
    weapon_context = F.when(score_diff > SCORE_TOLERANCE, TERRORIST).when(
        score_diff < -SCORE_TOLERANCE, NOT_TERRORIST
    )
    weapon_context = F.when(F.isnan(score_diff), AMBIGUOUS).otherwise(
        weapon_context.otherwise(AMBIGUOUS)
    )
    context = (
        F.when(
            has_label("Terrorist_symbol") & has_label("NoTerrorist_symbol"),
            weapon_context,
        )
        .when(has_label("Terrorist_symbol"), TERRORIST)
        .when(has_label("NoTerrorist_symbol"), NOT_TERRORIST)
        .when(
            has_label("Terrorist"),
            F.when(weapon_context == TERRORIST, TERRORIST).otherwise(NOT_TERRORIST),
        )
        .when(
            has_label("NoTerrorist"),
            F.when(weapon_context == NOT_TERRORIST, NOT_TERRORIST).otherwise(AMBIGUOUS),
        )
        .otherwise(weapon_context)
    )
    scored = with_columns_once(
        filtered,
        heavy_score=score_weapons(HEAVY_WEAPONS),
        light_score=score_weapons(LIGHT_WEAPONS),
    )
    return scored.withColumn("context", context)


@job
def image_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the context of every image from its detections, and write the results as CSV."""
    classified = with_context(read_images(spark, data_dir))
    output = Output.new_run(spark, output_dir, "image-context")
    scores = output.parquet(
        classified.select(
            "image_id", "file_name", "heavy_score", "light_score", "context"
        ),
        "scores",
    )
    output.csv(scores.select("file_name", "context"), "contexts")
    return scores
