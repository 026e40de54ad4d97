"""Run object detectors over a directory of images and render their bounding boxes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import markup, text
from siftworks.plans.images.detections import (
    DETECTORS,
    all_boxes,
    has_corners,
    is_image_file,
    read_images,
)
from siftworks.sources import storage
from siftworks.sources.output import Output
from siftworks.sources.tables import BOXES_SCHEMA, SCHEMAS

IMAGES_PER_BATCH = 16

# Called on an executor to load the detectors. Returns a function that maps a batch of image bytes
# to one result per image: a dict matching ``_DETECTION_SCHEMA``, or None if the image is unreadable.
DetectorLoader = Callable[[], Callable[[list[bytes]], list[dict[str, Any] | None]]]

_DETECTION_SCHEMA = ", ".join(
    ["width int, height int", *[f"{name}_boxes {BOXES_SCHEMA}" for name in DETECTORS]]
)
_SVG_DOCUMENT_TEMPLATE = '<svg xmlns="http://www.w3.org/2000/svg" width="%d" height="%d"><image href="%s"/>%s</svg>'
_SVG_BOX_TEMPLATE = (
    '<g transform="translate(%d %d)" color="%s"><rect width="%d" height="%d" fill="none" stroke="currentColor"'
    ' stroke-width="2"/><text y="-10" fill="currentColor">%s (%s)</text></g>'
)


def detect_objects(
    spark: SparkSession,
    image_dir: str,
    loader: DetectorLoader,
    batch_size: int = IMAGES_PER_BATCH,
) -> DataFrame:
    """Detect objects in the images in ``image_dir`` and return rows with the ``image_files`` schema.

    Each task loads the detectors once and reads its own files, so image data is never shuffled.
    """
    if not storage.exists(spark, image_dir):
        raise InputError(f"There are no pictures at {image_dir}.")
    arrow_type = to_arrow_type(StructType.fromDDL(_DETECTION_SCHEMA))

    @F.arrow_udf(_DETECTION_SCHEMA)
    def detect_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = loader()
        for batch in batches:
            offsets = range(0, len(batch), batch_size)
            yield pa.array(
                [
                    result
                    for i in offsets
                    for result in predict(batch.slice(i, batch_size).tolist())
                ],
                arrow_type,
            )

    files = (
        spark.read.format("binaryFile")
        .load(image_dir)
        .where(is_image_file(F.col("_metadata.file_name")))
    )
    detections = files.select(
        F.xxhash64("path").alias("image_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        detect_udf("content").alias("found"),
    )
    return detections.select("image_id", "file_name", "found.*").to(
        StructType.fromDDL(SCHEMAS["image_files"])
    )


def render_annotated_svg() -> Column:
    """Render an SVG of the image with its boxes overlaid, coloured by label; null if the image size is unknown."""

    def render_box(box: Column) -> Column:
        x1, y1, x2, y2 = (box.coordinates[index].try_cast("long") for index in range(4))
        colour = F.format_string(
            "hsl(%d, 90%%, 50%%)", F.crc32(text.or_empty(box.label)) % 360
        )
        caption = (
            markup.escape(text.or_empty(box.label)),
            box.confidence.try_cast("decimal(3, 2)").cast("string"),
        )
        top_left = (F.least(x1, x2), F.least(y1, y2))
        size = (F.abs(x2 - x1), F.abs(y2 - y1))
        return F.format_string(_SVG_BOX_TEMPLATE, *top_left, colour, *size, *caption)

    boxes_svg = F.array_join(
        F.transform(F.filter(all_boxes(), has_corners), render_box), ""
    )
    image_url = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    has_size = F.col("width").isNotNull() & F.col("height").isNotNull()
    return F.when(
        has_size,
        F.format_string(
            _SVG_DOCUMENT_TEMPLATE, "width", "height", image_url, boxes_svg
        ),
    )


@job
def image_object_detection(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    detectors: DetectorLoader | None = None,
) -> DataFrame:
    """Detect weapons, symbols and people in images, and write the boxes and annotated images.

    If ``detectors`` is set, ``source`` is an image directory and the boxes are written to an
    ``image_files`` table in the run directory for downstream image jobs. Otherwise, ``source``
    must already contain that table with precomputed detections.
    """
    output = Output.new_run(spark, output_dir, "object-detection")
    if detectors is not None:
        output.parquet(detect_objects(spark, source, detectors), "image_files.parquet")
        source = output.folder
    annotated = read_images(spark, source).select(
        "image_id",
        "file_name",
        F.array_compact(all_boxes()).alias("boxes"),
        render_annotated_svg().alias("svg"),
    )
    stored = output.parquet(annotated, "annotated")
    return stored.select(
        "image_id", "file_name", F.size("boxes").alias("n_boxes"), "svg"
    )
