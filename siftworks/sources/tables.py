"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.operators.frames import require_columns
from siftworks.session import parallelism
from siftworks.sources import storage

# Typical Parquet row group size, used to estimate the number of input splits.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

BOXES_SCHEMA = (
    "array<struct<label: string, confidence: double, coordinates: array<double>>>"
)

SCHEMAS = {
    "api_requests": """
        request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, client_id bigint,
        http_method string, url_path string, status_code int, duration_s double,
        inference_s double, body string""",
    "bug_reports": """
        line_id bigint, bug_id bigint, product string, component string, summary string,
        description string, text string, short_desc string,
        comments array<struct<author: string, text: string>>""",
    "detector_classes": "detector string, class_names array<string>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "image_files": f"""
        image_id bigint, file_name string, width int, height int, weapon_boxes {BOXES_SCHEMA},
        symbol_boxes {BOXES_SCHEMA}, person_boxes {BOXES_SCHEMA}, annotation string""",
    "lexicon": "term string, kind string, replacement string, embedding array<float>",
    "match_results": """
        match_id bigint, circuit string, match_date string, tournament string, series string,
        court string, surface string, round_name string, best_of string, player_1 string,
        player_2 string, winner string, rank_1 string, rank_2 string, pts_1 string,
        pts_2 string, odd_1 string, odd_2 string, score string""",
    "model_scores": """
        score_id bigint, task string, model_name string, run_no int, example_id bigint,
        truth int, prob double, logits array<double>""",
    "news_articles": """
        article_id bigint, outlet string, category string, lang string, title string,
        published_at timestamp_ntz, url string, image_url string, http_status int, html string""",
    "rewrite_pairs": """
        pair_id bigint, lang string, non_inclusiva string, inclusiva string, inclusiva_2 string,
        validazione string, note string""",
    "sentence_outputs": """
        output_id bigint, analysis_id bigint, sent_idx int, pair_id bigint, lang string,
        sentence string, raw_label string, score double, drafts array<string>""",
    "site_actions": """
        action_id bigint, ts timestamp_ntz, action_type string, url string, form_id bigint,
        person_name string, email string, phone string, subject string, message string""",
    "source_files": "file_id bigint, dataset string, file_name string, file_bytes binary",
    "toxic_texts": """
        text_id bigint, origin string, text string, toxic_flag string, misogynous int,
        aggressiveness int""",
    "validation_images": f"""
        image_id bigint, detector string, split string, file_name string, width int, height int,
        annotation string, boxes {BOXES_SCHEMA}""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<name>.parquet``, which may be a single Parquet file or a directory."""
    return storage.join(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return storage.exists(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    schema: str | None = None,
    optional: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Read a table with the given or declared schema, raising if the table or a required column is missing.

    Missing ``optional`` columns become null, and column names are trimmed. Use ``spread`` for expensive per-row
    work: a table with too few input splits to use all cores is repartitioned by its first column.
    Larger tables are never repartitioned.
    """
    path = _require_table_path(spark, data_dir, name)
    schema = StructType.fromDDL(schema or SCHEMAS[name])
    raw_df = spark.read.parquet(path)
    raw_df = raw_df.toDF(*[column.strip() for column in raw_df.columns])
    require_columns(
        raw_df, [column for column in schema.names if column not in optional], name
    )
    df = raw_df.to(schema)
    if spread and _has_too_few_splits(spark, path):
        return df.repartition(parallelism(spark), schema.names[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they are added."""
    path = _require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    # The streaming file source accepts a directory or a glob, but not a plain file path.
    return reader.parquet(storage.join(data_dir, f"{{{name}}}.parquet"))


def _has_too_few_splits(spark: SparkSession, path: str) -> bool:
    n_files, n_bytes = storage.extent(spark, path)
    return max(n_files, n_bytes // _ROW_GROUP_BYTES) < parallelism(spark)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise InputError(
            f"The table {name} is missing: nothing at {table_path(data_dir, name)}."
        )
    return table_path(data_dir, name)
