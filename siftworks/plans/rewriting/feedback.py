"""Parse stored user feedback logs, some of which were truncated mid-write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import strict_json, text
from siftworks.operators.frames import with_columns_once
from siftworks.session import materialize
from siftworks.sources.files import read_source_files
from siftworks.sources.output import Output

# Maps each output column to its JSON path within an entry and the extractor for its type.
ENTRY_FIELDS = {
    "ts": ("$.timestamp_utc", strict_json.string_at),
    "lang": ("$.language", strict_json.string_at),
    "sentence": ("$.target.sentence", strict_json.string_at),
    "score": ("$.target.score", strict_json.number_at),
    "rewrite_correct": ("$.rewrite_correct", strict_json.boolean_at),
    "classification_correct": ("$.classification_correct", strict_json.boolean_at),
}

_ISO_8601_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?)"
    r"(?:Z|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?\z"
)


def parse_utc_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC regardless of the session time zone; assume UTC if it has no offset."""
    local, sign, hours, minutes = (
        F.regexp_extract(value, _ISO_8601_PATTERN, group) for group in range(1, 5)
    )
    offset = F.coalesce(hours.try_cast("int"), F.lit(0)) * 60 + F.coalesce(
        minutes.try_cast("int"), F.lit(0)
    )
    return local.try_cast("timestamp_ntz") - F.make_dt_interval(
        mins=F.when(sign == "-", -offset).otherwise(offset)
    )


@job
def feedback_log_recovery(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse feedback logs into one row per entry, quarantining corrupt files instead of failing.

    ``source`` is a directory containing either the logs or the ``source_files`` table. The quarantine
    uses that table's schema, so files are preserved byte for byte and can be reprocessed once repaired.
    """
    logs = read_source_files(spark, source, "feedback", include_empty=True)
    decoded = logs.withColumn(
        "content", F.try_validate_utf8(F.col("file_bytes").cast("string"))
    )
    content = F.col("content")
    is_array = F.col("entries").isNotNull()
    parsed = decoded.withColumn("entries", strict_json.element_texts(content))
    is_corrupt = content.isNull() | (
        ~is_array & F.col("value").isNull() & text.has_content(content)
    )
    status = (
        F.when(is_corrupt, "corrupt")
        .when(F.size("entries") > 0, "ok")
        .otherwise("empty")
    )
    validated = materialize(
        strict_json.with_value(parsed, F.when(~is_array, content))
        .withColumns(
            {"status": status, "file_bytes": F.when(is_corrupt, F.col("file_bytes"))}
        )
        .select(
            "file_id",
            F.lit("feedback").alias("dataset"),
            "file_name",
            "file_bytes",
            "status",
            "entries",
        )
    )
    corrupt = validated.filter(F.col("status") == "corrupt").drop("status", "entries")
    Output.new_run(spark, output_dir, "feedback-logs").parquet(
        corrupt, "quarantine/source_files.parquet"
    )

    raw_entries = validated.select(
        "file_id", "status", F.posexplode_outer("entries").alias("place", "text")
    )
    entries = strict_json.with_value(raw_entries, F.col("text"), "entry")
    fields = with_columns_once(
        entries,
        **{
            name: extract("entry", path)
            for name, (path, extract) in ENTRY_FIELDS.items()
        },
    )
    return fields.withColumn("ts", parse_utc_timestamp(F.col("ts"))).select(
        "file_id",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("entry_no"),
        "status",
        *ENTRY_FIELDS,
    )
