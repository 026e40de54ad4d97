"""Streaming ingestion of user feedback on suggested rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import strict_json, text
from siftworks.operators.frames import with_columns_once, materialize_counted
from siftworks.plans.rewriting.analysis import (
    DEFAULT_LANGUAGE,
    LANGUAGES,
    MAX_TEXT_LENGTH,
)
from siftworks.sources.commits import CommitStore, CommitMetadata
from siftworks.sources.output import Output
from siftworks.streaming.runner import (
    TriggerConfig,
    is_post_to,
    open_store,
    read_log,
    read_request_stream,
    run,
)

ACCEPTED = "accepted"

_CASE_SENSITIVE_FIELDS = (
    "input_text",
    "target_label",
    "target_score",
    "target_sentence",
    "system_rewrite",
    "proposed_rewrite",
)
_CASE_INSENSITIVE_FIELDS = ("language", "rewrite_correct", "classification_correct")
_DECIMAL_NUMBER = f"{text.PLAIN_DECIMAL}(?:[eE][+-]?[0-9]+)?"
_ENTRY_SCHEMA = """
    request_id bigint, ts timestamp_ntz, lang string, input_text string,
    target struct<label: string, score: double, sentence: string, system_rewrite: string>,
    rewrite_correct boolean, proposed_rewrite string, classification_correct boolean"""
_REJECTION_SCHEMA = "request_id bigint, ts timestamp_ntz, outcome string, body string"


def with_validation_outcome(requests: DataFrame) -> DataFrame:
    """Parse each body into trimmed fields and add ``outcome``: the first failed validation rule, or 'accepted'."""
    parsed = strict_json.with_object(requests, F.col("body"))
    fields = {
        name: text.trim(text.or_empty(strict_json.string_at("value", f"$.{name}")))
        for name in _CASE_SENSITIVE_FIELDS + _CASE_INSENSITIVE_FIELDS
    }
    fields |= {name: F.lower(fields[name]) for name in _CASE_INSENSITIVE_FIELDS}
    outcome = (
        F.when(F.col("value").isNull(), "bad_json")
        .when(F.col("input_text") == "", "no_text")
        .when(F.length("input_text") > MAX_TEXT_LENGTH, "too_long")
        .when(~F.col("rewrite_correct").isin("yes", "no"), "bad_rewrite_choice")
        .when(~F.col("classification_correct").isin("yes", "no"), "bad_class_choice")
        .when(
            (F.col("system_rewrite") == "") | (F.col("target_sentence") == ""),
            "no_target",
        )
        .when(
            (F.col("rewrite_correct") == "no") & (F.col("proposed_rewrite") == ""),
            "no_proposal",
        )
        .when(~text.matches("target_score", f"(?:{_DECIMAL_NUMBER})?"), "bad_score")
        .otherwise(ACCEPTED)
    )
    return with_columns_once(parsed, **fields).select(
        "request_id", "ts", "body", *fields, outcome.alias("outcome")
    )


def to_feedback_entries(accepted: DataFrame) -> DataFrame:
    """Convert accepted requests to the feedback entry schema."""
    language = F.col("language")
    is_correct = F.col("rewrite_correct") == "yes"
    return accepted.select(
        "request_id",
        "ts",
        F.when(language.isin(*LANGUAGES), language)
        .otherwise(DEFAULT_LANGUAGE)
        .alias("lang"),
        "input_text",
        F.struct(
            F.col("target_label").alias("label"),
            F.col("target_score").try_cast("double").alias("score"),
            F.col("target_sentence").alias("sentence"),
            "system_rewrite",
        ).alias("target"),
        is_correct.alias("rewrite_correct"),
        F.when(is_correct, "")
        .otherwise(F.col("proposed_rewrite"))
        .alias("proposed_rewrite"),
        (F.col("classification_correct") == "yes").alias("classification_correct"),
    )


def stored_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted entries that :func:`feedback_ingest_stream` has committed to ``output_dir``."""
    return read_log(open_store(spark, output_dir), "entries", _ENTRY_SCHEMA)


@job
def feedback_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate streamed feedback and append accepted entries and rejected requests to separate logs.

    Each commit records the running count of stored entries. The result has one row per request.
    """
    is_accepted = F.col("outcome") == ACCEPTED

    def write_batch(
        batch: DataFrame, store: CommitStore, pending: Output
    ) -> CommitMetadata:
        batch, counts = materialize_counted(batch, accepted=F.count_if(is_accepted))
        pending.json_lines(to_feedback_entries(batch.filter(is_accepted)), "entries")
        pending.json_lines(
            batch.filter(~is_accepted).select("request_id", "ts", "outcome", "body"),
            "rejected",
        )
        return {
            "stored_entries": store.facts().get("stored_entries", 0)
            + counts["accepted"]
        }

    validated = with_validation_outcome(
        read_request_stream(spark, data_dir, is_post_to("/feedback"), pace)
    )
    store = run(validated, Output(spark, output_dir, "feedback"), write_batch, pace)
    entries = read_log(store, "entries", _ENTRY_SCHEMA).select(
        "request_id",
        "ts",
        F.lit(ACCEPTED).alias("outcome"),
        "lang",
        "input_text",
        *[
            F.col(f"target.{name}").alias(f"target_{name}")
            for name in ("label", "score", "sentence")
        ],
        "target.system_rewrite",
        "rewrite_correct",
        "proposed_rewrite",
        "classification_correct",
    )
    return entries.unionByName(
        read_log(store, "rejected", _REJECTION_SCHEMA).drop("body"),
        allowMissingColumns=True,
    )
