"""Classify the sentences of submitted texts and rewrite the non-inclusive ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import strict_json, text
from siftworks.operators.frames import with_columns_once
from siftworks.operators.lookups import join_lookup
from siftworks.plans.rewriting.classifier import (
    SentenceClassifiers,
    confidence,
    predict_label,
)
from siftworks.plans.rewriting.drafts import (
    clean_for_display,
    apply_confidence_threshold,
)
from siftworks.plans.rewriting.pairs import NOT_INCLUSIVE, split_pairs, split_sentences
from siftworks.session import repartition_by_keys, materialize
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

LANGUAGES = ("en", "it")
DEFAULT_LANGUAGE = "en"
MAX_TEXT_LENGTH = 50_000
# Response codes returned by the service.
ACCEPTED = 0
EMPTY_TEXT = 100
UNSUPPORTED_LANGUAGE = 101
INVALID_JSON = 102
TEXT_TOO_LONG = 103

# Takes distinct rows of ``sentence_id``, ``lang`` and ``sentence``; returns a ``draft`` per ``sentence_id``.
Rewriter = Callable[[DataFrame], DataFrame]


def read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated analysis requests with their ``text``, ``lang``, ``n_chars`` and ``error_code``."""
    requests = (
        read_table(spark, data_dir, "api_requests")
        .filter((F.col("http_method") == "POST") & (F.col("url_path") == "/analyze"))
        .select("request_id", "body")
        .distinct()
    )
    parsed = strict_json.with_object(
        requests, text.first_non_empty("body", F.lit("{}"))
    )
    is_object = F.col("value").isNotNull()
    language = text.first_non_empty(
        strict_json.string_at("value", "$.language"), F.lit(DEFAULT_LANGUAGE)
    )
    fields = with_columns_once(
        parsed,
        text=F.when(
            is_object,
            text.trim(text.or_empty(strict_json.string_at("value", "$.text"))),
        ),
        lang=F.when(is_object, F.lower(language)),
    )
    error_code = (
        F.when(~is_object, INVALID_JSON)
        .when(F.col("text") == "", EMPTY_TEXT)
        .when(F.length("text") > MAX_TEXT_LENGTH, TEXT_TOO_LONG)
        .when(~F.col("lang").isin(*LANGUAGES), UNSUPPORTED_LANGUAGE)
        .otherwise(ACCEPTED)
    )
    n_chars = F.length("text").alias("n_chars")
    return fields.select(
        "request_id", error_code.alias("error_code"), "lang", n_chars, "text"
    )


def make_word_rewriter(replacements: DataFrame) -> Rewriter:
    """Build a rewriter that substitutes ``replacement`` for each word whose lowercase form matches a ``term``.

    If ``replacements`` has a ``lang`` column, each row applies to that language only.
    """
    join_keys = ["term", "lang"] if "lang" in replacements.columns else ["term"]

    def rewrite(sentences: DataFrame) -> DataFrame:
        word = text.WORD_CHARACTER
        tokens = F.posexplode(
            F.regexp_extract_all("sentence", F.lit(f"{word}+|[^{word}]+"), 0)
        ).alias("place", "piece")
        output_token = F.struct(
            "place", F.coalesce("replacement", "piece").alias("piece")
        )
        terms = (
            repartition_by_keys(sentences, "sentence_id")
            .select("sentence_id", "lang", tokens)
            .withColumn("term", F.when(F.col("piece").rlike(word), F.lower("piece")))
        )
        return (
            join_lookup(
                terms, replacements.select(*join_keys, "replacement"), join_keys, "left"
            )
            .groupBy("sentence_id")
            .agg(
                F.array_join(
                    F.sort_array(F.collect_list(output_token)).piece, ""
                ).alias("draft")
            )
        )

    return rewrite


def with_drafts(df: DataFrame, rewriter: Rewriter) -> DataFrame:
    """Add a ``draft`` for each ``sentence``, deduplicating the sentences passed to the rewriter."""
    keyed = df.withColumn(
        "sentence_id", text.digest(F.to_json(F.array("lang", "sentence")))
    )
    drafts = rewriter(
        keyed.select("sentence_id", "lang", "sentence").distinct()
    ).select("sentence_id", "draft")
    return join_lookup(keyed, drafts, "sentence_id", "left").drop("sentence_id")


def analyse_requests(
    requests: DataFrame, models: SentenceClassifiers, rewriter: Rewriter
) -> DataFrame:
    """Classify every sentence in ``text`` and add a cleaned ``rewrite`` for those flagged as non-inclusive."""
    exploded = F.posexplode(text.sentences("text")).alias("sent_idx", "sentence")
    sentences = requests.select("request_id", exploded, "lang")
    risk = F.col("risk")
    labelled = materialize(
        models.with_risk(
            repartition_by_keys(sentences, "request_id", "sent_idx"),
            F.col("sentence"),
            "risk",
        ).select(
            "request_id",
            "sent_idx",
            "lang",
            "sentence",
            apply_confidence_threshold(predict_label(risk), confidence(risk)).alias(
                "label"
            ),
            confidence(risk).alias("score"),
        )
    )
    is_flagged = F.col("label") == NOT_INCLUSIVE
    rewrite = clean_for_display(F.col("draft"), F.col("sentence"), F.col("lang"))
    rewritten = (
        with_drafts(labelled.filter(is_flagged), rewriter)
        .withColumn("rewrite", rewrite)
        .drop("draft")
    )
    return (
        labelled.filter(~is_flagged)
        .withColumn("rewrite", F.lit(""))
        .unionByName(rewritten)
    )


@job
def analysis_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate analysis requests, recording the first failed rule, and write them partitioned by ``verdict``."""
    verdict = F.when(F.col("error_code") == ACCEPTED, "accepted").otherwise("rejected")
    validated = read_validated_requests(spark, data_dir).withColumn("verdict", verdict)
    output = Output.new_run(spark, output_dir, "analysis-requests")
    stored = output.parquet(validated, "requests", partition_by=["verdict"])
    return stored.drop("text", "verdict")


@job
def inclusive_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rewriter: Rewriter | None = None,
) -> DataFrame:
    """Classify the sentences of accepted requests and rewrite those confidently predicted as non-inclusive.

    ``models_dir`` holds the saved sentence classifiers; if omitted, they are trained first. The
    default ``rewriter`` replaces the lexicon's biased words with their neutral equivalents.
    """
    if not models_dir:
        models_dir = Output.new_run(spark, output_dir, "inclusive-analysis").path(
            "models"
        )
        sentences = split_sentences(split_pairs(spark, data_dir))
        SentenceClassifiers.fit(sentences, multilingual=False).save(spark, models_dir)
    if rewriter is None:
        rewriter = make_word_rewriter(
            read_table(spark, data_dir, "lexicon").filter(F.col("kind") == "biased")
        )
    accepted = read_validated_requests(spark, data_dir).filter(
        F.col("error_code") == ACCEPTED
    )
    return analyse_requests(
        accepted, SentenceClassifiers.load(spark, models_dir), rewriter
    )
