"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, decontaminate, replace PII, tokenize.

Each stage takes a session, the output of the previous stage, and the directory of the input tables.
All stages but the last preserve their input columns. Null, empty, very long and duplicate rows and extra
columns are handled as documented by each stage's operator, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.llm import tables
from siftworks.llm.decontamination import drop_contaminated, find_benchmark_items
from siftworks.llm.jobs import round_trip_digests
from siftworks.llm.quality import drop_low_quality, fit_log_ratios
from siftworks.llm.simhash import drop_near_duplicates
from siftworks.llm.surrogates import replace_entities
from siftworks.llm.word_table import encode_documents
from siftworks.operators.frames import ObservedMetrics
from siftworks.sources.output import Output


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those marked as trusted in ``labels``."""
    trusted_docs = docs.select("doc_id", "text").join(
        tables.read_trusted_ids(spark, data_dir), "doc_id", "left_semi"
    )
    return drop_low_quality(docs, fit_log_ratios(trusted_docs, docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest doc_id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark = tables.read_benchmark(spark, data_dir)
    return drop_contaminated(
        docs, find_benchmark_items(docs, benchmark, answer_column="answer")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values and recompute n_chars."""
    replaced = replace_entities(docs, tables.surrogate_key(spark), spans_column=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and of the decoded text."""
    encoder = tables.load_encoder(spark, None, tables.BYTE_TOKENIZER)
    return encode_documents(docs, encoder, round_trip=True).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back for the next.

    A completed run also writes ``rows.json`` with the input row count and the row count after each stage.
    """
    output = Output.new_run(spark, output_dir, "corpus")
    docs = tables.read_documents(spark, data_dir)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        observed = ObservedMetrics(stage(spark, docs, data_dir))
        docs = output.parquet(observed.frame, name)
        row_counts[name] = observed.result()["rows"]
    output.report("rows", row_counts)
    return docs
