"""Evaluate the rewriter's drafts and final rewrites against human references, per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.operators import overlap
from siftworks.plans.rewriting.drafts import with_final_rewrite
from siftworks.session import repartition_by_keys, materialize
from siftworks.sources.tables import read_table

WORD_VECTOR_SIZE = 16


def read_evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct first draft as ``candidate``, with its count (``copies``) and human ``reference``."""
    drafts = (
        read_table(spark, data_dir, "sentence_outputs")
        .groupBy(
            "lang", "pair_id", text.or_empty(F.get("drafts", 0)).alias("candidate")
        )
        .agg(F.count("*").alias("copies"))
    )
    return drafts.join(_read_references(spark, data_dir), "pair_id")


def _read_references(spark: SparkSession, data_dir: str) -> DataFrame:
    rewrites = read_table(spark, data_dir, "rewrite_pairs").filter(
        text.has_content("inclusiva")
    )
    return rewrites.select("pair_id", F.col("inclusiva").alias("reference"))


@job
def rewrite_rouge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drafts against the human references with ROUGE (unigram, bigram and subsequence overlap)."""
    return overlap.rouge(read_evaluation_pairs(spark, data_dir), ["lang"])


@job
def rewrite_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drafts with corpus BLEU."""
    return overlap.bleu(read_evaluation_pairs(spark, data_dir), ["lang"])


@job
def rewrite_embedding_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drafts by embedding similarity, matching each word to the most similar word in the reference."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return overlap.embedding_match(
        read_evaluation_pairs(spark, data_dir), ["lang"], lexicon, WORD_VECTOR_SIZE
    )


@job
def rewrite_final_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the final rewrites, after all passes, with ROUGE, BLEU and embedding similarity.

    Also count the rewrites that needed a second or third pass, and those that still have a defect.
    """
    joined = read_table(spark, data_dir, "sentence_outputs").join(
        _read_references(spark, data_dir), "pair_id"
    )
    final = with_final_rewrite(
        repartition_by_keys(joined, "output_id")
    ).withColumnRenamed("rewrite", "candidate")
    pairs = materialize(
        final.select(
            "lang",
            "pass_no",
            "defect",
            "candidate",
            "reference",
            F.lit(1).alias("copies"),
        )
    )
    counts = pairs.groupBy("lang").agg(
        F.count("*").alias("n_pairs"),
        *[
            F.count_if(F.col("pass_no") == pass_no).alias(f"n_pass_{pass_no}")
            for pass_no in (2, 3)
        ],
        F.count("defect").alias("n_defective"),
    )
    embedding_scores = overlap.embedding_match(
        pairs, ["lang"], read_table(spark, data_dir, "lexicon"), WORD_VECTOR_SIZE
    )
    match_cols = [
        F.col(name).alias(f"match_{name}") for name in ("precision", "recall", "f1")
    ]
    return (
        counts.join(overlap.rouge(pairs, ["lang"]).drop("n_pairs"), "lang")
        .join(overlap.bleu(pairs, ["lang"]).select("lang", "bleu"), "lang")
        .join(embedding_scores.select("lang", *match_cols), "lang")
    )
