"""Measure identity term bias: whether the corpus or models associate mentions of a group with toxicity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.operators.classification import binary_summary
from siftworks.operators.frames import with_columns_once
from siftworks.operators.lookups import join_lookup
from siftworks.operators.probability import probability_metrics
from siftworks.plans.toxicity.corpus import read_labelled_texts, toxic_corpus_split
from siftworks.plans.toxicity.ensemble import Ensemble, is_toxic
from siftworks.session import repartition_by_keys, materialize
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table


def read_identity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the identity terms from the lexicon as a ``term`` column."""
    return (
        read_table(spark, data_dir, "lexicon")
        .filter(F.col("kind") == "identity")
        .select("term")
    )


def find_term_mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``term`` it contains, using case-insensitive phrase matching."""
    tokenized_terms = terms.select("term", text.lower_words("term").alias("words"))
    max_words = tokenized_terms.agg(F.max(F.size("words"))).first()[0] or 1
    ngrams = F.array_distinct(
        F.concat(*[text.ngrams(F.col("words"), n) for n in range(1, max_words + 1)])
    )
    tokenized_texts = with_columns_once(texts, words=text.lower_words("text"))
    text_phrases = tokenized_texts.select(
        *texts.drop("text").columns, F.explode(ngrams).alias("phrase")
    )
    term_phrases = tokenized_terms.select(
        "term", F.array_join("words", " ").alias("phrase")
    )
    return join_lookup(text_phrases, term_phrases, "phrase").drop("phrase")


def error_rates(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Compute false positive and false negative rates by ``keys``; a rate is null if its denominator is 0."""
    counts = binary_summary(
        scored.withColumn("predicted", is_toxic("prob").cast("int")), keys
    )
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *keys,
        (tp + fp + fn + tn).alias("n_texts"),
        (tp + fn).alias("n_toxic"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        F.try_divide(fn, tp + fn).alias("false_negative_rate"),
    )


@job
def identity_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts that mention each identity term, and how many of those are toxic.

    A high ``toxic_share`` means a model may learn to detect mentions of the group rather than abuse.
    """
    terms = read_identity_terms(spark, data_dir)
    counts = (
        find_term_mentions(
            read_labelled_texts(spark, data_dir).select("text", "toxic"), terms
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("toxic").alias("n_toxic"),
            F.avg("toxic").alias("toxic_share"),
        )
    )
    return terms.join(counts, "term", "left").fillna(0, ["n_texts", "n_toxic"])


@job
def identity_term_bias(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Measure the ensemble's error rates on the held-out texts that mention each identity term.

    ``false_positive_gap`` is the term's false positive rate minus the overall rate. A value well
    above 0 means the models disproportionately flag non-toxic texts that mention that group.
    """
    output = Output.new_run(spark, output_dir, "identity-bias")
    corpus = materialize(toxic_corpus_split(spark, data_dir))
    held_out = repartition_by_keys(corpus.filter(F.col("split") != "train"), "text_id")
    predictions = Ensemble.obtain(output, data_dir, models_dir, corpus).with_score(
        held_out, F.col("text")
    )
    scored = materialize(
        predictions.select(
            "text", F.col("toxic").alias("truth"), F.col("score").alias("prob")
        )
    )
    overall = error_rates(scored, []).first()
    output.report("all_texts", overall.asDict())

    mentions = materialize(
        find_term_mentions(scored, read_identity_terms(spark, data_dir))
    )
    fpr_gap = F.col("false_positive_rate") - F.lit(overall.false_positive_rate)
    auc_by_term = probability_metrics(mentions, ["term"]).select("term", "auc")
    rates = error_rates(mentions, ["term"]).withColumn("false_positive_gap", fpr_gap)
    return output.json_lines(rates.join(auc_by_term, "term"), "terms")
