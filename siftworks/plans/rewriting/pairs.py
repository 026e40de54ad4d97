"""Build training data for the classifier and the rewriter from the sheet of sentence-rewrite pairs.

``data_dir`` contains either the ``rewrite_pairs`` table or the source sheets as .xlsx and .csv files.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.functions.hashing import DEFAULT_SEED, hash_fraction, shuffle_key
from siftworks.operators.frames import (
    ObservedMetrics,
    with_columns_once,
    fetch,
    explode_rows,
)
from siftworks.operators.sampling import with_stratified_holdout
from siftworks.session import run_concurrently
from siftworks.sources.output import Output
from siftworks.sources.pairs import read_pair_sheet

NOT_INCLUSIVE = "not_inclusive"
INCLUSIVE = "inclusive"
SPLITS = ("train", "validation", "test")
# Placeholders that represent an empty cell in exported sheets.
NULL_MARKERS = ("", "nan", "None")
TEST_ONE_IN = 5
VALIDATION_ONE_IN = 10

LEAKAGE_SALT = "pairs_v1"
LEAKAGE_TEST_CUTOFF = 0.2
LEAKAGE_VALIDATION_CUTOFF = 0.28

# The instructions that precede a sentence in the rewriter's input.
ITALIAN_PROMPT = (
    "[INCLUSIVO] Riformula la frase in modo inclusivo e rispettoso, mantenendo il tema. "
    "Non introdurre il tema del genere se non è presente. Output: una sola frase. Testo:"
)
DEFAULT_PROMPT = "Rewrite the sentence using inclusive language:"

_SIDES = ("non_inclusiva", "inclusiva")


def trim_to_null(value: Column | str) -> Column:
    """Return the trimmed value, or null if it is one of ``NULL_MARKERS``."""
    return F.when(~text.trim(value).isin(*NULL_MARKERS), text.trim(value))


def read_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and trim the pairs, drop incomplete ones and deduplicate, keeping the lowest ``pair_id``."""
    trimmed = with_columns_once(
        read_pair_sheet(spark, data_dir),
        **{name: trim_to_null(name) for name in _SIDES},
    )
    return (
        trimmed.dropna(subset=list(_SIDES))
        .groupBy("lang", *_SIDES)
        .agg(F.min("pair_id").alias("pair_id"))
    )


def explode_to_sentences(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two labelled rows, one per sentence."""
    labelled_rows = explode_rows(
        {"label": NOT_INCLUSIVE, "label_id": 0, "text": F.col("non_inclusiva")},
        {"label": INCLUSIVE, "label_id": 1, "text": F.col("inclusiva")},
    )
    return pairs.select("*", labelled_rows).drop(*_SIDES)


def split_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the distinct pairs, with 20% of each language flagged ``is_test``."""
    return with_stratified_holdout(
        read_distinct_pairs(spark, data_dir),
        ["lang"],
        ["pair_id"],
        TEST_ONE_IN,
        seed,
        "is_test",
    )


def split_sentences(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Explode :func:`split_pairs` output into sentences, assigning 10% of non-test rows to validation."""
    strata = ["lang", "is_test"]
    id_cols = ["pair_id", "label_id"]
    flagged = with_stratified_holdout(
        explode_to_sentences(pairs),
        strata,
        id_cols,
        VALIDATION_ONE_IN,
        seed,
        "is_validation",
    )
    split = (
        F.when(F.col("is_test"), "test")
        .when(F.col("is_validation"), "validation")
        .otherwise("train")
    )
    return flagged.select(
        "pair_id", "label", "label_id", "lang", "text", split.alias("split")
    )


def prompt(lang: Column, sentence: Column) -> Column:
    """Build the rewriter's prompt by prefixing the sentence with the instruction for its language."""
    return F.concat(
        F.when(lang == "it", ITALIAN_PROMPT).otherwise(DEFAULT_PROMPT),
        F.lit(" "),
        sentence,
    )


def build_rewrite_examples(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each ``sentence`` with its ``target_text``, assigning 10% per language to the validation ``split``."""
    normalized = with_columns_once(
        read_pair_sheet(spark, data_dir),
        sentence=text.normalize_whitespace("non_inclusiva"),
        target_text=text.normalize_whitespace("inclusiva"),
    )
    non_empty = normalized.filter(
        (F.col("sentence") != "") & (F.col("target_text") != "")
    )
    examples = non_empty.select("pair_id", "lang", "sentence", "target_text")
    flagged = with_stratified_holdout(
        examples, ["lang"], ["pair_id"], VALIDATION_ONE_IN, seed, "is_validation"
    )
    split = F.when(F.col("is_validation"), "validation").otherwise("train")
    return flagged.select(*examples.columns, split.alias("split"))


def _export(df: DataFrame, output: Output, **csv_options: object) -> DataFrame:
    """Write deduplicated rows as JSON Lines and CSV, and report row counts before and after deduplication."""
    metrics = ObservedMetrics(df, removed=F.sum("n_removed"))
    stored = output.json_lines(metrics.frame, "pairs_json")
    output.csv(stored, "pairs_csv", **csv_options)
    n_after = metrics.result()["rows"]
    n_removed = metrics.result()["removed"]
    output.report(
        "counts",
        {
            "rows_before": n_after + n_removed,
            "rows_after": n_after,
            "duplicates_removed": n_removed,
        },
    )
    return stored


@job
def pair_review_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the sheet's corrections, keep the approved rows and remove duplicates."""
    columns = ("lang", *_SIDES, "validazione")
    approved = (
        read_pair_sheet(spark, data_dir)
        .filter(F.upper("validazione") == "YES")
        .withColumn("inclusiva", F.coalesce("inclusiva_2", "inclusiva"))
        .groupBy(*columns)
        .agg(F.min("pair_id").alias("pair_id"), (F.count("*") - 1).alias("n_removed"))
    )
    output = Output.new_run(spark, output_dir, "pair-review")
    return _export(approved.select("pair_id", *columns, "n_removed"), output)


@job
def pair_dedup_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first rewrite of each sentence, and export the result for training and for spreadsheets."""
    deduplicated = (
        read_pair_sheet(spark, data_dir)
        .filter(F.col("non_inclusiva") != "")
        .groupBy("lang", "non_inclusiva")
        .agg(
            F.min("pair_id").alias("pair_id"),
            F.min_by("inclusiva", "pair_id").alias("inclusiva"),
            (F.count("*") - 1).alias("n_removed"),
        )
        .select("pair_id", "lang", *_SIDES, "n_removed")
    )
    return _export(
        deduplicated,
        Output.new_run(spark, output_dir, "pair-export"),
        separator=";",
        marked=True,
    )


@job
def pair_classification_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert pairs into labelled sentences in train, validation and test sets.

    The test set is sampled by pair, so a test sentence's counterpart never leaks into training.
    """
    output = Output.new_run(spark, output_dir, "pair-dataset")
    pairs = split_pairs(spark, data_dir, seed)
    sentences = split_sentences(pairs, seed)
    sort_key = shuffle_key(seed, "export", "pair_id", "label_id")
    shuffled = sentences.repartition(sort_key).sortWithinPartitions("split", sort_key)
    pairs_with_split = pairs.withColumn(
        "split", F.when(F.col("is_test"), "test").otherwise("train")
    ).drop("is_test")
    stored, _, counts = run_concurrently(
        spark,
        [
            lambda: output.json_lines(shuffled, "sentences", ["split"]),
            lambda: output.json_lines(pairs_with_split, "pairs", ["split"]),
            lambda: fetch(
                sentences.groupBy("split", "label").count().orderBy("split", "label"),
                "label counts",
            ),
        ],
    )
    output.report(
        "label_counts",
        {f"{row['split']}/{row['label']}": row["count"] for row in counts},
    )
    return stored


@job
def pair_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences that two splits share when pairs are assigned by a hash of their id."""
    fraction = hash_fraction(F.col("pair_id"), LEAKAGE_SALT)
    split = F.when(fraction < LEAKAGE_TEST_CUTOFF, "test").when(
        fraction < LEAKAGE_VALIDATION_CUTOFF, "validation"
    )
    sentences = explode_to_sentences(
        read_distinct_pairs(spark, data_dir).withColumn(
            "split", split.otherwise("train")
        )
    )
    split_flags = [F.bool_or(F.col("split") == name).alias(name) for name in SPLITS]
    membership = sentences.groupBy("lang", "text").agg(*split_flags)
    overlaps = [
        F.struct(
            F.lit(a).alias("split_a"),
            F.lit(b).alias("split_b"),
            F.count_if(a).alias("n_texts_a"),
            F.count_if(b).alias("n_texts_b"),
            F.count_if(F.col(a) & F.col(b)).alias("n_shared"),
        )
        for a, b in combinations(SPLITS, 2)
    ]
    return (
        membership.groupBy("lang")
        .agg(F.array(*overlaps).alias("overlaps"))
        .select("lang", F.inline("overlaps"))
    )


@job
def pair_rewrite_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the prompts and targets on which the sentence rewriter is trained."""
    prompts = build_rewrite_examples(spark, data_dir, seed).select(
        "pair_id",
        "lang",
        prompt(F.col("lang"), F.col("sentence")).alias("prompt"),
        "target_text",
        "split",
    )
    output = Output.new_run(spark, output_dir, "pair-prompts")
    metrics = ObservedMetrics(
        prompts,
        **{
            name: F.count_if(F.col("split") == name) for name in ("train", "validation")
        },
    )
    stored = output.json_lines(metrics.frame, "prompts", ["split"])
    if not metrics.result()["train"]:
        raise InputError("No pair is left to train the rewriter on.")
    output.report("counts", metrics.result())
    return stored
