"""Profiling, data quality checks and drift monitoring for the split bug corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.operators import expectations
from siftworks.operators.drift import (
    drift_decisions,
    ks_distance,
    psi_term,
    vector_drift,
)
from siftworks.operators.embeddings import mean_embeddings, vector_size
from siftworks.operators.frames import (
    fetch,
    materialize_counted,
    require_columns,
    explode_rows,
    small_frame,
)
from siftworks.operators.ordered import exact_quantiles
from siftworks.operators.sampling import lowest_ids_per_group, top_k_per_group
from siftworks.plans.bugs.corpus import (
    PRODUCTS,
    SPLITS,
    is_train,
    load_or_build_corpus,
    split_counts,
)
from siftworks.session import run_concurrently, materialize
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

PREVIEW_ROWS = 3
PREVIEW_LENGTH = 120
TOP_COMPONENTS = 15
HEAD_ROWS = 10_000
OUTLIER_IQR_MULTIPLIER = 1.5
OFF_TOPIC_WORDS = 4

TRAINING_RULES = (
    *map(
        expectations.not_null,
        ("bug_id", "summary", "text", "component", "product", "macro_component"),
    ),
    expectations.unique("bug_id"),
    expectations.length_between("summary", 4, 300),
    expectations.length_between("text", 10, 20_000, allowed_percent=1),
    expectations.in_set("product", PRODUCTS),
    expectations.in_set("macro_component", PRODUCTS),
    expectations.distinct_at_least("component", 5),
)


@job
def bug_split_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Profile each split's row count, text completeness and class count, and report a preview of its first rows."""
    corpus = load_or_build_corpus(spark, data_dir, corpus_dir)
    has_summary = text.has_content("summary")
    has_text = text.has_content("text")
    completeness_checks = {
        "summary": has_summary,
        "text": has_text,
        "both": has_summary & has_text,
    }
    profile = corpus.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(condition).alias(f"n_{name}")
            for name, condition in completeness_checks.items()
        ],
        *[
            F.avg(condition.cast("int")).alias(f"{name}_share")
            for name, condition in completeness_checks.items()
        ],
        F.count_distinct("component").alias("n_components"),
    )
    truncated = corpus.select(
        "split",
        "line_id",
        "component",
        *[F.left(c, F.lit(PREVIEW_LENGTH)).alias(c) for c in ("summary", "text")],
    )
    first_rows = top_k_per_group(
        truncated, ["split"], ["line_id"], PREVIEW_ROWS, "row_no"
    ).orderBy("split", "row_no")
    stats, previews = run_concurrently(
        spark, [lambda: fetch(profile, "splits"), lambda: fetch(first_rows, "previews")]
    )
    empty_splits = sorted(set(SPLITS) - {row["split"] for row in stats})
    Output.new_run(spark, output_dir, "bug-profile").report(
        "profile",
        {"splits": stats, "empty_splits": empty_splits, "first_rows": previews},
    )
    return small_frame(spark, stats, profile.schema)


@job
def bug_label_distribution(
    spark: SparkSession, data_dir: str, *, corpus_dir: str | None = None
) -> DataFrame:
    """Return per-split row counts for the most frequent components and for all macro components."""
    levels = explode_rows(
        *[
            {"level": level, "label": F.col(level)}
            for level in ("component", "macro_component")
        ]
    )
    label_counts = (
        load_or_build_corpus(spark, data_dir, corpus_dir)
        .select("split", "line_id", levels)
        .groupBy("split", "level", "label")
        .agg(F.count("*").alias("n_rows"), F.min("line_id").alias("first_line"))
    )
    top_k = max(TOP_COMPONENTS, len(PRODUCTS))
    sort_keys = [F.desc("n_rows"), "first_line"]
    return top_k_per_group(
        label_counts, ["split", "level"], sort_keys, top_k, "place"
    ).drop("first_line")


@job
def bug_head_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus_dir: str | None = None,
    rows: int = HEAD_ROWS,
) -> DataFrame:
    """Return the first ``rows`` reports of each split as a bounded sample for quick checks."""
    head = lowest_ids_per_group(
        load_or_build_corpus(spark, data_dir, corpus_dir),
        ["split"],
        "line_id",
        rows,
        "row_no",
    )
    return head.select("split", "row_no", "line_id", "bug_id", "text", "component")


@job
def bug_expectation_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Validate the training set against ``TRAINING_RULES``, and write the results and a summary."""
    train = load_or_build_corpus(spark, data_dir, corpus_dir).filter(is_train())
    results = expectations.validate(train, TRAINING_RULES, "the bug training set")
    n_passed = sum(result.success for result in results)
    suite_summary = {"n_passed": n_passed, "suite_success": n_passed == len(results)}
    output = Output.new_run(spark, output_dir, "bug-expectations")
    output.report(
        "results", {**suite_summary, "rules": [result._asdict() for result in results]}
    )
    output.text(
        "summary.md", expectations.markdown_summary(results, "Bug training set")
    )
    return small_frame(
        spark,
        [{**result._asdict(), **suite_summary} for result in results],
        """rule string, column_name string, n_checked bigint, observed bigint, success boolean,
        n_passed int, suite_success boolean""",
    )


def check_integrity(train: DataFrame) -> DataFrame:
    """Count duplicates, conflicting labels, null ids, non-alphanumeric texts, length outliers and constant columns."""
    require_columns(train, ("bug_id", "text", "component"), "the bug training set")
    spark = train.sparkSession
    reports, row_counts = materialize_counted(
        train.select(
            "bug_id",
            "component",
            text.digest("text").alias("text"),
            F.length("text").alias("length"),
            F.col("text").rlike(r"[\p{L}\p{N}]").alias("has_words"),
        )
    )
    stats_by_text = (
        reports.groupBy("text", "component", "bug_id")
        .count()
        .groupBy("text")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("distinct"),
            (F.min("component") != F.max("component")).alias("conflicts"),
        )
    )
    duplicate_stats = stats_by_text.agg(
        F.sum(F.col("rows") - F.col("distinct")).alias("duplicate_rows"),
        F.sum(F.when(F.col("conflicts"), F.col("rows"))).alias("conflicting_labels"),
    )

    def run_row_checks() -> dict:
        q1, q3 = exact_quantiles(
            reports, [], F.col("length"), {"low": 0.25, "high": 0.75}
        ).first()
        margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1) if row_counts["rows"] else 0
        is_inlier = F.col("length").between((q1 or 0) - margin, (q3 or 0) + margin)
        constant_flags = [
            (F.min(name) == F.max(name)).eqNullSafe(True).cast("long")
            for name in reports.columns[:3]
        ]
        return (
            reports.agg(
                F.count_if(F.col("bug_id").isNull()).alias("null_ids"),
                F.count_if(~F.col("has_words")).alias("special_only"),
                F.count_if(~is_inlier).alias("length_outliers"),
                sum(constant_flags).alias("single_value_columns"),
            )
            .first()
            .asDict()
        )

    text_issues, row_issues = run_concurrently(
        spark, [lambda: duplicate_stats.first().asDict(), run_row_checks]
    )
    findings = [
        (name, count or 0, row_counts["rows"], not count)
        for name, count in (text_issues | row_issues).items()
    ]
    return small_frame(
        spark,
        findings,
        "check_name string, n_found bigint, n_rows bigint, passed boolean",
    )


@job
def bug_integrity_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Run data integrity checks on the training set, and write the report."""
    findings = check_integrity(
        load_or_build_corpus(spark, data_dir, corpus_dir).filter(is_train())
    )
    return Output.new_run(spark, output_dir, "bug-integrity").json_lines(
        findings, "reports/integrity"
    )


def compare_splits(corpus: DataFrame) -> DataFrame:
    """Return a one-row train/test comparison: labels unique to a split, text leakage, and label and length drift."""
    reports, row_counts = materialize_counted(
        corpus.select(
            "split",
            "component",
            text.digest("text").alias("text"),
            F.length("text").alias("value"),
        ),
        **split_counts(),
    )
    train_count = F.col("train")
    test_count = F.col("test")

    def count_splits_by(column: str) -> DataFrame:
        return reports.groupBy(column).agg(
            *[count.alias(name) for name, count in split_counts().items()]
        )

    def collect_components(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("component"))))

    def count_test_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, test_count)), F.lit(0))

    has_both_splits = bool(row_counts["train"] and row_counts["test"])
    label_psi_term = psi_term(
        train_count / max(row_counts["train"], 1),
        test_count / max(row_counts["test"], 1),
    )
    return count_splits_by("component").agg(
        F.lit(row_counts["train"]).cast("long").alias("n_train"),
        F.lit(row_counts["test"]).cast("long").alias("n_test"),
        collect_components(test_count == 0).alias("labels_only_train"),
        collect_components(train_count == 0).alias("labels_only_test"),
        count_test_rows(train_count == 0).alias("n_test_unknown"),
        count_splits_by("text")
        .agg(count_test_rows(train_count > 0))
        .scalar()
        .alias("n_test_leaked"),
        F.when(F.lit(has_both_splits), F.sum(label_psi_term)).alias("label_psi"),
        ks_distance(reports.withColumn("is_reference", is_train()))
        .select("ks")
        .scalar()
        .alias("length_ks"),
    )


@job
def bug_train_test_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Compare the train and test sets, and write the report."""
    comparison = compare_splits(load_or_build_corpus(spark, data_dir, corpus_dir))
    return Output.new_run(spark, output_dir, "bug-train-test").json_lines(
        comparison, "reports/train_test"
    )


@job
def bug_text_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Detect drift between the training and test texts using mean word embeddings.

    The 'plain' scenario monitors the unmodified test set. 'shifted' is a positive control that
    appends a few off-topic words to every test text to verify that drift is detected.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    off_topic_rows = fetch(
        lexicon.filter(F.col("kind") == "off_topic").select("term"), "off-topic terms"
    )
    off_topic = sorted(row["term"] for row in off_topic_rows)
    injected_terms = [
        F.lit(off_topic)[
            ((F.pmod("line_id", F.lit(len(off_topic))) + offset) % len(off_topic)).cast(
                "int"
            )
        ]
        for offset in range(OFF_TOPIC_WORDS if off_topic else 0)
    ]
    texts = load_or_build_corpus(spark, data_dir, corpus_dir).select(
        "line_id", "split", "text"
    )
    corpus, row_counts = materialize_counted(texts, **split_counts())
    if not row_counts["train"]:
        raise InputError(
            "The bug training set is missing, so there is nothing to compare with."
        )

    shifted = corpus.filter(~is_train()).withColumns(
        {"split": F.lit("shifted"), "text": F.concat_ws(" ", "text", *injected_terms)}
    )
    documents = corpus.unionByName(shifted).withColumn(
        "terms", text.words(F.lower("text"))
    )
    vectors = materialize(
        mean_embeddings(documents, ["line_id", "split"], lexicon, vector_size(lexicon))
    )
    splits = {
        name: vectors.filter(F.col("split") == name) for name in (*SPLITS, "shifted")
    }
    output = Output.new_run(spark, output_dir, "bug-drift")
    drift = output.parquet(
        vector_drift(
            splits["train"], {"plain": splits["test"], "shifted": splits["shifted"]}
        ),
        "drift",
    )
    output.report("decisions", drift_decisions(drift))
    return drift
