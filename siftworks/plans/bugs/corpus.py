"""Build a labelled corpus with a deterministic train/test split from raw bug reports.

Downstream jobs read the split corpus from ``corpus_dir`` if it is set, and otherwise build it from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.functions.hashing import hash_fraction
from siftworks.operators.frames import (
    ObservedMetrics,
    broadcast_if_small,
    with_columns_once,
)
from siftworks.operators.ordered import with_row_numbers
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import (
    Output,
    find_latest_complete_output,
    read_json_lines,
)
from siftworks.sources.tables import read_table

# Products whose reports are labelled, and catch-all components that are too generic to use as labels.
PRODUCTS = (
    "Core",
    "Firefox",
    "Toolkit",
    "DevTools",
    "WebExtensions",
    "Firefox for Android",
    "Firefox Build System",
    "External Software Affecting Firefox",
)
CATCH_ALL_COMPONENTS = ("General", "Untriaged", "Foxfooding")
# Maps full component labels to their short forms.
SHORT_LABELS = {
    "Core::DOM: Core & HTML": "Core::DOM",
    "Core::JavaScript Engine": "Core::JavaScript",
    "Core::Printing: Output": "Core::Print",
    "External Software Affecting Firefox::Other": "External Software Affecting Firefox",
}
MAX_COMMENT_LENGTH = 1000

SPLITS = ("train", "test")
SPLIT_SALT = "split_v1"
TEST_FRACTION = 0.2
MIN_REPORTS_PER_COMPONENT = 2

CORPUS_COLUMNS = (
    "bug_id",
    "product",
    "summary",
    "text",
    "component",
    "macro_component",
)
CORPUS_SCHEMA = "bug_id bigint, product string, summary string, text string, component string, macro_component string"


def read_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    spread: bool = True,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the ``bug_reports`` table, keeping only the text of each entry in ``comments``."""
    reports = read_table(
        spark, data_dir, "bug_reports", optional=optional, spread=spread
    )
    return reports.withColumn("comments", F.col("comments.text"))


def _component_label() -> Column:
    product = text.trim("product")
    component = text.trim("component")
    is_labelled = product.isin(*PRODUCTS) & ~component.isin("", *CATCH_ALL_COMPONENTS)
    full_label = F.concat(product, F.lit("::"), component)
    return F.when(is_labelled, text.lookup(full_label, SHORT_LABELS, full_label))


def extract_macro_component(label: Column) -> Column:
    """Extract the product from a component label."""
    return F.substring_index(label, "::", 1)


def _report_body() -> Column:
    return text.first_non_empty("description", "text", "short_desc")


def assess_reports(reports: DataFrame) -> DataFrame:
    """Add the concatenated ``text``, the labels and an ``outcome`` to each report.

    The outcome is 'no_text', 'no_label' or 'kept'. ``comments`` must be an array of strings.
    """
    first_comment = F.get(
        F.filter("comments", lambda comment: text.has_content(comment)), 0
    )
    parts = (
        text.null_if_empty("summary"),
        _report_body(),
        F.left(text.trim("comment"), F.lit(MAX_COMMENT_LENGTH)),
    )
    combined = (
        reports.withColumn("comment", first_comment)
        .withColumn("text", F.concat_ws(" ", *parts))
        .drop("comment")
    )
    assessed = with_columns_once(
        combined, text=text.trim("text"), component=_component_label()
    )
    outcome = (
        F.when(F.col("text") == "", "no_text")
        .when(F.col("component").isNull(), "no_label")
        .otherwise("kept")
    )
    return assessed.withColumns(
        {
            "summary": text.or_empty("summary"),
            "macro_component": text.trim("product"),
            "outcome": outcome,
        }
    )


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions for the total and per-outcome row counts of :func:`assess_reports`."""
    counts = {
        f"n_{name}": F.count_if(F.col("outcome") == name)
        for name in ("no_text", "no_label", "kept")
    }
    return {"n_read": F.count(F.lit(1)), **counts}


def kept(assessed: DataFrame, id_columns: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Return the reports that have both text and a label."""
    return assessed.filter(F.col("outcome") == "kept").select(
        *id_columns, *CORPUS_COLUMNS
    )


def with_split(reports: DataFrame, class_counts: DataFrame | None = None) -> DataFrame:
    """Drop components with too few reports to train on and assign ``split`` by hashing each report's key.

    The key is the bug id, falling back to the summary, so a report stays in the same split as the corpus grows.
    Pass ``class_counts`` (the ``count`` per ``component``) if it is cheaper to compute separately.
    """
    if class_counts is None:
        class_counts = reports.groupBy("component").count()
    rare_components = class_counts.filter(F.col("count") < MIN_REPORTS_PER_COMPONENT)
    split_key = F.coalesce(F.col("bug_id").cast("string"), F.col("summary"))
    split = F.when(
        hash_fraction(split_key, SPLIT_SALT) < TEST_FRACTION, "test"
    ).otherwise("train")
    eligible_reports = reports.join(
        broadcast_if_small(rare_components.select("component")),
        "component",
        "left_anti",
    )
    return eligible_reports.select(*reports.columns, split.alias("split"))


def split_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the rows in each split."""
    return {name: F.count_if(F.col("split") == name) for name in SPLITS}


def require_non_empty_split(n_rows: int) -> None:
    """Raise ``InputError`` if the split corpus is empty."""
    if n_rows == 0:
        raise InputError(
            f"No component has {MIN_REPORTS_PER_COMPONENT} or more reports; nothing to split."
        )


def load_or_build_corpus(
    spark: SparkSession, data_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Load the split corpus for downstream bug jobs from ``corpus_dir`` if set, or build it from ``data_dir``."""
    if corpus_dir:
        return read_stored_corpus(spark, corpus_dir)
    class_counts = _count_reports_per_component(
        read_reports(spark, data_dir, spread=False)
    )
    return with_split(kept(assess_reports(read_reports(spark, data_dir))), class_counts)


def read_stored_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the split corpus from the output directory of :func:`bug_split` or ``bug_corpus_refresh``.

    Reports ingested from dump files get their global row number as ``line_id``.
    """
    if run_dir := find_latest_complete_output(spark, corpus_dir, "counts.json"):
        return read_json_lines(
            spark,
            storage.join(run_dir, "reports"),
            f"line_id bigint, {CORPUS_SCHEMA}, split string",
        )
    split_store = CommitStore(spark, storage.join(corpus_dir, "split"))
    split_store.require_facts("split bug corpus")
    schema = f"file_id bigint, record_no int, {CORPUS_SCHEMA}, split string"
    reports = read_json_lines(
        spark, split_store.path(split_store.latest(), "reports"), schema
    )
    numbered = with_row_numbers(reports, [], ["file_id", "record_no"], "line_id")
    return numbered.select("line_id", *CORPUS_COLUMNS, "split")


def _count_reports_per_component(reports: DataFrame) -> DataFrame:
    """Count the non-empty reports per component without building the ``text`` column."""
    has_text = text.has_content("summary") | text.has_content(
        F.concat_ws("", _report_body(), "comments")
    )
    raw_counts = reports.groupBy("product", "component").agg(
        F.count_if(has_text).alias("count")
    )
    return raw_counts.groupBy(_component_label().alias("component")).agg(
        F.sum("count").alias("count")
    )


def is_train() -> Column:
    """Return a predicate that matches rows in the training set."""
    return F.col("split") == "train"


def model_text() -> Column:
    """Return the classifier input: ``summary`` followed by ``text``."""
    return F.concat("summary", F.lit(" "), "text")


@job
def bug_convert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw bug reports to a single text field with a two-level label, and write them as JSON Lines."""
    converted = kept(assess_reports(read_reports(spark, data_dir)))
    return Output.new_run(spark, output_dir, "bug-convert").json_lines(
        converted, "converted"
    )


@job
def bug_convert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bug reports by conversion outcome: kept, missing text or missing label."""
    assessed = assess_reports(read_reports(spark, data_dir))
    return assessed.agg(
        *[count.alias(name) for name, count in outcome_counts().items()]
    )


@job
def bug_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the converted reports by a stable hash into the partitions ``split=train`` and ``split=test``."""
    output = Output.new_run(spark, output_dir, "bug-split")
    metrics = ObservedMetrics(load_or_build_corpus(spark, data_dir), **split_counts())
    saved_reports = output.json_lines(metrics.frame, "reports", partition_by=["split"])
    require_non_empty_split(metrics.result()["rows"])
    output.report("counts", metrics.result())
    return saved_reports
