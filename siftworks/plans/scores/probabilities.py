"""Jobs that evaluate binary classifier probabilities. A run is keyed by task, model and run number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.hashing import DEFAULT_SEED
from siftworks.operators import probability
from siftworks.operators.bootstrap import RESOLUTION, bootstrap_intervals
from siftworks.operators.classification import binary_summary, class_report
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

RUN_KEYS = ("task", "model_name", "run_no")
# A mean probability within this tolerance of the threshold is treated as equal to it.
TIE_TOLERANCE = 1e-12

_EXAMPLE_KEYS = ("task", "run_no", "example_id")


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores whose probability is in [0, 1]."""
    return read_table(spark, data_dir, "model_scores").filter(
        F.col("prob").between(0.0, 1.0)
    )


def read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores with a valid probability and a ground-truth label of 0 or 1."""
    return read_valid_scores(spark, data_dir).filter(F.col("truth").isin(0, 1))


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score (highest ``score_id``) for each example in each run."""
    return scores.groupBy(*_EXAMPLE_KEYS, "model_name").agg(
        F.max("score_id").alias("score_id"),
        *[F.max_by(name, "score_id").alias(name) for name in ("prob", "truth")],
    )


@job
def score_probability_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, log loss, Brier score, ROC AUC and average precision for each run."""
    metrics = probability.probability_metrics(
        read_binary_scores(spark, data_dir), RUN_KEYS
    )
    return Output.new_run(spark, output_dir, "score-metrics").json_lines(
        metrics, "metrics"
    )


@job
def score_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points of the ROC and precision-recall curves for each run."""
    return probability.compute_roc_pr_curves(
        read_binary_scores(spark, data_dir), RUN_KEYS
    )


@job
def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies in ten equal-width bins, for each run."""
    return probability.compute_calibration_bins(
        read_binary_scores(spark, data_dir), RUN_KEYS
    )


@job
def score_bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 2000,
    resolution: int = RESOLUTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's metrics.

    Nearly equal scores are binned and resampled together, with ``resolution`` bins per unit of log-odds.
    """
    scores = read_binary_scores(spark, data_dir)
    return bootstrap_intervals(
        scores, RUN_KEYS, resamples=resamples, resolution=resolution, seed=seed
    )


@job
def score_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on shared examples, per task and run number, by correlation and McNemar's test."""
    prediction = F.struct(
        "model_name",
        "prob",
        probability.is_correct(F.col("prob"), F.col("truth")).alias("right"),
    )
    # Each example has one prediction per model, so the collected arrays are bounded by the number of models.
    predictions_by_example = (
        get_latest_scores(read_binary_scores(spark, data_dir))
        .groupBy(*_EXAMPLE_KEYS)
        .agg(F.sort_array(F.collect_list(prediction)).alias("verdicts"))
    )
    remaining_predictions = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    a, b = F.col("a"), F.col("b")
    pair_stats = (
        predictions_by_example.select("*", F.posexplode("verdicts").alias("place", "a"))
        .select("task", "run_no", "a", F.explode(remaining_predictions).alias("b"))
        .groupBy(
            "task",
            "run_no",
            a.model_name.alias("model_a"),
            b.model_name.alias("model_b"),
        )
        .agg(
            F.count("*").alias("n"),
            probability.correlation(a.prob, b.prob).alias("correlation"),
            F.count_if(a["right"] & ~b["right"]).alias("only_a_right"),
            F.count_if(b["right"] & ~a["right"]).alias("only_b_right"),
        )
    )
    return probability.with_mcnemar(pair_stats, "only_a_right", "only_b_right")


@job
def score_soft_vote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensemble each task's models by averaging their probabilities, and write a classification report."""
    votes = (
        get_latest_scores(read_valid_scores(spark, data_dir))
        .groupBy(*_EXAMPLE_KEYS)
        .agg(
            F.count("*").cast("int").alias("n_models"),
            F.avg("prob").alias("mean_prob"),
            (F.avg("prob") - probability.DECISION_THRESHOLD > TIE_TOLERANCE)
            .cast("int")
            .alias("predicted"),
            F.max_by("truth", "score_id").alias("truth"),
        )
    )
    output = Output.new_run(spark, output_dir, "soft-vote")
    votes = output.parquet(votes, "votes")
    output.json_lines(
        class_report(votes.filter(F.col("truth").isin(0, 1)), ["task", "run_no"]),
        "class_report",
    )
    return votes


@job
def metric_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the test metrics from each model's latest run into the metric registry.

    The registry in ``output_dir`` is created if missing, and models absent from the input are retained.
    A late-arriving older run does not overwrite a newer one.
    """
    predicted = (F.col("prob") > probability.DECISION_THRESHOLD).cast("int")
    run_metrics = binary_summary(
        read_binary_scores(spark, data_dir).withColumn("predicted", predicted), RUN_KEYS
    )
    registry = CommitStore(spark, Output(spark, output_dir, "metric-registry").folder)
    return registry.upsert(
        "registry", run_metrics, ["task", "model_name"], newest_by=["run_no"]
    )
