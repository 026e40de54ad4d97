"""Jobs that evaluate predicted classes, decoded from logits or from a probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.stats import is_finite, array_argmax, max_softmax
from siftworks.operators import classification
from siftworks.operators.frames import with_columns_once, materialize_counted
from siftworks.operators.probability import DECISION_THRESHOLD
from siftworks.plans.scores.probabilities import RUN_KEYS, TIE_TOLERANCE
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table


def decode(scores: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` from logits, falling back to ``prob``; drop rows where neither is valid."""
    logits, prob = F.col("logits"), F.col("prob")
    flagged = with_columns_once(
        scores, has_logits=(F.size(logits) > 0) & F.forall(logits, is_finite)
    )
    has_logits = F.col("has_logits")
    is_positive = prob > DECISION_THRESHOLD
    return flagged.filter(has_logits | prob.between(0.0, 1.0)).withColumns(
        {
            "predicted": F.when(has_logits, array_argmax(logits)).otherwise(
                is_positive.cast("int")
            ),
            "confidence": F.when(has_logits, max_softmax(logits))
            .when(is_positive, prob)
            .otherwise(1 - prob),
        }
    )


@job
def score_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw model outputs into a predicted class and its confidence."""
    decoded = decode(read_table(spark, data_dir, "model_scores"))
    return decoded.select("score_id", *RUN_KEYS, "truth", "predicted", "confidence")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_decode(spark, data_dir).filter(F.col("truth") >= 0)


@job
def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run, excluding rows with unknown labels."""
    return classification.confusion_matrix(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


@job
def score_class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro, weighted and micro averages, for each run."""
    is_labelled = F.col("truth") >= 0
    counts, row_counts = materialize_counted(
        classification.confusion_counts(score_decode(spark, data_dir), RUN_KEYS),
        total=F.sum("n"),
        used=F.sum(F.when(is_labelled, F.col("n"))),
    )
    output = Output.new_run(spark, output_dir, "class-report")
    output.report(
        "rows",
        {
            "total": row_counts["total"],
            "used": row_counts["used"],
            "skipped": row_counts["total"] - row_counts["used"],
        },
    )
    return output.json_lines(
        classification.report_of_counts(counts.filter(is_labelled), RUN_KEYS),
        "class_report",
    )


@job
def score_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the model to promote for each task, by macro F1 of each model's latest run.

    The selected models are upserted into ``output_dir``, keyed by task.
    """
    counts = classification.confusion_counts(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )
    run_metrics = (
        classification.class_measures(counts, RUN_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("support").alias("n"),
            F.avg("f1").alias("f1_macro"),
            (F.sum("right") / F.sum("support")).alias("accuracy"),
        )
    )
    task_window = Window.partitionBy("task")
    best_models = (
        run_metrics.withColumn(
            "latest", F.max("run_no").over(Window.partitionBy("task", "model_name"))
        )
        .filter(F.col("run_no") == F.col("latest"))
        .withColumns(
            {
                "n_candidates": F.count("*").over(task_window).cast("int"),
                "top": F.max("f1_macro").over(task_window),
            }
        )
        .filter(F.col("top") - F.col("f1_macro") <= TIE_TOLERANCE)
        .withColumn(
            "place", F.row_number().over(task_window.orderBy(F.desc("model_name")))
        )
        .filter(F.col("place") == 1)
        .drop("latest", "top", "place")
    )
    return CommitStore(spark, Output(spark, output_dir, "best-models").folder).upsert(
        "winners", best_models, ["task"]
    )
