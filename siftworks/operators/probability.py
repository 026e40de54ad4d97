"""Binary classification metrics for predicted probabilities. Inputs have ``truth`` (0 or 1) and ``prob``.

Rows are first aggregated by distinct probability, so ties add no extra work. Cumulative counts
for the curves are computed in blocks, so a large evaluation does not run in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.functions.stats import chi_squared_tail, clip_probability
from siftworks.operators.ordered import with_running_sums

METRICS = ("log_loss", "auc", "accuracy", "brier")
DECISION_THRESHOLD = 0.5
MIN_P_VALUE = 1e-10


def is_correct(prob: Column, label: Column) -> Column:
    """Return whether the predicted class (1 if ``prob`` is at least 0.5) matches the label."""
    return (prob >= DECISION_THRESHOLD) == (label == 1)


def count_by_threshold(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` for each distinct ``prob``.

    ``tp`` and ``fp`` count the rows at or above that threshold; ``tp_total`` and ``fp_total`` are group totals.
    """
    label_counts = predictions.groupBy(*keys, "prob").agg(
        F.count_if(F.col("truth") == 1).alias("positives"),
        F.count_if(F.col("truth") == 0).alias("negatives"),
    )
    sum_exprs = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_sums(
        label_counts, keys, [F.desc("prob")], sum_exprs, totals=True
    )


def threshold_metric_terms() -> dict[str, tuple[Column, Column]]:
    """Return the contributions of a positive and a negative row to each row-averaged metric."""
    prob = F.col("prob")
    clipped_prob = clip_probability(prob)
    prediction = (prob >= DECISION_THRESHOLD).cast("double")
    return {
        "accuracy": (prediction, 1 - prediction),
        "log_loss": (-F.log(clipped_prob), -F.log(1 - clipped_prob)),
        "brier": ((1 - prob) ** 2, prob**2),
    }


def concordant_pair_count() -> Column:
    """Count the pairs in which a negative at this threshold scores below a positive; ties count as half."""
    return F.col("negatives") * (F.col("tp") - F.col("positives") / 2)


def compute_roc_pr_curves(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall curves at every distinct threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    return count_by_threshold(predictions, keys).select(
        *keys,
        F.col("prob").alias("threshold"),
        tp,
        fp,
        F.try_divide(tp, "tp_total").alias("tpr"),
        F.try_divide(fp, "fp_total").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def probability_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, log loss and Brier score, plus AUC and average precision if both classes are present."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    n = F.sum(positives + negatives)
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    mean_metrics = [
        (F.sum(positives * positive_term + negatives * negative_term) / n).alias(name)
        for name, (positive_term, negative_term) in threshold_metric_terms().items()
    ]
    return (
        count_by_threshold(predictions, keys)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            n_positive.alias("n_positive"),
            *mean_metrics,
            F.when(
                has_both_classes,
                F.sum(concordant_pair_count()) / n_positive / n_negative,
            ).alias("auc"),
            F.when(has_both_classes, F.sum(positives * precision) / n_positive).alias(
                "average_precision"
            ),
        )
    )


def probability_bin(prob: Column, n_bins: int = 10) -> Column:
    """Return the zero-based bin index of a probability, using equal-width, right-closed bins."""
    return sum((prob > edge / n_bins).cast("int") for edge in range(1, n_bins))


def compute_calibration_bins(
    predictions: DataFrame, keys: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in equal-width bins."""
    return predictions.groupBy(
        *keys, probability_bin(F.col("prob"), n_bins).alias("bin_no")
    ).agg(
        F.count("*").alias("n"),
        F.avg("prob").alias("mean_prob"),
        F.avg("truth").alias("positive_share"),
    )


def correlation(a: Column, b: Column) -> Column:
    """Return an aggregate expression for Pearson correlation, which is null if either column is constant."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def with_mcnemar(counts: DataFrame, only_a_col: str, only_b_col: str) -> DataFrame:
    """Add ``chi2`` and ``p_value`` from McNemar's test with continuity correction.

    ``only_a_col`` and ``only_b_col`` count the examples that only model A or only model B classifies correctly.
    """
    b, c = F.col(only_a_col), F.col(only_b_col)
    chi2 = F.when(b + c == 0, 0.0).otherwise((F.abs(b - c) - 1) ** 2 / (b + c))
    result_df = counts.withColumn("chi2", chi2).withColumn(
        "p_value", chi_squared_tail(F.col("chi2"))
    )
    p_value = F.col("p_value")
    return result_df.withColumn(
        "p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )
