"""Bootstrap confidence intervals that avoid O(rows * resamples) cost.

Spark aggregates the evaluation rows into bins of nearly equal score. Each resample then draws
a Poisson count per bin and class, which is equivalent to a Poisson weight per row.
Bins are based on the log-odds of the score and of its rank within each class. They narrow to single
scores in the tails, where rare errors dominate the metrics. There are only a few thousand bins at
any row count, because each of these scales grows logarithmically with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftworks.functions.hashing import DEFAULT_SEED
from siftworks.functions.stats import clip_probability
from siftworks.operators.probability import (
    concordant_pair_count,
    threshold_metric_terms,
    count_by_threshold,
)

RESOLUTION = 16

_RESULT = "metric string, n bigint, estimate double, boot_mean double, ci_low double, ci_high double"


def bootstrap_intervals(
    scored_df: DataFrame,
    keys: Sequence[str],
    *,
    resamples: int = 2000,
    confidence: float = 0.95,
    resolution: int = RESOLUTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute exact log-loss, AUC, accuracy and Brier score with percentile intervals (four rows per group).

    Resamples missing a class are skipped; the intervals are null if none remain. ``resolution`` is the
    number of bins per unit of log-odds; a high value gives every distinct score its own bin.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    metric_terms = threshold_metric_terms()
    bins_df = (
        count_by_threshold(scored_df, keys)
        .groupBy(*keys, _score_bin(resolution).alias("cell"))
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(concordant_pair_count()).alias("concordant"),
            *[
                F.sum(positives * pair[0]).alias(f"{name}_positive")
                for name, pair in metric_terms.items()
            ],
            *[
                F.sum(negatives * pair[1]).alias(f"{name}_negative")
                for name, pair in metric_terms.items()
            ],
        )
    )
    mean_metrics = list(metric_terms)
    key_names = list(keys)

    def compute_intervals(group: pd.DataFrame) -> pd.DataFrame:
        result = _resample(
            group.sort_values("cell"), mean_metrics, resamples, confidence, seed
        )
        return result.assign(**{key: group[key].iloc[0] for key in key_names})

    schema = StructType(
        bins_df.select(*keys).schema.fields + StructType.fromDDL(_RESULT).fields
    )
    return bins_df.groupBy(*keys).applyInPandas(compute_intervals, schema)


def _score_bin(resolution: int) -> Column:
    """Return a bin index that is non-decreasing as the score decreases and changes at the decision threshold."""

    def quantize_log_odds(value: Column, complement: Column) -> Column:
        return F.floor(resolution * F.log(value / complement))

    prob = clip_probability(F.col("prob"))
    bin_index = -quantize_log_odds(prob, 1 - prob)
    for cumulative_col, count_col in (("tp", "positives"), ("fp", "negatives")):
        for rank in (F.col(cumulative_col), F.col(cumulative_col) - F.col(count_col)):
            bin_index += quantize_log_odds(
                rank + 0.5, F.col(f"{cumulative_col}_total") - rank + 0.5
            )
    return bin_index


def _resample(
    bins: pd.DataFrame,
    mean_metrics: list[str],
    resamples: int,
    confidence: float,
    seed: int,
) -> pd.DataFrame:
    positives = bins["positives"].to_numpy()
    negatives = bins["negatives"].to_numpy()
    n = int(positives.sum() + negatives.sum())
    rng = np.random.default_rng(seed)
    sampled_positives = rng.poisson(positives, (resamples, len(bins))).astype(float)
    sampled_negatives = rng.poisson(negatives, (resamples, len(bins))).astype(float)
    has_both_classes = sampled_positives.any(axis=1) & sampled_negatives.any(axis=1)
    sampled_positives = sampled_positives[has_both_classes]
    sampled_negatives = sampled_negatives[has_both_classes]
    sample_sizes = sampled_positives.sum(axis=1) + sampled_negatives.sum(axis=1)

    estimates = {"auc": np.nan}
    replicates = {"auc": np.empty(0)}
    for name in mean_metrics:
        positive_sums = bins[f"{name}_positive"].to_numpy()
        negative_sums = bins[f"{name}_negative"].to_numpy()
        estimates[name] = (positive_sums.sum() + negative_sums.sum()) / n
        replicates[name] = (
            sampled_positives @ (positive_sums / np.maximum(positives, 1))
            + sampled_negatives @ (negative_sums / np.maximum(negatives, 1))
        ) / sample_sizes
    if positives.any() and negatives.any():
        estimates["auc"] = bins["concordant"].sum() / positives.sum() / negatives.sum()
        # Rows in the same bin count as ties in a resample; the offset corrects for their known order.
        offset = estimates["auc"] - _auc(
            positives.astype(float), negatives.astype(float)
        )
        replicates["auc"] = np.clip(
            _auc(sampled_positives, sampled_negatives) + offset, 0, 1
        )

    tail = (1 - confidence) / 2
    rows = [
        (
            (
                name,
                n,
                estimates[name],
                values.mean(),
                *np.quantile(values, [tail, 1 - tail]),
            )
            if len(values)
            else (name, n, estimates[name], np.nan, np.nan, np.nan)
        )
        for name, values in replicates.items()
    ]
    return pd.DataFrame(
        rows, columns=["metric", "n", "estimate", "boot_mean", "ci_low", "ci_high"]
    )


def _auc(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Compute AUC from per-bin class counts, sorted by descending score along the last axis."""
    positives_above = np.cumsum(positives, axis=-1) - positives / 2
    return (
        (negatives * positives_above).sum(axis=-1)
        / positives.sum(axis=-1)
        / negatives.sum(axis=-1)
    )
