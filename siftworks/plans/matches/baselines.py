"""Baselines that need no training and serve as lower and upper benchmarks for the match models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.functions.stats import is_finite
from siftworks.operators.probability import probability_metrics
from siftworks.plans.matches.features import parse_matches, split_for_year
from siftworks.sources.matches import read_matches

# Win probabilities that the rank baseline assigns to the better-ranked and worse-ranked player.
FAVOURITE_PROBABILITY = 0.65
UNDERDOG_PROBABILITY = 0.35


def is_rank_rule_correct(rank_diff: Column, target: Column) -> Column:
    """Check whether the rank baseline predicted the winner; equal ranks predict player 2."""
    return (rank_diff > 0) == (target == 1)


def _metrics_by_split(matches: DataFrame, target: Column, prob: Column) -> DataFrame:
    split = split_for_year(F.year("match_date")).alias("split")
    scored = matches.select(split, target.alias("truth"), prob.alias("prob")).dropna(
        subset="split"
    )
    return probability_metrics(scored, ["split"]).select(
        "split", "n", "accuracy", "auc", "log_loss", "brier"
    )


@job
def match_rank_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-split metrics for the baseline that predicts the better-ranked player wins."""
    rank_diff = F.col("rank_diff")
    matches_with_ranks = parse_matches(read_matches(spark, source)).filter(
        rank_diff.isNotNull()
    )
    prob = (
        F.when(rank_diff > 0, FAVOURITE_PROBABILITY)
        .when(rank_diff < 0, UNDERDOG_PROBABILITY)
        .otherwise(0.5)
    )
    # The metrics treat a probability of 0.5 as class 1, but the baseline predicts player 2 on ties.
    # Making player 2 the positive class aligns the two and leaves the other metrics unchanged.
    return _metrics_by_split(matches_with_ranks, 1 - F.col("target"), 1 - prob)


@job
def match_odds_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-split metrics for the win probabilities implied by bookmaker odds.

    Odds are not model features, so this shows how much market information the models lack. Only matches
    with both decimal odds above 1 are included; the bookmaker's margin is removed proportionally.
    """
    odd_1, odd_2 = (text.plain_decimal(text.trim(name)) for name in ("odd_1", "odd_2"))
    matches = parse_matches(read_matches(spark, source), "odd_1", "odd_2")
    matches_with_odds = matches.filter(
        (odd_1 > 1) & (odd_2 > 1) & is_finite(odd_1 + odd_2)
    )
    return _metrics_by_split(
        matches_with_odds, F.col("target"), odd_2 / (odd_1 + odd_2)
    )
