"""Elo ratings, updated per match or per monthly rating period.

A rating depends on all earlier results in its circuit, so history is replayed in sequential batches
(the ``wave`` column). Each batch is one Spark job whose tasks each process a bounded chunk (``piece``)
of one circuit, starting from its players' current ratings. Batch results are written to shared storage,
so no task holds an entire circuit and losing an executor only recomputes one chunk. Circuits run in
parallel. With monthly periods, so do the chunks of a large month, so that mode scales to very long histories.

Matches have the columns listed in :mod:`siftworks.operators.history` plus ``k_factor``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftworks.operators.frames import (
    broadcast_if_small,
    materialize_counted,
    explode_rows,
)
from siftworks.operators.history import BLOCK_SIZE, PLAYER, block_index
from siftworks.session import materialize
from siftworks.sources.output import Output

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0

_MATCH_RESULT_SCHEMA = """
    match_id bigint, circuit string, player_1 string, player_2 string,
    elo_1 double, elo_2 double, expected_1 double, gain double"""
_MONTH_RESULT_SCHEMA = """
    circuit string, player string, month_start date, n_matches bigint,
    rating_before double, gain double"""


def compute_match_ratings(
    matches: DataFrame,
    initial_ratings: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute both pre-match ratings and player 1's expected score and rating ``gain`` for each match.

    ``initial_ratings`` holds each player's ``elo`` from before the first of these matches.
    """
    games = matches.select(
        "match_id",
        "circuit",
        "seq",
        "player_1",
        "player_2",
        "target",
        F.when(F.col("decided"), F.col("k_factor")).otherwise(0.0).alias("stake"),
        block_index(block_size).alias("wave"),
        F.lit(0).alias("piece"),
    )
    last_batch_id = games.agg(F.max("wave")).first()[0] or 0
    return _replay_in_batches(
        games,
        last_batch_id,
        _replay_matches,
        _MATCH_RESULT_SCHEMA,
        match_gains,
        initial_ratings,
    )


def match_gains(rated: DataFrame) -> DataFrame:
    """Explode the output of :func:`compute_match_ratings` into one rating gain per player and match."""
    player_rows = explode_rows(
        {"player": F.col("player_1"), "gain": F.col("gain")},
        {"player": F.col("player_2"), "gain": -F.col("gain")},
    )
    return rated.select("circuit", player_rows)


def apply_rating_gains(
    initial_ratings: DataFrame | None, gains: DataFrame
) -> DataFrame:
    """Return each player's ``elo`` after adding ``gains`` to ``initial_ratings``."""
    entries = gains.select(*PLAYER, "gain", F.lit(None).cast("double").alias("elo"))
    if initial_ratings is not None:
        entries = entries.unionByName(
            initial_ratings.select(*PLAYER, F.lit(0.0).alias("gain"), "elo")
        )
    elo = F.coalesce(F.max("elo"), F.lit(INITIAL_RATING)) + F.sum("gain")
    return entries.groupBy(*PLAYER).agg(elo.alias("elo"))


def compute_monthly_ratings(
    matches: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each player's rating before and after every month in which they had a decided match."""
    month_start = F.trunc("match_date", "month").alias("month_start")
    matchups = materialize(
        matches.where("decided")
        .groupBy("circuit", month_start, "player_1", "player_2")
        .agg(
            F.count("*").alias("n_matches"),
            F.sum("k_factor").alias("stake"),
            F.sum(F.col("k_factor") * F.col("target")).alias("stake_won"),
        )
    )
    month_batches, metrics = materialize_counted(
        _assign_month_batches(matchups, block_size), last_wave=F.max("wave")
    )
    games = matchups.join(
        broadcast_if_small(month_batches), ["circuit", "month_start"]
    ).withColumn("piece", F.pmod(F.xxhash64("player_1", "player_2"), F.col("pieces")))
    results = _replay_in_batches(
        games,
        metrics["last_wave"],
        _replay_months,
        _MONTH_RESULT_SCHEMA,
        lambda df: df,
        None,
    )
    return results.groupBy(*PLAYER, "month_start").agg(
        F.sum("n_matches").alias("n_matches"),
        F.max("rating_before").alias("rating_before"),
        (F.max("rating_before") + F.sum("gain")).alias("rating_after"),
    )


def with_monthly_ratings(matches: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``elo_1`` and ``elo_2``, the players' ratings at the start of each match's month."""
    # Include undecided matches with a K-factor of 0, since their players still need a rating for that month.
    adjusted_matches = matches.withColumns(
        {
            "k_factor": F.col("k_factor") * F.col("decided").cast("int"),
            "decided": F.lit(True),
        }
    )
    monthly_ratings = broadcast_if_small(
        compute_monthly_ratings(adjusted_matches, block_size).select(
            *PLAYER, "month_start", "rating_before"
        )
    )
    matches = matches.withColumn("month_start", F.trunc("match_date", "month"))
    for side in (1, 2):
        join_keys = ["circuit", f"player_{side}", "month_start"]
        matches = matches.join(
            monthly_ratings.toDF(*join_keys, f"elo_{side}"), join_keys
        )
    return matches.drop("month_start")


def _assign_month_batches(matchups: DataFrame, block_size: int) -> DataFrame:
    """Group a circuit's small months into shared batches; a large month gets its own batch, split into chunks."""
    month_window = Window.partitionBy("circuit").orderBy("month_start")
    n_prior_rows = F.sum("count").over(month_window) - F.col("count")
    starts_new_batch = (F.col("pieces") > 1) | (
        F.col("block") != F.lag("block").over(month_window)
    )
    has_prior_month = F.lag("block").over(month_window).isNotNull()
    return (
        matchups.groupBy("circuit", "month_start")
        .count()
        .withColumns(
            {
                "pieces": F.ceil(F.col("count") / block_size),
                "block": F.floor(n_prior_rows / block_size),
            }
        )
        .withColumn("opens_wave", has_prior_month & starts_new_batch)
        .select(
            "circuit",
            "month_start",
            "pieces",
            F.count_if("opens_wave").over(month_window).alias("wave"),
        )
    )


def _replay_in_batches(
    games: DataFrame,
    last_batch_id: int,
    replay: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    extract_gains: Callable[[DataFrame], DataFrame],
    ratings: DataFrame | None,
) -> DataFrame:
    def replay_batch(batch_df: DataFrame) -> DataFrame:
        return (
            _with_start_ratings(batch_df, ratings)
            .groupBy("circuit", "piece")
            .applyInPandas(replay, schema)
        )

    if last_batch_id == 0:
        return replay_batch(games)

    staging = Output(games.sparkSession, label="ratings")
    staged_games = staging.parquet(
        games.hint("rebalance", "wave"), "games", partition_by=["wave"]
    )
    for batch_id in range(last_batch_id + 1):
        batch_results = staging.parquet(
            replay_batch(staged_games.where(F.col("wave") == batch_id)),
            f"played/{batch_id}",
        )
        if batch_id < last_batch_id:
            remaining_circuits = (
                staged_games.where(F.col("wave") == batch_id + 1)
                .select("circuit")
                .distinct()
            )
            ratings = materialize(
                apply_rating_gains(ratings, extract_gains(batch_results)).join(
                    remaining_circuits, "circuit", "left_semi"
                )
            )
    return games.sparkSession.read.schema(schema).parquet(
        staging.path("played"), recursiveFileLookup=True
    )


def _with_start_ratings(games: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Add ``start_1`` and ``start_2``, the players' ratings at the start of the batch."""
    for side in (1, 2):
        player_col = f"player_{side}"
        rating_col = f"start_{side}"
        if ratings is None:
            games = games.withColumn(rating_col, F.lit(INITIAL_RATING))
        else:
            player_ratings = ratings.select(
                "circuit",
                F.col("player").alias(player_col),
                F.col("elo").alias(rating_col),
            )
            games = games.join(player_ratings, ["circuit", player_col], "left").fillna(
                {rating_col: INITIAL_RATING}
            )
    return games


def _expected_score(rating, opponent_rating):
    return 1 / (1 + 10 ** ((opponent_rating - rating) / RATING_SCALE))


def _factorize_players(
    games: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return integer codes for both player columns, plus names and starting ratings indexed by code."""
    codes, names = pd.factorize(np.concatenate([games["player_1"], games["player_2"]]))
    ratings = np.empty(len(names))
    ratings[codes] = np.concatenate([games["start_1"], games["start_2"]])
    return codes[: len(games)], codes[len(games) :], names, ratings


def _replay_matches(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values("seq", ignore_index=True)
    p1_codes, p2_codes, _, initial_ratings = _factorize_players(games)
    ratings, rows = initial_ratings.tolist(), []
    for p1, p2, target, k_factor in zip(
        p1_codes.tolist(), p2_codes.tolist(), games["target"], games["stake"]
    ):
        expected = _expected_score(ratings[p1], ratings[p2])
        gain = k_factor * (target - expected)
        rows.append((ratings[p1], ratings[p2], expected, gain))
        ratings[p1] += gain
        ratings[p2] -= gain
    result = pd.DataFrame(rows, columns=["elo_1", "elo_2", "expected_1", "gain"])
    return games[["match_id", "circuit", "player_1", "player_2"]].join(result)


def _replay_months(games: pd.DataFrame) -> pd.DataFrame:
    p1_codes, p2_codes, names, ratings = _factorize_players(games)
    k_sums, weighted_wins, match_counts = (
        games[name].to_numpy() for name in ("stake", "stake_won", "n_matches")
    )
    monthly_results = []
    for month_start, idx in sorted(games.groupby("month_start").indices.items()):
        gain = weighted_wins[idx] - k_sums[idx] * _expected_score(
            ratings[p1_codes[idx]], ratings[p2_codes[idx]]
        )
        players, inverse_idx = np.unique(
            np.concatenate([p1_codes[idx], p2_codes[idx]]), return_inverse=True
        )
        player_gains = np.bincount(inverse_idx, np.concatenate([gain, -gain]))
        n_matches = np.bincount(inverse_idx, np.tile(match_counts[idx], 2)).astype(
            np.int64
        )
        monthly_results.append(
            (
                names[players],
                np.full(len(players), month_start),
                n_matches,
                ratings[players],
                player_gains,
            )
        )
        ratings[players] += player_gains
    columns = ("player", "month_start", "n_matches", "rating_before", "gain")
    result = pd.DataFrame(
        {
            name: np.concatenate(arrays)
            for name, arrays in zip(columns, zip(*monthly_results))
        }
    )
    return result.assign(circuit=games["circuit"].iloc[0])
