"""Point-in-time player features for each match: recent form, win streak and head-to-head record.

Matches have ``match_id``, ``circuit``, ``seq``, ``player_1``, ``player_2``, ``target`` and
``decided``; ``seq`` numbers a circuit's matches from 1. Windows are partitioned by blocks of ``seq``
and combined with per-block aggregates, so no window partition holds more than one block of a player's matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.functions.text import or_empty
from siftworks.operators.frames import broadcast_if_small, explode_rows
from siftworks.operators.ordered import with_running_sums

BLOCK_SIZE = 500_000
FORM_MATCHES = 5
NEUTRAL_FORM = 0.5

PLAYER = ("circuit", "player")
# A record summarizes a player's consecutive matches: the number of decided matches, the latest
# results as a string of W and L, and the number of wins since the last loss.
RECORD = ("n_decided", "recent", "streak")


def block_index(block_size: int) -> Column:
    """Return the zero-based index of the block that contains a match."""
    return F.floor((F.col("seq") - 1) / block_size)


def recent_win_rate(recent_results: Column) -> Column:
    """Return the win rate of a W/L result string, or ``NEUTRAL_FORM`` if there are no results."""
    wins = F.length(F.replace(recent_results, F.lit("L")))
    return F.coalesce(F.try_divide(wins, F.length(recent_results)), F.lit(NEUTRAL_FORM))


def compute_form_and_streak(
    matches: DataFrame,
    initial_records: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute both players' form and win streak before each match.

    ``initial_records`` holds the players' records from before the first of these matches.
    """
    appearances = _with_prior_record(
        _explode_player_appearances(matches, block_size),
        [*PLAYER, "block"],
        "seq",
        "before",
    )
    carryover_matches = (
        _filter_multi_block_circuits(matches, block_size)
        if initial_records is None
        else matches
    )
    if carryover_matches is not None:
        carryover_records = (
            _with_prior_record(
                _aggregate_block_records(
                    _explode_player_appearances(carryover_matches, block_size),
                    initial_records,
                ),
                PLAYER,
                "block",
                "carried",
            )
            .filter(F.col("carried.n_decided") > 0)
            .select(*PLAYER, "block", "carried")
        )
        appearances = appearances.join(carryover_records, [*PLAYER, "block"], "left")
        appearances = appearances.withColumn(
            "before", _merge_records(F.col("carried"), F.col("before"))
        )
    appearances = appearances.select(
        "match_id",
        "side",
        recent_win_rate(F.col("before.recent")).alias("last5"),
        "before.streak",
    )

    def side_value(side: int, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return appearances.groupBy("match_id").agg(
        side_value(1, "last5").alias("p1_last5"),
        side_value(2, "last5").alias("p2_last5"),
        side_value(1, "streak").cast("int").alias("p1_streak"),
        side_value(2, "streak").cast("int").alias("p2_streak"),
        (side_value(1, "last5") - side_value(2, "last5")).alias("form_diff"),
        (side_value(1, "streak") - side_value(2, "streak"))
        .cast("int")
        .alias("streak_diff"),
    )


def compute_final_records(
    matches: DataFrame,
    initial_records: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each player's record after all matches, usable as ``initial_records`` for later matches."""
    block_records = _with_prior_record(
        _aggregate_block_records(
            _explode_player_appearances(matches, block_size), initial_records
        ),
        PLAYER,
        "block",
        "earlier",
    )
    cumulative_record = _merge_records(F.col("earlier"), F.struct(*RECORD))
    return (
        block_records.groupBy(*PLAYER)
        .agg(F.max_by(cumulative_record, "block").alias("last"))
        .select(*PLAYER, "last.*")
    )


def compute_head_to_head(matches: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count each player's wins against their opponent before each match."""
    p1_is_first = F.col("player_1") < F.col("player_2")
    first_won = (F.col("target") == 1) == p1_is_first
    matchups = matches.select(
        "match_id",
        "circuit",
        "seq",
        F.least("player_1", "player_2").alias("first"),
        F.greatest("player_1", "player_2").alias("second"),
        p1_is_first.alias("in_order"),
        (F.col("decided") & first_won).cast("int").alias("first_won"),
        (F.col("decided") & ~first_won).cast("int").alias("second_won"),
    )
    running_wins = with_running_sums(
        matchups,
        ["circuit", "first", "second"],
        ["seq"],
        {"first_wins": F.col("first_won"), "second_wins": F.col("second_won")},
        block=block_index(block_size),
    )
    first_prior_wins = (F.col("first_wins") - F.col("first_won")).cast("int")
    second_prior_wins = (F.col("second_wins") - F.col("second_won")).cast("int")
    p1_wins = F.when(F.col("in_order"), first_prior_wins).otherwise(second_prior_wins)
    p2_wins = F.when(F.col("in_order"), second_prior_wins).otherwise(first_prior_wins)
    return running_wins.select(
        "match_id",
        p1_wins.alias("h2h_p1_wins"),
        p2_wins.alias("h2h_p2_wins"),
        (p1_wins - p2_wins).alias("h2h_diff"),
    )


def _filter_multi_block_circuits(
    matches: DataFrame, block_size: int
) -> DataFrame | None:
    """Return the matches of circuits that span multiple blocks, or None if there are none."""
    circuits = matches.filter(F.col("seq") == block_size + 1).select("circuit")
    return (
        None
        if circuits.count() == 0
        else matches.join(broadcast_if_small(circuits), "circuit", "left_semi")
    )


def _explode_player_appearances(matches: DataFrame, block_size: int) -> DataFrame:
    """Explode each match into one row per player, with their record for that match only."""
    decided, won = F.col("decided"), F.col("won")
    player_rows = explode_rows(
        {"side": 1, "player": F.col("player_1"), "won": F.col("target") == 1},
        {"side": 2, "player": F.col("player_2"), "won": F.col("target") == 0},
    )
    return matches.select("match_id", "circuit", "seq", "decided", player_rows).select(
        "match_id",
        "side",
        *PLAYER,
        "seq",
        block_index(block_size).alias("block"),
        decided.cast("long").alias("n_decided"),
        F.when(~decided, "").when(won, "W").otherwise("L").alias("recent"),
        (decided & won).cast("long").alias("streak"),
    )


def _aggregate_block_records(
    appearances: DataFrame, initial_records: DataFrame | None
) -> DataFrame:
    """Aggregate to one record per player and block, adding ``initial_records`` as block -1."""
    ordered_results = F.sort_array(F.collect_list(F.struct("seq", "recent"))).getField(
        "recent"
    )
    results = F.col("results")
    records = (
        appearances.groupBy(*PLAYER, "block")
        .agg(F.array_join(ordered_results, "").alias("results"))
        .select(
            *PLAYER,
            "block",
            F.length(results).cast("long").alias("n_decided"),
            F.right(results, F.lit(FORM_MATCHES)).alias("recent"),
            F.length(F.substring_index(results, "L", -1)).cast("long").alias("streak"),
        )
    )
    if initial_records is None:
        return records
    return records.unionByName(
        initial_records.select(*PLAYER, F.lit(-1).alias("block"), *RECORD)
    )


def _with_prior_record(
    records: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a struct column ``output_col`` with the record over all preceding rows in the group."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    n_decided = F.col("n_decided")
    streak = F.col("streak")
    n_prior = F.col("_n_earlier")
    last_loss_position = F.max(
        F.when(streak < n_decided, n_prior + n_decided - streak)
    ).over(prior_window)
    # IGNORE NULLS lets lag skip any number of undecided matches.
    lagged_results = [
        F.expr(f"lag(_results, {offset}) IGNORE NULLS").over(window)
        for offset in range(FORM_MATCHES, 0, -1)
    ]
    prior_record = F.struct(
        n_prior.alias("n_decided"),
        F.right("_lately", F.lit(FORM_MATCHES)).alias("recent"),
        (n_prior - F.coalesce("_last_loss", F.lit(0))).alias("streak"),
    )
    return (
        records.withColumn("_results", F.when(n_decided > 0, F.col("recent")))
        .withColumns(
            {
                "_n_earlier": F.coalesce(F.sum(n_decided).over(prior_window), F.lit(0)),
                "_lately": F.concat_ws("", *lagged_results),
            }
        )
        .withColumn("_last_loss", last_loss_position)
        .select(*records.columns, prior_record.alias(output_col))
    )


def _merge_records(earlier: Column, later: Column) -> Column:
    """Merge the records of two consecutive ranges of matches; ``earlier`` may be null."""
    streak_continues = later.streak == later.n_decided
    return F.struct(
        (F.coalesce(earlier.n_decided, F.lit(0)) + later.n_decided).alias("n_decided"),
        F.right(
            F.concat(or_empty(earlier.recent), later.recent), F.lit(FORM_MATCHES)
        ).alias("recent"),
        (
            F.coalesce(F.when(streak_continues, earlier.streak), F.lit(0))
            + later.streak
        ).alias("streak"),
    )
