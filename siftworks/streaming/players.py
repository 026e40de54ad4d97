"""Live player ratings, form and streaks from a stream of match results.

Player state is stored in a table. Each micro-batch upserts the rows of the affected players, reusing the
batch jobs' operators. A stateful streaming operator would have to hold an entire circuit under one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.operators import history, ratings
from siftworks.operators.frames import materialize_counted
from siftworks.operators.history import PLAYER
from siftworks.operators.lookups import join_lookup
from siftworks.plans.matches.features import with_match_sequence, parse_matches
from siftworks.session import run_concurrently, map_concurrently, materialize
from siftworks.sources.commits import CommitStore, CommitMetadata
from siftworks.sources.keyed_tables import KeyedTable
from siftworks.sources.output import Output
from siftworks.sources.tables import stream_table
from siftworks.streaming.runner import TriggerConfig, run

_PLAYERS_SCHEMA = """
    circuit string, player string, n_decided bigint, recent string, streak bigint, elo double,
    last_date date"""
_WATERMARKS_SCHEMA = "circuit string, reached struct<match_date: date, is_unnamed: boolean, tournament: string, match_id: bigint>"


def _open_players_table(store: CommitStore) -> KeyedTable:
    return KeyedTable(store, store.latest(), "players", _PLAYERS_SCHEMA, PLAYER)


def _place() -> Column:
    """Return the sort key that defines the playing order of matches within a circuit."""
    return F.struct(
        "match_date",
        F.col("tournament").isNull().alias("is_unnamed"),
        "tournament",
        "match_id",
    )


def _filter_late_matches(
    batch: DataFrame, store: CommitStore, pending: Output
) -> tuple[DataFrame, int]:
    """Quarantine late matches and advance each circuit's watermark; return the on-time matches and the late count."""
    watermarks = store.current("circuits", _WATERMARKS_SCHEMA)
    joined = join_lookup(
        batch.dropDuplicates(["match_id"]), watermarks, "circuit", "left"
    )
    flagged, counts = materialize_counted(
        joined.withColumn("is_stale", (_place() <= F.col("reached")).eqNullSafe(True)),
        stale=F.count_if("is_stale"),
    )
    watermark_candidates = flagged.select(
        "circuit", _place().alias("reached")
    ).unionByName(watermarks)
    tables = {
        "circuits": watermark_candidates.groupBy("circuit").agg(
            F.max("reached").alias("reached")
        ),
        "quarantine": flagged.filter("is_stale").select(batch.columns),
    }
    map_concurrently(
        pending.spark, lambda name: pending.parquet(tables[name], name), tables
    )
    return flagged.filter(~F.col("is_stale")), counts["stale"]


def _apply_results(
    batch: DataFrame, store: CommitStore, pending: Output
) -> CommitMetadata:
    on_time_matches, n_late = _filter_late_matches(batch, store, pending)
    matches = with_match_sequence(
        on_time_matches, ("player_1", "player_2", "target", "decided", "k_factor")
    )
    table = _open_players_table(store)
    player = F.explode(F.array("player_1", "player_2")).alias("player")
    previous_state = table.matching(on_time_matches.select("circuit", player))
    match_ratings, form, records = run_concurrently(
        pending.spark,
        [
            lambda: materialize(ratings.compute_match_ratings(matches, previous_state)),
            lambda: materialize(
                history.compute_form_and_streak(matches, previous_state)
            ),
            lambda: materialize(history.compute_final_records(matches, previous_state)),
        ],
    )
    last_dates = (
        matches.select("circuit", player, F.col("match_date").alias("last_date"))
        .unionByName(previous_state.select(*PLAYER, "last_date"))
        .groupBy(*PLAYER)
        .agg(F.max("last_date").alias("last_date"))
    )
    elo = ratings.apply_rating_gains(previous_state, ratings.match_gains(match_ratings))
    players = records.join(elo, list(PLAYER)).join(last_dates, list(PLAYER))
    run_concurrently(
        pending.spark,
        [
            lambda: pending.parquet(
                match_ratings.drop("gain").join(form, "match_id"), "before_matches"
            ),
            lambda: table.write(pending, players),
        ],
    )
    return {"quarantined": n_late}


@job
def player_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(files_per_batch=None),
) -> DataFrame:
    """Keep every player's rating, form and streak up to date as files are added to ``match_results``.

    A circuit's matches must arrive in playing order across micro-batches, but may be in any order within
    one. Replayed or late matches leave the state unchanged and are written to the commit's
    ``quarantine`` table. Each commit also appends both players' pre-match state for each of its matches.
    """
    stream = stream_table(
        spark, data_dir, "match_results", files_per_batch=pace.files_per_batch
    )
    store = run(
        parse_matches(stream),
        Output(spark, output_dir, "player-state"),
        _apply_results,
        pace,
    )
    players = (
        _open_players_table(store)
        .read()
        .withColumn("last5", history.recent_win_rate(F.col("recent")))
    )
    return players.select(
        *PLAYER, "n_decided", "elo", "last5", F.col("streak").cast("int"), "last_date"
    )
