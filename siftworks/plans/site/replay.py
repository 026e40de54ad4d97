"""Apply an action log to stored tables in batches, exactly once and in event order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.operators.frames import empty, fetch, materialize_counted
from siftworks.session import run_concurrently
from siftworks.sources.commits import CommitStore, CommitMetadata
from siftworks.sources.keyed_tables import KeyedTable
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

log = logging.getLogger("siftworks")

DEFAULT_BATCHES = 3

_ACTIONS = "actions"


@dataclass(frozen=True)
class StoredTables:
    """The table state after the committed batches; all tables are empty before the first commit."""

    store: CommitStore
    facts: CommitMetadata

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StoredTables:
        """Load the tables as of the latest commit in ``folder``."""
        store = CommitStore(spark, folder)
        return cls(store, store.facts())

    def table(self, name: str, schema: str, key: str) -> KeyedTable:
        """Return a keyed table to which each batch writes only the affected rows."""
        return KeyedTable(
            self.store, self.store.latest() if self.facts else None, name, schema, [key]
        )

    def log(self, name: str, schema: str) -> DataFrame:
        """Read an append-only table."""
        if not self.facts:
            return empty(self.store.spark, schema)
        return self.store.appended(name, schema, since=self.facts["first_commit"])


MergeFunction = Callable[[StoredTables, DataFrame, Output], CommitMetadata]


def position(ts: Column | str = "ts", action_id: Column | str = "action_id") -> Column:
    """Build the sort key that orders actions by timestamp, then by id."""
    return F.named_struct(F.lit("ts"), ts, F.lit("action_id"), action_id)


def read_actions(
    spark: SparkSession, data_dir: str, action_types: Sequence[str], *columns: str
) -> DataFrame:
    """Read logged actions of the given types, selecting their id, timestamp, type and ``columns``."""
    actions = read_table(spark, data_dir, "site_actions").filter(
        F.col("action_type").isin(*action_types)
    )
    return actions.select("action_id", "ts", "action_type", *columns)


def replay(
    actions: DataFrame,
    folder: str,
    merge: MergeFunction,
    num_batches: int = DEFAULT_BATCHES,
) -> StoredTables:
    """Apply new actions to the tables in ``folder``, splitting them into ``num_batches`` time intervals.

    ``merge`` writes a batch's table updates. Its output, the batch's actions and the watermark are committed
    atomically, so an interrupted run resumes after the last committed batch. ``actions`` may be the full log, a
    pruned log or only new entries: actions already applied are skipped by id. The tables are rebuilt only if
    a new action precedes the watermark, in which case the stored and new actions are replayed in one commit.
    """
    tables = StoredTables.read(actions.sparkSession, folder)
    applied = tables.log(_ACTIONS, actions.schema.toDDL())
    new_actions = actions.dropDuplicates(["action_id"]).join(
        applied.select("action_id"), "action_id", "left_anti"
    )
    pending, counts = materialize_counted(
        new_actions, late=F.count_if(~_is_after_watermark(tables.facts.get("reached")))
    )
    if counts["late"]:
        log.warning(
            "%d late actions precede those already applied in %s; rebuilding.",
            counts["late"],
            folder,
        )
        tables, pending, num_batches = (
            StoredTables(tables.store, {}),
            pending.unionByName(applied),
            1,
        )

    for batch_info in _plan_batches(pending, num_batches):
        batch = pending.filter(
            _is_after_watermark(tables.facts.get("reached"))
            & ~_is_after_watermark(batch_info["reached"])
        )
        progress = {
            "reached": batch_info["reached"],
            "applied": tables.facts.get("applied", 0) + batch_info["count"],
            "first_commit": tables.facts.get(
                "first_commit", tables.store.next_number()
            ),
        }
        tables.store.commit(
            lambda output: {**_apply_batch(merge, tables, batch, output), **progress}
        )
        tables = StoredTables.read(actions.sparkSession, folder)
        log.info("%s: %s", folder, tables.facts)
    return tables


def _apply_batch(
    merge: MergeFunction, tables: StoredTables, batch: DataFrame, output: Output
) -> CommitMetadata:
    steps = [
        lambda: merge(tables, batch, output),
        lambda: output.parquet(batch, _ACTIONS),
    ]
    return run_concurrently(output.spark, steps)[0]


def _is_after_watermark(watermark: dict | None) -> Column:
    if watermark is None:
        return F.lit(True)
    ts = F.col("ts")
    watermark_ts = F.lit(watermark["ts"]).cast("timestamp_ntz")
    return (ts > watermark_ts) | (
        (ts == watermark_ts) & (F.col("action_id") > watermark["action_id"])
    )


def _plan_batches(pending: DataFrame, num_batches: int) -> list[dict]:
    """Split actions into equal time intervals and return the ``count`` and watermark (``reached``) of each."""
    min_ts, max_ts = pending.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is None:
        return []
    elapsed = F.timestamp_diff(
        "SECOND", F.lit(min_ts.isoformat()).cast("timestamp_ntz"), "ts"
    )
    batch_index = F.floor(
        elapsed / ((max_ts - min_ts).total_seconds() + 1) * num_batches
    )
    max_position = F.max(position())
    watermark = position(max_position.ts.cast("string"), max_position.action_id)
    batches = pending.groupBy(batch_index.alias("span")).agg(
        F.count("*").alias("count"), watermark.alias("reached")
    )
    return sorted(fetch(batches, "batches"), key=lambda row: row["span"])
