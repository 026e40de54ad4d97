"""Merge-on-read tables whose commits write only the changed rows.

A commit contains either a full snapshot, in the ``<name>`` directory, or its upserts and deletes, in
``<name>_changes``. A snapshot is written on the first commit and then periodically, which bounds the number of
directories a reader must merge. A batch scans the table, but shuffles and writes only the rows for its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.operators.frames import empty, union_all
from siftworks.operators.lookups import join_lookup
from siftworks.session import materialize
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output

COMMITS_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class KeyedTable:
    """A table with unique, non-null ``keys`` as of a given commit. Empty if ``as_of`` is None."""

    store: CommitStore
    as_of: int | None
    name: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = COMMITS_PER_SNAPSHOT

    def read(self) -> DataFrame:
        """Read all rows."""
        if self.as_of is None:
            return empty(self.store.spark, self.schema)
        return (
            self._snapshot()
            if self._snapshot_at == self.as_of
            else self._merged(self._changes())
        )

    def matching(self, *lookup_dfs: DataFrame) -> DataFrame:
        """Return rows matching any lookup DataFrame on all its columns, which must be immutable for a given key."""
        if self.as_of is None:
            return empty(self.store.spark, self.schema)
        versions_df = _add_version_columns(
            self._snapshot(), self._snapshot_at, True
        ).unionByName(self._changes())
        matched_dfs = (
            join_lookup(
                versions_df, lookup_df.distinct(), lookup_df.columns, "left_semi"
            )
            for lookup_df in lookup_dfs
        )
        return materialize(self._newest(union_all(matched_dfs)))

    def write(
        self,
        pending_commit: Output,
        upserts_df: DataFrame,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Upsert ``upserts_df`` in the next commit, and delete the ``instead_of`` rows whose keys are not in it.

        ``instead_of`` needs only the keys and the lookup columns used with :meth:`matching`.
        """
        upserts_df = upserts_df.select(self._columns)
        if self.as_of is None:
            pending_commit.parquet(upserts_df, self.name)
            return
        changes_df = _add_version_columns(upserts_df, self.as_of + 1, True)
        if instead_of is not None:
            changes_df = changes_df.unionByName(
                _add_version_columns(instead_of, self.as_of + 1, False),
                allowMissingColumns=True,
            )
        if self.as_of + 1 - self._snapshot_at < self.snapshot_every:
            pending_commit.parquet(changes_df, f"{self.name}_changes")
        else:
            pending_commit.parquet(
                self._merged(materialize(changes_df).unionByName(self._changes())),
                self.name,
            )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _snapshot_at(self) -> int:
        for commit in range(self.as_of, -1, -1):
            if storage.exists(self.store.spark, self.store.path(commit, self.name)):
                return commit
        raise InputError(
            f"No commit in {self.store.folder} holds the whole table {self.name}."
        )

    def _snapshot(self) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(
            self.store.path(self._snapshot_at, self.name)
        )

    def _changes(self) -> DataFrame:
        spark = self.store.spark
        schema = f"{self.schema}, _commit bigint, _is_live boolean"
        commits = range(self._snapshot_at + 1, self.as_of + 1)
        paths = [self.store.path(commit, f"{self.name}_changes") for commit in commits]
        return (
            spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            self._snapshot(), changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_version = F.max_by(
            F.struct(*self._columns, "_is_live"), F.struct("_commit", "_is_live")
        ).alias("_row")
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_version)
            .select("_row.*")
            .filter("_is_live")
            .drop("_is_live")
        )


def _add_version_columns(df: DataFrame, commit: int, is_live: bool) -> DataFrame:
    return df.withColumns(
        {"_commit": F.lit(commit).cast("long"), "_is_live": F.lit(is_live)}
    )
