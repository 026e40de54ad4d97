"""Versioned table storage using atomic commits to numbered folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.operators.frames import empty
from siftworks.sources import storage
from siftworks.sources.output import Output

_COMMIT_PREFIX = "commit-"
_METADATA_FILE = "_facts.json"

CommitMetadata = dict[str, Any]


class CommitStore:
    """A folder of commits: ``commit-0000000000``, ``commit-0000000001`` and so on.

    Each commit and its metadata are written to a hidden staging folder, which is renamed on
    completion. Readers therefore see all tables of a commit or none, and an interrupted write
    is never visible. A commit may hold a full snapshot of a table or only the rows to append.
    Old commits are retained until explicitly deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._next: int | None = None

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = storage.list_names(self.spark, self.folder)
        return [
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        ]

    def latest(self) -> int | None:
        """Return the latest version number, or None if there are no commits."""
        next_version = self.next_number()
        return next_version - 1 if next_version else None

    def next_number(self) -> int:
        """Return the version number for the next commit.

        The folder is listed once and then probed, so streaming batches do not slow down as commits accumulate.
        """
        version = (
            max(self.numbers(), default=-1) + 1 if self._next is None else self._next
        )
        while self.has(version):
            version += 1
        self._next = version
        return version

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return storage.exists(self.spark, self.path(version))

    def path(self, version: int, *names: str) -> str:
        """Return the path of a commit, or of a table within it."""
        return storage.join(self.folder, f"{_COMMIT_PREFIX}{version:010d}", *names)

    def facts(self, version: int | None = None) -> CommitMetadata:
        """Return a commit's metadata (the latest by default), or an empty dict if there are no commits."""
        version = self.latest() if version is None else version
        return (
            {}
            if version is None
            else storage.read_json(self.spark, self.path(version, _METADATA_FILE))
        )

    def require_facts(self, description: str) -> CommitMetadata:
        """Return the latest commit's metadata, or raise ``InputError`` naming ``description`` if there is none."""
        if self.latest() is None:
            raise InputError(
                f"The {description} is missing: nothing was stored in {self.folder}."
            )
        return self.facts()

    def commit(
        self,
        write: Callable[[Output], CommitMetadata | None],
        version: int | None = None,
    ) -> int:
        """Call ``write`` on a staging folder, then publish it as ``version`` (the next one by default)."""
        version = self.next_number() if version is None else version
        staging = Output(
            self.spark, storage.join(self.folder, f"_pending-{uuid.uuid4().hex}")
        )
        storage.write_json(
            self.spark, staging.path(_METADATA_FILE), write(staging) or {}
        )
        storage.rename(self.spark, staging.folder, self.path(version))
        return version

    def current(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table from the latest commit; the result is empty if there are no commits."""
        version = self.latest()
        if version is None:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(version, name))

    def appended(
        self, name: str, schema: StructType | str, since: int = 0
    ) -> DataFrame:
        """Read the rows appended to a Parquet table from version ``since`` onwards."""
        paths = self.paths(name, since)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty(self.spark, schema)
        )

    def paths(self, name: str, since: int = 0) -> list[str]:
        """Return a table's paths from version ``since`` onwards, with one path per compacted range of commits."""
        segments, versions, paths = self._segments(name), set(self.numbers()), []
        for segment in segments.numbers():
            version_range = segments.facts(segment)
            if version_range["first"] >= since:
                paths.append(segments.path(segment, name))
                versions -= set(
                    range(version_range["first"], version_range["last"] + 1)
                )
        return paths + [
            self.path(version, name) for version in sorted(versions) if version >= since
        ]

    def compact(self, name: str, since: int = 0) -> int:
        """Compact an append-only table's uncompacted commits into a few files and return the number of commits.

        Readers then use the compacted copy. The original commits are unchanged, so this can run during writes.
        """
        segments = self._segments(name)
        first_version = max(since, segments.facts().get("last", -1) + 1)
        versions = [version for version in self.numbers() if version >= first_version]
        paths = [self.path(version, name) for version in versions]

        def write_segment(output: Output) -> CommitMetadata:
            is_parquet = any(
                file.endswith(".parquet")
                for file in storage.list_names(self.spark, paths[0])
            )
            fmt = "parquet" if is_parquet else "text"
            self.spark.read.format(fmt).load(paths).hint("rebalance").write.format(
                fmt
            ).save(output.path(name))
            return {"first": first_version, "last": versions[-1]}

        if versions:
            segments.commit(write_segment)
        return len(versions)

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``updates`` by ``keys`` and return the updated table.

        With ``newest_by``, keep the row with the highest values in those columns, preferring the new row on ties.
        """
        existing = self.current(name, updates.schema).withColumn(
            "_is_new", F.lit(False)
        )
        candidates = updates.withColumn("_is_new", F.lit(True)).unionByName(existing)
        latest_row = F.max_by(
            F.struct(*updates.columns), F.struct(*newest_by, "_is_new")
        )
        merged = candidates.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")

        def write_snapshot(output: Output) -> None:
            output.parquet(merged, name)

        self.commit(write_snapshot)
        return self.current(name, updates.schema)

    def _segments(self, name: str) -> CommitStore:
        return CommitStore(self.spark, storage.join(self.folder, "compacted", name))
