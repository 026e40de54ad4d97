"""Maintenance jobs that keep reads fast on the commit stores of long-running jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftworks.catalog import job
from siftworks.operators.frames import small_frame
from siftworks.sources.commits import CommitStore


@job
def log_compaction(spark: SparkSession, store_dir: str, *, table: str) -> DataFrame:
    """Compact the small per-batch files of an append-only table into a few large files.

    ``store_dir`` is the commit store: the ``store`` directory of a stream or of one of the site's merge jobs.
    No files are deleted, but the table's files in the compacted commits are no longer read.
    """
    store = CommitStore(spark, store_dir)
    first_commit = store.require_facts("log").get("first_commit", 0)
    summary = (
        table,
        store.compact(table, first_commit),
        len(store.paths(table, first_commit)),
    )
    return small_frame(
        spark, [summary], "table_name string, n_compacted int, n_paths int"
    )
