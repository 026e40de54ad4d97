"""Write streams to a commit store with exactly-once semantics, one commit per micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.operators.frames import empty
from siftworks.session import overridden
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore, CommitMetadata
from siftworks.sources.output import Output, read_json_lines
from siftworks.sources.tables import stream_table

log = logging.getLogger("siftworks")

# Keep state in RocksDB on the executors' disks and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STORE, _CHECKPOINT = "store", "checkpoint"

WriteBatch = Callable[[DataFrame, CommitStore, Output], CommitMetadata]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and deduplication settings. By default, a stream processes the available data and stops.

    ``files_per_batch`` limits the micro-batch size. ``every`` (e.g. '10 seconds') sets a processing-time
    trigger that keeps the stream running. By default, request ids stay in state indefinitely, so duplicates
    are always dropped. ``forget_after`` (e.g. '3 days') bounds that state with a TTL measured from arrival;
    a duplicate that arrives after its id expires is processed again. Requests are never dropped for being late.
    """

    files_per_batch: int | None = 1000
    every: str | None = None
    forget_after: str | None = None


def read_request_stream(
    spark: SparkSession, data_dir: str, predicate: Column, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the request log rows that match ``predicate``, deduplicated by ``request_id``."""
    requests = stream_table(
        spark, data_dir, "api_requests", files_per_batch=trigger_config.files_per_batch
    ).filter(predicate)
    if trigger_config.forget_after is None:
        return requests.dropDuplicates(["request_id"])
    return (
        requests.withColumn("arrival", F.current_timestamp())
        .withWatermark("arrival", trigger_config.forget_after)
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("arrival")
    )


def is_post_to(*paths: str) -> Column:
    """Return a predicate that matches POST requests to any of ``paths``."""
    return (F.col("http_method") == "POST") & F.col("url_path").isin(*paths)


def run(
    stream: DataFrame,
    output: Output,
    write_batch: WriteBatch,
    trigger_config: TriggerConfig,
) -> CommitStore:
    """Write each micro-batch with ``write_batch``, commit it under its batch id, and return the commit store.

    Rerunning with the same ``output`` resumes from the checkpoint. Spark replays an interrupted batch; if
    it is already committed, it goes to the noop sink, which restores the stream's state without rewriting output.
    """
    spark = output.spark
    store = CommitStore(spark, output.path(_STORE))

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            batch.write.format("noop").mode("append").save()
        else:
            store.commit(lambda pending: write_batch(batch, store, pending), batch_id)
            log.info("%s: %s", store.path(batch_id), store.facts(batch_id))

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    with overridden(spark, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", output.path(_CHECKPOINT)).start()
    query.awaitTermination()
    return store


def open_store(spark: SparkSession, output_dir: str) -> CommitStore:
    """Open the commit store in ``output_dir``, raising ``InputError`` if no stream has a checkpoint there."""
    if not storage.exists(spark, storage.join(output_dir, _CHECKPOINT)):
        raise InputError(f"No stream has written to {output_dir}.")
    return CommitStore(spark, storage.join(output_dir, _STORE))


def read_log(store: CommitStore, name: str, schema: str) -> DataFrame:
    """Read the JSON Lines records written under ``name`` across all commits."""
    paths = store.paths(name)
    return (
        read_json_lines(store.spark, paths, schema)
        if paths
        else empty(store.spark, schema)
    )
