"""Spark session setup, shared folder management and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")
Item = TypeVar("Item")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-batch jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; settings not specified here come from the cluster configuration."""
    builder = SparkSession.builder.appName("siftworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="siftworks-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_mounted_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory as a local path, or None if its URI scheme is not ``file``."""
    get_shared_folder(spark)
    scheme, _, path = spark.sparkContext.getCheckpointDir().partition(":")
    return path if scheme == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, using cloudpickle to include the code of the library classes it uses."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(cloudpickle.dumps(value)))


class _CodeShippingWrapper:
    """A wrapper around pickled bytes that unpickles directly to the original value."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` so that expensive per-row work stays parallel even when the data is small."""
    spark = df.sparkSession
    return df.repartition(
        max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))),
        *keys,
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if not steps:
        return []
    with ThreadPoolExecutor(min(max_workers, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], T], items: Iterable[Item]
) -> list[T]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, [partial(func, item) for item in items])


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
