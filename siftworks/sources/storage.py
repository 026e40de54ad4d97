"""File utilities for any Hadoop file system that Spark is configured to use.

Writing to an existing path is an error, and only the current session's checkpoints are ever deleted.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession


def join(base_path: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def extent(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_empty_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the paths of non-hidden, zero-byte files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    listing = fs.listFiles(hadoop_path, True)
    paths = []
    while listing.hasNext():
        status = listing.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith(
            ("_", ".")
        ):
            paths.append(status.getPath().toString())
    return paths


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Publish a completed directory under its final name with a single rename."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"Cannot publish {source} as {target}; is another writer running?"
        )


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete an RDD's checkpoint files without waiting for garbage collection."""
    if rdd.isCheckpointed():
        fs, hadoop_path = _get_filesystem_and_path(spark, rdd.getCheckpointFile())
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a new UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, content.encode("utf-8"))


def read_head(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode("utf-8")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small value as a new JSON file."""
    write_text(
        spark,
        path,
        json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))
