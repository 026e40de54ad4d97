"""Manage the output directory for a job run's data and reports."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftworks.functions.text import BYTE_ORDER_MARK
from siftworks.session import new_shared_path
from siftworks.sources import storage

log = logging.getLogger("siftworks")

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def read_json_lines(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines written by :class:`Output`, failing on malformed lines instead of returning nulls."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS).json(paths)
    )


def find_latest_complete_output(
    spark: SparkSession, directory: str, marker_file: str
) -> str | None:
    """Return the latest run or commit containing ``marker_file``, checking ``directory`` itself last, or None."""
    names = [
        name
        for name in storage.list_names(spark, directory)
        if re.fullmatch(r"(run|commit)-\d+", name)
    ]
    version_paths = [
        storage.join(directory, name)
        for name in sorted(names, key=lambda name: -int(name.split("-")[1]))
    ]
    return next(
        (
            path
            for path in [*version_paths, directory]
            if storage.exists(spark, storage.join(path, marker_file))
        ),
        None,
    )


class Output:
    """Writes named outputs to one directory. Existing outputs are never overwritten.

    If ``folder`` is not given, a new directory under the session's shared directory is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, label: str = "run"
    ):
        self.spark = spark
        self.home = self.folder = (
            str(folder) if folder else new_shared_path(spark, label)
        )

    @classmethod
    def new_run(cls, spark: SparkSession, folder: str | None, label: str) -> Output:
        """Return an output for the job's next run directory (``run-0000``, ``run-0001``, ...).

        This lets a job be retried or rerun in the same location without modifying earlier output.
        """
        run = cls(spark, folder, label)
        run_numbers = [
            int(name[4:])
            for name in storage.list_names(spark, run.home)
            if re.fullmatch(r"run-\d+", name)
        ]
        run.folder = run.path(f"run-{max(run_numbers, default=-1) + 1:04d}")
        return run

    def kept(self, *names: str) -> str:
        """Return the path of a store shared by all runs of the job, such as the model store."""
        return storage.join(self.home, *names)

    def path(self, *names: str) -> str:
        """Return the path of an output in this directory."""
        return storage.join(self.folder, *names)

    def parquet(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def json_lines(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write UTF-8 JSON Lines and return a DataFrame backed by the written files."""
        df.write.options(**_JSON_OPTIONS).partitionBy(*partition_by).json(
            self.path(name)
        )
        return read_json_lines(self.spark, self.path(name), df.schema).select(
            df.columns
        )

    def csv(
        self, df: DataFrame, name: str, *, separator: str = ",", marked: bool = False
    ) -> None:
        """Write CSV with a header and standard quoting, preserving surrounding whitespace and line breaks.

        If ``marked`` is set, each file starts with a BOM so that spreadsheet applications detect UTF-8.
        """
        if marked:
            df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        df.write.csv(
            self.path(name),
            sep=separator,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def lines(self, df: DataFrame, name: str) -> None:
        """Write the single string column of ``df`` as UTF-8 lines."""
        df.write.text(self.path(name))

    def text(self, name: str, content: str) -> None:
        """Write a small text file."""
        storage.write_text(self.spark, self.path(name), content)

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log summary metrics and save them as ``<name>.json``."""
        log.info("%s: %s", self.path(name), metrics)
        storage.write_json(self.spark, self.path(f"{name}.json"), metrics)
