"""Read tables from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.session import parallelism


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    split_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table over JDBC with predicate pushdown and column pruning.

    If ``split_by`` names a numeric column, the read is range-partitioned on it, one partition per core.
    ``options`` are Spark JDBC options, such as ``user`` and ``password``.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **options)
    if split_by is None:
        return reader.load()
    lower_bound, upper_bound = (
        reader.load().agg(F.min(split_by), F.max(split_by)).first()
    )
    if lower_bound is None:
        return reader.load()
    return reader.load(
        partitionColumn=split_by,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=parallelism(spark),
    )
