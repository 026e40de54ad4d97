"""Small helpers for building query plans."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passed to Spark as a single JSON string and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_frame(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(rows, f"array<struct<{schema}>>"))
    )


def unused_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df`` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
