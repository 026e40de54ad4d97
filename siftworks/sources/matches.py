"""Read raw match records from the stored table or from CSV files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siftworks.errors import InputError
from siftworks.operators.frames import require_columns
from siftworks.operators.ordered import with_row_numbers
from siftworks.sources import storage
from siftworks.sources.tables import SCHEMAS, has_table, read_table

DEFAULT_CIRCUIT = "main"
REQUIRED_COLUMNS = (
    "match_date",
    "tournament",
    "series",
    "court",
    "surface",
    "round_name",
    "player_1",
    "player_2",
    "winner",
    "rank_1",
    "rank_2",
    "pts_1",
    "pts_2",
)
# Columns available only after a match has been played.
RESULT_COLUMNS = ("winner", "score", "odd_1", "odd_2")
# Maps headers in common public match files to the table's column names, where they differ.
_HEADER_ALIASES = {"date": "match_date", "round": "round_name"}


def read_matches(
    spark: SparkSession, source: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read the ``match_results`` table from ``source``, falling back to the CSV files at that path."""
    if has_table(spark, source, "match_results"):
        return read_table(
            spark, source, "match_results", optional=optional, spread=True
        )
    return read_match_csv(spark, source, optional)


def read_match_csv(
    spark: SparkSession, path: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a header, loading every field as a string.

    Header case and order are ignored. A missing ``circuit`` defaults to ``DEFAULT_CIRCUIT``, a missing
    ``match_id`` is generated in file order, and other missing optional columns are filled with nulls.
    """
    if not storage.exists(spark, path):
        raise InputError(f"There are no matches at {path}.")
    options = {"header": "true", "escape": '"', "pathGlobFilter": "*.[cC][sS][vV]"}
    if (
        not spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .select("path")
        .take(1)
    ):
        raise InputError(f"{path} holds neither the table match_results nor CSV files.")
    header = spark.read.options(**options).csv(path).columns
    csv_schema = StructType([StructField(name, StringType()) for name in header])
    df = (
        spark.read.options(**options, enforceSchema="false")
        .schema(csv_schema)
        .csv(path)
    )
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    df = df.select("*", position.alias("position")).toDF(
        *map(_normalize_header, header), "position"
    )
    require_columns(
        df, [name for name in REQUIRED_COLUMNS if name not in optional], path
    )

    if "match_id" not in df.columns:
        df = with_row_numbers(df, [], ["position"], "match_id")
    if "circuit" not in df.columns:
        df = df.withColumn("circuit", F.lit(DEFAULT_CIRCUIT))
    schema = StructType.fromDDL(SCHEMAS["match_results"])
    return df.withColumn("match_id", F.col("match_id").cast("long")).to(schema)


def _normalize_header(header: str) -> str:
    name = re.sub(r"\W+", "_", header.lower()).strip("_")
    return _HEADER_ALIASES.get(name, name)
