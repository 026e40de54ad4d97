"""Read pairs of sentences and their rewrites from the stored table or from spreadsheet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.functions.text import null_if_empty
from siftworks.operators.ordered import with_row_numbers
from siftworks.session import materialize
from siftworks.sources import files, storage
from siftworks.sources.csv_files import read_csv_texts
from siftworks.sources.tables import SCHEMAS, has_table, read_table

DEFAULT_SHEET_LANGUAGE = "it"
REQUIRED_COLUMNS = ("non_inclusiva", "inclusiva")
OPTIONAL_COLUMNS = ("lang", "inclusiva_2", "validazione", "note")

_TABLE, _DATASET = "rewrite_pairs", "sheets"


def read_pair_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``rewrite_pairs`` table from ``source``, falling back to the .xlsx and .csv files at that path."""
    if has_table(spark, source, _TABLE) or not storage.exists(spark, source):
        return read_table(spark, source, _TABLE)
    return read_sheet_files(spark, source)


def read_sheet_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read all spreadsheets, numbering rows by file name and position. Raise if a file lacks a required column.

    Empty cells and missing optional columns become null, except ``lang``, which defaults to Italian.
    """
    file_names_df = files.read_source_files(
        spark, directory, _DATASET, ".xlsx", ".csv"
    ).select("file_id", "file_name")
    if file_names_df.isEmpty():
        raise InputError(
            f"{directory} holds neither the table {_TABLE} nor .xlsx or .csv files."
        )
    columns = {name: [name] for name in REQUIRED_COLUMNS + OPTIONAL_COLUMNS}
    csv_df = files.parse_csv_records(
        read_csv_texts(spark, directory, _DATASET), columns, OPTIONAL_COLUMNS
    )
    xlsx_df = files.parse_workbook_records(
        files.read_source_files(spark, directory, _DATASET, ".xlsx"),
        columns,
        OPTIONAL_COLUMNS,
    )
    records_df = materialize(csv_df.unionByName(xlsx_df).join(file_names_df, "file_id"))
    if (
        invalid_file := records_df.filter(~F.col("has_columns"))
        .select("file_name")
        .first()
    ):
        raise InputError(
            f"{invalid_file.file_name} lacks one of the columns {', '.join(REQUIRED_COLUMNS)}."
        )
    pairs_df = records_df.filter(F.col("record_no") > 0).withColumns(
        {name: null_if_empty(name) for name in columns}
    )
    numbered_df = with_row_numbers(
        pairs_df, [], ["file_name", "file_id", "record_no"], "pair_id"
    )
    return numbered_df.fillna({"lang": DEFAULT_SHEET_LANGUAGE}).select(
        StructType.fromDDL(SCHEMAS[_TABLE]).names
    )
