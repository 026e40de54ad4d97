"""Discover, decode and parse source files of unknown encoding and structure.

Encoding, header and validity are file-level properties, so each file is read as a single row of
at most 2 GiB. Its lines are then repartitioned in blocks so that many tasks can parse a large file.
:mod:`siftworks.sources.large_files` and :mod:`siftworks.sources.csv_files` read large files in chunks instead.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.functions import strict_json
from siftworks.functions.text import BYTE_ORDER_MARK, LINE_END, WHITE_SPACE, has_content
from siftworks.operators.frames import small_frame
from siftworks.session import repartition_by_keys
from siftworks.sources import storage
from siftworks.sources.tables import has_table, read_table, table_path
from siftworks.sources.workbooks import first_sheet_rows

LINES_PER_BLOCK = 5000
# Candidate header separators, in tie-breaking order.
SEPARATORS = (";", ",", "\t")
# Pseudo-encoding that accepts any input: UTF-8 with invalid bytes replaced by U+FFFD and the BOM stripped.
LENIENT_UTF8 = "utf-8-lenient"
_BOM_ENCODINGS = {
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF8: "utf-8-sig",
}
_RECORDS_PER_BATCH = 10_000


def read_source_files(
    spark: SparkSession,
    source: str,
    dataset: str,
    *suffixes: str,
    include_empty: bool = False,
    without: Sequence[str] = (),
) -> DataFrame:
    """Read a dataset's files as ``file_id``, ``file_name`` and ``file_bytes``, optionally filtered by suffix.

    ``source`` is a directory containing the ``source_files`` table, a landing directory named after
    the dataset, or the raw files themselves. Raw files use their path hash as ``file_id``. Spark
    skips zero-byte files; set ``include_empty`` to add them through a separate listing. Raw
    files with a different suffix, or whose path is in ``without``, are never opened.
    """

    def matches_suffix(name_col: str) -> Column:
        return (
            F.regexp_extract(name_col, r"\.[^.]*\z", 0).isin(*suffixes)
            if suffixes
            else F.lit(True)
        )

    if has_source_files_table(spark, source):
        files_df = read_table(spark, source, "source_files", spread=True).filter(
            F.col("dataset") == dataset
        )
    else:
        file_filter = matches_suffix("_metadata.file_name") & ~F.col(
            "_metadata.file_path"
        ).isin(list(without))
        files_df = _read_raw_files(
            spark, get_dataset_path(spark, source, dataset), file_filter, include_empty
        )
    return files_df.filter(matches_suffix("file_name")).select(
        "file_id", "file_name", "file_bytes"
    )


def compute_source_fingerprint(spark: SparkSession, source: str, dataset: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only metadata."""
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(
        *list_files(spark, get_dataset_path(spark, source, dataset))
        .agg(F.count("*"), F.bit_xor(metadata_hash))
        .first()
    )


def has_source_files_table(spark: SparkSession, source: str) -> bool:
    """Return whether the files are stored in the ``source_files`` table rather than as raw files."""
    return has_table(spark, source, "source_files")


def get_dataset_path(spark: SparkSession, source: str, dataset: str) -> str:
    """Return the path of the table or directory containing a dataset's files."""
    for path in (
        table_path(source, "source_files"),
        storage.join(source, dataset),
        source,
    ):
        if storage.exists(spark, path):
            return path
    raise InputError(f"There are no {dataset} files: nothing at {source}.")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively. File content is read only if it is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded URI to match the paths in Spark's file listing."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_identity_columns(path: Column | str) -> list[Column]:
    """Derive the ``file_id`` and ``file_name`` columns from a raw file's path."""
    return [
        F.xxhash64(path).alias("file_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
    ]


def _read_raw_files(
    spark: SparkSession, directory: str, file_filter: Column, include_empty: bool
) -> DataFrame:
    files_df = (
        list_files(spark, directory)
        .filter(file_filter)
        .select("path", F.col("content").alias("file_bytes"))
    )
    if include_empty:
        empty_files = [
            (path, b"") for path in storage.list_empty_files(spark, directory)
        ]
        files_df = files_df.unionByName(
            small_frame(spark, empty_files, "path string, file_bytes binary")
        )
    return files_df.select(*file_identity_columns("path"), "file_bytes")


def detect_and_decode(
    content_col: str, encodings: Sequence[str], *, trust_marks: bool = False
) -> Column:
    """Return a struct of the first ``encoding`` valid for all the bytes and the decoded ``text``.

    Falls back to Latin-1, which accepts any bytes. With ``trust_marks``, a byte-order mark (BOM)
    determines the encoding and invalid bytes are dropped; only files with a BOM are decoded in Python.
    """

    def decode_by_bom(data: bytes) -> dict[str, str]:
        encoding = next(
            encoding for bom, encoding in _BOM_ENCODINGS.items() if data.startswith(bom)
        )
        return {"encoding": encoding, "text": data.decode(encoding, "ignore")}

    @F.arrow_udf("encoding string, text string")
    def decode_by_bom_udf(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"encoding": pa.string(), "text": pa.string()})
        return pa.array(
            [data and decode_by_bom(data) for data in contents.to_pylist()], result_type
        )

    decode_exprs = [
        F.when(
            is_decodable(content_col, name),
            F.struct(
                F.lit(name).alias("encoding"),
                decode_bytes(content_col, name).alias("text"),
            ),
        )
        for name in [*encodings, "latin-1"]
    ]
    content_with_bom = F.coalesce(
        *[
            F.when(F.startswith(content_col, F.lit(bom)), F.col(content_col))
            for bom in _BOM_ENCODINGS
        ]
    )
    return (
        F.coalesce(decode_by_bom_udf(content_with_bom), *decode_exprs)
        if trust_marks
        else F.coalesce(*decode_exprs)
    )


def is_decodable(content_col: str, encoding: str) -> Column:
    """Check whether all bytes are valid in ``encoding``, which must be supported by :func:`decode_bytes`."""
    if encoding == "cp1252":
        unassigned = "".join(
            chr(byte)
            for byte in range(0x80, 0xA0)
            if chr(byte) not in _build_cp1252_mapping()
        )
        return ~decode_bytes(content_col, "latin-1").rlike(f"[{unassigned}]")
    return (
        F.lit(True)
        if encoding in ("latin-1", LENIENT_UTF8)
        else F.is_valid_utf8(F.col(content_col).cast("string"))
    )


def decode_bytes(content_col: str, encoding: str) -> Column:
    """Decode a binary column as 'utf-8', 'utf-8-sig', ``LENIENT_UTF8``, 'cp1252' or 'latin-1'."""
    latin_1 = F.decode(content_col, "ISO-8859-1")
    utf_8 = F.col(content_col).cast("string")
    cp1252_mapping = _build_cp1252_mapping()
    return {
        "utf-8": utf_8,
        "utf-8-sig": F.when(
            utf_8.startswith(BYTE_ORDER_MARK), F.substr(utf_8, F.lit(2))
        ).otherwise(utf_8),
        LENIENT_UTF8: F.ltrim(F.make_valid_utf8(utf_8), F.lit(BYTE_ORDER_MARK)),
        "cp1252": F.translate(
            latin_1, "".join(cp1252_mapping), "".join(cp1252_mapping.values())
        ),
        "latin-1": latin_1,
    }[encoding]


def _build_cp1252_mapping() -> dict[str, str]:
    """Map Latin-1 control characters to the Windows-1252 characters with the same byte values."""
    return {
        chr(byte): char
        for byte in range(0x80, 0xA0)
        if (char := bytes([byte]).decode("cp1252", "ignore"))
    }


def decode_utf8_lenient(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def split_lines(files_df: DataFrame, lines: Column | None = None) -> DataFrame:
    """Explode ``text`` into one row per ``line``, with a 1-based ``line_no``.

    Consecutive lines form a ``block``, which stays within one partition. Where the ``lines`` array
    is not null, it is used instead of splitting the text.
    """
    lines = F.coalesce(F.lit(lines), F.split("text", LINE_END))
    lines_df = files_df.select(
        *files_df.drop("text").columns, F.posexplode(lines).alias("line_no", "line")
    )
    position_cols = {
        "line_no": F.col("line_no") + 1,
        "block": F.floor(F.col("line_no") / LINES_PER_BLOCK),
    }
    return repartition_by_keys(lines_df.withColumns(position_cols), "file_id", "block")


def json_lines(files_df: DataFrame, is_document: Column) -> DataFrame:
    """Apply :func:`split_lines` to JSON files. Array documents yield one line per element, other documents one line."""
    document = F.when(F.col("is_document"), F.col("text"))
    values = F.coalesce(
        strict_json.element_texts(document),
        F.when(F.col("is_document"), F.array("text")),
    )
    return split_lines(files_df.withColumn("is_document", is_document), values)


def parse_json_values(lines_df: DataFrame) -> DataFrame:
    """Add the parsed ``value`` to each :func:`json_lines` row (null unless strict JSON) and drop blank lines."""
    return strict_json.with_value(
        lines_df.filter(F.col("is_document") | has_content("line")), F.col("line")
    )


def detect_separator(text: Column) -> Column:
    """Return the most frequent of ``SEPARATORS`` in the first non-empty line."""
    header = F.regexp_extract(text, r"[^\r\n]+", 0)
    candidates = [
        F.struct(
            F.regexp_count(header, F.lit(separator)),
            F.lit(-index),
            F.lit(separator).alias("separator"),
        )
        for index, separator in enumerate(SEPARATORS)
    ]
    return F.array_max(F.array(*candidates)).separator


def parse_csv_records(
    files_df: DataFrame,
    columns: Mapping[str, Sequence[str]],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Parse the requested columns from each CSV record in ``text``, using each file's ``separator``.

    Each output column uses the first of its aliases found in the trimmed, lowercased header.
    ``record_no`` numbers the data records from 1; records with extra fields are skipped.
    The header is record 0, with null values; ``has_columns`` indicates whether it contains all columns
    not listed in ``optional``. Later chunks of a file repeat the header and set ``records_before``.
    """

    def read_rows(text: str, separator: str) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        return csv.reader(io.StringIO(text, newline=""), delimiter=separator)

    return _parse_records(
        files_df.select("file_id", "records_before", "text", "separator"),
        read_rows,
        columns,
        optional,
    )


def parse_workbook_records(
    files_df: DataFrame,
    columns: Mapping[str, Sequence[str]],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Parse the first sheet of each .xlsx workbook in ``file_bytes``, like :func:`parse_csv_records`."""
    return _parse_records(
        files_df.select("file_id", F.lit(0), "file_bytes"),
        first_sheet_rows,
        columns,
        optional,
    )


def _parse_records(
    files_df: DataFrame,
    read_rows: Callable[..., Iterator[list[str]]],
    columns: Mapping[str, Sequence[str]],
    optional: Sequence[str],
) -> DataFrame:
    """Parse ``files_df``, whose columns must be ``file_id``, the record offset, then the ``read_rows`` arguments."""
    fields = [
        ("file_id", pa.int64()),
        ("record_no", pa.int32()),
        ("has_columns", pa.bool_()),
    ]
    arrow_schema = pa.schema(fields + [(name, pa.string()) for name in columns])
    missing_index = sys.maxsize

    def parse_file(
        file_id: int, records_before: int, *reader_args: str | bytes
    ) -> Iterator[tuple]:
        rows = filter(None, read_rows(*reader_args))
        header = [name.strip(WHITE_SPACE).lower() for name in next(rows, [])]
        indices = [
            next(
                (header.index(name) for name in aliases if name in header),
                missing_index,
            )
            for aliases in columns.values()
        ]
        has_columns = all(
            index != missing_index or name in optional
            for name, index in zip(columns, indices)
        )
        if not records_before:
            yield file_id, 0, has_columns, *[None for _ in indices]
        for record_no, row in enumerate(rows, start=records_before or 1):
            if len(row) <= len(header):
                yield file_id, record_no, has_columns, *[
                    row[i] if i < len(row) else None for i in indices
                ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch.to_pylist()
            for record in parse_file(*file.values())
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], arrow_schema
            )

    output_schema = ", ".join(
        [
            "file_id bigint, record_no int, has_columns boolean",
            *[f"{c} string" for c in columns],
        ]
    )
    return files_df.mapInArrow(parse_batches, output_schema)
