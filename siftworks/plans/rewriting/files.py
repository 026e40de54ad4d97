"""Ingest sentence pairs from source files with varying encodings and schemas, including malformed files.

``source`` is a directory containing either the files or the ``source_files`` table.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import strict_json, text
from siftworks.operators.frames import with_columns_once, materialize_counted
from siftworks.plans.rewriting.pairs import trim_to_null
from siftworks.session import run_concurrently, materialize
from siftworks.sources import files
from siftworks.sources.csv_files import EXPORT_ENCODINGS, read_csv_texts
from siftworks.sources.large_files import LargeFiles
from siftworks.sources.output import Output

# Accepted source column names for each side of a pair, in priority order.
COLUMN_ALIASES = {
    "not_inclusive": (
        "non_inclusiva",
        "not_inclusive",
        "non_inclusive_sentence",
        "source",
        "input",
        "original",
        "biased",
    ),
    "inclusive": (
        "inclusiva",
        "inclusive",
        "inclusive_sentence",
        "target",
        "output",
        "rewritten",
        "neutral",
    ),
}
JSONL_FIELD_ALIASES = {
    "not_inclusive": ("non_inclusiva", "non_inclusive", "source", "src"),
    "inclusive": ("inclusiva", "inclusive", "target", "tgt"),
}
# Typographic quotes to replace with their ASCII equivalents.
DOUBLE_QUOTES = "“”„«»"
SINGLE_QUOTES = "‘’"

_DATASET = "pairs"
_STRING_END_PATTERN = rf"{text.SPACE}*+[,}}\]:]"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches from the start of the line, or the end of the previous match, to the next unescaped
# quote that appears inside a string without closing it.
_INNER_QUOTE_PATTERN = (
    rf'(?s)((?:\A[^"]*+"|\G(?!\A)){_STRING_BODY_PATTERN}'
    rf'(?:"(?={_STRING_END_PATTERN})[^"]*+"{_STRING_BODY_PATTERN})*+)"(?!{_STRING_END_PATTERN})'
)


def _parse_json_pairs(source_files: DataFrame) -> DataFrame:
    trimmed = source_files.select(
        "file_id",
        text.trim(files.detect_and_decode("file_bytes", EXPORT_ENCODINGS).text).alias(
            "text"
        ),
    )
    lines = files.json_lines(trimmed, F.col("text").startswith("["))
    objects = with_columns_once(
        files.parse_json_values(lines), members=strict_json.members(F.col("value"))
    )
    with_names = with_columns_once(
        objects,
        names=F.transform(F.map_keys("members"), lambda name: F.lower(text.trim(name))),
    )
    positions = {
        side: F.coalesce(
            *[F.nullif(F.array_position("names", name), F.lit(0)) for name in aliases]
        ).cast("int")
        for side, aliases in COLUMN_ALIASES.items()
    }
    with_positions = with_columns_once(with_names, **positions)
    values = [
        strict_json.as_string(F.try_element_at(F.map_values("members"), side)).alias(
            side
        )
        for side in positions
    ]
    has_columns = F.col("not_inclusive").isNotNull() & F.col("inclusive").isNotNull()
    return with_positions.select("file_id", has_columns.alias("has_columns"), *values)


@job
def pair_files_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the distinct pairs from each CSV and JSON file and report files missing the required columns."""
    records = files.parse_csv_records(
        read_csv_texts(spark, source, _DATASET), COLUMN_ALIASES
    ).drop("record_no")
    records = records.unionByName(
        _parse_json_pairs(files.read_source_files(spark, source, _DATASET, ".json"))
    )
    pair_counts = materialize(
        records.groupBy(
            "file_id",
            "has_columns",
            *[trim_to_null(side).alias(side) for side in COLUMN_ALIASES],
        ).agg(F.count("*").alias("n_copies"))
    )
    source_files = files.read_source_files(
        spark, source, _DATASET, ".csv", ".json"
    ).select("file_id", "file_name")
    invalid_files = source_files.join(
        pair_counts.filter("has_columns").select("file_id").distinct(),
        "file_id",
        "left_anti",
    )
    Output.new_run(spark, output_dir, "pair-files").json_lines(
        invalid_files, "files_without_columns"
    )
    return pair_counts.dropna(subset=list(COLUMN_ALIASES)).drop("has_columns")


def normalize_line(line: Column) -> Column:
    """Normalize a JSON line: strip BOMs, control characters and any trailing comma, and replace typographic quotes."""
    without_bom = F.replace(text.compose(line), F.lit(text.BYTE_ORDER_MARK))
    printable = F.regexp_replace(text.trim(without_bom), r"[\x00-\x08\x0a-\x1f]", "")
    ascii_quoted = F.translate(
        printable,
        DOUBLE_QUOTES + SINGLE_QUOTES,
        '"' * len(DOUBLE_QUOTES) + "'" * len(SINGLE_QUOTES),
    )
    return F.regexp_replace(ascii_quoted, rf"(?<!{text.SPACE}){text.SPACE}*+,\z", "")


def escape_inner_quotes(line: Column) -> Column:
    """Escape quotes inside JSON strings, treating a quote followed by a JSON delimiter as the closing quote."""
    return F.regexp_replace(line, _INNER_QUOTE_PATTERN, r'$1\\"')


def repair_lines(lines: DataFrame) -> DataFrame:
    """Parse or repair each ``line``, adding its ``status``, ``record`` and ``value`` (null for 'bad' lines)."""
    normalized = F.col("normal")
    non_empty = with_columns_once(lines, normal=normalize_line(F.col("line"))).filter(
        ~normalized.isin("", "[", "]")
    )
    first_pass = strict_json.with_value(non_empty, normalized, "as_given")
    is_valid = F.col("as_given").isNotNull()
    repaired = with_columns_once(
        first_pass,
        record=F.when(is_valid, normalized).otherwise(escape_inner_quotes(normalized)),
    )
    parsed = strict_json.with_value(repaired, F.when(~is_valid, F.col("record")))
    status = (
        F.when(is_valid, "valid")
        .when(F.col("value").isNotNull(), "repaired")
        .otherwise("bad")
    )
    return parsed.withColumns(
        {"status": status, "value": F.coalesce("as_given", "value")}
    ).drop("normal", "as_given")


def _parse_error(record: Column) -> Column:
    """Return a record's JSON parse error. Spark does not expose it, so the few bad lines are reparsed in Python."""

    def get_error(line: str) -> str:
        try:
            json.loads(line)
        except (ValueError, RecursionError) as error:
            return str(error)
        return "Not strict JSON"

    @F.arrow_udf("string")
    def get_errors(lines: pa.Array) -> pa.Array:
        return pa.array([get_error(line) for line in lines.to_pylist()], pa.string())

    return get_errors(record)


def _read_input_lines(spark: SparkSession, source: str) -> DataFrame:
    large_files = LargeFiles.find(spark, source, _DATASET, ".jsonl")
    texts = files.read_source_files(
        spark, source, _DATASET, ".jsonl", without=large_files.paths
    ).select(
        "file_id",
        "file_name",
        files.decode_utf8_lenient(F.col("file_bytes")).alias("text"),
    )
    lines = files.split_lines(texts)
    return lines.unionByName(large_files.utf8_lines()) if large_files.paths else lines


@job
def pair_jsonl_repair(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Repair malformed JSONL sentence pairs, write the valid records and quarantine the rest."""
    pair_columns = {
        side: text.trim(
            text.first_non_empty(
                *[strict_json.string_at("value", f"$.{name}") for name in aliases]
            )
        )
        for side, aliases in JSONL_FIELD_ALIASES.items()
    }
    is_bad = F.col("status") == "bad"
    repaired = repair_lines(_read_input_lines(spark, source))
    extracted = repaired.withColumns(
        {**pair_columns, "line": F.when(is_bad, F.col("line"))}
    )
    lines, counts = materialize_counted(
        extracted.drop("value"), kept=F.count_if(~is_bad), bad=F.count_if(is_bad)
    )

    output = Output.new_run(spark, output_dir, "pair-repair")
    quarantined = lines.filter(is_bad).select(
        "file_id",
        "file_name",
        "line_no",
        _parse_error(F.col("record")).alias("error"),
        F.col("line").alias("text"),
    )
    run_concurrently(
        spark,
        [
            lambda: output.lines(lines.filter(~is_bad).select("record"), "records"),
            lambda: output.json_lines(quarantined, "quarantine"),
        ],
    )
    output.report("counts", counts)
    return lines.select("file_id", "line_no", "status", *pair_columns)
