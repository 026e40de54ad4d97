"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftworks.sources.tables import SCHEMAS

Rows = list[dict[str, Any]]

NAN, INFINITY = float("nan"), float("inf")
NOT_JSON = object()


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_table_rows(data_dir: str, table_name: str) -> Rows:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> Rows:
    """Read all rows of a sample table."""
    return read_table_rows(sample_dir(scale), table_name)


def deliver(data_dir: Path | str, **tables: Rows) -> str:
    """Append one Parquet part file to each named table in ``data_dir``. Missing columns default to null."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(os.listdir(table_dir)):03d}.parquet",
        )
    return str(data_dir)


def assign_ids(
    id_column: str, rows: Iterable[dict], start: int = 10**9, **defaults: Any
) -> Rows:
    """Add sequential IDs and default values to rows. By default, IDs start above those in the sample tables."""
    return [
        {id_column: row_id, **defaults, **row} for row_id, row in enumerate(rows, start)
    ]


def make_source_file_rows(dataset: str, files: dict[str, bytes]) -> Rows:
    """Build ``source_files`` rows from a mapping of file names to contents."""
    return assign_ids(
        "file_id",
        [{"file_name": k, "file_bytes": v} for k, v in files.items()],
        dataset=dataset,
    )


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    """Write raw files to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def records(df: DataFrame) -> Rows:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | Rows, *keys: str) -> dict[Any, dict]:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def latest_run_dir(output_dir: Path | str) -> Path:
    """Return the directory of a job's latest run."""
    return max(Path(output_dir).glob("run-*"))


def read_json(path: Path | str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text("utf-8"))


def read_json_lines(directory: Path | str) -> Rows:
    """Read JSON Lines records from all part files under a directory, recursively."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def assert_same_rows(
    actual: DataFrame | Rows, expected: Rows, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row!r:.1500}\nwanted {expected_row!r:.1500}"
    assert len(actual) == len(expected)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame is non-empty and has the same columns and rows as a DuckDB query result."""
    expected = run_duckdb_query(sql, data_dir)
    assert df.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(df, expected.to_pylist())


def job_name(parameter: Any) -> str:
    """Return a pytest parameter ID: the name of a job, or "sql" in place of the full query text."""
    return getattr(parameter, "__name__", "sql")


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def squeeze(text: str | None) -> str:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return regex.sub(r"\p{White_Space}+", " ", text or "").strip(" ")


def words(text: str) -> list[str]:
    """Tokenize text into sequences of letters, digits and underscores."""
    return regex.findall(r"[\p{L}\p{N}_]+", text)


def split_text_lines(text: str) -> list[str]:
    """Split text on LF, CRLF or CR line endings."""
    return re.split(r"\r\n|\r|\n", text)


def strict_json(text: str | None) -> Any:
    """Parse JSON, returning ``NOT_JSON`` for invalid input, including NaN and Infinity literals."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def get_typed_field(record: Any, name: str, *allowed_types: type) -> Any:
    """Return a field of a JSON object if it has one of the allowed types, otherwise None."""
    value = record.get(name) if isinstance(record, dict) else None
    return value if type(value) in allowed_types else None


def auc(labels: Sequence[int], probs: Sequence[float]) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    labels = np.asarray(labels)
    probs = np.asarray(probs)
    negatives = np.sort(probs[labels == 0])
    positives = probs[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


def binary_classification_metrics(
    labels: Sequence[int], probs: Sequence[float]
) -> dict[str, float]:
    """Compute log loss, AUC, accuracy and Brier score."""
    labels = np.asarray(labels)
    probs = np.asarray(probs)
    clipped = np.clip(probs, 1e-15, 1 - 1e-15)
    return {
        "log_loss": float(-np.log(np.where(labels == 1, clipped, 1 - clipped)).mean()),
        "auc": auc(labels, probs),
        "accuracy": float(((probs >= 0.5) == labels).mean()),
        "brier": float(((probs - labels) ** 2).mean()),
    }


def _sort_key(row: dict) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    non_float_values = [None if isinstance(value, float) else value for value in values]
    return repr(non_float_values), repr(
        [f"{value:.12g}" for value in values if isinstance(value, float)]
    )


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def count_jobs(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
