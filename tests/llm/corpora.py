"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from siftworks.llm import tables

DocumentRows = Sequence[tuple[int | None, str | None]]

_SCHEMAS = {
    "documents": tables.DOCUMENTS,
    "labels": tables.LABELS,
    "benchmark": tables.BENCHMARK,
}
_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti".split()
_COMMON_WORDS = "the the the of of and to a in is".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """block shard score ids words number row place kind value entity identity fingerprint digest
    first part count position leak_id in_target kept best size draw Pattern""".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return stem + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]

    return " ".join(generate_word() for _ in range(n_words)).replace("\n ", "\n")


def make_edge_case_rows(
    long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, very long words, a duplicate, and extreme or null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r"),
        (9004, "one"),
        (9005, "Two WORDS"),
        (9006, "Ünï cödé İß 漢字 😀 é \x00 \x1c a b　c\u0085d"),
        (9007, "x" * 3000 + " " + "x" * 2999 + "y"),
        (9008, generate_text(long_words, 1)),
        (9009, generate_text(40, 2)),
        (9009, generate_text(40, 2)),
        (-(2**63), "12 345 !!!"),
        (None, generate_text(30, 3)),
    ]


def frame(spark: SparkSession, rows: DocumentRows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with up to three partitions and extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the input tables as Parquet. Omitted columns are null, and omitted tables are empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def documents(rows: DocumentRows) -> list[dict]:
    """Convert (doc_id, text) pairs to rows of the ``documents`` table."""
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


def unique(rows: DocumentRows) -> DocumentRows:
    """Deduplicate rows by id and drop those with a null id."""
    return [row for row in dict(rows).items() if row[0] is not None]


def to_sorted_tuples(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, for comparing results that may contain duplicates."""
    rows = (
        [tuple(row.values()) for row in rows.toArrow().to_pylist()]
        if isinstance(rows, DataFrame)
        else rows
    )
    return sorted(rows, key=lambda row: repr(row)[:200])


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
