"""Entropy-coded token id files that support parallel reads and writes.

Token ids are concatenated in ascending doc_id order, with an end-of-sequence (EOS) id after each document. The
sequence is split into blocks at document boundaries, and :mod:`siftworks.llm.rans` encodes each block independently
using one global frequency table. Each version is committed atomically and contains:

    frequencies.bin  the frequency table: one little-endian uint32 per token id
    blocks/          Parquet, one row per block: partition, offset within it, documents and encoded bytes
    parts/           Parquet, one row per write task: the global start offset of its partition
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftworks.errors import InputError
from siftworks.llm import rans
from siftworks.llm.blocks import compress, decompress
from siftworks.llm.buffers import sizes_to_offsets, batch_by_size, values_of
from siftworks.operators.frames import broadcast_if_small
from siftworks.operators.ordered import with_running_sums
from siftworks.session import materialize
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output

BLOCK_IDS = 1 << 20

_FREQUENCIES = "frequencies.bin"
_BLOCKS = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, content binary"
_PARTS = "part int, start bigint"
# Rows are large and already compressed. Small row groups let many tasks read one file.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    tokens: DataFrame,
    folder: str,
    vocabulary_size: int,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write ``tokens`` (doc_id, ids) in blocks of about ``block_ids`` ids; a longer document gets its own block.

    A null or empty list is written as just the EOS id. Null doc_ids sort first, rows with the same doc_id are
    all written in content-hash order, and other columns are ignored. Empty input produces no blocks.
    A null or out-of-vocabulary token id fails the job.
    """
    if not 0 <= eos_id < vocabulary_size:
        raise InputError("The end id must be an id of the vocabulary.")
    id_type = np.min_scalar_type(vocabulary_size - 1)

    def append_eos_and_compress(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
            raise InputError(f"Token ids must lie between 0 and {vocabulary_size - 1}.")
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        return compress(
            np.append(doc_tokens, eos_id).astype(id_type)
            for doc_tokens in np.split(ids, end_offsets)[:-1]
        )

    compressed_ids = F.arrow_udf(append_eos_and_compress, "binary")("ids").alias("ids")
    documents = materialize(tokens.select(F.col("doc_id").cast("long"), compressed_ids))
    table = rans.FrequencyTable.fit(_count_ids(documents, id_type, vocabulary_size))
    CommitStore(tokens.sparkSession, folder).commit(
        lambda output: _write(documents, table, id_type, block_ids, output)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's doc_id, start (global token offset), ids (including EOS) and ids_crc32.

    Reads the latest version in ``folder``. A checksum mismatch in any block fails the job.
    """
    table, parts, blocks = _open_latest_version(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, content in zip(*batch.columns):
                offsets = sizes_to_offsets(lengths.values.to_numpy())
                ids = rans.decode(content.as_py(), table)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                        "ids_crc32": list(
                            map(rans.ids_checksum, np.split(ids, offsets[1:-1]))
                        ),
                    }
                )

    with_offsets = _with_global_offsets(blocks, parts).select(
        "start", "doc_ids", "lengths", "content"
    )
    return with_offsets.mapInArrow(
        decode, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at positions ``[start, stop)``, as one row (start, ids) per overlapping block.

    Only the files containing those blocks are read, and each block is decoded from its last checkpoint before
    the range. Out-of-range positions are ignored.
    """
    table, parts, blocks = _open_latest_version(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, n_ids, content in zip(*map(values_of, batch.columns)):
                offset = max(start - base, 0)
                ids = rans.decode(content, table, offset, min(stop - base, n_ids))
                yield pa.record_batch(
                    {
                        "start": [base + offset],
                        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    }
                )

    part_bounds = [
        F.zeroifnull(F.max(F.when(F.col("start") <= pos, F.col("part"))))
        for pos in (start, stop - 1)
    ]
    with_offsets = _with_global_offsets(
        blocks.where(F.col("part").between(*parts.agg(*part_bounds).first())), parts
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    overlapping_blocks = with_offsets.where(overlaps).select(
        "start", "n_ids", "content"
    )
    return overlapping_blocks.mapInArrow(decode, "start bigint, ids array<int>")


def _open_latest_version(
    spark: SparkSession, folder: str
) -> tuple[rans.FrequencyTable, DataFrame, DataFrame]:
    """Load the frequency table, partition offsets and blocks of the latest version."""
    store = CommitStore(spark, folder)
    store.require_facts("set of token files")
    folder = store.path(store.latest())
    table = rans.FrequencyTable(
        np.frombuffer(
            storage.read_bytes(spark, storage.join(folder, _FREQUENCIES)), "<u4"
        )
    )
    return (
        table,
        spark.read.schema(_PARTS).parquet(storage.join(folder, "parts")),
        _read_blocks(spark, folder),
    )


def _with_global_offsets(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each block's global token offset as ``start``."""
    return blocks.join(broadcast_if_small(parts), "part").withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _write(
    documents: DataFrame,
    table: rans.FrequencyTable,
    id_type: np.dtype,
    block_ids: int,
    output: Output,
) -> None:
    spark = output.spark
    block_schema = to_arrow_schema(StructType.fromDDL(_BLOCKS))
    storage.write_bytes(
        spark, output.path(_FREQUENCIES), table.frequencies.astype("<u4").tobytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, ids in _blocks(batches, id_type, block_ids):
            row = (
                partition_id,
                offset,
                len(ids),
                doc_ids,
                lengths,
                rans.encode(ids, table),
            )
            yield pa.record_batch([[value] for value in row], schema=block_schema)
            offset += len(ids)

    sort_keys = ("doc_id", F.xxhash64("ids"))
    sorted_docs = documents.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.mapInArrow(encode, _BLOCKS).write.options(
        **_BLOCK_FILE_OPTIONS
    ).parquet(output.path("blocks"))
    part_sizes = (
        _read_blocks(spark, output.folder)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    end_offsets = with_running_sums(part_sizes, [], ["part"], {"end": F.col("n_ids")})
    output.parquet(
        end_offsets.select("part", (F.col("end") - F.col("n_ids")).alias("start")),
        "parts",
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS).parquet(storage.join(folder, "blocks"))


def _blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, block_ids: int
) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """Group consecutive documents into blocks and yield (doc_ids, lengths, concatenated token ids) for each."""
    rows = (
        row
        for batch in batches
        for row in zip(values_of(batch["doc_id"]), decompress(batch["ids"]))
    )
    for block_rows in batch_by_size(
        rows, block_ids * id_type.itemsize, lambda row: len(row[1])
    ):
        doc_ids, contents = zip(*block_rows)
        lengths = [len(content) // id_type.itemsize for content in contents]
        yield list(doc_ids), lengths, np.frombuffer(b"".join(contents), id_type)


def _count_ids(
    documents: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, _, ids in _blocks(batches, id_type, BLOCK_IDS):
            counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        documents.mapInArrow(count_tokens, "id bigint, count bigint")
        .groupBy("id")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
