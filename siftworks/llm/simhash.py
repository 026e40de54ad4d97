"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and anchor points (Afrati et al., 2014).

Anchors are the codewords of a covering code: every bit string has a home anchor within the covering
radius. Each fingerprint is replicated to every anchor within that radius plus the distance threshold. By the
triangle inequality, it reaches the home anchor of every fingerprint within the threshold and is compared there.

A code over all 64 bits would replicate each fingerprint to roughly ten thousand anchors. However, two matching
fingerprints differ by at most half the threshold in at least one half, so each half is covered separately with
the perfect 31-bit Hamming code of radius 1. For a threshold of 3, this gives 16 of the 2^26 anchors per half,
with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siftworks.errors import InputError
from siftworks.llm.buffers import Texts, map_texts
from siftworks.llm.columns import literal, unused_name
from siftworks.llm.components import connected_components, spanning_stars
from siftworks.operators.lookups import join_lookup
from siftworks.session import repartition_by_keys, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1024

_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_LARGEST_DISTANCE = 7
_HASH_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every row of ``docs`` (doc_id, text).

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``, and component_id is the
    smallest doc_id in the connected component. Null texts and texts without words have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved. A row with a null id can connect other rows
    but never supplies the component_id. Other columns are ignored; empty input returns no rows.
    """
    return _group_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest doc_id is kept, with nulls ordered last. Exact duplicates are reduced to one row.
    """
    rows = _group_duplicates(docs, shingle_words, max_distance)
    key_col = unused_name(docs, "identity")
    canonical_keys = rows.filter(F.col("identity") == F.col("keeper")).select(
        F.col("identity").alias(key_col)
    )
    canonical_docs = docs.withColumn(key_col, _row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: Texts) -> dict[str, np.ndarray]:
        return {
            "bits": np.concatenate(
                [_majority_bits(text.lower().split(), shingle_words) for text in texts]
            )
        }

    return map_texts(compute_fingerprints, "bits bigint", text)["bits"]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (node, other) connecting all ``fingerprint`` values within Hamming distance ``max_distance``.

    The values must be distinct. Each anchor compares its home fingerprints (``residents``) with all fingerprints
    assigned to it (``visitors``). Skewed anchors are split into tiles of about ``tile_size`` by ``tile_size``,
    and each tile emits only the edges needed to connect its matches.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise InputError(
            f"The bit distance must lie between 0 and {_LARGEST_DISTANCE}."
        )
    assignments = _assign_anchors(fingerprints, max_distance // 2)
    anchors = (
        assignments.groupBy("anchor")
        .agg(F.count_if("is_home").alias("residents"), F.count("*").alias("visitors"))
        .filter((F.col("residents") > 0) & (F.col("visitors") > 1))
        .select(
            "anchor",
            *[
                F.ceil(F.col(name) / tile_size).alias(name)
                for name in ("residents", "visitors")
            ],
        )
    )
    assignments = join_lookup(assignments, anchors, "anchor").select(
        "anchor", "fingerprint", F.inline(_assign_tiles())
    )
    tiles = (
        repartition_by_keys(assignments, "anchor", "row", "column")
        .groupBy("anchor", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("resides"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("resides"), F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_tile_edges(a.values.to_numpy(), b.values.to_numpy(), max_distance)
                for a, b in zip(*batch.columns)
            ]
            nodes, neighbors = spanning_stars(*map(np.concatenate, zip(*edges)))
            yield pa.record_batch({"node": nodes, "other": neighbors})

    return tiles.select("residents", "visitors").mapInArrow(
        compare_tiles, "node bigint, other bigint"
    )


def _row_key() -> Column:
    """Build a key that identifies a row and sorts by deduplication priority."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def _group_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, identity, fingerprint and ``keeper``, the smallest identity in its component."""
    rows = materialize(
        docs.select(
            "doc_id",
            _row_key().alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints before the pairwise comparison.
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    groups = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("rows")
    )
    groups = groups.filter(F.col("rows") > 1).select("root", "keeper")
    canonical_keys = join_lookup(members, groups, "root").select(
        "fingerprint", "keeper"
    )
    joined = join_lookup(rows, canonical_keys, "fingerprint", "left")
    return joined.withColumn("keeper", F.coalesce("keeper", "identity"))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)


def _corrections(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` bits that yield a codeword, lowest weight first."""
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for n_flips in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), n_flips):
            table[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return table


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based set-bit positions in the low 31 bits (0 for a codeword)."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    return sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(masks)
    )


def _assign_anchors(fingerprints: DataFrame, half_distance: int) -> DataFrame:
    """Return one row per fingerprint and anchor. Each half's top bit is unused by the code and tags the half."""
    top_bit = 1 << _CODE_BITS
    lower = F.col("fingerprint").bitwiseAND(top_bit - 1)
    upper = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(top_bit)
    corrections = literal(
        _corrections(_COVERING_RADIUS + half_distance), "array<array<bigint>>"
    )
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.array(lower, upper)).alias("half")
        )
        .select(
            "*",
            F.posexplode(F.get(corrections, _syndrome(F.col("half")))).alias(
                "rank", "flips"
            ),
        )
        .select(
            "fingerprint",
            F.col("half").bitwiseXOR(F.col("flips")).alias("anchor"),
            (F.col("rank") == 0).alias("is_home"),
        )
    )


def _assign_tiles() -> Column:
    """Return a fingerprint's tiles: one column of the anchor's grid, plus one row if this is its home anchor."""
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), name) for name in ("residents", "visitors")
    )

    def make_tile(row: Column, column: Column, is_home: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_home).alias("resides")
        )

    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("residents") - 1),
        lambda i: make_tile(i, column, False),
    )
    home_tiles = F.transform(
        F.sequence(F.lit(0), F.col("visitors") - 1), lambda i: make_tile(row, i, True)
    )
    return F.when(F.col("is_home"), F.concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )


def _find_tile_edges(
    home_hashes: np.ndarray, probe_hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count((home_hashes[:, None] ^ probe_hashes).view(np.uint64))
    rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
    edges = home_hashes[rows], probe_hashes[columns]
    return spanning_stars(*edges) if len(rows) > len(probe_hashes) else edges
