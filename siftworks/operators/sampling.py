"""Top-k selection and seeded sampling that are deterministic regardless of input row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.functions.hashing import shuffle_key
from siftworks.operators.frames import broadcast_if_small
from siftworks.operators.ordered import Order, with_row_numbers, with_running_sums

# Up to this k, Spark limits each group to k rows per task before the shuffle for a ranking window.
_PARTIAL_TOP_K = 1000
_SHUFFLE_BLOCK_BITS = 16


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``."""
    if k < _PARTIAL_TOP_K:
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_row_numbers(df, keys, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def lowest_ids_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return each group's ``k`` rows with the lowest ``id_col`` (a unique integer), numbered in ``rank_col``.

    Row counts per bucket of ``k`` IDs determine a cutoff, so only O(k) rows per group are sorted.
    """
    id_bucket = F.expr(f"`{id_col}` div {max(k, 1)}")
    bucket_counts = df.groupBy(*keys, id_bucket.alias("_range")).count()
    cutoffs = (
        with_running_sums(bucket_counts, keys, ["_range"], {"so_far": F.col("count")})
        .filter(F.col("so_far") - F.col("count") < k)
        .groupBy(*keys)
        .agg(F.max("_range").alias("_cut"))
    )
    candidates = (
        df.join(broadcast_if_small(cutoffs), list(keys))
        .filter(id_bucket <= F.col("_cut"))
        .drop("_cut")
    )
    ranked_df = candidates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(id_col))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def random_order(id_cols: Sequence[str], seed: int, salt: str) -> list[Column | str]:
    """Return a seeded pseudorandom sort order, using the unique key ``id_cols`` to break ties."""
    return [shuffle_key(seed, salt, *id_cols), *id_cols]


def with_random_order_running_sums(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    salt: str,
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add running sums over all rows in :func:`random_order`.

    Hashes are uniformly distributed, so their leading bits define evenly sized blocks. One pass
    computes the block totals; the rows themselves are shuffled once and never checkpointed.
    """
    order_by = random_order(id_cols, seed, salt)
    return with_running_sums(
        df,
        [],
        order_by,
        exprs,
        block=F.shiftright(order_by[0], 64 - _SHUFFLE_BLOCK_BITS),
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    k: int,
    seed: int,
    rank_col: str,
) -> DataFrame:
    """Sample ``k`` rows per group without replacement, numbering them in ``rank_col``."""
    return top_k_per_group(df, keys, random_order(id_cols, seed, "draw"), k, rank_col)


def with_stratified_holdout(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    one_in_n: int,
    seed: int,
    output_col: str,
) -> DataFrame:
    """Flag ``1 / one_in_n`` of each stratum's rows, rounded up, as holdout in the boolean ``output_col``."""
    ranked_df = with_row_numbers(
        df, strata_cols, random_order(id_cols, seed, output_col), "_draw", totals=True
    )
    is_holdout = (F.col("_draw") - 1) * one_in_n < F.col("_draw_total")
    return ranked_df.select(*df.columns, is_holdout.alias(output_col))
