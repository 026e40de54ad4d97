"""Running sums, row numbers and quantiles over groups of any size.

A regular window sorts an entire group in one task. These operators split each group into ordered
blocks, apply the window within each block, and combine the results using per-block aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.operators.frames import broadcast_if_small
from siftworks.session import materialize

Order = Sequence[Column | str]

_GROUP, _BLOCK = "_group", "_block"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    exprs: Mapping[str, Column],
    *,
    totals: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in ``exprs``.

    ``order_by`` must not have ties within a group. ``totals`` also adds each group's total
    as ``<name>_total``. Pass ``block`` if a column that is non-decreasing in the sort order already
    splits the groups into small blocks; otherwise the rows are range-partitioned and checkpointed.
    """

    def null_safe_add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _prefix_scan(df, keys, order_by, exprs, F.sum, null_safe_add, totals, block)


def with_running_minima(
    df: DataFrame, keys: Sequence[str], order_by: Order, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running minimum for each entry in ``exprs``, including the current row and ignoring nulls."""
    return _prefix_scan(df, keys, order_by, exprs, F.min, F.least, False, None)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    *,
    totals: bool = False,
) -> DataFrame:
    """Number each group's rows from 1; ``totals`` adds the group size as ``<output_col>_total``.

    The rows are shuffled once and checkpointed, so the result is cheap to reuse.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return with_row_numbers_by_block(
        partitioned_df,
        keys,
        order_by,
        output_col,
        F.spark_partition_id(),
        totals=totals,
    )


def with_row_numbers_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    block: Column,
    *,
    totals: bool = False,
) -> DataFrame:
    """Number rows like :func:`with_row_numbers` without the shuffle; no ``block`` of a group may span partitions."""
    checkpointed_df = materialize(
        df.sortWithinPartitions(*keys, *order_by).withColumns(
            {_BLOCK: block, "_place": F.monotonically_increasing_id()}
        )
    ).withColumn(_GROUP, F.struct(F.lit(0), *keys))
    group_window = Window.partitionBy(_GROUP)
    cumulative_rows = F.sum("rows").over(group_window.orderBy(_BLOCK))
    offsets = (
        checkpointed_df.groupBy(_GROUP, _BLOCK)
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            _GROUP,
            _BLOCK,
            (cumulative_rows - F.col("last_place")).alias("_offset"),
            F.sum("rows").over(group_window).alias(f"{output_col}_total"),
        )
    )
    return checkpointed_df.join(broadcast_if_small(offsets), [_GROUP, _BLOCK]).select(
        *df.columns,
        (F.col("_place") + F.col("_offset")).alias(output_col),
        *([f"{output_col}_total"] if totals else []),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value``, linearly interpolated.

    Unlike the built-in ``percentile``, this does not collect a group's distinct values in one task.
    """
    value_counts = (
        df.groupBy(*keys, value.cast("double").alias("value"))
        .count()
        .dropna(subset="value")
    )
    ranked_df = with_running_sums(
        value_counts, keys, ["value"], {"rank": F.col("count")}, totals=True
    )

    def quantile(q: float) -> Column:
        position = (F.col("rank_total") - 1) * q
        lower = F.min(F.when(F.col("rank") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*keys).agg(
        *[quantile(q).alias(name) for name, q in probabilities.items()]
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    totals: bool,
    block: Column | None,
) -> DataFrame:
    if block is None:
        # Range boundaries are sampled, so checkpoint to keep block assignments stable across reuse.
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        blocks_df = materialize(
            partitioned_df.withColumn(_BLOCK, F.spark_partition_id())
        )
    else:
        blocks_df = df.withColumn(_BLOCK, block)
    blocks_df = blocks_df.withColumn(_GROUP, F.struct(F.lit(0), *keys))

    block_window = Window.partitionBy(_GROUP, _BLOCK).orderBy(*order_by)
    group_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    local_cols = {}
    carryover_cols = {}
    output_cols = {}
    for name, expr in exprs.items():
        local_cols[f"_local_{name}"] = aggregate(expr).over(
            block_window.rowsBetween(start, 0)
        )
        carryover_cols[f"_before_{name}"] = aggregate(F.col(name)).over(
            group_window.rowsBetween(start, -1)
        )
        output_cols[name] = combine(F.col(f"_before_{name}"), F.col(f"_local_{name}"))
        if totals:
            local_cols[f"_block_{name}"] = aggregate(expr).over(
                block_window.rowsBetween(start, end)
            )
            carryover_cols[f"_group_{name}"] = aggregate(F.col(name)).over(
                group_window.rowsBetween(start, end)
            )
            output_cols[f"{name}_total"] = F.coalesce(
                f"_group_{name}", f"_block_{name}"
            )

    carryover_df = (
        blocks_df.groupBy(_GROUP, _BLOCK)
        .agg(*[aggregate(expr).alias(name) for name, expr in exprs.items()])
        .withColumns(
            {
                **carryover_cols,
                "_blocks": F.count(F.lit(1)).over(group_window.rowsBetween(start, end)),
            }
        )
        .filter(F.col("_blocks") > 1)
        .select(_GROUP, _BLOCK, *carryover_cols)
    )
    if block is None:
        # Only a range's first and last groups can span partitions, so this is at most two rows per partition.
        carryover_df = F.broadcast(carryover_df)
    elif not keys:
        carryover_df = broadcast_if_small(carryover_df)
    joined_df = blocks_df.withColumns(local_cols).join(
        carryover_df, [_GROUP, _BLOCK], "left"
    )
    return joined_df.select(
        *df.columns, *[expr.alias(name) for name, expr in output_cols.items()]
    )
