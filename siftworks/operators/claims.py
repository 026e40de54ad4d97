"""First-come, first-served resolution of exclusive claims on a resource."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftworks.operators.chains import find_reachable_nodes
from siftworks.operators.frames import broadcast_if_small, explode_rows
from siftworks.operators.ordered import with_running_minima
from siftworks.session import materialize

# Maximum number of claims per resource to scan sequentially in a single task.
SEQUENTIAL_SCAN_LIMIT = 500_000
_NEVER = 2**63 - 1


def with_grants(
    claims: DataFrame,
    resource_col: str,
    id_col: str,
    scan_limit: int = SEQUENTIAL_SCAN_LIMIT,
) -> DataFrame:
    """Add a ``granted`` flag, true if the resource is free when claimed. ``id_col`` identifies each claim.

    A claim starts at ``position`` and, if granted, holds the resource until ``freed_at``, or indefinitely
    if that is null. Both are structs of times and integers, and no claim may start exactly when another
    starts or ends. Each resource's claims are scanned in order, except for hot keys with more than
    ``scan_limit`` claims, which are resolved with distributed joins.
    """
    hot_keys = (
        claims.groupBy(resource_col)
        .count()
        .filter(F.col("count") > scan_limit)
        .select(resource_col)
    )
    if hot_keys.isEmpty():
        return _grant_by_scan(claims, resource_col)
    hot_keys = broadcast_if_small(hot_keys)
    regular_df, skewed_df = (
        claims.join(hot_keys, resource_col, how) for how in ("left_anti", "left_semi")
    )
    return _grant_by_scan(regular_df, resource_col).unionByName(
        _grant_by_pointer_doubling(materialize(skewed_df), resource_col, id_col)
    )


def _grant_by_scan(claims: DataFrame, resource_col: str) -> DataFrame:
    def to_sort_keys(structs: pa.StructArray) -> Iterator[tuple[int, ...]]:
        return zip(
            *[
                field.cast(pa.int64()).fill_null(_NEVER).to_numpy().tolist()
                for field in structs.flatten()
            ]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_resource = held_until = None
        for batch in batches:
            granted = []
            intervals = zip(
                to_sort_keys(batch["position"]), to_sort_keys(batch["freed_at"])
            )
            for resource, (start, end) in zip(
                batch[resource_col].to_pylist(), intervals
            ):
                granted.append(
                    held_until is None
                    or resource != held_resource
                    or start > held_until
                )
                if granted[-1]:
                    held_resource, held_until = resource, end
            yield batch.append_column("granted", pa.array(granted, pa.bool_()))

    sorted_df = claims.repartition(resource_col).sortWithinPartitions(
        resource_col, "position"
    )
    return sorted_df.mapInArrow(
        scan_partition, claims.withColumn("granted", F.lit(None).cast("boolean")).schema
    )


def _grant_by_pointer_doubling(
    claims: DataFrame, resource_col: str, id_col: str
) -> DataFrame:
    """Link each claim to the first one starting after it ends, then grant the chain from the earliest claim."""
    event_rows = explode_rows(
        {"moment": F.col("position"), "is_start": True},
        {"moment": F.col("freed_at"), "is_start": False},
    )
    events = claims.select(
        resource_col, F.col(id_col).alias("node"), event_rows
    ).filter(F.col("moment").isNotNull())
    next_start = {"next": F.when(F.col("is_start"), F.struct("moment", "node"))}
    edges = (
        with_running_minima(
            events, [resource_col], [F.desc("moment"), "node"], next_start
        )
        .filter(~F.col("is_start") & F.col("next").isNotNull())
        .select("node", F.col("next.node").alias("successor"))
    )
    heads = claims.groupBy(resource_col).agg(F.min_by(id_col, "position").alias("node"))
    granted_df = find_reachable_nodes(heads, edges).select(
        F.col("node").alias(id_col), F.lit(True).alias("granted")
    )
    return claims.join(granted_df, id_col, "left").fillna({"granted": False})
