"""Skew-tolerant joins against lookup tables of any size.

Small lookup tables are broadcast. Larger ones use a shuffle join with salted hot keys: each hot key's
rows are distributed across several salt buckets, and its lookup rows are replicated to every bucket.
Both strategies return the same rows as a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.operators.frames import materialize_counted, checkpoint_and_check_size

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALTED_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialized and size-checked once for reuse across joins."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, lookup_df: DataFrame) -> Lookup:
        """Checkpoint ``lookup_df`` and check whether it is small enough to broadcast."""
        return cls(*checkpoint_and_check_size(lookup_df))

    def renamed(self, *column_names: str) -> Lookup:
        """Return this lookup with its columns renamed."""
        return Lookup(self.table.toDF(*column_names), self.is_small)

    def join(
        self, df: DataFrame, join_keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` with the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
        if self.is_small:
            return df.join(F.broadcast(self.table), join_keys, how)
        return salted_join(df, self.table, join_keys, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``df.join(lookup_df, join_keys, how)``, broadcasting or salting to avoid skew on hot keys."""
    return Lookup.of(lookup_df).join(df, join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Shuffle join with the hot keys of ``df``, including null, salted. Rows per key are counted eagerly.

    Each salt bucket has about ``max(slice_rows, total hot key rows / MAX_SALTED_KEYS)`` rows,
    and no unsalted key exceeds that size. The salt is derived from the source partition ID, so duplicate
    rows are also distributed and a retried task assigns the same salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted {how} join would repeat the table's unmatched rows."
        )
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    ).alias("_key")
    key_counts = df.groupBy(key_hash).count().filter(F.col("count") > slice_rows)
    hot_keys, metrics = materialize_counted(
        key_counts.orderBy(F.desc("count")).limit(MAX_SALTED_KEYS), total=F.sum("count")
    )
    n_buckets = F.ceil(
        F.col("count") / max(slice_rows, metrics["total"] / MAX_SALTED_KEYS)
    ).cast("int")
    # Safe to broadcast: two numeric columns and at most MAX_SALTED_KEYS rows.
    bucket_counts = F.broadcast(hot_keys.select("_key", n_buckets.alias("_slices")))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(bucket_counts, "_key", "left")
            .withColumn("_salt", salt)
            .drop("_key", "_slices")
        )

    n_salts = F.coalesce("_slices", F.lit(1))
    salted_df = with_salt(df, F.spark_partition_id() % n_salts)
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
