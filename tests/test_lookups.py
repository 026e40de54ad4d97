"""Tests for joining a lookup table too large to broadcast, with data skewed toward two join keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siftworks.catalog import all_jobs
from siftworks.operators.frames import BROADCAST_SETTING, small_frame
from siftworks.operators.lookups import join_lookup, salted_join
from siftworks.session import overridden
from tests.support import assert_same_rows, records, sample_dir


@pytest.fixture(scope="module")
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(6000, numPartitions=24).select(
        F.lit("same").alias("value"), key.alias("key")
    )


@pytest.fixture(scope="module")
def table(spark):
    entries = [(key, f"entry {key}") for key in range(1, 900, 2)] + [
        (7, "second entry"),
        (None, "no key"),
    ]
    return small_frame(spark, entries, "key int, entry string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    salted_df = salted_join(rows, table, ["key"], how, slice_rows=100)
    plain_df = rows.join(table, "key", how)
    assert salted_df.dtypes == plain_df.dtypes and Counter(
        salted_df.collect()
    ) == Counter(plain_df.collect())


def test_salted_join_spreads_skewed_keys_with_identical_rows(spark, rows, table):
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "37"},
    ):
        joined_df = salted_join(rows, table, ["key"], "left", slice_rows=100)
        row_counts = Counter(joined_df.select("key", F.spark_partition_id()).collect())
    for skewed_key in (7, None):
        partition_sizes = [
            count for (key, _), count in row_counts.items() if key == skewed_key
        ]
        assert max(partition_sizes) <= sum(partition_sizes) / 4


def test_salted_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="would repeat"):
        salted_join(rows, table, ["key"], "full")


def test_join_lookup_uses_session_broadcast_threshold(spark, rows, table, capsys):
    for max_bytes, is_salted in (("1000000", False), ("100", True)):
        with overridden(spark, {BROADCAST_SETTING: max_bytes}):
            join_lookup(rows, table, "key").explain()
        assert ("_salt" in capsys.readouterr().out) == is_salted


@pytest.mark.parametrize(
    "name", ["identity_term_counts", "rewrite_embedding_match", "link_verification"]
)
def test_job_output_is_unchanged_with_broadcast_disabled(spark, name):
    expected = records(all_jobs()[name](spark, sample_dir("sf0.001")))
    with overridden(spark, {BROADCAST_SETTING: "-1"}):
        assert_same_rows(all_jobs()[name](spark, sample_dir("sf0.001")), expected)
