"""Tests for the general-purpose operators on skewed and edge-case data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.models.training import MAX_ROWS_PER_TASK, task_count
from siftworks.operators import ordered, sampling
from siftworks.operators.chains import find_reachable_nodes
from siftworks.operators.claims import with_grants
from siftworks.operators.frames import broadcast_if_small, fetch
from siftworks.operators.vocabulary import top_terms
from siftworks.session import overridden
from tests.support import assert_same_rows, index_by_key


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(0).choice
    keys = ["hot"] * 10 + [None] * 5 + list("abcde")
    return [
        {
            "key": choice(keys),
            "id": 7 * n - 900,
            "value": choice([None, *range(-5, 40)]),
        }
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, id bigint, value bigint"
    )


@pytest.fixture(scope="module")
def groups(rows):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row["key"]].append(row)
    return rows_by_key


def values(rows):
    return [row["value"] for row in rows if row["value"] is not None]


def test_running_sums_span_partitions(frame, groups):
    expected = [
        {**row, "sum": sum(values(group[: i + 1])), "sum_total": sum(values(group))}
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        ordered.with_running_sums(
            frame, ["key"], ["id"], {"sum": F.col("value")}, totals=True
        ),
        expected,
    )


def test_running_minima_support_descending_order(frame, groups):
    expected = [
        {**row, "least": min(values(group[i:]), default=None)}
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        ordered.with_running_minima(
            frame, ["key"], [F.desc("id")], {"least": F.col("value")}
        ),
        expected,
    )


def test_row_numbers_and_top_k_span_partitions(frame, groups):
    expected = [
        {**row, "place": rank}
        for group in groups.values()
        for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        ordered.with_row_numbers(frame, ["key"], ["id"], "place"), expected
    )
    top_k = [row for row in expected if row["place"] <= 40]
    assert_same_rows(
        sampling.top_k_per_group(frame, ["key"], ["id"], 40, "place"), top_k
    )
    non_null_df = frame.dropna(subset="key")
    assert_same_rows(
        sampling.lowest_ids_per_group(non_null_df, ["key"], "id", 40, "place"),
        [row for row in top_k if row["key"]],
    )


def test_quantiles_are_exact(frame, groups):
    quantiles = {"least": 0.0, "low": 0.25, "median": 0.5, "most": 1.0}
    expected = [
        {
            "key": key,
            **{
                name: float(np.quantile(values(group), q))
                for name, q in quantiles.items()
            },
        }
        for key, group in groups.items()
    ]
    assert_same_rows(
        ordered.exact_quantiles(frame, ["key"], F.col("value"), quantiles), expected
    )


def test_top_terms_breaks_ties_by_term(spark):
    counts = {f"term {i}": i % 7 for i in range(100)}
    top_df = top_terms(
        spark.createDataFrame(
            list(counts.items()), "term string, n_occurrences bigint"
        ),
        20,
    )
    assert [row.term for row in top_df.sort("place").collect()] == sorted(
        counts, key=lambda t: (-counts[t], t)
    )[:20]


def test_find_reachable_nodes_traverses_entire_chains(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 3) for n in range(100)], "node bigint, successor bigint"
    )
    reachable_df = find_reachable_nodes(
        spark.createDataFrame([(0,), (91,), (500,)], "node bigint"), edges_df
    )
    assert sorted(row.node for row in reachable_df.collect()) == sorted(
        [*range(0, 103, 3), 91, 94, 97, 100, 500]
    )


def test_broadcast_if_small_respects_size_threshold(frame, capsys):
    for max_bytes, strategy in ((10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        frame.join(
            broadcast_if_small(frame.groupBy("key").count(), max_bytes), "key"
        ).explain()
        assert strategy in capsys.readouterr().out


def test_fetch_raises_instead_of_truncating(frame):
    with pytest.raises(InputError, match="more than 599 rows"):
        fetch(frame, "rows", 599)


@pytest.mark.parametrize("walk_limit", [1000, 40])
def test_grants_match_reference_under_low_and_high_contention(spark, walk_limit):
    rng = random.Random(5)
    claims = []
    held_until = {}
    expected = {}
    for i in range(300):
        resource = rng.choice(["crowded", f"quiet {rng.randrange(20)}"])
        freed_at = None if i % 97 == 96 else (i + rng.randrange(30), 1)
        claims.append((i, resource, (i, 0), freed_at))
        expected[i] = resource not in held_until or (
            held_until[resource] is not None and (i, 0) > held_until[resource]
        )
        if expected[i]:
            held_until[resource] = freed_at
    time_type = "struct<day: bigint, turn: bigint>"
    df = spark.createDataFrame(
        claims[::-1],
        f"id bigint, phone string, position {time_type}, freed_at {time_type}",
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = index_by_key(with_grants(df, "phone", "id", walk_limit), "id")
    assert {claim_id: row["granted"] for claim_id, row in actual.items()} == expected


def test_task_count_bounds_rows_per_task_regardless_of_core_count(spark):
    assert task_count(spark, 0, 1000) == task_count(spark, 1000, 1000) == 1
    assert task_count(spark, 10**12, 1000) * MAX_ROWS_PER_TASK >= 10**12
