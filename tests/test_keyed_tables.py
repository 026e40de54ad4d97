"""Tests for changelog-backed keyed tables, using a dict as the reference model."""

import random

from siftworks.operators.frames import small_frame
from siftworks.sources.commits import CommitStore
from siftworks.sources.keyed_tables import KeyedTable

SCHEMA = "id bigint, owner bigint, value string"


def test_table_is_reconstructed_from_snapshots_and_changes(spark, tmp_path):
    store, rng, expected = CommitStore(spark, str(tmp_path)), random.Random(0), {}

    def load_table():
        return KeyedTable(
            store, store.latest(), "things", SCHEMA, ["id"], snapshot_every=3
        )

    assert load_table().read().collect() == []
    for version, owners in enumerate([range(10), [1, 2], [2, 3], [], [1, 2]]):
        old_df = load_table().matching(
            small_frame(spark, [(owner,) for owner in owners] * 2, "owner bigint")
        )
        old_rows = sorted(row for row in expected.values() if row[1] in owners)
        assert sorted(map(tuple, old_df.collect())) == old_rows
        ids = [n for n in range(100) if n % 10 in owners and rng.random() < 0.6]
        new_rows = [(n, n % 10, rng.choice([None, f"version {version}"])) for n in ids]
        store.commit(
            lambda pending: load_table().write(
                pending, small_frame(spark, new_rows, SCHEMA), old_df.drop("value")
            )
        )

        expected = {
            row[0]: row
            for row in [
                *(row for row in expected.values() if row[1] not in owners),
                *new_rows,
            ]
        }
        assert sorted(map(tuple, load_table().read().collect())) == sorted(
            expected.values()
        )
        if version % 3:
            assert spark.read.parquet(
                store.path(version, "things_changes")
            ).count() == len(old_rows) + len(new_rows)
    assert [
        path.parent.name[-1] for path in sorted(tmp_path.glob("commit-*/things"))
    ] == ["0", "3"]
