"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from siftworks.llm.components import connected_components
from siftworks.llm.jobs import near_duplicate_groups
from siftworks.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from siftworks.operators.frames import small_frame
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import records


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates():
    texts = [
        generate_text(800, seed) + f" edit {generate_text(variant, variant)}"
        for seed in range(8)
        for variant in range(10)
    ]
    return list(enumerate(texts + texts[:5], 100))


@pytest.fixture(scope="module")
def expected():
    rows = [
        (doc_id, text, reference_simhash(text))
        for doc_id, text in make_near_duplicates() + make_edge_case_rows()
    ]
    fingerprints = {fingerprint for _, _, fingerprint in rows}
    roots = find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert 8 < len(set(roots.values())) < len(fingerprints) - 20

    def get_canonical_id(fingerprint):
        return min(
            (
                i
                for i, _, other in rows
                if roots[other] == roots[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, text, f"{fingerprint:016x}", get_canonical_id(fingerprint))
        for doc_id, text, fingerprint in rows
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path, expected):
    data_dir = write_tables(
        tmp_path, documents=documents([row[:2] for row in expected])
    )
    assert to_sorted_tuples(near_duplicate_groups(spark, data_dir)) == to_sorted_tuples(
        [(row[0], *row[2:]) for row in expected]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected):
    docs_df = frame(spark, [row[:2] for row in expected])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        list({row[:2] for row in expected if row[0] == row[3]})
    )


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_edges_match_brute_force_regardless_of_flipped_bit_positions(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(600):
        bits = rng.getrandbits(64)
        positions = rng.choice(
            [range(64), range(32), range(32, 64), [0, 1, 30, 31, 32, 62, 63]]
        )
        flip_mask = sum(
            1 << position
            for position in rng.sample(
                positions, rng.choice([1, distance, distance + 1])
            )
        )
        fingerprints |= {bits - 2**63, (bits ^ flip_mask) - 2**63}
    edges_df = find_near_duplicate_edges(
        small_frame(spark, [(bits,) for bits in fingerprints], "fingerprint long"),
        distance,
    )
    assert set(map(frozenset, to_sorted_tuples(edges_df))) == set(
        map(frozenset, find_near_duplicate_pairs(fingerprints, distance))
    )


def test_tiling_dense_cluster_preserves_components_with_fewer_edges(spark):
    fingerprints = [i << 5 for i in range(1024)] + [-1, -2]
    edges = to_sorted_tuples(
        find_near_duplicate_edges(
            small_frame(spark, [(bits,) for bits in fingerprints], "fingerprint long"),
            tile_size=100,
        )
    )
    pairs = find_near_duplicate_pairs(fingerprints, 3)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 8


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(1999, leaf) for leaf in range(1000, 1300)],
        (5000, 5000),
        (5001, None),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    valid_edges = [edge for edge in edges if None not in edge]
    roots = find_component_roots(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    actual_df = connected_components(small_frame(spark, edges, "node long, other long"))
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_table_has_no_near_duplicate_groups(spark):
    assert records(near_duplicates(frame(spark, []))) == []
