"""Test SimHash components and vantage-point tree search against a brute-force reference."""

import random

import numpy as np
import pytest

from isotherm.llm import simhash, vantage
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)
from tests.support import make_df


def clustered_points(seed=0):
    """Generate random points, random walks that cross tree splits, and one dense cluster."""
    rng = random.Random(seed)
    points = {rng.getrandbits(64) for _ in range(600)} | {1 << bit for bit in range(64)}
    for _ in range(60):
        point = rng.getrandbits(64)
        for _ in range(10):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            points.add(point)
    return sorted(points | {point ^ rng.getrandbits(14) << 20 for _ in range(700)})


@pytest.mark.parametrize("size", [1, 4, 7])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(size):
    for text in (
        "",
        " \n",
        "one",
        "One TWO",
        "a b c d e",
        "É\x1fé x y",
        generate_text(0, 200),
    ):
        assert simhash.fingerprint(text.encode(), size) == brute_force.fingerprint(
            text, size
        )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
@pytest.mark.parametrize("leaf_points", [1, 48])
def test_close_pairs_match_brute_force(max_distance, leaf_points):
    points = np.array(clustered_points(), np.uint64)
    tree = vantage.build_tree(points, leaf_points)
    probes = vantage.Probes.at_home(points, max_distance)
    actual = {
        (min(pair), max(pair))
        for endpoints in vantage.find_close_pairs(tree, probes, max_distance)
        for pair in zip(*(side.tolist() for side in endpoints))
    }
    assert actual == brute_force.close_pairs(points.tolist(), max_distance)


def test_distance_bounds_prune_most_comparisons():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64))
    routed_probes = vantage.route_probes(
        vantage.build_tree(points), vantage.Probes.at_home(points, 4), 4
    )
    n_comparisons = sum(
        len(leaf.points) * len(probes.points) for leaf, probes in routed_probes
    )
    assert n_comparisons < len(points) ** 2 / 12


def test_spanning_edges_preserve_connected_components_across_shards(spark):
    points = clustered_points()
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()
    nodes = make_df(spark, "fingerprint bigint", zip(signed_points))
    spanning_edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_spanning_edges(nodes, 4, 80).collect()
    ]
    pairs = brute_force.close_pairs(points, 4)
    actual, expected = (
        brute_force.find_component_roots(points, edges)
        for edges in (spanning_edges, pairs)
    )
    assert actual == expected
    assert len(spanning_edges) < len(pairs) / 3


def test_components_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows()
    result = simhash.find_near_duplicates(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sort_rows(actual) == sort_rows(brute_force.components(rows))
    assert {row.component_id for row in result if row.doc_id in (3, 7, 91)} == {3}
    assert all(row.doc_id == row.component_id for row in result if row.kept)


def test_merges_components_across_shards_and_tasks(spark):
    words = generate_text(0, 400).split()
    rng = random.Random(0)
    rows = []
    for doc_id in rng.sample(range(1000), 300):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    result = simhash.find_near_duplicates(make_documents_df(spark, rows), shard_size=40)
    expected = [(doc_id, root) for doc_id, _, root in brute_force.components(rows)]
    assert sort_rows(result.select("doc_id", "component_id").collect()) == sort_rows(
        expected
    )
    assert 1 < len({root for _, root in expected}) < len(rows) / 2
