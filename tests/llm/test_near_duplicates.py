"""Tests for SimHash clustering, embedding clustering and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import hamming
from starloom.llm.components import connected_components
from starloom.llm.corpus import read_table
from starloom.llm.neighbours import (
    NNDescentConfig,
    VectorSpace,
    cluster_embeddings,
    mark_core_nodes,
)
from starloom.llm.queries import simhash_components
from starloom.llm.simhash import drop_near_duplicates, simhash_groups
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def reference_simhash(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if np.sum(hashes >> bit & 1) > len(hashes) / 2
    )


def reference_simhash_groups(rows) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_component_roots(fingerprints, edges).items()
    ]


def test_connected_components_of_chains_and_stars_spanning_tasks(frame):
    rng = random.Random(3)
    chain = rng.sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 440)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    rng.shuffle(edges)
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame("a long, b long", edges), links_per_task=40)
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(50, 3, 5)) ** 3, axis=2
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row_costs, thresholds in zip(costs, hamming.allocate_thresholds(costs)):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), np.add(allocation, 1)].sum(),
        )


def test_correlated_bits_share_a_partition():
    correlations = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.8
    assert sorted(map(sorted, hamming.partition_bits(correlations, 4))) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(("distance", "partitions"), [(3, 4), (3, 2), (5, 3)])
def test_hamming_edges_preserve_connectivity_in_skewed_buckets(
    frame, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    monkeypatch.setattr(hamming, "PROBE_COST", 1)
    rng = random.Random(distance)
    centres = [rng.getrandbits(rng.choice([20, 64])) for _ in range(30)]
    unsigned_fingerprints = {
        centre ^ sum(1 << rng.randrange(63) for _ in range(n))
        for centre in centres
        for n in range(7)
    }
    fingerprints = (
        np.array(list(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    actual_edges = hamming.find_hamming_edges(
        frame("fingerprint long", list(zip(fingerprints))).coalesce(2),
        distance,
        tile_rows=16,
    )
    assert find_component_roots(
        fingerprints, rows_of(actual_edges)
    ) == find_component_roots(fingerprints, expected_edges)


def test_simhash_groups_near_duplicates_and_keeps_one_per_group(frame):
    long_text = generate_text(0, 4000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30),
                long_text,
                f"{long_text} more",
                long_text.upper(),
                "two\nwords",
                "äö",
                "ÄÖ",
            ]
        )
    )
    expected = reference_simhash_groups(rows)
    assert [root for _, _, root in expected] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        9,
        4,
        13,
        14,
    ]
    extra_rows = [
        rows[3],
        rows[10],
        (None, long_text),
        (None, "alone"),
        (8, "an id used twice"),
    ]
    docs = frame(DOCS_SCHEMA, rows + extra_rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.lit(2)}
    )
    actual = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in rows_of(simhash_groups(docs))
    ]
    extra_expected = [
        (doc_id, reference_simhash(text), root)
        for (doc_id, text), root in zip(extra_rows, (3, 9, 9, None, 8))
    ]
    assert_same_rows(actual, expected + extra_expected)
    deduplicated_rows = [
        rows[doc_id] for doc_id, _, root in expected if doc_id == root
    ] + extra_rows[3:]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, 1, 2) for row in deduplicated_rows]
    )


def test_simhash_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_simhash_groups(
        rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
    assert_same_rows(simhash_components(spark, sample_dir), expected_hex)


def generate_near_duplicate_vectors(
    background: int, twins: int, crowd: int
) -> np.ndarray:
    """Generate `background` unrelated vectors, `twins` near-duplicates and one cluster of `crowd` vectors.

    The near-duplicates fall around the similarity threshold. The cluster has loosely attached outliers and is
    meant to exceed the size of every neighbour list.
    """
    rng = np.random.default_rng(4)
    unrelated = rng.normal(size=(background, 24))
    near_duplicates = unrelated[:twins] + rng.normal(size=(twins, 24)) * rng.uniform(
        0.05, 0.4, (twins, 1)
    )
    cluster = unrelated[-1] + rng.normal(size=(crowd, 24)) * rng.choice(
        [0.08, 0.08, 0.3], (crowd, 1)
    )
    return np.float32([*unrelated, *near_duplicates, *cluster])


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_embedding_clustering_handles_duplicate_and_invalid_vectors(frame):
    vectors = generate_near_duplicate_vectors(background=300, twins=40, crowd=90)
    vectors = np.float32(
        [*vectors, *vectors[[0, 0, 100, 400]], vectors[101] * 1e30, np.eye(24)[0]]
    )
    adjacency = brute_force_adjacency(vectors)
    expected = [
        (n, adjacency[n].sum(), root, n == root)
        for n, root in find_component_roots(range(436), np.argwhere(adjacency)).items()
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [float("nan")] * 24,
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(vectors[:-1].tolist()),
        (435, [1.0]),
        *enumerate(invalid_vectors, 900),
        (None, [1.0]),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[436:]]
    embeddings_df = frame(VECTORS_SCHEMA, [*rows, rows[5]]).withColumns(
        {"id": F.lit(1), "copies": F.lit(9)}
    )
    config = NNDescentConfig(leaf_size=24, block_size=32, min_recall=1.0)
    assert_same_rows(cluster_embeddings(embeddings_df, search=config), expected)


def test_core_covers_tight_cluster_and_forms_a_clique(frame, scattered):
    rng = np.random.default_rng(5)
    tight_cluster, loose_cluster = (
        1 + rng.normal(size=(200, 24)) * std for std in (0.05, 0.17)
    )
    vectors = np.float32(
        [*tight_cluster, *loose_cluster, tight_cluster[0], -tight_cluster[0]]
    )
    space = VectorSpace(24, "f4")
    bucket = F.expr("vec_id DIV 200")
    columns = {
        "vector": space.pack(F.col("embedding")),
        "bucket": bucket,
        "is_crowded": F.lit(True),
    }
    nodes = frame(VECTORS_SCHEMA, enumerate(vectors.tolist())).withColumns(columns)
    core_ids = sorted(
        row.vec_id
        for row in mark_core_nodes(nodes, space, 0.95).filter("is_core").collect()
    )
    assert (
        core_ids[:200] == list(range(200))
        and 220 < len(core_ids) < 380
        and core_ids[-1] < 400
    )
    assert (
        brute_force_adjacency(vectors[core_ids[200:]]).sum(axis=1)
        == len(core_ids) - 201
    ).all()


def test_recall_audit_raises_when_search_misses_edges(frame):
    embeddings_df = frame(
        "vec_id long, embedding array<double>",
        enumerate(generate_near_duplicate_vectors(300, 100, 0).tolist()),
    )
    low_recall_config = NNDescentConfig(
        neighbours=2, projections=1, leaf_size=2, settled=1.0, attempts=2
    )
    with pytest.raises(RuntimeError, match="Recall is only"):
        cluster_embeddings(embeddings_df, search=low_recall_config)


def test_finds_edges_too_rare_for_audit_sample(frame, caplog):
    vectors = generate_near_duplicate_vectors(background=3000, twins=6, crowd=0)
    config = NNDescentConfig(neighbours=2, projections=4, leaf_size=128, audited=60)
    with caplog.at_level("INFO", "starloom.llm.neighbours"):
        actual = cluster_embeddings(
            frame(VECTORS_SCHEMA, enumerate(vectors.tolist())), search=config
        )
    assert_same_rows(
        actual.select("vec_id", "n_links"),
        list(enumerate(brute_force_adjacency(vectors).sum(axis=1))),
    )
    assert "Audited recall after attempt 2: unmeasured" in caplog.messages


def test_low_recall_search_raises_when_audit_sample_has_no_edges(frame):
    embeddings_df = frame(
        VECTORS_SCHEMA, enumerate(generate_near_duplicate_vectors(600, 2, 0).tolist())
    )
    low_recall_config = NNDescentConfig(
        neighbours=2, projections=1, leaf_size=2, audited=20, attempts=1
    )
    with pytest.raises(RuntimeError, match="Recall is only"):
        cluster_embeddings(embeddings_df, search=low_recall_config)


def test_embedding_clustering_handles_empty_input(frame):
    assert cluster_embeddings(frame(VECTORS_SCHEMA, [])).collect() == []
