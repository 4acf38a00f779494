"""Test near-duplicate clustering against an all-pairs comparison of SimHash fingerprints."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shiftledger.llm.bk_tree import BKForest
from shiftledger.llm.hamming_links import build_bucket_masks, hamming_links
from shiftledger.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lower,
    make_edge_case_rows,
    prose,
    split_words,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def cluster_within_radius(fingerprints, radius):
    pairs = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    )
    return find_connected_components(fingerprints, pairs)


def make_clustered_fingerprints():
    rng = random.Random(1)

    def flip_random_bits(centre, max_flips, positions=range(64)):
        return to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(positions, rng.randint(0, max_flips)))
        )

    centres = [rng.getrandbits(64) for _ in range(30)]
    small_clusters = [
        flip_random_bits(centre, 5) for centre in centres for _ in range(6)
    ]
    large_cluster = [flip_random_bits(centres[0], 6) for _ in range(200)]
    dense_cluster = [
        flip_random_bits(centres[1], 7, range(0, 35, 5)) for _ in range(200)
    ]
    chain = [to_signed_int64(2**bits - 1) for bits in range(0, 65, 4)]
    return small_clusters + large_cluster + dense_cluster + chain


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_forest_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr("shiftledger.llm.bk_tree.MAX_FRONTIER", 500)
    fingerprints = np.unique(make_clustered_fingerprints())
    forest = BKForest.build(fingerprints & 3, fingerprints)
    matches = [
        pair
        for query_indices, node_indices in forest.search(
            fingerprints & 3, fingerprints, radius
        )
        for pair in zip(
            fingerprints[query_indices].tolist(), forest.nodes[node_indices].tolist()
        )
    ]
    same_tree_pairs = [
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
        if a & 3 == b & 3
    ]
    assert sorted(matches) == [
        pair for pair in same_tree_pairs if hamming_distance(*pair) <= radius
    ]


def test_splitting_skewed_buckets_preserves_connected_components(
    either_plan, monkeypatch
):
    monkeypatch.setattr("shiftledger.llm.hamming_links.BLOCK_PROBES", 100)
    fingerprints = make_clustered_fingerprints()
    df = either_plan.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = hamming_links(df, 4, max_tree_nodes=24).collect()
    assert find_connected_components(fingerprints, edges) == cluster_within_radius(
        fingerprints, 4
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 5), (10**8, 15), (10**10, 35)]
)
def test_flipping_four_bits_preserves_at_least_one_bucket_key(n_fingerprints, n_masks):
    masks = build_bucket_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def make_corpus():
    original = prose("original", 150)
    variants = [(10 + i, f"{original} ending{i}") for i in range(12)]
    duplicates = [
        (100 + i, prose("copied").upper() if i % 2 else prose("copied"))
        for i in range(60)
    ]
    return (
        [(i, prose(i)) for i in range(8)]
        + variants
        + duplicates
        + [(None, original)]
        + make_edge_case_rows()
    )


def test_clusters_match_brute_force(either_plan):
    rows = make_corpus()
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = cluster_within_radius(fingerprints, 4)

    def get_component_id(fingerprint):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in clusters[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result = cluster_near_duplicates(create_documents_df(either_plan, rows))
    expected = Counter(
        (row[0], fingerprint, get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == expected
    assert any(len(cluster) > 1 for cluster in clusters.values())


def test_keeps_exactly_one_row_per_cluster(either_plan):
    rows = make_corpus()
    docs = create_documents_df(either_plan, rows)
    deduplicated_df = drop_near_duplicates(docs)
    clusters = cluster_within_radius([reference_simhash(text) for _, text in rows], 4)
    deduplicated_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        clusters[reference_simhash(row.text)] for row in deduplicated_rows
    ) == Counter(set(clusters.values()))
    assert {10, 100, 1000} <= {row.doc_id for row in deduplicated_rows}


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
