"""Test graph-based embedding deduplication against brute force, including low-recall detection."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shiftledger.llm import embedding_duplicates, queries
from shiftledger.llm.embedding_duplicates import (
    LowRecallError,
    cluster_embeddings,
    drop_embedding_duplicates,
)
from shiftledger.llm.flat_graph import ALPHA, NO_EDGE, FlatGraph, build_adjacency
from shiftledger.llm.graph_links import GraphSettings
from shiftledger.llm.vector_cells import NO_CORE, Clustering
from tests.llm.corpora import to_multiset
from tests.llm.embeddings import (
    make_invalid_rows,
    create_embeddings_df,
    is_valid_vector,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def random_unit_vectors(seed, count, width=32):
    return normalize(np.random.default_rng(seed).normal(size=(count, width)))


def make_pairs_at_cosine(seed, points, cosine):
    """Return one random unit vector per point, with the given cosine similarity to that point."""
    orthogonal = random_unit_vectors(seed, *points.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def make_cluster(seed, centre, count, cosine):
    """Return `count` unit vectors with the given cosine similarity to `centre`."""
    return make_pairs_at_cosine(seed, centre.repeat(count, axis=0), cosine)


def to_rows(*matrices):
    vectors = np.vstack(matrices).astype(np.float32).tolist()
    return [(vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors)]


def reference_deduplicate(rows):
    matrix = np.zeros(
        (len(rows), max((len(vector or ()) for _, vector, _ in rows), default=0))
    )
    for row, (_, vector, _) in zip(matrix, rows):
        if is_valid_vector(vector) and any(vector):
            row[: len(vector)] = normalize(np.array(vector))
    adjacency = (matrix @ matrix.T >= 0.95) | np.eye(len(rows), dtype=bool)
    component_ids = np.array(
        [np.inf if vec_id is None else vec_id for vec_id, _, _ in rows], float
    )
    while (
        (
            min_ids := np.where(adjacency, component_ids, np.inf).min(
                axis=1, initial=np.inf
            )
        )
        < component_ids
    ).any():
        component_ids = min_ids
    return Counter(
        (
            vec_id,
            int(links.sum()) - 1,
            None if component_id == np.inf else int(component_id),
            vec_id == component_id,
        )
        for (vec_id, _, _), links, component_id in zip(rows, adjacency, component_ids)
    )


def test_neighbours_satisfy_alpha_pruning_rule():
    points = random_unit_vectors(0, 400, width=4)
    adjacency = build_adjacency(points, degree=16)
    assert (adjacency == NO_EDGE).any()
    for node, row in enumerate(adjacency):
        neighbours = points[row[row != NO_EDGE]]
        assert node not in row and len(neighbours)
        for rank in range(1, len(neighbours)):
            min_distance = np.linalg.norm(
                neighbours[:rank] - neighbours[rank], axis=1
            ).min()
            assert (
                ALPHA * min_distance
                > np.linalg.norm(points[node] - neighbours[rank]) - 1e-4
            )


def test_range_search_has_high_recall_when_results_exceed_beam_width():
    dense_cluster = make_cluster(1, random_unit_vectors(2, 1), 300, 0.99)
    points = np.vstack([dense_cluster, random_unit_vectors(3, 900)])
    adjacency = build_adjacency(points, degree=16)
    graph = FlatGraph(
        points, np.nonzero(adjacency != NO_EDGE)[0], adjacency[adjacency != NO_EDGE]
    )
    query_vectors = make_pairs_at_cosine(4, points, 0.98)
    retrieved = graph.search(query_vectors, 0.95, beam_width=8)
    ground_truth = query_vectors @ points.T >= 0.95
    assert retrieved[:300][ground_truth[:300]].mean() > 0.99
    assert retrieved[300:][ground_truth[300:]].mean() > 0.9


def test_multi_codebook_clustering_finds_nearest_cells_and_dense_cores():
    sample = np.vstack(
        [
            random_unit_vectors(5, 2000),
            make_cluster(6, random_unit_vectors(7, 1), 1000, 0.995),
        ]
    )
    clustering = Clustering.fit(sample, n_cells=900, min_cosine=0.95, core_share=0.1)
    even_codebook, odd_codebook = clustering.codebooks
    centroids = np.zeros((len(even_codebook), len(odd_codebook), 32))
    centroids[..., 0::2], centroids[..., 1::2] = (
        even_codebook[:, None],
        odd_codebook[None],
    )
    distances = np.linalg.norm(sample[:50, None] - centroids.reshape(-1, 32), axis=2)
    assert (
        clustering.cells(sample[:50], 3) == np.argsort(distances, axis=1)[:, :3]
    ).all()
    assert clustering.cores(sample).tolist() == [NO_CORE] * 2000 + [0] * 1000


def test_clusters_match_brute_force(either_plan):
    singletons = random_unit_vectors(8, 300)
    angles = np.linspace(0, 3, 12)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    centre = random_unit_vectors(9, 1)
    dense_cluster = make_cluster(10, centre, 400, 0.996)
    border_points = make_cluster(11, centre, 9, 0.954)
    near_threshold = make_pairs_at_cosine(
        12, singletons[:20], 0.9501
    ), make_pairs_at_cosine(13, singletons[20:40], 0.94995)
    rows = to_rows(
        singletons,
        chain,
        dense_cluster,
        border_points,
        *near_threshold,
        singletons[40:50],
        1e30 * singletons[45:55],
    )
    rows += [
        (-1, [0.0] * 32, 0),
        (-2, [-0.0] * 32, 0),
        (-3, [], 0),
        (-4, [1e-40], None),
    ]
    rows += [rows[60], (None, rows[61][1], 0), (62, rows[63][1], 0)]
    rows += [*make_invalid_rows(), *[(None, [0.0, 0.0, 1.0], 0)] * 2]
    clusters = cluster_embeddings(
        create_embeddings_df(either_plan, rows), settings=GraphSettings(shard_size=128)
    )
    assert to_multiset(clusters, *RESULT_COLUMNS) == reference_deduplicate(rows)


def test_low_recall_retries_with_wider_search_or_raises(spark, monkeypatch):
    points = random_unit_vectors(14, 1000)
    embeddings = create_embeddings_df(
        spark, to_rows(points, make_pairs_at_cosine(15, points, 0.951))
    )
    low_recall_settings = GraphSettings(overlap=1, shard_size=128)
    n_links, recall = (
        cluster_embeddings(embeddings, settings=low_recall_settings, min_recall=0.9)
        .selectExpr("sum(n_links)", "first(recall)")
        .first()
    )
    assert n_links / 2000 >= 0.9 and recall == pytest.approx(n_links / 2000, abs=0.02)
    monkeypatch.setattr(embedding_duplicates, "MAX_ATTEMPTS", 1)
    with pytest.raises(LowRecallError):
        cluster_embeddings(embeddings, settings=low_recall_settings, min_recall=0.9)


@pytest.mark.parametrize("rows", [[], make_invalid_rows(), [(7, [2.0], 0)]])
def test_handles_empty_invalid_and_single_row_inputs(spark, rows):
    assert to_multiset(
        cluster_embeddings(create_embeddings_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_deduplicate(rows)


def test_query_matches_brute_force_on_full_table(spark, samples):
    records = pq.read_table(samples / "sf0.01" / "embeddings.parquet").to_pylist()
    expected = reference_deduplicate([tuple(row.values()) for row in records])
    assert (
        to_multiset(
            queries.embedding_duplicates(spark, f"{samples}/sf0.01"), *RESULT_COLUMNS
        )
        == expected
    )


def test_keeps_one_doc_id_per_cluster_and_preserves_columns(spark):
    points = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (3, [0.0, 1.0]),
        (3, [2.0, 0.0]),
        (4, None),
    ]
    clusters = cluster_embeddings(
        spark.createDataFrame(points, "vec_id long, embedding array<double>")
    )
    rows = [(doc_id, "own", "columns") for doc_id in (1, 1, 2, 3, 4, 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, vec_id string, kept string")
    result = drop_embedding_duplicates(docs, clusters, "doc_id").orderBy(
        docs["doc_id"].asc_nulls_last()
    )
    assert result.collect() == [row for row in rows if row[0] != 2]
    assert drop_embedding_duplicates(docs.limit(0), clusters, "doc_id").isEmpty()
