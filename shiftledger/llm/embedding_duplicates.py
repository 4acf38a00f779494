"""Cluster near-duplicate embeddings into connected components using a cosine similarity threshold.

Identical vectors are collapsed into one node, and all nodes are indexed in a sharded proximity graph.
Links are verified in double precision, so there are no false positives. Recall is estimated by
comparing a sample of nodes against all other nodes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from shiftledger.llm.batches import ColumnBatch, map_partitions
from shiftledger.llm.corpus import materialize
from shiftledger.llm.graph_links import GraphSettings, quantize_directions, search_links
from shiftledger.llm.vector_cells import NO_CORE, Clustering
from shiftledger.llm.vectors import as_unit_vectors
from shiftledger.operators.components import connected_components
from shiftledger.operators.skew import SaltedKey, join_aggregate

logger = logging.getLogger(__name__)

MIN_COSINE = 0.95
MAX_ATTEMPTS = 3

# Two 64-bit hashes that together identify a vector.
_DIGEST_COLUMNS = ["digest", "check_digest"]
_ROW_BATCH_SIZE = 1024


class LowRecallError(RuntimeError):
    """Raised when the estimated recall is still below the minimum after the last attempt."""


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.95,
    fit_size: int = 8192,
    audit_size: int = 2048,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `recall` for each input row.

    `component_id` is the smallest id in the connected component, and rows with that id are kept.
    Clustering is fitted on about `fit_size` distinct vectors. About `audit_size` vectors are checked
    by brute force, and `recall` is the fraction of their links that the search found. If it is below
    `min_recall`, the search is retried with double the overlap and beam width. `LowRecallError` is
    raised after `MAX_ATTEMPTS` attempts.

    Vectors that are null, empty or zero, or have a null or non-finite component, get no links.
    Shorter vectors are zero-padded. Each row counts as a separate vector, so duplicate rows link to
    each other and are kept or dropped together. Rows with a null id are never kept. Only `vec_id`
    and `embedding` are read, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("The cosine at which vectors link must lie between 0 and 1.")
    rows = _add_digests(vectors)
    dataset = _VectorDataset.of(rows.filter("digest IS NOT NULL"))
    if not dataset.n_nodes:
        singletons = rows.selectExpr(
            "vec_id", "bigint(NULL) AS n_links", "vec_id AS component_id"
        )
        return _select_output_columns(singletons, recall=1.0)
    sample = as_unit_vectors(
        dataset.sample("digest", fit_size)["embedding"], dataset.width
    )
    probes = dataset.sample("check_digest", audit_size)
    for _ in range(MAX_ATTEMPTS):
        nodes = _assign_nodes_to_cells(dataset, sample, min_cosine, settings)
        graph_links = search_links(nodes, dataset.width, min_cosine, settings)
        links = materialize(graph_links.unionByName(_count_core_links(nodes))).rows
        recall = _estimate_recall(nodes, links, probes, dataset.width, min_cosine)
        logger.info("Audited recall %.4f with %s", recall, settings)
        if recall >= min_recall:
            components = materialize(_compute_node_components(nodes, links))
            if components.is_small:
                return _select_output_columns(
                    rows.join(components.lookup, _DIGEST_COLUMNS, "left"), recall
                )
            salted_key = SaltedKey(rows, "digest", "vec_id")
            return _select_output_columns(
                salted_key.join(rows, components.rows, "left", ["check_digest"]), recall
            )
        settings = settings.widened()
    raise LowRecallError(
        f"The audit found a recall of {recall:.3f}, short of {min_recall}."
    )


def drop_embedding_duplicates(
    rows: DataFrame, clusters: DataFrame, id_column: str = "vec_id"
) -> DataFrame:
    """Drop the vectors, or their source documents, that `cluster_embeddings` marked as duplicates.

    All columns are preserved. Rows with no vector or no id are retained, since they cannot be
    identified as duplicates. Rows that share an id are all retained if any vector with that id is kept.
    """
    keep_flags = clusters.groupBy("vec_id").agg(bool_or("kept").alias("kept"))
    duplicate_ids = materialize(keep_flags.filter("NOT kept").select("vec_id")).lookup
    return rows.join(
        duplicate_ids, rows[id_column] == duplicate_ids["vec_id"], "left_anti"
    )


@dataclass(frozen=True)
class _VectorDataset:
    """Rows with valid vectors, plus their approximate distinct count and maximum dimension."""

    rows: DataFrame
    n_nodes: int
    width: int

    @classmethod
    def of(cls, rows: DataFrame) -> _VectorDataset:
        stats = rows.agg(approx_count_distinct("digest"), F.max(F.size("embedding")))
        return cls(rows, *stats.first())

    def sample(self, digest: str, size: int) -> pa.Table:
        """Sample about `size` distinct vectors, and at most twice that, by the given digest column."""
        size = max(size, 64)
        sampled = self.rows.filter(pmod(digest, lit(self.n_nodes)) < size).drop(
            "vec_id"
        )
        return sampled.distinct().orderBy(digest).limit(2 * size).toArrow()


def _add_digests(vectors: DataFrame) -> DataFrame:
    """Select ids and vectors and add their hashes. `digest` is null for invalid vectors."""
    vector = vectors["embedding"]
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & ((array_min(vector) != 0) | (array_max(vector) != 0))
    return vectors.select(
        vectors["vec_id"].cast("bigint").alias("vec_id"),
        vector.alias("embedding"),
        when(is_valid, xxhash64(vector)).alias("digest"),
        xxhash64(lit("check"), vector).alias("check_digest"),
    )


def _assign_nodes_to_cells(
    dataset: _VectorDataset,
    sample: np.ndarray,
    min_cosine: float,
    settings: GraphSettings,
) -> DataFrame:
    """Deduplicate vectors into nodes, each with a node id, row count, smallest id, cells and core."""
    # Cell sizes vary, so target an average of half a shard per cell.
    n_cells = math.ceil(2 * settings.overlap * dataset.n_nodes / settings.shard_size)
    clustering = Clustering.fit(
        sample, n_cells, min_cosine, settings.shard_size / dataset.n_nodes
    )
    width, overlap = dataset.width, settings.overlap

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            unit_vectors = as_unit_vectors(batch["embedding"], width)
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "coarse": quantize_directions(unit_vectors),
                "cells": list(clustering.cells(unit_vectors, overlap)),
                "core": clustering.cores(unit_vectors),
            }

    distinct_vectors = dataset.rows.groupBy(*_DIGEST_COLUMNS, "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    input_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in distinct_vectors.dtypes
    )
    schema = f"{input_schema}, coarse binary, cells array<bigint>, core bigint"
    assigned = map_partitions(distinct_vectors, assign_cells, schema)
    return materialize(assigned.withColumn("node", monotonically_increasing_id())).rows


def _count_core_links(nodes: DataFrame) -> DataFrame:
    """Count links within each core, in the `search_links` schema. The sample size bounds the core count."""
    members = nodes.filter(f"core != {NO_CORE}")
    core_stats = members.groupBy("core").agg(
        count("*").alias("n_nodes"),
        F.sum("copies").alias("n_rows"),
        F.min("node").alias("root"),
    )
    return members.join(broadcast(core_stats), "core").selectExpr(
        "node", "n_nodes - 1 AS n_nodes", "n_rows - copies AS n_rows", "root"
    )


def _estimate_recall(
    nodes: DataFrame, links: DataFrame, probes: pa.Table, width: int, min_cosine: float
) -> float:
    """Return the fraction of the probes' true links that were found, or 1 if they have none.

    Takes the minimum of micro-averaged (per link) and macro-averaged (per probe) recall, so that
    neither large nor small clusters can mask missed links in the other.
    """
    probe_vectors = as_unit_vectors(probes["embedding"], width)
    digests = probes.select(_DIGEST_COLUMNS)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counts = np.zeros(len(probe_vectors), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                node_vectors = as_unit_vectors(
                    batch["embedding"][start : start + _ROW_BATCH_SIZE], width
                )
                counts += np.count_nonzero(
                    probe_vectors @ node_vectors.T >= min_cosine, axis=1
                )
        yield {**digests.filter(counts > 0).to_pydict(), "count": counts[counts > 0]}

    schema = "digest bigint, check_digest bigint, count bigint"
    match_counts = map_partitions(nodes.select("embedding"), count_matches, schema)
    ground_truth = (
        match_counts.groupBy(*_DIGEST_COLUMNS)
        .agg((F.sum("count") - 1).alias("n_true"))
        .filter("n_true > 0")
    )
    probe_nodes = materialize(
        nodes.join(broadcast(ground_truth), _DIGEST_COLUMNS).select("node", "n_true")
    ).rows
    found_links = links.join(broadcast(probe_nodes), "node").select(
        "node", "n_true", "n_nodes"
    )
    recall_df = (
        found_links.unionByName(probe_nodes.withColumn("n_nodes", lit(0)))
        .groupBy("node", "n_true")
        .agg(F.sum("n_nodes").alias("n_found"))
        .selectExpr("least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1D)")
    )
    return recall_df.first()[0]


def _compute_node_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id`, keyed by digests, for nodes with links or duplicate rows."""
    edges = links.selectExpr("greatest(node, root) AS high", "least(node, root) AS low")
    link_counts = links.groupBy("node").agg(F.sum("n_rows").alias("n_rows"))
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .filter("copies > 1 OR n_rows IS NOT NULL")
        .join(connected_components(edges, "node"), "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "first_id",
            "copies - 1 + coalesce(n_rows, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_nodes = join_aggregate(linked_nodes, component_ids, ["component"], "inner")
    return labeled_nodes.select(*_DIGEST_COLUMNS, "n_links", "component_id")


def _select_output_columns(rows: DataFrame, recall: float) -> DataFrame:
    component_id = coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        lit(recall).alias("recall"),
    )
