"""Find links between similar vectors using a sharded proximity graph.

Each node belongs to a few overlapping cells, and oversized cells are split into multiple shards.
Each shard builds pruned edges for its nodes, and a node's edges are merged across its shards. The
nodes of each shard are then queried against every shard in their cell, using the merged edges
within the searched shard. Each tile holds at most two shards and emits counts instead of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    pmod,
    shiftleft,
    xxhash64,
)

from shiftledger.llm.batches import ColumnBatch, apply_in_groups, lengths_to_offsets
from shiftledger.llm.corpus import MaterializedTable, materialize
from shiftledger.llm.flat_graph import (
    NO_EDGE,
    FlatGraph,
    build_adjacency,
    paired_cosines,
)
from shiftledger.llm.vector_cells import NO_CORE
from shiftledger.llm.vectors import as_unit_vectors


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for graph construction and search.

    `overlap` is the number of cells per vector, and `shard_size` is the target maximum shard size.
    `degree` is the maximum number of edges per node in a shard, and `beam_width` is the search beam size.
    """

    overlap: int = 3
    shard_size: int = 2048
    degree: int = 16
    beam_width: int = 8

    def widened(self) -> GraphSettings:
        """Return a copy with the overlap and beam width doubled."""
        return replace(self, overlap=2 * self.overlap, beam_width=2 * self.beam_width)


def quantize_directions(unit_vectors: np.ndarray) -> pa.BinaryArray:
    """Quantize vectors to int8, which is precise enough for edge selection."""
    quantized = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    return pa.array([row.tobytes() for row in quantized.astype(np.int8)], pa.binary())


def search_links(
    nodes: DataFrame, width: int, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Count each node's verified links, excluding those within its own core.

    `nodes` must have `node`, `digest`, `embedding`, `coarse`, `copies`, `cells` and `core`. Each node
    has zero or more output rows, whose `n_nodes` and `n_rows` sum to its linked nodes and their
    copies. The (`node`, `root`) pairs form the same connected components as the full set of links.
    """
    cell_groups = nodes.select(explode("cells").alias("cell"), "core").groupBy(
        "cell", "core"
    )
    shard_counts = materialize(
        cell_groups.agg(ceil(count("*") / settings.shard_size).alias("n_parts"))
    )
    quantized_nodes = _assign_shards(
        nodes.select("node", "digest", "coarse", "cells", "core"), shard_counts
    )
    edges = apply_in_groups(
        [quantized_nodes.drop("cells", "core")],
        ["cell", "shard"],
        partial(_prune_shard, width=width, degree=settings.degree),
        "node bigint, neighbours array<bigint>",
    )
    merged_edges = edges.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )
    sharded_nodes = _assign_shards(nodes.join(merged_edges, "node"), shard_counts)
    tiles = sharded_nodes.join(
        _build_shard_pairs(shard_counts).lookup, ["cell", "shard"]
    ).select(
        "cell",
        least("shard", "partner").alias("searched"),
        greatest("shard", "partner").alias("searching"),
        *("shard", "node", "digest", "embedding", "copies", "cells", "neighbours"),
    )
    return apply_in_groups(
        [tiles],
        ["cell", "searched", "searching"],
        partial(
            _search_tile,
            width=width,
            min_cosine=min_cosine,
            beam_width=settings.beam_width,
        ),
        "node bigint, n_nodes bigint, n_rows bigint, root bigint",
    )


def _assign_shards(nodes: DataFrame, shard_counts: MaterializedTable) -> DataFrame:
    """Explode nodes to one row per `cell` and assign a `shard`. Each core is sharded separately."""
    exploded = nodes.withColumn("cell", explode("cells")).join(
        shard_counts.lookup, ["cell", "core"]
    )
    shard = shiftleft("core", 32) + pmod(xxhash64("digest"), "n_parts")
    return exploded.withColumn("shard", shard).drop("n_parts")


def _build_shard_pairs(shard_counts: MaterializedTable) -> MaterializedTable:
    """Pair each shard with every `partner` in its cell, including itself, except within the same core."""
    partner_counts = shard_counts.rows.toDF("cell", "other_core", "other_parts")
    return materialize(
        shard_counts.rows.join(partner_counts, "cell")
        .filter(f"core != other_core OR core = {NO_CORE}")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr("*", "explode(sequence(0, other_parts - 1)) AS other_part")
        .selectExpr(
            "cell",
            "shiftleft(core, 32) + part AS shard",
            "shiftleft(other_core, 32) + other_part AS partner",
        )
    )


def _prune_shard(shard: pa.Table, width: int, degree: int) -> ColumnBatch:
    shard = shard.sort_by("digest")
    quantized = np.frombuffer(b"".join(shard["coarse"].to_pylist()), np.int8).reshape(
        -1, width
    )
    adjacency = build_adjacency(
        quantized / np.linalg.norm(quantized, axis=1, keepdims=True), degree
    )
    nodes = shard["node"].to_numpy()
    is_edge = adjacency != NO_EDGE
    offsets = lengths_to_offsets(is_edge.sum(axis=1)).astype(np.int32)
    neighbours = pa.ListArray.from_arrays(offsets, nodes[adjacency[is_edge]])
    return {"node": nodes, "neighbours": neighbours}


def _search_tile(
    tile: pa.Table, width: int, min_cosine: float, beam_width: int
) -> ColumnBatch:
    """Query one shard's nodes against the graph of another shard, or against their own graph."""
    tile = tile.sort_by(
        [("shard", "ascending"), ("digest", "ascending")]
    ).combine_chunks()
    unit_vectors = as_unit_vectors(tile["embedding"], width)
    n_indexed = pc.sum(pc.equal(tile["shard"], tile["searched"])).as_py()
    graph = FlatGraph(unit_vectors[:n_indexed], *_get_shard_edges(tile[:n_indexed]))
    if n_indexed == len(tile):
        matches = graph.search(unit_vectors, min_cosine, beam_width, are_nodes=True)
        left, right = np.nonzero(matches)
        is_unique_pair = (left > right) | ~matches[right, left]
        left = left[is_unique_pair]
        right = right[is_unique_pair]
    else:
        left, right = np.nonzero(
            graph.search(unit_vectors[n_indexed:], min_cosine, beam_width)
        )
        left += n_indexed
    is_first_cell = _is_first_shared_cell(tile, left, right)
    left = left[is_first_cell]
    right = right[is_first_cell]
    is_link = paired_cosines(unit_vectors, left, unit_vectors, right) >= min_cosine
    return _tally(tile, left[is_link], right[is_link])


def _get_shard_edges(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged edges with both endpoints in the shard, as sorted source and target row indices."""
    row_idx = pc.index_in(
        pc.list_flatten(shard["neighbours"]), shard["node"].combine_chunks()
    )
    targets = row_idx.fill_null(NO_EDGE).to_numpy()
    sources = np.arange(len(shard)).repeat(
        pc.list_value_length(shard["neighbours"]).to_numpy()
    )
    return np.divmod(
        np.sort((sources * len(shard) + targets)[targets != NO_EDGE]), len(shard)
    )


def _is_first_shared_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether this is the lowest cell each pair shares, to avoid counting a pair twice."""
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T
    is_first = np.ones(len(left), bool)
    for lower_cells in np.where(cells < tile["cell"][0].as_py(), cells, -1):
        left_cells = lower_cells[left]
        for right_cells in cells:
            is_first &= left_cells != right_cells[right]
    return is_first


def _tally(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> ColumnBatch:
    """Aggregate linked row pairs into per-node counts and a spanning forest."""
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    n_rows = np.zeros(len(tile), np.int64)
    np.add.at(n_rows, sources, tile["copies"].to_numpy()[targets])
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        roots = roots[roots]
    nodes = tile["node"].to_numpy()
    linked_idx = np.flatnonzero(n_rows)
    return {
        "node": nodes[linked_idx],
        "n_nodes": np.bincount(sources)[linked_idx],
        "n_rows": n_rows[linked_idx],
        "root": nodes[roots[linked_idx]],
    }
