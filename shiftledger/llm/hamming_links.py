"""Find links between fingerprints within a Hamming radius by probing sharded BK-trees.

If the bits are split into b blocks, two fingerprints that differ in at most r bits match in at least
b - r blocks. Each fingerprint is therefore assigned to one bucket per combination of b - r blocks,
and only probes the trees of those buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shiftledger.llm.batches import ColumnBatch, apply_in_groups, map_partitions
from shiftledger.llm.bk_tree import BKForest
from shiftledger.llm.corpus import materialize
from shiftledger.llm.simhash import UINT64_MASK, split_mask_round_robin
from shiftledger.operators.skew import join_aggregate, get_shuffle_partitions

TARGET_TREE_NODES = 256
MAX_TREE_NODES = 1024
NODES_PER_SHARD = 1 << 18
BLOCK_PROBES = 1 << 15
# Above this radius, unrelated fingerprints in a large corpus match by chance.
MAX_RADIUS = 10


def hamming_links(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return (`high`, `low`) edges with the same connected components as all pairs within `radius`.

    An oversized bucket is split into parts with one tree each, and each part probes its own tree and
    those of earlier parts. A shard's trees are built once and joined to each of its probe blocks,
    using a broadcast join if all trees fit within the broadcast limit and a shuffle join otherwise.
    A block emits no more edges than it has probes and nodes, regardless of how many pairs match.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be 0 to {MAX_RADIUS} bits, not {radius}.")
    n_fingerprints = fingerprints.count()
    masks = build_bucket_masks(n_fingerprints, radius)
    min_shards = 2 * get_shuffle_partitions(fingerprints.sparkSession)
    n_shards = max(ceil(n_fingerprints * len(masks) / NODES_PER_SHARD), min_shards)
    n_blocks = max(ceil(n_fingerprints * len(masks) / n_shards / BLOCK_PROBES), 1)

    def assign_shards(df: DataFrame, part_column: str) -> DataFrame:
        tree_id = xxhash64("bucket", part_column)
        return df.withColumns(
            {"bucket": tree_id, "shard": pmod(tree_id, lit(n_shards))}
        )

    members = _assign_buckets(fingerprints, masks, max_tree_nodes)
    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in BKForest._fields)]
    )
    forests = materialize(
        apply_in_groups(
            [assign_shards(members, "part")], ["shard"], _build_forest, schema
        )
    )
    probe_blocks = (
        assign_shards(
            members.selectExpr("*", "explode(sequence(0, part)) AS target"), "target"
        )
        .groupBy("shard", "part", pmod(xxhash64("fingerprint"), lit(n_blocks)))
        .agg(collect_list(struct("bucket", "fingerprint")).alias("probes"))
        .select("shard", "probes", lit(radius).alias("radius"))
    )
    return map_partitions(
        probe_blocks.join(forests.lookup, "shard"),
        _probe_forests,
        "high bigint, low bigint",
    )


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return one bucket key bitmask per combination of blocks. Larger corpora use more blocks."""
    n_blocks = radius + 1
    while n_fingerprints > TARGET_TREE_NODES * 2 ** (
        64 * (n_blocks - radius) / n_blocks
    ):
        n_blocks += 1
    return [
        sum(blocks)
        for blocks in combinations(
            split_mask_round_robin(UINT64_MASK, n_blocks), n_blocks - radius
        )
    ]


def _assign_buckets(
    fingerprints: DataFrame, masks: list[int], part_size: int
) -> DataFrame:
    """Return a row per distinct `fingerprint` and non-singleton `bucket`, with its `part` of the bucket."""
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    buckets = array(
        *(expr(f"xxhash64({mask}L, fingerprint & {mask}L)") for mask in signed_masks)
    )
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("bucket", explode(buckets))
    )
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    part_expr = f"pmod(hash(fingerprint), ceil(count / {part_size})) AS part"
    candidates = join_aggregate(members, bucket_sizes, ["bucket"], "inner")
    return materialize(candidates.selectExpr("fingerprint", "bucket", part_expr)).rows


def _build_forest(members: pa.Table) -> ColumnBatch:
    forest = BKForest.build(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    arrays = {name: [values] for name, values in forest._asdict().items()}
    return {"shard": members["shard"][:1], **arrays}


def _probe_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        forest = BKForest(*(block[name].values.to_numpy() for name in BKForest._fields))
        buckets, probes = (
            values.to_numpy() for values in block["probes"].values.flatten()
        )
        fingerprints, inverse = np.unique(
            np.append(probes, forest.nodes), return_inverse=True
        )
        probe_ids, node_ids = np.split(inverse, [len(probes)])
        roots = np.arange(len(fingerprints))
        for probe_idx, node_idx in forest.search(
            buckets, probes, block["radius"].as_py()
        ):
            _union_sets(roots, probe_ids[probe_idx], node_ids[node_idx])
        is_linked = fingerprints[roots] < fingerprints
        yield {"high": fingerprints[is_linked], "low": fingerprints[roots[is_linked]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps each element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
