"""Compute global counts for each chunk's hashes without building a single table of all hashes.

A requester (`asker`) sends its sorted hashes and local counts to range-partitioned shards. Totals
come back in the same order, so responses need no keys. Each requester contacts at most `FAN_OUT`
shards. If that would overload them, a shard serves only one bucket of requesters, merges their
requests and forwards them to the next level. This bounds the size of every task and keeps each
level's row count proportional to the number of chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shiftledger.llm.batches import (
    ColumnBatch,
    apply_in_groups,
    map_partitions,
    lengths_to_offsets,
    run_start_mask,
)
from shiftledger.llm.corpus import MaterializedTable, materialize

FAN_OUT = 512

# Counts are stored as one byte each. This sentinel means the count is the next entry in `large`.
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = "asker bigint, shard bigint, small binary, large binary"
_REQUEST_SCHEMA = f"{_COUNTS_SCHEMA}, hashes binary"
_RESPONSE_SCHEMA = f"{_COUNTS_SCHEMA}, n_types bigint"


def exchange_counts(
    chunks: DataFrame,
    count: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
) -> MaterializedTable:
    """Return global totals for the distinct, sorted hashes that `count` produces for each chunk.

    A response's `asker` is its `chunk` id. `n_types` sums to the number of hashes with a nonzero total.
    """
    n_ranges = min(n_shards, FAN_OUT)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            yield _build_requests(row["chunk"], *count(row), n_ranges)

    return _resolve_requests(
        map_partitions(chunks, emit_requests, _REQUEST_SCHEMA),
        n_ranges,
        ceil(n_shards / n_ranges),
    )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals from all responses to one requester, in the order of its hashes."""
    return _unpack_counts(responses.sort_by("shard"))


def _resolve_requests(
    questions: DataFrame, n_ranges: int, n_buckets: int
) -> MaterializedTable:
    """Resolve requests over `n_ranges` hash ranges, hashing requesters into `n_buckets` buckets."""
    n_nodes = n_ranges * n_buckets
    node_id = col("shard") * n_buckets + pmod(xxhash64("asker"), lit(n_buckets))
    routed_requests = questions.withColumn("node", node_id.cast("int"))

    def apply_per_node(
        func: Callable[..., ColumnBatch], schema: str, *dfs: DataFrame
    ) -> DataFrame:
        repartitioned = [df.repartitionById(n_nodes, "node") for df in dfs]
        return apply_in_groups(repartitioned, ["node"], func, schema)

    if n_buckets == 1:
        return materialize(
            apply_per_node(_aggregate_requests, _RESPONSE_SCHEMA, routed_requests)
        )
    fan_out = min(n_buckets, FAN_OUT)
    stored_requests = materialize(routed_requests).rows
    forwarded_requests = apply_per_node(
        lambda requests: _forward_requests(requests, n_ranges * fan_out),
        _REQUEST_SCHEMA,
        stored_requests,
    )
    responses = _resolve_requests(
        forwarded_requests, n_ranges * fan_out, ceil(n_buckets / fan_out)
    ).rows
    routed_responses = responses.withColumn("node", col("asker").cast("int"))
    return materialize(
        apply_per_node(
            _route_responses, _RESPONSE_SCHEMA, stored_requests, routed_responses
        )
    )


def _build_requests(
    asker: int, hashes: np.ndarray, counts: np.ndarray, n_ranges: int
) -> ColumnBatch:
    shard_ids = ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    return {
        "asker": np.full(len(offsets) - 1, asker),
        "shard": shard_ids[offsets[:-1]],
        "hashes": _pack_binary(hashes, offsets, "<u8"),
        **_pack_counts(counts, offsets),
    }


def _aggregate_requests(questions: pa.Table) -> ColumnBatch:
    """Sum the counts per hash. The totals are final because no other task receives these hashes."""
    codes = (
        pa.array(_unpack_binary(questions["hashes"], "<u8"))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(codes, _unpack_counts(questions)).astype(np.int64)
    return _build_responses(questions, totals.take(codes), np.count_nonzero(totals))


def _forward_requests(questions: pa.Table, n_ranges: int) -> ColumnBatch:
    hashes, codes = np.unique(
        _unpack_binary(questions["hashes"], "<u8"), return_inverse=True
    )
    counts = np.bincount(codes, _unpack_counts(questions)).astype(np.int64)
    return _build_requests(questions["node"][0].as_py(), hashes, counts, n_ranges)


def _route_responses(questions: pa.Table, replies: pa.Table) -> ColumnBatch:
    _, codes = np.unique(
        _unpack_binary(questions["hashes"], "<u8"), return_inverse=True
    )
    return _build_responses(
        questions,
        unpack_totals(replies).take(codes),
        pc.sum(replies["n_types"]).as_py(),
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, n_types: int
) -> ColumnBatch:
    offsets = lengths_to_offsets(pc.binary_length(questions["small"]).to_numpy())
    return {
        "asker": questions["asker"],
        "shard": questions["shard"],
        "n_types": n_types * (np.arange(len(questions)) == 0),
        **_pack_counts(totals, offsets),
    }


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> ColumnBatch:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": _pack_binary(np.minimum(counts, _OVERFLOW_MARKER), offsets, "u1"),
        "large": _pack_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets), "<i8"
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = _unpack_binary(table["small"], "u1").astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = _unpack_binary(table["large"], "<i8")
    return counts


def _pack_binary(values: np.ndarray, offsets: np.ndarray, kind: str) -> pa.BinaryArray:
    """Pack each slice of `values` between consecutive offsets into one binary value."""
    byte_offsets = (offsets * np.dtype(kind).itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.astype(kind))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), kind)
