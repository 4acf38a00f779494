"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Line hashes are counted once and packed into index shards. Each shard uses a minimal perfect hash to
index arrays of fingerprints, document counts and the id of the document that keeps the line, at
about 20 bytes per line. Documents probe those arrays, so line text is never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, expr, lit, pmod
from xxhash import xxh3_128_digest

from shiftledger.llm.batches import (
    ColumnBatch,
    rows_to_columns,
    rebatch_by_text_size,
    apply_in_groups,
    map_partitions,
    map_text_batches,
)
from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    MaterializedTable,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    select_texts,
)
from shiftledger.llm.perfect_hash import PerfectHash
from shiftledger.operators.skew import get_max_group_rows

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 1 << 16

_NULL_ID = np.iinfo(np.int64).min
_SHARD_ARRAY_DTYPES = {
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_RESULT_SCHEMA = "doc_id bigint, n_lines bigint, n_dropped bigint, text string"


class LineIndex(NamedTuple):
    """Sharded index of the long lines that occur in more than one document, one shard per row."""

    shards: MaterializedTable
    n_shards: int


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    shard_lines: int = LINES_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the cleaned `text` for each document.

    Text is split on line feeds. Lines are compared after stripping surrounding whitespace and
    lowercasing A-Z. A line of at least `min_chars` characters that occurs in at least `min_documents`
    documents is kept only in the rows with the largest `doc_id` among them. Repeats within a document
    count once, while duplicate rows count separately. Null or empty text counts as one empty line.
    """
    if min_documents < 2:
        raise ValueError("A common line is in at least 2 documents.")
    index = build_line_index(docs, min_chars, shard_lines)
    probe = _probe_broadcast_index if index.shards.is_small else _probe_sharded_index
    return probe(docs, index, min_chars, min_documents)


def build_line_index(docs: DataFrame, min_chars: int, shard_lines: int) -> LineIndex:
    """Index long lines by hash, omitting single-document lines since a lookup miss implies as much."""

    def hash_distinct_lines(batch: pa.RecordBatch) -> ColumnBatch:
        lines = _hash_long_lines(batch, min_chars)
        lines = lines.group_by(
            ["row", "doc_id", "high", "low"], use_threads=False
        ).aggregate([])
        return {
            name: lines[name].combine_chunks() for name in ("doc_id", "high", "low")
        }

    hashes = map_text_batches(
        select_texts(docs),
        hash_distinct_lines,
        "doc_id bigint, high bigint, low bigint",
    )
    counts = hashes.groupBy("high", "low").agg(
        count("*").alias("count"),
        coalesce(F.max("doc_id"), lit(_NULL_ID)).alias("keeper"),
    )
    shared_lines = materialize(counts.filter("count > 1")).rows
    n_shards = max(ceil(shared_lines.count() / shard_lines), 1)
    shared_lines = shared_lines.withColumn("shard", pmod("high", lit(n_shards)))
    array_fields = ", ".join(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)
    schema = f"shard bigint, level_words array<int>, {array_fields}"
    return LineIndex(
        materialize(
            apply_in_groups([shared_lines], ["shard"], _serialize_shard, schema)
        ),
        n_shards,
    )


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_chars: int, min_documents: int
) -> DataFrame:
    """Broadcast a small index and remove common lines in a single pass."""
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.rows.toArrow().to_pylist()
    )
    n_shards = index.n_shards

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        shards = {row["shard"]: _IndexShard(row) for row in broadcast_shards.value}
        for batch in rebatch_by_text_size(batches):
            lines = _hash_long_lines(batch, min_chars)
            shard_ids = lines["high"].to_numpy() % n_shards
            dropped_lines: list[list[int]] = [[] for _ in range(len(batch))]
            for shard_id, shard in shards.items():
                duplicates = shard.surplus(
                    lines.filter(shard_ids == shard_id), min_documents
                )
                for row, line in zip(
                    duplicates["row"].to_pylist(), duplicates["line"].to_pylist()
                ):
                    dropped_lines[row].append(line)
            yield _remove_lines(batch, dropped_lines)

    return map_partitions(select_texts(docs), clean_partition, _RESULT_SCHEMA)


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_chars: int, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to the shards of a large index, replicating shards by load to handle skew."""
    location_schema = "doc_id bigint, text_hash bigint, line int"

    def hash_lines(batch: pa.RecordBatch) -> ColumnBatch:
        lines = _hash_long_lines(batch, min_chars)
        return {name: lines[name].combine_chunks() for name in lines.column_names}

    def probe_shard(lines: pa.Table, shard_rows: pa.Table) -> ColumnBatch:
        shards = [_IndexShard(row) for row in shard_rows.to_pylist()]
        duplicates = shards[0].surplus(lines, min_documents) if shards else lines[:0]
        return {name: duplicates[name] for name in (*DOCUMENT_KEY, "line")}

    probes = materialize(
        map_text_batches(
            select_keyed_texts(docs),
            hash_lines,
            f"{location_schema}, high bigint, low bigint",
        )
    )
    sharded_probes = probes.rows.withColumn("shard", pmod("high", lit(index.n_shards)))
    n_copies = F.ceil(count("*") / get_max_group_rows(docs.sparkSession))
    replica_counts = materialize(
        sharded_probes.groupBy("shard").agg(n_copies.alias("n_copies"))
    ).lookup
    salted_probes = sharded_probes.join(replica_counts, "shard").withColumn(
        "copy", expr("pmod(xxhash64(doc_id, text_hash, line), n_copies)")
    )
    shard_replicas = index.shards.rows.join(replica_counts, "shard").withColumn(
        "copy", expr("explode(sequence(0, n_copies - 1))")
    )
    cogroup_inputs = [salted_probes.drop("n_copies"), shard_replicas.drop("n_copies")]
    duplicates = apply_in_groups(
        cogroup_inputs, ["shard", "copy"], probe_shard, location_schema
    )
    dropped_lines = materialize(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("dropped"))
    )
    annotated_docs = join_on_document_key(
        select_texts(docs), dropped_lines.lookup, "left"
    )
    return map_text_batches(
        annotated_docs,
        lambda batch: _remove_lines(batch, batch["dropped"].to_pylist()),
        _RESULT_SCHEMA,
    )


class _IndexShard:
    def __init__(self, row: dict) -> None:
        bits, self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        self._hash = PerfectHash(row["level_words"], bits)

    def surplus(self, lines: pa.Table, min_documents: int) -> pa.Table:
        """Return the lines to drop: common lines that are kept in a different document."""
        keys = _keys(lines)
        slots = self._hash.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        is_kept_elsewhere = (
            self._keepers[slots] != lines["doc_id"].fill_null(_NULL_ID).to_numpy()
        )
        return lines.filter(
            is_indexed & is_kept_elsewhere & (self._counts[slots] >= min_documents)
        )


def _serialize_shard(lines: pa.Table) -> ColumnBatch:
    perfect_hash = PerfectHash.build(_keys(lines))
    lines = lines.take(np.argsort(perfect_hash.slots(_keys(lines))))
    arrays = {
        "bits": perfect_hash.bits,
        "fingerprints": _keys(lines)[:, 1],
        "counts": np.minimum(lines["count"].to_numpy(), np.iinfo(np.uint32).max),
        "keepers": lines["keeper"].to_numpy(),
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return {
        "shard": lines["shard"][:1],
        "level_words": [perfect_hash.level_words],
        **serialized,
    }


def _keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _hash_long_lines(batch: pa.RecordBatch, min_chars: int) -> pa.Table:
    """Return each long line's `row` index, `line` number, hash halves and non-text source columns."""
    row_indices, line_numbers, digests = [], [], []
    for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        for line_number, normalized in enumerate(
            map(bytes.strip, text.lower().split(b"\n"))
        ):
            if (
                len(normalized) >= min_chars
                and len(normalized.decode(errors="replace")) >= min_chars
            ):
                row_indices.append(row)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(normalized))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    row_indices, line_numbers = np.array(row_indices, np.int32), np.array(
        line_numbers, np.int32
    )
    passthrough_columns = {
        name: batch[name].take(row_indices)
        for name in batch.column_names
        if name != "text"
    }
    return pa.table(
        {
            **passthrough_columns,
            "row": row_indices,
            "line": line_numbers,
            "high": high,
            "low": low,
        }
    )


def _remove_lines(
    batch: pa.RecordBatch, dropped_lines: Iterable[list[int] | None]
) -> ColumnBatch:
    def clean_text(text: str, line_numbers: list[int] | None) -> tuple[int, int, str]:
        lines = text.split("\n")
        to_drop = set(line_numbers or ())
        cleaned_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in to_drop)
            if to_drop
            else text
        )
        return len(lines), len(to_drop), cleaned_text

    cleaned_rows = map(clean_text, batch["text"].to_pylist(), dropped_lines)
    return {
        "doc_id": batch["doc_id"],
        **rows_to_columns(("n_lines", "n_dropped", "text"), cleaned_rows),
    }
