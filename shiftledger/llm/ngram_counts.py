"""Compute exact corpus counts for the n-grams at every token, without a centralized n-gram table.

The corpus is tokenized once, into chunks of about a million tokens. For each order, the chunks
exchange the counts of their distinct n-gram hashes, so even the most frequent n-gram costs one entry
per chunk and nothing is pruned. Distinct n-grams are merged only if their 64-bit hashes collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from xxhash import xxh3_64_intdigest

from shiftledger.llm.batches import (
    ColumnBatch,
    rebatch_by_text_size,
    apply_in_groups,
    map_partitions,
    lengths_to_offsets,
    run_start_mask,
)
from shiftledger.llm.corpus import (
    MaterializedTable,
    materialize,
    select_texts,
    create_shuffle_cleanup_session,
)
from shiftledger.llm.count_exchange import exchange_counts, unpack_totals
from shiftledger.llm.words import extend_ngram_hashes, tokenize
from shiftledger.operators.unions import union_all

CHUNK_TEXT_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20
CHUNKS_PER_TASK = 2

# Sentinel tokens: neither a space nor the empty string can be a word.
_START = xxh3_64_intdigest(b" ")
_END = xxh3_64_intdigest(b"")


class TokenChunk:
    """Tokens of consecutive documents: each document's lowercased words, then an end token."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.is_training = np.array(row["is_training"], bool)
        self.lengths = np.array(row["lengths"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        byte_planes = np.frombuffer(
            zstandard.decompress(row["codes"]), np.uint8
        ).reshape(4, -1)
        codes = np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
        self._tokens = np.frombuffer(row["vocabulary"], "<u8").take(codes)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for its first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def sorted_ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of the n-gram ending at each token, sorted by hash then position."""
        hashes = self._tokens
        for _ in range(1, order):
            hashes = extend_ngram_hashes(self.previous(hashes, _START), self._tokens)
        # Sorting packed values is much faster than argsort, and leaves the hashes nearly sorted.
        index_bits = len(hashes).bit_length()
        packed = hashes >> index_bits << index_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions = np.sort(packed).view(np.int64) & ((1 << index_bits) - 1)
        hashes = hashes.take(positions)
        sort_indices = np.argsort(hashes, kind="stable")
        return hashes.take(sort_indices), positions.take(sort_indices)


@dataclass(frozen=True)
class ChunkedCorpus:
    """Materialized chunks and the number of chunks from each input partition (`part`)."""

    stored: MaterializedTable
    part_sizes: list[int]

    def __len__(self) -> int:
        return sum(self.part_sizes)

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Return the chunks with a contiguous `chunk` index, so they can be partitioned evenly."""
        offsets = ", ".join(map(str, lengths_to_offsets(self.part_sizes)))
        return self.stored.rows_in(spark).selectExpr(
            "*", f"array({offsets})[part] + place AS chunk"
        )


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized chunks with their corpus-wide n-gram totals (`answers`), one table per order.

    `n_documents`, `n_tokens` and `n_types` cover only the training documents.
    """

    chunks: ChunkedCorpus
    answers: list[MaterializedTable]
    n_documents: int
    n_tokens: int
    n_types: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.answers)

    def map_chunks(
        self,
        spark: SparkSession,
        function: Callable[[TokenChunk, Iterator[np.ndarray]], ColumnBatch],
        schema: str,
        without_own: bool = False,
    ) -> DataFrame:
        """Apply `function` to each chunk and an iterator of its per-token training counts by order.

        With `without_own`, counts are leave-one-out: they exclude a training document's own occurrences.
        """
        orders = range(1, self.order + 1)

        def process_chunk(chunk_table: pa.Table, totals_table: pa.Table) -> ColumnBatch:
            chunk = TokenChunk(chunk_table.to_pylist()[0])
            return function(
                chunk,
                (
                    _map_totals_to_tokens(chunk, totals_table, n, without_own)
                    for n in orders
                ),
            )

        totals_df = union_all(
            table.rows_in(spark).selectExpr("*", f"{n} AS n", "int(asker) AS chunk")
            for n, table in zip(orders, self.answers)
        )
        chunks_df = self.chunks.rows_in(spark)
        n_tasks = len(self.chunks) // CHUNKS_PER_TASK + 1
        copartitioned_dfs = [
            df.repartitionById(n_tasks, "chunk") for df in (chunks_df, totals_df)
        ]
        return apply_in_groups(copartitioned_dfs, ["chunk"], process_chunk, schema)


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    chunk_bytes: int = CHUNK_TEXT_BYTES,
) -> CountedCorpus:
    """Count n-grams up to `order` in the training documents, for lookup from all documents."""
    texts_df = select_texts(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    schema = (
        "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>, codes binary,"
        " vocabulary binary, n_all_tokens bigint, n_documents bigint, n_tokens bigint"
    )
    tokenized_df = map_partitions(
        texts_df,
        lambda batches: map(_tokenize, rebatch_by_text_size(batches, chunk_bytes)),
        schema,
    )
    row_index_expr = f"int(monotonically_increasing_id() % {2**31}) AS place"
    chunk_table = materialize(
        tokenized_df.selectExpr("*", "spark_partition_id() AS part", row_index_expr)
    )
    sum_exprs = map(F.sum, ("n_all_tokens", "n_documents", "n_tokens"))
    partition_stats = (
        chunk_table.rows.groupBy("part").agg(count("*"), *sum_exprs).collect()
    )
    sizes = np.zeros(
        (max((partition_id for partition_id, *_ in partition_stats), default=0) + 1, 4),
        np.int64,
    )
    for partition_id, *stats in partition_stats:
        sizes[partition_id] = stats
    chunks = ChunkedCorpus(chunk_table, sizes[:, 0].tolist())
    _, n_all_tokens, n_documents, n_tokens = sizes.sum(axis=0).tolist()
    chunks_df = chunks.rows_in(create_shuffle_cleanup_session(docs.sparkSession))
    n_shards = max(ceil(n_all_tokens / SHARD_TOKENS), 1)
    totals_by_order = [
        exchange_counts(chunks_df, partial(_count_chunk_ngrams, order=n), n_shards)
        for n in range(1, order + 1)
    ]
    n_types = totals_by_order[0].rows.agg(F.sum("n_types")).first()[0] or 0
    return CountedCorpus(chunks, totals_by_order, n_documents, n_tokens, n_types)


def _tokenize(batch: pa.RecordBatch) -> ColumnBatch:
    words = tokenize(pc.ascii_lower(batch["text"]))
    codes = np.insert(
        words.codes, lengths_to_offsets(words.lengths)[1:], len(words.vocabulary)
    )
    byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
    lengths = words.lengths + 1
    is_training = np.asarray(batch["is_training"])
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "is_training": [is_training],
        "lengths": [lengths],
        "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
        "vocabulary": [
            np.append(words.vocabulary, np.uint64(_END)).astype("<u8").tobytes()
        ],
        "n_all_tokens": [len(codes)],
        "n_documents": [is_training.sum()],
        "n_tokens": [lengths[is_training].sum()],
    }


def _count_chunk_ngrams(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct n-gram hashes and their counts in its training documents."""
    chunk = TokenChunk(row)
    hashes, positions = chunk.sorted_ngrams(order)
    run_starts = np.flatnonzero(run_start_mask(hashes))
    training_mask = np.repeat(chunk.is_training, chunk.lengths).take(positions)
    counts = np.diff(
        lengths_to_offsets(training_mask).take(run_starts), append=training_mask.sum()
    )
    return hashes.take(run_starts), counts


def _map_totals_to_tokens(
    chunk: TokenChunk, totals_table: pa.Table, order: int, without_own: bool
) -> np.ndarray:
    """Map the corpus-wide totals of a chunk's distinct n-grams back to its token positions."""
    hashes, positions = chunk.sorted_ngrams(order)
    totals = unpack_totals(totals_table.filter(pc.equal(totals_table["n"], order)))
    counts = totals.take(np.cumsum(run_start_mask(hashes)) - 1)
    if without_own:
        doc_indices = np.repeat(
            np.arange(len(chunk.lengths), dtype=np.int32), chunk.lengths
        )[positions]
        run_ids = np.cumsum(run_start_mask(hashes, doc_indices))
        counts -= np.bincount(run_ids).take(run_ids) * chunk.is_training.take(
            doc_indices
        )
    token_counts = np.empty_like(counts)
    token_counts[positions] = counts
    return token_counts
