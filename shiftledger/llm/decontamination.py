"""Find and remove documents that contain a benchmark item, verbatim or lightly edited.

A single pass over the corpus fingerprints its item-sized windows. A join on fingerprint blocks finds
every item within the Hamming radius, and each candidate is verified by exact weighted shingle
similarity. Items are never collected to the driver and are broadcast only if their measured size is
within the broadcast limit.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from shiftledger.llm.batches import (
    ColumnBatch,
    rows_to_columns,
    map_partitions,
    map_text_batches,
    run_start_mask,
)
from shiftledger.llm.benchmark_profile import (
    MAX_RARITY,
    BenchmarkProfile,
    hash_words,
    hash_shingles,
)
from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    text_or_empty,
    select_texts,
)
from shiftledger.llm.simhash import UINT64_MASK, split_mask_round_robin

logger = logging.getLogger(__name__)

# A more saturated prefilter yields more false positives, but never false negatives.
MAX_SIEVE_BITS = 1 << 27
_PREFILTER_BITS_PER_SHINGLE = 64
# A passage groups the windows that start within this many consecutive words.
_WINDOW_STARTS_PER_PASSAGE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection. Items shorter than `min_words` would match by chance.

    With the defaults, a 15-word item still meets `min_similarity` after one word is changed.
    Fingerprints use single words, which such an edit affects least, so a small radius is enough.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 11
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words or not 0 <= self.radius < 64:
            raise ValueError(
                "An item needs a whole shingle, and the radius must be below 64."
            )

    @property
    def blocks(self) -> list[int]:
        """Fingerprint block masks. Within the radius, at least one block differs in at most two bits."""
        return split_mask_round_robin(UINT64_MASK, max(4, self.radius // 3 + 1))

    def flips(self, block: int) -> list[int]:
        """Return every XOR mask that flips no more bits of `block` than its share of the radius."""
        bits = split_mask_round_robin(block, block.bit_count())
        max_flips = self.radius // len(self.blocks)
        return [
            sum(flipped_bits)
            for n_flips in range(max_flips + 1)
            for flipped_bits in combinations(bits, n_flips)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar window per document and matched `item_id`, taking the earliest on ties.

    The output has the document key, `item_id`, `first_word`, `n_words`, the Hamming `distance` and
    the exact `similarity`. Words are lowercased runs of letters and digits, so matching ignores case,
    punctuation and line breaks. Words and shingles that occur in more items get lower weights, so
    stock phrases contribute little. A document shorter than an item is compared in full. Duplicate
    rows on either side produce a single result.

    `benchmark` must have `item_id` and `text`. Items that are too short (see `find_skipped_items`)
    never match, and their count is logged.
    """
    tokenized_items = materialize(_tokenize_items(benchmark, config.shingle_words)).rows
    length_counts = dict(tokenized_items.groupBy("item_words").count().collect())
    searchable_counts = {
        length: count
        for length, count in length_counts.items()
        if length >= config.min_words
    }
    if n_skipped := sum(length_counts.values()) - sum(searchable_counts.values()):
        logger.warning("%d benchmark items are too short to be searched for", n_skipped)
    items = tokenized_items.filter(col("item_words") >= config.min_words)
    profile = docs.sparkSession.sparkContext.broadcast(
        _build_profile(items, searchable_counts, config)
    )
    row_id = monotonically_increasing_id()
    fingerprinted_items = materialize(
        _fingerprint_items(items, profile).withColumn("item", row_id)
    )
    passages = materialize(
        _extract_candidate_passages(docs, profile).withColumn("passage", row_id)
    )
    candidates = (
        _join_within_radius(passages.rows, fingerprinted_items.rows, config)
        .join(passages.rows.drop("windows"), "passage")
        .join(
            fingerprinted_items.lookup.selectExpr("item", "item_id", "words AS wanted"),
            "item",
        )
    )
    verified = _verify_candidates(candidates, profile).filter(
        col("similarity") >= config.min_similarity
    )
    window_columns = ["first_word", "n_words", "distance", "similarity"]
    best_window = F.min(struct(-col("similarity"), *window_columns)).alias("best")
    best_matches = verified.groupBy(*DOCUMENT_KEY, "item_id").agg(best_window)
    return best_matches.select(
        *DOCUMENT_KEY, "item_id", *(f"best.{name}" for name in window_columns)
    )


def find_skipped_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `item_id` and `item_words` for items that are too short, including null and empty ones."""
    item_lengths = _tokenize_items(benchmark, config.shingle_words).select(
        "item_id", "item_words"
    )
    return item_lengths.filter(col("item_words") < config.min_words)


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, `n_items` matched and closest match."""
    closest_match = F.min(
        struct(-col("similarity"), "item_id", "first_word", "similarity")
    )
    leak_summary = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), closest_match.alias("closest")
    )
    return join_on_document_key(
        select_texts(docs), materialize(leak_summary).lookup, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "closest.item_id",
        "closest.first_word",
        "closest.similarity",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents with no leaks, preserving all columns."""
    contaminated_keys = materialize(leaks.select(*DOCUMENT_KEY).distinct())
    return join_on_document_key(docs, contaminated_keys.lookup, "left_anti")


def _tokenize_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        words, offsets = hash_words(batch["text"])
        items = np.split(words, offsets[1:-1])
        return {
            "item_id": batch["item_id"],
            "item_words": np.diff(offsets),
            "words": [item.view(np.int64) for item in items],
            "shingles": [
                hash_shingles(item, shingle_words).view(np.int64) for item in items
            ],
        }

    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty(benchmark).alias("text")
    )
    schema = (
        "item_id bigint, item_words bigint, words array<bigint>, shingles array<bigint>"
    )
    return map_text_batches(items, tokenize_batch, schema)


def _build_profile(
    items: DataFrame, lengths: dict[int, int], config: MatchConfig
) -> BenchmarkProfile:
    """Build the benchmark profile from the common word and shingle hashes and a shingle prefilter.

    The common hashes collected to the driver are bounded by `MAX_RARITY` times the number of words
    and shingles in an average item.
    """
    n_items = sum(lengths.values())
    n_words = sum(length * n for length, n in lengths.items())
    item_hashes = items.select(explode(array_union("words", "shingles")).alias("hash"))
    common_hashes = (
        item_hashes.groupBy("hash")
        .count()
        .filter(col("count") > max(1, n_items / MAX_RARITY))
    )
    hashes, item_counts = _collect_as_numpy(common_hashes)
    order = np.argsort(hashes.view(np.uint64))

    n_bits = min(
        64 << (_PREFILTER_BITS_PER_SHINGLE * n_words // 64).bit_length(), MAX_SIEVE_BITS
    )
    slots = items.selectExpr(
        f"explode(transform(shingles, hash -> hash & {n_bits - 1})) AS slot"
    )
    bitmask = expr("bit_or(shiftleft(1L, int(slot & 63)))")
    mask_indices, mask_values = _collect_as_numpy(
        slots.groupBy(shiftright("slot", 6)).agg(bitmask)
    )
    prefilter = np.zeros(n_bits // 64, "<i8")
    prefilter[mask_indices] = mask_values
    return BenchmarkProfile(
        config.shingle_words,
        config.min_similarity,
        n_items,
        item_lengths=np.array(sorted(lengths), np.int64),
        common=hashes.view(np.uint64)[order],
        holders=item_counts[order],
        sieve=prefilter.view(np.uint8),
    )


def _fingerprint_items(items: DataFrame, profile: Broadcast) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> ColumnBatch:
        fingerprints = [
            profile.value.fingerprint(_to_uint64(words)) for words in batch["words"]
        ]
        columns = dict(zip(batch.column_names, batch.columns))
        return {**columns, "fingerprint": np.concatenate(fingerprints).view(np.int64)}

    schema = (
        "item_id bigint, item_words bigint, words array<bigint>, fingerprint bigint"
    )
    return map_partitions(
        items.drop("shingles"), lambda batches: map(fingerprint_batch, batches), schema
    )


def _extract_candidate_passages(docs: DataFrame, profile: Broadcast) -> DataFrame:
    """Return the passages that may contain a leak, with their word hashes and fingerprinted windows."""

    def extract_passages(batch: pa.RecordBatch) -> ColumnBatch:
        words, offsets = hash_words(batch["text"])
        empty_arrays = [offsets[:0], offsets[:0], words[:0]]
        parts = zip(empty_arrays, *profile.value.windows(words, offsets))
        starts, lengths, fingerprints = map(np.concatenate, parts)
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        lengths = lengths[order]
        fingerprints = fingerprints[order].view(np.int64)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        is_first_window = run_start_mask(
            row_indices, (starts - offsets[row_indices]) // _WINDOW_STARTS_PER_PASSAGE
        )
        first_windows = np.flatnonzero(is_first_window)
        passage_starts = starts[is_first_window]
        passage_ends = np.maximum.reduceat(
            np.minimum(starts + lengths, offsets[row_indices + 1]), first_windows
        )
        windows = pa.StructArray.from_arrays(
            [
                starts - passage_starts[np.cumsum(is_first_window) - 1],
                lengths,
                fingerprints,
            ],
            ["start", "item_words", "fingerprint"],
        )
        window_offsets = np.append(first_windows, len(starts)).astype(np.int32)
        return {
            **{
                name: batch[name].take(row_indices[first_windows])
                for name in DOCUMENT_KEY
            },
            "first_word": passage_starts - offsets[row_indices[first_windows]],
            "words": [
                words[start:end].view(np.int64)
                for start, end in zip(passage_starts, passage_ends)
            ],
            "windows": pa.ListArray.from_arrays(window_offsets, windows),
        }

    schema = (
        "doc_id bigint, text_hash bigint, first_word bigint, words array<bigint>,"
        " windows array<struct<start: bigint, item_words: bigint, fingerprint: bigint>>"
    )
    return map_text_batches(select_keyed_texts(docs), extract_passages, schema)


def _join_within_radius(
    passages: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """For each `passage` and `item`, collect the windows within the Hamming radius into `near`.

    Each entry has the window's `start` and `distance`. Items are indexed under every value that each
    of their blocks can take within its share of the radius.
    """

    def build_join_key(block: int, flip: Column | int = 0) -> Column:
        block_value = col("fingerprint").bitwiseAND(_to_int64(block)).bitwiseXOR(flip)
        return xxhash64("item_words", lit(_to_int64(block)), block_value)

    def build_neighbor_keys(block: int) -> Column:
        flip_literals = ", ".join(f"{_to_int64(flip)}L" for flip in config.flips(block))
        return transform(
            expr(f"array({flip_literals})"), lambda flip: build_join_key(block, flip)
        )

    item_index = items.select(
        "item",
        col("item_words").alias("length"),
        col("fingerprint").alias("item_print"),
        explode(concat(*map(build_neighbor_keys, config.blocks))).alias("key"),
    )
    probes = passages.select("passage", inline("windows")).withColumn(
        "key", stack(lit(len(config.blocks)), *map(build_join_key, config.blocks))
    )
    return (
        probes.join(materialize(item_index).lookup, "key")
        .withColumn("distance", expr("bit_count(fingerprint ^ item_print)"))
        .filter(f"item_words = length AND distance <= {config.radius}")
        .groupBy("passage", "item")
        .agg(sort_array(collect_set(struct("start", "distance"))).alias("near"))
    )


def _verify_candidates(candidates: DataFrame, profile: Broadcast) -> DataFrame:
    """Return each candidate's window with the highest exact similarity, taking the earliest on ties."""

    def find_best_window(
        first_word: int, passage: np.ndarray, item: np.ndarray, windows: list
    ) -> tuple:
        similarities = list(
            profile.value.similarities(passage, (w["start"] for w in windows), item)
        )
        start, distance = windows[np.argmax(similarities)].values()
        return (
            first_word + start,
            min(len(item), len(passage)),
            distance,
            max(similarities),
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            word_columns = (
                map(_to_uint64, batch[name]) for name in ("words", "wanted")
            )
            first_words = batch["first_word"].to_pylist()
            candidate_windows = batch["near"].to_pylist()
            best_windows = map(
                find_best_window, first_words, *word_columns, candidate_windows
            )
            key_columns = {name: batch[name] for name in (*DOCUMENT_KEY, "item_id")}
            yield {
                **key_columns,
                **rows_to_columns(
                    ("first_word", "n_words", "distance", "similarity"), best_windows
                ),
            }

    schema = (
        "doc_id bigint, text_hash bigint, item_id bigint,"
        " first_word bigint, n_words int, distance int, similarity double"
    )
    return map_partitions(candidates, verify_partition, schema)


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _to_uint64(hashes: pa.ListScalar) -> np.ndarray:
    return hashes.values.to_numpy().view(np.uint64)


def _to_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
