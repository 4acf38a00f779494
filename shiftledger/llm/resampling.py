"""Importance resampling of documents to bring a corpus closer to a target distribution.

Corpus and target are modelled as bags of hashed word n-grams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A document's weight is its log-likelihood ratio.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement. Log values
are stored as integer thousandths, so sums are independent of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    left,
    lit,
    log,
    sha2,
    when,
)

from shiftledger.llm.batches import (
    ColumnBatch,
    rebatch_by_text_size,
    map_partitions,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
)
from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from shiftledger.llm.span_crc import span_crc32
from shiftledger.operators.numbering import add_row_numbers

# Caps the length of the int64 count and log-ratio arrays held on the driver and in every task.
MAX_BUCKETS = 1 << 20
UNITS_PER_NAT = 1000

_SPACE = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Multi-byte characters are unchanged.
_NORMALIZATION_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or chr(b).isalnum() else _SPACE
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes space-joined n-grams of up to `max_words` words into buckets using CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a word or more, and 1 to {MAX_BUCKETS} buckets."
            )

    def buckets(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield the n-gram count per text and the bucket of every n-gram."""
        word_bytes, n_words = _normalize_words(texts)
        ends = np.flatnonzero(word_bytes == _SPACE)
        starts = np.concatenate([[0], ends + 1])
        for extra_words in range(self.max_words):
            n_ngrams = np.maximum(n_words - extra_words, 0)
            first_words = concat_ranges(lengths_to_offsets(n_words)[:-1], n_ngrams)
            checksums = span_crc32(
                word_bytes,
                starts[first_words],
                ends[first_words + extra_words] - starts[first_words],
            )
            yield n_ngrams, checksums % np.uint32(self.n_buckets)

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket across all texts. Each task shuffles a single histogram."""

        def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in rebatch_by_text_size(batches):
                for _, buckets in self.buckets(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

        texts_df = docs.select(text_or_empty(docs).alias("text"))
        partial_counts = map_partitions(
            texts_df, build_histogram, "bucket bigint, count bigint"
        )
        totals = np.zeros(self.n_buckets, np.int64)
        for bucket, count in partial_counts.groupBy("bucket").sum("count").collect():
            totals[bucket] = count
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """A feature hasher and the target-to-corpus log-likelihood ratio of each of its buckets."""

    hashing: FeatureHasher
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame, target: DataFrame, hasher: FeatureHasher = FeatureHasher()
) -> ImportanceModel:
    """Fit per-bucket log-likelihood ratios on the full corpus and target, with add-one smoothing.

    Duplicate rows are counted each time. A DataFrame with no words gives a uniform distribution.
    """
    corpus_counts = hasher.count(docs) + 1
    target_counts = hasher.count(target) + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        hasher, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return each document's key, `n_words`, `n_features` and `weight` (0 if it has no words)."""

    def compute_batch_weights(batch: pa.RecordBatch) -> ColumnBatch:
        ngram_counts, weights = [], []
        for counts, buckets in model.hashing.buckets(batch["text"]):
            ngram_counts.append(counts)
            weights.append(
                np.diff(
                    lengths_to_offsets(model.gains[buckets])[lengths_to_offsets(counts)]
                )
            )
        metrics = {
            "n_words": ngram_counts[0],
            "n_features": sum(ngram_counts),
            "weight": sum(weights),
        }
        return {**{key: batch[key] for key in DOCUMENT_KEY}, **metrics}

    schema = "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, weight bigint"
    return map_text_batches(select_keyed_texts(docs), compute_batch_weights, schema)


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return `compute_importance_weights` plus `score` and a 1-based `rank` (null if not sampled).

    Samples `percent` percent of the documents with at least `min_words`, rounded down. Ties are
    broken by ascending id, then text hash. For a given seed the noise depends only on the id, with
    null treated as an empty string. Duplicate rows are sampled individually and get consecutive ranks.
    """
    weighted_df = materialize(compute_importance_weights(docs, model)).rows
    is_eligible = col("n_words") >= min_words
    sample_size = weighted_df.filter(is_eligible).count() * percent // 100
    scored_df = weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    sort_order = [~is_eligible, desc("score"), asc_nulls_last("doc_id"), "text_hash"]
    is_sampled = is_eligible & (col("rank") <= sample_size)
    return add_row_numbers(scored_df, sort_order, "rank").withColumn(
        "rank", when(is_sampled, col("rank"))
    )


def filter_sampled(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return the sampled documents with all columns, including exact duplicates of sampled rows."""
    sampled_keys = materialize(
        sample_df.filter("rank IS NOT NULL").select(*DOCUMENT_KEY).distinct()
    )
    return join_on_document_key(docs, sampled_keys.lookup, "left_semi")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / float(2**32)
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _normalize_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all normalised words, each space-terminated, and the word count per text."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    normalized = _NORMALIZATION_TABLE[
        np.frombuffer(terminated.buffers()[2], np.uint8, text_offsets[-1])
    ]
    keep_mask = normalized != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    return normalized[keep_mask], np.diff(np.searchsorted(word_ends, text_offsets))
