"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

Each order's maximum-likelihood estimate is interpolated with the next lower order, down to a uniform
distribution over the vocabulary plus one unknown word. The interpolation weight of an order depends
on its context count, bucketed by powers of four. Weights are fitted by expectation-maximisation (EM)
on leave-one-out counts: each training document is held out in turn and predicted from the others.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import ColumnBatch
from shiftledger.llm.corpus import create_shuffle_cleanup_session
from shiftledger.llm.ngram_counts import (
    CHUNK_TEXT_BYTES,
    TokenChunk,
    CountedCorpus,
    count_ngrams,
)

logger = logging.getLogger(__name__)

# Up to this order, the histogram used to fit the weights has at most a few million rows.
MAX_ORDER = 3
MAX_RESOLUTION = 16

_NUM_BUCKETS = 32
_NUM_OCTAVES = 64


@dataclass(frozen=True)
class FitConfig:
    """Settings for fitting the interpolation weights. Scoring always uses exact estimates.

    During fitting, estimates are quantized to `resolution` steps per power of two, and the histogram
    size grows with the cube of `resolution`. Fitting stops when every weight changes by less than
    `tolerance`, or with a warning after `max_iterations`.
    """

    resolution: int = 1
    tolerance: float = 1e-4
    max_iterations: int = 5000

    def __post_init__(self) -> None:
        if not 1 <= self.resolution <= MAX_RESOLUTION or self.max_iterations < 1:
            raise ValueError(
                f"A fit needs an iteration, and a resolution of 1 to {MAX_RESOLUTION}."
            )

    @property
    def n_steps(self) -> int:
        """The number of quantization levels. The last level represents probability 0."""
        return _NUM_OCTAVES * self.resolution


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    chunk_bytes: int = CHUNK_TEXT_BYTES,
    fit_config: FitConfig = FitConfig(),
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    Returns `doc_id`, `is_training`, `n_tokens`, `n_known`, `train_tokens`, and the text's log10
    probability under an add-one unigram model (`base_score`) and the interpolated model (`score`).
    Tokens are the ASCII-lowercased words plus an end token, so a null or empty text has only the end
    token. Duplicate rows are each counted. With no training documents, all tokens are unknown and
    all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 1 to {MAX_ORDER}, not {order}.")
    corpus = count_ngrams(docs, is_training, order, chunk_bytes)
    weights = fit_weights(corpus, fit_config)
    n_documents = corpus.n_documents
    n_tokens = corpus.n_tokens
    n_types = corpus.n_types

    def score_chunk(
        chunk: TokenChunk, counts_by_order: Iterator[np.ndarray]
    ) -> ColumnBatch:
        unigram_counts, *higher_order_counts = counts_by_order
        probabilities = 1 / (n_types + 1)
        context_counts = np.int64(n_tokens)
        for bucket_weights, counts in zip(
            weights, [unigram_counts, *higher_order_counts]
        ):
            weight = bucket_weights.take(_context_count_bucket(context_counts))
            probabilities = (
                weight * _estimate_probability(counts, context_counts)
                + (1 - weight) * probabilities
            )
            context_counts = chunk.previous(counts, n_documents)
        add_one_probs = (unigram_counts + 1) / (n_tokens + n_types + 1)
        return {
            "doc_id": chunk.doc_ids,
            "is_training": chunk.is_training,
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat(
                unigram_counts > 0, chunk.starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(chunk.lengths), n_tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), chunk.starts),
            "score": np.add.reduceat(np.log10(probabilities), chunk.starts),
        }

    schema = (
        "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    )
    return corpus.map_chunks(docs.sparkSession, score_chunk, schema)


def fit_weights(
    corpus: CountedCorpus, fit_config: FitConfig = FitConfig()
) -> np.ndarray:
    """Fit a weight per order and bucket by EM. Weights are 0 for unseen contexts and always below 1."""
    bin_ids, bin_counts = _build_held_out_histogram(corpus, fit_config)
    bin_coords = np.unravel_index(
        bin_ids, (_NUM_BUCKETS, fit_config.n_steps) * corpus.order
    )
    quantized_probs = np.append(
        0.5 ** (np.arange(fit_config.n_steps - 1) / fit_config.resolution), 0
    )
    buckets = bin_coords[::2]
    estimates = [quantized_probs[steps] for steps in bin_coords[1::2]]
    weights = np.full((corpus.order, _NUM_BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(fit_config.max_iterations):
        previous_weights = weights.copy()
        mixture_prob = 1 / (corpus.n_types + 1)
        posteriors = []
        for bucket_weights, bucket, estimate in zip(weights, buckets, estimates):
            weighted_estimate = bucket_weights[bucket] * estimate
            mixture_prob = (
                weighted_estimate + (1 - bucket_weights[bucket]) * mixture_prob
            )
            posteriors.append(weighted_estimate / mixture_prob)
        # Assign each order its posterior share of the tokens not explained by a higher order.
        remaining = bin_counts
        for bucket_weights, bucket, posterior in reversed(
            list(zip(weights, buckets, posteriors))
        ):
            expected, total = (
                np.bincount(bucket, n, _NUM_BUCKETS)
                for n in (remaining * posterior, remaining)
            )
            bucket_weights[1:] = (expected[1:] + 0.5) / (total[1:] + 1)
            remaining = remaining * (1 - posterior)
        if (
            max_delta := np.abs(weights - previous_weights).max()
        ) < fit_config.tolerance:
            return weights
    logger.warning("The weights haven't converged: one still moved by %.2g", max_delta)
    return weights


def _build_held_out_histogram(
    corpus: CountedCorpus, fit_config: FitConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Count training tokens by each order's context bucket and quantized held-out estimate."""
    n_documents = corpus.n_documents
    n_tokens = corpus.n_tokens

    def build_chunk_histogram(
        chunk: TokenChunk, counts_by_order: Iterator[np.ndarray]
    ) -> ColumnBatch:
        context_counts = np.repeat(
            n_tokens - chunk.lengths * chunk.is_training, chunk.lengths
        )
        bin_ids = np.zeros(len(context_counts), np.int64)
        for counts in counts_by_order:
            neg_log_probs = -np.log2(
                _estimate_probability(np.maximum(counts, 1), context_counts)
            )
            steps = np.where(
                counts > 0,
                np.rint(neg_log_probs * fit_config.resolution),
                fit_config.n_steps - 1,
            )
            bin_ids = (
                bin_ids * _NUM_BUCKETS + _context_count_bucket(context_counts)
            ) * fit_config.n_steps + steps.astype(np.int64)
            context_counts = chunk.previous(counts, n_documents - 1)
        training_mask = np.repeat(chunk.is_training, chunk.lengths)
        return dict(
            zip(("cell", "size"), np.unique(bin_ids[training_mask], return_counts=True))
        )

    spark = create_shuffle_cleanup_session(corpus.chunks.stored.rows.sparkSession)
    chunk_histograms = corpus.map_chunks(
        spark, build_chunk_histogram, "cell bigint, size bigint", without_own=True
    )
    histogram = (
        chunk_histograms.groupBy("cell")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("cell")
    )
    return histogram["cell"].to_numpy(), histogram["size"].to_numpy()


def _estimate_probability(counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(context_counts, 1)


def _context_count_bucket(context_counts: np.ndarray) -> np.ndarray:
    """Bucket context counts by powers of four: 0 if unseen, 1 for 1 to 3, 2 for 4 to 15, and so on."""
    return (np.frexp(context_counts)[1] + 1) >> 1
