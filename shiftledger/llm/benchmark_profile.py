"""Benchmark statistics that tasks need to fingerprint text windows and verify matches.

A profile stays small regardless of the number of items. It stores the distinct item lengths, the
weights of frequent words and shingles, and a bounded-size bitmap filter over all item shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges
from shiftledger.llm.simhash import window_fingerprints
from shiftledger.llm.words import extend_ngram_hashes, tokenize

# Terms found in at most one in this many items get the maximum weight, so few weights are stored.
MAX_RARITY = 4096

# Approximate number of words in each batch of windows to fingerprint.
_WORD_BATCH_SIZE = 1 << 16
_ASCII_SEPARATOR_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


class CandidateWindows(NamedTuple):
    """Parallel arrays of each window's start offset, target item length and fingerprint."""

    starts: np.ndarray
    item_words: np.ndarray
    fingerprints: np.ndarray


@dataclass(frozen=True)
class BenchmarkProfile:
    """Compact summary of a benchmark for contamination matching.

    `common` contains the sorted hashes of frequent words and shingles, and `holders` the number of
    items each occurs in. `sieve` is the bitmap filter over all item shingles.
    """

    shingle_words: int
    min_similarity: float
    n_items: int
    item_lengths: np.ndarray
    common: np.ndarray
    holders: np.ndarray
    sieve: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return IDF weights over the items, in quarter bits. Integer weights keep sums exact."""
        indices = np.searchsorted(self.common, hashes)
        is_common = indices < np.searchsorted(self.common, hashes, "right")
        inverse_freqs = np.full(len(hashes), float(min(self.n_items, MAX_RARITY)))
        inverse_freqs[is_common] = self.n_items / self.holders[indices[is_common]]
        return np.rint(4 * np.log2(1 + inverse_freqs)).astype(np.int16)

    def fingerprint(self, words: np.ndarray) -> np.ndarray:
        """Return the weighted SimHash of `words` as a single-element array."""
        return window_fingerprints(
            words, self.weigh(words), np.zeros(1, int), len(words)
        )

    def windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[CandidateWindows]:
        """Yield item-length windows of the concatenated texts, pruning those that can't match.

        The fraction of a window's shingles that pass the bitmap filter is an upper bound on its
        similarity to any item. A text shorter than an item is treated as one window for that item.
        """
        slots = hash_shingles(words, self.shingle_words).view(np.int64) & (
            8 * len(self.sieve) - 1
        )
        hit_positions = np.flatnonzero(self.sieve.take(slots >> 3) >> (slots & 7) & 1)
        weights = np.zeros(len(words), np.int16)
        for length in self.item_lengths.tolist():
            starts = self._possible_starts(
                hit_positions, length - self.shingle_words + 1
            )
            starts = starts[
                starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            batch_size = _WORD_BATCH_SIZE // max(length, 32) + 1
            for batch in (
                starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
            ):
                covered = concat_ranges(
                    batch, np.minimum(np.diff(batch, append=len(words)), length)
                )
                unweighted = covered[weights[covered] == 0]
                weights[unweighted] = self.weigh(words[unweighted])
                fingerprints = window_fingerprints(words, weights, batch, length)
                yield CandidateWindows(batch, np.full(len(batch), length), fingerprints)
        text_starts = offsets[:-1]
        n_shingles = np.diff(offsets) - self.shingle_words + 1
        n_hits = np.searchsorted(
            hit_positions, text_starts + n_shingles
        ) - np.searchsorted(hit_positions, text_starts)
        for row in np.flatnonzero(
            n_hits >= np.maximum(self.min_similarity * n_shingles - 1e-9, 1)
        ):
            text = words[offsets[row] : offsets[row + 1]]
            if len(longer := self.item_lengths[self.item_lengths > len(text)]):
                fingerprints = self.fingerprint(text).repeat(len(longer))
                yield CandidateWindows(
                    np.full(len(longer), text_starts[row]), longer, fingerprints
                )

    def similarities(
        self, words: np.ndarray, starts: Iterable[int], item: np.ndarray
    ) -> Iterator[float]:
        """Yield the weighted Jaccard similarity between the item's shingles and each window's."""
        text_shingles = hash_shingles(words, self.shingle_words)
        item_shingles = hash_shingles(item, self.shingle_words)
        prefix_sums = lengths_to_offsets(self.weigh(text_shingles)).tolist()
        item_weights = self.weigh(item_shingles).tolist()
        weight_by_shingle = dict(zip(item_shingles.tolist(), item_weights))
        item_counts = Counter(item_shingles.tolist())
        for start in starts:
            window = text_shingles[start : start + len(item_shingles)].tolist()
            overlap = sum(
                weight_by_shingle[shingle] * n
                for shingle, n in (Counter(window) & item_counts).items()
            )
            yield overlap / (
                prefix_sums[start + len(window)]
                - prefix_sums[start]
                + sum(item_weights)
                - overlap
            )

    def _possible_starts(
        self, hit_positions: np.ndarray, n_shingles: int
    ) -> np.ndarray:
        min_hits = max(ceil(self.min_similarity * n_shingles - 1e-9), 1)
        last_hits = hit_positions[min_hits - 1 :]
        first_hits = hit_positions[: len(last_hits)]
        min_starts = (
            np.maximum(last_hits - n_shingles, np.append(-1, first_hits)[:-1]) + 1
        )
        return concat_ranges(min_starts, np.maximum(first_hits - min_starts + 1, 0))


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase alphanumeric words and return their hashes and per-text offsets."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    _, offsets, data = lowered.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_ASCII_SEPARATOR_TABLE))
    words = tokenize(
        pa.Array.from_buffers(lowered.type, len(lowered), [None, offsets, normalized])
    )
    return words.vocabulary.take(words.codes), lengths_to_offsets(words.lengths)


def hash_shingles(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return the hash of every complete shingle, indexed by its first word."""
    shingles = words
    for offset in range(1, shingle_words):
        shingles = extend_ngram_hashes(shingles[:-1], words[offset:])
    return shingles
