"""Hash every fixed-length word n-gram in a batch of texts using a sliding window.

Following Schleimer et al., "Winnowing: local algorithms for document fingerprinting" (2003), an
n-gram's anchor is the minimum hash of the shorter n-grams it contains. Identical n-grams therefore
have the same anchor, and adjacent n-grams usually do too. Consecutive n-grams that share an anchor
are processed together as a bundle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shiftledger.llm.batches import (
    ColumnBatch,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shiftledger.llm.words import extend_ngram_hashes, mix_hashes, tokenize

# Only affects how work is partitioned: shorter anchors give fewer bundles but more chance matches.
_ANCHOR_WORDS = 20
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# There is no whitespace above U+3000, so the last entry covers all higher code points.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


class WordSpanHasher:
    """Produces spans with a text `row`, `start`, `end` and case- and whitespace-insensitive `digest`.

    Offsets are in code points. Spans include trailing whitespace up to the next line break.
    """

    def __init__(self, texts: list[str], n_words: int) -> None:
        self._n_words = n_words
        normalized_texts = [" ".join(text.casefold().split()) for text in texts]
        words = tokenize(pa.array(normalized_texts, pa.string()))
        self._hashes = words.vocabulary.take(words.codes)
        ngram_counts = np.maximum(words.lengths - n_words + 1, 0)
        self._firsts = concat_ranges(
            lengths_to_offsets(words.lengths)[:-1], ngram_counts
        )
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._starts, self._ends = _word_spans("\n".join([*texts, ""]))

    def each(self) -> ColumnBatch:
        """Return the span of every n-gram."""
        return self._spans(self._firsts, self._firsts + self._n_words)

    def bundles(self) -> ColumnBatch:
        """Return the span and `anchor` of every bundle. Each n-gram belongs to exactly one bundle."""
        anchor_words = min(_ANCHOR_WORDS, self._n_words)
        anchor_hashes = self._hashes
        for offset in range(1, anchor_words):
            anchor_hashes = extend_ngram_hashes(
                anchor_hashes[:-1], self._hashes[offset:]
            )
        anchor_positions = _window_min_positions(
            mix_hashes(anchor_hashes), self._n_words - anchor_words + 1
        )[self._firsts]
        bundle_starts = np.flatnonzero(run_start_mask(anchor_positions))
        start_indices = self._firsts[bundle_starts]
        ngram_counts = np.diff(bundle_starts, append=len(anchor_positions))
        spans = self._spans(
            start_indices, start_indices + ngram_counts + self._n_words - 1
        )
        return {
            **spans,
            "anchor": anchor_hashes[anchor_positions[bundle_starts]].view(np.int64),
        }

    def _spans(self, start_indices: np.ndarray, end_indices: np.ndarray) -> ColumnBatch:
        row_indices = (
            np.searchsorted(self._text_starts, self._starts[start_indices], "right") - 1
        )
        word_ranges = zip(start_indices.tolist(), end_indices.tolist())
        return {
            "row": row_indices,
            "start": self._starts[start_indices] - self._text_starts[row_indices],
            "end": self._ends[end_indices - 1] - self._text_starts[row_indices],
            "digest": [
                xxh3_128_digest(self._hashes[start:end]) for start, end in word_ranges
            ],
        }


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each word and the next word or newline. `text` must end with a newline."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_space = _IS_SPACE[np.minimum(code_points, len(_IS_SPACE) - 1)]
    boundaries = np.flatnonzero(
        ~is_space & np.append(True, is_space[:-1]) | (code_points == ord("\n"))
    )
    word_indices = np.flatnonzero(~is_space[boundaries])
    return boundaries[word_indices], boundaries[word_indices + 1]


def _window_min_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each sliding window's first minimum, comparing the upper 32 bits."""
    window_mins = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_width += step
    return (window_mins & _POSITION_MASK).view(np.int64)
