"""Tokenize batches of texts into arrays of 64-bit word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shiftledger.llm.batches import lengths_to_offsets

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """The word count of each text, the vocabulary index of each word, and the hashed vocabulary."""

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray


def tokenize(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace and hash each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return TokenizedTexts(
        lengths=np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]),
        codes=words.indices.to_numpy()[is_word],
        vocabulary=np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        ),
    )


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return (ngram_hashes ^ ngram_hashes >> 29) * np.uint64(_GOLDEN) + word_hashes


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIX)
    return values ^ values >> 31
