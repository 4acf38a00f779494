"""Encode texts as token IDs using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from shiftledger.llm.batches import release_memory

MAX_REMEMBERED_PIECES = 1_500_000

# Configuration of a lowercasing word tokenizer whose tokens never span whitespace.
_WORD_ENCODER_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# This configuration splits a plain word into its lowercased letters and trailing punctuation.
_PUNCTUATION = ".,:;!?#$%&*"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_PLAIN_LETTERS_PATTERN = "^[a-zß-öø-ÿ]+$"
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer JSON definition, cached across tasks on the same worker."""
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_word_tokenizer = all(
        config[stage] == expected for stage, expected in _WORD_ENCODER_SETTINGS.items()
    )
    added_tokens_compatible = all(
        "<" in token and token.split() == [token] for token in added_tokens
    )
    return (
        WordEncoder if is_word_tokenizer and added_tokens_compatible else TextEncoder
    )(definition)


class TextEncoder:
    """Encodes each full text with the `tokenizers` library, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return a list of token IDs for each text."""
        encode = self._tokenizer.encode
        return _to_list_array(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )


class WordEncoder(TextEncoder):
    """Matches `TextEncoder` output several times faster by tokenizing each distinct word once."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._pieces = pa.array([], pa.string())
        self._piece_ids = _to_list_array([])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return a list of token IDs for each text."""
        # Each step builds a hash table several times the text size, so release memory between steps.
        words, text_offsets = _dictionary_encode_words(texts)
        release_memory()
        pieces = pa.concat_arrays(
            _split_trailing_punctuation(words.dictionary)
        ).dictionary_encode()
        release_memory()
        interleaved_indices = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        token_ids = self._recall(pieces.dictionary).take(interleaved_indices)
        token_ids = _concat_lists(token_ids, np.arange(0, len(token_ids) + 1, 2)).take(
            words.indices
        )
        return _concat_lists(token_ids, text_offsets)

    def _recall(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return token IDs for distinct pieces, encoding cache misses. A full cache never evicts."""
        piece_indices = pc.index_in(self._pieces, pieces)
        release_memory()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(pieces.take(misses), _PLAIN_LETTERS_PATTERN)
        )
        plain_pieces = pieces.take(misses[is_plain])
        other_pieces = pieces.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._pieces
        ) + np.arange(len(misses))
        token_ids = pa.concat_arrays(
            [self._piece_ids, self._merge(plain_pieces), super().encode(other_pieces)]
        )
        if len(token_ids) <= MAX_REMEMBERED_PIECES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, plain_pieces, other_pieces]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Run the model directly on pieces that need no normalization or pre-tokenization."""
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        return _to_list_array(
            [
                token.id
                for token in tokenize(
                    piece if piece.isascii() else to_byte_level(piece)
                )
            ]
            for piece in pieces.to_numpy(zero_copy_only=False)
        )


def _dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return all words as a flat dictionary-encoded array, plus each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.values.dictionary_encode(), word_lists.offsets


def _split_trailing_punctuation(words: pa.StringArray) -> list[pa.StringArray]:
    """Split plain words into lowercased letters and punctuation. Other words yield (word, "")."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    return [
        pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words),
        pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), ""),
    ]


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _to_list_array(token_lists: Iterable[list[int]]) -> pa.ListArray:
    offsets, values = [0], []
    for token_ids in token_lists:
        values += token_ids
        offsets.append(len(values))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(values, np.uint32)
    )
