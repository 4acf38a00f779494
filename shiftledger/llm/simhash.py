"""SimHash: each fingerprint bit is the majority vote of that bit across the shingle hashes."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges

SEED = 42
UINT64_MASK = (1 << 64) - 1


def text_fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash of a UTF-8 text's word shingles, with duplicates kept and A-Z lowercased.

    A text with fewer than `shingle_size` words is a single shingle. A text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    return _pack_bits(
        _unpack_bits(hashes).sum(0, dtype=np.uint32) > len(hashes) // 2
    ).item()


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute each window's weighted SimHash using prefix sums. `starts` must be ascending."""
    strides = np.minimum(np.diff(starts, append=len(hashes)), window_size)
    covered_indices = concat_ranges(starts, strides)
    vote_sums = np.zeros((len(covered_indices) + 1, 64), np.int32)
    signs = _unpack_bits(hashes[covered_indices]).view(np.int8) * 2 - 1
    np.cumsum(
        signs * weights[covered_indices, None],
        axis=0,
        dtype=np.int32,
        out=vote_sums[1:],
    )
    offsets = lengths_to_offsets(strides)[:-1]
    return _pack_bits(vote_sums[offsets + window_size] > vote_sums[offsets])


def split_mask_round_robin(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a mask round-robin across `n_blocks` masks."""
    positions = [position for position in range(64) if mask >> position & 1]
    return [
        sum(1 << position for position in positions[block::n_blocks])
        for block in range(n_blocks)
    ]


def _unpack_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view("<u8")
