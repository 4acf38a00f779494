"""Vectorised CRC-32 over many spans of a single buffer, with no per-byte loop.

A CRC is linear over GF(2): a byte's contribution to the final register depends only on its value and
its distance from the end of the span. A checksum is therefore the XOR of one table entry per byte and
a length-dependent constant. Spans longer than the table are split into blocks and combined pairwise.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges

# The reflected generator polynomial and the initial register of CRC-32, as in zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
_INITIAL = np.uint32(0xFFFFFFFF)

BLOCK_BYTES = 64
_BLOCKS_PER_BATCH = 1 << 14


def span_crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each span of a byte array. Spans may overlap, be empty or be very long."""
    n_full_blocks = np.maximum(lengths - 1, 0) // BLOCK_BYTES
    head_lengths = lengths - n_full_blocks * BLOCK_BYTES
    registers = (
        _block_registers(data, starts + head_lengths, head_lengths)
        ^ _length_constants()[head_lengths]
    )
    long_spans = np.flatnonzero(n_full_blocks)
    if len(long_spans):
        registers[long_spans] = _fold_blocks(
            data,
            (starts + lengths)[long_spans],
            n_full_blocks[long_spans],
            registers[long_spans],
        )
    return ~registers


def _block_registers(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the XOR of the byte contributions in each block."""
    table = _byte_contribution_table().ravel()
    registers = np.zeros(len(ends), np.uint32)
    non_empty = np.flatnonzero(lengths)
    for batch_start in range(0, len(non_empty), _BLOCKS_PER_BATCH):
        blocks = non_empty[batch_start : batch_start + _BLOCKS_PER_BATCH]
        sizes = lengths[blocks]
        distances = concat_ranges(0, sizes)
        values = data[np.repeat(ends[blocks] - 1, sizes) - distances]
        entries = table[distances << 8 | values]
        registers[blocks] = np.bitwise_xor.reduceat(
            entries, lengths_to_offsets(sizes)[:-1]
        )
    return registers


def _fold_blocks(
    data: np.ndarray,
    ends: np.ndarray,
    n_full_blocks: np.ndarray,
    head_registers: np.ndarray,
) -> np.ndarray:
    """Combine each span's precomputed head register with the full blocks that follow the head."""
    index_from_end = concat_ranges(0, n_full_blocks + 1)
    is_head = index_from_end == np.repeat(n_full_blocks, n_full_blocks + 1)
    block_ends = np.repeat(ends, n_full_blocks + 1) - index_from_end * BLOCK_BYTES
    registers = _block_registers(data, block_ends, np.where(is_head, 0, BLOCK_BYTES))
    registers[is_head] = head_registers
    for level in range(int(n_full_blocks.max()).bit_length()):
        is_left = index_from_end & 1 == 1
        registers[is_left] = _shift_registers(registers[is_left], level)
        registers = np.bitwise_xor.reduceat(registers, np.flatnonzero(~is_left))
        index_from_end = index_from_end[~is_left] >> 1
    return registers


def _shift_registers(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance the registers by 2**level blocks of zero bytes."""
    contributions = (
        table[registers >> 8 * i & 0xFF] for i, table in enumerate(_shift_tables(level))
    )
    return np.bitwise_xor.reduce(list(contributions))


@cache
def _shift_tables(level: int) -> np.ndarray:
    """Build the lookup tables for `_shift_registers`, one for each of a register's four bytes."""
    if level:
        return _shift_registers(_shift_tables(level - 1), level - 1)
    single_bytes = np.arange(256) << 8 * np.arange(4)[:, None]
    return _zero_byte_states(single_bytes)[BLOCK_BYTES]


@cache
def _byte_contribution_table() -> np.ndarray:
    """Return a byte's contribution to the final register, by distance from the end and by value."""
    return _zero_byte_states(np.arange(256))[1:]


@cache
def _length_constants() -> np.ndarray:
    """Return the initial register's contribution to the final register, indexed by length."""
    return _zero_byte_states(np.array([_INITIAL]))[:, 0]


def _zero_byte_states(registers: np.ndarray) -> np.ndarray:
    """Return the register states after processing 0 to `BLOCK_BYTES` zero bytes."""
    states = [registers.astype(np.uint32)]
    for _ in range(8 * BLOCK_BYTES):
        states.append(states[-1] >> 1 ^ (states[-1] & 1) * _POLYNOMIAL)
    return np.stack(states[::8])
