"""An adaptive context-mixing range coder for one block of token ids.

The probability of an id is a weighted sum of order-0, order-1 and order-2 predictions, which
condition on zero, one and two preceding ids. Counts and weights are reset for each block and adapt
to the ids already coded, so the decoder can reproduce them and no model needs to be stored.

A block is split into lanes of consecutive ids. The lanes share the model but each has its own
range, so a single vectorised operation codes one id in every lane.

Block layout (little-endian): the header, a zlib-compressed bitmap of the ids in use, the coder's
32-bit words, and a CRC-32 of the preceding bytes. The header also stores a CRC-32 of the raw ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_BLOCK_IDS = 1 << 20
IDS_PER_LANE = 256
RECOUNT_INTERVAL = 64

_MAGIC = b"IDR2"
# Magic, number of ids, CRC-32 of the ids, bitmap size in bytes, recount interval in steps.
_HEADER = struct.Struct("<4sIIIH")
_CHECKSUM = struct.Struct("<I")

# Renormalise by one word below this range, so each order gets at least one unit per count.
_MIN_RANGE = 1 << 31
_INITIAL_RANGE = 1 << 32
_LOW_WORD_MASK = (1 << 32) - 1
_SYMBOL_BITS = 20
# Extra recounts early in the block, when they are cheapest and improve the model most.
_EARLY_RECOUNT_STEPS = (3, 8, 24)
_REWEIGHT_INTERVAL = 16
_FIRST_DOUBT, _MOST_DOUBT = 16, 1 << 12


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray, recount_interval: int = RECOUNT_INTERVAL) -> bytes:
    """Compress 1 to `MAX_BLOCK_IDS` token ids into an independently decodable block.

    Throughout the block, counts are rebuilt from all coded ids every `recount_interval` ids per
    lane. Each recount sorts those ids, so a smaller interval is slower but compresses better.
    """
    if not 0 < recount_interval <= IDS_PER_LANE:
        raise ValueError(
            f"Recounts come every 1 to {IDS_PER_LANE} ids, not {recount_interval}."
        )
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"A block holds 1 to {MAX_BLOCK_IDS} ids, not {len(ids)}.")
    in_use = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(in_use, dtype=np.int32) - 1)[ids]
    words = _encode_lanes(
        symbols.reshape(n_lanes, n_steps).T, int(in_use.sum()), recount_interval
    )
    bitmap = zlib.compress(np.packbits(in_use))
    header = _HEADER.pack(
        _MAGIC, len(ids), ids_crc32(ids), len(bitmap), recount_interval
    )
    body = header + bitmap + words.tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` if it is truncated or modified."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError(
            "The bytes of a token block don't match their checksum."
        )
    _, n_ids, expected_crc, bitmap_size, recount_interval = _HEADER.unpack_from(body)
    bitmap = zlib.decompress(body[_HEADER.size : _HEADER.size + bitmap_size])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        np.uint32
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + bitmap_size)
    symbols = _decode_lanes(
        words.astype(np.int64), *_lane_shape(n_ids), len(alphabet), recount_interval
    )
    ids = alphabet.take(symbols).T.ravel()[:n_ids]
    if ids_crc32(ids) != expected_crc:
        raise CorruptBlockError("The ids of a token block don't match their checksum.")
    return ids


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    symbols: np.ndarray, n_symbols: int, recount_interval: int
) -> np.ndarray:
    """Narrow the ranges in a forward pass, then compute the code words in a backward pass.

    Each symbol has one interval per order, and the three are concatenated to form the next range.
    The backward pass makes this possible and also avoids carry propagation.
    """
    n_steps, n_lanes = symbols.shape
    model = _ContextModel(n_steps, n_lanes, n_symbols, recount_interval)
    width = np.full(n_lanes, _INITIAL_RANGE)
    step_states = []
    for step_symbols in symbols:
        units, bases = model.divide(width)
        shifts, ends = model.observe(step_symbols, units, bases)
        width = ends[2]
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        width[renorm_lanes] <<= 32
        step_states.append((shifts, ends[:2].copy(), renorm_lanes))
    code = np.zeros(n_lanes, np.int64)
    words = []
    for shifts, ends, renorm_lanes in reversed(step_states):
        words.append(code[renorm_lanes] & _LOW_WORD_MASK)
        code[renorm_lanes] >>= 32
        code += shifts.take(model.cells(code, *ends))
    return np.concatenate([code, *reversed(words)]).astype("<u4")


def _decode_lanes(
    words: np.ndarray, n_lanes: int, n_steps: int, n_symbols: int, recount_interval: int
) -> np.ndarray:
    model = _ContextModel(n_steps, n_lanes, n_symbols, recount_interval)
    width = np.full(n_lanes, _INITIAL_RANGE)
    code = words[:n_lanes].copy()
    words = words[n_lanes:]
    for _ in range(n_steps):
        units, bases = model.divide(width)
        cells = model.cells(code, bases[1], bases[2])
        step_symbols = model.symbols_at(
            cells, (code - bases.take(cells)) // units.take(cells)
        )
        shifts, ends = model.observe(step_symbols, units, bases)
        code -= shifts.take(cells)
        width = ends[2]
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        width[renorm_lanes] <<= 32
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
    return model.coded


class _ContextModel:
    """Model state mirrored by encoder and decoder. Arrays have a row per order, a column per lane.

    The symbol trigrams coded so far are kept sorted, so each context is a contiguous run of that
    list. A symbol's occurrences in a context form a sub-run, which is the next higher-order context.
    """

    def __init__(
        self, n_steps: int, n_lanes: int, n_symbols: int, recount_interval: int
    ) -> None:
        self._n_symbols = n_symbols
        self._recount_steps = {
            *_EARLY_RECOUNT_STEPS,
            *range(0, n_steps, recount_interval),
        }
        self._step = 0
        self._lanes = np.arange(n_lanes)
        self._history = np.zeros((n_steps, n_lanes), np.int64)
        self._starts = np.zeros((3, n_lanes), np.int64)
        self._totals = np.zeros((3, n_lanes), np.int64)
        # Smoothing constant k per order: n counts get weight n / (n + k) relative to lower orders.
        self._doubts = {1: _FIRST_DOUBT, 2: _FIRST_DOUBT}

    @property
    def coded(self) -> np.ndarray:
        """The symbols coded so far, indexed by step and lane."""
        return self._history[: self._step]

    def divide(self, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the ranges among the orders, returning each order's width per count and offset."""
        if self._step in self._recount_steps:
            self._recount()
        units = np.empty_like(self._totals)
        bases = np.zeros_like(self._totals)
        # Double division is faster than integer division, portable, and has ample precision here.
        for order in (2, 1):
            total = self._totals[order]
            units[order] = width / (total + (total >> 5) + self._doubts[order])
            width = np.subtract(width, units[order] * total, out=bases[order])
        units[0] = width * (1 / (self._n_triples + 1))
        return units, bases

    def cells(
        self, code: np.ndarray, order1_base: np.ndarray, order2_base: np.ndarray
    ) -> np.ndarray:
        """Return the flat (order, lane) index of the sub-range that contains each code."""
        orders = (code >= order1_base).view(np.int8) + (code >= order2_base).view(
            np.int8
        )
        return self._lanes + orders * np.int16(len(self._lanes))

    def symbols_at(self, cells: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Look up the symbols at the given ranks within the selected contexts."""
        return self._symbols.take(self._starts.take(cells) + ranks)

    def observe(
        self, step_symbols: np.ndarray, units: np.ndarray, bases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's next symbol and concatenate its three intervals.

        Returns each interval's downward shift and its end position after shifting.
        """
        self._history[self._step] = step_symbols
        totals = self._totals
        cum_counts, counts = self._advance(self._history[self._step])
        shifts, ends = cum_counts, counts
        ends *= units
        ends[1] += ends[0]
        ends[2] += ends[1]
        shifts *= units
        shifts[1:] += bases[1:] - ends[:2]
        self._step += 1
        if self._step % _REWEIGHT_INTERVAL == 1:
            self._reweigh(totals, ends)
        return shifts, ends

    def _advance(self, step_symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance the contexts, returning each symbol's exclusive cumulative count and own count."""
        counts = self._runs.take(self._starts + step_symbols, mode="wrap")
        run_starts = counts & _LOW_WORD_MASK
        counts >>= 32
        cum_counts = run_starts - self._starts
        # A run outside the current context is a hash collision, so zero its count.
        counts[1:] *= cum_counts[1:].view(np.uint64) < self._totals[1:].view(np.uint64)
        np.add(run_starts[:2], self._n_triples, out=self._starts[1:])
        self._totals = np.concatenate([self._totals[:1], counts[:2]])
        return cum_counts, counts

    def _recount(self) -> None:
        """Sort the trigrams, plus one dummy per symbol, and index their runs by context + symbol.

        On a slot collision the longest run is kept. Encoder and decoder treat the rest as unseen.
        """
        history = self.coded
        trigrams = (
            history[:-2] << _SYMBOL_BITS | history[1:-1]
        ) << _SYMBOL_BITS | history[2:]
        trigrams = np.append(trigrams, np.arange(self._n_symbols) << 2 * _SYMBOL_BITS)
        trigrams.sort()
        n = self._n_triples = self._totals[0] = len(trigrams)
        changed_bits = np.append(1 << 62, trigrams[1:] ^ trigrams[:-1])
        self._symbols = np.empty(3 * n, np.min_scalar_type(self._n_symbols))
        self._runs = np.zeros(3 * n + self._n_symbols, np.int64)
        for order in range(3):
            shift = (2 - order) * _SYMBOL_BITS
            symbols = self._symbols[order * n : (order + 1) * n]
            np.right_shift(trigrams, shift, out=symbols, casting="unsafe")
            symbols &= min((1 << _SYMBOL_BITS) - 1, np.iinfo(symbols.dtype).max)
            run_starts = np.flatnonzero(changed_bits >= 1 << shift)
            is_context_start = (
                changed_bits.take(run_starts) >= 1 << shift + _SYMBOL_BITS
            )
            slots = np.maximum.accumulate(run_starts * is_context_start) + symbols.take(
                run_starts
            )
            packed_runs = np.diff(run_starts, append=n) << 32 | run_starts + order * n
            np.maximum.at(self._runs[order * n :], slots, packed_runs)
        self._starts[1:] = self._totals[1:] = 0
        for step_symbols in history[-2:]:
            self._advance(step_symbols)

    def _reweigh(self, totals: np.ndarray, ends: np.ndarray) -> None:
        """Move each order's mixing weight towards its share of the latest symbols' probability."""
        for order, smoothing in self._doubts.items():
            has_counts = totals[order] > 0
            total = totals[order, has_counts]
            upper = ends[order, has_counts]
            lower = ends[order - 1, has_counts]
            prior_odds = _mean_odds(total / (total + smoothing))
            posterior_odds = _mean_odds((upper - lower) / upper)
            self._doubts[order] = min(
                max(round(smoothing * prior_odds / posterior_odds), 2), _MOST_DOUBT
            )


def _mean_odds(probabilities: np.ndarray) -> float:
    """Return the smoothed odds of the mean probability. Integer sums keep it platform-independent."""
    total = int((probabilities * 1024).astype(np.int64).sum())
    return (total + 1024) / (1024 * len(probabilities) - total + 1024)
