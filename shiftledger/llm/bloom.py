"""Membership tests against a large list: a blocked Bloom filter, then an exact join on the hits.

Each value maps to one block of eight 64-bit words and sets one bit per word (Putze et al., "Cache-,
hash- and space-efficient Bloom filters", 2007). The filter is therefore a table of blocks built with
one aggregation, and each probe is a single lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from shiftledger.llm.corpus import materialize

BITS_PER_VALUE = 16
# Caps the filter at 32 MiB. Longer lists send more false positives to the join, but results stay exact.
MAX_BLOCKS = 1 << 19

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with `n_blocks` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, df: DataFrame, column: str, bits_per_value: float) -> BloomFilter:
        """Build a filter from a column's values, sized by the row count."""
        n_blocks = min(
            max(ceil(df.count() * bits_per_value / _BLOCK_BITS), 1), MAX_BLOCKS
        )
        word_aggs = [
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        ]
        blocks_df = df.groupBy(_block_index(column, n_blocks).alias("_block")).agg(
            *word_aggs
        )
        return cls(materialize(blocks_df).rows, n_blocks)

    def mark(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean column that is true for all values in the filter, plus a few false positives."""
        has_bits = [
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        ]
        is_hit = coalesce(reduce(Column.__and__, has_bits), lit(False))
        joined_df = df.withColumn("_block", _block_index(column, self.n_blocks)).join(
            broadcast(self.blocks), "_block", "left"
        )
        return joined_df.select(
            *df.columns, (isnotnull(column) & is_hit).alias(output_col)
        )


def flag_membership(
    df: DataFrame,
    lookup_df: DataFrame,
    column: str,
    bits_per_value: float = BITS_PER_VALUE,
) -> DataFrame:
    """Add the approximate flag `bloom_hit` and the exact flag `is_listed`. Only hits are shuffled.

    Nulls never match. Adaptive query execution handles skewed join keys.
    """
    values_df = materialize(lookup_df.select(column).dropna().distinct()).rows
    flagged_df = BloomFilter.build(values_df, column, bits_per_value).mark(
        df, column, "bloom_hit"
    )
    listed_df = values_df.withColumn("is_listed", lit(True)).hint("shuffle_hash")
    verified_df = (
        flagged_df.filter("bloom_hit")
        .join(listed_df, column, "left")
        .fillna({"is_listed": False})
    )
    return (
        flagged_df.filter("NOT bloom_hit")
        .withColumn("is_listed", lit(False))
        .unionByName(verified_df)
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(xxhash64(column)), lit(n_blocks))


def _bit_masks(column: str) -> list[Column]:
    """Return one single-bit mask per word, each selected by a different six bits of the value's hash."""
    return [
        expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{column}`), {6 * i}) & 63))"
        )
        for i in range(len(_WORD_COLUMNS))
    ]
