"""Foreign key checks that avoid joining to the parent table.

Ids are sequential, so a table's primary keys usually form a range with few gaps. Referencing rows
can then be checked without a shuffle, regardless of their volume or skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# Broadcasting this many ids takes tens of megabytes.
MAX_BROADCAST_GAPS = 1_000_000


@dataclass(frozen=True)
class KeyRange:
    """The min, max and count of a table's primary keys. An empty table has the range 1 to 0."""

    keys: DataFrame
    lowest: int
    highest: int
    count: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> KeyRange:
        """Compute the range in a single scan of the key column."""
        return cls.measure(df, key_col)[0]

    @classmethod
    def measure(
        cls, df: DataFrame, key_col: str, *extra_aggs: Column
    ) -> tuple[KeyRange, list]:
        """Return the range and the values of `extra_aggs`, computed in the same scan."""
        range_exprs = (
            f"coalesce(min({key_col}), 1)",
            f"coalesce(max({key_col}), 0)",
            f"count({key_col})",
        )
        min_key, max_key, count, *extra_values = df.agg(
            *map(expr, range_exprs), *extra_aggs
        ).first()
        return cls(df.select(key_col), min_key, max_key, count), extra_values

    @property
    def gaps(self) -> int:
        """The number of unused ids within the range."""
        return self.highest - self.lowest + 1 - self.count

    @property
    def is_dense(self) -> bool:
        """Whether the gaps are few enough to broadcast."""
        return 0 <= self.gaps <= min(self.count, MAX_BROADCAST_GAPS)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col`: whether each row's foreign key matches a primary key.

        The foreign key column must have the primary key's name, and the range must be dense.
        """
        (key_col,) = self.keys.columns
        in_range = f"{key_col} IS NOT NULL AND {key_col} >= {self.lowest} AND {key_col} <= {self.highest}"
        if self.gaps == 0:
            return df.withColumn(flag_col, expr(in_range))
        gaps_df = self._unused_ids().selectExpr(f"id AS {key_col}", "true AS _gap")
        joined_df = df.join(broadcast(gaps_df), key_col, "left")
        return joined_df.withColumn(
            flag_col, expr(f"{in_range} AND _gap IS NULL")
        ).drop("_gap")

    def _unused_ids(self) -> DataFrame:
        """Return the unused ids, using a bitmap for each 64-id block that overlaps the range.

        This avoids an anti join, for which Spark might broadcast all the keys through the driver.
        """
        (key_col,) = self.keys.columns
        blocks_df = self.keys.sparkSession.range(
            self.lowest >> 6, (self.highest >> 6) + 1
        )
        used_bits_df = self.keys.selectExpr(
            f"shiftright({key_col}, 6)", f"shiftleft(1L, int({key_col} & 63))"
        )
        return (
            blocks_df.selectExpr("id AS block", "0L AS bits")
            .union(used_bits_df)
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"))
            .filter("bits != -1")
            .selectExpr("*", "explode(sequence(0, 63)) AS place")
            .filter("bit_get(bits, place) = 0")
            .selectExpr("shiftleft(block, 6) + place AS id")
        )
