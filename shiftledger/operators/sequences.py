"""Skew-tolerant lag, lead, forward fill and running totals over ordered groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit, when

from shiftledger.operators.skew import (
    get_max_group_rows,
    detect_hot_groups,
    join_aggregate,
)
from shiftledger.sources import materialize


@dataclass(frozen=True)
class NearestValue:
    """The nearest non-null value of a SQL expression in the preceding rows, or following rows if `ahead`.

    Wrap the expression in `struct()` to get the adjacent row's value even when it is null.
    """

    value: str
    ahead: bool = False

    def within(self, keys: Sequence[str], order: str) -> Column:
        """Return the window expression that computes the value within one partition."""
        window = Window.partitionBy(*keys).orderBy(desc(order) if self.ahead else order)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(expr(self.value), ignorenulls=True).over(frame)

    def summary(self, order: str) -> Column:
        """Return the partial aggregate that a slice propagates to the other slices."""
        agg_func = "min_by" if self.ahead else "max_by"
        return expr(
            f"{agg_func}({self.value}, {order}) FILTER (WHERE ({self.value}) IS NOT NULL)"
        )

    def merge(self, local_col: str, carried_col: str) -> Column:
        """Combine the slice-local result with the value carried over from the other slices."""
        return coalesce(local_col, carried_col)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of an integer SQL expression over the preceding rows; 0 for the first row."""

    value: str

    def within(self, keys: Sequence[str], order: str) -> Column:
        """Return the window expression that computes the value within one partition."""
        frame = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(expr(self.value)).over(frame), lit(0))

    def summary(self, order: str) -> Column:
        """Return the partial aggregate that a slice propagates to the other slices."""
        return expr(f"sum({self.value})")

    def merge(self, local_col: str, carried_col: str) -> Column:
        """Combine the slice-local result with the value carried over from the other slices."""
        return expr(f"{local_col} + coalesce({carried_col}, 0)")


ScanAggregate = NearestValue | PrecedingSum


class OrderedGroups:
    """Groups of rows, each ordered by an integer column that is unique within the group.

    A non-skewed group uses a single window partition. A hot group is split into slices of consecutive
    order values; each slice is its own partition, and per-slice aggregates propagate values between them.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: str) -> None:
        self._keys = list(keys)
        self._order = order
        self._is_hot = detect_hot_groups(df, keys)

    def scan(self, df: DataFrame, **aggregates: ScanAggregate) -> DataFrame:
        """Add one column per named aggregate. `df` holds the constructor's rows or any subset of them."""
        if self._is_hot is None:
            return self._scan_windows(df, self._keys, aggregates)
        slice_size = get_max_group_rows(df.sparkSession)
        sliced_df = df.withColumn(
            "_slice",
            when(self._is_hot, expr(f"{self._order} div {slice_size}")).otherwise(0),
        )
        slice_keys = [*self._keys, "_slice"]
        scanned_df = self._scan_windows(sliced_df, slice_keys, aggregates)
        joined_df = join_aggregate(
            scanned_df, self._across_slices(sliced_df, aggregates), slice_keys
        )
        merged_cols = {
            name: agg.merge(name, f"_carried_{name}")
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(merged_cols).select(*df.columns, *aggregates)

    def _scan_windows(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, ScanAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {name: agg.within(keys, self._order) for name, agg in aggregates.items()}
        )

    def _across_slices(
        self, sliced_df: DataFrame, aggregates: Mapping[str, ScanAggregate]
    ) -> DataFrame:
        """Compute the values carried into each slice by recursively scanning the per-slice aggregates."""
        summaries_df = materialize(
            sliced_df.filter(self._is_hot)
            .groupBy(*self._keys, col("_slice").alias("_slice_order"))
            .agg(
                *(
                    agg.summary(self._order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_aggs = {
            f"_carried_{name}": replace(agg, value=name)
            for name, agg in aggregates.items()
        }
        carried_df = scan_groups(summaries_df, self._keys, "_slice_order", **carry_aggs)
        return carried_df.select(
            *self._keys, col("_slice_order").alias("_slice"), *carry_aggs
        )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: str, /, **aggregates: ScanAggregate
) -> DataFrame:
    """Add one column per named aggregate, computed from the other rows in each row's ordered group."""
    return OrderedGroups(df, keys, order).scan(df, **aggregates)


def as_of_join_by_position(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """As-of join on `order`: add the latest preceding value of each remaining `events_df` column.

    Null values are skipped. `order` must be unique within a key across both inputs.
    """
    value_cols = [name for name in events_df.columns if name not in (*keys, order)]
    renamed_df = events_df.withColumnsRenamed(
        {name: f"_event_{name}" for name in value_cols}
    )
    combined_df = df.withColumn("_asked", lit(True)).unionByName(
        renamed_df, allowMissingColumns=True
    )
    filled_df = scan_groups(
        combined_df,
        keys,
        order,
        **{name: NearestValue(f"_event_{name}") for name in value_cols},
    )
    return filled_df.filter("_asked").select(*df.columns, *value_cols)
