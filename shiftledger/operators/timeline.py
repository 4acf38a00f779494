"""As-of joins by day.

Events are pre-aggregated to one row per key and day before windowing, so the size of a window
partition is bounded by the number of days, regardless of how many rows its key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit

from shiftledger.operators.skew import join_aggregate

Aggregate = Callable[[str], Column]


def daily_aggregate_as_of(
    days: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    day: str,
    /,
    **measures: Aggregate,
) -> DataFrame:
    """Add cumulative aggregates of each key's events up to each row's day, in one pass over `days`.

    `days` must already be aggregated to a bounded number of rows per key and day. Each keyword
    maps a column of `events_df` to a function that can re-aggregate its own results, such as
    `F.max` or `F.sum`. The added columns are null before a key's first event.
    """
    daily_df = events_df.groupBy(*keys, day).agg(
        *(agg(name).alias(name) for name, agg in measures.items())
    )
    combined_df = daily_df.unionByName(
        days.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(day)
    cumulative_df = combined_df.withColumns(
        {name: agg(name).over(window) for name, agg in measures.items()}
    )
    return cumulative_df.filter("_asked").select(*days.columns, *measures)


def aggregate_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    day: str,
    /,
    **measures: Aggregate,
) -> DataFrame:
    """Like `daily_aggregate_as_of`, but for any number of rows per key and day. Reads `df` twice."""
    days = df.select(*keys, day).distinct()
    return join_aggregate(
        df, daily_aggregate_as_of(days, events_df, keys, day, **measures), [*keys, day]
    )
