"""First-come, first-served admission of claims on date ranges.

A rejected claim blocks nothing, so each decision depends on all earlier ones and cannot be
expressed as a join or window. Claims are first deduplicated to distinct periods, whose number per
key is bounded by the calendar. A sweep then streams over them, keeping only occupied intervals in
memory.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from shiftledger.operators.skew import join_aggregate

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Period roles in processing order: already reserved, requesting a reservation, check only.
_TAKEN, _CLAIMING, _ASKING = range(3)
_MAX_BIGINT = 2**63 - 1


def flag_blocked_claims(
    claims_df: DataFrame,
    key: str,
    order: str,
    reserved_df: DataFrame | None = None,
    can_hold: Column | None = None,
) -> DataFrame:
    """Add a `blocked` column indicating whether a claim overlaps a period reserved for its key.

    Claims are processed in ascending `order`, a unique bigint column. Each key starts with its
    periods in `reserved_df`, and every unblocked claim that satisfies `can_hold` reserves its own.
    Claims with a null key or date are never blocked. `claims_df` is scanned several times.
    """
    period_cols = [key, "start_date", "end_date", "_role"]
    role = (
        lit(_CLAIMING)
        if can_hold is None
        else when(can_hold, _CLAIMING).otherwise(_ASKING)
    )
    claims_df = claims_df.withColumn("_role", role)
    periods_df = (
        claims_df.dropna(subset=period_cols)
        .groupBy(*period_cols)
        .agg(F.min(order).alias("_first"))
    )
    if reserved_df is not None:
        relevant_df = join_aggregate(
            reserved_df, claims_df.select(key).distinct(), [key], "left_semi"
        )
        longest_df = relevant_df.groupBy(key, "start_date").agg(
            F.max("end_date").alias("end_date")
        )
        periods_df = periods_df.unionByName(
            longest_df.selectExpr("*", f"{_TAKEN} AS _role", "0L AS _first")
        )

    sorted_df = periods_df.repartition(key).sortWithinPartitions(
        key, "_role", "_first", "start_date"
    )
    resolved_df = sorted_df.mapInArrow(
        _sweep_claims, f"{sorted_df.schema.toDDL()}, _free_until bigint"
    )
    available_df = resolved_df.filter("_free_until IS NOT NULL").drop("_first")
    is_blocked = expr(
        f"{key} IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL "
        f"AND coalesce({order} > _free_until, true)"
    )
    flagged_df = join_aggregate(claims_df, available_df, period_cols).withColumn(
        "blocked", is_blocked
    )
    return flagged_df.drop("_role", "_free_until")


class _IntervalSet:
    """A set of intervals. Nested intervals are dropped, so starts and ends both stay sorted."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._ends: list[int] = []

    def overlap(self, start: int, end: int) -> bool:
        index = bisect_right(self._starts, end)
        return index > 0 and self._ends[index - 1] >= start

    def add(self, start: int, end: int) -> None:
        index = bisect_right(self._starts, start)
        if index == 0 or self._ends[index - 1] < end:
            contained = slice(
                bisect_left(self._starts, start), bisect_right(self._ends, end)
            )
            self._starts[contained], self._ends[contained] = [start], [end]


class _KeySchedule:
    """The existing and newly granted reservations for a single key."""

    def __init__(self) -> None:
        self._taken = _IntervalSet()
        self._granted = _IntervalSet()
        self._grants: list[tuple[int, int, int]] = []

    def settle(self, start: int, end: int, role: int, first_order: int) -> int | None:
        """Process a period and return the last order value at which it is available, or None."""
        if role == _TAKEN:
            self._taken.add(start, end)
            return None
        if self._taken.overlap(start, end):
            return None
        if role == _ASKING:
            blocking_orders = (
                order for order, lo, hi in self._grants if lo <= end and start <= hi
            )
            return next(blocking_orders, _MAX_BIGINT)
        if self._granted.overlap(start, end):
            return None
        self._granted.add(start, end)
        self._grants.append((first_order, start, end))
        # A reversed period (start > end) doesn't overlap its own duplicates.
        return first_order if start <= end else _MAX_BIGINT


def _sweep_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, schedule = None, _KeySchedule()
    for batch in batches:
        keys, starts, ends, roles, first_orders = batch.columns
        columns = (
            keys,
            starts.cast(pa.int32()),
            ends.cast(pa.int32()),
            roles,
            first_orders,
        )
        free_until = []
        for key, *period in zip(
            *(column.to_numpy(False).tolist() for column in columns)
        ):
            if key != current_key:
                current_key, schedule = key, _KeySchedule()
            free_until.append(schedule.settle(*period))
        yield batch.append_column("_free_until", pa.array(free_until, pa.int64()))
