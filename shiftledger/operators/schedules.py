"""Process assignments and status changes in request order: a cancellation frees days for later requests.

A request has `request_id`, `employee_id`, `start_date`, `end_date`, a provisional `verdict` that
applies unless it overlaps, and a target `new_status_id`. Its `assignment` is an existing id or, if
`is_new`, the id of the request that creates it. `first_status_id` is that assignment's status before
the batch, or null if it doesn't exist yet. Busy periods have an employee, both dates and a `copies` count.

A non-skewed employee is processed in one sequential pass. A hot employee's requests are split into
slices of consecutive requests, which are processed in parallel until they converge. A slice depends on
earlier slices only through its initial state: the busy periods, and the statuses of the assignments it
references. Each iteration derives the initial states from the current verdicts and reprocesses only the
slices whose state changed. Once none changes, the verdicts match sequential execution. A request that
conflicts with no earlier unresolved request is correct in the next iteration, as is the entire first
unresolved slice.
"""

from __future__ import annotations

import logging
import math
import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    when,
)

from shiftledger.functions.codes import is_active
from shiftledger.model.codes import AssignmentStatus
from shiftledger.model.verdicts import ACCEPTED, OVERLAP, UNKNOWN_REFERENCE
from shiftledger.operators.gate import is_successful
from shiftledger.operators.numbering import rank_within_groups
from shiftledger.operators.skew import (
    get_max_group_rows,
    detect_hot_groups,
    get_shuffle_partitions,
)
from shiftledger.operators.unions import symmetric_difference, union_all
from shiftledger.sources import scratch_table

logger = logging.getLogger(__name__)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPLOYEE_KEY = ["employee_id"]
PERIOD_KEY = ["employee_id", "start_date", "end_date"]
ASSIGNMENT_KEY = ["assignment", "is_new"]
# Passed positionally to `Schedule.decide`, after the period.
REQUEST_COLUMNS = [
    "request_id",
    *ASSIGNMENT_KEY,
    "verdict",
    "old_status_id",
    "new_status_id",
]

_SLICE_KEY = ["employee_id", "slice"]
_LIVE_STATUS_IDS = (int(AssignmentStatus.PLANNED), int(AssignmentStatus.ACTIVE))
_Period = tuple[int, int]


class Schedule:
    """One employee's distinct active periods, as day numbers, with a reference count for each.

    Start and end days are kept in sorted lists. The number of periods overlapping a request is the
    number that start on or before its end, minus the number that end before its start. Reversed
    periods (start > end) are rare and are checked with a linear scan.
    """

    def __init__(self) -> None:
        self.copies: dict[_Period, int] = {}
        self._starts: list[int] = []
        self._ends: list[int] = []
        self._reversed: set[_Period] = set()
        self._statuses: dict[tuple[int, bool], int] = {}

    def add(self, period: _Period, copies: int) -> None:
        """Adjust a period's count by `copies`, which may be negative, without checking for overlaps."""
        start, end = period
        old_count = self.copies.pop(period, 0)
        if new_count := old_count + copies:
            self.copies[period] = new_count
        if start > end:
            (self._reversed.add if new_count else self._reversed.discard)(period)
        elif new_count and not old_count:
            insort(self._starts, start)
            insort(self._ends, end)
        elif old_count and not new_count:
            del self._starts[bisect_left(self._starts, start)]
            del self._ends[bisect_left(self._ends, end)]

    def is_free(self, period: _Period) -> bool:
        """Return True if the period does not overlap any active period."""
        start, end = period
        if start <= end and bisect_right(self._starts, end) > bisect_left(
            self._ends, start
        ):
            return False
        candidates = self._reversed if start <= end else self.copies
        return not any(
            other_start <= end and start <= other_end
            for other_start, other_end in candidates
        )

    def decide(
        self,
        period: _Period,
        request_id: int,
        assignment: int,
        is_new: bool,
        verdict: str,
        initial_status: int | None,
        new_status: int,
    ) -> tuple[str, int | None]:
        """Process a request and return its verdict and the assignment's previous status."""
        if verdict != ACCEPTED:
            return verdict if self.is_free(period) else OVERLAP, None
        old_status = self._statuses.get((assignment, is_new), initial_status)
        if old_status is None and (assignment, is_new) != (request_id, True):
            return UNKNOWN_REFERENCE, None
        self.add(period, -(old_status in _LIVE_STATUS_IDS))
        is_rejected = new_status in _LIVE_STATUS_IDS and not self.is_free(period)
        self.add(
            period, (old_status if is_rejected else new_status) in _LIVE_STATUS_IDS
        )
        if not is_rejected:
            self._statuses[assignment, is_new] = new_status
        return OVERLAP if is_rejected else ACCEPTED, old_status


def creates() -> Column:
    """Return a predicate for requests that create an assignment rather than update one."""
    return expr("is_new AND assignment = request_id")


def busy_periods(assignments: DataFrame) -> DataFrame:
    """Return the distinct periods of active assignments, with their counts in `copies`."""
    return (
        assignments.filter(is_active())
        .groupBy(*PERIOD_KEY)
        .agg(count("*").alias("copies"))
    )


def live_count_delta(before: str, after: str) -> Column:
    """Return the change in a period's `copies` for a status transition. Either status may be null."""
    was_active, now_active = (
        is_active(status).eqNullSafe(True) for status in (before, after)
    )
    return (now_active.cast("bigint") - was_active.cast("bigint")).alias("copies")


def decide_sequentially(requests_df: DataFrame, busy_df: DataFrame) -> DataFrame:
    """Return the requests with their final `verdict` and their assignment's `old_status_id`.

    A request for a nonexistent assignment is an unknown reference. A request that would leave its
    assignment active is rejected if it overlaps another active one. `requests_df` is read several times.
    """
    is_hot = detect_hot_groups(requests_df, EMPLOYEE_KEY)
    if is_hot is None:
        return _decide_unsliced(requests_df, busy_df)
    non_skewed_df = _decide_unsliced(
        requests_df.filter(~is_hot), busy_df.filter(~is_hot)
    )
    return non_skewed_df.unionByName(
        decide_iteratively(requests_df.filter(is_hot), busy_df.filter(is_hot))
    )


def decide_iteratively(requests_df: DataFrame, busy_df: DataFrame) -> DataFrame:
    """Like `decide_sequentially`, but for employees known to be hot keys. The result is materialized."""
    spark = requests_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    # Having more slices than tasks adds no parallelism and can only add iterations.
    slice_size = max(
        get_max_group_rows(spark), math.ceil(requests_df.count() / num_partitions)
    )
    ranked_df = rank_within_groups(requests_df, EMPLOYEE_KEY, ["request_id"], "slice")
    sliced_df = scratch_table(
        ranked_df.withColumn("slice", expr(f"(slice - 1) div {slice_size}"))
    )
    states_df = _initial_slice_states(_initial_verdicts(sliced_df), busy_df)
    decided_df = scratch_table(_sweep_slices(sliced_df, states_df, num_partitions))
    while True:
        new_states_df = _initial_slice_states(decided_df, busy_df)
        stale_df = scratch_table(
            symmetric_difference(states_df, new_states_df)
            .select(*_SLICE_KEY)
            .distinct()
        )
        stale_count = stale_df.count()
        logger.info(
            "A round over hot schedules leaves %d slices unsettled", stale_count
        )
        if not stale_count:
            return decided_df.drop("slice")
        stale_inputs = (
            df.join(stale_df, _SLICE_KEY, "left_semi")
            for df in (sliced_df, new_states_df)
        )
        unchanged_df = decided_df.join(stale_df, _SLICE_KEY, "left_anti")
        decided_df = scratch_table(
            unchanged_df.unionByName(_sweep_slices(*stale_inputs, num_partitions))
        )
        states_df = new_states_df


def _decide_unsliced(requests_df: DataFrame, busy_df: DataFrame) -> DataFrame:
    initialized_df = requests_df.withColumn("old_status_id", col("first_status_id"))
    events = union_all([initialized_df, busy_df]).withColumn("slice", lit(0))
    return _swept(events.repartition("employee_id")).drop("slice")


def _initial_verdicts(requests_df: DataFrame) -> DataFrame:
    """Seed the verdicts by assuming that updates, and the create requests they reference, succeed."""
    updates_df = requests_df.filter(col("is_new") & ~creates())
    referenced_df = updates_df.selectExpr(
        "assignment AS request_id", "true AS is_named"
    ).distinct()
    initial_verdict = when(col("is_named") | ~creates(), col("verdict")).otherwise(
        OVERLAP
    )
    return requests_df.join(referenced_df, "request_id", "left").withColumn(
        "verdict", initial_verdict
    )


def _initial_slice_states(decided_df: DataFrame, busy_df: DataFrame) -> DataFrame:
    """Return rows for the busy periods and the assignments' `old_status_id` at the start of each slice.

    A change to an inactive status applies regardless of its current verdict, since it can only fail
    if the assignment is missing. Rows are aggregated per slice before the window functions run.
    """
    takes_effect = is_successful() | ~is_active("new_status_id")
    per_slice_df = decided_df.groupBy(
        *PERIOD_KEY, *ASSIGNMENT_KEY, "first_status_id", "slice"
    ).agg(
        max_by("new_status_id", when(takes_effect, col("request_id"))).alias("wanted"),
        bool_or(is_successful() & creates()).alias("is_created"),
    )
    assignment_window = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("slice")
    exists = isnotnull("first_status_id") | bool_or("is_created").over(
        assignment_window
    )
    latest_status = coalesce(
        last("wanted", ignorenulls=True).over(assignment_window), "first_status_id"
    )
    statuses_df = per_slice_df.withColumn(
        "closing", when(exists, latest_status)
    ).withColumn(
        "old_status_id",
        coalesce(lag("closing").over(assignment_window), "first_status_id"),
    )
    deltas_df = statuses_df.select(
        *PERIOD_KEY,
        live_count_delta("old_status_id", "closing"),
        expr("slice + 1 AS slice"),
    )
    period_window = Window.partitionBy(*PERIOD_KEY).orderBy("slice")
    periods_df = (
        deltas_df.filter("copies != 0")
        .unionByName(busy_df.withColumn("slice", lit(0)))
        .groupBy(*PERIOD_KEY, "slice")
        .agg(F.sum("copies").alias("gain"))
        .withColumns(
            {
                "copies": F.sum("gain").over(period_window),
                "next": lead("slice").over(period_window),
            }
        )
        .join(
            decided_df.groupBy(*EMPLOYEE_KEY).agg(F.max("slice").alias("last_slice")),
            EMPLOYEE_KEY,
        )
        .filter("copies > 0 AND slice <= last_slice")
        .withColumn(
            "slice", expr("explode(sequence(slice, least(next - 1, last_slice)))")
        )
        .select(*PERIOD_KEY, "slice", "copies")
    )
    initial_statuses_df = statuses_df.select(
        *_SLICE_KEY, *ASSIGNMENT_KEY, "old_status_id"
    ).dropna()
    return scratch_table(union_all([periods_df, initial_statuses_df]))


def _sweep_slices(
    requests_df: DataFrame, states_df: DataFrame, num_partitions: int
) -> DataFrame:
    statuses_df = states_df.filter("copies IS NULL").select(
        "slice", *ASSIGNMENT_KEY, "old_status_id"
    )
    periods_df = states_df.filter("copies IS NOT NULL").select(
        *PERIOD_KEY, "slice", "copies"
    )
    events = union_all(
        [requests_df.join(statuses_df, ["slice", *ASSIGNMENT_KEY], "left"), periods_df]
    )
    # Unlike hash partitioning, this never puts two slices of one employee in the same partition.
    partition_id = expr(f"int(pmod(hash(employee_id) + slice, {num_partitions}))")
    return _swept(events.repartitionById(num_partitions, partition_id))


def _swept(events: DataFrame) -> DataFrame:
    sorted_df = events.sortWithinPartitions(*_SLICE_KEY, asc_nulls_first("request_id"))
    decided_df = sorted_df.mapInArrow(_sweep_requests, sorted_df.schema.toNullable())
    return decided_df.filter("request_id IS NOT NULL").drop("copies")


def _sweep_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, schedule = None, Schedule()
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        slice_keys = zip(*(columns[name].to_pylist() for name in _SLICE_KEY))
        periods = zip(
            *(columns[name].cast(pa.int32()).to_pylist() for name in PERIOD_KEY[1:])
        )
        requests = zip(*(columns[name].to_pylist() for name in REQUEST_COLUMNS))
        decisions = []
        for key, period, copies, request in zip(
            slice_keys, periods, columns["copies"].to_pylist(), requests
        ):
            if key != current_key:
                current_key, schedule = key, Schedule()
            if copies is None:
                decisions.append(schedule.decide(period, *request))
            else:
                schedule.add(period, copies)
                decisions.append((None, None))
        for index, name in enumerate(("verdict", "old_status_id")):
            columns[name] = pa.array(
                [decision[index] for decision in decisions], columns[name].type
            )
        yield pa.record_batch(columns)
