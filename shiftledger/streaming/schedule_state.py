"""Track each employee's busy periods in Spark's state store.

The state holds the distinct active periods and a count for each, so its size is bounded by the date
range rather than the number of assignments. It has no timeout because backdated requests are allowed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftledger.operators.schedules import Schedule

# Pickle the state function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = "first_days array<int>, last_days array<int>, copies array<bigint>"
_DECISION_COLUMNS = pd.Index(["request_id", "verdict", "old_status_id"])
_DECISION_SCHEMA = "request_id bigint, verdict string, old_status_id smallint"
# Sentinel for a null status; the value is outside the smallint range.
_NO_STATUS = 2**15


def decide_by_state(events: DataFrame) -> DataFrame:
    """Return the `verdict` and `old_status_id` of each request in a stream, keyed by `request_id`.

    An event with non-null `copies` is not a request: it adds that many occurrences of its period to
    the state before the batch's requests are processed. A task holds all of an employee's events for
    a batch in memory, so the caller must limit their number.
    """
    # Spark converts each column to pandas once per employee, which costs far more than the decision
    # logic, so pack the numeric fields into one array. A null would coerce them all to lossy floats.
    numeric_exprs = (
        "int(copies IS NULL)",
        "coalesce(request_id, 0)",
        "unix_date(start_date)",
        "unix_date(end_date)",
        "coalesce(copies, 0)",
        "coalesce(assignment, 0)",
        "int(coalesce(is_new, false))",
        f"coalesce(old_status_id, {_NO_STATUS})",
        "coalesce(new_status_id, 0)",
    )
    packed = events.selectExpr(
        "employee_id", f"array({', '.join(numeric_exprs)}) AS numbers", "verdict"
    )
    return packed.groupBy("employee_id").applyInPandasWithState(
        _advance, _DECISION_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _advance(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    schedule, decisions = Schedule(), []
    for first_day, last_day, count in zip(*state.get) if state.exists else ():
        schedule.add((first_day, last_day), count)
    rows = (row for chunk in chunks for row in chunk.to_numpy(object).tolist())
    events = ([*numbers.tolist(), verdict] for _, numbers, verdict in rows)
    for is_request, request_id, first_day, last_day, count, *payload in sorted(
        events, key=_event_sort_key
    ):
        if is_request:
            assignment, is_new, old_status, new_status, verdict = payload
            old_status = None if old_status == _NO_STATUS else old_status
            args = request_id, assignment, bool(is_new), verdict, old_status, new_status
            decisions.append(
                (request_id, *schedule.decide((first_day, last_day), *args))
            )
        else:
            schedule.add((first_day, last_day), count)
    if schedule.copies:
        state.update(
            (*map(list, zip(*schedule.copies)), list(schedule.copies.values()))
        )
    elif state.exists:
        state.remove()
    if decisions:
        yield pd.DataFrame(
            np.array(decisions, object), columns=_DECISION_COLUMNS, dtype=object
        )


def _event_sort_key(event: list) -> list:
    return event[:2]
