"""Test that requests for a hot employee key are split across tasks and match sequential results."""

import logging
import random
from datetime import date, timedelta

import pytest

from shiftledger.operators import schedules
from shiftledger.operators.schedules import busy_periods, decide_sequentially
from tests.support.frames import overlap

CALL_SCHEMA = (
    "request_id bigint, employee_id bigint, start_date date, end_date date, assignment bigint, "
    "is_new boolean, verdict string, first_status_id smallint, new_status_id smallint"
)
STORED_SCHEMA = (
    "employee_id bigint, start_date date, end_date date, assignment_status_id smallint"
)
N_TASKS = 6


def make_assignment(assignment_id, start_offset, days, employee_id=1, status=None):
    start = date(2025, 1, 1) + timedelta(start_offset)
    fields = {
        "assignment": assignment_id,
        "is_new": status is None,
        "first_status_id": status,
    }
    return fields | {
        "employee_id": employee_id,
        "start_date": start,
        "end_date": start + timedelta(days),
    }


def call(request_id, assignment, status=1, verdict="accepted"):
    return assignment | {
        "request_id": request_id,
        "new_status_id": status,
        "verdict": verdict,
    }


def in_sequence(existing, requests):
    state = {
        (row["assignment"], False): (row, row["first_status_id"]) for row in existing
    }
    for row in requests:
        key = row["assignment"], row["is_new"]
        old_status = state[key][1] if key in state else None
        has_conflict = any(
            other_key != key
            and status in (1, 2)
            and other["employee_id"] == row["employee_id"]
            for other_key, (other, status) in state.items()
            if overlap(other, row)
        )
        if key not in state and key != (row["request_id"], True):
            verdict = "unknown_reference"
        else:
            verdict = (
                "overlap"
                if has_conflict and row["new_status_id"] in (1, 2)
                else row["verdict"]
            )
        if verdict == "accepted":
            state[key] = row, row["new_status_id"]
        yield row["request_id"], verdict, old_status


@pytest.fixture
def decide(scattered_session, caplog):
    """Yield a helper that checks verdicts against the reference and returns the iteration count."""
    spark = scattered_session()
    spark.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    caplog.set_level(logging.INFO, schedules.logger.name)

    def run_and_verify(existing, requests):
        rows = [
            row | {"assignment_status_id": row["first_status_id"]} for row in existing
        ]
        busy_df = busy_periods(spark.createDataFrame(rows, STORED_SCHEMA)).cache()
        verdicts_df = decide_sequentially(
            spark.createDataFrame(requests, CALL_SCHEMA).cache(), busy_df
        )
        actual = verdicts_df.select("request_id", "verdict", "old_status_id").collect()
        assert sorted(map(tuple, actual)) == list(in_sequence(existing, requests))
        return len(caplog.records)

    yield run_and_verify
    spark.catalog.clearCache()


def test_random_schedule_with_reactivations_and_reversed_periods(decide):
    rng = random.Random(1)

    def random_assignment(assignment_id, status=None):
        days = rng.choice([-3, -1, 0, 1, 2, 5, 9, 70])
        return make_assignment(
            assignment_id,
            rng.randrange(90),
            days,
            rng.choice([1] * 30 + [2, assignment_id]),
            status,
        )

    existing = [
        random_assignment(assignment_id, rng.choice([0, 1, 2, 4]))
        for assignment_id in range(8)
    ]
    targets, requests = list(existing), []
    for request_id in range(0, 900 * 2**30, 2**30):
        if rng.random() < 0.4:
            targets.append(random_assignment(request_id))
            is_reversed = targets[-1]["start_date"] > targets[-1]["end_date"]
            requests.append(
                call(
                    request_id,
                    targets[-1],
                    verdict="bad_value" if is_reversed else "accepted",
                )
            )
        else:
            target = rng.choice(rng.choice([existing, targets, targets[-3:]]))
            requests.append(call(request_id, target, rng.choice([1, 2, 3, 4, 4])))
    assert decide(existing, requests) <= N_TASKS


def test_long_period_is_processed_across_tasks_in_one_iteration(decide, monkeypatch):
    requests = []
    partition_sizes = []
    original_sweep = schedules._swept
    for base_id in range(0, 1200, 4):
        accepted = make_assignment(base_id, 0, 700)
        conflicting = make_assignment(base_id + 1, base_id // 2, 3)
        requests += [call(base_id, accepted), call(base_id + 1, conflicting)]
        requests += [
            call(base_id + 2, accepted, status=2),
            call(base_id + 3, accepted, status=4),
        ]

    def sweep_spy(events_df):
        tasks_df = events_df.filter("request_id IS NOT NULL").selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes.extend(
            row["count"] for row in tasks_df.groupBy("task").count().collect()
        )
        return original_sweep(events_df)

    monkeypatch.setattr(schedules, "_swept", sweep_spy)
    assert decide([], requests[:-11]) == 1
    assert len(partition_sizes) == N_TASKS and max(partition_sizes) <= 200
