"""Test that streams match batch results across micro-batches, restarts and mid-batch failures."""

import os
from collections import Counter

import pytest

from shiftledger.catalog import JOBS, reference_queries
from tests.support.exports import read_rows
from tests.support.frames import get_added_rows, to_multiset


def split_into_batches(table_name, rows):
    """Split rows into three batches, one per input file.

    Requests arrive in ID order with stale redeliveries; other rows arrive out of order.
    """
    if table_name != "write_request":
        return rows[2::3], rows[0::3], rows[1::3]
    requests = sorted(rows, key=lambda request: request["request_id"])
    third = len(requests) // 3
    return (
        requests[:third],
        requests[third // 2 : 2 * third],
        requests[2 * third :] + requests[:third:2],
    )


def test_streaming_admission_matches_batch_job(spark, messy, tmp_path, output):
    verdicts_df = JOBS["stream_admit_assignments"](spark, messy, output)
    JOBS["admit_assignments"](spark, messy, tmp_path / "batch")
    accepted = sorted(
        read_rows(output / "accepted/batch=0"), key=lambda row: row["assignment_id"]
    )
    assert accepted == get_added_rows(
        spark, messy, tmp_path / "batch", "job_assignment"
    )
    assert len(accepted) + len(read_rows(output / "rejected")) == verdicts_df.count()


def test_stream_skips_requests_processed_by_batch_job(spark, messy, output):
    JOBS["amend_orders"](spark, messy, output)
    assert JOBS["stream_order_audit"](spark, output).isEmpty()


def test_validation_writes_accepted_and_quarantined_bookings_separately(
    spark, messy, output
):
    verdicts = to_multiset(
        JOBS["stream_validate_bookings"](spark, messy, output), "request_id", "verdict"
    )
    sinks = ("accepted", "quarantined")
    written = (
        (row["request_id"], sink) for sink in sinks for row in read_rows(output / sink)
    )
    assert verdicts == Counter(written)


def test_stream_processes_rows_appended_by_batch_jobs(spark, messy, tmp_path, output):
    booked_dir = tmp_path / "booked, late"
    JOBS["stream_billable_hours"](spark, messy, output)
    JOBS["book_timesheet_lines"](spark, messy, booked_dir)
    actual = to_multiset(JOBS["stream_billable_hours"](spark, booked_dir, output))
    assert actual == to_multiset(JOBS["billable_hours_monthly"](spark, booked_dir))


@pytest.mark.parametrize(
    ("job", "rewrite"),
    [
        ("stream_billable_hours", "relink_timesheet_lines"),
        ("stream_filled_orders", "set_assignment_status"),
        ("stream_order_replica", "export_database"),
        ("stream_billable_hours", "revise_code_lists"),
        ("stream_billable_hours", "amend_orders"),
        ("stream_filled_orders", "amend_orders"),
    ],
)
def test_summary_matches_full_rebuild_after_source_rewrite(
    spark, messy, tmp_path, output, job, rewrite
):
    JOBS[job](spark, messy, output)
    JOBS[rewrite](spark, messy, tmp_path / "rewritten")
    rebuilt = to_multiset(JOBS[job](spark, tmp_path / "rewritten"))
    assert (
        rebuilt
        and to_multiset(JOBS[job](spark, tmp_path / "rewritten", output)) == rebuilt
    )
