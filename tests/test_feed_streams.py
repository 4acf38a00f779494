"""Streams over both feeds match sequential processing across incremental loads and restarts."""

import json
import re
from collections import Counter
from datetime import date

import pytest

from shiftledger.catalog import reference_queries
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.operators.auditing import build_change_entries
from shiftledger.sources.job_run import OutputInUse
from shiftledger.streaming.assignments import stream_assignment_lifecycle
from shiftledger.streaming.orders import stream_order_lifecycle
from tests.support.exports import add_file, read_rows, run_sql
from tests.support.frames import to_multiset
from tests.support.messy import generate_messy_tables, with_followups
from tests.support.one_by_one import SequentialReferenceModel
from tests.support.stops import stopped_before

FEEDS = ("write_request", "followup_request")
WEEK = {"start_date": date(2025, 3, 3), "end_date": date(2025, 3, 9)}


@pytest.fixture
def tables():
    return with_followups(generate_messy_tables(seed=5), seed=5)


def deliver_requests(source, tables, start_frac, end_frac):
    """Append a fractional range of the sorted requests to both feeds, redelivering some old ones."""
    ids = sorted({row["request_id"] for feed in FEEDS for row in tables[feed]})
    selected_ids = {
        *ids[int(start_frac * len(ids)) : int(end_frac * len(ids))],
        *ids[: int(start_frac * len(ids)) : 5],
    }
    for feed in FEEDS:
        add_file(
            source,
            feed,
            [row for row in tables[feed] if row["request_id"] in selected_ids],
        )


def delete_last_commit(checkpoint):
    """Delete the last checkpoint commit to simulate a crash just after the sink wrote a batch."""
    commits = list((checkpoint / "commits").iterdir())
    last_batch_id = max(int(path.name) for path in commits if path.name.isdigit())
    for path in commits:
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def run_reference_sql(source, job):
    return Counter(run_sql(source, reference_queries()[job.__name__])[1])


def test_assignment_stream_handles_skewed_employee_and_restart(
    scattered_session, tables, export, output
):
    spark = scattered_session()
    source = export(**tables | dict.fromkeys(FEEDS, []))
    deliver_requests(source, tables, 0, 0.6)
    stream_assignment_lifecycle(spark, source, output)
    deliver_requests(source, tables, 0.6, 0.97)
    with stopped_before("accepted/batch=1"):
        stream_assignment_lifecycle(spark, source, output)
    delete_last_commit(output / "checkpoints/decisions")
    deliver_requests(source, tables, 0.97, 1)
    result = stream_assignment_lifecycle(spark, source, output, files_per_batch=1)
    assert to_multiset(result) == run_reference_sql(source, stream_assignment_lifecycle)
    assert {row["is_decided"] for row in read_rows(output / "events/batch=1")} == {
        True,
        False,
    }
    assert (
        len(read_rows(output / "accepted")) + len(read_rows(output / "rejected"))
        == result.count()
    )

    model = SequentialReferenceModel(tables)
    stored_count = len(tables["job_assignment"])
    for request in model.calls("assign", "set_status"):
        request |= {"order_ref": None, "employee_ref": None}
        if (request["assignment_id"] or 0) > stored_count:
            request["assignment_id"] = 2**40
    expected = {
        (request_id, verdict)
        for request_id, (verdict, _) in model.apply_feed("assign", "set_status").items()
    }
    assert set(to_multiset(result, "request_id", "verdict")) == expected


def test_streamed_cancellation_frees_date_range_across_restart(spark, export, output):
    assign = {"kind": "assign", "order_id": 1, "employee_id": 2**60 + 1, **WEEK}
    stored_assignments = [{"employee_id": 2**60 + 1}] * 50
    employees = [{"employee_id": 2**60 + 1}]
    first_request_id = 2**60 + 3
    cancel = {"kind": "set_status", "assignment_ref": first_request_id, "status_id": 4}
    requests = [assign, assign, cancel, assign, cancel | {"status_id": 2}]
    feed = [
        request | {"request_id": request_id}
        for request_id, request in enumerate(requests, first_request_id)
    ]
    source = export(
        employee=employees, job_order=[WEEK], job_assignment=stored_assignments
    )
    for batch in (feed[:2], feed[2:3], feed[3:]):
        add_file(source, "followup_request", batch)
        result = stream_assignment_lifecycle(spark, source, output)
    assert [tuple(row)[2:] for row in sorted(result.collect())] == [
        ("accepted", 2**60 + 1, None, 1),
        ("overlap", None, None, None),
        ("accepted", 2**60 + 1, 1, 4),
        ("accepted", 2**60 + 1, None, 1),
        ("overlap", None, None, None),
    ]
    state_df = spark.read.format("statestore").load(
        str(output / "checkpoints/decisions")
    )
    assert sorted(state_df.select("value.groupState.copies").first()[0]) == [1, 50]
    add_file(source, "job_assignment", [{"assignment_id": 99}])
    with pytest.raises(OutputInUse):
        stream_assignment_lifecycle(spark, source, output)


def test_order_inserts_updates_and_deletes_are_audited_exactly_once_after_restart(
    spark, tables, export, output
):
    source = export(**tables | dict.fromkeys(FEEDS, []))
    deliver_requests(source, tables, 0, 0.6)
    stream_order_lifecycle(spark, source, output)
    deliver_requests(source, tables, 0.6, 0.8)
    with stopped_before("rejected/batch=1"):
        stream_order_lifecycle(spark, source, output)
    delete_last_commit(output / "checkpoints/audit")
    deliver_requests(source, tables, 0.8, 1)
    result = stream_order_lifecycle(spark, source, output, files_per_batch=1)
    assert to_multiset(result) == run_reference_sql(source, stream_order_lifecycle)

    entry_columns = (
        "change_log_id",
        "action_type",
        "key_value",
        "old_data",
        "new_data",
    )
    batch_entries_df = build_change_entries(
        spark.read.parquet(str(output / "changes")), ORDER_IMAGE_FORMAT
    )
    assert to_multiset(result, *entry_columns) == to_multiset(
        batch_entries_df, *entry_columns
    )
    model = SequentialReferenceModel(tables)
    model.apply_feed("create_order", "amend_order", "delete_order")
    entries = sorted(result.collect(), key=lambda row: row.change_log_id)
    assert {row.action_type for row in entries} == {"INSERT", "UPDATE", "DELETE"}
    for row, (request, *images) in zip(entries, model.order_changes, strict=True):
        assert row.request_id == request["request_id"]
        for image_json, order in zip((row.old_data, row.new_data), images):
            logged_values = image_json and tuple(
                json.loads(image_json)[name] for name in ("OrderId", "EndDate")
            )
            assert logged_values == (
                order and (order["order_id"], str(order["end_date"]))
            )
