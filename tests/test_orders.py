"""Test the output of the order jobs and its consistency with the audit trail."""

import json
import re
from datetime import datetime

import pytest

from shiftledger.plans.audit.history import orders_as_of
from shiftledger.plans.audit.integrity import audit_snapshot_diff
from shiftledger.plans.orders.amendments import amend_orders
from shiftledger.plans.orders.deletion import delete_orders
from shiftledger.plans.orders.intake import create_orders
from shiftledger.plans.orders.status_refresh import (
    UnknownStatusError,
    apply_status_refresh,
    preview_status_refresh,
)
from tests.support.exports import read_rows
from tests.support.frames import get_added_rows, to_multiset, index_by_key, table
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import SequentialReferenceModel


@pytest.fixture(scope="module")
def audited(spark, messy, tmp_path_factory):
    """Return the messy database with its audit trail backfilled to each order's current state."""
    audited_dir = tmp_path_factory.mktemp("audited")
    missing_count = audit_snapshot_diff(
        spark, messy, audited_dir, actor="auditor"
    ).count()
    entries = get_added_rows(spark, messy, audited_dir, "change_log")
    assert [entry["change_by"] for entry in entries] == ["auditor"] * missing_count
    return audited_dir


def test_new_orders_get_ids_in_request_order_and_unique_numbers(spark, audited, output):
    tables = generate_messy_tables(seed=1)
    requests = [
        request
        for request in tables["write_request"]
        if request["kind"] == "create_order"
    ]
    results = create_orders(spark, audited, output).collect()
    expected = SequentialReferenceModel(
        tables | {"write_request": requests}
    ).apply_feed()
    assert {row.request_id: (row.verdict, row.order_id) for row in results} == expected

    used_numbers = {order["order_number"].upper() for order in tables["job_order"]}
    for order in get_added_rows(spark, audited, output, "job_order"):
        pattern = f"ORD-{order['created_at']:%Y%m%d}-[0-9A-F]{{6}}"
        assert re.fullmatch(pattern, order["order_number"])
        assert (
            order["order_number"] not in used_numbers
            and order["modified_at"] == order["created_at"]
        )
        used_numbers.add(order["order_number"])
    assert audit_snapshot_diff(spark, output).isEmpty()


def test_amendments_write_contiguous_audit_trail(spark, audited, output):
    amended = index_by_key(amend_orders(spark, audited, output))
    amendment_counts = {key: row.pop("amendments") for key, row in amended.items()}
    before = table(spark, audited, "job_order")
    expected = {key: row | amended.get(key, {}) for key, row in before.items()}
    assert table(spark, output, "job_order") == expected

    entries = get_added_rows(spark, audited, output, "change_log")
    assert len(entries) == sum(amendment_counts.values()) > len(amendment_counts)
    latest_data = {}
    for entry in entries:
        assert entry["old_data"] == latest_data.get(
            entry["key_value"], entry["old_data"]
        )
        latest_data[entry["key_value"]] = entry["new_data"]
    assert audit_snapshot_diff(spark, output).isEmpty()
    assert amend_orders(spark, output).isEmpty()


def test_deleted_orders_are_absent_from_table_and_audit_replay(spark, audited, output):
    results = delete_orders(spark, audited, output).collect()
    deleted_ids = [row.order_id for row in results if row.verdict == "deleted"]
    before = table(spark, audited, "job_order")
    after = table(spark, output, "job_order")
    assert deleted_ids and after == {
        key: row for key, row in before.items() if key not in deleted_ids
    }
    entries = get_added_rows(spark, audited, output, "change_log")
    assert sorted(
        json.loads(entry["old_data"])["OrderId"] for entry in entries
    ) == sorted(deleted_ids)

    parsed_df = orders_as_of(spark, output, moment=datetime.max).filter(
        "order_id IS NOT NULL"
    )
    replayed = index_by_key(parsed_df.drop("key_value", "change_log_id"))
    assert replayed.keys() == after.keys()
    assert all(row.items() <= after[key].items() for key, row in replayed.items())


def test_refresh_updates_only_status_and_timestamp_and_is_idempotent(
    spark, audited, output
):
    now = datetime(2026, 1, 2, 3, 4, 5)
    updated = index_by_key(
        apply_status_refresh(spark, audited, output, "FILLED", "CLOSED", now)
    )
    changes = {"order_status_id": 3, "modified_at": now}
    assert updated and table(spark, output, "job_order") == {
        key: row | changes if key in updated else row
        for key, row in table(spark, audited, "job_order").items()
    }
    assert read_rows(output / "affected") == [{"affected_rows": len(updated)}]
    assert len(get_added_rows(spark, audited, output, "change_log")) == len(updated)
    assert audit_snapshot_diff(spark, output).isEmpty()
    assert apply_status_refresh(spark, output, None, "FILLED", "CLOSED").isEmpty()


@pytest.mark.parametrize("job", [preview_status_refresh, apply_status_refresh])
@pytest.mark.parametrize(
    ("option", "error_code"), [("from_code", 50010), ("to_code", 50011)]
)
def test_unknown_status_codes_are_rejected(spark, messy, job, option, error_code):
    with pytest.raises(UnknownStatusError) as exc_info:
        job(spark, messy, **{option: "PAUSED"})
    assert exc_info.value.error_code == error_code


def test_preview_requires_boolean_execute_flag(spark, messy):
    preview_df = preview_status_refresh(spark, messy, execute=True, limit=1)
    assert to_multiset(preview_df, "action_planned") == {("WILL UPDATE",): 1}
    with pytest.raises(TypeError):
        preview_status_refresh(spark, messy, execute=None)
