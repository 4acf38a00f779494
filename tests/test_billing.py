"""Tests for the outputs of the billing jobs."""

import re
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from shiftledger.catalog import reference_queries
from shiftledger.plans.billing import work
from shiftledger.plans.billing.invoices import (
    recompute_invoice_totals,
    reconcile_invoices,
)
from shiftledger.plans.billing.invoicing import (
    UnbalancedInvoiceError,
    close_billing_cycle,
    fortnight_billing_run,
)
from shiftledger.plans.billing.manual_lines import add_invoice_lines
from shiftledger.plans.billing.revenue import (
    billable_hours_monthly,
    latest_billable_months,
)
from shiftledger.plans.billing.summary import merge_late_hours
from shiftledger.sources import Database
from tests.support.exports import add_file, read_rows, run_sql
from tests.support.frames import get_added_rows, index_by_key
from tests.support.messy import generate_messy_tables
from tests.support.one_by_one import SequentialReferenceModel, RequestRejectedError
from tests.support.scans import get_executed_plan, stored_frames
from tests.support.stops import stopped_before


def test_fortnight_run_bills_or_rejects_every_client(any_session, messy, output):
    model = SequentialReferenceModel(generate_messy_tables(seed=1))
    expected_lines = {}
    for client_id in model.tables["client_company"]:
        with suppress(RequestRejectedError):
            expected_lines[client_id] = model.invoice_lines(
                client_id, date(2025, 11, 17), date(2025, 11, 30)
            )
    billed_df = fortnight_billing_run(any_session, messy, output)
    lines_df = billed_df.orderBy("client_company_id", "order_id")

    headers = get_added_rows(any_session, messy, output, "invoice")
    assert [
        (h["client_company_id"], h["total_net_huf"], h["due_date"]) for h in headers
    ] == [
        (
            client_id,
            sum(line["line_net_huf"] for line in client_lines),
            date(2025, 12, 16),
        )
        for client_id, client_lines in expected_lines.items()
    ]
    assert any(expected_lines.values()) and [
        row.asDict() for row in lines_df.collect()
    ] == [
        {name: (header | line)[name] for name in lines_df.columns}
        for header in headers
        for line in expected_lines[header["client_company_id"]]
    ]
    new_numbers = {row["invoice_number"] for row in headers}
    existing_numbers = {
        row["invoice_number"] for row in model.tables["invoice"].values()
    }
    assert len(new_numbers - existing_numbers) == len(headers)
    assert all(
        re.fullmatch("INV-20251201-[0-9A-F]{6,}", number) for number in new_numbers
    )
    rejected_ids = {
        row["client_company_id"] for row in read_rows(output / "rejected_clients")
    }
    assert rejected_ids == model.tables["client_company"].keys() - expected_lines.keys()


def test_rejected_clients_report_violated_rule(spark, export, output):
    rates = [1, -1, Decimal("9999999999.99"), -1]
    bookings = [
        (1, "0.01", 2),
        (1, "-0.01", 1),
        (2, 8, 1),
        (3, 999, 1),
        (4, 8, 1),
        (4, -8, 1),
    ]
    source = export(
        client_company=[{}] * 4,
        job_order=[
            {"client_company_id": n, "hourly_rate_huf": r}
            for n, r in enumerate(rates, 1)
        ],
        timesheet=[{}],
        timesheet_line=[
            {"order_id": order_id, "hours": Decimal(hours), "pay_type_id": pay_type_id}
            for order_id, hours, pay_type_id in bookings
        ],
    )
    assert fortnight_billing_run(
        spark, source, output, issue_date=date(2025, 1, 2)
    ).isEmpty()
    rejected = read_rows(output / "rejected_clients")
    assert {row["client_company_id"]: row["broken_rules"] for row in rejected} == {
        1: "check:quantity",
        2: "check:unit_price",
        3: "overflow:total_net_huf",
    }


def test_billing_cycle_is_not_published_when_written_lines_do_not_reconcile(
    spark, messy, output
):
    with stopped_before("rejected_clients"):
        close_billing_cycle(spark, messy, output)
    lines_dir = output / "invoice_line_appended"
    pq.write_table(pq.read_table(lines_dir), lines_dir / "stray_copy.parquet")
    with pytest.raises(UnbalancedInvoiceError):
        close_billing_cycle(spark, messy, output)


def test_recomputed_totals_reconcile_except_on_overflow(spark, messy, output):
    assert not recompute_invoice_totals(spark, messy, output).isEmpty()
    overflow_ids = {row["invoice_id"] for row in read_rows(output / "overflowing")}
    mismatches = index_by_key(reconcile_invoices(spark, output).filter("diff != 0"))
    assert overflow_ids and mismatches.keys() == overflow_ids
    assert "line_net_huf" in read_rows(output / "invoice_line")[0]
    assert recompute_invoice_totals(spark, output).isEmpty()


@pytest.mark.parametrize("limit", [2, 15, None])
def test_latest_months_match_top_rows_of_full_report(spark, messy, limit):
    report_df = billable_hours_monthly(spark, messy).orderBy(
        desc("year_month"), "client_company"
    )
    expected = [
        (position, *row) for position, row in enumerate(report_df.collect(), start=1)
    ]
    assert (
        sorted(latest_billable_months(spark, messy, limit).collect())
        == expected[:limit]
    )


def test_line_with_out_of_order_id_and_timestamp_is_merged_once(spark, export, output):
    def make_line(line_id, order_id=1):
        fields = {"created_at": datetime(2025, 11, line_id), "hours": 8}
        return {"timesheet_line_id": line_id, "order_id": order_id, **fields}

    source = export(
        job_order=[{}],
        timesheet=[{}],
        timesheet_line=[make_line(1), make_line(3), make_line(4, 2)],
    )
    merge_late_hours(spark, source, output)
    add_file(source, "timesheet_line", [make_line(2)])
    add_file(source, "job_order", [{"order_id": 2}])
    merged = merge_late_hours(spark, source, output).collect()
    assert merged == [(1, "2025-01", "updated", 2, 16, 32, 16, 32)]
    assert merge_late_hours(spark, source, output).isEmpty()


@pytest.mark.parametrize("few_blocks", [True, False])
def test_only_late_lines_are_joined_to_ledger(
    scattered_session, export, monkeypatch, few_blocks
):
    if not few_blocks:
        monkeypatch.setattr("shiftledger.plans.billing.summary.MAX_BROADCAST_BLOCKS", 0)
    spark = scattered_session()
    lines = [
        {"order_id": 1, "created_at": datetime(2025, month, 2)} for month in (11, 5, 6)
    ]
    source = export(job_order=[{}], timesheet=[{}], timesheet_line=lines)
    with stored_frames(spark) as captured_dfs:
        merged = merge_late_hours(spark, source).collect()
    assert merged == [(1, "2025-01", "updated", 1, 2, 3, 2, 3)]
    block_join_pattern = re.compile(r"(\w+Join).*\nLeft keys \[1\]: \[block#")
    joins = [
        match[1]
        for df in captured_dfs
        if (match := block_join_pattern.search(get_executed_plan(df)))
    ]
    assert joins == ["BroadcastHashJoin" if few_blocks else "SortMergeJoin"]


def test_preaggregated_hours_round_per_line_and_initial_run_avoids_redundant_work(
    spark, export
):
    rates = [Decimal(rate) for rate in ("0.01", "-33.35", "4999.99", "9999999999.99")]
    hours = [
        Decimal(h)
        for h in ("0", "0.5", "7.5", "-0.5", "-7.5", "0.01", "8.33", "-999.99")
    ]
    lines = [
        {
            "order_id": order_id,
            "hours": h,
            "pay_type_id": pay_type_id,
            "created_at": datetime(2025, month, 1),
        }
        for order_id, h, pay_type_id, month in product(
            range(1, 5), hours, range(1, 5), (10, 11)
        )
    ]
    orders = [
        {"client_company_id": n, "hourly_rate_huf": rate}
        for n, rate in enumerate(rates)
    ]
    source = export(job_order=orders, timesheet=[{}], timesheet_line=lines)
    with stored_frames(spark) as captured_dfs:
        merged = sorted(merge_late_hours(spark, source).collect())
    assert merged == sorted(run_sql(source, reference_queries()["merge_late_hours"])[1])

    plans = [get_executed_plan(df) for df in captured_dfs]
    assert not any("LeftAnti" in plan for plan in plans)
    _, late_ledger_plan = (plan for plan in plans if "old_bits" in plan)
    assert "(created_at,2025-11-01" in late_ledger_plan
    shifts = [{"hours": Decimal(n) / 2} for n in range(1, 25)]
    db = Database.open(spark, export(timesheet=[{}], timesheet_line=shifts))
    assert (
        work.monthly_line_counts(
            db, db["timesheet_line"], pool_whole_hours=True
        ).count()
        == 2
    )


def test_merge_late_hours_handles_nulls_and_duplicate_ids(spark, export):
    late_line = {
        "order_id": 1,
        "hours": Decimal("2.5"),
        "created_at": datetime(2025, 11, 2),
    }
    lines = [
        {"order_id": 1},
        late_line,
        late_line | {"timesheet_line_id": 2},
        late_line | {"created_at": None},
    ]
    lines += [
        late_line | {name: None}
        for name in ("hours", "order_id", "timesheet_id", "pay_type_id")
    ]
    lines += [{"order_id": 2}, late_line | {"order_id": 3}]
    orders = [
        {},
        {"client_company_id": 2},
        {"client_company_id": 2, "hourly_rate_huf": None},
    ]
    source = export(job_order=orders, timesheet=[{}], timesheet_line=lines)
    assert sorted(merge_late_hours(spark, source).collect()) == [
        (1, "2025-01", "updated", 4, 1, 8.5, 1, 8.5),
        (2, "2025-01", "updated", 1, 1, 3.5, 1, 1),
    ]
    assert merge_late_hours(spark, export()).isEmpty()


def test_manual_lines_update_totals_except_on_overflow(spark, export, output):
    fee = {
        "kind": "add_invoice_line",
        "invoice_id": 1,
        "description": "",
        "quantity": 1,
    }
    fee |= {"unit_price_huf": Decimal("0.25")}
    requests = [
        fee | {"quantity": Decimal("0.5")},
        fee | {"quantity": None},
        fee | {"quantity": 10**13, "unit_price_huf": 10**13, "invoice_id": 9},
        fee | {"order_id": 5},
        fee | {"invoice_id": 2, "quantity": 10**9, "unit_price_huf": 10**9},
    ]
    requests.append(requests[0] | {"request_id": 1})
    invoices = [{"total_net_huf": 7}] * 3
    source = export(
        invoice=invoices, invoice_line=[{"quantity": 3}], followup_request=requests
    )
    assert sorted(add_invoice_lines(spark, source, output).collect()) == [
        (1, "accepted", 1, 2, Decimal("0.13"), Decimal("3.13")),
        (2, "missing_value", None, None, None, None),
        (3, "bad_value", None, None, None, None),
        (4, "unknown_reference", None, None, None, None),
        (5, "accepted", 2, 3, 10**18, 7),
    ]
    totals = {
        row["invoice_id"]: row["total_net_huf"] for row in read_rows(output / "invoice")
    }
    assert totals == {1: Decimal("3.13"), 2: 7, 3: 7}
    assert [row["invoice_id"] for row in read_rows(output / "overflowing")] == [2]
    assert add_invoice_lines(spark, output).isEmpty()
