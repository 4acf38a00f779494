"""Test report jobs against small synthetic datasets with hand-calculated results."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from shiftledger.catalog import JOBS
from tests.support.frames import to_multiset


def jan(day):
    return date(2025, 1, day)


def noon(day):
    return datetime(2025, 1, day, 12)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_audit_trail(*entries):
    common_fields = {
        "schema_name": "ops",
        "table_name": "Order",
        "key_value": "OrderId=1",
    }
    return [
        common_fields | row
        for row in rows("change_at action_type old_data new_data", *entries)
    ]


def image(headcount=1, rate=10):
    return json.dumps(
        {"OrderId": 1, "HeadcountRequested": headcount, "HourlyRateHuf": rate}
    )


@pytest.fixture
def expect(spark):
    def assert_job_output(job, source, columns, *expected, **options):
        assert to_multiset(
            JOBS[job](spark, source, **options), *columns.split()
        ) == Counter(expected)

    return assert_job_output


def test_order_rankings_and_table_counts(expect, export):
    source = export(
        client_company=[{}],
        job_order=rows(
            "client_company_id order_status_id headcount_requested modified_at",
            (1, 1, 3, noon(1)),
            (1, 9, 1, noon(9)),
            (1, 4, 0, noon(2)),
            (7, 1, 1, noon(9)),
        ),
        job_assignment=rows(
            "order_id assignment_status_id", (1, 1), (1, 2), (1, 3), (2, 2), (3, 1)
        ),
    )
    ranked_orders = (1, 2, 100), (2, 1, Decimal("66.67")), (3, 3, 0)
    expect("top_fill_rate", source, "position order_id fill_rate", *ranked_orders)
    recent_orders = (1, 3, "CANCELLED"), (2, 1, "OPEN")
    expect(
        "recently_modified_orders",
        source,
        "position order_id order_status",
        *recent_orders
    )
    expect("table_counts", source, "", (0, 0, 4, 5, 0, 0))


def test_coverage_assignment_and_utilization_reports(expect, export):
    source = export(
        person=[{}],
        client_company=[{"name": "Alfa"}],
        client_site=[{}],
        employee=rows("start_date end_date", (jan(1), date(2025, 2, 3))),
        job_order=rows("headcount_requested start_date end_date", (2, jan(1), jan(10))),
        job_assignment=rows(
            "assignment_status_id start_date end_date",
            (2, jan(3), jan(6)),
            (2, jan(5), jan(12)),
            (4, jan(1), jan(31)),
            (3, jan(20), jan(20)),
        ),
    )
    gaps = (jan(1), jan(2), 0, 2), (jan(3), jan(4), 1, 1), (jan(7), jan(10), 1, 1)
    expect(
        "order_coverage_gaps",
        source,
        "gap_start gap_end assigned_count shortfall",
        *gaps
    )
    expect(
        "latest_active_assignments", source, "position assignment_id", (1, 2), (2, 1)
    )
    monthly_utilization = (1, "2025-01", 31, 11, 20, 11), (1, "2025-02", 3, 0, 3, 3)
    expect("employee_utilization_monthly", source, "", *monthly_utilization)
    expect("sql_client_overview", source, "", ("Alfa", 1, 2, 2, 0, None, None))


def test_timesheet_validation_and_payroll_hours(expect, export):
    source = export(
        timesheet=rows("period_end submitted_at", (jan(14), None), (jan(1), noon(15))),
        job_order=rows("end_date", (jan(2),)),
        job_assignment=rows("order_id employee_id end_date", (2, 2, jan(2))),
        timesheet_line=rows(
            "timesheet_id work_date hours pay_type_id order_id assignment_id",
            (1, jan(2), 16, 1, 1, None),
            (2, jan(2), 10, 3, None, None),
            (1, jan(3), 24, 2, 1, 1),
            (9, jan(3), 5, 1, 9, 9),
        ),
    )
    line_3_findings = (
        "outside_order",
        "outside_assignment",
        "other_order",
        "other_employee",
    )
    findings = (2, "outside_timesheet"), *((3, finding) for finding in line_3_findings)
    expect("check_line_consistency", source, "", *findings)
    expect("daily_hours_over_cap", source, "", (1, jan(2), 26, 2, 1, 16))
    expect(
        "payroll_hours_monthly",
        source,
        "",
        (1, "2025-01", 2, 16, 24, 10, 0, 61, 40, 10),
    )


@pytest.fixture
def billed(export):
    return export(
        job_order=rows("job_role_id hourly_rate_huf", (1, 10), (2, 20)),
        timesheet=rows("employee_id", (1,), (2,)),
        timesheet_line=rows(
            "timesheet_id order_id work_date hours pay_type_id",
            (1, 1, jan(5), 8, 1),
            (1, 1, jan(10), 4, 3),
            (2, 1, jan(25), 2, 4),
            (1, 2, jan(5), 3, 1),
        ),
        invoice=rows(
            "period_start period_end total_net_huf",
            (jan(1), jan(10), 140),
            (jan(10), jan(20), 50),
        ),
        invoice_line=rows(
            "invoice_id order_id quantity unit_price_huf",
            (1, 1, 14, 10),
            (2, 1, 7, 10),
            (2, None, Decimal("0.5"), Decimal("-0.01")),
        ),
        change_log=make_audit_trail(
            (noon(10), "INSERT", None, image(rate=5)),
            (noon(25), "UPDATE", image(rate=5), image()),
        ),
    )


def test_reconciles_invoices_with_timesheets(expect, billed):
    expect("invoices_against_timesheets", billed, "", (1, 2, 0, 3, 3), (2, 1, 7, 6, -1))
    expect(
        "unbilled_work",
        billed,
        "",
        (1, "2025-01", 1, 1, 4, 40),
        (2, "2025-01", 1, 1, 3, 60),
    )
    expect("double_billed_orders", billed, "", (1, 1, 2, jan(10), jan(10), 14, 7))


def test_invoice_reports_use_latest_or_specified_invoice(expect, billed):
    expect(
        "recent_invoices",
        billed,
        "position invoice_id total_net_huf",
        (1, 2, 50),
        (2, 1, 140),
    )
    detail_args = (
        "latest_invoice_detail",
        billed,
        "position invoice_line_id line_net_huf",
    )
    expect(*detail_args, (1, 2, 70), (2, 3, Decimal("-0.01")))
    expect(*detail_args, (1, 1, 140), invoice_id=1)
    expect(
        "reconcile_latest_invoice", billed, "invoice_id diff", (2, Decimal("-19.99"))
    )
    expect("reconcile_latest_invoice", billed, "invoice_id diff", (1, 0), invoice_id=1)


def test_revenue_rollup_and_repricing_at_historical_rates(expect, billed):
    role_rows = ("role", 1, 1, 1, 18, 180, 2), ("role", 1, 1, 2, 3, 60, 1)
    rollup_keys = ("site", 1, 1), ("client", 1, None), ("total", None, None)
    expect(
        "revenue_rollup",
        billed,
        "",
        *role_rows,
        *((*key, None, 21, 240, 2) for key in rollup_keys)
    )
    expect("reprice_at_logged_rate", billed, "", (1, "2025-01", 1, 180, 150))


def test_audit_trail_reports(expect, export):
    source = export(
        change_log=make_audit_trail(
            (noon(1), "UPDATE", image(), image(2)),
            (noon(3), "UPDATE", image(2), image(2)),
            (noon(2), "UPDATE", image(3), image(3, 12.5)),
            (noon(4), "DELETE", image(3, 12.5), None),
            # Synthetic row image with deliberately truncated JSON.
            (noon(5), "INSERT", None, '{"OrderId":'),
        )
    )
    findings = (
        (1, "no_insert"),
        (2, "no_change"),
        (3, "broken_chain"),
        (3, "time_reversed"),
    )
    expect(
        "audit_chain_check",
        source,
        "change_log_id finding",
        *findings,
        (5, "bad_image")
    )
    changes = (1, "HeadcountRequested", "1", "2"), (
        3,
        "HourlyRateHuf",
        "10.00",
        "12.50",
    )
    expect(
        "audit_field_changes",
        source,
        "change_log_id field_name old_value new_value",
        *changes
    )
    versions = (
        (1, 1, noon(2), False, 2),
        (2, 3, noon(4), False, 3),
        (3, 5, None, True, None),
    )
    columns = "version change_log_id valid_to is_current headcount_requested"
    expect("order_version_history", source, columns, *versions)
    expect("recent_changes", source, "position change_log_id", (1, 5), (2, 4), limit=2)


def test_clusters_duplicate_persons_transitively(expect, export):
    # Synthetic contact data and hashes.
    source = export(
        person=rows(
            "email phone",
            ("a@example.com", None),
            (" A@example.com ", "555-0100"),
            (None, "(555) 0100"),
            (None, None),
            ("none", "123"),
            ("none", "123"),
        ),
        employee=rows(
            "person_id government_id_hash", (3, b"x" * 32), (4, b"x" * 32), (5, None)
        ),
    )
    cluster_rows = ((person_id, 1, 4) for person_id in (1, 2, 3, 4))
    expect("duplicate_person_clusters", source, "", *cluster_rows, (5, 5, 1), (6, 6, 1))


def test_detects_invalid_request_columns_and_duplicate_keys(expect, export):
    duplicate_request = {"request_id": 1, "kind": "save_person", "given_name": ""}
    source = export(
        write_request=[
            duplicate_request,
            {"kind": "save_person", "person_id": 1, "given_name": "😀" * 80},
            {"kind": "unheard_of", "notes": " " * 401, "hours": -1000},
            duplicate_request,
        ]
    )
    violations = (
        (1, "family_name", "missing"),
        (3, "notes", "too_long"),
        (3, "hours", "overflow"),
    )
    expect("check_request_columns", source, "request_id column_name rule", *violations)
    expect(
        "check_unique_keys", source, "table_name row_id copies", ("write_request", 1, 2)
    )
