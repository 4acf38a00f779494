"""Test edge cases in the business rules against a small dataset with hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from shiftledger.catalog import JOBS
from tests.support.exports import write_export
from tests.support.frames import get_added_rows, to_multiset


def parse_month_day(month_day):
    return date.fromisoformat(f"2025-{month_day}")


def rows(columns, *values):
    def parse_value(name, value):
        return parse_month_day(value) if name.endswith("date") else value

    return [
        {name: parse_value(name, v) for name, v in zip(columns.split(), row)}
        for row in values
    ]


@pytest.fixture(scope="module")
def agency(tmp_path_factory):
    tables = {
        "client_company": rows("name", ["Alfa"], ["Beta"], ["Gamma"]),
        "client_site": [{}],
        # Synthetic contact data.
        "person": [
            {"email": "ada@example.invalid", "phone": "+36123456789"},
            {},
            {},
            {},
        ],
        "employee": [{"person_id": person_id} for person_id in (1, 2, 3, 4)],
        "job_order": rows(
            "client_company_id order_status_id headcount_requested start_date end_date "
            "hourly_rate_huf",
            (1, 1, 2, "02-01", "03-31", 2000),
            (1, 1, 3, "02-01", "03-31", Decimal("1999.99")),
            (2, 1, 1, "02-01", "03-31", 3000),
            (2, 1, 5, "04-01", "04-30", 2500),
            (2, 3, 1, "02-01", "03-31", 1800),
        ),
        "job_assignment": rows(
            "order_id employee_id assignment_status_id start_date end_date",
            (1, 1, 2, "02-01", "03-10"),
            (1, 2, 1, "03-01", "03-31"),
            (2, 3, 2, "02-01", "03-31"),
            (3, 1, 4, "02-15", "02-28"),
            (5, 1, 1, "03-10", "03-20"),
            (5, 4, 2, "02-01", "02-10"),
        ),
        "timesheet": rows("employee_id", [1], [3], [4]),
        "timesheet_line": rows(
            "timesheet_id work_date hours pay_type_id order_id assignment_id",
            (1, "02-28", 8, 1, 1, 1),
            (1, "03-01", 8, 3, 1, 1),
            (2, "03-03", Decimal("7.33"), 2, 2, 3),
            (2, "03-14", Decimal("7.33"), 2, 2, None),
            (2, "03-15", 4, 4, 2, 3),
            (3, "03-05", 6, 1, None, None),
        ),
        "write_request": [
            *rows(
                "kind order_id employee_id start_date end_date",
                ("assign", 4, 2, "04-01", "04-10"),
                ("assign", 4, 2, "04-10", "04-20"),
                ("assign", 4, 2, "04-11", "04-25"),
                ("assign", 99, 2, "04-01", "04-02"),
                ("assign", 4, 3, "03-31", "04-05"),
                ("assign", 3, 1, "03-20", "03-25"),
                ("assign", 4, 99, "04-01", "04-02"),
                ("assign", 4, 4, "04-20", "04-10"),
            ),
            *rows(
                "kind client_company_id start_date end_date issue_date",
                ("bill_client", 1, "03-01", "03-31", "03-15"),
                ("bill_client", 3, "03-01", "03-31", "03-15"),
            ),
            {"kind": "onboard", "raw_identifier": "Győr-1"},
        ],
    }
    return write_export(tmp_path_factory.mktemp("agency"), tables)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        ("active_assignments", "assignment_id", ["1", "3", "6"]),
        (
            "order_fill_rate",
            "order_id fill_rate",
            ["1 100.00", "2 33.33", "3 0.00", "4 0.00", "5 200.00"],
        ),
        (
            "billable_hours_monthly",
            "client_company year_month billable_hours net_huf",
            [
                "Alfa 2025-02 8.00000 16000.00",
                "Alfa 2025-03 38.32500 76649.74",
                "None 2025-03 6.00000 None",
            ],
        ),
        (
            "billing_rounding_gap",
            "year_month gap_huf",
            ["2025-02 0.00", "2025-03 10.00"],
        ),
        ("unstaffed_orders", "order_id", ["4"]),
        ("orders_without_live_assignments", "position order_id", ["1 3", "2 4"]),
        ("unlinked_timesheet_lines", "timesheet_line_id", ["4", "6"]),
        ("overlapping_assignments", "assignment_id_1 assignment_id_2", ["1 5"]),
        ("apply_status_refresh", "order_id", ["1"]),
        (
            "mask_person_contacts",
            "email phone",
            ["aXXX@XXXX.com +3XXXXXXX89", *["None None"] * 3],
        ),
        (
            "hash_identifiers",
            "identifier_hash",
            ["4b9133600d4c42860b2fee4160d8043b3c751c974fe7f3e54ff0e53dcc507141"],
        ),
        (
            "admit_assignments",
            "request_id verdict error_code assignment_id",
            [
                "1 accepted None 7",
                "2 overlap 50003 None",
                "3 accepted None 8",
                "4 unknown_order 50001 None",
                "5 outside_order 50002 None",
                "6 overlap 50003 None",
                "7 unknown_reference None None",
                "8 bad_value None None",
            ],
        ),
    ],
)
def test_job_returns_expected_rows(spark, agency, job, columns, expected):
    result = to_multiset(JOBS[job](spark, agency), *columns.split())
    assert Counter(" ".join(map(str, row)) for row in result.elements()) == Counter(
        expected
    )


def test_fourteen_day_lookback_ends_day_before_run_date(spark, agency):
    ranking = JOBS["top_employees_by_hours"](
        spark, agency, run_date=parse_month_day("03-15")
    ).collect()
    assert [(row.employee_id, row.weighted_hours) for row in ranking] == [
        (3, Decimal("18.325")),
        (1, 12),
        (4, 6),
    ]


def test_invoices_round_per_order_and_may_be_empty(spark, agency, output):
    JOBS["generate_invoices"](spark, agency, output)
    headers = get_added_rows(spark, agency, output, "invoice")
    lines = get_added_rows(spark, agency, output, "invoice_line")
    assert [(row["total_net_huf"], row["due_date"]) for row in headers] == [
        (Decimal("76659.74"), parse_month_day("03-30")),
        (0, parse_month_day("03-30")),
    ]
    assert [
        (row["invoice_id"], row["quantity"], row["line_net_huf"]) for row in lines
    ] == [
        (1, 12, 24000),
        (1, Decimal("26.33"), Decimal("52659.74")),
    ]
