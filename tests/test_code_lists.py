"""Tests that revising pay types and job roles restates revenue and applies to downstream jobs."""

from datetime import date
from decimal import Decimal

import pytest

from shiftledger.catalog import JOBS
from shiftledger.plans.operations.code_lists import revise_code_lists
from tests.support.frames import to_multiset


def test_downstream_jobs_use_revised_code_lists(spark, export, tmp_path, output):
    line = {"order_id": 1, "timesheet_id": 1, "work_date": date(2025, 1, 1)}
    source = export(
        job_order=[{"job_role_id": 77, "hourly_rate_huf": 100}, {"job_role_id": 78}],
        client_company=[{}],
        timesheet=[{}],
        timesheet_line=[
            line | {"pay_type_id": pay_type_id, "hours": Decimal("1.01")}
            for pay_type_id in (2, 9, 8)
        ]
        + [line | {"order_id": 2}],
        write_request=[line | {"kind": "book_hours", "pay_type_id": 9, "hours": 1}],
    )
    assert set(to_multiset(revise_code_lists(spark, source, output))) == {
        (
            "2025-01",
            "CLEANER",
            "NIGHT",
            1,
            Decimal("1.33825"),
            Decimal("126.25"),
            Decimal("133.83"),
        ),
        ("2025-01", "CLEANER", "STANDBY", 1, Decimal("0.505"), None, Decimal("50.5")),
        ("2025-01", None, "NORMAL", 1, 1, 1, 1),
    }
    JOBS["export_database"](spark, output, tmp_path / "exported")
    for input_dir, expected_net, expected_verdict in (
        (source, "127.25", "unknown_reference"),
        (tmp_path / "exported", "185.33", "accepted"),
    ):
        assert JOBS["billable_hours_monthly"](
            spark, input_dir
        ).first().net_huf == Decimal(expected_net)
        assert (
            JOBS["book_timesheet_lines"](spark, input_dir).first().verdict
            == expected_verdict
        )


@pytest.mark.parametrize(
    "revision",
    [
        {"pay_types": ["1:NORMAL:-1"]},
        {"pay_types": ["5:NIGHT:1"]},
        {"job_roles": ["7:QC"]},
    ],
)
def test_invalid_revision_raises_without_writing_output(spark, messy, output, revision):
    with pytest.raises(ValueError):
        revise_code_lists(spark, messy, output, **revision)
    assert not output.exists()
