"""Tests that the streaming billing report reflects lookup changes without rereading old lines."""

from datetime import date

import pytest

from shiftledger.plans.billing.revenue import billable_hours_monthly
from shiftledger.sources import Database
from shiftledger.streaming.summaries import stream_billable_hours
from tests.support.exports import add_file
from tests.support.frames import to_multiset
from tests.support.stops import stopped_before


def make_line(month, order, timesheet_id=1):
    return {
        "work_date": date(2025, month, 3),
        "order_id": order,
        "timesheet_id": timesheet_id,
    }


@pytest.fixture
def source(export):
    return export(
        client_company=[{"name": "Alder"}],
        job_order=[{"hourly_rate_huf": 10}, {"hourly_rate_huf": 20}],
        timesheet=[{}, {"timesheet_id": 64}],
        timesheet_line=[
            make_line(1, 1),
            make_line(1, 1, 64),
            make_line(2, 2),
            make_line(3, 3),
            make_line(4, 1, 63),
        ],
    )


@pytest.fixture
def replaced(spark, source, export):
    """Return a factory that opens the source database with the given tables overridden."""

    def open_with_overrides(**tables):
        override_folders = Database.open(spark, export(**tables)).folders
        return Database(
            spark,
            Database.open(spark, source).folders
            | {n: override_folders[n] for n in tables},
        )

    return open_with_overrides


def list_month_partitions(version_dir):
    return sorted(int(path.name[-2:]) for path in version_dir.glob("month=*"))


def test_changes_rewrite_only_affected_month_partitions(
    spark, source, replaced, output
):
    stream_billable_hours(spark, source, output)

    def run_and_list_rewritten_months(db):
        previous_versions = set(output.glob("billable_hours/version_*"))
        assert to_multiset(stream_billable_hours(spark, db, output)) == to_multiset(
            billable_hours_monthly(spark, db)
        )
        (version_dir,) = (
            set(output.glob("billable_hours/version_*")) - previous_versions
        )
        return list_month_partitions(version_dir)

    add_file(source, "job_order", [{"order_id": 9}])
    add_file(source, "timesheet", [{"timesheet_id": 62}])
    assert run_and_list_rewritten_months(source) == []
    add_file(source, "job_order", [{"order_id": 3}])
    add_file(source, "timesheet", [{"timesheet_id": 63}])
    assert run_and_list_rewritten_months(source) == [3, 4]
    assert run_and_list_rewritten_months(
        replaced(client_company=[{"name": "Birch"}])
    ) == [1, 2, 3, 4]
    assert len(list(output.glob("tallies/*/batch=*"))) == 1


def test_retried_batch_picks_up_rate_change(spark, source, replaced, output):
    stream_billable_hours(spark, source, output)
    add_file(source, "timesheet_line", [make_line(2, 2)])
    with stopped_before("billable_hours/version_2"):
        stream_billable_hours(spark, source, output)
    repriced_db = replaced(job_order=[{"hourly_rate_huf": 10}, {"hourly_rate_huf": 25}])
    assert to_multiset(stream_billable_hours(spark, repriced_db, output)) == {
        ("Alder", "2025-01", 2, 20): 1,
        ("Alder", "2025-02", 2, 50): 1,
        (None, "2025-03", 1, None): 1,
    }
    assert list_month_partitions(output / "billable_hours/version_2") == [2]


def test_excludes_lines_of_deleted_timesheet(spark, source, replaced, output):
    stream_billable_hours(spark, source, output)
    result = stream_billable_hours(spark, replaced(timesheet=[{}]), output)
    assert to_multiset(result.filter("year_month = '2025-01'")) == {
        ("Alder", "2025-01", 1, 10): 1
    }
