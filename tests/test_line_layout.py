"""Timesheet lines stay partitioned by month, and small updates avoid a full shuffle."""

from datetime import date

import pytest

from shiftledger.catalog import JOBS
from shiftledger.plans.timesheets.relinking import apply_links
from shiftledger.sources import Database
from tests.support.frames import to_multiset
from tests.support.scans import get_executed_plan, sum_scan_metric


def test_date_filter_prunes_partitions_after_each_write_job(spark, samples, tmp_path):
    source = samples / "sf0.001"
    fortnight = (date(2025, 11, 17), date(2025, 11, 30))
    for job in (
        "load_database",
        "book_timesheet_lines",
        "relink_timesheet_lines",
        "export_database",
    ):
        JOBS[job](spark, source, source := tmp_path / job)
        db = Database.open(spark, source)
        lines_df, all_lines_df = db.lines_worked(*fortnight), db["timesheet_line"]
        assert {path.split("/")[-2] for path in lines_df.inputFiles()} == {
            "year_month=2025-11"
        }
        assert to_multiset(lines_df) == to_multiset(
            all_lines_df.filter(all_lines_df.work_date.between(*fortnight))
        )


def test_relinking_does_not_shuffle_already_linked_lines(
    scattered_session, messy, capsys
):
    lines_df = Database.open(scattered_session(), messy)["timesheet_line"]
    apply_links(lines_df, lines_df.select("timesheet_line_id", "order_id")).explain()
    first_branch = capsys.readouterr().out.partition("FileScan")[0]
    assert "isnotnull(assignment_id" in first_branch and "Exchange" not in first_branch


def test_partition_subset_cannot_be_published_as_full_table(spark, messy, output):
    with pytest.raises(ValueError, match="all months first"):
        JOBS["store_lines_by_month"](spark, messy, output, months=["2025-11"])
    assert "timesheet_line" not in Database.open(spark, output)


def test_dynamic_partition_pruning_skips_months_between_periods(
    any_session, export, tmp_path
):
    days = [date(2025, month, 15) for month in range(1, 7)]
    booking = {"kind": "book_hours", "timesheet_id": 1, "hours": 1, "pay_type_id": 1}
    feed = [booking | {"work_date": day} for day in days[1:3]]
    stored_lines = [{"work_date": day} for day in days]
    source = export(timesheet=[{}], timesheet_line=stored_lines, write_request=feed)
    for job in ("store_lines_by_month", "book_timesheet_lines"):
        JOBS[job](any_session, source, source := tmp_path / job)
    date_ranges = [
        (date(2025, 1, 1), date(2025, 2, 20)),
        (date(2025, 6, 1), date.max),
        (days[3], days[2]),
    ]
    periods_df = any_session.createDataFrame(
        date_ranges, "period_start date, period_end date"
    )
    db = Database.open(any_session, source)
    lines_df = db.lines_around(periods_df)
    assert sorted(row.timesheet_line_id for row in lines_df.collect()) == [1, 2, 6, 7]
    assert "dynamicpruningexpression(year_month" in get_executed_plan(lines_df)
    assert sum_scan_metric(lines_df, "numFiles") == 4
    assert db.lines_around(periods_df.limit(0)).isEmpty()


def test_month_partitioning_does_not_change_invoices(spark, messy, output):
    JOBS["store_lines_by_month"](spark, messy, output)
    generate_invoices = JOBS["generate_invoices"]
    assert to_multiset(generate_invoices(spark, output)) == to_multiset(
        generate_invoices(spark, messy)
    )


def test_single_input_split_is_sorted_by_multiple_tasks(
    scattered_session, export, output
):
    lines = [{"work_date": date(2025, month, 1)} for month in range(1, 13)] * 10
    source = export(person=[{}], employee=[{}], timesheet=[{}], timesheet_line=lines)
    spark = scattered_session()
    JOBS["load_database"](spark, source, output)
    part_files = list(output.glob("timesheet_line/outcome=loaded/*/*.parquet"))
    task_ids = {path.name.split("-")[1] for path in part_files}
    assert len(task_ids) > 1 and len(part_files) == 12
    assert Database.open(spark, output)["timesheet_line"].count() == len(lines)
