"""Test the output of the timesheet line jobs."""

from collections import Counter
from datetime import date

from shiftledger.plans.timesheets.booking import gate_booking_batches
from shiftledger.plans.timesheets.controls import duplicate_bookings
from shiftledger.plans.timesheets.layout import store_lines_by_month
from shiftledger.plans.timesheets.payroll import top_employees_by_hours
from shiftledger.plans.timesheets.relinking import relink_timesheet_lines
from tests.support.exports import read_rows
from tests.support.frames import to_multiset, index_by_key, table


def test_booking_validation_counts_match_written_rows(spark, messy, output):
    batches = gate_booking_batches(spark, messy, output).collect()
    for mode in ("abort", "quarantine"):
        for outcome in ("accepted", "rejected"):
            written_counts = Counter(
                row["batch_id"] for row in read_rows(output / mode / outcome)
            )
            reported_counts = {
                row.batch_id: row[f"{outcome}_rows"]
                for row in batches
                if row.mode == mode
            }
            assert written_counts == Counter(reported_counts)
    for row in read_rows(output / "abort" / "rejected"):
        assert (row["verdict"] == "rolled_back") == (row["broken_rules"] == "")


def test_relinking_only_fills_null_foreign_keys(spark, messy, output):
    links = index_by_key(
        relink_timesheet_lines(spark, messy, output).drop("outcome", "candidates")
    )
    before = table(spark, messy, "timesheet_line")
    after = table(spark, output, "timesheet_line")
    assert (
        before
        != after
        == {key: row | links.get(key, {}) for key, row in before.items()}
    )
    for key, row in before.items():
        assert all(value in (None, after[key][column]) for column, value in row.items())


def test_removing_reported_duplicates_deduplicates_bookings(spark, messy, export):
    duplicates = index_by_key(duplicate_bookings(spark, messy))
    lines = [
        row
        for key, row in table(spark, messy, "timesheet_line").items()
        if key not in duplicates
    ]
    deduplicated = export(
        timesheet=read_rows(messy / "timesheet.parquet"), timesheet_line=lines
    )
    assert duplicates and duplicate_bookings(spark, deduplicated).isEmpty()


def test_monthly_partitions_round_trip_and_support_pruning(spark, messy, output):
    store_lines_by_month(spark, messy, output)
    assert table(spark, output, "timesheet_line") == table(
        spark, messy, "timesheet_line"
    )
    files = list(output.glob("timesheet_line/version_1/*/*.parquet"))
    assert files
    for file in files:
        lines = read_rows(file)
        assert {f"year_month={line['work_date']:%Y-%m}" for line in lines} == {
            file.parent.name
        }
        assert lines == sorted(lines, key=lambda line: line["timesheet_id"])

    # Corrupt the October partition so that the November report fails unless it is pruned.
    (output / "timesheet_line/version_1/year_month=2025-10/bad.parquet").write_text(
        "no Parquet"
    )
    assert to_multiset(top_employees_by_hours(spark, output)) == to_multiset(
        top_employees_by_hours(spark, messy)
    )


def test_partition_overwrite_leaves_other_months_untouched(spark, export, output):
    may, june, july = ({"work_date": date(2025, month, 1)} for month in (5, 6, 7))
    store_lines_by_month(spark, export(timesheet_line=[may, june, july]), output)
    may_files = set(output.glob("timesheet_line/*/year_month=2025-05/*"))
    corrected_source = export(timesheet_line=[may, may, june, june])
    summary_df = store_lines_by_month(
        spark, corrected_source, output, months=["2025-06", "2025-07"]
    )
    assert set(to_multiset(summary_df, "year_month", "line_count")) == {
        ("2025-05", 1),
        ("2025-06", 2),
    }
    assert may_files
    assert set(output.glob("timesheet_line/*/year_month=2025-05/*")) == may_files
