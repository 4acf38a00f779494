"""Timesheet line transformations shared by reporting and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.amounts import weighted_hours
from shiftledger.sources import Database


def join_timesheet_header(
    db: Database, lines_df: DataFrame, *columns: str
) -> DataFrame:
    """Filter to lines whose timesheet exists and add the given timesheet columns."""
    if columns:
        return lines_df.join(
            db["timesheet"].select("timesheet_id", *columns), "timesheet_id"
        )
    return (
        db.mark_stored(lines_df, "timesheet", "has_header")
        .filter("has_header")
        .drop("has_header")
    )


def get_countable_lines(db: Database, lines_df: DataFrame) -> DataFrame:
    """Return the lines that count toward payroll and billing, with `weighted_hours` added.

    A line counts if its timesheet exists and its pay type is known. Approval status and the range
    of its hours are not checked, so that a reversal offsets the booking it corrects.
    """
    countable_df = join_timesheet_header(
        db, lines_df.filter(db.codes("pay_type").is_known())
    )
    return countable_df.withColumn(
        "weighted_hours", weighted_hours(db.codes("pay_type").rows)
    )
