"""Backfill missing order and assignment references on timesheet lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr

from shiftledger.functions.codes import is_active_or_ended
from shiftledger.model.tables import TIMESHEET_LINE
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.timeline import aggregate_as_of
from shiftledger.plans.timesheets.controls import unlinked_timesheet_lines
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize


def relink_timesheet_lines(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Link each unlinked line to an assignment if exactly one candidate matches.

    Existing links are never overwritten. Returns each unlinked line with its outcome.
    """
    run = JobRun.start(spark, "relink_timesheet_lines", source, output)
    outcomes_df = run.step("outcomes", lambda: _find_links(run.db))
    links_df = outcomes_df.filter("outcome = 'linked'").drop("outcome", "candidates")
    updated_df = apply_links(run.db[TIMESHEET_LINE.name], links_df)
    run.commit(Changes(replaced={TIMESHEET_LINE.name: updated_df}))
    return outcomes_df


def apply_links(lines_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return all lines with links applied. Already linked lines bypass the join and its shuffle."""
    is_linked = expr("order_id IS NOT NULL AND assignment_id IS NOT NULL")
    updated_df = update_rows(
        lines_df.filter(~is_linked), TIMESHEET_LINE, links_df
    ).table
    return lines_df.filter(is_linked).unionByName(updated_df)


def _find_links(db: Database) -> DataFrame:
    unlinked_df = materialize(
        unlinked_timesheet_lines(db.spark, db).drop("hours", "pay_type_id")
    )
    id_matches_df = db.attach(
        unlinked_df.filter("assignment_id IS NOT NULL"),
        "job_assignment",
        found_assignment="assignment_id",
        found_order="order_id",
    ).withColumn("candidates", expr("bigint(found_assignment IS NOT NULL)"))
    date_matches_df = _match_assignments_by_day(
        db, unlinked_df.filter("assignment_id IS NULL")
    )
    return id_matches_df.unionByName(date_matches_df).selectExpr(
        "timesheet_line_id",
        "IF(candidates = 1, 'linked', IF(candidates = 0, 'unmatched', 'ambiguous')) AS outcome",
        "candidates",
        "IF(candidates = 1, found_order, order_id) AS order_id",
        "IF(candidates = 1, found_assignment, assignment_id) AS assignment_id",
    )


def _match_assignments_by_day(db: Database, lines_df: DataFrame) -> DataFrame:
    """Count the employee's assignments that cover each line's work date, without a range join.

    Each assignment adds 1 to a running count on its start date and subtracts 1 the day after its
    end date. The same events toggle its ids in a running XOR, so when the count is 1 the XOR is the
    id of the only match. Events are emitted twice: once under the assignment's order, and once
    under a null order to match lines that have none.
    """
    events_df = (
        db["job_assignment"]
        .filter(is_active_or_ended())
        .filter("start_date <= end_date")
        .selectExpr(
            "employee_id",
            "assignment_id AS found_assignment",
            "order_id AS found_order",
            "stack(2, start_date, 1L, date_add(end_date, 1), -1L) AS (work_date, candidates)",
        )
        .selectExpr("*", "explode(array(found_order, NULL)) AS order_id")
    )
    running_aggs = {
        "candidates": F.sum,
        "found_assignment": bit_xor,
        "found_order": bit_xor,
    }
    matches_df = aggregate_as_of(
        lines_df, events_df, ["employee_id", "order_id"], "work_date", **running_aggs
    )
    return matches_df.fillna(0, ["candidates"])
