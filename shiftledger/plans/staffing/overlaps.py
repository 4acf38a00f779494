"""Prevent, detect and resolve overlapping employee assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from shiftledger.functions.codes import lookup_code, is_active
from shiftledger.model import verdicts
from shiftledger.model.codes import AssignmentStatus
from shiftledger.model.requests import ASSIGN
from shiftledger.model.tables import JOB_ASSIGNMENT
from shiftledger.operators import intervals
from shiftledger.operators.admission import flag_blocked_claims
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.numbering import take_first_rows, rank_within_groups
from shiftledger.operators.sequences import as_of_join_by_position
from shiftledger.operators.skew import join_aggregate
from shiftledger.plans import requests
from shiftledger.plans.staffing.roster import get_employees_with_names
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize

_PERIOD = ["employee_id", "start_date", "end_date"]


def overlapping_assignments(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return each employee's overlapping pairs of active assignments, e.g. after a migration."""
    db = Database.open(spark, source)
    active_df = (
        db["job_assignment"]
        .filter(is_active())
        .join(db["job_order"].select("order_id", "order_number"), "order_id")
        .withColumn("status", lookup_code("assignment_status"))
        .select(*_PERIOD, "assignment_id", "status", "order_number")
    )
    pair_columns = [
        column
        for side in (1, 2)
        for column in (
            f"assignment_id_{side}",
            f"start_date_{side} AS start_{side}",
            f"end_date_{side} AS end_{side}",
            f"status_{side}",
            f"order_number_{side} AS order_{side}",
        )
    ]
    pairs_df = (
        intervals.overlapping_pairs(active_df, ["employee_id"], "assignment_id")
        .join(get_employees_with_names(db), "employee_id")
        .selectExpr("employee_number", "full_name AS employee_name", *pair_columns)
    )
    sort_columns = [
        "employee_number",
        "start_1",
        "start_2",
        "assignment_id_1",
        "assignment_id_2",
    ]
    return take_first_rows(pairs_df, sort_columns, limit)


def assignment_overlap_guard(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate each batch of assignments as an atomic insert that rolls back on any overlap.

    Each batch is checked against the stored table independently of the other batches.
    Overlapping requests are written to `clashes`.
    """
    run = JobRun.start(spark, "assignment_overlap_guard", source, output)
    requests_df = materialize(
        requests.get_pending_requests(run.db, ASSIGN).dropna(subset=_PERIOD)
    )
    active_df = run.db["job_assignment"].filter(is_active())
    stored_flags_df = intervals.flag_overlaps_with(
        requests_df, active_df, ["employee_id"], "stored_clash"
    )
    batch_flags_df = intervals.flag_overlaps_within(
        requests_df, ["batch_id", "employee_id"], "batch_clash"
    )
    flagged_df = materialize(
        stored_flags_df.join(
            batch_flags_df.select("request_id", "batch_clash"), "request_id"
        )
    )
    run.write("clashes", flagged_df.filter("stored_clash OR batch_clash"))
    verdict_sql = (
        f"IF(any(stored_clash OR batch_clash), '{verdicts.ROLLED_BACK}', 'committed')"
    )
    return flagged_df.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        count_if("stored_clash").alias("stored_clashes"),
        count_if("batch_clash").alias("batch_clashes"),
        expr(verdict_sql).alias("verdict"),
    )


def resolve_overlaps(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Cancel active assignments that would fail the overlap check if inserted in id order.

    Returns each cancelled assignment with the lowest id and the count of the earlier retained
    assignments that block it.
    """
    run = JobRun.start(spark, "resolve_overlaps", source, output)
    assignments_df = run.db[JOB_ASSIGNMENT.name]
    active_df = assignments_df.filter(is_active()).select(*_PERIOD, "assignment_id")
    flagged_df = materialize(
        flag_blocked_claims(active_df, "employee_id", "assignment_id")
    )
    cancelled_df = flagged_df.filter("blocked")
    retained_df = flagged_df.filter("NOT blocked")
    cancel_status = lit(AssignmentStatus.CANCEL).alias("assignment_status_id")
    updates_df = cancelled_df.select("assignment_id", cancel_status)
    updated_df = update_rows(assignments_df, JOB_ASSIGNMENT, updates_df).table
    run.commit(Changes(replaced={JOB_ASSIGNMENT.name: updated_df}))
    return _count_blocking_assignments(cancelled_df, retained_df)


def _count_blocking_assignments(
    cancelled_df: DataFrame, retained_df: DataFrame
) -> DataFrame:
    """Count the earlier retained assignments that block each cancelled assignment.

    Joins to distinct periods rather than rows, since the date range bounds their cardinality. Only
    reversed periods can be retained more than once; a running count gives the number of their rows
    that precede a given id.
    """
    periods_df = retained_df.groupBy(*_PERIOD).agg(
        F.min("assignment_id").alias("first_id"), count("*").alias("copies")
    )
    overlaps_df = intervals.overlap_join(
        cancelled_df, periods_df, ["employee_id"]
    ).selectExpr(
        "employee_id", "assignment_id_1 AS assignment_id", "first_id_2 AS first_id"
    )
    overlaps_df = overlaps_df.filter("first_id < assignment_id")
    duplicates_df = materialize(
        join_aggregate(retained_df, periods_df.filter("copies > 1"), _PERIOD, "inner")
    )
    blocker_count = count("*")
    if not duplicates_df.isEmpty():
        ranks_df = rank_within_groups(duplicates_df, ["first_id"], ["assignment_id"])
        ranks_df = ranks_df.select("first_id", "assignment_id", "rank")
        overlaps_df = as_of_join_by_position(
            materialize(overlaps_df), ranks_df, ["first_id"], "assignment_id"
        )
        blocker_count = expr("sum(coalesce(rank, 1))")
    return overlaps_df.groupBy("assignment_id", "employee_id").agg(
        F.min("first_id").alias("blocked_by"), blocker_count.alias("blockers")
    )
