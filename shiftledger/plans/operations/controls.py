"""Routine data quality controls for the database."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.codes import is_active
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model.codes import OrderStatus
from shiftledger.model.context import ACTOR, RUN_TIME, RunContext
from shiftledger.operators.intervals import flag_overlaps_within
from shiftledger.operators.unions import row_counts_wide, union_all
from shiftledger.plans.audit.history import get_order_log_entries
from shiftledger.plans.billing.invoices import reconcile_invoices
from shiftledger.plans.orders.reports import get_fully_staffed_orders
from shiftledger.plans.orders.status_refresh import stage_refresh
from shiftledger.plans.timesheets.controls import unlinked_timesheet_lines
from shiftledger.plans.timesheets.lines import join_timesheet_header
from shiftledger.sources import Database, JobRun, Output, Source, materialize

logger = logging.getLogger(__name__)

_MAIN_TABLES = {
    "persons": "person",
    "employees": "employee",
    "orders": "job_order",
    "assignments": "job_assignment",
    "timesheets": "timesheet",
    "invoices": "invoice",
}
_CONTROLLED_TABLES = (
    "timesheet",
    "timesheet_line",
    "invoice",
    "invoice_line",
    "job_assignment",
    "job_order",
)


class IncompleteRefreshError(RuntimeError):
    """Raised when the written data lacks an expected status update or its audit log entry."""


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the row counts of the six main tables, as a health check."""
    db = Database.open(spark, source)
    return row_counts_wide(
        {column: db[table] for column, table in _MAIN_TABLES.items()}
    )


def control_runbook(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = RUN_TIME,
    actor: str = ACTOR,
) -> DataFrame:
    """Run the controls in order, then refresh order statuses and verify them before committing.

    Returns the number of rows each control examined and found. The rows found are written to
    `findings/<control>`.
    """
    context = RunContext(run_time, actor)
    run = JobRun.start(spark, "control_runbook", source, output, context=context)
    input_counts = row_counts_wide({name: run.db[name] for name in _CONTROLLED_TABLES})
    logger.info(
        "Rows to control: %s", run.write("row_counts", input_counts).first().asDict()
    )
    results = _run_controls(run).unionByName(_refresh_and_verify(run, context))
    run.commit()
    return results


def _run_controls(run: JobRun) -> DataFrame:
    db = run.db
    lines = join_timesheet_header(db, db["timesheet_line"])
    mismatched_invoices = reconcile_invoices(db.spark, db).filter("diff != 0")
    active_assignments = db["job_assignment"].filter(is_active())
    flagged = flag_overlaps_within(active_assignments, ["employee_id"], "clash")
    return union_all(
        [
            _summarize_control(
                run, "unlinked_lines", lines, unlinked_timesheet_lines(db.spark, db)
            ),
            _summarize_control(
                run, "invoice_totals", db["invoice"], mismatched_invoices
            ),
            _summarize_control(
                run,
                "overlaps",
                active_assignments,
                flagged.filter("clash").drop("clash"),
            ),
            _fully_staffed_control(run, "fillable_before"),
        ]
    )


def _refresh_and_verify(run: JobRun, context: RunContext) -> DataFrame:
    max_log_id = run.db.highest_id("change_log")
    updated = stage_refresh(run, context).withColumn(
        "key_value", ORDER_IMAGE_FORMAT.key_value("order_id")
    )
    log_entries = get_order_log_entries(run.db).filter(
        f"change_log_id > {max_log_id} AND action_type = 'UPDATE'"
    )
    audit_summary = _summarize_control(
        run,
        "refresh_audited",
        updated,
        updated.join(log_entries, "key_value", "left_semi"),
    )
    results = materialize(
        audit_summary.unionByName(_fully_staffed_control(run, "fillable_after"))
    )
    failure = results.filter(
        "found != IF(control = 'refresh_audited', examined, 0)"
    ).first()
    if failure is not None:
        raise IncompleteRefreshError(
            f"{failure.control} found {failure.found} of {failure.examined} rows."
        )
    return results


def _fully_staffed_control(run: JobRun, name: str) -> DataFrame:
    open_orders = run.db["job_order"].filter(f"order_status_id = {OrderStatus.OPEN}")
    return _summarize_control(run, name, open_orders, get_fully_staffed_orders(run.db))


def _summarize_control(
    run: JobRun, name: str, examined: DataFrame, findings: DataFrame
) -> DataFrame:
    written_findings = run.write(f"findings/{name}", findings)
    counts = row_counts_wide({"examined": examined, "found": written_findings})
    return counts.selectExpr(f"'{name}' AS control", "*")
