"""Publish the standard reports and the per-audience extracts."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftledger.model.context import RUN_DATE
from shiftledger.operators.unions import row_counts, union_all
from shiftledger.plans.audit.history import recent_order_changes
from shiftledger.plans.billing import invoices, revenue
from shiftledger.plans.operations.views import REPORT_VIEWS
from shiftledger.plans.orders import reports as orders
from shiftledger.plans.people.privacy import recent_persons_masked
from shiftledger.plans.staffing.overlaps import overlapping_assignments
from shiftledger.plans.staffing.roster import latest_active_assignments
from shiftledger.plans.timesheets.controls import unlinked_timesheet_lines
from shiftledger.plans.timesheets.payroll import top_employees_by_hours
from shiftledger.sources import JobRun, Output, Source, files
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.live_table import VERSION_MARKER

STANDARD_REPORTS = (
    orders.top_fill_rate,
    latest_active_assignments,
    revenue.latest_billable_months,
    invoices.recent_invoices,
    recent_order_changes,
    orders.unstaffed_orders,
    top_employees_by_hours,
    invoices.latest_invoice_detail,
    invoices.reconcile_invoices,
    unlinked_timesheet_lines,
    overlapping_assignments,
    orders.fillable_orders,
    orders.recently_modified_orders,
    recent_persons_masked,
)


@dataclass(frozen=True)
class Extract:
    """A table or report view published to an audience, with an optional control total column."""

    audience: str
    dataset: str
    control_column: str | None = None


# Operations staff have no extract because they only write data, by submitting requests.
EXTRACTS = (
    Extract("readonly", "active_assignments"),
    Extract("readonly", "order_fill_rate", "assigned_count"),
    Extract("readonly", "billable_hours_monthly", "net_huf"),
    Extract("payroll", "timesheet"),
    Extract("payroll", "timesheet_line", "hours"),
    Extract("finance", "invoice", "total_net_huf"),
    Extract("finance", "invoice_line", "line_net_huf"),
)


def report_pack(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each standard report to a folder named after it and return the written row counts."""
    run = JobRun.start(spark, "report_pack", source, output, run_date=run_date)
    builders = {
        report.__name__: partial(report, spark, run.db) for report in STANDARD_REPORTS
    }
    builders["top_employees_by_hours"] = partial(
        top_employees_by_hours, spark, run.db, run_date
    )
    written_reports = map_concurrently(
        spark, lambda name: run.step(name, builders[name]), builders
    )
    return row_counts(written_reports, "report")


def publish_role_extracts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish each audience's datasets as plain Parquet in `edition_<n>/<audience>/<dataset>`.

    Each run writes a new release with only the current rows, and points `_current.json` to it once
    it is complete. Access should be granted on that release's audience folders (see
    `get_current_release_path`) and revoked on the previous release. Returns the row count and
    control total of each dataset.
    """
    run = JobRun.standing(spark, "publish_role_extracts", source, output)
    existing_versions = (
        int(path.rpartition("_")[2])
        for path in files.matching(spark, run.path("edition_*"))
    )
    edition = f"edition_{max(existing_versions, default=0) + 1}"
    summaries = map_concurrently(spark, partial(_publish, run, edition), EXTRACTS)
    files.write_marker(spark, run.path(VERSION_MARKER), edition)
    return union_all(summaries.values())


def get_current_release_path(spark: SparkSession, output: str | os.PathLike) -> str:
    """Return the path of the latest complete release of extracts under `output`."""
    edition = files.read_marker(spark, f"{os.fspath(output)}/{VERSION_MARKER}")
    if edition is None:
        raise FileNotFoundError(f"No extracts have been published in {output}.")
    return f"{os.fspath(output)}/{edition}"


def _publish(run: JobRun, edition: str, extract: Extract) -> DataFrame:
    views = {report.__name__: report for report in REPORT_VIEWS}
    name = extract.dataset
    df = views[name](run.spark, run.db) if name in views else run.db[name]
    control_total = (
        f"sum({extract.control_column})" if extract.control_column else "NULL"
    )
    published_df = run.write(f"{edition}/{extract.audience}/{name}", df)
    return published_df.selectExpr(
        f"'{extract.audience}' AS audience",
        f"'{name}' AS dataset",
        "count(*) AS row_count",
        f"CAST({control_total} AS decimal(38,2)) AS control_total",
    )
