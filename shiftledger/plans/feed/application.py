"""Apply the request feeds and write the resulting table changes and request outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, max_by, when

from shiftledger.model import tables, verdicts
from shiftledger.model.requests import AMEND_ORDER, ASSIGN, DELETE_ORDER, FEED_KINDS
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.plans.feed.billing import billing_changes
from shiftledger.plans.feed.decisions import FeedDecisions, decide_feed
from shiftledger.plans.feed.references import both_feeds, one_per_request
from shiftledger.plans.people.registration import merge_persons
from shiftledger.plans.staffing.admission import error_code
from shiftledger.sources import Changes, Database, JobRun, Output, Source
from shiftledger.sources.broadcasts import small_broadcasts
from shiftledger.sources.concurrency import map_concurrently, run_concurrently

# Maps each step to its target table and whether it creates rows that later requests can reference.
_AFFECTED_TABLES = {
    "clients": (tables.CLIENT_COMPANY, True),
    "new_persons": (tables.PERSON, True),
    "person_updates": (tables.PERSON, False),
    "employees": (tables.EMPLOYEE, True),
    "orders": (tables.JOB_ORDER, True),
    "amendments": (tables.JOB_ORDER, False),
    "deletes": (tables.JOB_ORDER, False),
    "assignments": (tables.JOB_ASSIGNMENT, True),
    "status_changes": (tables.JOB_ASSIGNMENT, False),
    "timesheets": (tables.TIMESHEET, True),
    "bookings": (tables.TIMESHEET_LINE, False),
    "bills": (tables.INVOICE, True),
    "added_lines": (tables.INVOICE_LINE, False),
}
_KNOWN_KINDS = [kind.name for kind in FEED_KINDS]


def apply_request_feed(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply all pending requests from both feeds as if they were processed sequentially.

    Each request sees the effects of all earlier requests and no later ones: it can use an order
    created before it, and is billed at the rate in effect at that point. It can reference a new row
    by the request that created it, even if a previous run processed that request. Every status
    change is validated at its own position in the feed, so none is superseded.

    Returns each request's verdict and the id of the row that it inserted, updated or deleted.
    """
    run = JobRun.start(spark, "apply_request_feed", source, output)
    with small_broadcasts(run.spark):
        return _apply_feed(run)


def _apply_feed(run: JobRun) -> DataFrame:
    spark, db = run.spark, run.db
    staged_requests, _ = run_concurrently(
        spark, partial(_stage_requests, run), partial(_prefetch_max_keys, db)
    )
    decisions = decide_feed(run, staged_requests)
    step_results = decisions.calls
    bookings, (invoice_changes, added_lines), _ = run_concurrently(
        spark,
        partial(
            requests.assign_ids, db, step_results["bookings"], tables.TIMESHEET_LINE
        ),
        partial(billing_changes, db, decisions.invoicing, step_results["added_lines"]),
        lambda: run.stage(_build_parent_table_changes(db, decisions)),
    )
    results_with_ids = step_results | {"bookings": bookings, "added_lines": added_lines}
    outcomes, _ = run_concurrently(
        spark,
        lambda: run.write("outcomes", _outcomes(staged_requests, results_with_ids)),
        lambda: run.stage(
            invoice_changes
            | requests.build_insert_changes(bookings, tables.TIMESHEET_LINE)
        ),
    )
    rejected_outcomes = outcomes.filter(~is_successful()).select(
        "request_id", "verdict", "error_code"
    )
    rejected = rejected_outcomes.join(
        _restore_unknown_kinds(staged_requests), "request_id"
    )
    run.commit(
        Changes({tables.REQUEST_OUTCOME.name: outcomes}, reports={"rejected": rejected})
    )
    return outcomes.drop("created_id")


def _prefetch_max_keys(db: Database) -> None:
    """Prefetch the maximum ids and serial numbers concurrently, so later steps don't block."""
    serial_columns = {
        tables.JOB_ORDER.name: "order_number",
        tables.INVOICE.name: "invoice_number",
    }

    def fetch_max_key(name: str) -> int:
        return (
            db.last_serial(name, serial_columns[name])
            if name in serial_columns
            else db.highest_id(name)
        )

    map_concurrently(
        db.spark, fetch_max_key, [spec.name for spec in tables.STORED_TABLES]
    )


def _stage_requests(run: JobRun) -> DataFrame:
    """Stage deduplicated pending requests, partitioned by `kind` so each step reads only its own.

    An unknown kind can be arbitrary text, so it is moved to `unknown_kind` and those requests share
    the null partition.
    """
    deduplicated = one_per_request(
        requests.hash_raw_identifiers(both_feeds(run.db.or_empty))
    )
    pending = deduplicated.join(
        run.db.or_empty(tables.REQUEST_OUTCOME.name), "request_id", "left_anti"
    )
    is_known_kind = col("kind").isin(_KNOWN_KINDS)
    normalized = pending.withColumns(
        {
            "kind": when(is_known_kind, col("kind")),
            "unknown_kind": when(~is_known_kind, col("kind")),
        }
    )
    sorted_requests = normalized.sortWithinPartitions("kind", "request_id")
    return run.write("steps/calls", sorted_requests, partition_by="kind").select(
        *normalized.columns
    )


def _restore_unknown_kinds(staged_requests: DataFrame) -> DataFrame:
    return staged_requests.withColumn("kind", coalesce("kind", "unknown_kind")).drop(
        "unknown_kind"
    )


def _outcomes(
    staged_requests: DataFrame, step_results: dict[str, DataFrame]
) -> DataFrame:
    """Union the step results and normalize their verdicts to the set shared by all request kinds."""
    is_known_kind = col("kind").isin(_KNOWN_KINDS)
    unrecognized = _restore_unknown_kinds(
        staged_requests.filter(isnull("kind") | ~is_known_kind)
    )
    unknown_outcomes = unrecognized.filter(~is_known_kind).selectExpr(
        "request_id", "kind", f"'{verdicts.UNKNOWN_KIND}' AS verdict"
    )
    step_outcomes = (
        step_results[step].selectExpr(
            "request_id",
            "kind",
            "verdict",
            f"{spec.key} AS row_id",
            f"{is_new} AS is_new",
        )
        for step, (spec, is_new) in _AFFECTED_TABLES.items()
    )
    is_amendment = f"kind = '{AMEND_ORDER.name}'"
    is_not_found = f"verdict = '{verdicts.NOT_FOUND}'"
    verdict = requests.override_verdict(
        (verdicts.ACCEPTED, f"verdict IN {verdicts.SUCCESSFUL}"),
        (verdicts.MISSING_VALUE, f"{is_amendment} AND row_id IS NULL"),
        (
            verdicts.UNKNOWN_REFERENCE,
            f"{is_not_found} AND kind != '{DELETE_ORDER.name}'",
        ),
        (verdicts.BAD_VALUE, is_amendment),
    )
    return union_all([*step_outcomes, unknown_outcomes]).select(
        "request_id",
        "kind",
        verdict.alias("verdict"),
        when(is_successful(), col("row_id")).alias("row_id"),
        when(col("kind") == ASSIGN.name, error_code()).alias("error_code"),
        when(is_successful() & col("is_new"), col("row_id")).alias("created_id"),
    )


def _build_parent_table_changes(db: Database, decisions: FeedDecisions) -> Changes:
    """Build the changes to all tables except invoices, invoice lines and timesheet lines."""
    step_results = decisions.calls
    orders = decisions.orders
    replaced = {
        tables.PERSON.name: merge_persons(
            db["person"], step_results["new_persons"], step_results["person_updates"]
        ),
        tables.JOB_ORDER.name: orders.table,
        tables.JOB_ASSIGNMENT.name: _merge_assignments(
            db, step_results["assignments"], step_results["status_changes"]
        ),
    }
    log_entries = requests.build_order_log_entries(
        orders.changes, tables.CHANGE_LOG.key
    )
    return (
        Changes(appended={tables.CHANGE_LOG.name: log_entries}, replaced=replaced)
        | requests.build_insert_changes(step_results["clients"], tables.CLIENT_COMPANY)
        | requests.build_insert_changes(step_results["employees"], tables.EMPLOYEE)
        | requests.build_insert_changes(step_results["timesheets"], tables.TIMESHEET)
    )


def _merge_assignments(
    db: Database, new_assignments: DataFrame, status_changes: DataFrame
) -> DataFrame:
    spec = tables.JOB_ASSIGNMENT
    status_column = "assignment_status_id"
    latest_statuses = (
        status_changes.filter(is_successful())
        .groupBy(spec.key)
        .agg(max_by(status_column, "request_id"))
    )
    all_assignments = db[spec.name].unionByName(
        requests.build_insert_rows(new_assignments, spec)
    )
    return update_rows(
        all_assignments, spec, latest_statuses.toDF(spec.key, status_column)
    ).table
