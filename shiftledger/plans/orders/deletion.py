"""Process order deletion requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model import verdicts
from shiftledger.model.requests import DELETE_ORDER
from shiftledger.model.tables import JOB_ORDER
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import DeleteResult, delete_rows
from shiftledger.plans import requests
from shiftledger.sources import Changes, JobRun, Output, Source, materialize

_REFERENCE_COUNT_COLUMNS = {
    "job_assignment": "assignments",
    "timesheet_line": "timesheet_lines",
    "invoice_line": "invoice_lines",
}


def delete_orders(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Delete and audit-log the requested orders unless other rows reference them.

    Returns one row per request. Blocked requests include the number of assignments, timesheet lines
    and invoice lines that reference the order.
    """
    run = JobRun.start(spark, "delete_orders", source, output)
    pending = requests.get_pending_requests(run.db, DELETE_ORDER)
    delete_result = delete_rows(run.db, JOB_ORDER, pending)
    decisions = materialize(_decide_deletions(pending, delete_result))
    run.commit(
        Changes(replaced={JOB_ORDER.name: delete_result.table})
        | requests.append_audit_log(
            run.db, build_deletion_log_entries(decisions, delete_result.deleted)
        )
        | requests.record_outcomes(decisions)
    )
    return decisions.select(
        "request_id", "order_id", "verdict", *_REFERENCE_COUNT_COLUMNS.values()
    )


def build_deletion_log_entries(decisions: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a DELETE log entry for each successful request, with its before image from `orders`."""
    images = orders.select("order_id", ORDER_IMAGE_FORMAT.of_row().alias("before"))
    return requests.build_order_log_entries(
        decisions.filter(is_successful()).join(images, "order_id")
    )


def _decide_deletions(pending: DataFrame, delete_result: DeleteResult) -> DataFrame:
    """Assign verdicts. The first request for a deleted order gets DELETED, later ones NOT_FOUND."""
    successful_requests = (
        pending.groupBy("order_id")
        .agg(F.min("request_id").alias("request_id"))
        .join(delete_result.deleted, "order_id", "left_semi")
        .selectExpr("request_id", "true AS deletes")
    )
    count_exprs = [
        f"{table} AS {name}" for table, name in _REFERENCE_COUNT_COLUMNS.items()
    ]
    verdict = requests.first_matching_verdict(
        (verdicts.DELETED, "deletes"),
        (verdicts.BLOCKED, "assignments IS NOT NULL"),
        otherwise=verdicts.NOT_FOUND,
    )
    return (
        pending.join(
            delete_result.blocked.selectExpr("order_id", *count_exprs),
            "order_id",
            "left",
        )
        .join(successful_requests, "request_id", "left")
        .withColumn("verdict", verdict)
        .fillna(0, list(_REFERENCE_COUNT_COLUMNS.values()))
        .drop("deletes")
    )
