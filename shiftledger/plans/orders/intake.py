"""Process order creation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shiftledger.functions.codes import lookup_code
from shiftledger.functions.document_numbers import ORDER_PREFIX, format_document_number
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model.codes import OrderStatus
from shiftledger.model.requests import CREATE_ORDER
from shiftledger.model.tables import CHANGE_LOG, JOB_ORDER
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import apply_defaults
from shiftledger.plans import requests
from shiftledger.sources import Changes, Database, JobRun, Output, Source


def create_orders(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate, number, open and audit-log the requested orders; return one row per request."""
    run = JobRun.start(spark, "create_orders", source, output)
    decisions = decide_new_orders(
        run.db, requests.get_pending_requests(run.db, CREATE_ORDER)
    )
    run.commit(
        requests.build_insert_changes(decisions, JOB_ORDER)
        | _append_creation_log(run.db, decisions)
        | requests.record_outcomes(decisions)
    )
    return requests.build_receipts(
        decisions,
        order_id="order_id",
        order_number="order_number",
        order_status=lookup_code("order_status"),
        created_at="requested_at",
    )


def decide_new_orders(db: Database, wanted: DataFrame, unstored: int = 0) -> DataFrame:
    """Validate order requests and assign ids and order numbers to the accepted ones.

    Serial numbers continue from the highest stored value to avoid collisions. `unstored` is the
    number of ids and serial numbers allocated since the table was last written.
    """
    validated = validate_rows(db, wanted, JOB_ORDER)
    last_serial = db.last_serial(JOB_ORDER.name, "order_number") + unstored
    last_id = db.highest_id(JOB_ORDER.name) + unstored
    order_number = format_document_number(
        ORDER_PREFIX, "requested_at", col("accepted_rank") + last_serial
    )
    return requests.assign_ids(db, validated, JOB_ORDER, last_id).withColumns(
        {
            "order_number": order_number,
            "order_status_id": when(is_successful(), OrderStatus.OPEN),
        }
    )


def build_creation_log_entries(decisions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build an INSERT log entry for each accepted request, with any extra SQL expressions."""
    created_orders = decisions.filter(is_successful()).withColumn(
        "after", ORDER_IMAGE_FORMAT.of_row()
    )
    return requests.build_order_log_entries(created_orders, *extra_exprs)


def _append_creation_log(db: Database, decisions: DataFrame) -> Changes:
    """Append one log entry per new order, deriving its id from `accepted_rank` to avoid a sort."""
    log_id_expr = (
        f"accepted_rank + {db.highest_id(CHANGE_LOG.name)} AS {CHANGE_LOG.key}"
    )
    entries = apply_defaults(
        build_creation_log_entries(decisions, log_id_expr), CHANGE_LOG
    )
    return Changes(appended={CHANGE_LOG.name: entries})
