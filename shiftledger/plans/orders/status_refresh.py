"""Transition fully staffed orders between statuses, by default from OPEN to FILLED."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from shiftledger.functions.amounts import percentage
from shiftledger.functions.dates import timestamp_literal
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model import verdicts
from shiftledger.model.codes import OrderStatus
from shiftledger.model.context import ACTOR, RUN_TIME, RunContext
from shiftledger.model.tables import CHANGE_LOG, JOB_ORDER
from shiftledger.operators.auditing import build_change_entries
from shiftledger.operators.mutations import insert_rows, update_rows
from shiftledger.operators.numbering import take_first_rows
from shiftledger.plans.orders.reports import (
    FILL_RATE_COLUMNS,
    get_fully_staffed_orders,
    with_client_name,
)
from shiftledger.sources import Changes, Database, JobRun, Output, Source


class UnknownStatusError(ValueError):
    """Raised for an unknown status code. `error_code` identifies it as the source or target status."""

    def __init__(self, code: str, error_code: int) -> None:
        super().__init__(f"Error {error_code}: unknown order status {code!r}.")
        self.error_code = error_code


def preview_status_refresh(
    spark: SparkSession,
    source: Source,
    from_code: str = "OPEN",
    to_code: str = "FILLED",
    execute: bool = False,
    limit: int | None = 100,
) -> DataFrame:
    """Return the latest orders a refresh would update. `execute` only affects `action_planned`."""
    from_status, _ = _statuses(from_code, to_code)
    if not isinstance(execute, bool):
        raise TypeError(f"execute must be True or False, not {execute!r}.")
    db = Database.open(spark, source)
    candidates = with_client_name(db, get_fully_staffed_orders(db, from_status)).select(
        *FILL_RATE_COLUMNS,
        percentage("assigned_count", "headcount_requested").alias("fill_rate_pct"),
        lit("WILL UPDATE" if execute else "DRY RUN").alias("action_planned"),
    )
    return take_first_rows(candidates, [desc("order_id")], limit)


def apply_status_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    from_code: str = "OPEN",
    to_code: str = "FILLED",
    run_time: datetime = RUN_TIME,
    actor: str = ACTOR,
) -> DataFrame:
    """Update the status of fully staffed orders, timestamping and auditing each change.

    Returns one row per updated order and writes the row count to the `affected` report.
    """
    from_status, to_status = _statuses(from_code, to_code)
    context = RunContext(run_time, actor)
    run = JobRun.start(
        spark,
        "apply_status_refresh",
        source,
        output,
        move=(from_code, to_code),
        context=context,
    )
    updated_orders = stage_refresh(run, context, from_status, to_status)
    run.commit()
    return updated_orders.select(
        "order_id",
        "order_number",
        lit(from_status.name).alias("old_status"),
        lit(to_status.name).alias("new_status"),
        timestamp_literal(run_time).alias("changed_at"),
    )


def stage_refresh(
    run: JobRun,
    context: RunContext,
    from_status: OrderStatus = OrderStatus.OPEN,
    to_status: OrderStatus = OrderStatus.FILLED,
) -> DataFrame:
    """Stage the refreshed order table and its audit log entries, and return the updated orders."""
    db = run.db
    candidates = get_fully_staffed_orders(db, from_status).select(
        "order_id", "order_number"
    )
    updated_orders = run.write("moved_orders", candidates)
    status_updates = updated_orders.selectExpr(
        "order_id", f"{to_status} AS order_status_id"
    )
    update_result = update_rows(db[JOB_ORDER.name], JOB_ORDER, status_updates, context)
    log_entries = build_change_entries(update_result.touched, ORDER_IMAGE_FORMAT)
    run.stage(
        Changes(
            replaced={JOB_ORDER.name: update_result.table},
            appended={
                CHANGE_LOG.name: insert_rows(
                    db, CHANGE_LOG, log_entries, ["order_id"], context
                )
            },
            reports={
                "affected": updated_orders.selectExpr("count(*) AS affected_rows")
            },
        )
    )
    return updated_orders


def _statuses(from_code: str, to_code: str) -> tuple[OrderStatus, OrderStatus]:
    if from_code not in OrderStatus.__members__:
        raise UnknownStatusError(from_code, verdicts.UNKNOWN_FROM_STATUS)
    if to_code not in OrderStatus.__members__:
        raise UnknownStatusError(to_code, verdicts.UNKNOWN_TO_STATUS)
    return OrderStatus[from_code], OrderStatus[to_code]
