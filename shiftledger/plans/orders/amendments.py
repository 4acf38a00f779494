"""Apply partial updates to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model import verdicts
from shiftledger.model.requests import AMEND_ORDER
from shiftledger.model.tables import JOB_ORDER
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.sequences import NearestValue, scan_groups
from shiftledger.plans import requests
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize

AMENDABLE_COLUMNS = (
    "order_status_id",
    "headcount_requested",
    "end_date",
    "hourly_rate_huf",
    "notes",
)


def amend_orders(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply pending amendments in request order, set `modified_at` and audit-log every change.

    A null field leaves its column unchanged, and any invalid field rejects the whole request.
    Returns the final values of each amended order.
    """
    run = JobRun.start(spark, "amend_orders", source, output)
    orders = run.db[JOB_ORDER.name]
    decisions = materialize(
        decide_amendments(run.db, requests.get_pending_requests(run.db, AMEND_ORDER))
    )
    images = materialize(build_amendment_images(orders, decisions))
    amended_orders = get_final_order_values(images)
    merged_orders = update_rows(
        orders, JOB_ORDER, amended_orders.drop("amendments")
    ).table
    run.commit(
        Changes(replaced={JOB_ORDER.name: merged_orders})
        | requests.append_audit_log(run.db, requests.build_order_log_entries(images))
        | requests.record_outcomes(decisions)
    )
    return amended_orders


def decide_amendments(db: Database, amendments: DataFrame) -> DataFrame:
    """Validate each amendment independently, which is safe because `start_date` is not amendable."""
    with_start_date = db.attach(amendments, JOB_ORDER.name, start_date="start_date")
    validated = validate_rows(db, with_start_date, JOB_ORDER, partial=True)
    verdict = requests.override_verdict((verdicts.NOT_FOUND, "start_date IS NULL"))
    return validated.withColumn("verdict", verdict).drop("start_date")


def build_amendment_images(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each accepted amendment with the `before` and `after` row images of its order."""
    request_columns = ["order_id", "request_id", "requested_at", "requested_by"]
    accepted = decisions.filter(is_successful()).select(
        *request_columns, *AMENDABLE_COLUMNS
    )
    previous_values = {
        f"earlier_{name}": NearestValue(name) for name in AMENDABLE_COLUMNS
    }
    with_previous = scan_groups(accepted, ["order_id"], "request_id", **previous_values)
    stored_images = orders.select(
        "order_id", ORDER_IMAGE_FORMAT.of_row().alias("stored")
    )
    return with_previous.join(stored_images, "order_id").selectExpr(
        *request_columns,
        f"{_amended_image_sql('earlier_')} AS before",
        f"{_amended_image_sql('', 'earlier_')} AS after",
    )


def get_final_order_values(images: DataFrame) -> DataFrame:
    """Return the final values, amendment count and last amendment time of each amended order."""
    latest = images.groupBy("order_id").agg(
        expr("max_by(struct(after, requested_at), request_id) AS last"),
        count("*").alias("amendments"),
    )
    value_exprs = (f"last.after.{name} AS {name}" for name in AMENDABLE_COLUMNS)
    return latest.selectExpr(
        "order_id", *value_exprs, "amendments", "last.requested_at AS modified_at"
    )


def _amended_image_sql(*prefixes: str) -> str:
    """Return SQL for the stored image with amendable fields coalesced over `prefixes`, in order."""
    field_exprs = []
    for field in ORDER_IMAGE_FORMAT.fields:
        override_columns = [
            prefix + field.name
            for prefix in prefixes
            if field.name in AMENDABLE_COLUMNS
        ]
        coalesce_args = ", ".join([*override_columns, f"stored.{field.name}"])
        field_exprs.append(
            f"CAST(coalesce({coalesce_args}) AS {field.type}) AS {field.name}"
        )
    return f"struct({', '.join(field_exprs)})"
