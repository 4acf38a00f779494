"""Order-level predictions from models trained on orders that started before a cutoff date.

Features are soft-clipped so that a mistyped date can't skew a prediction much, and invalid values
get an indicator feature. Results are rounded because float summation order can vary between runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.codes import is_known
from shiftledger.model.codes import OrderStatus
from shiftledger.plans.insights.order_model import (
    LINEAR,
    LOGISTIC,
    ModelSpec,
    OrderModel,
)
from shiftledger.sources import Database, JobRun, Output, Source


def predict_hourly_rate(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: date = date(2025, 9, 1),
) -> DataFrame:
    """Predict the hourly rate of each order starting on or after the cutoff.

    Useful for quoting and for detecting mispriced orders. The rate is modelled as a product of
    role, volume discount, inflation, city and client factors.
    """
    run = JobRun.start(spark, "predict_hourly_rate", source, output, cutoff=cutoff)
    years_since_cutoff = _soft_clip_sql(
        f"datediff(start_date, DATE '{cutoff}') / 365", 4
    )
    spec = ModelSpec(
        family=LINEAR,
        label="ln(hourly_rate_huf)",
        features=(*_order_features(run.db), years_since_cutoff),
        group_priors={"city": 1.0, "client_company_id": 1.0},
    )
    priced_orders = run.db["job_order"].filter("hourly_rate_huf > 0")
    orders = run.db.attach(priced_orders, "client_site", city="city")
    return _predict_orders_from_cutoff(run, spec, orders, cutoff).selectExpr(
        "order_id",
        "hourly_rate_huf AS actual_rate",
        "least(greatest(round(exp(expected), 2), 0.01), 1e10) AS predicted_rate",
    )


def predict_order_cancellation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the cancellation probability of each order starting on or after the cutoff.

    Uses logistic regression on role, headcount, days of notice and client.
    """
    run = JobRun.start(
        spark, "predict_order_cancellation", source, output, cutoff=cutoff
    )
    was_cancelled = f"order_status_id = {OrderStatus.CANCELLED}"
    notice_days = "datediff(start_date, date(created_at))"
    spec = ModelSpec(
        family=LOGISTIC,
        label=was_cancelled,
        features=(
            *_order_features(run.db),
            _soft_clip_sql(notice_days, 120),
            f"{notice_days} < 0",
        ),
        group_priors={"client_company_id": 4.0},
    )
    orders = run.db["job_order"].filter(is_known("order_status"))
    return _predict_orders_from_cutoff(run, spec, orders, cutoff).selectExpr(
        "order_id",
        f"{was_cancelled} AS was_cancelled",
        "round(expected, 6) AS cancel_probability",
    )


def _predict_orders_from_cutoff(
    run: JobRun, spec: ModelSpec, orders: DataFrame, cutoff: date
) -> DataFrame:
    if orders.isEmpty():
        return orders.selectExpr("*", "double(NULL) AS expected")
    model = OrderModel(run, spec)
    model.fit_and_save(orders.filter(f"start_date < DATE '{cutoff}'"))
    return model.load_and_predict(orders.filter(f"start_date >= DATE '{cutoff}'"))


def _order_features(db: Database) -> list[str]:
    is_valid = "headcount_requested BETWEEN 1 AND 10000"
    role_indicators = (
        f"job_role_id = {role_id}" for role_id in db.codes("job_role").rows
    )
    return [
        *role_indicators,
        f"IF({is_valid}, ln(headcount_requested), 0)",
        f"NOT ({is_valid})",
    ]


def _soft_clip_sql(expr: str, scale: float) -> str:
    """Return SQL for an arctan soft clip: near-linear within `scale`, still increasing beyond it."""
    return f"{scale} * atan(({expr}) / {scale})"
