"""Rank timesheets by anomaly score for payroll review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    isnull,
    lit,
    ln,
    when,
)

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE
from shiftledger.model.codes import PayType
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.sources import Database, JobRun, Output, Source, materialize

# Features aggregated over a timesheet's lines. Higher values are more suspicious.
_LINE_FEATURES = {
    "total_hours": f"CAST(sum(hours) AS {HOURS_TOTAL_TYPE})",
    "longest_shift": "max(hours)",
    "booking_delay": "max(datediff(date(created_at), work_date))",
    "premium_pay": f"count_if(pay_type_id != {PayType.NORMAL})",
    "weekend_pay_midweek": f"count_if(pay_type_id = {PayType.WEEKEND} AND weekday(work_date) < 5)",
    "reversals": "count_if(hours <= 0)",
    "booked_ahead": "max(datediff(work_date, date(created_at)))",
    "repeated_days": "count(*) - size(collect_set(work_date))",
}
_FEATURES = (*_LINE_FEATURES, "days_outside_period", "no_lines")

# Features are binned on a log scale to keep the model small even for very large values.
_BINS_PER_DOUBLING = 16


def score_unusual_timesheets(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rank all timesheets by anomaly score relative to those with the same job role.

    The model, saved in `model`, is based on tail probabilities: the fraction of timesheets at or
    above each bin of each feature. `score` sums a timesheet's negative log probabilities, and
    `main_reason` names the feature that contributes most. The probabilities come from exact counts,
    so they are robust to outliers.
    """
    run = JobRun.start(spark, "score_unusual_timesheets", source, output)
    features = materialize(_build_timesheet_features(run.db))
    bin_exprs = (
        f"ceil({_BINS_PER_DOUBLING} * log2(1 + greatest({name}, 0)))"
        for name in _FEATURES
    )
    binned_features = features.selectExpr(
        "*", f"posexplode(array({', '.join(bin_exprs)})) AS (trait, value)"
    )
    model = run.write("model", _fit_surprisal_scores(binned_features))
    # The second term is only a tiebreaker; it is too small to affect the order otherwise.
    top_feature_index = expr(
        "max_by(trait, surprise + trait / 1e6) FILTER (WHERE surprise > 0)"
    )
    scored = (
        binned_features.join(broadcast(model), ["peer_group", "trait", "value"])
        .groupBy(
            "timesheet_id",
            "employee_id",
            "total_hours",
            "longest_shift",
            "booking_delay",
        )
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            get(lit(list(_FEATURES)), top_feature_index).alias("main_reason"),
        )
    )
    ranked = add_row_numbers(scored, [desc("score"), "timesheet_id"], "review_rank")
    return ranked.select("review_rank", *scored.columns)


def _build_timesheet_features(db: Database) -> DataFrame:
    """Return each timesheet's features and `peer_group`, the job role of its latest order or 0."""
    line_aggregates = (
        db["timesheet_line"]
        .groupBy("timesheet_id")
        .agg(
            *(expr(sql).alias(name) for name, sql in _LINE_FEATURES.items()),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
            F.max("order_id").alias("order_id"),
            F.max("assignment_id").alias("assignment_id"),
        )
    )
    days_outside = expr(
        "greatest(datediff(period_start, first_day), datediff(last_day, period_end))"
    )
    timesheets = db["timesheet"].join(line_aggregates, "timesheet_id", "left")
    no_lines = isnull("first_day").cast("int")
    features = timesheets.withColumns(
        {"days_outside_period": days_outside, "no_lines": no_lines}
    )
    with_order_id = db.attach(
        features, "job_assignment", assigned_to="order_id"
    ).withColumn("order_id", coalesce("order_id", "assigned_to"))
    peer_group = when(db.codes("job_role").is_known(), col("job_role_id")).otherwise(0)
    return db.attach(with_order_id, "job_order", job_role_id="job_role_id").select(
        "timesheet_id", "employee_id", peer_group.alias("peer_group"), *_FEATURES
    )


def _fit_surprisal_scores(binned_features: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy("peer_group", "trait")
    tail_count = F.sum("count").over(peer_window.orderBy(desc("value")))
    surprisal = ln(F.sum("count").over(peer_window) / tail_count).cast("decimal(8,4)")
    histogram = binned_features.groupBy("peer_group", "trait", "value").count()
    return histogram.withColumn("surprise", surprisal).drop("count")
