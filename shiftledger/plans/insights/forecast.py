"""Forecast the weekly demand for hours.

Spark aggregates all timesheet lines to one total per role and week. The size of that table is
bounded by the calendar, so the model is fitted in memory on the driver.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE
from shiftledger.model.tables import TIMESHEET_LINE
from shiftledger.sources import Database, Source

WEEKS_PER_YEAR = 52

_SCHEMA = f"job_role_id bigint, week_start date, actual_hours {HOURS_TOTAL_TYPE}, forecast_hours double"


class _ForecastParams(NamedTuple):
    # Weekly decay factor for the exponentially weighted level.
    memory: float
    # Weights of the long-term trend and of the seasonality from earlier years.
    trend: float
    season: float
    # As orders end, a role's share reverts to its mean. This fraction of the gap remains each week.
    persistence: float


_PARAM_GRID = [
    _ForecastParams(*values)
    for values in product((0.85, 0.6, 0.95), (0, 0.5, 1), (0, 0.5, 1), (0.7, 0.5, 0.9))
]
# A short backtest can't reliably pick the best parameters, so average the top third of forecasts.
_ENSEMBLE_SIZE = len(_PARAM_GRID) // 3


def forecast_weekly_hours(
    spark: SparkSession,
    source: Source,
    first_week: date = date(2025, 9, 1),
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly hours per job role starting on a Monday, alongside the actuals booked so far.

    The total over all roles is much more stable than any single role. It is forecast from the level,
    trend and seasonality of all earlier weeks, then split among the roles. Parameters are selected
    by backtesting on the second half of those weeks. Only work before `first_week` is used to fit.
    """
    if first_week.weekday() != 0 or not 1 <= weeks <= WEEKS_PER_YEAR:
        raise ValueError("A forecast starts on a Monday and covers 1 to 52 weeks.")
    totals = _weekly_hours(Database.open(spark, source), first_week, weeks).collect()
    actuals = {(week, role): hours for role, week, hours in totals}
    past_weeks = np.array(sorted({week for week, _ in actuals if week < 0}))
    roles = sorted({role for week, role in actuals if week < 0})
    rows = []
    if roles:
        history = np.array(
            [[actuals.get((week, role), 0) for role in roles] for week in past_weeks],
            float,
        )
        ranked_params = sorted(
            _PARAM_GRID,
            key=lambda params: _backtest(past_weeks, history, weeks, params),
        )
        forecasts = [
            _forecast(past_weeks, history, np.arange(weeks), p)
            for p in ranked_params[:_ENSEMBLE_SIZE]
        ]
        mean_forecast = np.mean(forecasts, axis=0).round(2).tolist()
        rows = [
            (
                role,
                first_week + timedelta(7 * week),
                actuals.get((week, role), Decimal(0)),
                predicted,
            )
            for week in range(weeks)
            for role, predicted in zip(roles, mean_forecast[week])
        ]
    schema = StructType.fromDDL(_SCHEMA)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


def _forecast(
    past_weeks: np.ndarray,
    history: np.ndarray,
    target_weeks: np.ndarray,
    params: _ForecastParams,
) -> np.ndarray:
    """Predict hours by target week and role from the hours by past week and role."""
    totals = history.sum(axis=1)
    slope = (
        np.polyfit(past_weeks, np.log(totals), 1)[0] * params.trend
        if len(past_weeks) > 2
        else 0
    )
    detrended = np.log(totals) - slope * past_weeks

    def level_at(week: int) -> float:
        mask = past_weeks <= week
        return np.average(
            detrended[mask],
            weights=params.memory ** (past_weeks[mask][-1] - past_weeks[mask]),
        )

    lags = range(WEEKS_PER_YEAR, past_weeks[-1] - past_weeks[0], WEEKS_PER_YEAR)
    seasonal_offsets = [
        np.interp(target_weeks - lag, past_weeks, detrended)
        - level_at(past_weeks[-1] - lag)
        for lag in lags
        if past_weeks[-1] - lag in past_weeks
    ]
    seasonality = (
        params.season * np.mean(seasonal_offsets, axis=0) if seasonal_offsets else 0
    )
    total_forecast = np.exp(
        level_at(past_weeks[-1]) + slope * target_weeks + seasonality
    )
    mean_shares = history.sum(axis=0) / totals.sum()
    last_shares = history[-1] / totals[-1]
    shares = mean_shares + np.outer(
        params.persistence ** (target_weeks - past_weeks[-1]), last_shares - mean_shares
    )
    return total_forecast[:, None] * shares


def _backtest(
    past_weeks: np.ndarray, history: np.ndarray, weeks: int, params: _ForecastParams
) -> float:
    """Return the total absolute error of rolling-origin forecasts over the history's second half."""
    error = 0.0
    for cutoff in range(len(past_weeks) // 2 + 1, len(past_weeks)):
        holdout = slice(cutoff, cutoff + weeks)
        predicted = _forecast(
            past_weeks[:cutoff], history[:cutoff], past_weeks[holdout], params
        )
        error += np.abs(predicted - history[holdout]).sum()
    return error


def _weekly_hours(db: Database, first_week: date, weeks: int) -> DataFrame:
    """Sum valid hours by role and `week`, where week 0 is the first forecast week."""
    lines = db.lines_worked(date.min, first_week + timedelta(days=7 * weeks - 1))
    for check in TIMESHEET_LINE.checks:
        lines = lines.filter(check.predicate)
    week = expr(f"floor(datediff(work_date, DATE '{first_week}') / 7)").alias("week")
    return (
        lines.groupBy("order_id", week)
        .agg(F.sum("hours").alias("hours"))
        .join(db["job_order"].filter(db.codes("job_role").is_known()), "order_id")
        .groupBy("job_role_id", "week")
        .agg(F.sum("hours").alias("hours"))
    )
