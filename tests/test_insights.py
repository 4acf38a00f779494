"""Test that estimates stay within error bounds and models beat baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from statistics import mean

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from shiftledger.plans.insights import estimates
from shiftledger.plans.insights.anomalies import score_unusual_timesheets
from shiftledger.plans.insights.forecast import forecast_weekly_hours
from shiftledger.plans.insights.predictions import (
    predict_hourly_rate,
    predict_order_cancellation,
)
from tests.support.exports import read_rows, run_sql
from tests.support.frames import to_multiset, index_by_key


def test_approx_worker_count_is_exact_at_low_cardinality(spark, messy):
    _, expected = run_sql(
        messy,
        """SELECT client_company_id, period, count(*), count(DISTINCT employee_id)
           FROM timesheet_line JOIN timesheet USING (timesheet_id) JOIN job_order USING (order_id),
                unnest([strftime(work_date, '%Y-%m'), 'all']) AS periods(period)
           GROUP BY ALL""",
    )
    assert to_multiset(estimates.approx_workers_per_client(spark, messy)) == Counter(
        expected
    )


def test_large_worker_estimate_ignores_duplicates_and_row_order(
    spark, scattered_session, export
):
    workers = range(1, 40_001)
    lines = [{"timesheet_id": worker, "order_id": 1} for worker in workers]
    tables = {
        "job_order": [{}],
        "timesheet": [{"employee_id": worker} for worker in workers],
    }

    def estimate(session, rows):
        result = estimates.approx_workers_per_client(
            session, export(**tables, timesheet_line=rows)
        )
        return [row.approx_workers for row in result.collect()]

    baseline = estimate(spark, lines)
    assert baseline == pytest.approx([len(workers)] * 2, rel=0.05)
    assert baseline == estimate(scattered_session(), lines[::-3] + lines)


def test_delay_quantiles_are_within_rank_error_bound(scattered_session, samples):
    delays = defaultdict(list)
    for line in read_rows(samples / "sf0.01/timesheet_line.parquet"):
        delay = line["created_at"] - datetime.combine(line["work_date"], time())
        for period in ("all", f"{line['work_date']:%Y-%m}"):
            delays[period].append(delay // timedelta(seconds=1))
    result = index_by_key(
        estimates.approx_booking_delay(scattered_session(), samples / "sf0.01")
    )
    assert result.keys() == delays.keys()
    for period, row in result.items():
        exact = sorted(delays[period])
        assert (row["line_count"], row["max_seconds"]) == (len(exact), exact[-1])
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            quantile = percentile / 100
            assert bisect_left(exact, estimate) <= (quantile + 0.002) * len(exact) + 1
            assert bisect_right(exact, estimate) >= (quantile - 0.002) * len(exact) - 1


def test_finds_heavy_hitters_when_orders_exceed_sketch_capacity(spark, export):
    line_counts = Counter({1: 30_000, 2: 101, 3: 100, 4: 49}) + Counter(
        range(10, 69_760)
    )
    lines = [{"order_id": order} for order in line_counts.elements()] + [
        {"order_id": None}
    ]
    busiest = index_by_key(
        estimates.approx_busiest_orders(spark, export(timesheet_line=lines))
    )
    assert {1, 2} <= busiest.keys() <= {1, 2, 3}
    for order, row in busiest.items():
        assert (
            row["total_lines"] == 100_000
            and 0 <= row["approx_lines"] - line_counts[order] <= 50
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rate_model_beats_role_mean_baseline(spark, samples, scale):
    all_orders = read_rows(samples / scale / "job_order.parquet")
    orders = [order for order in all_orders if order["hourly_rate_huf"] > 0]
    train_rates, held_out = defaultdict(list), []
    for order in orders:
        if order["start_date"] < date(2025, 9, 1):
            train_rates[order["job_role_id"]].append(order["hourly_rate_huf"])
        else:
            held_out.append(order)
    role_means = {role: mean(rates) for role, rates in train_rates.items()}
    baseline_mae = mean(
        abs(o["hourly_rate_huf"] - role_means.get(o["job_role_id"], role_means[1]))
        for o in held_out
    )
    predictions = predict_hourly_rate(spark, samples / scale).collect()
    assert len(predictions) == len(held_out)
    model_mae = mean(
        abs(float(actual) - predicted) for _, actual, predicted in predictions
    )
    assert model_mae <= 0.6 * float(baseline_mae)


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_cancellation_model_meets_min_auc_and_is_calibrated(
    spark, samples, scale, least_auc
):
    predictions = predict_order_cancellation(spark, samples / scale).collect()
    negatives = sorted(
        row.cancel_probability for row in predictions if not row.was_cancelled
    )
    positives = [row.cancel_probability for row in predictions if row.was_cancelled]
    auc = (
        mean(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
        / len(negatives)
    )
    assert auc >= least_auc
    assert mean(negatives + positives) == pytest.approx(
        len(positives) / len(predictions), abs=0.04
    )


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (predict_hourly_rate, "hourly_rate_huf"),
        (predict_order_cancellation, "order_status_id"),
    ],
)
def test_predicts_unseen_order_without_label_leakage(
    spark, samples, export, predict, label
):
    history = read_rows(samples / "sf0.001/job_order.parquet")
    unseen_order = {
        "order_id": -1,
        "job_role_id": 99,
        "client_company_id": -1,
        "client_site_id": -1,
    }
    unseen_order |= {"headcount_requested": -5, "start_date": date.max}
    sources = (
        export(job_order=[*history, unseen_order | {label: value}]) for value in (1, 4)
    )
    first, second = (
        {row[0]: row[2] for row in predict(spark, s).collect()} for s in sources
    )
    assert first == second and 0 < first[-1] < 10_000


def test_prediction_requires_training_data(spark, export):
    assert predict_hourly_rate(spark, export()).isEmpty()
    with pytest.raises(ValueError, match="learn from"):
        predict_hourly_rate(spark, export(job_order=[{"start_date": date(2026, 1, 1)}]))


@pytest.mark.parametrize("predict", [predict_hourly_rate, predict_order_cancellation])
def test_predicts_from_single_training_order(spark, export, predict):
    (row,) = predict(
        spark, export(job_order=[{}, {"start_date": date(2026, 1, 1)}])
    ).collect()
    assert 0 <= row[2] <= 1


def test_cancellation_model_trains_in_session_with_observed_metrics(spark, export):
    spark.range(1).observe(Observation(), count("*")).collect()
    orders = [{}, {"order_status_id": 4}, {"start_date": date(2026, 1, 1)}]
    (row,) = predict_order_cancellation(spark, export(job_order=orders)).collect()
    assert row == (3, False, 0.5)


def test_forecast_beats_weekly_average_baseline(spark, samples):
    _, averages = run_sql(
        samples / "sf0.1",
        """WITH past AS (SELECT * FROM timesheet_line JOIN job_order USING (order_id)
                         WHERE hours > 0 AND hours <= 24 AND work_date < DATE '2025-09-01')
           SELECT job_role_id, sum(hours) / (SELECT count(DISTINCT yearweek(work_date)) FROM past)
           FROM past GROUP BY job_role_id""",
    )
    forecasts = forecast_weekly_hours(spark, samples / "sf0.1").collect()
    model_error = sum(
        abs(float(actual) - predicted) for _, _, actual, predicted in forecasts
    )
    baseline_error = sum(
        abs(float(actual) - dict(averages)[role]) for role, _, actual, _ in forecasts
    )
    assert len(forecasts) == 48 and model_error <= 0.85 * baseline_error


def test_forecast_excludes_horizon_weeks_from_training(spark, export):
    sunday = date(2025, 8, 31)
    monday = date(2025, 9, 1)
    lines = [(1, sunday, 10), (1, monday, 3), (1, monday, 25), (2, monday, 8)]
    source = export(
        job_order=[{"job_role_id": 1}, {"job_role_id": 2}],
        timesheet_line=[
            dict(zip(("order_id", "work_date", "hours"), line)) for line in lines
        ],
    )
    assert set(to_multiset(forecast_weekly_hours(spark, source, weeks=2))) == {
        (1, date(2025, 9, 1), 3, 10.0),
        (1, date(2025, 9, 8), 0, 10.0),
    }


def test_injected_anomalies_rank_first_for_review(spark, export):
    week = [date(2025, 3, 3) + timedelta(day) for day in range(5)]
    anomalies = {
        7: ("booking_delay", {"created_at": datetime(2025, 9, 1)}),
        8: ("weekend_pay_midweek", {"pay_type_id": 3}),
        9: ("longest_shift", {"hours": 15}),
        10: ("reversals", {"hours": -8}),
    }
    lines = [
        {"timesheet_id": timesheet_id, "work_date": day}
        | {"hours": 6 + timesheet_id % 3, "pay_type_id": 1 + timesheet_id % 2}
        | (
            anomalies[timesheet_id][1]
            if timesheet_id in anomalies and day == week[0]
            else {}
        )
        for timesheet_id in range(1, 301)
        for day in week
    ]
    headers = [{"period_start": week[0], "period_end": week[-1]}] * 300
    ranked_df = score_unusual_timesheets(
        spark, export(timesheet=headers, timesheet_line=lines)
    )
    assert index_by_key(ranked_df).keys() == set(range(1, 301))
    top_df = ranked_df.filter(f"review_rank <= {len(anomalies)}").select(
        "timesheet_id", "main_reason"
    )
    assert dict(top_df.collect()) == {
        timesheet_id: reason for timesheet_id, (reason, _) in anomalies.items()
    }


def test_ranking_distinguishes_late_early_and_empty_timesheets(spark, export):
    def line(timesheet_id, day=0, delay=0):
        work_date = date(2014, 1, 6) + timedelta(day)
        created_at = datetime.combine(work_date + timedelta(delay), time())
        return {
            "timesheet_id": timesheet_id,
            "work_date": work_date,
            "created_at": created_at,
        }

    edge_cases = [
        line(1, delay=400),
        line(2, delay=4000),
        line(3, delay=-300),
        line(4),
        line(4, day=64),
    ]
    normal_lines = [
        line(timesheet_id, day) for timesheet_id in range(6, 41) for day in (0, 1)
    ]
    headers = [{"period_start": date(2014, 1, 1), "period_end": date(2014, 6, 1)}] * 40
    ranked_df = score_unusual_timesheets(
        spark, export(timesheet=headers, timesheet_line=edge_cases + normal_lines)
    )
    assert (
        len(
            to_multiset(
                ranked_df.filter("timesheet_id IN (4, 6)"), "score", "main_reason"
            )
        )
        == 1
    )
    assert ranked_df.filter("review_rank <= 4").select(
        "timesheet_id", "main_reason"
    ).collect() == [
        (2, "booking_delay"),
        (3, "booked_ahead"),
        (5, "no_lines"),
        (1, "booking_delay"),
    ]


def test_forecast_uses_full_history(spark, export):
    lines = [{"order_id": 1, "work_date": date(2025, 8, 31)}]
    lines += [{"order_id": 2, "work_date": date(2022, 8, 31)}]
    source = export(
        job_order=[{"job_role_id": 1}, {"job_role_id": 2}], timesheet_line=lines
    )
    assert all(
        row.forecast_hours > 0 for row in forecast_weekly_hours(spark, source).collect()
    )


def test_predicted_rates_differ_between_large_headcounts(spark, samples, export):
    orders = read_rows(samples / "sf0.001/job_order.parquet")
    for headcount in (100, 5000):
        orders += [
            {
                "order_id": -headcount,
                "headcount_requested": headcount,
                "start_date": date(2026, 1, 1),
            }
        ]
    rates = index_by_key(predict_hourly_rate(spark, export(job_order=orders)))
    assert rates[-100]["predicted_rate"] != rates[-5000]["predicted_rate"]
