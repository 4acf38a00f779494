"""Test the fallback plans for very large inputs against brute-force results."""

from collections import Counter
from datetime import date, timedelta

from shiftledger.operators import intervals, skew
from shiftledger.operators.numbering import rank_within_groups
from tests.support.frames import to_multiset


def test_hot_groups_exceeding_max_listed_groups(scattered_session, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    spark = scattered_session()
    df = spark.range(80).selectExpr("id", "id % 4 AS key")
    assert df.filter(skew.detect_hot_groups(df, ["key"])).count() == 80
    ranked_df = rank_within_groups(df, ["key"], ["id"])
    assert to_multiset(ranked_df, "id", "rank") == Counter(
        (i, i // 4 + 1) for i in range(80)
    )

    lookup_df = spark.range(3).selectExpr("id AS key", "true AS found")
    joined_df = skew.SaltedKey(df, "key", "id").join(df, lookup_df, "left")
    assert to_multiset(joined_df, "id", "found") == Counter(
        (i, i % 4 < 3 or None) for i in range(80)
    )


def test_skewed_cells_exceeding_tile_and_broadcast_limits(
    scattered_session, monkeypatch
):
    for limit, value in {
        "TILE_ROWS": 2,
        "MAX_TILES": 3,
        "MAX_BROADCAST_CELLS": 1,
    }.items():
        monkeypatch.setattr(intervals, limit, value)
    spark = scattered_session()
    days = [date(2025, 1, 1) + timedelta(i) for i in range(100)]
    periods = [(days[i], days[7 * i % 100]) for i in range(0, 100, 3)]
    joined_df = intervals.join_days_to_periods(
        spark.createDataFrame([(1, day) for day in days], "key int, day date"),
        spark.createDataFrame(
            [(1, *p) for p in periods], "key int, start_date date, end_date date"
        ),
        ["key"],
        "day",
    )
    expected = (
        (day, start, end)
        for day in days
        for start, end in periods
        if start <= day <= end
    )
    assert to_multiset(joined_df, "day", "start_date", "end_date") == Counter(expected)
