"""Test the generic operators against brute-force results, with unsplit and split groups."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from shiftledger.operators import intervals
from shiftledger.operators.admission import flag_blocked_claims
from shiftledger.operators.components import components_by_shared_value
from shiftledger.operators.matching import match_periods
from shiftledger.operators.numbering import add_row_numbers, rank_within_groups
from shiftledger.operators.sampling import sample_per_group
from shiftledger.operators.sequences import NearestValue, PrecedingSum, scan_groups
from tests.support.frames import to_multiset, index_by_key, overlap

PERIOD_SCHEMA = "id bigint, key bigint, start_date date, end_date date"


def day(offset):
    return date(1970, 1, 1) + timedelta(offset)


def random_periods(seed, count, keys):
    """Generate short, long, open-ended, reversed and duplicate periods around 1970.

    The data is skewed: about a third of the periods share one key.
    """
    rng = random.Random(seed)
    periods = []
    for period_id in rng.sample(range(-count, count), count):
        start = rng.randrange(-40, 40)
        end = start + rng.choice([0, 0, 0, 1, 1, 2, 4, 9, 40, -1, -1, -3, -6])
        key = 0 if rng.random() < 1 / 3 else rng.randrange(keys)
        end_date = date.max if rng.random() < 0.005 else day(end)
        periods.append(
            {
                "id": period_id,
                "key": key,
                "start_date": day(start),
                "end_date": end_date,
            }
        )
    return periods


def periods_conflict(left, right):
    return left["key"] == right["key"] and overlap(left, right)


def collect_flags(df, column):
    return {
        key: row[column] for key, row in index_by_key(df.select("id", column)).items()
    }


def test_add_row_numbers_across_partitions(any_session):
    values = random.Random(1).sample(range(-(2**61), 2**61), 500)
    df = any_session.createDataFrame([(value,) for value in values], "value bigint")
    expected = Counter(
        (value, n) for n, value in enumerate(sorted(values, reverse=True), 2**40)
    )
    assert to_multiset(add_row_numbers(df, [desc("value")], first=2**40)) == expected


def test_rank_within_groups(any_session):
    periods = random_periods(2, 300, keys=40)
    df = any_session.createDataFrame(periods, PERIOD_SCHEMA)
    ranks = collect_flags(rank_within_groups(df, ["key"], ["start_date", "id"]), "rank")
    counts_by_key = Counter()
    for period in sorted(periods, key=lambda p: (p["start_date"], p["id"])):
        counts_by_key[period["key"]] += 1
        assert ranks[period["id"]] == counts_by_key[period["key"]]


def test_scan_groups(any_session):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice([None, 0, rng.randrange(30)]),
            rng.choice([row_id, *[None] * 9]),
        )
        for row_id in sorted(rng.sample(range(-3000, 3000), 900))
    ]
    scanned_df = scan_groups(
        any_session.createDataFrame(rows, "id bigint, key int, value bigint"),
        ["key"],
        "id",
        filled=NearestValue("value"),
        coming=NearestValue("value", ahead=True),
        total=PrecedingSum("value"),
    )
    expected = Counter()
    for row_id, key, _ in rows:
        preceding = [v for i, k, v in rows if k == key and i < row_id and v is not None]
        following = [v for i, k, v in rows if k == key and i > row_id and v is not None]
        expected[
            row_id,
            max(preceding, default=None),
            min(following, default=None),
            sum(preceding),
        ] += 1
    assert to_multiset(scanned_df, "id", "filled", "coming", "total") == expected


def test_overlap_flags(any_session):
    left_rows = random_periods(4, 600, keys=90)
    right_rows = random_periods(5, 300, keys=90)
    left_df, right_df = (
        any_session.createDataFrame(rows, PERIOD_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    assert collect_flags(
        intervals.flag_overlaps_with(left_df, right_df, ["key"], "hit"), "hit"
    ) == {a["id"]: any(periods_conflict(a, b) for b in right_rows) for a in left_rows}
    assert collect_flags(
        intervals.flag_overlaps_within(left_df, ["key"], "hit"), "hit"
    ) == {
        a["id"]: any(periods_conflict(a, b) for b in left_rows if b is not a)
        for a in left_rows
    }


def test_overlap_joins_with_skewed_cells(any_session, monkeypatch):
    monkeypatch.setattr(intervals, "TILE_ROWS", 5)
    left_rows = random_periods(6, 400, keys=30)
    right_rows = random_periods(7, 300, keys=30)
    left_df, right_df = (
        any_session.createDataFrame(rows, PERIOD_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    assert to_multiset(
        intervals.overlap_join(left_df, right_df, ["key"]), "id_1", "id_2"
    ) == Counter(
        (a["id"], b["id"])
        for a in left_rows
        for b in right_rows
        if periods_conflict(a, b)
    )
    assert to_multiset(
        intervals.overlapping_pairs(left_df, ["key"], "id"), "id_1", "id_2"
    ) == Counter(
        tuple(sorted((a["id"], b["id"])))
        for a, b in combinations(left_rows, 2)
        if periods_conflict(a, b)
    )


def test_free_periods_cover_exactly_the_available_dates(spark):
    busy = random_periods(8, 300, keys=60)
    spans = [(key, key, day(-30), day(key - 32)) for key in range(70)]
    free = intervals.find_free_periods(
        spark.createDataFrame(spans, PERIOD_SCHEMA),
        spark.createDataFrame(busy, PERIOD_SCHEMA),
        "key",
    ).collect()
    for probe in random_periods(9, 3000, keys=70):
        key, start, end = probe["key"], probe["start_date"], probe["end_date"]
        if start <= end:
            in_span = spans[key][2] <= start and end <= spans[key][3]
            is_covered = any(
                k == key and since <= start and end <= until for k, since, until in free
            )
            assert is_covered == (
                in_span and not any(periods_conflict(probe, other) for other in busy)
            )


def reference_blocked_claims(claims, existing, can_hold):
    reserved, blocked = list(existing), {}
    for claim in sorted(claims, key=lambda c: c["id"]):
        blocked[claim["id"]] = any(periods_conflict(claim, other) for other in reserved)
        if can_hold(claim) and not blocked[claim["id"]]:
            reserved.append(claim)
    return blocked


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(), keys=st.integers(1, 60))
def test_blocked_claims_match_sequential_reference(spark, seed, keys):
    claims = random_periods(seed, 900, keys)
    existing = random_periods(seed + 1, keys, keys)
    flagged_df = flag_blocked_claims(
        spark.createDataFrame(claims, PERIOD_SCHEMA),
        "key",
        "id",
        spark.createDataFrame(existing, PERIOD_SCHEMA),
        can_hold=expr("id % 5 != 0"),
    )
    assert collect_flags(flagged_df, "blocked") == reference_blocked_claims(
        claims, existing, lambda c: c["id"] % 5
    )


def test_overlap_chain_blocks_alternate_claims_across_arrow_batches(spark):
    date_exprs = (
        "date_from_unix_date(id) AS start_date",
        "date_from_unix_date(id + 1) AS end_date",
    )
    chain_df = spark.range(25_000).selectExpr("id", "1 AS key", *date_exprs)
    flagged_df = flag_blocked_claims(chain_df, "key", "id")
    assert flagged_df.filter("blocked = (id % 2 = 1)").count() == 25_000


def test_matching_is_valid_maximal_and_deterministic(spark, scattered_session):
    offers = random_periods(10, 700, keys=400)
    demands = [
        p for p in random_periods(11, 150, keys=4) if p["start_date"] <= p["end_date"]
    ]
    hot_period = {"start_date": day(60), "end_date": day(61)}
    offers += [{"id": 0, "key": 1000 + n, **hot_period} for n in range(60)]
    demands += [{"id": 1000 + n, "key": 2, **hot_period} for n in range(25)]

    def run_matching(session, step):
        offers_df, demands_df = (
            session.createDataFrame(r[::step], PERIOD_SCHEMA) for r in (offers, demands)
        )
        return to_multiset(
            match_periods(
                offers_df, "key", demands_df.withColumnRenamed("key", "vacancies"), "id"
            )
        )

    pairs = run_matching(spark, 1)
    eligible_pairs = {
        (offer["key"], demand["id"])
        for offer in offers
        for demand in demands
        if offer["start_date"] <= demand["start_date"]
        and demand["end_date"] <= offer["end_date"]
    }
    matched = dict(pairs.keys())
    filled = Counter(matched.values())
    remaining = {
        demand["id"]: demand["key"] - filled[demand["id"]] for demand in demands
    }
    assert (
        set(pairs) <= eligible_pairs
        and len(matched) == pairs.total()
        and min(remaining.values()) == 0
    )
    assert not [
        pair for pair in eligible_pairs if pair[0] not in matched and remaining[pair[1]]
    ]
    assert run_matching(scattered_session(), -1) == pairs


def test_connected_components_of_long_chain_and_hub(spark):
    chain = random.Random(12).sample(range(1000), 1000)
    node_values = [
        (node, f"link {n}") for n, edge in enumerate(pairwise(chain)) for node in edge
    ]
    node_values += [(node, "hub") for node in range(2000, 5000)] + [
        (7000, "alone"),
        (7000, "alone"),
    ]
    df = spark.createDataFrame(node_values, "node bigint, value string")
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in range(2001, 5000)
    ]
    assert to_multiset(components_by_shared_value(df, "node", "value")) == Counter(
        expected
    )


def test_connected_components_of_chain_requiring_many_iterations(spark):
    node_values_df = spark.range(2**17).selectExpr(
        "id div 2 AS node", "(id + 1) div 2 AS value"
    )
    components_df = components_by_shared_value(node_values_df, "node", "value")
    assert components_df.groupBy("component").count().collect() == [(0, 2**16 - 1)]


@pytest.mark.parametrize(("keys", "size"), [(["key"], 1), (["key"], 3), ([], 7)])
def test_sampling_is_independent_of_row_order(any_session, keys, size):
    periods = random_periods(13, 300, keys=60)
    df = any_session.createDataFrame(periods, PERIOD_SCHEMA)
    sample_df = sample_per_group(df, keys, "id", size, seed=1)
    group_sizes = Counter(tuple(period[key] for key in keys) for period in periods)
    assert to_multiset(sample_df, *keys, "candidates") == {
        (*key, n): min(n, size) for key, n in group_sizes.items()
    }
    assert to_multiset(
        sample_per_group(df.repartition(5), keys, "id", size, seed=1)
    ) == to_multiset(sample_df)
    assert to_multiset(sample_per_group(df, keys, "id", size, seed=2)) != to_multiset(
        sample_df
    )
