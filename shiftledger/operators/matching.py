"""Match free periods to the vacancies they contain, without generating candidate pairs.

Offers with equal dates are interchangeable, and so are vacancies. The sequential allocation
therefore processes only counts per distinct period, and the calendar bounds the number of periods.
Individual offers are then mapped to vacancies by rank.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shiftledger.operators.sequences import (
    PrecedingSum,
    as_of_join_by_position,
    scan_groups,
)
from shiftledger.operators.timeline import aggregate_as_of
from shiftledger.operators.unions import union_all
from shiftledger.sources import materialize, scratch_table
from shiftledger.sources.database import create_empty_df

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PERIOD_COLUMNS = ["first_day", "last_day"]
_DAY_NUMBER_EXPRS = [
    "bigint(unix_date(start_date)) AS first_day",
    "bigint(unix_date(end_date)) AS last_day",
]
_ALLOCATION_COLUMNS = (
    *_PERIOD_COLUMNS,
    "first_rank",
    "size",
    "wanted_first_day",
    "wanted_last_day",
    "first_seat",
)


def match_periods(
    offers_df: DataFrame, owner_col: str, demands_df: DataFrame, demand_col: str
) -> DataFrame:
    """Return a maximal matching as pairs of owner and demand ids, using each owner at most once.

    An owner is eligible for a demand if one of their offered periods contains the demand's period.
    A demand gets at most `vacancies` owners. The result doesn't depend on row order.

    In each iteration, every unmatched owner offers one period. A period left unmatched fits no
    remaining vacancy, so the iteration count is bounded by the maximum usable periods per owner.
    """
    offers_df = offers_df.selectExpr(f"{owner_col} AS owner", *_DAY_NUMBER_EXPRS)
    demands_df = demands_df.selectExpr(
        f"{demand_col} AS demand", *_DAY_NUMBER_EXPRS, "vacancies"
    )
    match_dfs = [create_empty_df(offers_df.sparkSession, "owner bigint, demand bigint")]
    while True:
        demands_df = scratch_table(demands_df.filter("vacancies > 0"))
        offers_df = scratch_table(_prune_offers(offers_df, demands_df))
        if offers_df.isEmpty():
            return union_all(match_dfs).toDF(owner_col, demand_col)
        pairs_df = materialize(
            _match_once(_longest_offer_per_owner(offers_df), demands_df)
        )
        match_dfs.append(pairs_df)
        offers_df = offers_df.join(pairs_df, "owner", "left_anti")
        demands_df = demands_df.join(
            pairs_df.groupBy("demand").count(), "demand", "left"
        ).selectExpr(
            "demand", *_PERIOD_COLUMNS, "vacancies - coalesce(count, 0) AS vacancies"
        )


def _prune_offers(offers_df: DataFrame, demands_df: DataFrame) -> DataFrame:
    """Keep offers that contain a demand, trimming each to the first demand start within it.

    This is a forward as-of join, implemented as a backward one by negating the day numbers.
    """
    demand_starts_df = demands_df.selectExpr(
        "-first_day AS day", "first_day AS begins", "last_day AS ends"
    )
    offer_starts_df = offers_df.selectExpr("*", "-first_day AS day")
    joined_df = aggregate_as_of(
        offer_starts_df, demand_starts_df, [], "day", begins=F.min, ends=F.min
    )
    return joined_df.filter("ends <= last_day").selectExpr(
        "owner", "begins AS first_day", "last_day"
    )


def _longest_offer_per_owner(offers_df: DataFrame) -> DataFrame:
    longest = expr("max(struct(last_day - first_day, first_day, last_day)) AS best")
    return (
        offers_df.groupBy("owner")
        .agg(longest)
        .select("owner", "best.first_day", "best.last_day")
    )


def _match_once(offers_df: DataFrame, demands_df: DataFrame) -> DataFrame:
    """Run one matching iteration, given one offer per owner.

    Within a period, offers get consecutive ranks and vacancies get consecutive slots. An allocation
    maps a rank range to a slot range, and each demand covers a slot range. Two as-of joins resolve
    these ranges; positions are doubled so that a range sorts just before its first member.
    """
    counts_df = (
        offers_df.selectExpr(*_PERIOD_COLUMNS, "false AS is_demand", "1L AS size")
        .unionByName(
            demands_df.selectExpr(
                *_PERIOD_COLUMNS, "true AS is_demand", "vacancies AS size"
            )
        )
        .groupBy("first_day", "is_demand", "last_day")
        .agg(F.sum("size").alias("size"))
    )
    allocations_df = (
        counts_df.repartition(1)
        .sortWithinPartitions("first_day", "is_demand", "last_day")
        .mapInArrow(
            _allocate, ", ".join(f"{name} bigint" for name in _ALLOCATION_COLUMNS)
        )
        .withColumn("position", expr("2 * first_rank"))
    )
    ranked_df = scan_groups(offers_df, _PERIOD_COLUMNS, "owner", rank=PrecedingSum("1"))
    positioned_df = ranked_df.withColumn("position", expr("2 * rank + 1"))
    owner_slots_df = (
        as_of_join_by_position(
            materialize(positioned_df),
            materialize(allocations_df),
            _PERIOD_COLUMNS,
            "position",
        )
        .filter("rank < first_rank + size")
        .selectExpr(
            "owner",
            "wanted_first_day AS first_day",
            "wanted_last_day AS last_day",
            "2 * (first_seat + rank - first_rank) + 1 AS position",
        )
    )
    demand_slots_df = scan_groups(
        demands_df, _PERIOD_COLUMNS, "demand", first_seat=PrecedingSum("vacancies")
    ).selectExpr("demand", *_PERIOD_COLUMNS, "2 * first_seat AS position")
    return as_of_join_by_position(
        materialize(owner_slots_df), demand_slots_df, _PERIOD_COLUMNS, "position"
    ).select("owner", "demand")


@dataclass(order=True)
class _OfferPool:
    """The offers that share a period, of which the first `used` are already allocated."""

    last_day: int
    first_day: int
    size: int
    used: int = 0


def _allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily fill demands in start order, using the earliest-ending offers that contain them."""
    pools: list[_OfferPool] = []
    for batch in batches:
        rows = []
        for first_day, is_demand, last_day, size in zip(*batch.to_pydict().values()):
            if not is_demand:
                insort(pools, _OfferPool(last_day, first_day, size))
                continue
            slot = 0
            index = bisect_left(pools, last_day, key=lambda pool: pool.last_day)
            while slot < size and index < len(pools):
                pool = pools[index]
                num_allocated = min(size - slot, pool.size - pool.used)
                offer_fields = pool.first_day, pool.last_day, pool.used
                rows.append((*offer_fields, num_allocated, first_day, last_day, slot))
                slot += num_allocated
                pool.used += num_allocated
                if pool.used == pool.size:
                    del pools[index]
        if rows:
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in zip(*rows)], list(_ALLOCATION_COLUMNS)
            )
