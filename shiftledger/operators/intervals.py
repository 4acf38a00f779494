"""Overlap checks, range joins and gap detection for periods defined by `start_date` and `end_date`.

Two periods overlap when each starts on or before the other's end; the same condition applies to a
period that ends before it starts. Keys and dates must not be null. The overlap checks never
generate row pairs, and the range joins compare only rows that share a date bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from shiftledger.operators.skew import join_aggregate, get_shuffle_partitions
from shiftledger.operators.timeline import aggregate_as_of
from shiftledger.sources import materialize

BIN_DAYS = 32
TILE_ROWS = 512
MAX_TILES = 4096
MAX_BROADCAST_CELLS = 100_000


def flag_overlaps_with(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row overlaps any period in `other_df` with the same key.

    An overlap exists if and only if, among periods starting on or before the row's end date, the
    latest end date is on or after the row's start date.
    """
    starts_df = other_df.selectExpr(
        *keys, "start_date AS end_date", "end_date AS _reach"
    )
    as_of_df = aggregate_as_of(df, starts_df, keys, "end_date", _reach=F.max)
    return as_of_df.withColumn(
        flag_col, expr("coalesce(_reach >= start_date, false)")
    ).drop("_reach")


def flag_overlaps_within(
    df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row overlaps another row with the same key.

    A period with `start_date <= end_date` is itself among those starting on or before its end, so
    the second-latest end date is used to exclude the self-match. A reversed period uses the latest.
    """
    period_cols = [*keys, "start_date", "end_date"]
    events_df = (
        df.groupBy(*period_cols)
        .count()
        .selectExpr("*", "explode(array(false, true)) AS asks")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(
            expr("IF(asks, end_date, start_date)"), "asks", "end_date", "start_date"
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    second_latest_candidate = expr(
        "CASE WHEN asks THEN NULL WHEN count > 1 THEN end_date "
        "WHEN latest IS NOT NULL THEN least(end_date, latest) END"
    )
    comparison_end_sql = "IF(start_date <= end_date, second_latest, latest)"
    flags_df = (
        events_df.withColumn(
            "latest", F.max(expr("IF(asks, NULL, end_date)")).over(preceding_window)
        )
        .withColumn(
            "second_latest", F.max(second_latest_candidate).over(preceding_window)
        )
        .filter("asks")
        .selectExpr(
            *period_cols,
            f"coalesce({comparison_end_sql} >= start_date, false) AS {flag_col}",
        )
    )
    return join_aggregate(df, flags_df, period_cols)


def join_days_to_periods(
    days: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    day: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Range join each row of `days` to the periods with the same key that contain its date.

    The join key includes a date bin (`_cell`), and skewed bins are salted (`_tile`).
    Periods are replicated only to bins present in `days`, so a far-future end date adds no cost.
    The inputs must have no columns in common except the keys. `days` is read twice.
    """
    bin_keys = [*keys, "_cell"]
    binned_days_df = days.withColumn("_cell", expr(_date_bin_sql(day)))
    salt_count = expr(f"least(ceil(count(*) / {TILE_ROWS}), {MAX_TILES})").alias(
        "_tiles"
    )
    bins_df = materialize(binned_days_df.groupBy(*bin_keys).agg(salt_count))
    binned_periods_df = periods_df.join(bins_df, list(keys)).filter(
        f"_cell >= {_date_bin_sql(start)} AND _cell <= {_date_bin_sql(end)}"
    )
    pairs_df = _join_on_bins(
        binned_days_df, binned_periods_df, bins_df.filter("_tiles > 1"), bin_keys
    )
    return pairs_df.filter(f"{day} >= {start} AND {day} <= {end}").drop(
        "_cell", "_tiles", "_tile"
    )


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all overlapping pairs with equal keys, suffixing non-key columns with _1 and _2."""
    left_df = _add_column_suffix(left, keys, "_1")
    right_df = _add_column_suffix(right, keys, "_2")
    left_starts_first = join_days_to_periods(
        right_df, left_df, keys, "start_date_2", "start_date_1", "end_date_1"
    ).filter("start_date_1 <= end_date_2")
    right_starts_first = join_days_to_periods(
        left_df, right_df, keys, "start_date_1", "start_date_2", "end_date_2"
    ).filter("start_date_2 < start_date_1 AND start_date_2 <= end_date_1")
    return left_starts_first.unionByName(right_starts_first)


def overlapping_pairs(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each overlapping pair within a key once. The lower `id_col` row gets suffix _1."""
    value_cols = [name for name in df.columns if name not in keys]
    struct_sql = f"struct({', '.join(value_cols)})"
    periods_df = df.selectExpr(
        *keys, "start_date", "end_date", f"{struct_sql} AS opener"
    )
    starts_df = df.selectExpr(
        *keys, "start_date AS joined_on", f"{struct_sql} AS joiner"
    )
    id_order_sql = f"opener.{id_col} < joiner.{id_col}"
    pairs_df = join_days_to_periods(starts_df, periods_df, keys, "joined_on").filter(
        f"start_date <= joiner.end_date AND (start_date < joined_on OR {id_order_sql})"
    )
    return pairs_df.selectExpr(
        *keys,
        *(
            f"IF({id_order_sql}, opener.{name}, joiner.{name}) AS {name}_1"
            for name in value_cols
        ),
        *(
            f"IF({id_order_sql}, joiner.{name}, opener.{name}) AS {name}_2"
            for name in value_cols
        ),
    )


def find_free_periods(spans_df: DataFrame, busy_df: DataFrame, key: str) -> DataFrame:
    """Return the maximal gaps in each key's span that overlap none of its busy periods.

    `spans_df` has one row per key. A period within the span is free if and only if one of the
    returned gaps contains it.
    """
    deduplicated_df = busy_df.groupBy(key, "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    # A sentinel busy period starting the day after the span closes the last gap.
    sentinels_df = spans_df.selectExpr(
        key, "date_add(end_date, 1) AS start_date", "end_date"
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start_date", desc("end_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated_df.unionByName(sentinels_df)
        .withColumn("busy_until", F.max("end_date").over(preceding_window))
        .join(
            spans_df.selectExpr(
                key, "start_date AS span_start", "end_date AS span_end"
            ),
            key,
        )
        .selectExpr(
            key,
            "greatest(date_add(busy_until, 1), span_start) AS start_date",
            "least(date_sub(start_date, 1), span_end) AS end_date",
        )
        .filter("start_date <= end_date")
    )


def _date_bin_sql(day: str) -> str:
    return f"unix_date({day}) div {BIN_DAYS}"


def _join_on_bins(
    days: DataFrame,
    periods_df: DataFrame,
    skewed_bins_df: DataFrame,
    bin_keys: list[str],
) -> DataFrame:
    """Join on date bins. In skewed bins, salt `days` and replicate periods to every salt value."""
    skewed_count = skewed_bins_df.count()
    if skewed_count == 0:
        return days.join(periods_df, bin_keys)
    lookup_df = (
        broadcast(skewed_bins_df)
        if skewed_count <= MAX_BROADCAST_CELLS
        else skewed_bins_df
    )
    salt_sql = (
        f"IF(_tiles IS NULL, 0, pmod(xxhash64({', '.join(days.columns)}), _tiles))"
    )
    salted_df = join_aggregate(days, lookup_df, bin_keys).selectExpr(
        *days.columns, f"{salt_sql} AS _tile"
    )
    replicated_df = periods_df.selectExpr(
        "*", "explode(sequence(0L, _tiles - 1)) AS _tile"
    )
    # Small inputs can produce very many pairs, so AQE must not coalesce these partitions by size.
    join_keys = [*bin_keys, "_tile"]
    num_partitions = get_shuffle_partitions(days.sparkSession)
    return salted_df.repartition(num_partitions, *join_keys).join(
        replicated_df.repartition(num_partitions, *join_keys), join_keys
    )


def _add_column_suffix(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))
