"""Gapless, deterministic row numbers without an unpartitioned window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from shiftledger.operators.skew import detect_hot_groups, join_aggregate
from shiftledger.sources import materialize

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    first: int = 1,
) -> DataFrame:
    """Number all rows by `order_by`, which must have no ties. The result is materialized.

    The sort is range-partitioned across the cluster, and only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_ordinal", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_ordinal, {_INDEX_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    offset_sql = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id_sql}]"
    )
    row_index_sql = f"(_ordinal & {2**_INDEX_BITS - 1}L)"
    return sorted_df.withColumn(
        output_col, expr(f"{offset_sql} + {row_index_sql}")
    ).drop("_ordinal")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the top `limit` rows, or all rows if None, with a leading `position` column.

    `order_by` must have no ties.
    """
    if limit is None:
        return add_row_numbers(df, order_by).select("position", *df.columns)
    # The unpartitioned window processes at most `limit` rows.
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, *df.columns)


def take_first_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the first `limit` rows by `order_by`. If None, skip the sort and return all rows."""
    return df if limit is None else df.orderBy(*order_by).limit(limit)


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "rank",
) -> DataFrame:
    """Number each group's rows from 1, using a global sort instead of a window for skewed data."""
    if detect_hot_groups(df, keys) is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))
    numbered_df = add_row_numbers(df, [*keys, *order_by], output_col)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    ranked_df = join_aggregate(numbered_df, offsets_df, keys).withColumn(
        output_col, expr(f"{output_col} - _start + 1")
    )
    return ranked_df.drop("_start")
