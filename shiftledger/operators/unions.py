"""Helpers for combining multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Each input must be free of duplicates."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in `label_col` and its `row_count`."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_col}", "count(*) AS row_count")
        for name, df in dfs.items()
    )


def row_counts_wide(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after it."""
    count_exprs = (f"sum(IF(frame = '{name}', row_count, 0)) AS {name}" for name in dfs)
    return row_counts(dfs, "frame").selectExpr(*count_exprs)
