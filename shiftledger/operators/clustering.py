"""Hilbert curve clustering on two keys.

When a table is sorted by one key, each row group spans the full range of the other. In Hilbert
order, a row group with a fraction f of the rows spans about sqrt(f) of each key's range, so min/max
statistics allow data skipping on both keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# 4,096 ranks per key are enough to distinguish 16 million row groups.
CURVE_BITS = 12


def with_hilbert_index(
    df: DataFrame, x_col: str, y_col: str, output_col: str, bits: int = CURVE_BITS
) -> DataFrame:
    """Add each row's Hilbert curve index, computed over the ranks of two integer keys.

    Ranks are approximate quantiles, so sparse, skewed or negative keys also fill the grid evenly.
    """
    percentiles = _array_literal_sql(
        (rank / 2**bits for rank in range(2**bits)), "double"
    )
    quantiles_df = df.selectExpr(
        *(f"percentile_approx({key}, {percentiles})" for key in (x_col, y_col))
    )
    x_bounds, y_bounds = (
        _array_literal_sql(bounds or [0] * 2**bits, "bigint")
        for bounds in quantiles_df.first()
    )
    indexed_df = df.selectExpr("*", "0 AS _x", "0 AS _y", f"0L AS {output_col}")
    steps = [2**bit for bit in reversed(range(bits))]
    # Binary search for the ranks. Like the traversal below, these projections compile to one loop.
    for step in steps:
        indexed_df = indexed_df.selectExpr(
            *df.columns,
            f"_x + IF({x_bounds}[_x + {step}] <= {x_col}, {step}, 0) AS _x",
            f"_y + IF({y_bounds}[_y + {step}] <= {y_col}, {step}, 0) AS _y",
            output_col,
        )
    # Each step appends the quadrant's index and rotates the point into that quadrant's orientation.
    for step in steps:
        is_right = f"_x & {step} != 0"
        is_upper = f"_y & {step} != 0"
        indexed_df = indexed_df.selectExpr(
            *df.columns,
            f"CASE WHEN {is_upper} THEN _x WHEN {is_right} THEN ~_y ELSE _y END AS _x",
            f"CASE WHEN {is_upper} THEN _y WHEN {is_right} THEN ~_x ELSE _x END AS _y",
            f"4 * {output_col} + (IF({is_right}, 3, 0) ^ IF({is_upper}, 1, 0)) AS {output_col}",
        )
    return indexed_df.drop("_x", "_y")


def _array_literal_sql(values: Iterable[float], sql_type: str) -> str:
    """Return SQL for a constant array, encoded as one string to avoid a plan node per value."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{sql_type}>)"
