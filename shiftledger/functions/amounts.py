"""Exact decimal arithmetic for hours, money and percentages. Rounding is half away from zero."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

HOURS_TOTAL_TYPE = "decimal(15,2)"
WEIGHTED_TOTAL_TYPE = "decimal(22,5)"
MONEY_TOTAL_TYPE = "decimal(31,2)"


def weighted_hours(pay_types: Mapping[int, Mapping]) -> Column:
    """Return a line's hours times its pay type multiplier, or null for an unknown pay type.

    With typical multipliers every product fits in precision 8, which lets Spark sum them as longs.
    """
    multipliers = {key: row["multiplier"] for key, row in pay_types.items()}
    cases = " ".join(
        f"WHEN {key} THEN {factor:.3f}" for key, factor in multipliers.items()
    )
    is_narrow = all(
        factor < 10 and factor == round(factor, 2) for factor in multipliers.values()
    )
    decimal_type = "decimal(8,4)" if is_narrow else "decimal(11,5)"
    return expr(f"CAST(hours * CASE pay_type_id {cases} END AS {decimal_type})")


def total(amount: Column | str, sql_type: str) -> Column:
    """Return the sum cast to `sql_type`, or null if the group has no non-null values."""
    return F.sum(amount).cast(sql_type)


def sum_or_zero(amount: Column | str, sql_type: str) -> Column:
    """Return the sum cast to `sql_type`, or 0 if the group has no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(sql_type)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def percentage(part: str, whole: str) -> Column:
    """Return 100 * part / whole as decimal(6,2): 0 if `whole` is 0, and null on overflow."""
    percent_sql = f"CAST({part} AS decimal(19,0)) * 100 / {whole}"
    return expr(
        f"try_cast(IF({whole} = 0, 0, round({percent_sql}, 2)) AS decimal(6,2))"
    )
