"""Handle validation failures before a write, so that no rollback is needed afterwards."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shiftledger.model import verdicts
from shiftledger.operators.skew import join_aggregate


class FailureMode(Enum):
    """How an invalid row affects the rest of its batch."""

    ABORT = "abort"  # Reject the whole batch.
    QUARANTINE = "quarantine"  # Reject only the invalid row.


def is_successful() -> Column:
    """Return whether a row's `verdict` allows it to be written."""
    return expr(f"verdict IN {verdicts.SUCCESSFUL}")


def apply_failure_mode(
    validated_df: DataFrame,
    mode: FailureMode,
    batch: Sequence[str] = (),
    fatal: Column | None = None,
) -> DataFrame:
    """In abort mode, mark the valid rows of any batch containing a fatal row as rolled_back.

    Without `batch` columns, all rows form a single batch. By default every rejected row is fatal.
    """
    if mode is FailureMode.QUARANTINE:
        return validated_df
    fatal_df = validated_df.filter(~is_successful() if fatal is None else fatal)
    if batch:
        aborted_batches_df = fatal_df.selectExpr(*batch, "true AS _aborted").distinct()
        flagged_df = join_aggregate(validated_df, aborted_batches_df, batch)
    else:
        flagged_df = validated_df.withColumn("_aborted", lit(not fatal_df.isEmpty()))
    verdict = when(col("_aborted") & is_successful(), verdicts.ROLLED_BACK)
    return flagged_df.withColumn("verdict", coalesce(verdict, "verdict")).drop(
        "_aborted"
    )
