"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from shiftledger.functions.privacy import seeded_hash
from shiftledger.operators.numbering import rank_within_groups
from shiftledger.operators.skew import join_aggregate


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group, or from all rows if `keys` is empty.

    Selects the rows with the lowest seeded hash of `id_col`, so the sample is independent of row
    order and of other groups. Adds a `candidates` column with the size of the group.
    """
    if sample_size < 1:
        raise ValueError(f"A sample needs at least one row, not {sample_size}.")
    sort_keys = [seeded_hash(id_col, seed, "sample"), col(id_col)]
    group_size = count("*").alias("candidates")
    if not keys:
        return (
            df.orderBy(*sort_keys)
            .limit(sample_size)
            .selectExpr("*", f"{df.count()}L AS candidates")
        )
    if sample_size == 1:
        sampled_row = min_by(struct(*df.columns), struct(*sort_keys)).alias("winner")
        return (
            df.groupBy(*keys)
            .agg(sampled_row, group_size)
            .select("winner.*", "candidates")
        )
    sampled_df = (
        rank_within_groups(df, keys, sort_keys, "_rank")
        .filter(f"_rank <= {sample_size}")
        .drop("_rank")
    )
    return join_aggregate(sampled_df, df.groupBy(*keys).agg(group_size), keys)
