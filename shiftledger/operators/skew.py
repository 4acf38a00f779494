"""Helpers for data skew: hot key detection and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

GROUP_LIMIT_SETTING = "spark.shiftledger.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
MAX_LISTED_GROUPS = 1000
# Enough to estimate the size of a group at the limit to within about 5%.
SAMPLE_ROWS_AT_LIMIT = 400
# Salted keys are hash-partitioned, so an even load takes several salts per partition.
SALTS_PER_PARTITION = 4


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may process before it is split."""
    return max(2, int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the groups above the row limit, or None if there are none.

    If there are too many hot groups to list, the predicate matches all groups.
    """
    hashes = _find_hot_key_hashes(df, keys)
    if len(hashes) == MAX_LISTED_GROUPS:
        return lit(True)
    return _key_hash_in(keys, hashes) if hashes else None


class SaltedKey:
    """Salted joins on a large table's foreign key, spreading its hot values across all partitions.

    On the right side, only the rows for those values are replicated. Only the hottest values are
    salted; adaptive query execution (AQE) handles any remaining skew.
    """

    def __init__(self, table: DataFrame, key: str, id_col: str) -> None:
        self._key = key
        self._identity = id_col
        self._hashes = _find_hot_key_hashes(table, [key])

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join `left_df`, which holds rows of the large table, to `right_df`."""
        keys = [self._key, *also_on]
        if not self._hashes:
            return left_df.join(right_df, keys, how)
        hot_key_salts = SALTS_PER_PARTITION * get_shuffle_partitions(
            left_df.sparkSession
        )
        num_salts = when(
            _key_hash_in([self._key], self._hashes), hot_key_salts
        ).otherwise(1)
        salted_df = left_df.withColumn("_salt", pmod(F.hash(self._identity), num_salts))
        replicated_df = right_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hashed: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, using null-safe equality.

    AQE splits a skewed join only if both sides come directly from a shuffle, which an aggregate on
    the join key does not. Adding the key's hash to the join condition forces that shuffle.
    Strings that are equal under a collation hash differently, so with collated keys `hashed` must
    list only the other keys.
    """
    right_keys = [f"_summary_{key}" for key in keys]
    key_conditions = [
        f"{key} <=> {right_key}" for key, right_key in zip(keys, right_keys)
    ]
    left_cols, right_cols = (
        ", ".join(prefix + key for key in hashed or keys)
        for prefix in ("", "_summary_")
    )
    hash_condition = f"xxhash64({left_cols}) = xxhash64({right_cols})"
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    lookup_df = aggregate_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(lookup_df, condition, how).drop(*right_keys)


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of the largest groups above the row limit.

    Sizes are estimated from a sample, since they only affect partitioning and never the result.
    """
    limit = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS_AT_LIMIT / limit)
    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    hot_keys_df = counts_df.filter(f"count > {limit * fraction}").orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot_keys_df.take(MAX_LISTED_GROUPS)]


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
