"""Collation-aware detection of duplicate business keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, lit, min_by, struct

from shiftledger.model.spec import TableSpec
from shiftledger.model.tables import STORED_TABLES
from shiftledger.operators.skew import join_aggregate
from shiftledger.operators.unions import union_all
from shiftledger.sources import Database, Source, scratch_table

# Strictest first: exact match, then cumulatively ignoring trailing spaces, case, Unicode form, accents.
COLLATIONS_BY_STRICTNESS = (
    "UTF8_BINARY",
    "UTF8_BINARY_RTRIM",
    "UTF8_LCASE_RTRIM",
    "UNICODE_CI_RTRIM",
    "UNICODE_CI_AI_RTRIM",
)

_ROW_KEY = ["table_name", "rule", "row_id"]


def collation_conflicts(
    spark: SparkSession,
    source: Source,
    collations: Sequence[str] = COLLATIONS_BY_STRICTNESS,
) -> DataFrame:
    """Return rows whose business key collides under any of `collations`, with the first such collation.

    This shows what must be cleaned up before switching to a looser collation. Any Spark collation
    is supported, such as hu_CI. Counts apply to the collation reported in each row.
    """
    keys = scratch_table(
        extract_business_keys(Database.open(spark, source), STORED_TABLES)
    )
    conflicts = union_all(
        find_duplicate_keys(keys, collate("text", collation)).withColumns(
            {"collation": lit(collation), "place": lit(index)}
        )
        for index, collation in enumerate(collations)
    )
    first_conflict = min_by(
        struct("collation", "copies", "first_row_id"), "place"
    ).alias("first")
    return conflicts.groupBy(*_ROW_KEY).agg(first_conflict).select(*_ROW_KEY, "first.*")


def extract_business_keys(db: Database, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row per stored row and unique key, with the key value split into `numbers` and `text`."""
    return union_all(
        _select_key_values(db[spec.name], spec, key)
        for spec in specs
        for key in spec.unique
    )


def find_duplicate_keys(keys: DataFrame, collated_text: Column) -> DataFrame:
    """Return the duplicates among keys from `extract_business_keys`, comparing text by `collated_text`."""
    exact_match_columns = ["table_name", "rule", "numbers"]
    collated_keys = keys.withColumn("text", collated_text)
    duplicate_counts = (
        collated_keys.groupBy(*exact_match_columns, "text")
        .agg(count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .filter("copies > 1")
    )
    duplicates = join_aggregate(
        collated_keys,
        duplicate_counts,
        [*exact_match_columns, "text"],
        "inner",
        hashed=exact_match_columns,
    )
    return duplicates.select(*_ROW_KEY, "copies", "first_row_id")


def _select_key_values(
    df: DataFrame, spec: TableSpec, key_columns: Sequence[str]
) -> DataFrame:
    (text_column,) = [name for name in key_columns if spec[name].type == "string"] or [
        "''"
    ]
    return df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"'{','.join(key_columns)}' AS rule",
        f"bigint({spec.key}) AS row_id",
        f"CAST(array({', '.join(name for name in key_columns if name != text_column)}) AS array<bigint>) AS numbers",
        f"{text_column} AS text",
    )
