"""Data quality checks. Rules are derived from the table specs, so they cover any declared table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, expr, lower, shiftright

from shiftledger.model.requests import REQUEST_KINDS, WriteMode, RequestKind
from shiftledger.model.spec import TableSpec
from shiftledger.model.tables import STORED_TABLES, TABLES, WRITE_REQUEST
from shiftledger.operators import constraints
from shiftledger.operators.constraints import Rule
from shiftledger.operators.unions import union_all
from shiftledger.plans.quality.text_keys import (
    extract_business_keys,
    find_duplicate_keys,
)
from shiftledger.sources import Database, Source
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.scratch import scratch_table

_STORED_TABLE_NAMES = tuple(spec.name for spec in STORED_TABLES)
_TABLES_WITH_CHECKS = tuple(spec.name for spec in STORED_TABLES if spec.checks)
_TABLES_WITH_FOREIGN_KEYS = tuple(
    spec.name for spec in STORED_TABLES if spec.foreign_keys
)


def check_rules(
    spark: SparkSession, source: Source, tables: Sequence[str] = _TABLES_WITH_CHECKS
) -> DataFrame:
    """Return stored rows that violate a range or date-order check constraint, one row per violation."""
    db = Database.open(spark, source)
    return union_all(
        constraints.find_violations(
            db[name], constraints.check_constraint_rules(TABLES[name].checks)
        ).selectExpr(
            f"'{name}' AS table_name",
            "subject AS rule",
            f"bigint({TABLES[name].key}) AS row_id",
        )
        for name in tables
    )


def check_stored_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] = _STORED_TABLE_NAMES
) -> DataFrame:
    """Count the stored rows that violate each column-level rule, such as a length limit."""
    db = Database.open(spark, source)
    return union_all(_column_report(db[name], TABLES[name]) for name in tables)


def check_request_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw request arguments that are missing, too long or too large for their target column."""
    target_fields = [field for kind in REQUEST_KINDS for field in kind.targets]
    required_rules = [
        rule for kind in REQUEST_KINDS for rule in _required_argument_rules(kind)
    ]
    feed = Database.open(spark, source)[WRITE_REQUEST.name]
    violations = constraints.find_violations(
        feed, [*required_rules, *constraints.size_rules(target_fields)]
    )
    report = violations.selectExpr(
        "request_id", "kind", "subject AS column_name", "failure AS rule"
    )
    return report.distinct()


def check_foreign_keys(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = _TABLES_WITH_FOREIGN_KEYS,
) -> DataFrame:
    """Return foreign key values that match no stored row or known code. Null values pass."""
    db = Database.open(spark, source)
    return union_all(
        map_concurrently(spark, partial(_find_orphans, db), tables).values()
    )


def check_unique_keys(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = (*_STORED_TABLE_NAMES, WRITE_REQUEST.name),
    exact: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Return rows with a duplicate primary or business key.

    Text is compared lowercased and without trailing spaces, unless `exact` is set. A Spark `collation`
    overrides both modes. Under UNICODE_CI_RTRIM, a composed accent also equals its decomposed form.
    """
    db = Database.open(spark, source)
    if collation or exact:
        collated_text = collate("text", collation or "UTF8_BINARY")
    else:
        collated_text = collate(lower("text"), "UTF8_BINARY_RTRIM")
    duplicate_dfs = list(
        map_concurrently(spark, partial(_find_duplicate_ids, db), tables).values()
    )
    if specs_with_unique_keys := [
        TABLES[name] for name in tables if TABLES[name].unique
    ]:
        duplicate_dfs.append(
            find_duplicate_keys(
                extract_business_keys(db, specs_with_unique_keys), collated_text
            )
        )
    return union_all(duplicate_dfs)


def _column_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    rules = [
        *constraints.not_null_rules(spec.fields),
        *constraints.size_rules(spec.fields),
    ]
    counts_sql = ", ".join(
        f"struct('{rule.subject}', '{rule.failure}', count_if({rule.broken}))"
        for rule in rules
    )
    return df.selectExpr(
        "count(*) AS rows_checked", f"array({counts_sql}) AS counts"
    ).selectExpr(
        f"'{spec.name}' AS table_name",
        "inline(counts) AS (column_name, rule, rows_failing)",
        "rows_checked",
    )


def _required_argument_rules(kind: RequestKind) -> list[Rule]:
    """Build not-null rules for a request kind's required arguments, scoped to requests of that kind."""
    primary_key = kind.table.key
    scope_condition = f"kind = '{kind.name}'"
    required_fields = [field for field in kind.targets if field.default is None]
    if kind.mode is WriteMode.PATCH:
        required_fields = [
            field for field in required_fields if field.name == primary_key
        ]
    elif kind.mode is WriteMode.UPSERT:
        required_fields = [
            field for field in required_fields if field.name != primary_key
        ]
        scope_condition += f" AND {primary_key} IS NULL"
    rules = constraints.not_null_rules(required_fields)
    return [
        replace(rule, broken=f"{scope_condition} AND {rule.broken}") for rule in rules
    ]


def _find_orphans(db: Database, name: str) -> DataFrame:
    spec = TABLES[name]
    df, rules = constraints.resolve_references(db, db[name], spec)
    missing_id_sql = "".join(
        f"IF(subject = '{rule.subject}', {rule.subject}, NULL), " for rule in rules
    )
    return constraints.find_violations(df, rules).selectExpr(
        f"'{name}' AS table_name",
        "subject AS column_name",
        f"{spec.key} AS row_id",
        f"bigint(coalesce({missing_id_sql}NULL)) AS missing_id",
    )


def _find_duplicate_ids(db: Database, name: str) -> DataFrame:
    """Return the primary keys that occur more than once.

    Usually there are none. Bitmaps over blocks of 64 ids confirm that with 1/64 of the shuffle volume.
    """
    spec, df = TABLES[name], db[name]
    duplicate_count = expr(
        f"count(*) - bit_count(bit_or(shiftleft(1L, int({spec.key} & 63))))"
    )
    ids = df.select(spec.key, shiftright(spec.key, 6).alias("block"))
    duplicate_blocks = (
        ids.groupBy("block").agg(duplicate_count.alias("extra")).filter("extra > 0")
    )
    if duplicate_blocks.isEmpty():
        candidate_ids = ids.limit(0)
    else:
        # A scratch table has a known size, so Spark can broadcast the blocks when there are few.
        candidate_ids = ids.join(scratch_table(duplicate_blocks), "block", "left_semi")
    return (
        candidate_ids.groupBy(spec.key)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{spec.key}' AS rule",
            f"bigint({spec.key}) AS row_id",
            "count AS copies",
            f"bigint({spec.key}) AS first_row_id",
        )
    )
