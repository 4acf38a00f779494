"""Write-audit-publish: release a copy of the database only if it passes the data quality gate."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shiftledger.model.tables import STORED_TABLES, TABLES
from shiftledger.operators.constraints import resolve_references, row_rules
from shiftledger.operators.measured_write import (
    WriteMetrics,
    measure,
    write_with_metrics,
)
from shiftledger.sources import JobRun, Output, Source
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.job_run import repartition_for_write


class QualityGateError(RuntimeError):
    """Raised when too many rows violate a rule and nothing is published."""


def release_database(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    max_bad_share: float = 0.01,
    grace_rows: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Stage all stored tables and publish them unless any rule exceeds its failure threshold.

    Violations of each column, range and foreign key rule are counted during the write. A rule
    tolerates failures in up to `max_bad_share` of the rows, or up to `grace_rows` in a small table.
    If any rule fails, the output is not committed and a `strict` run raises `QualityGateError`.
    The counts are always written to `gate`, and are returned with one row per table and rule.
    """
    thresholds = {"max_bad_share": max_bad_share, "grace_rows": grace_rows}
    run = JobRun.start(spark, "release_database", source, output, **thresholds)
    table_metrics = map_concurrently(
        spark, partial(_stage_table, run), [spec.name for spec in STORED_TABLES]
    )
    failed_rules = [
        (table, rule)
        for table, metrics in table_metrics.items()
        for rule in metrics.breaches(max_bad_share, grace_rows)
    ]
    rule_results = [
        {
            "table_name": table,
            "rule": rule,
            "rows_written": metrics.rows,
            "rows_failing": failure_count,
            "passed": (table, rule) not in failed_rules,
            "published": not failed_rules,
        }
        for table, metrics in table_metrics.items()
        for rule, failure_count in metrics.failing.items()
    ]
    report = run.write(
        "gate", spark.createDataFrame(pa.Table.from_pylist(rule_results)).coalesce(1)
    )
    if not failed_rules:
        run.relocate({table: [run.path(f"staged/{table}")] for table in table_metrics})
        run.commit()
    elif strict:
        raise QualityGateError(
            f"Too many rows break {', '.join(map(' '.join, failed_rules))}."
        )
    return report


def _stage_table(run: JobRun, table: str) -> WriteMetrics:
    spec = TABLES[table]
    source_df = run.db[table]
    staging_path = f"staged/{table}"
    flagged_df, foreign_key_rules = resolve_references(run.db, source_df, spec)
    rules = [*row_rules(spec, spec.columns), *foreign_key_rules]
    if run.is_written(staging_path):
        return measure(flagged_df, rules)
    return write_with_metrics(
        repartition_for_write(table, flagged_df),
        rules,
        lambda df: run.write_table(
            staging_path, table, df.select(*source_df.columns), is_spread=True
        ),
    )
