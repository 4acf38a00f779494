"""Load an export, enforcing check and foreign key constraints, and export the database."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from shiftledger.functions.dates import month_start
from shiftledger.model.codes import CODE_LISTS
from shiftledger.model.tables import FEEDS, STORED_TABLES, TABLES, TIMESHEET_LINE
from shiftledger.operators.constraints import (
    broken_rules,
    check_constraint_rules,
    resolve_references,
)
from shiftledger.operators.unions import row_counts, union_all
from shiftledger.plans.operations.views import register_views
from shiftledger.plans.requests import filter_undecided
from shiftledger.sources import Database, JobRun, Output, Source, files
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.database import QUARANTINE_REASON


def load_database(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load all tables, quarantine invalid rows and register SQL views; return counts per table.

    A schema mismatch in any table fails the load before anything is written. Each table is written
    once, partitioned into `outcome=loaded`, `outcome=broke_check` and `outcome=lost_parent`.
    Quarantine cascades: rows that reference a quarantined row are quarantined too.
    """
    db = Database.open(spark, source)
    map_concurrently(
        spark, db.require_declared_schema, [spec.name for spec in STORED_TABLES]
    )
    run = JobRun.start(spark, "load_database", db, output)
    run.write_all({name: db[name].coalesce(1) for name in CODE_LISTS})
    written_tables: dict[str, DataFrame] = {}
    for table_names in _tables_by_dependency_level():
        written_tables |= map_concurrently(
            spark, partial(_load_table, run), table_names
        )
        run.relocate({name: _loaded_folders(run, name) for name in table_names})
    run.commit()
    register_views(spark, run.db)
    return union_all(_tally(name, df) for name, df in written_tables.items())


def export_database(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export all tables to a self-contained folder, each sorted by its most common lookup keys.

    A job's output references the folders of earlier snapshots; after an export those can be
    retired. Already processed requests, and the personal data in them, are not exported. Returns
    the number of rows written for each stored table.
    """
    run = JobRun.start(spark, "export_database", source, output)

    def export_table(name: str) -> DataFrame:
        spec = TABLES[name]
        df = filter_undecided(run.db, run.db[name]) if spec in FEEDS else run.db[name]
        month_sort_key = [month_start("work_date")] if spec is TIMESHEET_LINE else []
        sorted_df = df.orderBy(*month_sort_key, *spec.sort_by, spec.key)
        return run.write_table(f"{name}.parquet", name, sorted_df, is_spread=True)

    written_tables = map_concurrently(
        spark, export_table, [name for name in TABLES if name in run.db]
    )
    return row_counts(
        {spec.name: written_tables[spec.name] for spec in STORED_TABLES}, "table_name"
    )


def _tables_by_dependency_level() -> Iterator[tuple[str, ...]]:
    """Yield groups of stored tables in topological order; each references only earlier groups."""
    dependencies = {
        spec.name: {field.references for field in spec.foreign_keys} - set(CODE_LISTS)
        for spec in STORED_TABLES
    }
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def _load_table(run: JobRun, name: str) -> DataFrame:
    spec = TABLES[name]
    check_rules = check_constraint_rules(spec.checks)
    df, foreign_key_rules = resolve_references(run.db, run.db[name], spec)
    outcome = (
        when(broken_rules(check_rules) != "", "broke_check")
        .when(broken_rules(foreign_key_rules) != "", "lost_parent")
        .otherwise("loaded")
    )
    classified_df = df.select(
        *run.db[name].columns,
        broken_rules([*check_rules, *foreign_key_rules]).alias(QUARANTINE_REASON),
        outcome.alias("outcome"),
    )
    return run.write_table(name, name, classified_df, "outcome")


def _loaded_folders(run: JobRun, name: str) -> list[str]:
    folder = run.path(f"{name}/outcome=loaded")
    return [folder] if files.exists(run.spark, folder) else []


def _tally(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS rows_read",
        "count_if(outcome = 'loaded') AS rows_loaded",
        "count_if(outcome = 'broke_check') AS broke_check",
        "count_if(outcome = 'lost_parent') AS lost_parent",
    )
