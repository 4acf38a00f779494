"""Key lookups skip most non-matching rows, and bucketed lines join without a shuffle."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import duckdb
import pytest

from shiftledger.model.tables import TABLES
from shiftledger.operators.clustering import with_hilbert_index
from shiftledger.plans.operations.lookups import serve_key_lookups, timesheet_totals
from shiftledger.sources import Database
from shiftledger.sources.keyed_store import LAYOUTS, KeyedStore
from tests.support.exports import fill_defaults, write_export
from tests.support.frames import to_multiset
from tests.support.scans import get_executed_plan, sum_scan_metric
from tests.support.stops import stopped_before

N_ROWS = 20_000
LOOKUPS = [
    (table, key) for table, layout in LAYOUTS.items() for key in layout.lookup_keys
]


@pytest.fixture(scope="module")
def tables():
    """Generate independent, sparse keys: a third of the rows hold 1, and a few a rare status."""
    rng = random.Random(0)

    def random_value(key):
        if key.endswith("status_id"):
            return 9 if rng.random() < 0.001 else rng.randint(1, 4)
        return 1 if rng.random() < 1 / 3 else rng.randrange(-4000, 4000) ** 3

    def random_row(layout):
        start = date(2025, 1, 1) + timedelta(rng.randrange(300))
        period = {"period_start": start, "period_end": start + timedelta(13)}
        return {key: random_value(key) for key in layout.lookup_keys} | period

    return {
        name: fill_defaults(name, [random_row(LAYOUTS[name]) for _ in range(N_ROWS)])
        for name in LAYOUTS
    }


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    source = write_export(tmp_path_factory.mktemp("keys"), tables)
    output = tmp_path_factory.mktemp("it's")
    with stopped_before("job_assignment"):
        serve_key_lookups(spark, source, output, group_rows=200)
    serve_key_lookups(spark, source, output, group_rows=200)
    # Simulate a new session by dropping the bucketed tables from the catalog. Their files remain.
    for table in (
        spark.sql("SHOW TABLES LIKE 'timesheet_*'").filter("NOT isTemporary").collect()
    ):
        spark.sql(f"DROP TABLE {table.tableName}")
    return output


def rows_to_multiset(table, rows):
    return Counter(tuple(row[name] for name in TABLES[table].columns) for row in rows)


def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark):
    grid_df = spark.range(256).selectExpr("(id div 16) * 1000 AS x", "id % 16 - 5 AS y")
    # Underweight the lowest cell so that each quantile falls just inside a grid row or column.
    weighted_df = (
        grid_df.union(grid_df).filter("x > 0 OR y > -5").union(grid_df.limit(1))
    )
    cells = sorted(
        set(
            to_multiset(
                with_hilbert_index(weighted_df, "x", "y", "place", bits=4),
                "place",
                "x",
                "y",
            )
        )
    )
    assert [index for index, _, _ in cells] == list(range(256))
    assert {
        abs(a[1] - b[1]) // 1000 + abs(a[2] - b[2]) for a, b in pairwise(cells)
    } == {1}


@pytest.mark.parametrize(("table", "key"), LOOKUPS)
def test_lookup_returns_matching_rows_and_skips_most_others(
    spark, tables, folder, table, key
):
    store = KeyedStore.open(spark, folder)
    counts = Counter(row[key] for row in tables[table])
    rarest_value = counts.most_common()[-1][0]
    for value in (rarest_value, 1, 5, 2**40):
        matched_df = store.lookup(table, key, value)
        assert to_multiset(matched_df) == rows_to_multiset(
            table, (row for row in tables[table] if row[key] == value)
        )
        assert (
            sum_scan_metric(matched_df, "numOutputRows")
            <= 2 * counts[value] + N_ROWS // 20
        )


def test_tables_round_trip_unchanged(spark, tables, folder):
    store = KeyedStore.open(spark, folder)
    for name, rows in tables.items():
        Database.open(spark, folder).require_declared_schema(name)
        assert rows_to_multiset(
            name, store[name].toArrow().to_pylist()
        ) == rows_to_multiset(name, rows)


def test_key_column_chunks_have_bloom_filter_or_dictionary_encoding(folder):
    chunks = duckdb.execute(
        "SELECT bloom_filter_offset IS NOT NULL, encodings LIKE '%DICTIONARY%' "
        "FROM parquet_metadata(?) WHERE path_in_schema = 'person_id'",
        [f"{folder}/employee/*.parquet"],
    ).fetchall()
    assert all(map(any, chunks)) and any(has_filter for has_filter, _ in chunks)


@pytest.mark.parametrize(
    ("table", "key"), [key for key in LOOKUPS if LAYOUTS[key[0]].has_period]
)
def test_period_filter_reduces_rows_scanned_for_hot_key(
    spark, tables, folder, table, key
):
    store = KeyedStore.open(spark, folder)
    day = date(2025, 5, 5)
    filtered_df = store.lookup(table, key, 1, period=(day, day))
    unfiltered_df = store.lookup(table, key, 1)
    rows = (
        row for row in tables[table] if row["period_start"] <= day <= row["period_end"]
    )
    assert to_multiset(filtered_df) == rows_to_multiset(
        table, (row for row in rows if row[key] == 1)
    )
    assert unfiltered_df.collect()
    assert sum_scan_metric(filtered_df, "numOutputRows") < 0.7 * sum_scan_metric(
        unfiltered_df, "numOutputRows"
    )


def test_unsupported_key_and_missing_store_raise(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="order_id, employee_id"):
        KeyedStore.open(spark, folder).lookup(
            "job_assignment", "assignment_status_id", 1
        )
    with pytest.raises(FileNotFoundError):
        KeyedStore.open(spark, tmp_path)


def test_bucketed_join_of_lines_and_timesheets_avoids_shuffle(
    scattered_session, tables, folder
):
    totals_df = timesheet_totals(scattered_session(), folder)
    counts = Counter(line["timesheet_id"] for line in tables["timesheet_line"])
    assert {row.timesheet_id: row.line_count for row in totals_df.collect()} == {
        header["timesheet_id"]: counts[header["timesheet_id"]]
        for header in tables["timesheet"]
    }
    assert "SortMergeJoin" in get_executed_plan(
        totals_df
    ) and "Exchange" not in get_executed_plan(totals_df)


def test_bucket_count_depends_on_row_count_not_compressed_size(spark, export, output):
    lines = [{"timesheet_id": timesheet_id} for timesheet_id in range(1, 1001)] * 3
    source = export(timesheet=[{}] * 1000, timesheet_line=lines)
    totals_df = timesheet_totals(spark, source, output, bucket_rows=200)
    assert to_multiset(totals_df, "line_count", "total_hours") == {(3, 3): 1000}
    part_files = output.glob("timesheet_line/*.parquet")
    assert len({path.name.rpartition("_")[2] for path in part_files}) == 20
