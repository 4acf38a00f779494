"""Helpers for collecting small DataFrames into Python structures for assertions."""

from collections import Counter

from shiftledger.sources import Database


def to_multiset(df, *columns):
    """Collect all or selected columns into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def index_by_key(df):
    """Collect rows as dictionaries keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: row.asDict() for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def table(spark, database_dir, table_name):
    """Read a table from a database directory and return its rows keyed by primary key."""
    return index_by_key(Database.open(spark, database_dir)[table_name])


def get_added_rows(spark, before_dir, after_dir, table_name):
    """Return the rows inserted between two snapshots, asserting that existing rows are unchanged."""
    old_rows = table(spark, before_dir, table_name)
    new_rows = table(spark, after_dir, table_name)
    assert {key: new_rows[key] for key in old_rows} == old_rows
    return [new_rows[key] for key in sorted(new_rows.keys() - old_rows.keys())]


def overlap(left, right):
    """Return whether the inclusive date ranges of two rows overlap."""
    return (
        left["start_date"] <= right["end_date"]
        and right["start_date"] <= left["end_date"]
    )
