"""Helpers for reading and writing small Parquet tables without Spark."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shiftledger.model.tables import STORED_TABLES, TABLES, WRITE_REQUEST

EXPORTED_TABLES = [spec.name for spec in (*STORED_TABLES, WRITE_REQUEST)]

# Maps each SQL type to its Arrow type and the default for non-nullable columns that a test omits.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "smallint": (pa.int16(), 1),
    "string": (pa.string(), "text"),
    "binary": (pa.binary(), b""),
    "boolean": (pa.bool_(), True),
    "date": (pa.date32(), date(2025, 1, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2025, 1, 1)),
}


def _get_type_and_default(field):
    if field.type.startswith("decimal"):
        precision, scale = field.type.removeprefix("decimal").strip("()").split(",")
        return pa.decimal128(int(precision), int(scale)), Decimal(1)
    return _TYPES[field.type]


def fill_defaults(table_name, rows):
    """Fill missing columns with defaults. A missing primary key defaults to the 1-based row number."""
    spec = TABLES[table_name]
    defaults = {
        f.name: None if f.nullable else _get_type_and_default(f)[1] for f in spec.fields
    }
    return [
        defaults | {spec.key: row_number} | row
        for row_number, row in enumerate(rows, start=1)
    ]


def _to_arrow_table(table_name, rows):
    schema = pa.schema(
        [(f.name, _get_type_and_default(f)[0]) for f in TABLES[table_name].fields]
    )
    return pa.Table.from_pylist(fill_defaults(table_name, rows), schema)


def add_file(export_dir, table_name, rows):
    """Append a Parquet part file to an exported table and return its path."""
    table_dir = Path(export_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return path


def write_export(export_dir, tables):
    """Write a full database export. Tables missing from `tables` are written empty."""
    for table_name in {*EXPORTED_TABLES, *tables}:
        add_file(export_dir, table_name, tables.get(table_name, []))
    return export_dir


def read_rows(path):
    """Read a Parquet file or directory into a list of dictionaries."""
    return pq.read_table(path).to_pylist()


def run_sql(export_dir, sql):
    """Run a DuckDB query against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in EXPORTED_TABLES:
            path = Path(export_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
        followups_path = Path(export_dir) / "followup_request.parquet"
        followups_table = (
            pq.read_table(followups_path)
            if followups_path.exists()
            else _to_arrow_table("followup_request", [])
        )
        connection.register("followup_request", followups_table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
