"""Code list lookups as column expressions. The lists are small enough to inline without a join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from shiftledger.model.codes import CODE_LISTS
from shiftledger.model.tables import TABLES

MAX_CODES = 1000


class CodeList:
    """An in-memory lookup table keyed by id. Expressions read the column named after its key."""

    def __init__(self, name: str, rows: Iterable[Mapping[str, Any]]) -> None:
        self.spec = TABLES[name]
        self.rows = dict(
            sorted({row[self.spec.key]: dict(row) for row in rows}.items())
        )
        if len(self.rows) > MAX_CODES:
            raise ValueError(f"{name} has more than {MAX_CODES} codes.")

    @classmethod
    def starting(cls, name: str) -> CodeList:
        """Return the default code list, used by databases that have never modified it."""
        spec = TABLES[name]
        defaults = {column.name: column.default for column in spec.fields}
        entries = (
            (code_id, *entry) for code_id, entry in enumerate(CODE_LISTS[name], start=1)
        )
        return cls(
            name, (defaults | dict(zip(spec.columns, entry)) for entry in entries)
        )

    def is_known(self) -> Column:
        """Return a predicate that checks whether the id is in the code list."""
        return expr(self.is_known_sql())

    def is_known_sql(self) -> str:
        """Return the `is_known` predicate as a SQL string."""
        return f"{self.spec.key} IN ({', '.join(map(str, self.rows))})"

    def value(self, column: str) -> Column:
        """Look up `column` by id, returning null for an unknown id."""
        cases = (
            when(col(self.spec.key) == code_id, row[column])
            for code_id, row in self.rows.items()
        )
        return coalesce(*cases)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the code list as a DataFrame."""
        return spark.createDataFrame(
            pa.Table.from_pylist(list(self.rows.values())), self.spec.ddl
        )
