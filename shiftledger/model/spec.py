"""Classes for declaring table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto


class RuntimeDefault(Enum):
    """A column default resolved from the run context."""

    NOW = auto()
    ACTOR = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. `type` is a Spark SQL type; `references` is a foreign key's parent table."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    default: bool | int | RuntimeDefault | None = None
    references: str | None = None


@dataclass(frozen=True)
class Check:
    """A SQL check constraint on `columns`. Rows fail only if the predicate is false; null passes."""

    name: str
    columns: tuple[str, ...]
    predicate: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. The first field is the primary key.

    `computed` maps derived columns to their SQL expressions. `sort_by` is the sort order within each
    file, which enables row group pruning via Parquet statistics for the most common lookups.
    """

    name: str
    layer: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns, in order."""
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        """The stored columns as a DDL schema string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [column for column in self.fields if column.references]

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]
