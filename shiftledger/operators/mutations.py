"""Insert, update and delete for immutable tables. Each operation returns the rows to write."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from shiftledger.functions.dates import timestamp_literal
from shiftledger.model.context import RunContext
from shiftledger.model.spec import Field, RuntimeDefault, TableSpec
from shiftledger.model.tables import MODIFIED_AT, STORED_TABLES
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.sources import Database, materialize


def apply_defaults(
    df: DataFrame, spec: TableSpec, context: RunContext | None = None
) -> DataFrame:
    """Conform rows to a table's schema, filling in defaults and computed columns.

    Defaults apply only to missing columns, not to explicit nulls. `context` is required only if a
    missing column defaults to the current time or actor.
    """
    input_cols = set(df.columns)
    defaults = {
        f.name: _default_value(f, context)
        for f in spec.fields
        if f.name not in input_cols
    }
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in spec.fields
    )
    computed_cols = {name: expr(sql) for name, sql in spec.computed.items()}
    return df.withColumns(defaults).selectExpr(*cast_exprs).withColumns(computed_cols)


def insert_rows(
    db: Database,
    spec: TableSpec,
    df: DataFrame,
    order_by: list[str],
    context: RunContext | None = None,
) -> DataFrame:
    """Return the rows to append, with defaults and sequential ids after the table's highest id."""
    numbered_df = add_row_numbers(
        df, order_by, spec.key, first=db.highest_id(spec.name) + 1
    )
    return apply_defaults(numbered_df, spec, context)


@dataclass(frozen=True)
class Update:
    """The full table after an update, and the affected rows as `before` and `after` structs."""

    table: DataFrame
    touched: DataFrame


def update_rows(
    target_df: DataFrame,
    spec: TableSpec,
    changes_df: DataFrame,
    context: RunContext | None = None,
) -> Update:
    """Update the target rows matched by key, overwriting the columns present in `changes_df`.

    If `context` is given, matched rows get its timestamp as `modified_at`, even if no value
    changes. Duplicate keys in `changes_df` fail the job, as the result would be nondeterministic.
    """
    if context is not None and MODIFIED_AT in spec.fields:
        changes_df = changes_df.withColumn(
            MODIFIED_AT.name, timestamp_literal(context.now)
        )
    update_cols = [name for name in changes_df.columns if name != spec.key]
    duplicate_error_sql = (
        f"raise_error(concat('Several changes for {spec.key} ', {spec.key}))"
    )
    new_values_sql = f"first(struct({', '.join(update_cols)}))"
    updates_df = changes_df.groupBy(spec.key).agg(
        expr(f"IF(count(*) > 1, {duplicate_error_sql}, {new_values_sql})").alias("_new")
    )
    after_exprs = [
        (
            f"IF(_new IS NULL, {name}, CAST(_new.{name} AS {spec[name].type})) AS {name}"
            if name in update_cols
            else name
        )
        for name in spec.columns
    ]
    return Update(
        table=apply_defaults(
            target_df.join(updates_df, spec.key, "left").selectExpr(*after_exprs), spec
        ),
        touched=target_df.join(updates_df, spec.key).selectExpr(
            spec.key,
            f"struct({', '.join(spec.columns)}) AS before",
            f"struct({', '.join(after_exprs)}) AS after",
        ),
    )


def child_tables(spec: TableSpec) -> list[str]:
    """Return the names of the tables with a foreign key to this one."""
    return [
        child.name
        for child in STORED_TABLES
        if any(field.references == spec.name for field in child.foreign_keys)
    ]


def count_references(db: Database, spec: TableSpec) -> DataFrame:
    """Count the child rows for each referenced key, in one column named after each child table."""
    children = child_tables(spec)
    references_df = reduce(
        DataFrame.unionByName,
        (
            db[child].selectExpr(spec.key, f"{i} AS child")
            for i, child in enumerate(children)
        ),
    )
    counts = (
        expr(f"count_if(child = {i})").alias(child) for i, child in enumerate(children)
    )
    return references_df.dropna().groupBy(spec.key).agg(*counts)


@dataclass(frozen=True)
class DeleteResult:
    """The full table after a delete, the deleted rows, and the rows blocked by foreign keys."""

    table: DataFrame
    deleted: DataFrame
    blocked: DataFrame


def delete_rows(db: Database, spec: TableSpec, keys_df: DataFrame) -> DeleteResult:
    """Delete the rows with the given keys unless they are referenced. Deletes do not cascade.

    Blocked rows include the number of referencing rows in each child table.
    """
    target_df = db[spec.name]
    matched_df = target_df.join(
        keys_df.select(spec.key).distinct(), spec.key, "left_semi"
    )
    ref_counts_df = materialize(
        matched_df.join(count_references(db, spec), spec.key, "left")
    )
    is_unreferenced = isnull(child_tables(spec)[0])
    deleted_df = ref_counts_df.filter(is_unreferenced).select(*target_df.columns)
    return DeleteResult(
        target_df.join(deleted_df, spec.key, "left_anti"),
        deleted_df,
        ref_counts_df.filter(~is_unreferenced),
    )


def _default_value(field: Field, context: RunContext | None) -> Column:
    if isinstance(field.default, RuntimeDefault):
        if context is None:
            raise ValueError(
                f"{field.name} is omitted, so a run context must supply it."
            )
        if field.default is RuntimeDefault.NOW:
            return timestamp_literal(context.now)
        return lit(context.actor)
    if field.default is None and not field.nullable:
        raise ValueError(f"{field.name} is required and has no default.")
    return lit(field.default)
