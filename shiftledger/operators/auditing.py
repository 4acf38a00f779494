"""Build change log entries from before and after row images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from shiftledger.functions.images import AuditImageFormat


def filter_log_by_table(log_df: DataFrame, image_format: AuditImageFormat) -> DataFrame:
    """Return the change log entries for a single table."""
    return log_df.filter(
        f"schema_name = '{image_format.table.layer}' AND table_name = '{image_format.logged_name}'"
    )


def action_type() -> Column:
    """Return INSERT if the `before` image is null, DELETE if `after` is null, else UPDATE."""
    return expr(
        "CASE WHEN before IS NULL THEN 'INSERT' WHEN after IS NULL THEN 'DELETE' ELSE 'UPDATE' END"
    )


def build_change_entries(
    changes_df: DataFrame, image_format: AuditImageFormat
) -> DataFrame:
    """Convert the `before` and `after` structs into log entry columns plus `changed_fields`.

    Either struct may be omitted for insert-only or delete-only input. Entry columns already in
    `changes_df` are preserved. This is a projection, so it also works on streaming DataFrames.
    """
    for side, other_side in (("before", "after"), ("after", "before")):
        if side not in changes_df.columns:
            changes_df = changes_df.withColumn(
                side, lit(None).cast(changes_df.schema[other_side].dataType)
            )
    key = image_format.table.key
    entry_cols = {
        "schema_name": lit(image_format.table.layer),
        "table_name": lit(image_format.logged_name),
        "action_type": action_type(),
        "key_value": image_format.key_value(coalesce(f"after.{key}", f"before.{key}")),
        "changed_fields": image_format.changed_fields("before", "after"),
        "old_data": image_format.to_json("before"),
        "new_data": image_format.to_json("after"),
    }
    missing_cols = {
        name: value
        for name, value in entry_cols.items()
        if name not in changes_df.columns
    }
    return changes_df.withColumns(missing_cols).drop("before", "after")


def keyed_images(df: DataFrame, image_format: AuditImageFormat, side: str) -> DataFrame:
    """Project each row to its `key_value` and a row image struct named by `side`."""
    return df.select(
        image_format.key_value(image_format.table.key).alias("key_value"),
        image_format.of_row().alias(side),
    )


def diff_images(
    before_df: DataFrame,
    after_df: DataFrame,
    image_format: AuditImageFormat,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Diff two `keyed_images` results into one log entry per key, or only per changed key."""
    joined_df = before_df.join(after_df, "key_value", "full")
    return build_change_entries(
        joined_df.filter("NOT before <=> after") if skip_unchanged else joined_df,
        image_format,
    )
