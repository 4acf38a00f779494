"""Serialization and parsing of row images, the JSON row snapshots stored in the audit trail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    substring_index,
    when,
)

from shiftledger.model.spec import Field, RuntimeDefault, TableSpec
from shiftledger.model.tables import JOB_ORDER

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def to_json_field_name(column: str) -> str:
    """Convert a column name to its PascalCase JSON field name, e.g. order_id to OrderId."""
    return column.title().replace("_", "")


@dataclass(frozen=True)
class AuditImageFormat:
    """Row image format for one table in the audit trail.

    Methods accept and return images as struct columns that use the table's column names. Timestamps
    that are set automatically on write are excluded.
    """

    table: TableSpec
    logged_name: str

    @property
    def fields(self) -> list[Field]:
        """The audited columns with their types."""
        return [
            field
            for field in self.table.fields
            if field.default is not RuntimeDefault.NOW
        ]

    @property
    def columns(self) -> list[str]:
        """The names of the audited columns."""
        return [field.name for field in self.fields]

    def of_row(self) -> Column:
        """Return the current row's image as a struct."""
        return expr(f"struct({', '.join(self.columns)})")

    def key_value(self, key: Column | str) -> Column:
        """Format a primary key as the audit trail's row identifier, e.g. OrderId=17."""
        return concat(lit(f"{to_json_field_name(self.table.key)}="), key)

    def key_of(self, key_value_col: str) -> Column:
        """Parse the primary key from a `key_value` string; null unless the format matches exactly."""
        key = substring_index(key_value_col, "=", -1).try_cast("bigint")
        return when(self.key_value(key) == col(key_value_col), key)

    def to_json(self, image_col: str) -> Column:
        """Serialize an image to JSON, omitting null fields. Return null for a null image."""
        fields_sql = ", ".join(
            f"{image_col}.{name} AS {to_json_field_name(name)}" for name in self.columns
        )
        json_str = F.to_json(
            expr(f"struct({fields_sql})"), {"ignoreNullFields": "true"}
        )
        return when(isnotnull(image_col), json_str)

    def changed_fields(self, before: str, after: str) -> Column:
        """Return the comma-separated JSON names of the fields that differ between two images."""
        names_sql = ", ".join(
            f"IF({before}.{name} <=> {after}.{name}, NULL, '{to_json_field_name(name)}')"
            for name in self.columns
        )
        return expr(f"concat_ws(',', {names_sql})")

    def parse(
        self,
        df: DataFrame,
        json_col: str,
        image_col: str,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Parse `json_col` into the struct `image_col`, with all audited fields or only `columns`.

        The image is null unless the input is exactly one valid JSON object. A field that is missing
        or can't be cast to its type becomes null without affecting the other fields.
        """
        fields = [self.table[name] for name in columns or self.columns]
        fields_ddl = ", ".join(
            f"{to_json_field_name(field.name)}: string" for field in fields
        )
        casts_sql = ", ".join(
            _cast_field_sql(field, "_json.objects[0]", json_col) for field in fields
        )
        # The parser stops after the first value. Wrapping the input makes trailing text an error.
        array_wrapped = concat(lit('{"objects":['), json_col, lit('],"closed":true}'))
        schema = (
            f"objects array<struct<{fields_ddl}>>, closed boolean, malformed string"
        )
        is_object = (
            "_json.malformed IS NULL AND _json.closed "
            "AND size(_json.objects) = 1 AND get(_json.objects, 0) IS NOT NULL"
        )
        # Explode a one-element array so the optimizer can't inline from_json into each later filter.
        parsed_df = df.withColumn(
            "_json",
            explode(array(from_json(array_wrapped, schema, _STRICT_JSON_OPTIONS))),
        )
        # A stray "]" could close the array wrapper early, but such input fails in an object wrapper.
        object_wrapped = concat(lit('{"object":'), json_col, lit(',"closed":true}'))
        is_closed = from_json(object_wrapped, "closed boolean", _STRICT_JSON_OPTIONS)[
            "closed"
        ]
        is_single_value = ~col(json_col).contains("]") | is_closed
        image = when(expr(is_object) & is_single_value, expr(f"struct({casts_sql})"))
        return parsed_df.withColumn(image_col, image).drop("_json")


def _cast_field_sql(field: Field, struct_sql: str, json_col: str) -> str:
    """Return SQL that casts a field to its type, given a struct of strings parsed from `json_col`."""
    value_sql = f"{struct_sql}.{to_json_field_name(field.name)}"
    if field.type == "date":
        # A plain cast would accept a bare year or year-month and default to its first day.
        value_sql = (
            rf"IF({value_sql} RLIKE r'^\d\d\d\d-\d\d-\d\d\z', {value_sql}, NULL)"
        )
    if field.type == "string":
        # Nested values are read as raw JSON, so check the variant type to tell them from real strings.
        variant_sql = f"variant_get(try_parse_json({json_col}), '$.{to_json_field_name(field.name)}')"
        is_nested = f"left({value_sql}, 1) IN ('{{', '[') AND schema_of_variant({variant_sql}) != 'STRING'"
        value_sql = f"IF({is_nested}, NULL, {value_sql})"
    return f"try_cast({value_sql} AS {field.type}) AS {field.name}"


ORDER_IMAGE_FORMAT = AuditImageFormat(JOB_ORDER, logged_name="Order")
