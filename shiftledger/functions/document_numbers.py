"""Human-readable identifiers for orders, invoices and employees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    date_format,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

ORDER_PREFIX = "ORD"
INVOICE_PREFIX = "INV"
EMPLOYEE_NUMBER_FORMAT = "EMP-%04d"


def format_document_number(prefix: str, created_at: str, serial: Column) -> Column:
    """Format `<prefix>-yyyyMMdd-<serial>`, with the serial as at least six uppercase hex digits."""
    date_str = date_format(col(created_at).cast("date"), "yyyyMMdd")
    return when(
        serial.isNotNull(), format_string(f"{prefix}-%s-%06X", date_str, serial)
    )


def max_serial(number_col: str) -> Column:
    """Aggregate document numbers to their highest serial suffix, or 0 if there is none."""
    digits = regexp_extract(number_col, "-([0-9A-Fa-f]{1,15}) *$", 1)
    return coalesce(F.max(conv(digits, 16, 10).cast("bigint")), lit(0))


def employee_number(person_id: str) -> Column:
    """Format the person id, zero-padded to four digits. It is never truncated, so it stays unique."""
    return when(isnotnull(person_id), format_string(EMPLOYEE_NUMBER_FORMAT, person_id))
