"""Seed data for the five code lists. IDs are assigned from 1 in declaration order."""

from decimal import Decimal
from enum import IntEnum

# Each entry is (code, Hungarian label, English label); pay types also have a multiplier.
CODE_LISTS = {
    "employee_status": (
        ("CANDIDATE", "Jelölt", "Candidate"),
        ("ACTIVE", "Aktív", "Active"),
        ("INACTIVE", "Inaktív", "Inactive"),
        ("EXITED", "Kilépett", "Exited"),
    ),
    "order_status": (
        ("OPEN", "Nyitott", "Open"),
        ("FILLED", "Betöltött", "Filled"),
        ("CLOSED", "Lezárt", "Closed"),
        ("CANCELLED", "Törölt", "Cancelled"),
    ),
    "assignment_status": (
        ("PLANNED", "Tervezett", "Planned"),
        ("ACTIVE", "Aktív", "Active"),
        ("ENDED", "Befejezett", "Ended"),
        ("CANCEL", "Törölt", "Cancelled"),
    ),
    "pay_type": (
        ("NORMAL", "Normál", "Normal", Decimal("1.00")),
        ("NIGHT", "Éjszakai", "Night", Decimal("1.25")),
        ("WEEKEND", "Hétvégi", "Weekend", Decimal("1.50")),
        ("HOLIDAY", "Ünnepnapi", "Holiday", Decimal("2.00")),
    ),
    "job_role": (
        ("WAREHOUSE", "Raktári dolgozó", "Warehouse worker"),
        ("CASHIER", "Pénztáros", "Cashier"),
        ("OPERATOR", "Gépkezelő", "Machine operator"),
        ("DRIVER", "Sofőr", "Driver"),
        ("ADMIN", "Irodai admin", "Office admin"),
        ("QC", "Minőségellenőr", "Quality inspector"),
    ),
}


def codes(code_list: str) -> list[str]:
    """Return the codes in a code list, ordered by ID."""
    return [entry[0] for entry in CODE_LISTS[code_list]]


EmployeeStatus = IntEnum("EmployeeStatus", codes("employee_status"))
OrderStatus = IntEnum("OrderStatus", codes("order_status"))
AssignmentStatus = IntEnum("AssignmentStatus", codes("assignment_status"))
PayType = IntEnum("PayType", codes("pay_type"))
JobRole = IntEnum("JobRole", codes("job_role"))

# A database can override these lists. Status lists are fixed because job logic depends on them.
EDITABLE_CODE_LISTS = ("pay_type", "job_role")
