"""Write request kinds and the mappings from their arguments to table columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from shiftledger.model import tables
from shiftledger.model.spec import Field, TableSpec

ENVELOPE_COLUMNS = ("request_id", "requested_at", "requested_by", "batch_id", "kind")


class WriteMode(Enum):
    """A request's write mode, which determines its required arguments."""

    FULL = (
        auto()
    )  # Requires every argument whose column is non-nullable and has no default.
    PATCH = auto()  # Requires only the primary key.
    UPSERT = auto()  # PATCH if a primary key is provided, otherwise FULL.


@dataclass(frozen=True)
class RequestKind:
    """A request type for one table. Arguments map to columns by name unless listed in `renamed`."""

    name: str
    table: TableSpec
    arguments: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    mode: WriteMode = WriteMode.FULL

    @property
    def targets(self) -> list[Field]:
        """The fields populated directly from arguments, each renamed to match its argument."""
        column_by_argument = {
            argument: self.renamed.get(argument, argument)
            for argument in self.arguments
        }
        return [
            replace(self.table[column], name=argument)
            for argument, column in column_by_argument.items()
            if column in self.table.columns
        ]


_PERIOD_RENAMES = {"start_date": "period_start", "end_date": "period_end"}

REGISTER_CLIENT = RequestKind(
    "register_client",
    tables.CLIENT_COMPANY,
    ("company_name", "raw_identifier"),
    renamed={"company_name": "name"},
)
SAVE_PERSON = RequestKind(
    "save_person",
    tables.PERSON,
    ("person_id", "given_name", "family_name", "email", "phone", "consent_to_contact"),
    mode=WriteMode.UPSERT,
)
ONBOARD = RequestKind(
    "onboard", tables.EMPLOYEE, ("person_id", "start_date", "raw_identifier")
)
CREATE_ORDER = RequestKind(
    "create_order",
    tables.JOB_ORDER,
    (
        "client_company_id",
        "client_site_id",
        "job_role_id",
        "headcount_requested",
        "start_date",
        "end_date",
        "hourly_rate_huf",
        "notes",
    ),
)
AMEND_ORDER = RequestKind(
    "amend_order",
    tables.JOB_ORDER,
    (
        "order_id",
        "status_id",
        "headcount_requested",
        "end_date",
        "hourly_rate_huf",
        "notes",
    ),
    renamed={"status_id": "order_status_id"},
    mode=WriteMode.PATCH,
)
DELETE_ORDER = RequestKind("delete_order", tables.JOB_ORDER, ("order_id",))
ASSIGN = RequestKind(
    "assign",
    tables.JOB_ASSIGNMENT,
    ("order_id", "employee_id", "start_date", "end_date"),
)
SET_STATUS = RequestKind(
    "set_status",
    tables.JOB_ASSIGNMENT,
    ("assignment_id", "status_id"),
    renamed={"status_id": "assignment_status_id"},
)
SUBMIT_TIMESHEET = RequestKind(
    "submit_timesheet",
    tables.TIMESHEET,
    ("employee_id", "start_date", "end_date", "submit"),
    renamed=_PERIOD_RENAMES,
)
BOOK_HOURS = RequestKind(
    "book_hours",
    tables.TIMESHEET_LINE,
    ("timesheet_id", "work_date", "hours", "pay_type_id", "order_id", "assignment_id"),
)
BILL_CLIENT = RequestKind(
    "bill_client",
    tables.INVOICE,
    ("client_company_id", "start_date", "end_date", "issue_date", "due_days"),
    renamed={**_PERIOD_RENAMES, "issue_date": "requested_issue_date"},
)

REQUEST_KINDS = (
    REGISTER_CLIENT,
    SAVE_PERSON,
    ONBOARD,
    CREATE_ORDER,
    AMEND_ORDER,
    DELETE_ORDER,
    ASSIGN,
    SET_STATUS,
    SUBMIT_TIMESHEET,
    BOOK_HOURS,
    BILL_CLIENT,
)

# Only used by follow-up requests.
ADD_INVOICE_LINE = RequestKind(
    "add_invoice_line",
    tables.INVOICE_LINE,
    ("invoice_id", "order_id", "description", "quantity", "unit_price_huf"),
)

FEED_KINDS = (*REQUEST_KINDS, ADD_INVOICE_LINE)

# Maps each ID argument to the request kind that generates that ID for later requests to reference.
CREATOR_KIND_BY_ID = {
    "client_company_id": REGISTER_CLIENT,
    "person_id": SAVE_PERSON,
    "employee_id": ONBOARD,
    "order_id": CREATE_ORDER,
    "assignment_id": ASSIGN,
    "timesheet_id": SUBMIT_TIMESHEET,
    "invoice_id": BILL_CLIENT,
}

# Sentinel for an unresolved reference: the argument counts as provided but matches no row.
UNRESOLVED_ID = -(2**63)


def ref_column(argument: str) -> str:
    """Return the column referencing the request that creates an ID, e.g. order_ref for order_id."""
    return argument.removesuffix("_id") + "_ref"
