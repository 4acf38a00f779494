"""Table schemas, defaults and constraints. Parent tables are declared before their children."""

from shiftledger.model.spec import Check, Field, RuntimeDefault, TableSpec

CREATED_AT = Field("created_at", "timestamp_ntz", default=RuntimeDefault.NOW)
MODIFIED_AT = Field("modified_at", "timestamp_ntz", default=RuntimeDefault.NOW)
IS_ACTIVE = Field("is_active", "boolean", default=True)

DATE_RANGE = Check("date_range", ("start_date", "end_date"), "start_date <= end_date")
PERIOD = Check("period", ("period_start", "period_end"), "period_start <= period_end")


def _string_field(name: str, max_length: int, nullable: bool = False) -> Field:
    return Field(name, "string", nullable, max_length)


def _label_fields(code_length: int, name_length: int) -> tuple[Field, ...]:
    return (
        _string_field("code", code_length),
        _string_field("name_hu", name_length),
        _string_field("name_en", name_length),
    )


def _status_table_spec(name: str) -> TableSpec:
    fields = (Field(f"{name}_id", "smallint"), *_label_fields(20, 100), IS_ACTIVE)
    return TableSpec(name, "ref", fields, unique=(("code",),))


CODE_TABLES = (
    _status_table_spec("employee_status"),
    _status_table_spec("order_status"),
    _status_table_spec("assignment_status"),
    TableSpec(
        "pay_type",
        "ref",
        (
            Field("pay_type_id", "smallint"),
            *_label_fields(20, 100),
            Field("multiplier", "decimal(6,3)"),
        ),
        unique=(("code",),),
        checks=(Check("multiplier", ("multiplier",), "multiplier >= 0"),),
    ),
    TableSpec(
        "job_role",
        "core",
        (Field("job_role_id", "bigint"), *_label_fields(30, 120), IS_ACTIVE),
        unique=(("code",),),
    ),
)

PERSON = TableSpec(
    "person",
    "core",
    (
        Field("person_id", "bigint"),
        _string_field("given_name", 80),
        _string_field("family_name", 80),
        _string_field("email", 254, nullable=True),
        _string_field("phone", 30, nullable=True),
        Field("is_demo_data", "boolean", default=True),
        Field("consent_to_contact", "boolean", default=False),
        Field("data_retention_until", "date", nullable=True),
        CREATED_AT,
        MODIFIED_AT,
    ),
)

EMPLOYEE = TableSpec(
    "employee",
    "core",
    (
        Field("employee_id", "bigint"),
        Field("person_id", "bigint", references="person"),
        _string_field("employee_number", 20),
        Field("employee_status_id", "smallint", references="employee_status"),
        Field("start_date", "date"),
        Field("end_date", "date", nullable=True),
        Field("government_id_hash", "binary", nullable=True, max_length=32),
        CREATED_AT,
    ),
    unique=(("person_id",), ("employee_number",)),
    checks=(DATE_RANGE,),
    sort_by=("person_id",),
)

CLIENT_COMPANY = TableSpec(
    "client_company",
    "core",
    (
        Field("client_company_id", "bigint"),
        _string_field("name", 200),
        Field("tax_number_hash", "binary", nullable=True, max_length=32),
        IS_ACTIVE,
        CREATED_AT,
    ),
    unique=(("name",),),
)

CLIENT_SITE = TableSpec(
    "client_site",
    "core",
    (
        Field("client_site_id", "bigint"),
        Field("client_company_id", "bigint", references="client_company"),
        _string_field("site_name", 200),
        _string_field("city", 100),
        _string_field("address_line", 200, nullable=True),
        IS_ACTIVE,
    ),
    unique=(("client_company_id", "site_name"),),
    sort_by=("client_company_id",),
)

JOB_ORDER = TableSpec(
    "job_order",
    "ops",
    (
        Field("order_id", "bigint"),
        _string_field("order_number", 30),
        Field("client_company_id", "bigint", references="client_company"),
        Field("client_site_id", "bigint", references="client_site"),
        Field("job_role_id", "bigint", references="job_role"),
        Field("order_status_id", "smallint", references="order_status"),
        Field("headcount_requested", "int"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("hourly_rate_huf", "decimal(12,2)"),
        _string_field("notes", 400, nullable=True),
        CREATED_AT,
        MODIFIED_AT,
    ),
    unique=(("order_number",),),
    checks=(
        Check(
            "headcount",
            ("headcount_requested",),
            "headcount_requested BETWEEN 1 AND 10000",
        ),
        DATE_RANGE,
        Check("rate", ("hourly_rate_huf",), "hourly_rate_huf >= 0"),
    ),
    sort_by=("client_company_id", "client_site_id"),
)

JOB_ASSIGNMENT = TableSpec(
    "job_assignment",
    "ops",
    (
        Field("assignment_id", "bigint"),
        Field("order_id", "bigint", references="job_order"),
        Field("employee_id", "bigint", references="employee"),
        Field("assignment_status_id", "smallint", references="assignment_status"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        CREATED_AT,
    ),
    checks=(DATE_RANGE,),
    sort_by=("order_id", "employee_id"),
)

TIMESHEET = TableSpec(
    "timesheet",
    "ops",
    (
        Field("timesheet_id", "bigint"),
        Field("employee_id", "bigint", references="employee"),
        Field("period_start", "date"),
        Field("period_end", "date"),
        Field("submitted_at", "timestamp_ntz", nullable=True),
        Field("approved_at", "timestamp_ntz", nullable=True),
        CREATED_AT,
    ),
    checks=(PERIOD,),
    sort_by=("employee_id", "period_start"),
)

TIMESHEET_LINE = TableSpec(
    "timesheet_line",
    "ops",
    (
        Field("timesheet_line_id", "bigint"),
        Field("timesheet_id", "bigint", references="timesheet"),
        Field("work_date", "date"),
        Field("hours", "decimal(5,2)"),
        Field("pay_type_id", "smallint", references="pay_type"),
        Field("order_id", "bigint", nullable=True, references="job_order"),
        Field("assignment_id", "bigint", nullable=True, references="job_assignment"),
        CREATED_AT,
    ),
    checks=(Check("hours", ("hours",), "hours > 0 AND hours <= 24"),),
    sort_by=("timesheet_id",),
)

INVOICE = TableSpec(
    "invoice",
    "ops",
    (
        Field("invoice_id", "bigint"),
        _string_field("invoice_number", 30),
        Field("client_company_id", "bigint", references="client_company"),
        Field("period_start", "date"),
        Field("period_end", "date"),
        Field("issue_date", "date"),
        Field("due_date", "date"),
        Field("total_net_huf", "decimal(14,2)", default=0),
        CREATED_AT,
    ),
    unique=(("invoice_number",),),
    checks=(PERIOD, Check("due", ("issue_date", "due_date"), "issue_date <= due_date")),
    sort_by=("client_company_id", "period_start"),
)

INVOICE_LINE = TableSpec(
    "invoice_line",
    "ops",
    (
        Field("invoice_line_id", "bigint"),
        Field("invoice_id", "bigint", references="invoice"),
        Field("order_id", "bigint", nullable=True, references="job_order"),
        _string_field("description", 200),
        Field("quantity", "decimal(12,2)"),
        Field("unit_price_huf", "decimal(12,2)"),
    ),
    checks=(
        Check("quantity", ("quantity",), "quantity > 0"),
        Check("unit_price", ("unit_price_huf",), "unit_price_huf >= 0"),
    ),
    computed={
        "line_net_huf": "CAST(round(quantity * unit_price_huf, 2) AS decimal(24,2))"
    },
    sort_by=("invoice_id",),
)

CHANGE_LOG = TableSpec(
    "change_log",
    "audit",
    (
        Field("change_log_id", "bigint"),
        Field("change_at", "timestamp_ntz", default=RuntimeDefault.NOW),
        Field("change_by", "string", max_length=128, default=RuntimeDefault.ACTOR),
        _string_field("schema_name", 128),
        _string_field("table_name", 128),
        _string_field("action_type", 10),
        _string_field("key_value", 200),
        Field("old_data", "string", nullable=True),
        Field("new_data", "string", nullable=True),
    ),
)

STORED_TABLES = (
    PERSON,
    EMPLOYEE,
    CLIENT_COMPANY,
    CLIENT_SITE,
    JOB_ORDER,
    JOB_ASSIGNMENT,
    TIMESHEET,
    TIMESHEET_LINE,
    INVOICE,
    INVOICE_LINE,
    CHANGE_LOG,
)

# Unvalidated request arguments: numeric types are wider than their targets and strings are unbounded.
REQUEST_ARGUMENTS = {
    "client_company_id": "bigint",
    "client_site_id": "bigint",
    "order_id": "bigint",
    "assignment_id": "bigint",
    "employee_id": "bigint",
    "person_id": "bigint",
    "timesheet_id": "bigint",
    "job_role_id": "bigint",
    "status_id": "smallint",
    "pay_type_id": "smallint",
    "start_date": "date",
    "end_date": "date",
    "work_date": "date",
    "issue_date": "date",
    "due_days": "int",
    "headcount_requested": "int",
    "hours": "decimal(9,2)",
    "hourly_rate_huf": "decimal(16,2)",
    "submit": "boolean",
    "consent_to_contact": "boolean",
    "notes": "string",
    "company_name": "string",
    "given_name": "string",
    "family_name": "string",
    "email": "string",
    "phone": "string",
    "raw_identifier": "string",
}

WRITE_REQUEST = TableSpec(
    "write_request",
    "feed",
    (
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("requested_by", "string"),
        Field("batch_id", "bigint"),
        Field("kind", "string"),
        *(
            Field(name, sql_type, nullable=True)
            for name, sql_type in REQUEST_ARGUMENTS.items()
        ),
    ),
)

# Follow-up requests can replace `<name>_id` with `<name>_ref`, the request meant to create the row.
_REFERENCED_ENTITIES = (
    "client_company",
    "order",
    "assignment",
    "employee",
    "person",
    "timesheet",
    "invoice",
)
FOLLOWUP_REQUEST = TableSpec(
    "followup_request",
    "feed",
    (
        *WRITE_REQUEST.fields,
        Field("invoice_id", "bigint", nullable=True),
        Field("description", "string", nullable=True),
        Field("quantity", "decimal(16,2)", nullable=True),
        Field("unit_price_huf", "decimal(16,2)", nullable=True),
        *(
            Field(f"{name}_ref", "bigint", nullable=True)
            for name in _REFERENCED_ENTITIES
        ),
    ),
)

FEEDS = (WRITE_REQUEST, FOLLOWUP_REQUEST)

# Outcomes of processed requests. Later jobs use this table to skip redelivered requests and to
# resolve a request reference to the ID that the request created.
REQUEST_OUTCOME = TableSpec(
    "request_outcome",
    "audit",
    (
        Field("request_id", "bigint"),
        Field("kind", "string"),
        Field("verdict", "string"),
        Field("created_id", "bigint", nullable=True),
    ),
)

TABLES = {
    spec.name: spec for spec in (*CODE_TABLES, *STORED_TABLES, *FEEDS, REQUEST_OUTCOME)
}
