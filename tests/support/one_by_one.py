"""Plain Python reference implementation of the business rules, applying requests sequentially."""

import hashlib
from collections import Counter
from copy import deepcopy
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from shiftledger.model.tables import TABLES
from tests.support.frames import overlap

MULTIPLIERS = {1: Decimal(1), 2: Decimal("1.25"), 3: Decimal("1.5"), 4: Decimal(2)}
CODES = (1, 2, 3, 4)
ACTIVE_STATUS_IDS = (1, 2)
UNRESOLVED_ID = -(10**30)
CONTACT_LIMITS = {"given_name": 80, "family_name": 80, "email": 254, "phone": 30}


class RequestRejectedError(Exception):
    """Raised when a request is rejected, with the verdict as the message."""


def reject_if(condition, verdict):
    if condition:
        raise RequestRejectedError(verdict)


def get_required_fields(request, *names):
    reject_if(any(request[name] is None for name in names), "missing_value")
    return {name: request[name] for name in names}


def get_non_null_fields(request, *names):
    return {name: request[name] for name in names if request[name] is not None}


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def digest(text):
    return (
        None
        if text is None
        else hashlib.sha256(text.encode("utf-16-le")[:200]).digest()
    )


def check_order_values(values):
    reject_if(not 1 <= values.get("headcount_requested", 1) <= 10000, "bad_value")
    reject_if(not 0 <= values.get("hourly_rate_huf", 0) < 10**10, "bad_value")
    reject_if(values["start_date"] > values.get("end_date", date.max), "bad_value")
    reject_if(len(values.get("notes", "")) > 400, "bad_value")


class SequentialReferenceModel:
    """In-memory database model that stores each table as a dictionary indexed by primary key.

    Each method named after a request kind handles that kind and returns the affected row id.
    """

    def __init__(self, tables):
        self.tables = {
            name: {row[TABLES[name].key]: row for row in deepcopy(rows)}
            for name, rows in tables.items()
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.order_changes = []
        self.created = {}

    def calls(self, *kinds):
        """Return the requests from both feeds sorted by id, optionally filtered by kind."""
        feeds = (
            self.tables.get(name, {}) for name in ("followup_request", "write_request")
        )
        requests = {
            n: r
            for feed in feeds
            for n, r in feed.items()
            if not kinds or r["kind"] in kinds
        }
        return [requests[request_id] for request_id in sorted(requests)]

    def apply_feed(self, *kinds):
        """Apply the requests in order and return (verdict, affected row id) by request id."""
        return {
            request["request_id"]: self.call(request) for request in self.calls(*kinds)
        }

    def call(self, request):
        """Apply one request and return its verdict and the affected row id."""
        refs = get_non_null_fields(
            request, *(name for name in request if name.endswith("_ref"))
        )
        for name, ref in refs.items():
            id_column = name.replace("_ref", "_id")
            request = request | {
                id_column: self.created.get((id_column, ref), UNRESOLVED_ID)
            }
        try:
            reject_if(not hasattr(self, request["kind"]), "unknown_kind")
            return "accepted", getattr(self, request["kind"])(request)
        except RequestRejectedError as error:
            return str(error), None

    def insert(self, table, request, /, **values):
        spec = TABLES[table]
        row_id = self.last_ids[table] = self.last_ids[table] + 1
        values |= dict.fromkeys(["created_at", "modified_at"], request["requested_at"])
        values[spec.key] = self.created[spec.key, request["request_id"]] = row_id
        self.tables[table][row_id] = {name: values.get(name) for name in spec.columns}
        return row_id

    def find(self, table, key, verdict="unknown_reference"):
        reject_if(key not in self.tables[table], verdict)
        return self.tables[table][key]

    def holds(self, table, column, value):
        return any(row[column] == value for row in self.tables[table].values())

    def check_free(self, candidate):
        for other in self.tables["job_assignment"].values():
            if (
                other is not candidate
                and other["employee_id"] == candidate["employee_id"]
            ):
                is_active = other["assignment_status_id"] in ACTIVE_STATUS_IDS
                reject_if(is_active and overlap(other, candidate), "overlap")

    def register_client(self, request):
        name = get_required_fields(request, "company_name")["company_name"]
        reject_if(len(name) > 200, "bad_value")
        reject_if(self.holds("client_company", "name", name), "duplicate")
        values = {"name": name, "tax_number_hash": digest(request["raw_identifier"])}
        return self.insert("client_company", request, is_active=True, **values)

    def save_person(self, request):
        values = get_non_null_fields(request, *CONTACT_LIMITS, "consent_to_contact")
        if request["person_id"] is None:
            get_required_fields(request, "given_name", "family_name")
        else:
            self.find("person", request["person_id"])
        for name, max_length in CONTACT_LIMITS.items():
            reject_if(len(values.get(name, "")) > max_length, "bad_value")
        if request["person_id"] is None:
            defaults = {"is_demo_data": True, "consent_to_contact": False}
            return self.insert("person", request, **defaults | values)
        person = self.tables["person"][request["person_id"]]
        person.update(values, modified_at=request["requested_at"])
        return request["person_id"]

    def onboard(self, request):
        values = get_required_fields(request, "person_id", "start_date")
        self.find("person", request["person_id"])
        values["employee_number"] = f"EMP-{request['person_id']:04}"
        for column in ("person_id", "employee_number"):
            reject_if(self.holds("employee", column, values[column]), "duplicate")
        values["government_id_hash"] = digest(request["raw_identifier"])
        return self.insert("employee", request, employee_status_id=2, **values)

    def create_order(self, request):
        values = get_required_fields(
            request, "client_company_id", "client_site_id", "job_role_id"
        )
        values |= get_required_fields(
            request, "headcount_requested", "start_date", "end_date", "hourly_rate_huf"
        )
        values |= get_non_null_fields(request, "notes")
        check_order_values(values)
        self.find("client_company", values["client_company_id"])
        self.find("client_site", values["client_site_id"])
        reject_if(not 1 <= values["job_role_id"] <= 6, "unknown_reference")
        order_id = self.insert("job_order", request, order_status_id=1, **values)
        self.order_changes.append(
            (request, None, dict(self.tables["job_order"][order_id]))
        )
        return order_id

    def amend_order(self, request):
        order = self.find(
            "job_order", get_required_fields(request, "order_id")["order_id"]
        )
        values = get_non_null_fields(
            request, "headcount_requested", "end_date", "hourly_rate_huf", "notes"
        )
        check_order_values(values | {"start_date": order["start_date"]})
        if request["status_id"] is not None:
            reject_if(request["status_id"] not in CODES, "bad_value")
            values["order_status_id"] = request["status_id"]
        self.order_changes.append((request, dict(order), order | values))
        order.update(values, modified_at=request["requested_at"])
        return order["order_id"]

    def delete_order(self, request):
        order_id = self.find("job_order", request["order_id"], "not_found")["order_id"]
        for child_table in ("job_assignment", "timesheet_line", "invoice_line"):
            reject_if(self.holds(child_table, "order_id", order_id), "blocked")
        self.order_changes.append(
            (request, self.tables["job_order"].pop(order_id), None)
        )
        return order_id

    def assign(self, request):
        order = self.find("job_order", request["order_id"], "unknown_order")
        reject_if(
            (request["start_date"] or date.max) < order["start_date"], "outside_order"
        )
        reject_if(
            (request["end_date"] or date.min) > order["end_date"], "outside_order"
        )
        values = get_required_fields(
            request, "order_id", "employee_id", "start_date", "end_date"
        )
        self.check_free(values)
        reject_if(values["start_date"] > values["end_date"], "bad_value")
        self.find("employee", values["employee_id"])
        return self.insert("job_assignment", request, assignment_status_id=1, **values)

    def set_status(self, request):
        get_required_fields(request, "assignment_id", "status_id")
        reject_if(request["status_id"] not in CODES, "unknown_reference")
        assignment = self.find("job_assignment", request["assignment_id"])
        if request["status_id"] in ACTIVE_STATUS_IDS:
            self.check_free(assignment)
        assignment["assignment_status_id"] = request["status_id"]
        return request["assignment_id"]

    def submit_timesheet(self, request):
        employee_id, start, end = get_required_fields(
            request, "employee_id", "start_date", "end_date"
        ).values()
        reject_if(start > end, "bad_value")
        self.find("employee", employee_id)
        values = {"employee_id": employee_id, "period_start": start, "period_end": end}
        submitted_at = None if request["submit"] is False else request["requested_at"]
        return self.insert("timesheet", request, submitted_at=submitted_at, **values)

    def book_hours(self, request):
        values = get_required_fields(
            request, "timesheet_id", "work_date", "hours", "pay_type_id"
        )
        values |= get_non_null_fields(request, "order_id", "assignment_id")
        reject_if(not 0 < values["hours"] <= 24, "bad_value")
        reject_if(values["pay_type_id"] not in CODES, "unknown_reference")
        self.find("timesheet", values["timesheet_id"])
        if "assignment_id" in values:
            assignment = self.find("job_assignment", values["assignment_id"])
            values.setdefault("order_id", assignment["order_id"])
        if "order_id" in values:
            self.find("job_order", values["order_id"])
        return self.insert("timesheet_line", request, **values)

    def invoice_lines(self, client_id, start, end):
        """Return a client's invoice lines for a period, including their net amounts."""
        hours_by_order = Counter()
        for line in self.tables["timesheet_line"].values():
            has_header = line["timesheet_id"] in self.tables["timesheet"]
            if has_header and start <= line["work_date"] <= end:
                hours_by_order[line["order_id"]] += line["hours"] * MULTIPLIERS.get(
                    line["pay_type_id"], 0
                )
        lines = [
            {
                "order_id": order_id,
                "description": f"Szolgáltatás (óra) - {order['order_number']}",
                "quantity": round_to_cents(hours_by_order[order_id]),
                "unit_price_huf": order["hourly_rate_huf"],
                "line_net_huf": round_to_cents(
                    round_to_cents(hours_by_order[order_id]) * order["hourly_rate_huf"]
                ),
            }
            for order_id, order in sorted(self.tables["job_order"].items())
            if order["client_company_id"] == client_id and hours_by_order[order_id] > 0
        ]
        for line in lines:
            reject_if(line["quantity"] == 0 or line["unit_price_huf"] < 0, "bad_value")
        reject_if(sum(line["line_net_huf"] for line in lines) >= 10**12, "bad_value")
        return lines

    def bill_client(self, request):
        client_id, start, end = get_required_fields(
            request, "client_company_id", "start_date", "end_date"
        ).values()
        self.find("client_company", client_id)
        issue_date = request["issue_date"] or request["requested_at"].date()
        due_days = 15 if request["due_days"] is None else request["due_days"]
        reject_if(
            start > end or not 0 <= due_days <= (date.max - issue_date).days,
            "bad_value",
        )
        lines = self.invoice_lines(client_id, start, end)
        invoice_id = self.insert(
            "invoice",
            request,
            client_company_id=client_id,
            period_start=start,
            period_end=end,
            issue_date=issue_date,
            due_date=issue_date + timedelta(due_days),
            total_net_huf=sum(line["line_net_huf"] for line in lines),
        )
        for line in lines:
            self.insert("invoice_line", request, invoice_id=invoice_id, **line)
        return invoice_id

    def add_invoice_line(self, request):
        values = get_required_fields(
            request, "invoice_id", "description", "quantity", "unit_price_huf"
        )
        reject_if(not 0 < values["quantity"] < 10**10, "bad_value")
        reject_if(not 0 <= values["unit_price_huf"] < 10**10, "bad_value")
        reject_if(len(values["description"]) > 200, "bad_value")
        invoice = self.find("invoice", values["invoice_id"])
        if request["order_id"] is not None:
            self.find("job_order", request["order_id"])
        line_id = self.insert(
            "invoice_line", request, order_id=request["order_id"], **values
        )
        total = sum(
            round_to_cents(line["quantity"] * Decimal(line["unit_price_huf"]))
            for line in self.tables["invoice_line"].values()
            if line["invoice_id"] == values["invoice_id"]
        )
        if abs(total) < 10**12:
            invoice["total_net_huf"] = total
        return line_id
