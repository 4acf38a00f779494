"""Generate a small database with frequent edge cases: orphan rows, inverted date ranges, ties and malformed text.

All names, contacts, identifiers and corrupted JSON are synthetic. Foreign keys are skewed so that a
third point to row 1 of each table, and requests also reference rows created by the feed itself.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from shiftledger.functions.images import ORDER_IMAGE_FORMAT, to_json_field_name
from shiftledger.model.requests import (
    CREATOR_KIND_BY_ID,
    FEED_KINDS,
    REQUEST_KINDS,
    ref_column,
)
from shiftledger.model.tables import FOLLOWUP_REQUEST, STORED_TABLES
from tests.support.exports import fill_defaults

SIZES = {
    "person_id": 60,
    "employee_id": 30,
    "client_company_id": 10,
    "client_site_id": 12,
    "order_id": 50,
    "assignment_id": 160,
    "timesheet_id": 50,
    "timesheet_line_id": 700,
    "invoice_id": 40,
    "invoice_line_id": 90,
    "change_log_id": 260,
}
KIND_WEIGHTS = {
    "assign": 5,
    "set_status": 4,
    "book_hours": 3,
    "amend_order": 3,
    "delete_order": 2,
}
IDENTIFIERS = ["", "Győr-1", " 8123 ", "x" * 99 + "😀", "y" * 150, *map(str, range(20))]

_NAMES = [
    "Éva",
    " Éva ",
    "éva",
    "😀" * 80,
    "",
    "Kft",
    "KFT  ",
    "O'Neil",
    *"ABCDEFGHIJKL",
]
_NOTES = ["", " ", 'say "a/b"\n\\', "📦" * 400]
_HASHES = [
    hashlib.sha256(text.encode("utf-16-le")[:200]).digest() for text in IDENTIFIERS
]


def _parse_decimals(text):
    return [Decimal(number) for number in text.split()]


# Maps each column to its typical values and the invalid or edge-case values injected occasionally.
_VALUES = {
    "order_status_id": ([1, 1, 1, 2, 2, 3, 4], [0, 9]),
    "employee_status_id": ([1, 2, 2, 2, 3, 4], [0, 9]),
    "job_role_id": (range(1, 7), [0, 7]),
    "headcount_requested": (
        [1, 1, 1, 2, 2, 3, 7, 160, 10000],
        [0, -3, 10001, -(2**31)],
    ),
    "hours": (
        _parse_decimals("8 8 7.33 0.01 24"),
        _parse_decimals("0 -8 -7.33 24.01 999.99"),
    ),
    "hourly_rate_huf": (
        _parse_decimals("2000 1999.99 0 0.05 3333.33"),
        _parse_decimals("-1 9999999999.99"),
    ),
    "quantity": (
        _parse_decimals("8 9.16 0.5 16"),
        _parse_decimals("0 -2.5 9999999999.99"),
    ),
    "unit_price_huf": (
        _parse_decimals("2000 1999.99 0.01"),
        _parse_decimals("-0.01 9999999999.99"),
    ),
    "total_net_huf": (_parse_decimals("0 16000 1000"), []),
    "due_days": ([0, 8, 30], [-1, 2**31 - 1]),
    "email": (
        [f"p{n}@example.invalid" for n in range(40)],
        ["", "😀", " P1@EXAMPLE.invalid "],
    ),
    "phone": (
        [f"+36 1 555 {n:04}" for n in range(60)],
        ["", "1234", "12345", "36-1-5550001"],
    ),
    "notes": (_NOTES, []),
    "raw_identifier": (IDENTIFIERS, []),
    "government_id_hash": (_HASHES, []),
    "tax_number_hash": (_HASHES, []),
    "employee_number": ([f"EMP-{n:04}" for n in range(100)], ["emp-0001 "]),
    "order_number": (
        [f"ORD-20251201-{n:06X}" for n in range(80)],
        ["ord-20251201-000001", "?"],
    ),
    "invoice_number": ([f"INV-20251201-{n:06X}" for n in range(80)], [""]),
}
_OVERFLOW_VALUES = {
    "hours": Decimal("-1000"),
    "hourly_rate_huf": Decimal(10**10),
    "notes": "n" * 401,
    "description": "d" * 201,
    "company_name": "c" * 200 + " ",
    "given_name": "g" * 81,
    "email": "e" * 255,
    "phone": "1" * 31,
}
_OPTIONAL_FIELDS = {
    "amend_order": (
        "status_id",
        "headcount_requested",
        "end_date",
        "hourly_rate_huf",
        "notes",
    ),
    "save_person": ("person_id", "given_name", "email", "phone", "consent_to_contact"),
    "book_hours": ("order_id", "assignment_id"),
    "bill_client": ("issue_date", "due_days"),
    "add_invoice_line": ("order_id",),
    "submit_timesheet": ("submit",),
}
_PERIOD_STARTS = {
    "end_date": "start_date",
    "period_end": "period_start",
    "due_date": "issue_date",
}


def generate_messy_tables(seed, requests=900):
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        spec.name: [rng.stored_row(spec, key) for key in range(1, SIZES[spec.key] + 1)]
        for spec in STORED_TABLES
    }
    for order in tables["job_order"][:-3]:
        order["start_date"], order["end_date"] = rng.order_period(order["order_id"])
    for line in tables["invoice_line"][::30]:
        line["invoice_id"] = SIZES["invoice_id"]
    latest_images = {}
    for entry in tables["change_log"]:
        entry |= rng.log_entry(tables["job_order"], latest_images)
    feed = [rng.request(sequence_number) for sequence_number in range(1, requests + 1)]
    feed += rng.sample(feed, requests // 20)
    rng.shuffle(feed)
    return tables | {"write_request": fill_defaults("write_request", feed)}


def with_followups(tables, seed, requests=600):
    """Return the tables plus a follow-up feed whose IDs interleave, and sometimes collide, with the first feed's.

    Most references point to a recent request of the matching kind. The rest point to an arbitrary
    or nonexistent request.
    """
    rng = _RandomDataGenerator(seed)
    write_requests_by_id = {row["request_id"]: row for row in tables["write_request"]}
    sequence_numbers = range(
        len(write_requests_by_id) - requests // 2,
        len(write_requests_by_id) + requests // 2,
    )
    feed = [
        rng.request(sequence_number, FEED_KINDS) for sequence_number in sequence_numbers
    ]
    for row in feed:
        row["request_id"] += not rng.rarely(0.02)
    all_requests = sorted(
        [*write_requests_by_id.values(), *feed], key=lambda row: row["request_id"]
    )
    for row in feed:
        earlier_requests = [
            request
            for request in all_requests
            if request["request_id"] < row["request_id"]
        ]
        for id_column, creator_kind in CREATOR_KIND_BY_ID.items():
            recent_requests = [
                request
                for request in earlier_requests
                if request["kind"] == creator_kind.name
            ][-8:]
            if rng.rarely(0.5 if id_column in row else 0.05):
                referenced_request = rng.choice(
                    all_requests
                    if rng.rarely(0.15) or not recent_requests
                    else recent_requests
                )
                candidate_ids = [
                    *[referenced_request["request_id"]] * 30,
                    row["request_id"],
                    5,
                ]
                row[ref_column(id_column)] = rng.choice(candidate_ids)
                if rng.rarely(0.7):
                    row.pop(id_column, None)
    feed += rng.sample(feed, requests // 20)
    rng.shuffle(feed)
    return tables | {"followup_request": fill_defaults("followup_request", feed)}


class _RandomDataGenerator(random.Random):
    def rarely(self, probability=0.08):
        return self.random() < probability

    def day(self):
        return date(2025, 10, 20) + timedelta(self.randrange(70))

    def order_period(self, order_id):
        if order_id % 3:
            return date(2025, 10, 22), date(2025, 12, 31)
        start = date(2025, 11, 28) + timedelta(self.randrange(20))
        return start, start + timedelta(self.randrange(12))

    def value(self, column, sql_type, row, key_range_factor):
        """Generate a column value. Foreign keys range up to `key_range_factor` times the referenced table's size."""
        if column in SIZES:
            key = (
                1
                if self.rarely(1 / 3)
                else self.randint(1, int(SIZES[column] * key_range_factor))
            )
            typical_values, edge_values = [key], [2**40]
        elif column in _VALUES:
            typical_values, edge_values = _VALUES[column]
        elif column in _PERIOD_STARTS:
            start = row.get(_PERIOD_STARTS[column]) or self.day()
            typical_values = [
                start + timedelta(days) for days in (0, 0, 1, 2, 3, 5, 9, 40)
            ]
            edge_values = [start - timedelta(1), start - timedelta(4), date.max]
        elif sql_type == "timestamp_ntz":
            typical_values = [
                datetime(2025, 6, 20) + timedelta(hours=132 * self.randrange(34))
            ]
            edge_values = []
        else:
            values_by_type = {
                "smallint": range(1, 5),
                "date": [self.day()],
                "boolean": [True, False],
            }
            typical_values = values_by_type.get(sql_type, _NAMES)
            edge_values = [0, 9] if sql_type == "smallint" else []
        return self.choice(
            edge_values if edge_values and self.rarely() else typical_values
        )

    def stored_row(self, spec, key):
        row = {spec.key: key}
        for field in spec.fields[1:]:
            is_null = field.nullable and self.rarely(
                0.6 if field.name == "end_date" else 0.3
            )
            row[field.name] = (
                None if is_null else self.value(field.name, field.type, row, 0.8)
            )
        return row

    def log_entry(self, orders, latest_images):
        order = orders[0] if self.rarely(1 / 3) else self.choice(orders[:-5])
        key = self.choice(["OrderId=01", "OrderId=999", "?"]) if self.rarely() else None
        key = key or f"OrderId={order['order_id']}"
        before_image = None if self.rarely() else latest_images.get(key)
        latest_images[key] = before_image if self.rarely(0.15) else self.image(order)
        return {
            "schema_name": "OPS" if self.rarely(0.03) else "ops",
            "table_name": "Assignment" if self.rarely(0.03) else "Order",
            "action_type": self.choice(
                ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]
            ),
            "key_value": key,
            "old_data": before_image,
            "new_data": latest_images[key],
        }

    def image(self, order):
        fields = {
            to_json_field_name(column): order[column]
            for column in ORDER_IMAGE_FORMAT.columns
        }
        if self.rarely(0.5):
            fields["HourlyRateHuf"] = self.choice(_VALUES["hourly_rate_huf"][0])
        fields["HourlyRateHuf"] = float(fields["HourlyRateHuf"])
        if self.rarely(0.15):
            typed_fields = [
                "OrderStatusId",
                "HeadcountRequested",
                "EndDate",
                "HourlyRateHuf",
            ]
            field_to_corrupt = self.choice(typed_fields)
            fields[field_to_corrupt] = self.choice(
                ["2025-12", 10**12, [1], {"a": 1}, None]
            )
        payload = json.dumps(
            fields, default=str, ensure_ascii=self.rarely(0.5)
        ).replace("/", "\\/")
        corrupt_payloads = [
            None,
            None,
            payload[:60],
            payload + "}",
            payload + payload,
            f"[{payload}]",
            "",
            "null",
            "{}",
        ]
        return (
            self.choice([*corrupt_payloads, "{'OrderId': 1}"])
            if self.rarely(0.2)
            else payload
        )

    def request(self, sequence_number, kinds=REQUEST_KINDS):
        weights = [KIND_WEIGHTS.get(kind.name, 1) for kind in kinds]
        (kind,) = self.choices(kinds, weights)
        row = {
            "request_id": 2**33 + 3 * sequence_number,
            "requested_at": datetime(2025, 12, 1)
            + timedelta(minutes=self.randrange(5000)),
            "requested_by": self.choice(["dispatch", "payroll"]),
            "batch_id": 1 if self.rarely(1 / 3) else sequence_number // 12,
            "kind": kind.name.upper() if self.rarely(0.01) else kind.name,
        }
        for column in kind.arguments:
            if column in _OVERFLOW_VALUES and self.rarely(0.04):
                row[column] = _OVERFLOW_VALUES[column]
            elif not self.rarely(
                0.45 if column in _OPTIONAL_FIELDS.get(kind.name, ()) else 0.03
            ):
                row[column] = self.value(
                    column, FOLLOWUP_REQUEST[column].type, row, 1.25
                )
        return row
