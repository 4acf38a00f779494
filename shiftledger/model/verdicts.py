"""Verdict values for write requests, and the error codes exposed to callers."""

ACCEPTED = "accepted"
APPLIED = "applied"
DELETED = "deleted"
SUCCESSFUL = (ACCEPTED, APPLIED, DELETED)

MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"
UNKNOWN_REFERENCE = "unknown_reference"
DUPLICATE = "duplicate"
UNKNOWN_ORDER = "unknown_order"
OUTSIDE_ORDER = "outside_order"
OVERLAP = "overlap"
SUPERSEDED = "superseded"
ROLLED_BACK = "rolled_back"
NOT_FOUND = "not_found"
BLOCKED = "blocked"
UNKNOWN_KIND = "unknown_kind"

# Error codes for rejected assignments, and for unknown status codes in a status refresh.
ADMISSION_ERRORS = {UNKNOWN_ORDER: 50001, OUTSIDE_ORDER: 50002, OVERLAP: 50003}
UNKNOWN_FROM_STATUS = 50010
UNKNOWN_TO_STATUS = 50011
