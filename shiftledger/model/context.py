"""Run context: the timestamp and actor of a job run.

Jobs never read the wall clock, so reruns write identical rows.
"""

from dataclasses import dataclass
from datetime import datetime

# Defaults to the morning after the database export. Scheduled runs pass their own timestamp.
RUN_TIME = datetime(2025, 12, 1, 6)
RUN_DATE = RUN_TIME.date()
ACTOR = "shiftledger"


@dataclass(frozen=True)
class RunContext:
    """The UTC timestamp and actor that changes are attributed to."""

    now: datetime = RUN_TIME
    actor: str = ACTOR
