"""Column expressions for the values a run stamps on rows.

All of them are literals built from text, so they are folded into the plan as
constants and stay inside whole-stage code generation.  Timestamps are
TIMESTAMP_NTZ: a zoned literal would shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from histloom.spec import OPEN_END, Run


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def run_clock(run: Run) -> Column:
    """The run clock: effective-from and updated time of everything it stamps."""
    return ntz(run.clock)


def end_time(run: Run) -> Column:
    """End of the versions a run closes: the clock less the close gap."""
    return ntz(run.end_datetime.strftime("%Y-%m-%d %H:%M:%S.%f"))


def open_end() -> Column:
    """Validity end of an open version, 9999-12-31."""
    return ntz(OPEN_END)


def label(text: str) -> Column:
    """An action or audit label."""
    return F.lit(text)


def flag(value: int) -> Column:
    """A 0/1 indicator as INT."""
    return F.lit(value).cast("int")
