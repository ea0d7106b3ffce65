"""Time helpers: zone conversion, the open-end date and the run clock."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
# Expiration date of an open (current) history row.
OPEN_END = dt.datetime(9999, 12, 31)
# Default effective date of a customer's first version.
CUSTOMER_START = dt.datetime(1900, 1, 1)


def open_end() -> Column:
    return ntz_lit(OPEN_END)


def to_local(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` (TIMESTAMP_NTZ) of a TIMESTAMP instant.

    The instant is counted from the epoch in UTC and then moved to ``zone``: the
    session zone, and hours that it repeats or skips, play no part.
    """
    seconds = F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(20,0)")
    utc = ntz_lit(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_wall_clock(now: dt.datetime | None = None, zone: str = LOCAL_ZONE) -> dt.datetime:
    """The run clock as a zoneless wall-clock value in ``zone``.

    ``now`` may be naive (taken as UTC) or aware; None means the current time.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    elif now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def ntz_lit(value: dt.datetime | None) -> Column:
    """A zoneless literal, built from text so that the session zone cannot shift it."""
    return F.lit(None if value is None else value.isoformat(" ")).cast("timestamp_ntz")


def add_days(ts: Column, days: int) -> Column:
    """``ts`` plus whole days, keeping the time of day (a due date seven days on)."""
    return F.timestamp_add("DAY", F.lit(days), ts)
