"""Day, hour and minute columns.

Arrival instants are split into parts with integer arithmetic on epoch microseconds, so
the result depends only on the zone argument and never on the session time zone.
Local order times are read from their text exactly as written.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000

DAY_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")

# createTime as sent: a date, a space, a time, optionally a fraction of a second.
LOCAL_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_day(day: str | _dt.date) -> _dt.date:
    """Validate a yyyy-MM-dd day parameter; raise ValueError otherwise."""
    if isinstance(day, _dt.date):
        return day
    if not isinstance(day, str) or not DAY_PATTERN.fullmatch(day):
        raise ValueError(f"day must be written yyyy-MM-dd, got {day!r}")
    return _dt.date.fromisoformat(day)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, truncated."""
    return F.unix_millis(ts)


def _local_micros(ts: Column, zone: str) -> Column:
    shifted = ts if zone.upper() in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(ts, zone)
    return F.unix_micros(shifted)


def _pad2(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def instant_parts(ts: Column, zone: str = "UTC") -> tuple[Column, Column, Column]:
    """(date, 'HH', 'HH:mm') of an instant in ``zone``."""
    micros = _local_micros(ts, zone)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    hour = _pad2(F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)))
    minute = _pad2(F.pmod(F.floor(micros / F.lit(MICROS_PER_MINUTE)), F.lit(60)))
    return day, hour, F.concat(hour, F.lit(":"), minute)


def day_start(day: str | _dt.date) -> Column:
    """Literal instant of 00:00 UTC of a day, folded to a constant so scans can prune."""
    d = parse_day(day)
    seconds = (d - _dt.date(1970, 1, 1)).days * 86_400
    return F.timestamp_seconds(F.lit(seconds))


def received_on(ts: Column, first_day: str | _dt.date, last_day: str | _dt.date | None = None) -> Column:
    """Range predicate on an instant column covering whole UTC days; pushes to the scan."""
    last = parse_day(last_day if last_day is not None else first_day)
    return (ts >= day_start(first_day)) & (ts < day_start(last + _dt.timedelta(days=1)))


def is_local_time(text: Column) -> Column:
    """True when the text is 'yyyy-MM-dd HH:mm:ss[.f]' naming a real date and time."""
    shaped = F.coalesce(text.rlike(LOCAL_TIME_REGEX), F.lit(False))
    real = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return shaped & F.coalesce(real, F.lit(False))


def local_time_parts(text: Column) -> tuple[Column, Column, Column]:
    """(date, 'HH', 'HH:mm') read from a local time text exactly as written."""
    return (
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
        F.substring(text, 12, 2),
        F.substring(text, 12, 5),
    )
