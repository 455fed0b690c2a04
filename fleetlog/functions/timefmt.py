"""Time parsing and formatting that does not depend on the session time zone.

Spark renders a TIMESTAMP in the session zone, and any route through the session's
wall time breaks on that zone's daylight-saving gaps.  Wall time in a fixed-offset zone
is therefore computed from the epoch: unix microseconds plus the offset give a day
number (``date_from_unix_date``, a DATE) and integer hours, minutes, seconds and
microseconds, which ``format_string`` writes out.  No step consults the session zone.
The business zone (UTC+9) has no daylight saving.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: seconds, an optional fraction of one to six digits, and Z or an offset.
RFC3339_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# The collector's UTC time with milliseconds, e.g. 2026-04-21T03:00:00.123Z.
COLLECTED_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
COLLECTED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

_DAY_US = 86_400_000_000
_OFFSET_RE = re.compile(r"^([+-])([0-9]{2}):([0-9]{2})$")


def offset_seconds(zone: str) -> int:
    """Seconds east of UTC of a fixed-offset zone: ``UTC``, ``Z`` or ``+HH:MM``."""
    if zone in ("UTC", "Z", "+00:00", "-00:00"):
        return 0
    m = _OFFSET_RE.match(zone)
    if not m:
        raise ValueError(f"only fixed-offset zones are supported, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def _parts(ts: Column, zone: str) -> dict[str, Column]:
    """Local date (a DATE) and integer time-of-day parts of an instant in a fixed-offset zone."""
    us = F.unix_micros(ts) + F.lit(offset_seconds(zone) * 1_000_000)
    rem = F.pmod(us, F.lit(_DAY_US))
    day = F.date_from_unix_date(((us - rem) / F.lit(_DAY_US)).cast("int"))
    return {
        "date": day,
        "h": F.floor(rem / F.lit(3_600_000_000)).cast("int"),
        "m": F.floor(F.pmod(rem, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        "s": F.floor(F.pmod(rem, F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
        "us": F.pmod(rem, F.lit(1_000_000)).cast("int"),
    }


def local_date(ts: Column, zone: str) -> Column:
    """The instant's calendar date in a fixed-offset zone, as a DATE."""
    return _parts(ts, zone)["date"]


def local_year(ts: Column, zone: str) -> Column:
    return F.year(local_date(ts, zone))


_PATTERNS = {
    # pattern: (printf format, needs time of day, fraction digits)
    "yyyy-MM-dd'T'HH:mm:ss.SSS": ("%04d-%02d-%02dT%02d:%02d:%02d.%03d", True, 3),
    "yyyy-MM-dd HH:mm:ss": ("%04d-%02d-%02d %02d:%02d:%02d", True, 0),
    "yyyyMMdd": ("%04d%02d%02d", False, 0),
}


def format_in_zone(ts: Column, zone: str, pattern: str) -> Column:
    """Format an instant as wall time in a fixed-offset zone; a few fixed patterns only.

    Fractions are truncated, as Spark's own formatting does.
    """
    fmt, with_time, digits = _PATTERNS[pattern]
    p = _parts(ts, zone)
    d = p["date"]
    args = [F.year(d), F.month(d), F.dayofmonth(d)]
    if with_time:
        args += [p["h"], p["m"], p["s"]]
    if digits == 3:
        args.append(F.floor(p["us"] / F.lit(1000)).cast("int"))
    return F.when(ts.isNotNull(), F.format_string(fmt, *args))


def utc_millis_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, the fraction truncated to milliseconds."""
    return F.concat(format_in_zone(ts, "UTC", "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def zoned_millis_text(ts: Column, zone: str) -> Column:
    """ISO text with milliseconds and the zone's offset, e.g. ``2026-04-21T12:00:00.000+09:00``."""
    return F.concat(format_in_zone(ts, zone, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(zone))


def parse_collected(text: Column) -> Column:
    """Instant of an exact ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; null for anything else."""
    return F.when(
        text.rlike(COLLECTED_RE), F.try_to_timestamp(text, F.lit(COLLECTED_FORMAT))
    )


def parse_rfc3339(text: Column) -> Column:
    """Instant of a strict RFC 3339 text; null when the text is malformed or not a date."""
    return F.when(text.rlike(RFC3339_RE), F.try_to_timestamp(text, F.lit(RFC3339_FORMAT)))


def day_of_timestamp_text(text: Column) -> Column:
    """``yyyyMMdd`` from the first ten characters of ISO text, when they look like a date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.regexp_replace(head, "-", ""))


def day_in_zone(ts: Column, zone: str) -> Column:
    """``yyyyMMdd`` of the instant's date in ``zone``."""
    return format_in_zone(ts, zone, "yyyyMMdd")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
