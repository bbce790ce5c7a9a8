"""Strict timestamp parsing and duration arithmetic, all zone-free.

Ride times are wall-clock text with no zone, so they are parsed as ``timestamp_ntz`` and their
differences ignore clock changes. Parsing never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact form of a ride time: yyyy-MM-dd HH:mm:ss, two-digit fields, nothing around it.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Probe times as the weather export writes them: yyyy-MM-dd HH:mm:ss +0000 UTC.
PROBE_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \+0000 UTC\z"
# Alert times as UTC instants: yyyy-MM-ddTHH:mm:ssZ.
UTC_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z\z"

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wall_time(col) -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, as ``timestamp_ntz``; else null.

    The pattern rejects unpadded fields, a ``T``, fractions and surrounding spaces; the cast
    rejects impossible dates such as 31 April or hour 24.
    """
    c = _c(col)
    return F.when(c.rlike(WALL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_probe_time(col) -> Column:
    """Probe text ``yyyy-MM-dd HH:mm:ss +0000 UTC`` as the UTC wall time; else null."""
    c = _c(col)
    wall = F.regexp_extract(c, PROBE_TIME_PATTERN, 1)
    return F.when(c.rlike(PROBE_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_utc_time(col) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` naming a real time, as UTC wall time; else null."""
    c = _c(col)
    wall = F.concat(F.regexp_extract(c, UTC_INSTANT_PATTERN, 1), F.lit(" "),
                    F.regexp_extract(c, UTC_INSTANT_PATTERN, 2))
    return F.when(c.rlike(UTC_INSTANT_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_utc_instant(col) -> Column:
    """As ``parse_utc_time``, with the placeholder for a missing time, in year 1, as null."""
    parsed = parse_utc_time(col)
    return F.when(F.year(parsed) > 1, parsed)


def duration_ms(start, end) -> Column:
    """Signed wall-clock length ``end - start`` in milliseconds, as bigint."""
    return F.timestamp_diff("MILLISECOND", _c(start), _c(end))


def int_div(numerator, denominator: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _c(numerator), F.lit(denominator))


def whole_hours(ms) -> Column:
    """Milliseconds as whole hours, truncated toward zero: minus 90 minutes is -1."""
    return int_div(ms, MS_PER_HOUR)


def duration_text(ms) -> Column:
    """Milliseconds rendered the way Python prints a ``timedelta``.

    ``H:MM:SS`` with the floored day count in front when it is not zero, for example
    ``-1 day, 23:00:00`` for minus one hour and ``2 days, 0:00:00``; a sub-second rest
    adds ``.ffffff``.
    """
    m = _c(ms).cast("long")
    rest = F.pmod(m, F.lit(MS_PER_DAY))
    days = int_div(m - rest, MS_PER_DAY)
    hours = int_div(rest, MS_PER_HOUR)
    minutes = int_div(F.pmod(rest, F.lit(MS_PER_HOUR)), MS_PER_MINUTE)
    seconds = int_div(F.pmod(rest, F.lit(MS_PER_MINUTE)), MS_PER_SECOND)
    millis = F.pmod(rest, F.lit(MS_PER_SECOND))
    clock = F.format_string("%d:%02d:%02d", hours, minutes, seconds)
    clock = F.when(millis != 0, F.concat(clock, F.format_string(".%06d", millis * 1000))).otherwise(clock)
    prefix = (F.when(days == 0, F.lit(""))
              .when(F.abs(days) == 1, F.format_string("%d day, ", days))
              .otherwise(F.format_string("%d days, ", days)))
    return F.when(m.isNotNull(), F.concat(prefix, clock))
