"""Lenient, per-cell timestamp parsing with a fixed list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import unicode_trim

# ISO 8601: date, optional time with fraction, optional offset.
_ISO = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# yyyy/M/d with an optional H:mm[:ss]
_YMD = r"^\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{2}(:\d{2})?)?$"
# a.b.yyyy, a/b/yyyy or a-b-yyyy (one separator) with an optional H:mm[:ss]
_ABY = r"^\d{1,2}([./-])\d{1,2}\1\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def local_to_utc(ts: Column, tz: str) -> Column:
    """A naive wall time in ``tz`` -> the UTC instant (identity for UTC)."""
    return ts if tz in ("UTC", "Etc/UTC", "Z") else F.to_utc_timestamp(ts, tz)


def utc_to_local(ts: Column, tz: str) -> Column:
    """A UTC instant -> wall time in ``tz`` (identity for UTC)."""
    return ts if tz in ("UTC", "Etc/UTC", "Z") else F.from_utc_timestamp(ts, tz)


def truncate_local(grain: str, ts: Column, tz: str = "UTC") -> Column:
    """Start of the ``grain`` bucket (hour, day, month) in time zone ``tz``, as a UTC instant.

    An hour is found by the minutes that the local clock shows, since a wall time that comes
    twice in autumn doesn't tell which of its hours is meant.
    """
    local = utc_to_local(ts, tz)
    if grain == "hour":
        return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(local), F.lit(3_600_000_000)))
    return local_to_utc(F.date_trunc(grain, local), tz)


def coerce_timestamp(col: Column, day_first: bool = False, tz: str = "UTC") -> Column:
    """Text cell -> timestamp; NULL when no accepted format fits.

    Accepted: ISO 8601 (an offset is converted to UTC, naive times are UTC),
    ``yyyy/M/d``, and ``a.b.yyyy`` / ``a/b/yyyy`` / ``a-b-yyyy`` with an
    optional ``H:mm[:ss]``, read month-first when that is a valid date and
    day-first otherwise (``day_first`` swaps the preference for dates with
    dots). So 01.04.2025 is 4 January and 13.04.2025 is 13 April. Bare times, bare numbers,
    impossible dates and words give NULL. Naive times are wall times in
    ``tz`` (default UTC). Requires the session time zone UTC.
    """
    s = unicode_trim(col)
    has_offset = s.rlike(r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?" + _OFFSET)
    dotted = F.translate(s, "/-", "..")
    month_first = F.try_to_timestamp(dotted, F.lit("M.d.yyyy[ H:mm[:ss]]"))
    day_first_ts = F.try_to_timestamp(dotted, F.lit("d.M.yyyy[ H:mm[:ss]]"))
    either = F.coalesce(month_first, day_first_ts)
    if day_first:
        either = F.when(s.contains("."), F.coalesce(day_first_ts, month_first)).otherwise(either)
    parsed = (
        F.when(s.rlike(_ISO), s.try_cast("timestamp"))
        .when(s.rlike(_YMD), F.try_to_timestamp(s, F.lit("yyyy/M/d[ H:mm[:ss]]")))
        .when(s.rlike(_ABY), either)
    )
    if tz in ("UTC", "Etc/UTC", "Z"):
        return parsed
    return F.when(has_offset, parsed).otherwise(local_to_utc(parsed, tz))


def parse_iso_timestamp(col: Column) -> Column:
    """Text cell -> ISO 8601 text ``yyyy-MM-ddTHH:mm:ss+HH:MM``.

    The wall time is kept as written and a given offset is kept (``Z`` becomes
    ``+00:00``); naive input is taken as UTC. NULL when unparseable.
    """
    s = unicode_trim(col)
    off = F.regexp_extract(s, _OFFSET, 1)
    has_off = s.rlike(r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?" + _OFFSET)
    base = F.when(has_off, F.regexp_replace(s, _OFFSET, "")).otherwise(s)
    digits = F.regexp_replace(off, ":", "")
    hhmm = F.when(
        has_off & (off != "Z"),
        F.concat(
            F.substring(digits, 1, 3), F.lit(":"),
            F.when(F.length(digits) >= 5, F.substring(digits, 4, 2)).otherwise(F.lit("00")),
        ),
    ).otherwise(F.lit("+00:00"))
    ts = coerce_timestamp(base)
    return F.when(ts.isNotNull() & coerce_timestamp(s).isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), hhmm))
