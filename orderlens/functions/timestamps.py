"""Creation-time handling: year windows and the order-file timestamp parser."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def year_bounds(year: int, time_zone: str = "UTC") -> tuple[datetime, datetime]:
    """First instant of ``year`` and of the year after, as aware datetimes."""
    tz = ZoneInfo(time_zone)
    return datetime(year, 1, 1, tzinfo=tz), datetime(year + 1, 1, 1, tzinfo=tz)


def year_range_filter(ts: str | Column, year: int, time_zone: str = "UTC") -> Column:
    """``start <= ts < end`` for the calendar year seen in ``time_zone``.

    A half-open range of literal instants, unlike ``year(ts) = Y``, is pushed
    into the Parquet scan and can skip row groups by their min/max statistics.
    It does not depend on the session time zone.  NULL never qualifies.
    """
    start, end = year_bounds(year, time_zone)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def utc_year(ts: str | Column) -> Column:
    """Calendar year of an instant, counted in UTC whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(float(_MICROS_PER_DAY)))
    return F.year(F.date_from_unix_date(days.cast("int")))


def utc_month(ts: str | Column) -> Column:
    """First day (a DATE) of the calendar month of an instant, counted in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(float(_MICROS_PER_DAY)))
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")


# Layouts read from order files.
#
# Usual layout: yyyy[-m[-d]], after a full date optionally T or a space and
# h[:m[:s]], after seconds an optional fraction and an optional zone Z or
# +hh:mm / -hh:mm.  Without a zone the text is UTC.
_USUAL = (
    r"^ *([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ]([0-9]{1,2})"
    r"(?::([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{1,6})[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?)?)? *$"
)
# The same written in full, as feed files are meant to write it: a date, then
# optionally the whole time with an optional fraction and zone.
_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
# Lenient layout of texts in which T, seconds, a fraction and a zone all appear:
# the fraction is a whole number of milliseconds (".5" is 5 ms, ".123456" is
# 123.456 s), out-of-range fields roll over (Feb 30 is Mar 2) and anything after
# the zone is ignored.
_LENIENT = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d+)(Z|[+-]\d{2}:\d{2})"


def _offset_seconds(zone: Column) -> Column:
    sign = F.when(zone.substr(1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = zone.substr(2, 2).try_cast("int")
    mm = zone.substr(5, 2).try_cast("int")
    return F.when(zone == "Z", F.lit(0)).otherwise(sign * (hh * 3600 + mm * 60))


def _lenient_from_parts(p: Column) -> Column:
    y, mo, d, h, mi, s, frac = (F.get(p, i).try_cast("bigint") for i in range(7))
    zone = F.get(p, 7)
    hh = zone.substr(2, 2).try_cast("int")
    mm = zone.substr(5, 2).try_cast("int")
    zone_ok = (zone == "Z") | ((hh <= 23) & (mm <= 59))
    ok = y.between(1, 9999) & (mo < 100_000) & (d < 10_000_000) & (frac < 10**15) & zone_ok
    first_of_month = F.add_months(
        F.make_date(F.when(ok, y).cast("int"), F.lit(1), F.lit(1)), F.when(ok, mo - 1).cast("int")
    )
    day = F.date_add(first_of_month, F.when(ok, d - 1).cast("int"))
    seconds = F.unix_date(day).cast("bigint") * 86_400 + h * 3600 + mi * 60 + s - _offset_seconds(zone)
    return F.when(ok, F.timestamp_micros(seconds * 1_000_000 + frac * 1000))


def _from_groups(text: Column, layout: str, rest: str, read: Callable[[Column], Column]) -> Column:
    # The eight groups are split out once and bound to a lambda variable, so
    # that they are referred to without repeating the regex.
    joined = F.regexp_replace(text, layout + rest, "|".join(f"${i}" for i in range(1, 9)))
    parts = F.array(F.split(joined, r"\|", -1))
    return F.when(text.rlike(layout), F.get(F.transform(parts, read), 0))


def _usual_from_parts(p: Column) -> Column:
    # The cast validates the date and time.  A zone is always spelled out, so
    # the session zone plays no part.
    y, mo, d, h, mi, s, frac, zone = (F.get(p, i) for i in range(8))

    def or_else(part: Column, default: str) -> Column:
        return F.when(part == "", F.lit(default)).otherwise(part)

    date = F.concat_ws("-", y, or_else(mo, "1"), or_else(d, "1"))
    time = F.concat_ws(":", or_else(h, "0"), or_else(mi, "0"), or_else(s, "0"))
    return F.concat(date, F.lit(" "), time, F.lit("."), or_else(frac, "0"), or_else(zone, "Z")).try_cast("timestamp")


def _usual(text: Column) -> Column:
    return _from_groups(text, _USUAL, "", _usual_from_parts)


def is_real_instant(text: str | Column) -> Column:
    """Whether a text names an existing date, or date and time, written in full.

    That is ``yyyy-mm-dd``, optionally followed by ``T`` or a space,
    ``hh:mm:ss``, a fraction and ``Z`` or ``+hh:mm``/``-hh:mm``.  Nothing rolls over.
    """
    t = _col(text)
    return t.rlike(_FULL) & _usual(t).isNotNull()


def parse_order_timestamp(text: str | Column) -> Column:
    """Read the creation-time text of an order file as an instant.

    Accepted: ``yyyy[-m[-d]]``, after a full date optionally ``T`` or a space and
    ``h[:m[:s]]``, after seconds an optional fraction and an optional ``Z`` or
    ``+hh:mm``/``-hh:mm`` offset.  Month to second take one or two digits,
    missing parts their lowest value; text without an offset is UTC, and fraction
    digits past the sixth are dropped.  When ``T``, seconds, a fraction and a zone
    all appear, the order files' writer convention applies: the fraction counts
    as whole milliseconds, dates and times roll over and text after the zone is
    ignored.  Other layouts (``02/01/2026 10:11``), other impossible dates, free
    text and empty text give NULL.

    Built from built-in functions, so the result is the same under any session
    time zone and parser policy.
    """
    t = _col(text)
    return F.coalesce(_from_groups(t, _LENIENT, r"(?s:.*)$", _lenient_from_parts), _usual(t))
