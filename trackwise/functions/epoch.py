"""Epoch-second columns: parsing, bounding, and turning them into dates and wall times.

Every conversion here is independent of the Spark session time zone. A zone is always
passed explicitly, either as a fixed offset (``UTC``, ``Z``, ``+08:00``, ``-0800``) or as a
region name (``America/Los_Angeles``). Fixed offsets are handled with integer arithmetic
on the epoch value, which stays inside whole-stage codegen; region names go through
``convert_timezone`` so daylight-saving rules apply.
"""

from __future__ import annotations

import datetime as _dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the span of a Spark date.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
# Unix day numbers of 0001-01-01 and 9999-12-31.
MIN_UNIX_DAY = -719162
MAX_UNIX_DAY = 2932896
SECONDS_PER_DAY = 86400

# An optionally signed integer or decimal number, as epoch text is allowed to look.
EPOCH_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_OFFSET = re.compile(r"^(?:UTC|GMT|Z)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def fixed_offset_seconds(tz: str) -> int | None:
    """Offset in seconds when ``tz`` names a fixed offset, else None (a region name)."""
    name = tz.strip()
    if name.upper() in ("UTC", "GMT", "Z", "ETC/UTC", "ETC/GMT", "UCT", "ZULU"):
        return 0
    m = _OFFSET.match(name.upper())
    if not m:
        return None
    sign, hours, minutes = m.group(1), int(m.group(2)), int(m.group(3) or 0)
    if hours > 18 or minutes > 59:
        raise ValueError(f"bad time zone offset: {tz!r}")
    seconds = hours * 3600 + minutes * 60
    return -seconds if sign == "-" else seconds


def _zone(tz: str) -> _dt.tzinfo:
    off = fixed_offset_seconds(tz)
    if off is not None:
        return _dt.timezone(_dt.timedelta(seconds=off))
    return ZoneInfo(tz)


def _as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def day_bounds(day: str | _dt.date, tz: str = "UTC") -> tuple[int, int]:
    """Epoch seconds ``[lo, hi)`` covering one calendar day in ``tz``.

    Computed on the driver from the two local midnights, so a 23- or 25-hour
    daylight-saving day gets its true length.
    """
    return span_bounds(day, day, tz)


def span_bounds(first: str | _dt.date, last: str | _dt.date, tz: str = "UTC") -> tuple[int, int]:
    """Epoch seconds ``[lo, hi)`` covering the days ``first`` to ``last`` inclusive in ``tz``."""
    zone = _zone(tz)
    start = _dt.datetime.combine(_as_date(first), _dt.time(), zone)
    last_day = _as_date(last)
    if last_day == _dt.date.max:
        # No next midnight exists in the calendar; the last day ends 24 hours later.
        end = _dt.datetime.combine(last_day, _dt.time(), zone).timestamp() + SECONDS_PER_DAY
    else:
        end = _dt.datetime.combine(last_day + _dt.timedelta(days=1), _dt.time(), zone).timestamp()
    return int(start.timestamp()), int(end)


def in_span(epoch: Column, first: str | _dt.date, last: str | _dt.date, tz: str = "UTC") -> Column:
    """True when the epoch's calendar date in ``tz`` lies between two days, inclusive.

    Expressed as a plain range on the epoch column, so Parquet can skip row groups and
    the predicate is pushed to the scan; a null epoch never matches.
    """
    lo, hi = span_bounds(first, last, tz)
    return (epoch >= F.lit(lo)) & (epoch < F.lit(hi))


def on_day(epoch: Column, day: str | _dt.date, tz: str = "UTC") -> Column:
    """True when the epoch's calendar date in ``tz`` equals ``day``."""
    return in_span(epoch, day, day, tz)


def in_date_range(epoch: Column) -> Column:
    """True when the epoch lies inside the years 1 to 9999 in every zone.

    A zone moves the date by at most 18 hours, so the check is widened by that much and
    the exact bound is then applied to the resulting day number.
    """
    slack = 18 * 3600
    return (epoch >= F.lit(MIN_EPOCH - slack)) & (epoch <= F.lit(MAX_EPOCH + slack))


# White space trimmed from epoch text: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_white(text: Column) -> Column:
    """Text with surrounding white space removed (a plain trim only removes spaces)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_epoch_text(text: Column) -> Column:
    """Whole epoch seconds from text: trimmed, integer as is, decimal rounded half away from zero.

    Anything that is not an optionally signed number (empty, ``NaN``, ``null``, ``-``,
    ``undefined``) or that falls outside the signed 64-bit range gives null. The unit is
    never guessed: millisecond values pass through unchanged.
    """
    trimmed = trim_white(text)
    rounded = trimmed.try_cast("decimal(38,0)")  # string to decimal rounds half up (away from zero)
    return F.when(trimmed.rlike(EPOCH_TEXT_PATTERN), rounded.try_cast("bigint"))


def epoch_is_number_text(text: Column) -> Column:
    """True when epoch text (after trimming) is a number, whatever its range."""
    return trim_white(text).rlike(EPOCH_TEXT_PATTERN)


def to_epoch_seconds(col: Column, dtype: str) -> Column:
    """Normalise an epoch column of any stored type to whole seconds (long).

    Longs and ints pass through; text is parsed with :func:`parse_epoch_text`; doubles
    and decimals are rounded half away from zero first, since a cast alone truncates.
    """
    d = dtype.lower()
    if d in ("bigint", "long", "int", "integer", "smallint", "tinyint", "short", "byte"):
        return col.cast("bigint")
    if d in ("string", "varchar") or d.startswith("varchar") or d.startswith("char"):
        return parse_epoch_text(col)
    if d.startswith("decimal") or d in ("double", "float"):
        return F.round(col, 0).try_cast("bigint")
    raise TypeError(f"cannot read epoch seconds from a column of type {dtype}")


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_utc_wall(epoch: Column) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) ``epoch`` seconds after 1970-01-01T00:00Z.

    Null when the epoch is null or the result leaves the years 1 to 9999.
    """
    inside = (epoch >= F.lit(MIN_EPOCH)) & (epoch <= F.lit(MAX_EPOCH))
    return F.when(inside, F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ)))


def text_epoch_to_utc_wall(text: Column) -> Column:
    """UTC wall-clock time of epoch text in seconds, its fraction rounded to microseconds.

    After trimming, the text must be a sign or none, digits, and maybe a point and more digits.
    Anything else gives null, as does a result outside the years 1 to 9999.
    """
    trimmed = trim_white(text)
    micros = F.try_multiply(trimmed.try_cast("decimal(38,6)"), F.lit(1_000_000)).try_cast("bigint")
    inside = micros.between(MIN_EPOCH * 1_000_000, MAX_EPOCH * 1_000_000 + 999_999)
    readable = trimmed.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    return F.when(readable & inside, F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ)))


def has_date(epoch: Column, tz: str = "UTC") -> Column:
    """True when the epoch's calendar date in ``tz`` lies in the years 1 to 9999.

    For a fixed offset this is an exact range on the epoch itself: cheap, and pushed into
    the Parquet scan when the epoch is a stored column. A null epoch gives null, which a
    filter treats as false; the range is left bare so that the scan can take it.
    """
    off = fixed_offset_seconds(tz)
    if off is not None:
        return epoch.between(MIN_EPOCH - off, MAX_EPOCH - off)
    return epoch_to_date(epoch, tz).isNotNull()


def epoch_to_date(epoch: Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of the instant ``epoch`` seconds after 1970-01-01T00:00Z.

    Null when the epoch is null or the date falls outside the years 1 to 9999. Fixed
    offsets use whole-day arithmetic on the epoch; region names use ``convert_timezone``
    on the UTC wall time, so daylight-saving rules apply.
    """
    off = fixed_offset_seconds(tz)
    if off is not None:
        day_no = F.floor((epoch + F.lit(off)) / F.lit(SECONDS_PER_DAY)).cast("int")
        # The guard comes first, so a wild clock near the long limit is never shifted.
        return F.when(epoch.between(MIN_EPOCH - off, MAX_EPOCH - off), F.date_from_unix_date(day_no))
    wall_utc = F.when(in_date_range(epoch), F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ)))
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))
    return F.when(day.between(F.expr("DATE'0001-01-01'"), F.expr("DATE'9999-12-31'")), day)
