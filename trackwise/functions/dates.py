"""Dates and times written as text: arrival dates and device wall-clock times.

Parsing is strict and never raises: text that does not have the expected shape, or names
an impossible date such as February 30, gives null. Shapes are checked with a regular
expression first, and the calendar check is Spark's own ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.functions.epoch import fixed_offset_seconds, trim_white

YMD = "yyyy-M-d"  # four-digit year, month and day of one or two digits


def parse_date(text: Column, fmt: str = YMD) -> Column:
    """Date from text in a Spark datetime pattern; null when it does not match as a whole.

    The default pattern reads month and day with one or two digits. Note that ``DD`` in a
    Spark pattern is the day of the year, not of the month.
    """
    parsed = F.try_to_date(text, fmt)
    if fmt == YMD:
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), parsed)
    return parsed


def text_to_date(text: Column) -> Column:
    """The calendar date written at the start of a date-time text, taken as written.

    After trimming, the text must start with ``yyyy-M-d`` (month and day of one or two
    digits) forming a real date, followed by the end, a space or ``T``. No zone conversion
    is applied, and the time part never rounds the date up.
    """
    head = F.regexp_extract(trim_white(text), r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:$|[ T])", 1)
    return F.try_to_date(F.nullif(head, F.lit("")), YMD)


# Device clock text: date, then either a space and a time read in the device zone, or 'T',
# a time and 'Z' read as UTC; the time may carry a fraction of one to three digits.
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?"
_CLOCK = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {_TIME}|T{_TIME}Z)\z"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def clock_text_to_epoch_millis(text: Column, tz: str = "+08:00") -> Column:
    """Epoch milliseconds of a device clock text, or null when it is not readable.

    Two forms are read: ``yyyy-MM-dd HH:mm:ss[.SSS]`` as wall time in ``tz``, and
    ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` as UTC. Anything else (other separators, a missing
    ``Z`` after ``T``, impossible dates or times) gives null.

    One regular expression checks the shape; the fields then sit at fixed positions and
    are cut out with ``substring``, which keeps the generated code small and fast.
    """
    zulu = text.endswith("Z")
    body_len = F.length(text) - F.when(zulu, F.lit(1)).otherwise(F.lit(0))
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh = F.substring(text, 12, 2).try_cast("int")
    mi = F.substring(text, 15, 2).try_cast("int")
    ss = F.substring(text, 18, 2).try_cast("int")
    frac = F.substring(text, F.lit(21), body_len - F.lit(20))
    millis = F.when(body_len > 19, F.rpad(frac, 3, "0").try_cast("int")).otherwise(F.lit(0))
    wall_ms = (
        F.unix_date(day).cast("bigint") * F.lit(86_400_000)
        + hh.cast("bigint") * 3_600_000
        + mi.cast("bigint") * 60_000
        + ss.cast("bigint") * 1000
        + millis.cast("bigint")
    )
    off = fixed_offset_seconds(tz)
    if off is not None:
        local_ms = wall_ms - F.lit(off * 1000)
    else:
        wall = F.timestamp_add("MILLISECOND", wall_ms, F.expr(_EPOCH_NTZ))
        utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
        local_ms = F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), utc)
    instant_ms = F.when(zulu, wall_ms).otherwise(local_ms)
    return F.when(is_clock_text(text), instant_ms)


def is_clock_text(text: Column) -> Column:
    """True when a device clock text is readable by :func:`clock_text_to_epoch_millis`."""
    return text.rlike(_CLOCK) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
