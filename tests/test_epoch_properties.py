"""Properties of the epoch conversions against Python's own date arithmetic."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackwise.functions.epoch import MAX_EPOCH, MIN_EPOCH, epoch_to_date, has_date, on_day

EPOCHS = st.one_of(
    st.integers(min_value=1_600_000_000, max_value=1_800_000_000),  # ordinary clocks
    st.integers(min_value=MIN_EPOCH - 200_000, max_value=MIN_EPOCH + 200_000),  # year 1
    st.integers(min_value=MAX_EPOCH - 200_000, max_value=MAX_EPOCH + 200_000),  # year 9999
    st.integers(min_value=-(2**63), max_value=2**63 - 1),  # anything a long holds
)
OFFSETS = st.integers(min_value=-14 * 4, max_value=14 * 4).map(lambda q: q * 900)  # quarter hours


def _offset_name(seconds: int) -> str:
    sign = "-" if seconds < 0 else "+"
    h, m = divmod(abs(seconds) // 60, 60)
    return f"{sign}{h:02d}:{m:02d}"


def _python_date(epoch: int, zone) -> _dt.date | None:
    try:
        local = _dt.datetime.fromtimestamp(epoch, _dt.timezone.utc).astimezone(zone)
    except (OverflowError, ValueError, OSError):
        return None
    return local.date()


def _fixed_date(epoch: int, offset: int) -> _dt.date | None:
    shifted = epoch + offset
    if not MIN_EPOCH <= shifted <= MAX_EPOCH:
        return None
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=shifted // 86400)


@settings(max_examples=8, deadline=None)
@given(epochs=st.lists(EPOCHS, min_size=1, max_size=200), offset=OFFSETS)
def test_fixed_offset_dates(spark, epochs, offset):
    tz = _offset_name(offset)
    df = spark.createDataFrame([(e,) for e in epochs], "e bigint")
    got = df.select("e", epoch_to_date(F.col("e"), tz).alias("d"), has_date(F.col("e"), tz).alias("h")).collect()
    for r in got:
        want = _fixed_date(r.e, offset)
        assert r.d == want, (r.e, tz)
        assert bool(r.h) == (want is not None)


@settings(max_examples=5, deadline=None)
@given(epochs=st.lists(st.integers(min_value=1_600_000_000, max_value=1_800_000_000), min_size=1, max_size=200))
def test_region_dates_and_day_filter(spark, epochs):
    tz = "America/Los_Angeles"
    zone = ZoneInfo(tz)
    df = spark.createDataFrame([(e,) for e in epochs], "e bigint")
    got = {r.e: r.d for r in df.select("e", epoch_to_date(F.col("e"), tz).alias("d")).collect()}
    assert got == {e: _python_date(e, zone) for e in epochs}
    day = _python_date(epochs[0], zone)
    on = {r.e for r in df.where(on_day(F.col("e"), day, tz)).collect()}
    assert on == {e for e in epochs if got[e] == day}
