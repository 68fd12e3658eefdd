"""Calendar dates for log rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.dates import YMD, parse_date
from trackwise.functions.epoch import epoch_to_date


def event_dates(
    log: DataFrame,
    fixed: str = "2023-02-11",
    fmt: str = YMD,
    keep: Sequence[str] = ("event_id",),
    tz: str = "UTC",
    epoch: str = "created_at",
) -> DataFrame:
    """``*keep, d_date, fixed_date``: each row's calendar date in ``tz`` beside a fixed date.

    ``d_date`` is the date of the instant ``epoch`` seconds after 1970-01-01T00:00Z, null
    outside the years 1 to 9999; ``fixed_date`` is ``fixed`` parsed with the Spark pattern
    ``fmt`` once (a constant folded by the optimizer), the same on every row. Repeated
    rows are kept; nothing is shuffled.
    """
    return log.select(
        *keep,
        epoch_to_date(F.col(epoch), tz).alias("d_date"),
        parse_date(F.lit(fixed), fmt).alias("fixed_date"),
    )
