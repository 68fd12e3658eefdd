"""Data-quality checks on the raw logs: epoch health, client retries and naming drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.epoch import epoch_is_number_text, parse_epoch_text, trim_white

# 2024-09-01T00:00Z and 2025-04-01T00:00Z: the span the logs are expected to cover.
SPAN_LO = 1725148800
SPAN_HI = 1743465600


def _status(missing: Column, unreadable: Column, value: Column, lo: int, hi: int) -> Column:
    return (
        F.when(missing, F.lit("missing"))
        .when(unreadable, F.lit("unreadable"))
        .when(value < F.lit(lo), F.lit("before"))
        .when(value >= F.lit(hi), F.lit("after"))
        .otherwise(F.lit("in_span"))
    )


def epoch_status_track(log: DataFrame, lo: int = SPAN_LO, hi: int = SPAN_HI) -> DataFrame:
    """``source='track'`` and an epoch status per tracking-log row."""
    c = F.col("created_at")
    return log.select(F.lit("track").alias("source"), _status(c.isNull(), F.lit(False), c, lo, hi).alias("status"))


def epoch_status_user(log: DataFrame, lo: int = SPAN_LO, hi: int = SPAN_HI) -> DataFrame:
    """``source='user'`` and an epoch status per user-log row (its epoch is text).

    A number too large for a long still has a side: it compares as a decimal.
    """
    text = F.col("created_at")
    trimmed = trim_white(text)
    beyond = F.when(trimmed.startswith("-"), F.lit(lo - 1)).otherwise(F.lit(hi)).cast("decimal(38,0)")
    value = F.coalesce(parse_epoch_text(text).cast("decimal(38,0)"), trimmed.try_cast("decimal(38,0)"), beyond)
    status = _status(text.isNull(), ~epoch_is_number_text(text), value, lo, hi)
    return log.select(F.lit("user").alias("source"), status.alias("status"))


def epoch_quality(track: DataFrame, user: DataFrame, lo: int = SPAN_LO, hi: int = SPAN_HI) -> DataFrame:
    """Rows per log and epoch status: ``source, status, rows``."""
    both = epoch_status_track(track, lo, hi).unionByName(epoch_status_user(user, lo, hi))
    return both.groupBy("source", "status").agg(F.count(F.lit(1)).alias("rows"))


def _content(log: DataFrame, id_col: str) -> Column:
    """A 256-bit digest of every column but the id. Null columns are left out of the digested
    text, so null differs from empty text."""
    others = [F.col(c) for c in log.columns if c != id_col]
    return F.unhex(F.sha2(F.to_json(F.struct(*others)), 256))


def retry_duplicates(log: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Groups of rows equal in every column but the id: ``first_event_id, copies``.

    Two nulls are equal and text is compared exactly. Rows are grouped by a digest, so the
    shuffle carries 32 bytes per distinct row and task, never the payloads.
    """
    return (
        log.groupBy(_content(log, id_col).alias("_content"))
        .agg(F.min(id_col).alias("first_event_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_event_id", "copies")
    )


def without_retries(log: DataFrame, columns: Sequence[str], id_col: str = "event_id") -> DataFrame:
    """``id_col`` and ``columns`` of the log, with each group of client retries (rows equal in
    every column but the id) collapsed to its first row, the one with the smallest id.

    Planned as an aggregate, so each task collapses its own copies before the shuffle, which
    carries the digest and the columns asked for.
    """
    kept = log.groupBy(_content(log, id_col).alias("_content"), *columns).agg(F.min(id_col).alias(id_col))
    return kept.select(id_col, *columns)


def event_name_pairs(log: DataFrame) -> DataFrame:
    """Row counts per distinct ``(event, event_name)`` pair, both as stored."""
    return log.groupBy("event", "event_name").agg(F.count(F.lit(1)).alias("rows"))
