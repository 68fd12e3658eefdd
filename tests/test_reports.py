"""PV/UV reports, date views and quality checks against SQL run in DuckDB."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from trackwise.operators import metrics
from trackwise.operators.conform import combined_events, union_logs, conform
from trackwise.plans import dates, quality, reports, views


def test_session_zone_does_not_matter(spark, sf001):
    before = normalise(reports.daily_pv_uv_series(spark, sf001).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = normalise(reports.daily_pv_uv_series(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_laws_of_daily_pv_uv(spark, sf001):
    rows = reports.daily_pv_uv(spark, sf001).collect()
    assert all(r.uv <= r.pv for r in rows)
    day_rows = (
        reports.both_logs(spark, sf001)
        .where(F.col("created_at").between(1726617600, 1726703999))
        .count()
    )
    assert sum(r.pv for r in rows) == day_rows
    assert sum(r.pv for r in reports.total_pv_uv(spark, sf001).collect()) == (
        spark.read.parquet(os.path.join(sf001, "track_log.parquet")).count()
        + spark.read.parquet(os.path.join(sf001, "user_log.parquet")).count()
    )


def test_series_row_equals_single_day(spark, sf001):
    series = reports.daily_pv_uv_series(spark, sf001).where(F.col("day") == _dt.date(2025, 3, 18))
    single = reports.daily_pv_uv(spark, sf001, day="2025-03-18").withColumn("day", F.lit(_dt.date(2025, 3, 18)))
    assert normalise(series.collect()) == normalise(single.select("day", "event", "pv", "uv").collect())


def _edge_logs(spark):
    track = spark.createDataFrame(
        [
            (1, 1726617600, "view"),  # first second of the UTC day
            (1, 1726617600, "view"),  # repeated within a log
            (2, 1726703999, "view"),  # last second of the UTC day
            (3, 1726704000, "view"),  # next UTC day
            (3, 1726617599, "view"),  # previous UTC day
            (None, 1726650000, "pay"),  # no user
            (4, 1726650000, None),  # no event
            (5, None, "view"),  # no time
        ],
        "uid bigint, created_at bigint, event string",
    )
    user = spark.createDataFrame(
        [(1, "1726617600", "view"), (6, " 1726650000 ", "view")],
        "uid bigint, created_at string, event string",
    )
    return combined_events(track, user, with_source=False)


def test_edge_day_utc_and_offset(spark):
    events = _edge_logs(spark)
    utc = {(r.event, r.pv, r.uv) for r in metrics.daily_pv_uv(events, "2024-09-18", "UTC").collect()}
    assert utc == {("view", 5, 3), ("pay", 1, 0), (None, 1, 1)}
    west = {(r.event, r.pv, r.uv) for r in metrics.daily_pv_uv(events, "2024-09-18", "-08:00").collect()}
    assert west == {("view", 3, 3), ("pay", 1, 0), (None, 1, 1)}


def test_edge_new_users_utc_and_offset(spark):
    events = _edge_logs(spark)
    d = _dt.date

    def got(tz):
        return {(r.day, r.users, r.new_users, r.returning_users) for r in metrics.daily_new_users(events, tz).collect()}

    assert got("UTC") == {(d(2024, 9, 17), 1, 1, 0), (d(2024, 9, 18), 4, 4, 0), (d(2024, 9, 19), 1, 0, 1)}
    assert got("-08:00") == {(d(2024, 9, 17), 2, 2, 0), (d(2024, 9, 18), 4, 3, 1)}


def test_new_users_laws(spark, sf001):
    events = reports.both_logs(spark, sf001)
    rows = metrics.daily_new_users(events, "+08:00").collect()
    # Days whose rows all lack a user have no users to split.
    daily = {r.day: r.uv for r in metrics.daily_active_users(events, "+08:00").collect() if r.uv}
    assert {r.day: r.users for r in rows} == daily
    assert all(r.users == r.new_users + r.returning_users for r in rows)
    dated_users = metrics.with_day(events, "+08:00").where(F.col("uid").isNotNull()).select("uid").distinct().count()
    assert sum(r.new_users for r in rows) == dated_users


def test_union_with_itself_doubles_pv_keeps_uv(spark, sf001):
    events = reports.both_logs(spark, sf001)
    once = {r.event: (r.pv, r.uv) for r in metrics.total_pv_uv(events).collect()}
    twice = {r.event: (r.pv, r.uv) for r in metrics.total_pv_uv(events.unionByName(events)).collect()}
    assert twice == {k: (2 * pv, uv) for k, (pv, uv) in once.items()}


def test_union_rejects_mixed_uid_types(spark):
    a = spark.createDataFrame([(1, 10, "x")], "uid bigint, created_at bigint, event string")
    b = spark.createDataFrame([("1", 10, "x")], "uid string, created_at bigint, event string")
    with pytest.raises(TypeError):
        union_logs([conform(a), conform(b)])


def test_approx_within_bounds(spark, sf001):
    exact = {(r.day, r.event): r.uv for r in reports.daily_pv_uv_series(spark, sf001).collect()}
    approx = reports.approx_daily_uv(spark, sf001).collect()
    assert len(approx) == len(exact)
    errors = [abs(r.uv_approx - exact[(r.day, r.event)]) / max(1, exact[(r.day, r.event)]) for r in approx]
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(r.uv_approx <= r.pv for r in approx)
    exact_range = {r.event: r.uv for r in reports.range_pv_uv(spark, sf001, "2024-09-01", "2025-03-31").collect()}
    for r in reports.approx_range_uv(spark, sf001).collect():
        assert abs(r.uv_approx - exact_range[r.event]) <= 0.25 * max(1, exact_range[r.event])


def test_run_stamp_is_one_value(spark, sf001):
    start = _dt.datetime.now()
    rows = dates.run_stamp(spark, sf001).agg(F.count("*").alias("n"), F.count_distinct("run_ts").alias("k"),
                                             F.min("run_ts").alias("ts")).collect()[0]
    end = _dt.datetime.now()
    assert rows.k == 1
    assert rows.n == spark.read.parquet(os.path.join(sf001, "track_log.parquet")).count()
    assert start - _dt.timedelta(seconds=1) <= rows.ts <= end + _dt.timedelta(seconds=1)


def test_retry_groups_are_disjoint(spark, sf001):
    rows = quality.retry_duplicates(spark, sf001).collect()
    assert all(r.copies >= 2 for r in rows)
    assert len({r.first_event_id for r in rows}) == len(rows)


def test_epoch_quality_sums_to_table_rows(spark, sf001):
    counts = {}
    for r in quality.epoch_quality(spark, sf001).collect():
        counts[r.source] = counts.get(r.source, 0) + r.rows
    assert counts["track"] == spark.read.parquet(os.path.join(sf001, "track_log.parquet")).count()
    assert counts["user"] == spark.read.parquet(os.path.join(sf001, "user_log.parquet")).count()


def test_run_time_and_epoch_helpers(spark):
    from trackwise.operators.conform import epoch_seconds, with_run_time

    df = spark.createDataFrame([("1726617599.5",), (" 17 ",), ("NaN",)], "created_at string")
    assert [r.created_at for r in epoch_seconds(df).collect()] == [1726617600, 17, None]
    stamped = with_run_time(df).agg(F.count_distinct("run_ts").alias("k")).first()
    assert stamped.k == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retry_free_pv_uv(spark, data_root, folder):
    import collections

    import brute

    d = os.path.join(data_root, folder)
    groups = {}
    for r in brute.rows(d, "track_log"):
        key = tuple(v for k, v in r.items() if k != "event_id")
        groups.setdefault(key, r)
    pv = collections.Counter()
    users = collections.defaultdict(set)
    for r in groups.values():
        day = brute.utc_day(r["created_at"])
        if day is None:
            continue
        pv[(day, r["event"])] += 1
        if r["uid"] is not None:
            users[(day, r["event"])].add(r["uid"])
    want = {k: (n, len(users[k])) for k, n in pv.items()}
    got = {(r.day, r.event): (r.pv, r.uv) for r in quality.retry_free_pv_uv(spark, d).collect()}
    assert got == want
