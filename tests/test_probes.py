"""Experiment-tag checks against row-by-row Python versions."""

from __future__ import annotations

import collections
import datetime as _dt
import os

import pytest

import brute
from trackwise.operators import probes as probe_ops
from trackwise.plans import views

FOLDERS = ["sf0.01", "odd"]
DAY = _dt.date(2025, 3, 18)


def _track(data_root, folder):
    d = os.path.join(data_root, folder)
    return d, brute.rows(d, "track_log")


def _matches(source, event_name="profile_topup", day=DAY, value=""):
    out = {}
    for r in source:
        if r["event_name"] != event_name or brute.tag(r["ext_body"]) != value:
            continue
        if day is not None and brute.utc_day(r["created_at"]) != day:
            continue
        out[r["event_id"]] = r
    return out


def test_tag_crossover_users_edges(spark):
    # (uid, payload); payloads made up for the test.
    rows = [
        (1, '{"ab_tag":"A"}'),
        (1, '{"ab_tag":"A"}'),
        (1, '{"ab_tag":"B"}'),
        (2, '{"ab_tag":"A"}'),
        (2, '{"ab_tag":""}'),
        (2, '{"page":"x"}'),
        (3, '{"ab_tag":" A"}'),
        (None, '{"ab_tag":"B"}'),
        (4, "{bad"),
        (5, None),
    ]
    df = spark.createDataFrame(
        [(i, uid, 0, "e", "e", body, None, None, None, "d") for i, (uid, body) in enumerate(rows)],
        "event_id bigint, uid bigint, created_at bigint, event string, event_name string, ext_body string, "
        "client_time string, platform string, app_version string, dt string",
    )
    got = {r.ab_tag: (r.users, r.crossover_users) for r in probe_ops.tag_crossover_users(df).collect()}
    assert got == {"A": (2, 1), "B": (1, 1), " A": (1, 0)}


def test_tag_states(spark):
    # (payload, matches the empty tag); payloads made up for the test.
    cases = [
        ('{"ab_tag":""}', True),
        ("{'ab_tag':''}", True),
        ('{"ab_tag":"","ab_tag":"A"}', True),
        ('{"ab_tag":"A","ab_tag":""}', False),
        ('{"ab_tag":" "}', False),
        ('{"ab_tag":"A"}', False),
        ('{"ab_tag":7}', False),
        ('{"ab_tag":null}', False),
        ('{"AB_TAG":""}', False),
        ("{}", False),
        ('{"ab_tag":"",}', False),
        ("{bad", False),
        ('[{"ab_tag":""}]', False),
        ("", False),
        (None, False),
    ]
    day_epoch = 1742256000  # 2025-03-18T00:00:00Z
    df = spark.createDataFrame(
        [(i, 1, day_epoch + 60, "e", "profile_topup", body, None, None, None, "2025-03-18") for i, (body, _) in enumerate(cases)],
        "event_id bigint, uid bigint, created_at bigint, event string, event_name string, ext_body string, "
        "client_time string, platform string, app_version string, dt string",
    )
    got = {r.event_id for r in probe_ops.empty_tag_rows(df).collect()}
    assert got == {i for i, (_, hit) in enumerate(cases) if hit}


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_views(spark, data_root, folder):
    d, source = _track(data_root, folder)
    empty = {r["event_id"] for r in source if brute.tag(r["ext_body"]) == ""}
    assert {r.event_id for r in views.filter_empty_tag(spark, d).collect()} == empty
    assert {r.event_id for r in views.filter_conjunction(spark, d).collect()} == set(_matches(source))


def test_log_limit(spark, data_root):
    d, source = _track(data_root, "odd")
    by_id = {r["event_id"]: r for r in source}
    got = [r.asDict() for r in views.log_limit(spark, d).collect()]
    assert len(got) == min(10, len(source))
    assert all(by_id[r["event_id"]] == r for r in got)
