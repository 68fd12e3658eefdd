"""Per-user reports on random small logs against plain Python versions of their rules."""

from __future__ import annotations

import collections
import datetime as _dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trackwise.operators import metrics, probes

DAY0 = 1742256000  # 2025-03-18T00:00:00Z
USERS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
TIMES = st.one_of(st.none(), st.integers(min_value=DAY0 - 2 * 86400, max_value=DAY0 + 3 * 86400))
# Tag values, including the empty tag, padded spellings, a number, JSON null and no tag at all.
TAGS = st.sampled_from(["A", "B", " A", "", "7", None, "missing"])
OFFSETS = st.sampled_from(["UTC", "+08:00", "-05:30"])

TRACK_SCHEMA = (
    "event_id bigint, uid bigint, created_at bigint, event string, event_name string, ext_body string, "
    "client_time string, platform string, app_version string, dt string"
)


def _payload(tag):
    if tag == "missing":
        return '{"page":"x"}'
    if tag == "7":
        return '{"ab_tag":7}'
    return json.dumps({"ab_tag": tag})


def _local_day(epoch: int, tz: str) -> _dt.date:
    if tz == "UTC":
        offset = 0
    else:
        sign = -1 if tz[0] == "-" else 1
        offset = sign * (int(tz[1:3]) * 3600 + int(tz[4:6]) * 60)
    return _dt.datetime.fromtimestamp(epoch + offset, _dt.timezone.utc).date()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(USERS, TIMES), max_size=25), tz=OFFSETS)
def test_daily_new_users_matches_python(spark, rows, tz):
    events = spark.createDataFrame(
        [(uid, t, "view") for uid, t in rows] or [(None, None, None)], "uid bigint, created_at bigint, event string"
    )
    days = collections.defaultdict(set)
    for uid, t in rows:
        if uid is not None and t is not None:
            days[uid].add(_local_day(t, tz))
    want = collections.defaultdict(lambda: [0, 0, 0])
    for seen in days.values():
        first = min(seen)
        for d in seen:
            want[d][0] += 1
            want[d][1 if d == first else 2] += 1
    got = {r.day: [r.users, r.new_users, r.returning_users] for r in metrics.daily_new_users(events, tz).collect()}
    assert got == dict(want)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(USERS, TAGS), max_size=25))
def test_tag_crossover_users_matches_python(spark, rows):
    log = spark.createDataFrame(
        [(i, uid, DAY0, "e", "e", _payload(tag), None, None, None, "d") for i, (uid, tag) in enumerate(rows)]
        or [(0, None, None, None, None, None, None, None, None, "d")],
        TRACK_SCHEMA,
    )
    values = collections.defaultdict(set)
    for uid, tag in rows:
        if uid is not None and tag not in (None, "", "missing"):
            values[uid].add(tag)
    want = collections.defaultdict(lambda: [0, 0])
    for tags in values.values():
        for t in tags:
            want[t][0] += 1
            want[t][1] += len(tags) > 1
    got = {r.ab_tag: [r.users, r.crossover_users] for r in probes.tag_crossover_users(log).collect()}
    assert got == dict(want)
