"""Active users, shared users, unusual traffic, variants in force, visit paths, experiment
intervals, payload changes and record history. Small rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_rows
from trackwise.operators import audience, history, journeys, paths
from trackwise.operators.experiments import experiment_intervals
from trackwise.operators.variants import event_variants
from trackwise.plans import audience as plans
from trackwise.plans import  users
from trackwise.plans.reports import BOTH_LOGS_SQL
from trackwise.sources.logs import ASSIGNMENT_SCHEMA

EVENTS = "uid bigint, created_at bigint, event string"
DAY = 86400
CASES = [
    (users.event_variants, users.EVENT_VARIANTS_SQL),
    (plans.rolling_active_users, plans.ROLLING_ACTIVE_USERS_SQL),
    (plans.traffic_anomalies, plans.TRAFFIC_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_same_as_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


# With a share of 1 no user, or just one, counts as busy; with a small one all do.
@pytest.mark.parametrize("stretch, busy_share", [(7, 0.001), (DAY, 0.001), (7, 1.0)])
def test_variant_in_force_is_the_latest_at_or_before(spark, stretch, busy_share):
    dice = random.Random(4)
    log = [(i, dice.choice([1, 2, None]), dice.choice([None, *range(-40, 60)])) for i in range(200)]
    given = [(dice.choice([1, 2, None]), dice.choice("xy"), dice.choice(["a", "B", None]), dice.randint(-50, 50)) for _ in range(60)]
    want = set()
    for event, uid, at in log:
        for experiment in "xy":
            marks = [(t, v) for u, e, v, t in given if u == uid is not None and e == experiment and v and at is not None and t <= at]
            if marks:
                last = max(t for t, _ in marks)
                want.add((event, experiment, min(v for t, v in marks if t == last), last))
    found = event_variants(spark.createDataFrame(log, "event_id long, uid long, created_at long"), spark.createDataFrame(given, ASSIGNMENT_SCHEMA), stretch, busy_share)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_events_are_dealt_out_once_to_find_their_variants(spark, odd):
    lines = users.event_variants(spark, odd)._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan parquet [event_id" in line)
    above, depth = [], lines[at].index("FileScan")
    for line in reversed(lines[:at]):
        start = re.search("[A-Za-z]", line).start()
        if start < depth:
            above, depth = [*above, line[start:].split()[0]], start
    assert above.count("Exchange") == 1


def test_busy_users_are_all_named(spark):
    uids = [*range(3000)] * 2 + [-1] * 700 + [-2] * 90 + [None] * 500
    named = journeys.busy_users(spark.createDataFrame([(uid,) for uid in uids], "uid bigint").repartition(5), 0.01)
    assert {-1, -2} <= {*named} and len(named) <= 100 and None not in named
    assert journeys.busy_users(spark.createDataFrame([], "uid bigint")) == []


def test_variants_without_events_or_assignments(spark):
    log = spark.createDataFrame([(1, 1, 5)], "event_id long, uid long, created_at long")
    given = spark.createDataFrame([(1, "x", "a", 5)], ASSIGNMENT_SCHEMA)
    assert event_variants(log.limit(0), given).collect() == event_variants(log, given.limit(0)).collect() == []
    assert [tuple(r) for r in event_variants(log, given).collect()] == [(1, "x", "a", 5)]


def test_any_span_is_answered_from_the_kept_tables(spark, odd, tmp_path):
    exact, sketched = str(tmp_path / "users"), str(tmp_path / "sketches")
    plans.rolling_active_users(spark, odd, path=exact)
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 18)
    found = {r.event: r.uv for r in audience.span_users(plans.read_user_days(spark, exact), first, last).collect()}
    inside = f"dated WHERE day BETWEEN DATE '{first}' AND DATE '{last}'"
    assert found == dict(duckdb_rows(odd, f"{BOTH_LOGS_SQL} SELECT event, count(DISTINCT uid) FROM {inside} GROUP BY event")[1])
    plans.event_user_overlap(spark, odd, path=sketched)
    members = defaultdict(set)
    for event, uid in duckdb_rows(odd, f"{BOTH_LOGS_SQL} SELECT DISTINCT event, uid FROM {inside} AND uid IS NOT NULL AND event IS NOT NULL")[1]:
        members[event].add(uid)
    rows = audience.event_user_overlap(plans.read_user_sketches(spark, sketched), first, last).collect()
    assert {(r.event_a, r.event_b) for r in rows} == set(itertools.combinations(sorted(members, key=str.encode), 2))
    for r in rows:
        a, b = members[r.event_a], members[r.event_b]
        assert abs(r.users_a - len(a)) <= 0.05 * len(a) and abs(r.users_both - len(a & b)) <= 0.05 * len(a | b)


def test_paths_are_those_of_every_visit(spark):
    dice = random.Random(6)
    rows = [(dice.choice([1, 2, 3, None]), dice.choice([None, *range(-60, 200)]), dice.choice(["a", "b", "c", "B", None]), i) for i in range(120)]
    rows += [(u, t, e, i + 1000) for u, t, e, i in rows[:40]]
    kept = {}
    for uid, at, event, i in sorted(rows, key=lambda r: r[3]):
        if None not in (uid, at, event):
            kept.setdefault((uid, at, event), i)
    ordered, visits = sorted((u, t, i, e) for (u, t, e), i in kept.items()), []
    for before, row in zip([None, *ordered], ordered):
        if before is None or before[0] != row[0] or row[1] - before[1] > 5:
            visits.append([])
        visits[-1].append(row[3])
    visits = [v for v in visits if len(v) > 1]
    found = Counter(p for v in visits for p in {*itertools.combinations(v, 2), *itertools.combinations(v, 3)})
    want = {(*p, None)[:3]: (n, n / len(visits)) for p, n in found.items() if n / len(visits) >= 0.2}
    got = paths.visit_paths(spark.createDataFrame(rows, EVENTS + ", event_id bigint"), gap=5, min_share=0.2)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want


def test_a_visit_without_pause_leaves_few_rows_to_compare(spark):
    dice = random.Random(7)
    events = [dice.choice("abc") for _ in range(3000)] + ["d", "a", "e"]
    rows = [(1, t // 2, e, t) for t, e in enumerate(events)] + [(2, 0, "e", 9000), (2, 1, "d", 9001), (3, 0, "a", 9002)]
    log = spark.createDataFrame(rows, EVENTS + ", event_id bigint")
    visits, cell = paths._visit_rows(log, 5)
    visits = visits.localCheckpoint()
    begins = visits.groupBy("uid", "_visit", "event").agg(F.min("at").alias("first"))
    assert visits.select("uid").distinct().count() == 2
    assert paths._telling_rows(visits, begins, cell).count() <= 5 * 5 + 2 * 2
    found = {tuple(r)[:3]: r.visits for r in paths.visit_paths(log, gap=5, min_share=0.5).collect()}
    after = {e: {*events[events.index(e) + 1 :]} for e in "abcde"}
    pairs = {(a, b, None) for a in after for b in after[a]}
    triples = {(a, b, c) for a, b, _ in pairs for c in events[events.index(b, events.index(a) + 1) + 1 :]}
    assert found == dict.fromkeys(pairs | triples | {("e", "d", None)}, 1)


def test_intervals_agree_with_redrawing_users(spark):
    dice = random.Random(8)
    given, log, counts = [(9, "e", "a", 0), (9, "e", "ctrl", 5)], [(9, 6, "shown")], defaultdict(list)
    for uid in range(100, 300):
        variant = dice.choice(["a", "ctrl"])
        shown, goal = dice.randint(1, 9), dice.randint(0, 4)
        given.append((uid, "e", variant, 10))
        log += [(uid, 10 + i, "shown") for i in range(shown)] + [(uid, 50, "goal")] * goal + [(uid, 9, "goal"), (uid, 100, "shown")]
        counts[variant].append((shown, goal))
    rows = experiment_intervals(spark.createDataFrame(given, ASSIGNMENT_SCHEMA), spark.createDataFrame(log, EVENTS), "shown", "goal", 100)
    found = {r.variant: r for r in rows.collect()}
    sums = {v: np.array(c).sum(axis=0) for v, c in counts.items()}
    assert found["ctrl"].diff is found["ctrl"].low is None and found["a"].users == len(counts["a"])
    assert found["a"].diff == pytest.approx(sums["a"][1] / sums["a"][0] - sums["ctrl"][1] / sums["ctrl"][0])
    rng, drawn = np.random.default_rng(0), {}
    for variant, own in counts.items():
        own = np.array(own)
        again = own[rng.integers(0, len(own), (20_000, len(own)))].sum(axis=1)
        drawn[variant] = again[:, 1] / again[:, 0]
    low, high = np.percentile(drawn["a"] - drawn["ctrl"], [2.5, 97.5])
    assert abs(found["a"].low - low) < 0.1 * (found["a"].diff - low) and abs(found["a"].high - high) < 0.1 * (high - found["a"].diff)
