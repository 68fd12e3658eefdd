"""Visits, funnels, retention, experiment readouts and the refreshed daily series."""

from __future__ import annotations

import os

import numpy as np
import pytest

from oracle import assert_same, normalise, spark_rows
from trackwise.operators import experiments, journeys, propensity
from trackwise.plans import dates, users

EVENTS = "uid bigint, created_at bigint, event string"
CASES = [
    (users.user_sessions, users.USER_SESSIONS_SQL),
    (users.topup_funnel, users.TOPUP_FUNNEL_SQL),
    (users.user_retention, users.USER_RETENTION_SQL),
    (users.experiment_readout, users.EXPERIMENT_READOUT_SQL),
    (dates.text_epoch_to_timestamp, dates.TEXT_EPOCH_TO_TIMESTAMP_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_same_as_sql(spark, data_root, job, sql, size):
    folder = os.path.join(data_root, size)
    assert_same(job(spark, folder), folder, sql)


def test_sessions_break_after_the_gap_only(spark):
    times = [-5, 0, 10, 20, 31, 31, 2**63 - 1, -(2**63)]
    events = spark.createDataFrame([(1, t, "x") for t in times] + [(None, 5, "x"), (1, None, "x")], EVENTS)
    assert normalise(spark_rows(journeys.user_sessions(events, gap=10))[1]) == [
        (1, -(2**63), -(2**63), 1), (1, -5, 20, 4), (1, 31, 31, 2), (1, 2**63 - 1, 2**63 - 1, 1),
    ]


def test_funnel_takes_any_choice_of_rows_within_the_window(spark):
    day = 86400
    rows = [
        (1, day - 5, "a"), (1, day - 5, "b"), (1, 2 * day - 5, "c"),  # equal times, exactly one day, two stretches
        (2, 0, "a"), (2, 10, "b"), (2, day + 1, "c"),  # a second too late
        (3, 0, "a"), (3, day, "a"), (3, day + 1, "b"), (3, day + 2, "c"),  # a later start saves it
        (4, 5, "b"), (4, 6, "a"), (4, 7, "c"),  # wrong order
        (5, 1, "b"), (None, 1, "a"), (6, None, "a"), (-1, -3, "a"), (-1, 4, "b"),
    ]
    found = journeys.funnel(spark.createDataFrame(rows, EVENTS), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in found] == [(1, "a", 5, 1.0), (2, "b", 4, 0.8), (3, "c", 2, 0.4)]
    nobody = journeys.funnel(spark.createDataFrame([], EVENTS), ["a", "b"]).collect()
    assert [tuple(r) for r in nobody] == [(1, "a", 0, None), (2, "b", 0, None)]


def test_readout_counts_only_what_follows(spark):
    given = [(1, "e", "ctrl", 10), (1, "e", "ctrl", 50), (2, "e", "a", 10), (3, "e", "a", 10), (4, "e", "a", 1), (4, "e", "A", 2), (5, "e", None, 1)]
    log = [(1, 9, "see"), (1, 20, "see"), (1, 19, "buy"), (2, 10, "see"), (2, 10, "buy"), (3, 10, "see"), (3, 99, "buy"), (4, 5, "see")]
    out = experiments.experiment_readout(
        spark.createDataFrame(given, "uid bigint, experiment string, variant string, assigned_at bigint"),
        spark.createDataFrame(log, EVENTS), "see", "buy", end=99,
    )
    rows = {r.variant: r for r in out.collect()}
    assert tuple(rows["ctrl"]) == ("e", "ctrl", 1, 1, 0, 0.0, None)
    assert tuple(rows["a"])[:6] == ("e", "a", 2, 2, 1, 0.5)
    assert rows["a"].z == pytest.approx(0.5 / (1 / 3 * 2 / 3 * 1.5) ** 0.5)


def test_topup_scores_rank_users_and_ignore_the_future(spark, data_root):
    folder, cutoff, month = os.path.join(data_root, "sf0.1"), 1740787200, 2592000
    events = users.both_logs(spark, folder).cache()
    scores = {r.uid: r.score for r in propensity.goal_scores(events, "topup_success", cutoff, month).collect()}
    known = events.where(f"uid is not null and created_at < {cutoff}")
    assert scores.keys() == {r.uid for r in known.select("uid").distinct().collect()}
    before = propensity.goal_scores(known, "topup_success", cutoff, month).collect()
    assert all(abs(r.score - scores[r.uid]) < 1e-3 for r in before)

    ahead = events.where(f"event = 'topup_success' and created_at >= {cutoff} and created_at < {cutoff + month}")
    did = {r.uid for r in ahead.select("uid").distinct().collect()} & scores.keys()
    rest = np.sort([s for uid, s in scores.items() if uid not in did])
    own = np.array([scores[uid] for uid in did])
    above = (np.searchsorted(rest, own, "left") + np.searchsorted(rest, own, "right")) / 2 / len(rest)
    assert above.mean() > 0.68 and abs(np.mean(list(scores.values())) - len(did) / len(scores)) < 0.05


def test_topup_scores_without_any_goal(spark):
    events = spark.createDataFrame([(1, 5, "x"), (1, -(2**63), None), (2, 2**63 - 1, "goal"), (None, 1, "goal"), (3, None, "x")], EVENTS)
    found = propensity.goal_scores(events, "goal", 100, 10).collect()
    assert [r.uid for r in found] == [1] and 0 <= found[0].score <= 1
    assert propensity.goal_scores(events.limit(0), "goal", 100, 10).collect() == []
