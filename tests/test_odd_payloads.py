"""Payloads, clocks and reruns that are easy to get wrong, each with its stated answer.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trackwise.functions.dates import clock_text_to_epoch_millis
from trackwise.functions.epoch import text_epoch_to_utc_wall
from trackwise.functions.payload import MALFORMED, OBJECT, as_json, classify_json_text, json_kind, scan_json
from trackwise.operators import metrics, probes, quality
from trackwise.sources.logs import TRACK_SCHEMA

LONG = "7" * 5000


def _texts(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "event_id bigint, ext_body string")


def test_long_integers_are_standard_json(spark):
    df = _texts(spark, '{"n": %s}' % LONG)
    assert df.select(json_kind(F.col("ext_body"))).first()[0] == OBJECT


@pytest.mark.parametrize("text", [
    "", "1", "-0.5e+3", "01", "1.", "+1", "[1,]", "[,1]", "[1 2]", "[]]", "{}", "{,}", '{"a":1,}', '{"a"}', '{"a":}', '{"a" :1 , "b":[{"a":2}]}',
    '{"a":1 "b":2}', "{1:2}", '"a\tb"', r'"\x"', r'"\u12"', '{"a":1,"a":2}', r'{"a":1,"\u0061":2}', "nul", "true false", " [1] ", "NaN", "[}", '{"a":[1}]', "'a'", '"\x7f"',
])
def test_scanning_agrees_with_the_decoder(text):
    found = scan_json(text)
    assert found[0] == (classify_json_text(text) if text else MALFORMED)
    if found[0] == OBJECT:
        assert {k: json.loads(v) for k, v in found[1]} == json.loads(text)


@pytest.mark.parametrize("use", [as_json])
def test_json_is_checked_once_per_row(spark, use):
    plan = _texts(spark, "{}").select(use(F.col("ext_body")))._jdf.queryExecution().executedPlan().toString()
    evaluated = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(evaluated) == 1 and evaluated[0].split("], [")[0].count("_classify_batch(") == 1


def test_clock_text_with_a_line_end_is_unreadable(spark):
    df = spark.createDataFrame([("2025-03-18T01:02:03Z\n",), ("2025-03-18 01:02:03\n",)], "t string")
    assert [r[0] for r in df.select(clock_text_to_epoch_millis(F.col("t"))).collect()] == [None, None]


def test_text_epochs_keep_their_fraction(spark):
    texts = ["1726991155", " 1726617599.6 ", "-0.0000005", "5.", "NaN", "", None, "1726991155000"]
    texts += [sign + "9" * n + rest for n in range(26, 42) for sign in ("", "-") for rest in ("", ".5")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_epoch_to_utc_wall(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2024, 9, 22, 7, 45, 55), dt.datetime(2024, 9, 17, 23, 59, 59, 600000)]
    assert got[3:] == [None] * (len(texts) - 3)


def _track(spark, rows):
    return spark.createDataFrame([(i, u, c, "view", "view", body, None, None, None, "2025-03-18") for i, u, c, body in rows], TRACK_SCHEMA)


def test_arm_balance(spark):
    at = 1742256000
    body = {"A": '{"ab_tag": "A"}', "B": '{"ab_tag": "B"}', " A": '{"ab_tag": " A"}'}
    rows = [(1, 1, at, "A"), (2, 1, at, "A"), (3, 2, at, "A"), (4, 3, at, "A"), (5, 4, at, "B"), (6, 5, at, "A"), (7, 5, at, "B"), (8, 6, at, " A"), (9, None, at, "B"), (10, 7, 0, "B")]
    log = _track(spark, [(i, u, c, body[t]) for i, u, c, t in rows])
    assert tuple(probes.tag_arm_balance(log, "A", "B", "2025-03-12", "2025-03-18").first()) == (3, 1, 1, 1.0)
    assert tuple(probes.tag_arm_balance(log, "x", "y", "2025-03-12", "2025-03-18").first()) == (0, 0, 0, None)


def test_retries_tell_null_from_empty_text_and_shuffle_no_payload(spark):
    log = _track(spark, [(1, 1, 5, None), (2, 1, 5, ""), (3, 1, 5, None)])
    found = quality.retry_duplicates(log)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert all("ext_body" not in line for line in plan.splitlines() if "Exchange" in line)


def test_user_rows_are_not_shuffled_by_day(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = metrics.heavy_users(_track(spark, [(1, 1, 5, None)]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
