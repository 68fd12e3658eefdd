"""Catalog-table readers: the same rows as the file readers, and drift caught up front."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from trackwise.operators import metrics
from trackwise.operators.conform import combined_events
from trackwise.sources.logs import (
    TRACK_COLUMNS,
    track_log,
    track_log_table,
    user_log,
    user_log_table,
)


def test_tables_read_like_files(spark, sf001):
    track_log(spark, sf001).select(*reversed(TRACK_COLUMNS)).createOrReplaceTempView("track_log_view")
    user_log(spark, sf001).createOrReplaceTempView("user_log_view")
    from_tables = combined_events(track_log_table(spark, "track_log_view"), user_log_table(spark, "user_log_view"))
    from_files = combined_events(track_log(spark, sf001), user_log(spark, sf001))
    assert track_log_table(spark, "track_log_view").columns == list(TRACK_COLUMNS)
    got = normalise(metrics.daily_pv_uv_series(from_tables).collect())
    assert got == normalise(metrics.daily_pv_uv_series(from_files).collect())


def test_table_drift_fails_before_running(spark, sf001):
    drifted = track_log(spark, sf001).withColumn("uid", F.col("uid").cast("string")).drop("dt")
    drifted.createOrReplaceTempView("drifted_track_log")
    with pytest.raises(ValueError) as err:
        track_log_table(spark, "drifted_track_log")
    assert "uid (string, expected bigint)" in str(err.value)
    assert "dt (missing, expected string)" in str(err.value)


def test_file_reader_keeps_stated_types(spark, sf001):
    path = os.path.join(sf001, "track_log.parquet")
    assert dict(spark.read.parquet(path).dtypes) == dict(track_log(spark, sf001).dtypes)
