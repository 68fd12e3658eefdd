"""Readers for the three raw inputs: the tracking log, the user log and the delivery feed.

Each reader takes a path (a Parquet file or folder) or, in the ``*_table`` forms, a
table name of the session's catalog, and returns a lazy DataFrame, so
projections and filters applied later still reach the Parquet scan. Schemas are stated
rather than inferred, so a drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns of the tracking log, in table order.
TRACK_COLUMNS = (
    "event_id",
    "uid",
    "created_at",
    "event",
    "event_name",
    "ext_body",
    "client_time",
    "platform",
    "app_version",
    "dt",
)

TRACK_SCHEMA = (
    "event_id bigint, uid bigint, created_at bigint, event string, event_name string, "
    "ext_body string, client_time string, platform string, app_version string, dt string"
)
USER_SCHEMA = "uid bigint, created_at string, event string"
FEED_SCHEMA = "feed_id bigint, received_at timestamp, line string"
ASSIGNMENT_SCHEMA = "uid bigint, experiment string, variant string, assigned_at bigint"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_track_log(spark: SparkSession, path: str) -> DataFrame:
    """The tracking log: one row per client event with a JSON payload."""
    return _read(spark, path, TRACK_SCHEMA)


def read_user_log(spark: SparkSession, path: str) -> DataFrame:
    """The leaner user log; its epoch column is text."""
    return _read(spark, path, USER_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw deliveries of tracking records, one JSON line each."""
    return _read(spark, path, FEED_SCHEMA)


def read_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """A table of the session's catalog (or a temporary view) with the stated columns.

    The catalog keeps the table's own layout, so filters on its partition columns prune
    folders through the metastore. Its columns are checked against ``schema`` by name and
    type before anything runs: a missing column or a changed type fails here, as a stated
    read schema does for files. The stated columns come back in their stated order; any
    others are left out.
    """
    want = StructType.fromDDL(schema)
    df = spark.table(name)
    have = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name} ({have[f.name].simpleString() if f.name in have else 'missing'}, "
        f"expected {f.dataType.simpleString()})"
        for f in want.fields
        if have.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"table {name} does not have the expected columns: {', '.join(wrong)}")
    return df.select(*want.fieldNames())


def track_log_table(spark: SparkSession, name: str) -> DataFrame:
    """The tracking log held as a catalog table."""
    return read_table(spark, name, TRACK_SCHEMA)


def user_log_table(spark: SparkSession, name: str) -> DataFrame:
    """The user log held as a catalog table."""
    return read_table(spark, name, USER_SCHEMA)


def feed_table(spark: SparkSession, name: str) -> DataFrame:
    """The delivery feed held as a catalog table."""
    return read_table(spark, name, FEED_SCHEMA)


def track_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_track_log(spark, table_path(tables_dir, "track_log"))


def user_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_user_log(spark, table_path(tables_dir, "user_log"))


def track_log_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "track_log_feed"))


def ab_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged experiment assignments: which user was given which variant, and when."""
    return _read(spark, table_path(tables_dir, "ab_assignment"), ASSIGNMENT_SCHEMA)


def track_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tracking log as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(TRACK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered feed lines as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
