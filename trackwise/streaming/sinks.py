"""Idempotent micro-batch tables that are folded as they grow.

Every micro-batch writes its rows under a ``batch_id`` partition. A batch replayed after a
failure rewrites exactly its own partition (dynamic overwrite), so a restarted query neither
loses nor doubles a batch. Keys are hashed into parts, and every so many batches the parts that
changed are written anew, as one fold under the number of the last batch it covers; files of
other parts stay as they are. Readers take each part's newest fold and the batches after the
last fold, so a read costs the state and a few batches, however long the stream has run.

A fold counts once it is listed in the table's index, which is written last and by one rename; one
that was cut off is written again when its batch is replayed. :func:`superseded` lists the files
that newer folds cover, for a retention job to remove when no reader uses them any more.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLD_EVERY = 20
# Parts of a table. A large table needs more, so that a batch touches few of them: choose a number
# that makes a part a few hundred megabytes, and keep it for as long as the table lives.
PARTS = 64
_INDEX = "part int, through bigint"


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The part that holds a row."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")


def replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` partitioned at ``path``, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; without rows as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The last batch that each part's newest fold covers: one number per part."""
    index = written(spark, os.path.join(path, "index"), _INDEX)
    index = index if before is None else index.where(F.col("through") < before)
    return {row.part: row.through for row in index.groupBy("part").agg(F.max("through").alias("through")).collect()}


def changed_parts(spark: SparkSession, path: str, batch_id: int) -> list[int]:
    """The parts that batches since the last fold before ``batch_id`` have rows of."""
    last = max(_newest(spark, path, batch_id).values(), default=-1)
    batches = written(spark, os.path.join(path, "batches"), "part int, batch_id bigint")
    rows = batches.where((F.col("batch_id") > last) & (F.col("batch_id") <= batch_id) & F.col("part").isNotNull())
    return [row.part for row in rows.select("part").distinct().collect()]


def write_fold(state: DataFrame, path: str, batch_id: int, keys: Sequence[str], parts: int, changed: Sequence[int]) -> None:
    """Keep ``state`` as the content of the parts ``changed`` after batch ``batch_id``."""
    placed = state.select("*", part_of(keys, parts), F.lit(batch_id).alias("through")).hint("rebalance", "part")
    replace_partitions(placed, os.path.join(path, "folds"), "through", "part")
    index = state.sparkSession.createDataFrame([(part, batch_id) for part in changed], _INDEX)
    replace_partitions(index.coalesce(1), os.path.join(path, "index"), "through")


def newest_fold(
    spark: SparkSession, path: str, schema: str, before: int | None = None, only: Sequence[int] | None = None
) -> tuple[DataFrame, int]:
    """The newest fold of every part (of those in ``only``), and the last batch that folds cover;
    no rows and -1 if there is none. Folds from batch ``before`` on are left out."""
    ends = _newest(spark, path, before)
    names = [f"{through}/{part}" for part, through in ends.items() if only is None or part in only]
    folds = written(spark, os.path.join(path, "folds"), f"{schema}, through bigint, part int")
    rows = folds.where(F.concat_ws("/", "through", "part").isin(names))
    return rows.drop("through", "part"), max(ends.values(), default=-1)


def superseded(spark: SparkSession, path: str) -> DataFrame:
    """``file``: data files of folds and batches at ``path`` that newer folds cover.

    Lines that a batch put in quarantine are in no fold, and their files are not listed.
    """
    ends = _newest(spark, path)
    names = [f"{through}/{part}" for part, through in ends.items()]
    last = max(ends.values(), default=-1)
    folds = written(spark, os.path.join(path, "folds"), "through bigint, part int")
    old = folds.where((F.col("through") <= last) & ~F.concat_ws("/", "through", "part").isin(names))
    batches = written(spark, os.path.join(path, "batches"), "part int, batch_id bigint")
    merged = batches.where((F.col("batch_id") <= last) & F.col("part").isNotNull())
    if not ends:
        return spark.createDataFrame([], "file string")
    files = [rows.select(F.col("_metadata.file_path").alias("file")) for rows in (old, merged)]
    return files[0].unionByName(files[1]).distinct()


def latest_values(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: list[str],
    before: int | None = None,
    only: Sequence[int] | None = None,
    parts: int = PARTS,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """The most recent values of every key: the columns of ``schema``, and ``batch_id``.

    There is a task for each of the table's ``parts``, so none grows with the whole table, and a
    fold writes one file for a part. With ``together``, some of the keys, rows that are equal
    there share a task instead.
    """
    stored = f"{schema}, batch_id bigint"
    folded, last = newest_fold(spark, path, stored, before, only)
    later = written(spark, os.path.join(path, "batches"), f"{stored}, part int").where(F.col("batch_id") > last)
    later = later if only is None else later.where(F.col("part").isin(list(only)))
    values = [name for name in StructType.fromDDL(schema).fieldNames() if name not in keys]
    latest = [F.max_by(value, "batch_id").alias(value) for value in values]
    rows = folded.unionByName(later.drop("part"))
    if together:
        tasks = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return rows.repartition(tasks, *together).groupBy(*keys).agg(*latest, F.max("batch_id").alias("batch_id"))
    dealt = rows.select("*", part_of(keys, parts)).repartitionById(parts, "part")
    return dealt.groupBy("part", *keys).agg(*latest, F.max("batch_id").alias("batch_id")).drop("part")


def keep_latest(
    path: str, schema: str, keys: list[str], fold_every: int = FOLD_EVERY, parts: int = PARTS
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of update-mode aggregates, read with :func:`latest_values`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace_partitions(batch.select("*", part_of(keys, parts), F.lit(batch_id).alias("batch_id")), os.path.join(path, "batches"), "batch_id")
        if (batch_id + 1) % fold_every == 0 and (changed := changed_parts(spark, path, batch_id)):
            state = latest_values(spark, path, schema, keys, before=batch_id, only=changed, parts=parts)
            write_fold(state, path, batch_id, keys, parts, changed)

    return write
