"""Removal of lines that many documents share, such as menus, notices and footers.

Every line is reduced to a key and its key to a 128-bit hash; a document counts once per
key, and counts are summed map-side before the shuffle, so a line found everywhere costs one
row per task. Lines whose count reaches the threshold are dropped by position, and the rest
of each text is put together again in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import land

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _line_key(line):
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = 10, min_length: int = 1
) -> DataFrame:
    """``docs`` with shared lines removed: ``id_col, text, n_lines, n_dropped``.

    A text is split at line feeds; null and empty texts are one empty line. A line's key is the
    line without blanks at its ends, A-Z lower-cased. Lines whose key has at least
    ``min_length`` characters and occurs in at least ``documents`` rows are dropped from every
    text; the others stay, joined by line feeds. Each row counts as one document, repeated and
    null ids included. An empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    hashed = F.transform(
        F.transform(lines, _line_key),
        lambda key: F.when(
            F.char_length(key) >= min_length, F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g"))
        ),
    )
    # Rows are told apart by id and text: equal rows lose the same lines.
    rows = rows.withColumns({"u": F.xxhash64("id", "text"), "v": F.xxhash64(F.lit(1), "text")})
    frequent = (
        rows.select(F.explode(F.array_distinct(hashed)).alias("key"))
        .where("key is not null")
        .groupBy("key.h", "key.g")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= documents)
        .select("h", "g")
    )
    # Once written, its size is known: Spark sends a small table to every task, and splits the
    # rows of a very common line over several tasks when it shuffles for a large one.
    frequent = land(frequent, "line_dedup")
    dropped = (
        rows.select("u", "v", F.posexplode(hashed).alias("at", "key"))
        .where("key is not null")
        .select("u", "v", "at", "key.h", "key.g")
        .join(frequent, ["h", "g"])
        .groupBy("u", "v")
        .agg(F.collect_set("at").alias("dropped"))
    )
    split = rows.join(dropped, ["u", "v"], "left").select(
        "id", lines.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    stay = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")))
    return split.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
