"""Exact duplicates of whole texts, found by content hash and confirmed byte by byte.

Rows are grouped on a 128-bit hash of their text, so only hashes cross the first shuffle.
Inside every group of two or more, each text is then compared with the text of the group's
first row; texts that differ in spite of an equal hash form classes of their own. A group
holding a third of all rows is spread over several tasks for that comparison, each with its
own copy of the one text to compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import land

# Rows of one group that are compared with one copy of its first text.
ROWS_PER_COPY = 1000


def duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False
) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Texts are equal when they are identical after each run of blanks (space, tab to carriage
    return) is replaced by one space; null counts as empty. Columns: ``id_col``, ``keep_id``
    (the smallest id of the equal texts), ``group_size``, ``kept`` (true for exactly one row
    of each class) and ``text_sha256`` of the normalised text; with ``carry`` also ``row``, a
    struct of all columns of ``docs``. Rows with a null id stay only if no row of their class
    has an id; of rows repeating the smallest id, one stays. An empty table gives no rows.
    """
    content = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(
        F.col(id_col).alias("id"),
        content.alias("content"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []),
    ).withColumn("hash", F.unhex(F.md5("content")))
    sizes = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    # Only texts that share a hash are kept for the comparison.
    found = rows.join(sizes, "hash").select(
        "id",
        "hash",
        "n",
        "first_id",
        F.monotonically_increasing_id().alias("at"),
        F.sha2("content", 256).alias("sha"),
        F.when(F.col("n") > 1, F.col("content")).alias("content"),
        *(["row"] if carry else []),
    )
    found = land(found, "exact_duplicates")

    shared = found.where("n > 1")
    copies = F.ceil(F.col("n") / ROWS_PER_COPY)
    first = (
        shared.where("id <=> first_id")
        .groupBy("hash", "n")
        .agg(F.min("at").alias("at"))
        .join(shared.select("at", "content"), "at")
        .select("hash", F.col("content").alias("first_content"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    )
    different = (
        shared.select("hash", "at", "content", F.pmod(F.xxhash64("at"), copies).alias("copy"))
        .join(first, ["hash", "copy"])
        .where("content != first_content")
        .select("at", F.col("content").alias("variant"))
    )
    classed = found.join(different, "at", "left").withColumn("variant", F.coalesce("variant", F.lit("")))
    best = classed.groupBy("hash", "variant").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "at")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return classed.join(best, ["hash", "variant"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("best.at")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        *(["row"] if carry else []),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, of which one stays for each text (see
    :func:`duplicate_classes`)."""
    return duplicate_classes(docs, id_col, text_col, carry=True).where("kept").select("row.*")
