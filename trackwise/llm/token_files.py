"""Token ids kept as Parquet files that can be read in part.

Documents are written in ascending id order, one list of ids per document. The ids use
dictionary encoding (a vocabulary of 50,000 takes two bytes an id or less), document ids and
lengths delta encoding. Row groups and pages have set sizes, and Parquet's column and page
indexes let a reader fetch the lengths alone, or the ids of a few documents, without
touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from trackwise.llm.store import by_slices
from trackwise.llm.tokens import encode_texts

# Bytes of text encoded at a time. Words that occur twice in them are looked up once.
_SLICE = 4 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 64 << 10,
) -> None:
    """Write ``doc_id, n_tokens, tokens`` for every row of ``docs`` to a new folder ``path``.

    Ids are those of the tokenizer file ``tokenizer`` (a path on every worker) for the whole
    text, null counting as empty, and then ``end_id``. Rows are ordered by id over all files,
    null ids first. An empty table gives a folder without documents.
    """

    def tokenise(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds, ids = encode_texts(batch.column(1), tokenizer)
        length = np.diff(bounds) + 1
        values = pa.array(np.insert(ids, bounds[1:], end_id))
        bounds = pa.array((bounds + np.arange(len(bounds))).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(length), pa.ListArray.from_arrays(bounds, values)], ["doc_id", "n_tokens", "tokens"]
        )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    # Texts are put in order before they are encoded, so that sampling for the order is cheap.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(by_slices(tokenise, size=_SLICE), f"doc_id {kind}, n_tokens long, tokens array<int>")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("compression", "zstd")
        .parquet(path)
    )


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, in file order. ``ids_crc32`` is the
    unsigned crc32 of the document's ids as little-endian unsigned 32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds, data = lists.offsets.to_numpy(), lists.values.to_numpy()
            data = data.astype("<i4", copy=False)
            crc = [zlib.crc32(data[lo:hi]) for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(bounds).astype(np.int64)), pa.array(crc, pa.int64())],
                ["doc_id", "file", "at", "n_tokens", "ids_crc32"],
            )

    files = spark.read.parquet(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    read = files.select("doc_id", "_metadata.file_name", F.col("_metadata.row_index"), "tokens")
    rows = read.mapInArrow(checked, f"doc_id {kind}, file string, at long, n_tokens long, ids_crc32 long")
    # Ids before each file: the lengths alone are read, and one row per file is put in order.
    totals = files.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("total"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return inside.join(before, "file").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
