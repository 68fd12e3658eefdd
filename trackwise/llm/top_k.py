"""Exact top-k search by inner product, by reading lists in order and bounding scores.

The vectors of a block are listed by length, longest first, with one list of values per
dimension in that order. Queries read the lists from the top. From the values read so far, and the
lengths of what is unread, every vector has a lower and an upper bound of its score. Vectors whose
upper bound is below a query's k-th best score are out, and only the scores of the others are
resolved from the unread values. Once no vector further down is long enough to qualify for any
query, reading stops. The best of each block then compete per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.llm.store import land

# Values of vectors, and of queries, that meet in one block, and how many rows of each are
# compared at a time.
BLOCK = 1 << 22
ASKED = 1 << 19
ROWS = 2048
# Share of the dimensions read before scores are bounded.
READ = 0.75
# Pairs resolved at a time.
PAIRS = 1 << 18


class Best:
    """The ``k`` best rows of every query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.id = self.score = np.zeros(0, dtype=np.int64)
        self.bar = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(pair) for pair in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        stay = place < self.k
        self.query, self.id, self.score = query[stay], ids[order][stay], score[order][stay]
        last = place == self.k - 1
        self.bar[query[last]] = score[order][last]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[Best, int]:
    """The ``k`` best of ``vectors`` for each of ``queries`` (whole numbers, one row each; scores
    below 2**53), and how many products of two values that took."""
    best, products = Best(len(queries), k), 0
    longest = np.argsort(-np.einsum("ij,ij->i", vectors.astype(float), vectors), kind="stable")
    ids, vectors = ids[longest], vectors[longest]
    # Dimensions in which queries are large come first: they leave the least unread.
    dims = np.argsort(-np.abs(queries.astype(float)).sum(axis=0), kind="stable")
    q, vectors = queries[:, dims].astype(float), vectors[:, dims]
    read = int(np.ceil(q.shape[1] * READ))
    q_last = np.ascontiguousarray(q[:, read:])
    q_length, q_rest = np.linalg.norm(q, axis=1), np.linalg.norm(q_last, axis=1)

    for top in range(0, len(vectors), ROWS):
        v, own = vectors[top : top + ROWS].astype(float), ids[top : top + ROWS]
        # Bounds are widened a little, since lengths are rounded.
        reach = q_length * np.linalg.norm(v, axis=1).max() * (1 + 1e-9)
        asking = np.flatnonzero(reach >= best.bar)
        if not len(asking):
            break
        v_rest = np.linalg.norm(v[:, read:], axis=1)
        for lo in range(0, len(asking), ROWS):
            some = asking[lo : lo + ROWS]
            known = q[some, :read] @ v[:, :read].T
            products += known.size * read
            unread = np.outer(q_rest[some], v_rest)
            margin = 1e-9 * (np.abs(known) + unread)
            known[query_ids[some][:, None] == own] = -np.inf
            upper, turns = known + (unread + margin), [True]
            if top == 0:
                # Nothing is known of a query yet: the k-th best lower bound holds until its most
                # promising vectors are resolved, whose scores raise the bar for all others.
                if len(own) > k:
                    best.bar[some] = np.partition(known - (unread + margin), len(own) - k, axis=1)[:, len(own) - k]
                first = np.zeros(known.shape, dtype=bool)
                np.put_along_axis(first, np.argpartition(-known, min(k, len(own)) - 1, axis=1)[:, :k], True, axis=1)
                turns = [first, ~first]
            for chosen in turns:
                at, row = np.nonzero((upper >= best.bar[some][:, None]) & (upper > -np.inf) & chosen)
                products += len(at) * (q.shape[1] - read)
                for part in range(0, len(at), PAIRS):
                    i, r = at[part : part + PAIRS], row[part : part + PAIRS]
                    score = known[i, r] + np.einsum("ij,ij->i", q_last[some[i]], v[r, read:])
                    stay = score >= best.bar[some[i]]
                    best.add(some[i][stay], own[r][stay], score[stay].astype(np.int64))
    return best, products


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` rows of ``vectors`` with the largest inner
    product with each row of ``queries``, its own id left out.

    Both tables have ``id_col`` (long) and ``vector_col``, an array of long. Ties go to the
    smaller id; a query with fewer candidates has all of them. Rows whose id or vector is null,
    or whose vector holds a null, take no part, and only vectors of equal length meet. Repeated
    rows of ``vectors`` each have a place of their own; repeated queries count once. Queries and
    vectors meet in blocks of bounded size, so either table may have any number of rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
        rows = rows.where("id is not null and v is not null and not exists(v, x -> x is null)")
        return land(rows.select("id", "v", F.size("v").alias("size"), F.monotonically_increasing_id().alias("at")), "top_k")

    held, asked = usable(vectors), usable(queries.select(id_col, vector_col).distinct())
    values = F.coalesce(F.sum("size"), F.lit(0)) + F.count(F.lit(1))
    m = asked.agg(values).first()[0] // ASKED + 1
    # A small table is cut finer, so that every core has a block.
    n = max(held.agg(values).first()[0] // BLOCK + 1, held.sparkSession.sparkContext.defaultParallelism // m)
    own = F.xxhash64("at")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    held = held.select("id", "v", "size", F.pmod(own, F.lit(n)).alias("block"), every(m).alias("part"))
    asked = asked.select("id", "v", "size", every(n).alias("block"), F.pmod(own, F.lit(m)).alias("part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        values = table["v"].combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        return ids, values.flatten().to_numpy().reshape(len(ids), -1)

    def search(few: pa.Table, many: pa.Table) -> pa.Table:
        found, query_ids = Best(0, k), np.zeros(0, dtype=np.int64)
        if few.num_rows and many.num_rows:
            query_ids, q = matrix(few)
            found, _ = search_block(query_ids, q, *matrix(many), k)
        return pa.table({"query_id": query_ids[found.query], "id": found.id, "score": found.score})

    keys = ("size", "block", "part")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
