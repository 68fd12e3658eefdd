"""Mixing sources to target weights.

Documents sit in a tree, such as domain, language and source. A token budget is handed down
from the root: at each node the children share it by their weights, and what a child cannot
fill goes to its siblings in proportion to theirs, before anything is given back above. Each
leaf then fills its budget from seeded epochs: whole passes over its documents, and of the
last pass the documents that come first in that pass's own random order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.llm.store import land

# Documents in one stretch of a leaf's random order, about.
STRETCH = 1000


def _path(levels: Sequence[str]) -> Column:
    return F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in levels]))


def _shared_out(nodes: DataFrame) -> DataFrame:
    """``budget`` of every node from ``parent_budget``: by weight among siblings, none above its
    ``capacity``.

    With siblings in the order of capacity per unit of weight, those that fill up come first,
    and the rest share what is left at one rate: the highest rate met along the order.
    """
    order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "path")
    filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", (F.col("parent_budget") - filled) / waiting)
    rate = F.max("rate").over(Window.partitionBy("parent"))
    return rated.withColumn("budget", F.least("capacity", F.col("weight") * rate)).drop("rate")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float | Column, weights: DataFrame | None, temper: float, max_epochs: float
) -> DataFrame:
    """``path, tokens, rows, budget`` of every leaf; ``leaves`` has the levels, ``tokens, rows``."""
    above = leaves.agg(F.lit("[]").alias("parent"), (budget if isinstance(budget, Column) else F.lit(float(budget))).cast("double").alias("parent_budget"))
    for depth in range(1, len(levels) + 1):
        own = leaves.select(
            _path(levels[:depth]).alias("path"), (_path(levels[: depth - 1]) if depth > 1 else F.lit("[]")).alias("parent"), "tokens", "rows"
        )
        nodes = own.groupBy("path", "parent").agg(F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows"))
        default = F.pow(F.col("tokens").cast("double"), F.lit(temper))
        if weights is None:
            nodes = nodes.withColumn("weight", default)
        else:
            given = weights.select("path", F.col("weight").cast("double").alias("given"))
            nodes = nodes.join(given, "path", "left").withColumn("weight", F.coalesce("given", default)).drop("given")
        nodes = nodes.where("weight > 0 and tokens > 0").withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
        shared = _shared_out(nodes.join(above, "parent"))
        above = shared.select(F.col("path").alias("parent"), F.col("budget").alias("parent_budget"))
    return shared.select("path", "tokens", "rows", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    tokens: Column,
    share: float = 1.0,
    weights: DataFrame | None = None,
    temper: float = 0.7,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """The rows of ``docs`` chosen for the mix, all columns, with ``mix_epoch`` from 0 and
    ``mix_tokens``; a row chosen in several epochs is returned once for each.

    ``levels`` are the columns of the tree from the top down, ``tokens`` the size of a row. The
    budget is ``share`` of all tokens. ``weights`` may state a node's weight among its siblings
    (columns ``path``, the JSON array of the levels' values, and ``weight``); other nodes weigh
    their tokens to the power ``temper``, which lifts small sources for values below 1. No leaf
    is used more than ``max_epochs`` times. A leaf's last epoch takes rows in its order as long
    as they fit the budget; rows with equal ids stand together there, by a hash of the row.
    Null levels are values of their own, rows without tokens are never chosen, and an empty
    table gives no rows.
    """
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    own = [F.col(f"`{id_col}`").alias("id"), _path(levels).alias("mix_path"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("mix_tokens"), whole.alias("mix_row")]
    rows = land(docs.select(*own, *[F.col(f"`{c}`") for c in levels]), "mixing")
    rows = rows.where("mix_tokens > 0")
    leaves = rows.groupBy("mix_path", *levels).agg(F.sum("mix_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    leaves = land(leaves, "mixing")
    budgets = leaf_budgets(leaves, levels, F.sum("tokens") * F.lit(float(share)), weights, temper, max_epochs)
    budgets = budgets.select(
        F.col("path").alias("mix_path"),
        F.floor(F.col("budget") / F.col("tokens") + 1e-12).alias("epochs"),
        F.ceil(F.col("rows") / STRETCH).alias("stretches"),
        "budget",
        "tokens",
    ).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    budgets = land(budgets, "mixing")

    # A row's place in its leaf's last epoch is a hash of that epoch; stretches cut the order.
    place = F.xxhash64(F.lit(seed), "epochs", "id", "mix_row")
    stretch = F.floor((F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))) * F.col("stretches"))
    unsigned = F.shiftrightunsigned(place, 1)
    placed = rows.join(budgets, "mix_path").select("mix_path", "rest", "mix_tokens", stretch.alias("stretch"), unsigned.alias("place"))
    before = Window.partitionBy("mix_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("mix_path", "rest", "stretch").agg(F.sum("mix_tokens").alias("size"))
    sums = sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    # Only the stretch in which the budget runs out is looked at row by row.
    last = sums.where("before <= rest and rest < before + size").select("mix_path", "stretch", "before")
    running = Window.partitionBy("mix_path").orderBy("place")
    cut = (
        placed.join(last, ["mix_path", "stretch"])
        .withColumn("total", F.col("before") + F.sum("mix_tokens").over(running))
        .groupBy("mix_path", "stretch")
        .agg(F.max(F.when(F.col("total") <= F.col("rest"), F.col("place"))).alias("cut"))
        .withColumnRenamed("stretch", "last")
    )
    plan = land(budgets.join(cut, "mix_path", "left").select("mix_path", "epochs", "stretches", "last", "cut"), "mixing")

    # The given columns travel as one, whatever their names.
    chosen = docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_given")).where("mix_tokens > 0").join(plan, "mix_path")
    inside = (stretch < F.col("last")) | ((stretch == F.col("last")) & (unsigned <= F.col("cut")))
    times = F.col("epochs") + F.when(inside, 1).otherwise(0)
    epochs = F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1))
    return chosen.select("mix_given.*", F.explode(epochs).alias("mix_epoch"), "mix_tokens")
