"""How likely users are to reach a goal soon, learned from what they did before.

A user's history is cut into periods as long as the time to look ahead. What users did up to an
earlier moment, and whether they reached the goal in the period after it, trains a logistic
regression; what they did up to now gives their scores. Rows are summed up per user and period
before anything else, so a test account weighs no more than any other user.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Periods of history behind a score, and earlier moments to learn from.
HISTORY = 3
MOMENTS = 2
_FEATURES = ("rows", "goals", "recent")


def _features(first: int) -> list[Column]:
    """A user's features at the moment before which period ``first`` is the latest."""

    def total(name: str, periods: int) -> Column:
        counts = [F.coalesce(F.col(f"{name}_{p}"), F.lit(0)) for p in range(first, first + periods)]
        return F.log1p(sum(counts[1:], counts[0]))

    return [total("rows", HISTORY).alias("rows"), total("goals", HISTORY).alias("goals"), total("rows", 1).alias("recent")]


def goal_scores(events: DataFrame, goal: str, cutoff: int, horizon: int) -> DataFrame:
    """``uid, score``: the probability of a ``goal`` row from ``cutoff`` until before ``cutoff +
    horizon`` (epoch seconds), for every user with a row before ``cutoff``.

    Rows at or after ``cutoff`` are never read. Users need not be recent: one without rows in the
    last ``HISTORY`` periods has the score of a user who did nothing. Without any earlier goal
    rows all scores are near zero.
    """
    # Periods count back from the cutoff; clocks may be wrong by any 64-bit value.
    period = F.floor((F.lit(cutoff - 1).cast("decimal(20,0)") - F.col("created_at")) / horizon)
    known = events.where(F.col("uid").isNotNull() & (F.col("created_at") < cutoff)).withColumn("_period", period)
    counts = []
    for p in range(HISTORY + MOMENTS):
        own = F.col("_period") == p
        counts += [F.count_if(own).alias(f"rows_{p}"), F.count_if(own & (F.col("event") == goal)).alias(f"goals_{p}")]
    users = known.groupBy("uid").agg(*counts)

    moments = [F.struct((F.col(f"goals_{m - 1}") > 0).cast("double").alias("label"), F.lit(1.0).alias("weight"), *_features(m)) for m in range(1, MOMENTS + 1)]
    past = users.select(F.inline(F.array(*moments))).where("rows > 0")
    # Half a user of each kind keeps the fit defined where one kind has not been seen.
    prior = events.sparkSession.createDataFrame([(label, 0.5, 0.0, 0.0, 0.0) for label in (0.0, 1.0)], past.schema)
    rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(past.unionByName(prior))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(rows.select("label", "weight", "features"))

    margin = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients.toArray().tolist(), _features(0)):
        margin += F.lit(weight) * feature
    return users.select("uid", (1 / (1 + F.exp(-margin))).alias("score"))
