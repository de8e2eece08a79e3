"""Ridge regression on sets of factors, for any number of rows and factors.

Each row's value is explained as a base plus the weights of its factors. Rows with the same set of factors are put together
first, which is most of them. The weights are found by conjugate gradients: each step multiplies the
data by one direction, with two joins and two aggregations, and the vectors stay in tables. Only a few sums reach the driver. Each step is
checkpointed, so a lost executor repeats one step only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENOUGH = 1e-9  # the steps end once what is left unexplained by them has shrunk to this share


class Fit(NamedTuple):
    """``weights`` has ``factor``, ``rows`` (how many have it) and ``weight``; ``base`` is None without rows."""

    weights: DataFrame
    base: float | None
    rows: int


def fit(rows: DataFrame, factors: str, value: str, penalty: float = 1.0) -> Fit:
    """Minimize the squared errors plus ``penalty`` times the squared weights; the base isn't penalized.

    ``factors`` is an array without repeats or NULLs, always in the same order for the same set.
    """
    sets = rows.groupBy(F.col(factors).alias("factors")).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    sets = sets.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    count, total = sets.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("total")).first()
    entries = sets.select("id", "n", "total", F.explode("factors").alias("factor"))
    mean = total / count if count else 0.0

    # Per factor: its weight w, what is still to explain r, the direction p, and a scale that speeds the steps up.
    share = F.col("rows") * (1 - F.col("rows") / F.lit(float(count or 1))) + penalty
    state = entries.groupBy("factor").agg(F.sum("n").alias("rows"), F.sum(F.col("total") - F.col("n") * mean).alias("r"))
    state = state.select("factor", "rows", share.alias("scale"), F.lit(0.0).alias("w"), "r", (F.col("r") / share).alias("p")).checkpoint()
    left, spread = state.agg(F.sum(F.expr("r * p")), F.sum(F.expr("rows * p"))).first()
    begun = left or 0.0
    while left and left > begun * ENOUGH**2:
        along = entries.join(state.select("factor", "p"), "factor").groupBy("id", "n").agg(F.sum("p").alias("u"))
        along = along.select("id", (F.col("n") * (F.col("u") - spread / count)).alias("u"))
        product = entries.select("id", "factor").join(along, "id").groupBy("factor").agg(F.sum("u").alias("q"))
        state = state.join(product, "factor").withColumn("q", F.col("q") + penalty * F.col("p")).checkpoint()
        size = left / state.agg(F.sum(F.expr("p * q"))).first()[0]
        state = state.withColumns({"w": F.col("w") + size * F.col("p"), "r": F.col("r") - size * F.col("q")}).drop("q")
        after, rest = state.agg(F.sum(F.expr("r * r / scale")), F.sum(F.expr("rows * r / scale"))).first()
        state = state.withColumn("p", F.expr("r / scale") + after / left * F.col("p"))
        spread = rest + after / left * spread
        left = after
    explained = state.agg(F.sum(F.expr("rows * w"))).first()[0] or 0.0
    return Fit(state.select("factor", "rows", F.col("w").alias("weight")), mean - explained / count if count else None, count)
