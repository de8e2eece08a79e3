"""Which of several overlapping periods counts on each day, or at each number.

Spreading periods over their days, or comparing the periods of a group with each other, costs far more than there are
periods. Here each period is cut into aligned blocks of 1, 2, 4, ... days, two of each size at most. The
best period of each block is found by one aggregation, and the best on a day is the best among the blocks around that day.
Only days on which a period begins or has ended are looked at, since the result can't change between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIZES = 22  # blocks of up to 2**22 days, more than all dates that Spark can hold
DAY_ZERO = 1 << 20  # added to days since 1970, so that all dates have numbers above 0


def _blocks(sizes: int) -> str:
    """The blocks at each size that a period from number l to the number before r needs."""
    return f"""filter(flatten(transform(sequence(0, {sizes}), k -> array(
  CASE WHEN -shiftright(-l, k) < shiftright(r, k) AND -shiftright(-l, k) % 2 <> 0 THEN struct(k AS size, -shiftright(-l, k) AS block) END,
  CASE WHEN -shiftright(-l, k) < shiftright(r, k) AND shiftright(r, k) % 2 <> 0 THEN struct(k AS size, shiftright(r, k) - 1 AS block) END
))), x -> x IS NOT NULL)"""


def best_by_number(periods: DataFrame, key: str, first: str, until: str, order: list[str], value: str, sizes: int) -> DataFrame:
    """Per ``key``, successive stretches of whole numbers with the ``value`` of the period that is greatest in ``order``.

    Periods begin at 1 or later and run from ``first`` to the number before ``until``. They are no longer than 2 to the ``sizes``; empty ones count for nothing.
    Returns ``key``, ``first``, ``until``, ``value``; numbers without a period are in no stretch. Keys must not be NULL.
    """
    spans = periods.select(
        key, F.col(first).alias("l"), F.col(until).alias("r"), F.struct(*order, F.col(value).alias("_value")).alias("best")).where("l < r")
    blocks = spans.select(key, "best", F.explode(F.expr(_blocks(sizes))).alias("b")).groupBy(key, "b.size", "b.block").agg(F.max("best").alias("best"))
    # Each number is looked up only in blocks of the sizes that its key has; one bit stands for a size.
    in_use = F.expr(f"aggregate({_blocks(sizes)}, 0L, (bits, x) -> bits | shiftleft(1L, x.size))")
    ends = spans.select(key, F.explode(F.array("l", "r")).alias("at"), in_use.alias("bits")).groupBy(key, "at").agg(F.bit_or("bits").alias("bits"))
    own = Window.partitionBy(key)  # one row per number at most
    around = ends.select(key, "at", F.lead("at").over(own.orderBy("at")).alias("following"), F.bit_or("bits").over(own).alias("bits")).select(
        key, "at", "following", F.explode(F.expr(f"filter(sequence(0, {sizes}), k -> getbit(bits, k) = 1)")).alias("size")).withColumn(
        "block", F.expr("shiftright(at, size)"))
    found = around.join(blocks, [key, "size", "block"]).groupBy(key, "at", "following").agg(F.max("best").alias("best"))
    return found.select(key, F.col("at").alias(first), F.col("following").alias(until), F.col("best._value").alias(value))


def best_by_day(periods: DataFrame, key: str, first: str, last: str, order: list[str], value: str) -> DataFrame:
    """Per ``key``, successive stretches of days with the ``value`` of the period that is greatest in ``order``.

    Periods run from the date ``first`` to the date ``last``, both included; one that ends before it begins counts
    for nothing. Returns ``key``, ``first``, ``last``, ``value``; days without a period are in no stretch. Keys must not be NULL.
    """
    numbered = periods.withColumns({first: F.unix_date(first) + DAY_ZERO, last: F.unix_date(last) + DAY_ZERO + 1})
    return best_by_number(numbered, key, first, last, order, value, SIZES).select(
        key, F.date_from_unix_date(F.col(first) - DAY_ZERO).alias(first), F.date_from_unix_date(F.col(last) - DAY_ZERO - 1).alias(last), value)
