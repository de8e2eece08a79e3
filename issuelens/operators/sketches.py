"""Counting distinct values over any run of days from one stored sketch per day.

A sketch (HyperLogLog) has a bounded size however many values it has seen, and two sketches can be united without the values.
Uniting a day twice changes nothing, so any period is the union of two overlapping ones whose
lengths are powers of two. These are built by doubling, so a period costs one union, whatever its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 cells of a byte or less: a standard error of 0.8 %


def daily_sketches(rows: DataFrame, time: str, value: Column) -> DataFrame:
    """``day`` and ``people``, the sketch of the day's distinct non-NULL values."""
    return rows.groupBy(F.to_date(time).alias("day")).agg(F.hll_sketch_agg(value, PRECISION).alias("people"))


def _united(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def distinct_in_periods(sketches: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``last_day``, ``days`` and ``approx_people`` for every length in days and every date that the sketches span.

    Periods that begin before the first date count what there is.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    dates = ends.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))
    by_day = Window.orderBy("day")  # one row per date
    spans = dates.join(sketches, "day", "left").select("day", F.col("people").alias("span_0"))
    for k in range(1, max(lengths, default=1).bit_length()):
        half = F.col(f"span_{k - 1}")
        spans = spans.withColumn(f"span_{k}", _united(half, F.lag(half, 1 << (k - 1)).over(by_day)))
    counts = []
    for n in lengths:
        k = n.bit_length() - 1
        whole = F.col(f"span_{k}")
        both = _united(whole, F.lag(whole, n - (1 << k)).over(by_day)) if n > 1 << k else whole
        spans = spans.withColumn(f"people_{n}", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("long"))
        counts.append(F.struct(F.lit(n).alias("days"), F.col(f"people_{n}").alias("approx_people")))
    return spans.select(F.col("day").alias("last_day"), F.inline(F.array(*counts)))
