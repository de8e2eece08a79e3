"""Ordered scans over groups that may be very large.

A plain ``Window.partitionBy(group)`` sends every row of a group to one
task. The event feed has groups that hold a large share of all rows (one
long-running tracking issue, one automation account), so these operators
split each group into time buckets: the window runs per (group, bucket),
and a small per-bucket summary, ordered per group, supplies what crosses a
bucket boundary (the neighbour of a bucket's first or last row, or the
count of rows in earlier buckets). The summary has one row per non-empty
bucket, so it stays small however many rows a group holds, and joining it
back keys on (group, bucket), which the window has already partitioned by.

Order columns are plain column names sorted ascending with NULLs first,
the same order Spark uses to compare structs, so the per-bucket summary
(a ``min``/``max`` over a struct of the order columns) agrees with the
window order. Callers that need another order build sort-key columns.
Group keys must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def time_bucket(ts: str, width_seconds: int = DAY_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``width_seconds`` periods since the epoch."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(width_seconds)).cast("bigint")


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    direction: str = "next",
    prefix: str | None = None,
) -> DataFrame:
    """Add the values of ``cols`` on the next (or previous) row of each row's group.

    The new columns are named ``prefix + c`` (default ``next_`` or ``prev_``);
    they are NULL on the last (or first) row of a group.
    """
    forward = direction == "next"
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else ("next_" if forward else "prev_")
    step = F.lead if forward else F.lag
    keys, order, cols = list(keys), list(order), list(cols)
    carried = list(dict.fromkeys(order + cols))

    based = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner = based.select(
        "*",
        step(F.lit(True)).over(w).alias("_inside"),
        *[step(c).over(w).alias(f"_n_{c}") for c in cols],
    )

    # The row of each bucket that borders the adjacent bucket, then that border per bucket.
    edge_agg = F.min if forward else F.max
    edges = based.groupBy(*keys, "_bucket").agg(edge_agg(F.struct(*carried)).alias("_edge"))
    w_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(*keys, "_bucket", step("_edge").over(w_buckets).alias("_across"))

    joined = inner.join(edges, [*keys, "_bucket"], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_inside").isNull(), F.col("_across").getField(c))
            .otherwise(F.col(f"_n_{c}"))
            .alias(prefix + c)
            for c in cols
        ],
    )
    return out


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out_col: str = "seq",
    flag: str | None = None,
) -> DataFrame:
    """Add a running count over each group in ``order``.

    Without ``flag`` the count is the 1-based row position. With ``flag``
    (a 0/1 integer column) it is the running sum of the flag up to and
    including the row, which numbers segments such as sessions.
    """
    keys, order = list(keys), list(order)
    based = df.withColumn("_bucket", bucket)
    value = F.col(flag).cast("bigint") if flag else F.lit(1).cast("bigint")
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = based.withColumn("_local", F.sum(value).over(w))

    totals = based.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    w_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_total").over(w_buckets), F.lit(0)).alias("_before")
    )
    joined = inner.join(offsets, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_before") + F.col("_local")).alias(out_col)
    )
