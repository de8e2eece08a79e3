"""Where weighted links lead in the end, following whole chains of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLLOWED = 0.85  # the share that goes on along the links; the rest starts anew at any node
STEPS = 12  # steps between two checkpoints
SETTLED = 1e-10  # the steps end once no node's share changes by more than this part of it


def shares(nodes: DataFrame, links: DataFrame, followed: float = FOLLOWED) -> DataFrame:
    """``node`` and ``share`` for every node of ``nodes``; the shares sum to 1.

    ``links`` has ``source``, ``target`` and ``weight`` above 0. Each step passes every node's share on to its targets by
    weight. What reaches nodes without links starts anew like the rest, so it needs no step of its own: it only scales all
    shares alike, which is made good at the end.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    parts = links.join(out, "source").select("source", "target", (followed * F.col("weight") / F.col("total")).alias("part")).checkpoint()
    start = nodes.select("node", F.lit(1.0).alias("share")).checkpoint()
    now = start
    while True:
        before = now
        for _ in range(STEPS):
            passed = parts.join(now.select(F.col("node").alias("source"), "share"), "source")
            now = passed.select(F.col("target").alias("node"), (F.col("share") * F.col("part")).alias("share")).unionByName(
                start).groupBy("node").agg(F.sum("share").alias("share"))
        now = now.checkpoint()
        change = now.join(before.withColumnRenamed("share", "old"), "node").agg(F.max(F.abs(F.expr("share - old")) / F.col("share"))).first()[0]
        if not change or change <= SETTLED:
            break
    total = now.agg(F.sum("share")).first()[0]
    return now.select("node", (F.col("share") / F.lit(total or 1.0)).alias("share"))
