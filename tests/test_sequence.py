"""The bucketed neighbour and running-count operators equal a plain window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from issuelens.operators.sequence import time_bucket, with_neighbor, with_position


def events(spark, seed=7, n=3000):
    rnd = random.Random(seed)
    start = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows; times repeat to test the tiebreak.
        group = "hot" if rnd.random() < 0.35 else f"g{rnd.randrange(40)}"
        when = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30, 7))
        rows.append((group, when, i, rnd.choice(["a", "b"]), rnd.randrange(2)))
    return spark.createDataFrame(rows, "g string, t timestamp, id long, kind string, flag int")


def test_next_and_previous_match_window(spark):
    df = events(spark)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("id", F.lead("kind").over(w).alias("nk"), F.lag("t").over(w).alias("pt"))
    bucket = time_bucket("t", 6 * 3600)
    nxt = with_neighbor(df, ["g"], ["t", "id"], ["kind"], bucket).select("id", "next_kind")
    prv = with_neighbor(df, ["g"], ["t", "id"], ["t"], bucket, direction="prev").select("id", "prev_t")
    got = nxt.join(prv, "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_positions_and_running_sums_match_window(spark):
    df = events(spark, seed=11)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).alias("p"),
                     F.sum("flag").over(w).alias("s"))
    bucket = time_bucket("t", 3600)
    pos = with_position(df, ["g"], ["t", "id"], bucket).select("id", "seq")
    run = with_position(df, ["g"], ["t", "id"], bucket, out_col="run", flag="flag").select("id", "run")
    got = pos.join(run, "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
