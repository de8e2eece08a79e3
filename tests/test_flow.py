"""Stages over time, and overlapping periods laid over each other."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuelens.operators.levels import lasting_levels
from issuelens.operators.overlay import best_by_day
from issuelens.plans import flow, lifecycle
from issuelens.plans.common import Exports
from issuelens.plans.history import source_rows


def test_the_best_period_counts_on_each_day(spark):
    rng = random.Random(8)
    zero = dt.date(1969, 11, 1)  # days before 1970 have negative numbers
    periods = []
    for i in range(400):
        first = rng.randrange(200)
        periods.append((rng.randrange(5), zero + dt.timedelta(first), zero + dt.timedelta(first + rng.choice([-2, 0, 1, 5, 40, 300])), rng.randrange(50), i, f"v{i}"))
    periods.append((9, dt.date(1, 1, 1), dt.date(9999, 12, 30), 1, 1, "always"))
    found = best_by_day(spark.createDataFrame(periods, "k int, a date, z date, o int, i int, v string"), "k", "a", "z", ["o", "i"], "v").collect()
    got = {}
    for r in found:
        if r.k < 9:
            for n in range((r.z - r.a).days + 1):
                assert got.setdefault((r.k, r.a + dt.timedelta(n)), r.v) == r.v
    want = {}
    for k, a, z, o, i, v in periods[:-1]:
        for n in range((z - a).days + 1):
            day = (k, a + dt.timedelta(n))
            want[day] = max(want.get(day, (-1,)), (o, i, v))
    assert got == {day: best[2] for day, best in want.items()}
    assert [tuple(r) for r in found if r.k == 9] == [(9, dt.date(1, 1, 1), dt.date(9999, 12, 30), "always")]


def test_stages_add_up_to_the_backlog(spark, medium_dir):
    days = flow.cumulative_flow(spark, medium_dir).groupBy("day").agg(F.sum("open_issues").alias("open_issues"))
    backlog = lifecycle.backlog_daily(spark, medium_dir).where("open_issues > 0")
    assert sorted(map(tuple, days.collect())) == sorted(map(tuple, backlog.collect()))


def cheapest(counts, penalty):
    """The best cuts among all there are: fewest of equally cheap ones, then the earliest."""
    n = len(counts)
    found = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        total = penalty * len(cuts)
        for a, b in zip((0, *cuts), (*cuts, n)):
            s = sum(counts[a:b])
            total -= 2 * s * math.log(s / (b - a)) if s else 0
        found.append((total, len(cuts), cuts))
    least = min(found)[0]
    cuts = min(f[1:] for f in found if f[0] <= least + 1e-6)[1]
    return list(zip((0, *cuts), (*cuts, n)))


def test_levels_equal_all_ways_to_cut():
    rng = random.Random(3)
    series = [[0, 0, 5], [1], [0, 4, 0, 4, 0, 4], [3] * 9] + [[rng.choice([0, 1, 2, 9]) for _ in range(rng.randrange(1, 11))] for _ in range(60)]
    for counts in series:
        for penalty in (0.5, 3 * math.log(len(counts))):
            assert lasting_levels(np.array(counts), penalty) == cheapest(counts, penalty)


def test_planted_changes_are_found_and_steady_labels_have_none(spark):
    rng = random.Random(5)
    monday = dt.date(2014, 1, 6)
    rows = []
    for week in range(60):
        for label, level in (("steady", 12), ("rising", 4 if week < 35 else 15)):
            for _ in range(level + rng.choice([-1, 0, 1])):
                day = monday + dt.timedelta(days=7 * week + rng.randrange(7))
                rows.append((label, dt.datetime(day.year, day.month, day.day, 23, 59)))
    rows += [("steady", dt.datetime(2013, 1, 1)), ("later", dt.datetime(2016, 1, 1))]
    found = flow.inflow_levels(spark.createDataFrame(rows, "label string, created_at timestamp"), monday, 60).collect()
    spans = sorted((r.label, (r.from_week - monday).days // 7, (r.to_week - monday).days // 7) for r in found)
    assert spans == [("rising", 0, 34), ("rising", 35, 59), ("steady", 0, 59)]
    assert sum(r.issues for r in found) == len(rows) - 2 and all(r.per_week == pytest.approx(r.issues / ((r.to_week - r.from_week).days / 7 + 1)) for r in found)


def test_levels_hold_every_issue_of_the_weeks(spark, medium_dir):
    rows = flow.label_inflow_levels(spark, medium_dir).collect()
    first, last = min(r.from_week for r in rows), max(r.to_week for r in rows)
    assert first.weekday() == last.weekday() == 0 and last == dt.date(2015, 4, 20)
    own = set()
    for r in source_rows(Exports(spark, medium_dir).dump, Exports(spark, medium_dir).changes, ["created_at", "labels"], keys=("number",)).collect():
        if first <= r.created_at.date() < last + dt.timedelta(7):
            own |= {(r.number, " ".join((x.name or "").lower().split())) for x in r.labels or []}
    assert sum(r.issues for r in rows) == sum(label != "" for _, label in own)
