"""Similar titles, connected components and approximate reports against exact answers."""

from __future__ import annotations

import itertools
import math

import duckdb
from pyspark.sql import functions as F

from issuelens.operators.similarity import may_be_similar, similar_pairs, size_classes, sketch
from issuelens.plans import activity, duplicates, lifecycle
from issuelens.plans.common import Exports


def test_similar_pairs_on_made_up_sets(spark):
    sets = spark.createDataFrame(
        [
            (1, ["a", "b", "c", "d", "e"]),
            (2, ["a", "b", "c", "d", "e"]),  # identical to 1
            (3, ["a", "b", "c", "d", "f"]),  # 4/6 with 1: below 0.8
            (4, ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"]),
            (5, ["a", "b", "c", "d", "e", "f", "g", "h", "i", "k"]),  # 9/11 with 4
            (6, []),
            (7, ["e", "d", "c", "b", "a", "a"]),  # the same set as 1 and 2, in another order
        ],
        "id long, words array<string>",
    )
    got = {(r[0], r[1]): r[2] for r in similar_pairs(sets, "id", "words", 0.8).collect()}
    assert got == {(1, 2): 1.0, (1, 7): 1.0, (2, 7): 1.0, (4, 5): 9 / 11}


def test_sets_are_told_apart_without_comparing_words(spark):
    # Each has four words of its own number's block, or all five: similar are only a whole block and its parts.
    rows = [(f"{n}-{left_out}", [100 * n + i for i in range(5) if i != left_out]) for n in range(40) for left_out in range(6)]
    sets = spark.createDataFrame(rows, "id string, words array<long>").select(
        "id", F.transform("words", lambda w: F.xxhash64(w)).alias("words")).withColumn("sketch", sketch("words"))
    sets = sets.select("*", F.inline(size_classes("words", 0.8)))
    a, b = (sets.select("class", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "words", "sketch", "own")]) for x in "ab")
    met = a.join(b, "class").where("id_a < id_b AND own_a + own_b > 0").where(may_be_similar("words_a", "words_b", "sketch_a", "sketch_b", 0.8))
    found = [(r["id_a"], r["id_b"]) for r in met.select("id_a", "id_b").collect()]
    true = {(f"{n}-{left_out}", f"{n}-5") for n in range(40) for left_out in range(5)}
    assert len(found) == len(set(found)) and true <= set(found)
    assert len(found) < 1.5 * len(true)  # of 28,680 pairs


def test_near_duplicate_titles_against_all_pairs(spark, medium_dir):
    got = {(r[0], r[1]): r[2] for r in duplicates.near_duplicate_titles(spark, medium_dir).collect()}
    titles = duckdb.sql(
        f"SELECT number, title FROM '{medium_dir}/issue_dump.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) = 1"
    ).fetchall()
    sets = {n: frozenset(t.lower().split()) for n, t in titles}
    sets = sorted((n, s) for n, s in sets.items() if len(s) >= 4)
    true = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            true[(a, b)] = j
    assert true, "the test tables should hold near-duplicate titles"
    # Banding may miss a true pair with small probability; every returned pair
    # must be a true pair with its exact similarity.
    assert set(got) <= set(true)
    for pair, value in got.items():
        assert math.isclose(value, true[pair])
    assert len(got) >= 0.95 * len(true)


def components_by_union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_issue = {}
    for login, issue in links:
        find(login)
        by_issue.setdefault(issue, []).append(login)
    for people in by_issue.values():
        for other in people[1:]:
            ra, rb = find(people[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for login in parent:
        groups.setdefault(find(login), []).append(login)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_approx_distinct_actors_within_five_percent(spark, medium_dir):
    got = {r[0]: r[1] for r in activity.approx_distinct_actors_monthly(spark, medium_dir).collect()}
    src = Exports(spark, medium_dir)
    exact = src.feed.groupBy(F.trunc(F.to_date("created_at"), "month").alias("m")).agg(
        F.countDistinct(F.col("actor.login")).alias("n")
    )
    exact = {r[0]: r[1] for r in exact.collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_days_open_quantiles_rank_error(spark, medium_dir):
    got = {r[0]: r for r in lifecycle.approx_days_open_quantiles(spark, medium_dir).collect()}
    src = Exports(spark, medium_dir)
    days = src.upserted.select(
        F.trunc(F.to_date("created_on"), "month").alias("m"),
        F.datediff(F.coalesce(F.to_date("closed_on"), F.lit("2015-05-01").cast("date")),
                   F.to_date("created_on")).alias("d"),
    ).collect()
    per_month = {}
    for m, d in days:
        per_month.setdefault(m, []).append(d)
    assert set(per_month) == set(got)
    for month, values in per_month.items():
        row = got[month]
        assert row["issues"] == len(values)
        for q, v in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= math.ceil((q + 0.01) * len(values))
            assert at_most >= math.floor((q - 0.01) * len(values))
