"""Bucketed tables, and the regular run over them: however it is split or stopped, it ends the same."""

from __future__ import annotations

import os

import pytest

from issuelens.operators import merge
from issuelens.plans import refreshing
from issuelens.plans.common import Exports
from issuelens.session import new_workspace
from issuelens.sources.buckets import MANY_PIECES, BucketStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def numbered(spark, *pairs):
    return spark.createDataFrame(pairs, "k long, v string")


def test_a_change_writes_only_its_buckets(spark):
    store = BucketStore(spark, new_workspace(spark, "buckets"), buckets=4)
    store.replace("t", numbered(spark, *((i, "old") for i in range(40)), (None, "none")), "k")
    store.replace("u", numbered(spark), "k")
    assert store.commit() == 1
    change = numbered(spark, (7, "new"))
    [bucket] = store.buckets_of(change, "k")
    kept = store.read("t", [bucket]).where("k <> 7")
    store.replace("t", kept.unionByName(change), "k", [bucket])
    assert rows(BucketStore(spark, store.root).read("t")) == rows(store.at_version(1).read("t"))  # nothing is committed yet
    assert store.commit() == 2 and store.commit() == 2
    again = BucketStore(spark, store.root, buckets=99)
    assert again.buckets == 4 and again.version == 2
    assert rows(again.read("t")) == sorted([*((i, "new" if i == 7 else "old") for i in range(40)), (None, "none")], key=repr)
    assert rows(again.at_version(1).read("t")) == rows(numbered(spark, *((i, "old") for i in range(40)), (None, "none")))
    shared = {b for b in range(4) if again.tables["t"].pieces[b] == again.at_version(1).tables["t"].pieces[b]}
    assert shared == set(range(4)) - {bucket}
    assert again.read("u").count() == 0 and again.read("u").columns == ["k", "v"]
    with pytest.raises(KeyError):
        again.at_version(3)


def test_only_own_folders_are_removed(spark):
    store = BucketStore(spark, new_workspace(spark, "buckets"), buckets=2)
    store.replace("t", numbered(spark, *((i, "a") for i in range(9))), "k")
    store.commit()
    later = BucketStore(spark, store.root)
    for value in "bc":
        later.replace("t", numbered(spark, *((i, value) for i in range(9))), "k")
        later.commit()
    old = later.unneeded()
    assert len(old) == 4 and later.remove_own() == 2
    assert sorted(map(os.path.exists, old)) == [False, False, True, True]
    assert {r.v for r in later.read("t").collect()} == {"c"} and {r.v for r in store.read("t").collect()} == {"a"}


def test_many_small_additions_are_put_together(spark):
    store = BucketStore(spark, new_workspace(spark, "buckets"), buckets=1)
    for i in range(MANY_PIECES + 2):
        store.add("t", numbered(spark, (i, "x")), "k")
        store.commit()
    assert rows(store.read("t")) == [(i, "x") for i in range(MANY_PIECES + 2)]
    assert len(store.tables["t"].pieces[0]) == 2


def stored(store):
    return [rows(store.read(name)) for name in ("issues", "issue_events", "assignments", "applied_polls")]


def test_any_split_of_polls_and_any_stop_end_the_same(spark, small_dir, monkeypatch):
    src = Exports(spark, small_dir)
    whole = new_workspace(spark, "whole")
    report = list(map(tuple, refreshing.refresh_report(spark, small_dir, whole).collect()))
    numbers = [r[0] for r in report]
    assert numbers == sorted(set(numbers), reverse=True) and max(numbers) > src.dump.agg({"number": "max"}).first()[0]

    split = BucketStore(spark, new_workspace(spark, "split"), buckets=3)
    refreshing.load_first(split, src)
    for last in (1, 17, 17, 40, 60):
        part = Exports(spark, small_dir)
        part.__dict__["changes"] = src.changes.where(f"batch_id <= {last}")
        if last == 40:  # a run that is stopped before its last step leaves nothing behind
            with monkeypatch.context() as stop:
                stop.setattr(BucketStore, "commit", lambda self: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    refreshing.apply_new_polls(BucketStore(spark, split.root), part)
        before = split.version
        split = BucketStore(spark, split.root)
        refreshing.apply_new_polls(split, part)
        assert split.version == before + (last != 17 or before == 2)
    assert stored(split) == stored(BucketStore(spark, whole))
    assert list(map(tuple, refreshing.current_report(split, src).collect())) == report
    version = BucketStore(spark, whole).version
    assert list(map(tuple, refreshing.refresh_report(spark, small_dir, whole).collect())) == report
    assert BucketStore(spark, whole).version == version


def merged_one_by_one(issues, changes, ids):
    """The issue table after each poll in turn, by plain code."""
    table = {r.number: r.asDict() for r in issues}
    for poll in sorted({c.batch_id for c in changes}):
        versions = {}
        for c in sorted((c for c in changes if c.batch_id == poll), key=lambda c: c.updated_at):
            if c.number not in table or c.updated_at >= table[c.number]["updated_on"]:
                versions.setdefault(c.number, []).append(c)
        for number, own in versions.items():
            first = own[0]
            row = table.setdefault(number, {
                "number": number, "title": first.title, "body": first.body, "user": first.user and first.user.login,
                "assignee_name": first.assignee and first.assignee.login, "assignee_id": None, "created_on": first.created_at,
                "closed_on": None, "labels": "".join(" " + (x.name or "") for x in first.labels or []) or None})
            row |= {"state": own[-1].state, "updated_on": own[-1].updated_at}
            for c in own:
                row["closed_on"] = c.closed_at or row["closed_on"]
                if c.assignee and c.assignee.login is not None:
                    row["assignee_id"] = ids.get(c.assignee.login)
    return table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polls_merged_at_once_equal_one_by_one(spark, data_root, folder):
    src = Exports(spark, os.path.join(data_root, folder))
    ids = {}
    for r in src.assignees.where("name IS NOT NULL").collect():
        ids[r.name] = min(r.id, ids.get(r.name, r.id))
    want = merged_one_by_one(src.issues.collect(), src.changes.collect(), ids)
    got = {r.number: r.asDict() for r in merge.upsert_polls(src.issues, src.changes, src.assignees).collect()}
    assert got == want


def test_a_first_run_builds_the_intervals_once(spark, small_dir, monkeypatch):
    replaced, replace = [], BucketStore.replace
    monkeypatch.setattr(BucketStore, "replace", lambda self, name, *rest: replaced.append(name) or replace(self, name, *rest))
    assert refreshing.refresh_report(spark, small_dir).count() > 0
    assert replaced.count("assignments") == 1


def test_a_first_run_without_polls_reports_too(spark, small_dir):
    src = Exports(spark, small_dir)
    src.__dict__["changes"] = src.changes.limit(0)
    store = BucketStore(spark, new_workspace(spark, "no-polls"))
    refreshing.load_first(store, src)
    store = BucketStore(spark, store.root)  # the run was stopped after loading
    assert not refreshing.apply_new_polls(store, src) and store.version == 2
    assert not refreshing.apply_new_polls(store, src) and store.version == 2
    assert rows(store.read("assignments")) == rows(src.assignments)


def test_an_empty_table_costs_no_shuffle(spark):
    store = BucketStore(spark, new_workspace(spark, "buckets"))
    store.replace("t", numbered(spark), "k")
    store.commit()
    left = numbered(spark, (1, "a"), (None, "b")).join(store.read("t"), "k", "left_anti")
    assert "Exchange" not in left._jdf.queryExecution().executedPlan().toString() and left.count() == 2
