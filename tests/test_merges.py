"""Hand-worked cases for the merges, the stage board and the high-water mark."""

from __future__ import annotations

import pytest

from issuelens.operators import loading, merge
from issuelens.plans.boards import open_issues_by_stage
from issuelens.plans.common import Exports

from .builders import assignees, change_rows, events, issues, stages, ts


@pytest.fixture(scope="module")
def stored(spark):
    return issues(
        spark,
        [
            (1, "t1", "closed", "bo-b", 2, ts(1, 1, 9), ts(1, 10, 17)),
            (2, "t2", "open", "ann", 1, ts(2, 1, 9), None),
            (3, "t3", "open", None, None, ts(2, 10, 9), None),
            (4, "t4", "closed", "ann", 1, ts(1, 1, 9), ts(1, 5, 9)),
            (9, "t9", "closed", None, None, ts(1, 1, 9), ts(1, 4, 9)),
            (10, "t10", "open", "cy", 3, ts(2, 20, 9), None),
        ],
    )


@pytest.fixture(scope="module")
def team(spark):
    return assignees(spark, [(1, "ann", 1), (2, "bo-b", 2), (3, "cy", None)])


@pytest.fixture(scope="module")
def batch(spark):
    return change_rows(
        spark,
        [
            (1, "open", None, ts(3, 2, 9), None),  # reopened and unassigned
            (2, "closed", "zed", ts(3, 2, 9), ts(3, 2, 9)),  # unknown login
            (3, "closed", "bo-b", ts(3, 2, 9), ts(3, 2, 9)),  # first of two versions
            (3, "open", None, ts(3, 3, 9), None),
            (4, "open", "cy", ts(1, 2, 9), None),  # older than stored: stale
            (11, "open", "ann", ts(3, 2, 9), None),  # new number
        ],
    )


def summary(df):
    cols = ["number", "title", "state", "assignee_name", "assignee_id", "updated_on", "closed_on"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert(stored, batch, team):
    got = summary(merge.upsert_issues(stored, batch, team))
    assert got == [
        (1, "t1", "open", "bo-b", 2, ts(3, 2, 9), ts(1, 10, 17)),
        (2, "t2", "closed", "ann", None, ts(3, 2, 9), ts(3, 2, 9)),
        (3, "t3", "open", None, 2, ts(3, 3, 9), ts(3, 2, 9)),
        (4, "t4", "closed", "ann", 1, ts(1, 5, 9), ts(1, 5, 9)),
        (9, "t9", "closed", None, None, ts(1, 4, 9), ts(1, 4, 9)),
        (10, "t10", "open", "cy", 3, ts(2, 20, 9), None),
        (11, "new", "open", "ann", 1, ts(3, 2, 9), None),
    ]


def test_upsert_twice_changes_nothing(stored, batch, team):
    once = merge.upsert_issues(stored, batch, team)
    twice = merge.upsert_issues(once, batch, team)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_state_only(stored, batch, team):
    before = {r[0]: r for r in summary(stored)}
    got = {r[0]: r for r in summary(merge.upsert_state_only(stored, batch, team))}
    assert got[1][2] == "open" and got[2][2] == "closed"
    assert got[11] == (11, "new", "open", "ann", 1, ts(3, 2, 9), None)
    for n in (3, 4, 9, 10):
        assert got[n] == before[n]
    assert got[1][1:2] + got[1][3:] == before[1][1:2] + before[1][3:]


def test_backfill(stored, batch):
    before = {r[0]: r for r in summary(stored)}
    got = {r[0]: r for r in summary(merge.backfill_closed(stored, batch))}
    assert set(got) == set(before)
    for n in (2, 3):
        assert got[n][6] == ts(3, 2, 9) and got[n][2] == "open"
        assert got[n][:6] == before[n][:6]
    for n in (1, 4, 9, 10):
        assert got[n] == before[n]


def test_unseen_events(spark):
    stored_events = events(spark, [(17, 1, "assigned", "ann", ts(1, 1))])
    incoming = events(
        spark, [(17, 1, "assigned", "ann", ts(1, 1)), (19, 1, "labeled", None, ts(1, 2)),
                (19, 1, "labeled", None, ts(1, 2))]
    )
    got = loading.unseen(incoming.dropDuplicates(["event_id"]), stored_events, "event_id")
    assert [r["event_id"] for r in got.collect()] == [19]


def test_board_before_and_after(spark, stored, batch, team):
    names = stages(spark, [(1, "Dev"), (2, "QA"), (3, "Done")])
    board = lambda df: sorted(tuple(r) for r in open_issues_by_stage(df, team, names).collect())
    assert board(stored) == [(1, "Dev", [2])]
    assert board(merge.upsert_issues(stored, batch, team)) == [(1, "Dev", [11]), (2, "QA", [1, 3])]


def test_high_water_mark(stored, batch, team):
    mark = merge.high_water_mark(merge.upsert_issues(stored, batch, team)).collect()
    assert mark[0]["next_since"] == ts(3, 3, 9)


def test_high_water_mark_of_empty_table(spark, stored):
    assert merge.high_water_mark(stored.limit(0)).collect()[0]["next_since"] is None


def test_merging_reads_only_the_columns_in_use(spark, small_dir):
    plan = Exports(spark, small_dir).upserted.select("number", "state", "closed_on")._jdf.queryExecution().executedPlan().toString()
    assert "closed_at" in plan and "body" not in plan and "labels" not in plan


def test_copies_and_missing_values_in_a_batch(spark):
    stored = issues(spark, [(1, "a", "open", "ann", 1, ts(1, 1), None), (2, "b", "closed", None, None, ts(1, 1), ts(1, 2))])
    batch = change_rows(spark, [
        (1, "closed", "bob", ts(2, 1), ts(2, 1)), (1, "closed", "bob", ts(2, 1), ts(2, 1)), (1, "open", None, ts(2, 2), None),
        (3, "open", "eve", ts(2, 3), None), (3, "open", None, ts(2, 4), None), (2, "open", "bob", ts(1, 1), None)])
    merged = merge.upsert_issues(stored, batch, assignees(spark, [(2, "bob", 1)])).collect()
    assert {r.number: (r.title, r.state, r.assignee_name, r.assignee_id, r.closed_on) for r in merged} == {
        1: ("a", "open", "ann", 2, ts(2, 1)), 2: ("b", "closed", None, None, ts(1, 2)), 3: ("new", "open", "eve", None, None)}
