"""One issue may have a large share of all events: no step may gather or sort its rows in one task."""

from __future__ import annotations

import datetime as dt

import pytest

from issuelens.operators import loading
from issuelens.sources import schemas

DAY = dt.datetime(2015, 1, 1)


@pytest.fixture
def feed(spark):
    # Made-up events: issue 7 has nearly all of them, issue 9 is not known.
    rows = [(i, 7, "labeled", None, None, DAY, None, DAY) for i in range(40)]
    rows += [(40, 8, "closed", None, None, DAY, None, DAY), (41, 9, "closed", None, None, DAY, None, DAY)]
    rows += [(40, 8, "reopened", None, None, DAY, None, DAY + dt.timedelta(days=1))]
    names = ["id", "issue_number", "event", "actor", "assignee", "created_at", "issue", "fetched_at"]
    by_name = [dict(zip(names, row)) for row in rows]
    fields = schemas.ISSUE_EVENT_FEED.fieldNames()
    return spark.createDataFrame([tuple(row[f] for f in fields) for row in by_name], schemas.ISSUE_EVENT_FEED)


def sorted_before_dealt_by_id(rows) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return "Sort" in plan.split("hashpartitioning(id", 1)[1]


def test_events_of_known_issues_are_not_sorted_by_issue(spark, feed):
    numbers = spark.createDataFrame([(7,), (7,), (8,)], "number long")
    events = loading.event_table(feed, numbers)
    assert not sorted_before_dealt_by_id(events)
    got = {r["event_id"]: r["event_type"] for r in events.collect()}
    assert got == {i: "labeled" for i in range(40)} | {40: "reopened"}


def test_events_of_unknown_issues_are_not_sorted_by_issue(spark, feed):
    orphans = loading.latest_fetch(loading.unknown_issue_events(feed, spark.createDataFrame([(7,), (8,)], "number long")))
    assert not sorted_before_dealt_by_id(orphans)
    assert [r["id"] for r in orphans.collect()] == [41]
