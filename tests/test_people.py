"""People active in any period, and where handed-on work ends up."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pytest

from issuelens.operators.rank import shares
from issuelens.operators.sketches import distinct_in_periods
from issuelens.plans import activity
from issuelens.plans.common import Exports
from issuelens.session import new_workspace
from issuelens.sources.store import TableStore


def test_people_in_any_period_are_counted_within_the_stated_error(spark, medium_dir):
    path = new_workspace(spark, "people")
    own = collections.defaultdict(set)
    for r in Exports(spark, medium_dir).feed.select("created_at", "actor.login").collect():
        own[r.created_at.date()].add(r.login)
    rows = activity.active_people(spark, medium_dir, store_path=path).collect()
    rows += distinct_in_periods(TableStore(spark, path).read("daily_people"), [2, 11, 500]).collect()
    first, last = min(own), max(own)
    assert len(rows) == 7 * ((last - first).days + 1) == len({(r.last_day, r.days) for r in rows})
    for r in rows:
        exact = len(set().union(*(own.get(r.last_day - dt.timedelta(n), ()) for n in range(r.days))) - {None})
        assert abs(r.approx_people - exact) <= 0.05 * exact


def test_no_days_give_no_periods(spark):
    assert distinct_in_periods(spark.createDataFrame([], "day date, people binary"), [1, 3]).count() == 0


def solved(nodes, links):
    """The shares by a dense solution."""
    at = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, w in links:
        m[at[b], at[a]] += w
    out = m.sum(0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15 / len(nodes)))))


def test_a_ring_a_dead_end_and_no_links(spark):
    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2)]
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    found = {r.node: r.share for r in shares(nodes, spark.createDataFrame(links, "source string, target string, weight long")).collect()}
    assert found == pytest.approx(solved("abcd", links))
    alone = shares(nodes, spark.createDataFrame([], "source string, target string, weight long")).collect()
    assert [r.share for r in alone] == [0.25] * 4
    assert shares(nodes.limit(0), spark.createDataFrame([], "source string, target string, weight long")).count() == 0


def test_quarantined_events_are_not_stored(spark, medium_dir):
    path = new_workspace(spark, "quarantine")
    aside = {r.id for r in activity.quarantine_orphan_events(spark, medium_dir, path).collect()}
    kept = {r.event_id for r in TableStore(spark, path).read("issue_events").collect()}
    assert aside and kept and not aside & kept
    assert aside | kept == {r.id for r in Exports(spark, medium_dir).feed.select("id").collect()}
