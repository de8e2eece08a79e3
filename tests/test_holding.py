"""Holding times over several projects, and repairs of the issue table."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from issuelens.operators import intervals as iv
from issuelens.operators import loading
from issuelens.plans import holding, repairs, responses
from issuelens.plans.common import Exports
from issuelens.sources import tables

from .builders import events, issues, ts


def held(issue_rows, event_rows, as_of=dt.date(2015, 5, 1)):
    """Per person: issues, intervals, days and issues held open, one event after the other."""
    known = {r.number: r for r in issue_rows}
    histories = defaultdict(list)
    for e in event_rows:
        if e.event_type in ("assigned", "unassigned") and e.assignee is not None:
            histories[e.issue_number, e.assignee].append((e.created_on, e.event_id, e.event_type))
    found = defaultdict(lambda: [set(), 0, 0, set()])
    for (number, person), history in histories.items():
        history.sort()
        for this, following in zip(history, [*history[1:], (None, None, None)]):
            if this[2] != "assigned":
                continue
            issue, own = known[number], found[person]
            ended = following[2] == "unassigned"
            end = following[0].date() if ended else issue.closed_on.date() if issue.closed_on else as_of
            own[0].add(number)
            own[1] += 1
            own[2] += (end - this[0].date()).days
            if not ended and issue.state == "open":
                own[3].add(number)
    return {person: (len(a), n, days, len(b)) for person, (a, n, days, b) in found.items()}


def test_each_project_is_counted_by_itself(spark, medium_dir):
    got = defaultdict(dict)
    for r in holding.combine_projects(spark, medium_dir).collect():
        got[r.project][r.assignee] = (r.issues, r.intervals, r.days_held, r.open_held)
    src = Exports(spark, medium_dir)
    answers = responses.judged(tables.api_responses(spark, medium_dir))
    second = responses.answered_issues(answers)
    assert got == {
        "first": held(src.issues.collect(), src.events.collect()),
        "second": held(second.collect(), loading.known_issue_events(responses.answered_events(answers), second).collect()),
    }


def test_a_mended_table_has_nothing_left_to_mend(spark, medium_dir):
    src = Exports(spark, medium_dir)
    stored, newest = src.upserted.checkpoint(), repairs.newest_issues(src).checkpoint()
    mended = repairs.mended(stored, newest)
    assert repairs.outdated_fields(stored, newest).count() > 0 == repairs.outdated_fields(mended, newest).count()
    assert mended.count() == stored.count() and mended.columns == stored.columns


def test_waits_between_and_during_intervals(spark):
    # Ann holds issue 1 twice at once and hands it to Bob on the spot; nobody holds issue 2.
    known = issues(spark, [(1, "a", "closed", None, None, ts(1, 1), ts(1, 11)), (2, "b", "open", None, None, ts(4, 30), None),
                           (3, "c", "closed", None, None, ts(2, 1), ts(2, 1))])
    rows = [(1, "ann", ts(1, 2), ts(1, 4)), (1, "ann", ts(1, 3), ts(1, 5)), (1, "bob", ts(1, 5), ts(1, 6)),
            (1, "eve", ts(1, 9), None), (1, "bob", ts(1, 10), ts(2, 1)), (1, "bob", ts(1, 7), ts(1, 7)), (3, "bob", ts(1, 1), None)]
    intervals = spark.createDataFrame(rows, "issue_number long, assignee string, assign_date timestamp, unassign_date timestamp")
    day = 86_400
    assert sorted(map(tuple, holding.waits(known, intervals).collect())) == [
        (1, 10 * day, 6 * day, day, 3 * day), (2, day, 0, 0, day)]


def test_events_at_one_instant_share_their_holder(spark):
    log = events(spark, [(1, 7, "assigned", "ann", ts(1, 2)), (2, 7, "labeled", None, ts(1, 2)), (3, 7, "closed", None, ts(1, 3)),
                         (4, 7, "unassigned", "ann", ts(1, 4)), (5, 7, "reopened", None, ts(1, 5)), (6, 7, "labeled", None, ts(1, 1))])
    intervals = spark.createDataFrame(
        [(7, "ann", ts(1, 2), ts(1, 4), 1)], "issue_number long, assignee string, assign_date timestamp, unassign_date timestamp, assign_event_id long")
    assert {r.created_on.day: r.holder for r in holding.holders(log, intervals).collect()} == {2: "ann", 3: "ann"}
    assert {r.event_id: r.state for r in holding.with_states(log).collect()} == {
        6: "open", 1: "open", 2: "open", 3: "closed", 4: "closed", 5: "open"}


def test_the_holder_lasts_until_the_next_assignment(spark):
    rows = [(1, 7, "labeled", None, ts(1, 1)), (2, 7, "assigned", "ann", ts(1, 2)), (3, 7, "labeled", None, ts(1, 3)),
            # The end of an assignment that names nobody comes before the one that does, at the same instant.
            (4, 7, "unassigned", None, ts(3, 4)), (5, 7, "unassigned", "ann", ts(3, 4)), (6, 7, None, None, ts(3, 5)),
            (7, 7, "assigned", "bob", ts(3, 6)), (8, 7, "assigned", "ann", ts(3, 7)), (9, 7, "unassigned", "ann", ts(3, 8)),
            (10, 7, "assigned", None, ts(3, 9)), (11, 7, "labeled", None, ts(4, 30)), (12, 8, "labeled", None, ts(3, 9))]
    log = events(spark, rows)
    found = holding.with_context(log, holding.holders(iv.assignment_events(log), iv.build_intervals(log)))
    assert {r.event_id: r.holder for r in found.collect()} == {
        1: None, 2: "ann", 3: "ann", 4: None, 5: None, 6: None, 7: "bob", 8: "ann", 9: "bob", 10: "bob", 11: "bob", 12: None}
    assert found.count() == len(rows) and holding.with_context(log.limit(0), found.limit(0)).count() == 0


def test_events_are_dealt_once_to_get_their_holder_and_state(spark):
    held = spark.createDataFrame([(7, ts(1, 2), "ann")], "issue_number long, created_on timestamp, holder string")
    found = holding.with_context(events(spark, [(1, 7, "labeled", None, ts(1, 3))]), held)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "created_on" not in "".join(re.findall(r"Exchange hashpartitioning\(.*?\)", plan))
    assert [r.holder for r in found.collect()] == ["ann"]
