"""Hand-worked cases for interval building and the time-assigned report."""

from __future__ import annotations

import pytest

from issuelens.operators import intervals as iv

from .builders import events, issues, ts


@pytest.fixture(scope="module")
def stored_issues(spark):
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
def stored_events(spark):
    return events(
        spark,
        [
            (1, 1, "assigned", "ann", ts(1, 1, 23, 59)),  # crosses midnight
            (2, 1, "labeled", None, ts(1, 2, 0, 0)),
            (3, 1, "unassigned", "ann", ts(1, 2, 0, 1)),
            (4, 1, "assigned", "bo-b", ts(1, 4, 9)),  # ends when the issue closes
            (5, 1, "assigned", "ann", ts(1, 5, 9)),
            (6, 1, "unassigned", "ann", ts(1, 7, 9)),
            (7, 2, "assigned", "ann", ts(2, 1, 10)),  # stays open
            (8, 2, "assigned", "ann", ts(2, 11, 10)),
            (9, 2, "unassigned", "ann", ts(2, 13, 10)),
            (10, 3, "unassigned", "ann", ts(2, 11, 9)),  # lone end
            (11, 3, "assigned", None, ts(2, 12, 9)),  # nobody named
            (12, 4, "assigned", "ann", ts(1, 8, 9)),  # starts after closing: negative days
            (13, 9, "assigned", "bo-b", ts(1, 2, 9)),
            (14, 9, "unassigned", "bo-b", ts(1, 9, 9)),  # ends after closing
            (15, 10, "assigned", "ann", ts(2, 21, 9)),  # equal times, broken by id
            (16, 10, "unassigned", "ann", ts(2, 21, 9)),
            (17, 10, "assigned", "cy", ts(2, 22, 9)),  # outside the roster
            (18, 99, "assigned", "ann", ts(2, 1, 9)),  # unknown issue
        ],
    )


def test_intervals(stored_events, stored_issues):
    got = iv.build_intervals(stored_events, stored_issues).drop("assign_event_id")
    assert sorted(got.collect(), key=lambda r: (r[0], r[1], r[2])) == [
        (1, "ann", ts(1, 1, 23, 59), ts(1, 2, 0, 1)),
        (1, "ann", ts(1, 5, 9), ts(1, 7, 9)),
        (1, "bo-b", ts(1, 4, 9), None),
        (2, "ann", ts(2, 1, 10), None),
        (2, "ann", ts(2, 11, 10), ts(2, 13, 10)),
        (4, "ann", ts(1, 8, 9), None),
        (9, "bo-b", ts(1, 2, 9), ts(1, 9, 9)),
        (10, "ann", ts(2, 21, 9), ts(2, 21, 9)),
        (10, "cy", ts(2, 22, 9), None),
    ]


def test_report_rows_and_order(stored_events, stored_issues):
    intervals = iv.build_intervals(stored_events, stored_issues)
    report = iv.time_assigned_report(intervals, stored_issues, ["ann", "bo-b"], "2015-03-01")
    assert report.columns == [
        "issue_number", "title", "currently_assigned", "state", "days_open",
        "ann", "bo-b", "number_of_assigns",
    ]
    assert [tuple(r) for r in report.collect()] == [
        (10, "t10", "cy", "open", 9, 0, 0, 2),
        (9, "t9", None, "closed", 3, 0, 7, 1),
        (4, "t4", "ann", "closed", 4, -3, 0, 1),
        (2, "t2", "ann", "open", 28, 30, 0, 2),
        (1, "t1", "bo-b", "closed", 9, 3, 6, 3),
    ]


def test_assignee_totals(stored_events, stored_issues):
    intervals = iv.build_intervals(stored_events, stored_issues)
    got = {(r[0], r[1]): (r[2], r[3]) for r in iv.assignee_totals(intervals, stored_issues, "2015-03-01").collect()}
    assert got == {
        (1, "ann"): (3, 2), (1, "bo-b"): (6, 1), (2, "ann"): (30, 2), (4, "ann"): (-3, 1),
        (9, "bo-b"): (7, 1), (10, "ann"): (0, 1), (10, "cy"): (7, 1),
    }


def test_assigns_sum_to_interval_count(stored_events, stored_issues):
    intervals = iv.build_intervals(stored_events, stored_issues)
    report = iv.time_assigned_report(intervals, stored_issues, ["ann"], "2015-03-01")
    assert sum(r["number_of_assigns"] for r in report.collect()) == intervals.count()


def test_daily_load_against_day_by_day_counts(spark):
    # Made-up intervals: overlaps, nesting, adjacency, same-day starts, an end before
    # its start, open intervals and a closed issue.
    import datetime as dt

    from issuelens.plans.lifecycle import daily_load

    intervals = [
        ("ann", 1, ts(1, 1), ts(1, 5)),
        ("ann", 1, ts(1, 3), ts(1, 10)),   # overlaps the first on the same issue
        ("ann", 1, ts(1, 4), ts(1, 4, 9)),  # nested, same-day end
        ("ann", 2, ts(1, 5), None),         # open: runs to the issue's close
        ("ann", 3, ts(1, 11), ts(1, 12)),   # adjacent to nothing of issue 1
        ("bo", 1, ts(1, 2), ts(1, 2)),
        ("bo", 3, ts(1, 20), ts(1, 18)),    # ends before it starts: covers nothing
        ("bo", 4, ts(4, 28), None),         # open on an open issue: runs to the end date
        ("cy", 2, ts(1, 1), None),
        ("cy", 2, ts(1, 1, 5), None),       # same day, same issue
    ]
    assignments = spark.createDataFrame(
        intervals, "assignee string, issue_number long, assign_date timestamp, unassign_date timestamp"
    )
    issues = spark.createDataFrame(
        [(1, None), (2, ts(1, 15)), (3, None), (4, None)], "number long, closed_on timestamp"
    )
    got = {(r[0], r[1]): r[2] for r in daily_load(assignments, issues, "2015-05-01").collect()}
    closes = {1: None, 2: ts(1, 15), 3: None, 4: None}
    want: dict = {}
    for person, issue, start, stop in intervals:
        end = stop or closes[issue] or dt.datetime(2015, 5, 1)
        day = start.date()
        while day <= end.date():
            want.setdefault((person, day), set()).add(issue)
            day += dt.timedelta(days=1)
    assert got == {k: len(v) for k, v in want.items()}
