"""Small tables built inside tests. All people, titles and times here are made up."""

from __future__ import annotations

import datetime as dt

from issuelens.sources import schemas


def ts(month: int, day: int, hour: int = 0, minute: int = 0, year: int = 2015) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


def issues(spark, rows):
    """Stored issues from (number, title, state, assignee_name, assignee_id, created, closed)."""
    full = [
        (n, state, title, None, None, name, aid, created, closed or created, closed, None)
        for n, title, state, name, aid, created, closed in rows
    ]
    return spark.createDataFrame(full, schemas.ISSUES)


def events(spark, rows):
    """Stored events from (event_id, issue_number, event_type, assignee, created_on)."""
    return spark.createDataFrame(
        [(eid, n, kind, None, who, when) for eid, n, kind, who, when in rows], schemas.ISSUE_EVENTS
    )


def login(name):
    return None if name is None else {"login": name}


def change_rows(spark, rows, batch_id=1):
    """Raw change rows from (number, state, assignee, updated_at, closed_at), all titled 'new'."""
    full = [
        (batch_id, updated, n, state, "new", None, None, login(who), None,
         ts(1, 1, 9), updated, closed)
        for n, state, who, updated, closed in rows
    ]
    return spark.createDataFrame(full, schemas.ISSUE_CHANGES)


def assignees(spark, rows):
    return spark.createDataFrame(rows, schemas.ASSIGNEES)


def stages(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGES)
