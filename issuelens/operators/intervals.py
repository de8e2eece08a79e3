"""Assignment intervals from the event log, and days held per person.

An interval starts at each ``assigned`` event and ends at the very next
event of the same issue and person if that event is ``unassigned``;
otherwise it stays open. Overlaps are kept as they are. Day counts are
calendar dates crossed in UTC and may be negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date, days_between, epoch_day
from .sequence import DAY_SECONDS, time_bucket, with_neighbor

ASSIGNMENT_TYPES = ("assigned", "unassigned")


def is_assignment() -> Column:
    """Whether an event is ``assigned`` or ``unassigned`` and names a person."""
    return F.col("event_type").isin(*ASSIGNMENT_TYPES) & F.col("assignee").isNotNull()


def assignment_events(events: DataFrame) -> DataFrame:
    """``assigned`` and ``unassigned`` events that name a person."""
    return events.where(is_assignment())


def pair_intervals(
    events: DataFrame,
    keys: Sequence[str] = ("issue_number", "assignee"),
    time_col: str = "created_on",
    type_col: str = "event_type",
    tiebreak: str = "event_id",
    start: str = "assigned",
    end: str = "unassigned",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """One row per ``start`` event: its keys, ``assign_date``, ``unassign_date`` and
    ``assign_event_id``. The end is the time of the next event in the group when
    that event is an ``end``, else NULL. Groups are ordered by time, then tiebreak,
    and split into ``bucket_seconds`` buckets so one busy group does not land in one task.
    """
    keys = list(keys)
    with_next = with_neighbor(
        events.select(*keys, time_col, type_col, tiebreak),
        keys,
        [time_col, tiebreak],
        [type_col, time_col],
        bucket=time_bucket(time_col, bucket_seconds),
    )
    return with_next.where(F.col(type_col) == start).select(
        *keys,
        F.col(time_col).alias("assign_date"),
        F.when(F.col(f"next_{type_col}") == end, F.col(f"next_{time_col}")).alias(
            "unassign_date"
        ),
        F.col(tiebreak).alias("assign_event_id"),
    )


def build_intervals(events: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """Assignment intervals with ``assign_event_id``; restricted to ``issues`` when given."""
    kept = assignment_events(events)
    if issues is not None:
        numbers = issues.select(F.col("number").alias("issue_number")).distinct()
        kept = kept.join(numbers, "issue_number", "left_semi")
    return pair_intervals(kept)


def interval_parts(intervals: DataFrame, condition: Column | None = None) -> list[Column]:
    """Aggregates that let day sums be finished after joining issue close dates.

    For closed intervals the days are known; for open ones the end is the
    issue's close date or ``as_of``, so only their count and the sum of their
    start days are kept: sum of days = closed + open_count * end_day - open_start_days.
    """
    cond = condition if condition is not None else F.lit(True)
    is_open = F.col("unassign_date").isNull()
    return [
        F.sum(F.when(cond & ~is_open, days_between("assign_date", "unassign_date"))),
        F.sum(F.when(cond & is_open, F.lit(1).cast("bigint"))),
        F.sum(F.when(cond & is_open, epoch_day("assign_date"))),
    ]


def finish_days(closed: Column, open_count: Column, open_start: Column, end_day: Column) -> Column:
    return (
        F.coalesce(closed, F.lit(0))
        + F.coalesce(open_count, F.lit(0)) * end_day
        - F.coalesce(open_start, F.lit(0))
    ).cast("bigint")


def open_end_day(as_of) -> Column:
    """Epoch day at which an open interval ends: the issue's close date, else ``as_of``."""
    return F.unix_date(F.coalesce(F.to_date("closed_on"), as_date(as_of))).cast("bigint")


def assignee_totals(intervals: DataFrame, issues: DataFrame, as_of="2015-05-01") -> DataFrame:
    """Per issue and person: ``days_assigned`` and ``times_assigned``.

    Intervals are summed per (issue, person) before the close dates are
    joined, so a busy issue is combined map-side instead of in one join task.
    Intervals of issues not in ``issues`` are dropped.
    """
    closed, open_n, open_start = interval_parts(intervals)
    per_person = intervals.groupBy("issue_number", "assignee").agg(
        closed.alias("_closed"),
        open_n.alias("_open_n"),
        open_start.alias("_open_start"),
        F.count(F.lit(1)).alias("times_assigned"),
    )
    closes = issues.select(F.col("number").alias("issue_number"), "closed_on")
    joined = per_person.join(closes, "issue_number", "inner")
    return joined.select(
        "issue_number",
        "assignee",
        finish_days("_closed", "_open_n", "_open_start", open_end_day(as_of)).alias(
            "days_assigned"
        ),
        F.col("times_assigned").cast("bigint").alias("times_assigned"),
    )


def default_roster(assignees: DataFrame, size: int = 11) -> list[str]:
    """Names of the ``size`` members with the smallest ids, in id order, each once."""
    rows = assignees.where(F.col("name").isNotNull()).orderBy("id").limit(size).collect()
    return list(dict.fromkeys(r["name"] for r in rows))


def time_assigned_report(
    intervals: DataFrame,
    issues: DataFrame,
    roster: Sequence[str],
    as_of="2015-05-01",
) -> DataFrame:
    """Per issue with at least one interval: title, current assignee, state, days open,
    one column of days held per roster login (0 if none), and ``number_of_assigns``,
    the count of intervals of everyone, in or out of the roster. Highest number first.
    """
    roster = list(dict.fromkeys(roster))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, name in enumerate(roster):
        closed, open_n, open_start = interval_parts(intervals, F.col("assignee") == F.lit(name))
        aggs += [closed.alias(f"_c{i}"), open_n.alias(f"_o{i}"), open_start.alias(f"_s{i}")]
    per_issue = intervals.groupBy("issue_number").agg(*aggs)
    info = issues.select(
        F.col("number").alias("issue_number"),
        "title",
        F.col("assignee_name").alias("currently_assigned"),
        "state",
        "created_on",
        "closed_on",
    )
    joined = per_issue.join(info, "issue_number", "inner")
    end_day = open_end_day(as_of)
    return joined.select(
        "issue_number",
        "title",
        "currently_assigned",
        "state",
        days_between("created_on", F.coalesce(F.col("closed_on"), as_date(as_of).cast("timestamp")))
        .alias("days_open"),
        *[
            finish_days(F.col(f"_c{i}"), F.col(f"_o{i}"), F.col(f"_s{i}"), end_day).alias(name)
            for i, name in enumerate(roster)
        ],
        F.col("_n").cast("bigint").alias("number_of_assigns"),
    ).orderBy(F.col("issue_number").desc())
