"""Building the stored issue and event tables from exports.

These functions return plans; writing them is left to the jobs, which
append only keys not yet stored so that a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .normalize import flatten_events, flatten_issues
from .rows import first_per_key


def current_issues(raw: DataFrame) -> DataFrame:
    """One raw row per issue number: the version with the greatest ``updated_at``.

    Rows equal in number and ``updated_at`` are copies, so the choice among
    them does not matter; the remaining columns break the tie only so that
    the result never depends on partitioning.
    """
    return first_per_key(raw, ["number"], [F.col("updated_at").desc(), F.col("state")])


def issue_table(dump: DataFrame, assignees: DataFrame, empty_body: bool = True) -> DataFrame:
    """Stored ``issues`` rows from an export: one per number, flattened."""
    return flatten_issues(current_issues(dump), assignees, empty_body=empty_body)


def latest_fetch(feed: DataFrame) -> DataFrame:
    """One feed row per event id: the copy with the latest ``fetched_at``.

    Rows are dealt by id before they are sorted. Sorting them where they come from would hold all of a busy issue's rows
    in one task if they come from a join on the issue.
    """
    return first_per_key(feed.repartition("id"), ["id"], [F.col("fetched_at").desc()])


def known_issue_events(feed: DataFrame, issue_numbers: DataFrame) -> DataFrame:
    """Feed rows of issues listed in ``issue_numbers`` (a ``number`` column)."""
    return _by_issue(feed, issue_numbers, "left_semi")


def unknown_issue_events(feed: DataFrame, issue_numbers: DataFrame) -> DataFrame:
    """Feed rows of issues that ``issue_numbers`` doesn't list."""
    return _by_issue(feed, issue_numbers, "left_anti")


def _by_issue(feed: DataFrame, issue_numbers: DataFrame, how: str) -> DataFrame:
    """One issue can have a large share of all events, so only the numbers are held in memory and the events pass by unsorted."""
    numbers = issue_numbers.select(F.col("number").alias("_number")).distinct().hint("shuffle_hash")
    return feed.join(numbers, F.col("issue_number") == F.col("_number"), how)


def event_table(feed: DataFrame, issue_numbers: DataFrame) -> DataFrame:
    """Stored ``issue_events`` rows: events of known issues, once per event id."""
    return flatten_events(latest_fetch(known_issue_events(feed, issue_numbers)))


def embedded_event_table(feed: DataFrame) -> DataFrame:
    """Stored event rows for events carrying their own ``issue.number``, once per id."""
    referenced = feed.where(F.col("issue").isNotNull() & F.col("issue.number").isNotNull())
    return flatten_events(latest_fetch(referenced), number_from_reference=True)


def unseen(rows: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Rows whose ``key`` is not stored yet (all of them when nothing is stored)."""
    if stored is None:
        return rows
    return rows.join(stored.select(key), key, "left_anti")
