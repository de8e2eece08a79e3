"""Flattening raw API records into the stored table shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import body_or_empty, fold_labels, login
from ..sources import schemas
from .rows import resolve_login


def flatten_issues(raw: DataFrame, assignees: DataFrame, empty_body: bool = True) -> DataFrame:
    """Raw issues to stored ``issues`` rows.

    Logins come out of their nested accounts, ``*_at`` become ``*_on``, labels
    fold to one string, and ``assignee_id`` is the lowest member id whose name
    equals the assignee's login exactly. ``empty_body`` turns a NULL body into
    ``''`` as the full load does; other loads keep it NULL.
    """
    flat = unnest_issues(raw, empty_body)
    return resolve_login(flat, "assignee_name", assignees).select(*schemas.ISSUE_COLUMNS)


def unnest_issues(raw: DataFrame, empty_body: bool = True) -> DataFrame:
    """Raw issues with flat columns, before logins are resolved to member ids."""
    return raw.select(
        "number",
        "state",
        "title",
        (body_or_empty("body") if empty_body else F.col("body")).alias("body"),
        login("user").alias("user"),
        login("assignee").alias("assignee_name"),
        F.col("created_at").alias("created_on"),
        F.col("updated_at").alias("updated_on"),
        F.col("closed_at").alias("closed_on"),
        fold_labels("labels").alias("labels"),
    )


def flatten_events(raw: DataFrame, number_from_reference: bool = False) -> DataFrame:
    """Raw events to stored ``issue_events`` rows.

    The issue number is the fetched issue's (``issue_number``), or with
    ``number_from_reference`` the event's own embedded ``issue.number``.
    """
    number = F.col("issue.number") if number_from_reference else F.col("issue_number")
    return raw.select(
        F.col("id").alias("event_id"),
        number.alias("issue_number"),
        F.col("event").alias("event_type"),
        login("actor").alias("actor"),
        login("assignee").alias("assignee"),
        F.col("created_at").alias("created_on"),
    )
