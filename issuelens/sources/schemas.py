"""Declared schemas of the raw exports and of the stored tables.

Reading with a declared schema keeps scans from inferring types, lets the
Parquet and JSON readers prune columns, and turns a drifting export into a
clear error instead of silently different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOGIN = T.StructType([T.StructField("login", T.StringType())])
LABELS = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))
ISSUE_REF = T.StructType([T.StructField("number", T.LongType())])

# An issue as the tracker's API returns it.
RAW_ISSUE_FIELDS = [
    T.StructField("number", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("user", LOGIN),
    T.StructField("assignee", LOGIN),
    T.StructField("labels", LABELS),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
]
RAW_ISSUE = T.StructType(RAW_ISSUE_FIELDS)

# Full export of issues.
ISSUE_DUMP = RAW_ISSUE

# Saved answers of the tracker's API, each a JSON array of issues or of one issue's events.
API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("issue_number", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Issues returned by the "changed since" polls, tagged with their poll.
ISSUE_CHANGES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("polled_at", T.TimestampType())]
    + RAW_ISSUE_FIELDS
)

# An event as the tracker's API returns it.
RAW_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("actor", LOGIN),
        T.StructField("assignee", LOGIN),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("issue", ISSUE_REF),
    ]
)

# The raw event feed: events tagged with the issue whose history was fetched.
ISSUE_EVENT_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("issue_number", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("actor", LOGIN),
        T.StructField("assignee", LOGIN),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("issue", ISSUE_REF),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ASSIGNEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("stage_id", T.LongType()),
    ]
)

STAGES = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

PRODUCT_PARTS = T.StructType(
    [
        T.StructField("part_id", T.LongType()),
        T.StructField("part_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)

# Stored tables.
ISSUES = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("assignee_name", T.StringType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("updated_on", T.TimestampType()),
        T.StructField("closed_on", T.TimestampType()),
        T.StructField("labels", T.StringType()),
    ]
)
ISSUE_COLUMNS = [f.name for f in ISSUES.fields]

ISSUE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("issue_number", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("created_on", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in ISSUE_EVENTS.fields]

ASSIGNMENTS = T.StructType(
    [
        T.StructField("issue_number", T.LongType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("assign_date", T.TimestampType()),
        T.StructField("unassign_date", T.TimestampType()),
    ]
)
ASSIGNMENT_COLUMNS = [f.name for f in ASSIGNMENTS.fields]

# File layouts of JSON exports.
# Histories: one line per issue, {"issue_number": n, "events": [raw event, ...]}.
HISTORY_LINE = T.StructType(
    [T.StructField("issue_number", T.LongType()), T.StructField("events", T.ArrayType(RAW_EVENT))]
)
# Change stream: one line per changed issue with its history.
CHANGE_LINE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("issue", RAW_ISSUE),
        T.StructField("events", T.ArrayType(RAW_EVENT)),
    ]
)
