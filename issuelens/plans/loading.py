"""Jobs that load exports into stored tables.

Each job takes a Spark session and the folder holding the exports, writes
into a fresh store under the session's checkpoint folder and returns the
stored table as read back. The ``store_*`` helpers are the reusable steps:
they append only keys not stored yet, so running a load twice into the
same store leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_instant, parse_long
from ..operators import intervals as iv
from ..operators import loading
from ..operators.normalize import flatten_issues
from ..operators.rows import first_per_key
from ..sources.store import TableStore
from .common import AS_OF, Exports


def store_issues(store: TableStore, rows: DataFrame) -> DataFrame:
    """Append issue rows whose number is not stored yet; return the stored table."""
    stored = store.read("issues") if store.exists("issues") else None
    return store.append("issues", loading.unseen(rows, stored, "number"))


def store_events(store: TableStore, rows: DataFrame) -> DataFrame:
    """Append event rows whose id is not stored yet; return the stored table."""
    stored = store.read("issue_events") if store.exists("issue_events") else None
    return store.append("issue_events", loading.unseen(rows, stored, "event_id"))


def store_assignments(store: TableStore, events: DataFrame) -> DataFrame:
    """Rebuild the assignment table whole from the stored events (a new version)."""
    return store.write_version("assignments", iv.build_intervals(events).drop("assign_event_id"))


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load: every issue of the export, one row per number (latest version)."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "load_issues")
    return store_issues(store, src.issues)


def load_issue_range(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 48) -> DataFrame:
    """Trial load of issue numbers ``lo`` to ``hi`` inclusive; a NULL body stays NULL."""
    src = Exports(spark, data_dir)
    raw = src.dump.where(F.col("number").between(lo, hi))
    store = TableStore.fresh(src.spark, "load_issue_range")
    return store_issues(store, loading.issue_table(raw, src.assignees, empty_body=False))


def append_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the change feed's issues whose numbers are not stored yet.

    Each new number is taken from its earliest version (smallest ``updated_at``,
    then ``batch_id``), with a NULL body kept NULL.
    """
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "append_issues")
    store_issues(store, src.issues)
    earliest = first_per_key(
        src.changes, ["number"], [F.col("updated_at").asc(), F.col("batch_id").asc()]
    )
    supplied = flatten_issues(earliest, src.assignees, empty_body=False)
    return store_issues(store, supplied)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of every stored issue, once per event id (latest fetched copy)."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "load_events")
    issues = store_issues(store, src.issues)
    return store_events(store, loading.event_table(src.feed, issues.select("number")))


def save_embedded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry an embedded issue reference, numbered by that reference."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "save_embedded_events")
    return store_events(store, loading.embedded_event_table(src.feed))


def build_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load issues and events, then rebuild the assignment interval table."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "build_assignments")
    issues = store_issues(store, src.issues)
    events = store_events(store, loading.event_table(src.feed, issues.select("number")))
    return store_assignments(store, events)


def rebuild_report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw exports: load issues, load events, rebuild intervals, write the report."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "rebuild_report")
    return rebuild_report(store, src, AS_OF)


def rebuild_report(store: TableStore, src: Exports, as_of: str = AS_OF) -> DataFrame:
    """The full chain into ``store``; rerunning it over the same store changes nothing."""
    issues = store_issues(store, src.issues)
    events = store_events(store, loading.event_table(src.feed, issues.select("number")))
    assignments = store_assignments(store, events)
    report = iv.time_assigned_report(assignments, issues, src.roster(), as_of)
    # Two people's names may differ only in case, which stored column names can't.
    plain = report.toDF(*[f"column_{i}" for i in range(len(report.columns))])
    written = store.write_version("time_assigned_report", plain).toDF(*report.columns)
    return written.orderBy(F.col("issue_number").desc())


def lookup_issues(
    spark: SparkSession, data_dir: str, numbers: tuple[int, ...] = (7, 12, 99999999999)
) -> DataFrame:
    """Stored issue rows for a list of numbers; unknown numbers give no row."""
    src = Exports(spark, data_dir)
    wanted = sorted(set(numbers))
    return src.issues.where(F.col("number").isin(wanted))


def parse_issue_text(text: DataFrame) -> DataFrame:
    """Typed columns from text-typed issue exports; text that does not parse becomes NULL.

    ``number_text`` must be a plain decimal integer and ``created_text`` an
    instant like ``2015-05-01T11:00:00Z``; anything else gives NULL, never an error.
    """
    return text.select(
        "number_text",
        parse_long("number_text").alias("number"),
        "created_text",
        parse_instant("created_text").alias("created_on"),
    )


# Reference SQL (DuckDB, over views named after the exported tables) stating
# what the loads return. Timestamps come out as UTC wall-clock values.
STORED_ISSUES_SQL = """
SELECT c.number, c.state, c.title, coalesce(c.body, '') AS body,
       c."user".login AS "user", c.assignee.login AS assignee_name, m.id AS assignee_id,
       c.created_at AT TIME ZONE 'UTC' AS created_on,
       c.updated_at AT TIME ZONE 'UTC' AS updated_on,
       c.closed_at AT TIME ZONE 'UTC' AS closed_on,
       CASE WHEN c.labels IS NULL OR len(c.labels) = 0 THEN NULL
            ELSE array_to_string(list_transform(c.labels, lambda x: ' ' || coalesce(x.name, '')), '')
       END AS labels
FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) AS rn
      FROM issue_dump) c
LEFT JOIN (SELECT name, min(id) AS id FROM assignees WHERE name IS NOT NULL GROUP BY name) m
       ON m.name = c.assignee.login
WHERE c.rn = 1
"""

STORED_EVENTS_SQL = """
SELECT f.id AS event_id, f.issue_number, f.event AS event_type, f.actor.login AS actor,
       f.assignee.login AS assignee, f.created_at AT TIME ZONE 'UTC' AS created_on
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
      FROM issue_event_feed
      WHERE issue_number IN (SELECT number FROM issue_dump)) f
WHERE f.rn = 1
"""

# The next event of the same issue and person found by position, not by lead().
ASSIGNMENT_INTERVALS_SQL = f"""
WITH events AS ({STORED_EVENTS_SQL}),
ranked AS (
  SELECT issue_number, assignee, event_type, created_on, event_id,
         row_number() OVER (PARTITION BY issue_number, assignee ORDER BY created_on, event_id) AS pos
  FROM events
  WHERE event_type IN ('assigned', 'unassigned') AND assignee IS NOT NULL)
SELECT a.issue_number, a.assignee, a.created_on AS assign_date,
       CASE WHEN b.event_type = 'unassigned' THEN b.created_on END AS unassign_date,
       a.event_id AS assign_event_id
FROM ranked a
LEFT JOIN ranked b
       ON b.issue_number = a.issue_number AND b.assignee = a.assignee AND b.pos = a.pos + 1
WHERE a.event_type = 'assigned'
"""

LOAD_ISSUE_RANGE_SQL = f"""
SELECT number, state, title, d.body, "user", assignee_name, assignee_id,
       created_on, updated_on, closed_on, labels
FROM ({STORED_ISSUES_SQL}) s
JOIN (SELECT number AS n, body FROM issue_dump
      QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) = 1) d
  ON d.n = s.number
WHERE number BETWEEN 1 AND 48
"""

EMBEDDED_EVENTS_SQL = """
SELECT f.id AS event_id, f.issue.number AS issue_number, f.event AS event_type,
       f.actor.login AS actor, f.assignee.login AS assignee,
       f.created_at AT TIME ZONE 'UTC' AS created_on
FROM issue_event_feed f
WHERE f.issue IS NOT NULL AND f.issue.number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY f.fetched_at DESC) = 1
"""

BUILD_ASSIGNMENTS_SQL = f"""
SELECT issue_number, assignee, assign_date, unassign_date FROM ({ASSIGNMENT_INTERVALS_SQL})
"""
