"""Jobs that keep the stored issue table current from the change polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_instant
from ..operators import loading, merge
from ..sources.store import STEP, TableStore
from . import loading as loading_sql
from .common import SYNC_SINCE, Exports
from .loading import store_events, store_issues


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change poll into the loaded issue table as a new table version."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "upsert_issues")
    stored = store_issues(store, src.issues)
    return store.write_version("issues", merge.upsert_issues(stored, src.changes, src.assignees))


def upsert_state_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change polls updating only ``state`` of stored issues; insert new numbers."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "upsert_state_only")
    stored = store_issues(store, src.issues)
    return store.write_version(
        "issues", merge.upsert_state_only(stored, src.changes, src.assignees)
    )


def backfill_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy close times of closed versions from the change polls onto stored issues."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "backfill_closed")
    stored = store_issues(store, src.issues)
    return store.write_version("issues", merge.backfill_closed(stored, src.changes))


def changed_since(changes: DataFrame, since, state: str = "all") -> DataFrame:
    """Change rows updated at or after ``since``, optionally of one state."""
    rows = changes.where(F.col("updated_at") >= as_instant(since))
    if state != "all":
        rows = rows.where(F.col("state") == state)
    return rows


def sync(
    store: TableStore,
    batch: DataFrame,
    feed: DataFrame,
    assignees: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Apply one batch of changed issues to the store and return the new issue table.

    Unseen events of the batch's issues are appended first, so that the
    issue table's high-water mark never moves past history that was not
    written. Both steps skip what is already stored, so a sync that failed
    half-way can simply be run again.
    """
    numbers = batch.select("number").distinct()
    store_events(store, loading.event_table(feed, numbers))
    return merge_issues(store, batch, assignees, lookup)


def merge_issues(
    store: TableStore, batch: DataFrame, assignees: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Merge a batch of changed issues into a new version of the stored issue table."""
    merged = merge.upsert_issues(store.read("issues"), batch, assignees, lookup)
    return store.write_version("issues", merged)


def merge_polls(store: TableStore, rows: DataFrame, polls: list[int], assignees: DataFrame) -> DataFrame:
    """Merge the polls in ``rows`` (their numbers are ``polls``, ascending) one after the other, each into a version of its own.

    The issues as they are after each poll are found in one pass, so the work doesn't grow with the number of polls. The last
    version is whole, so that a table never consists of many parts.
    """
    before = store.read("issues")
    if len(polls) > 1:
        earlier = rows.where(F.col("batch_id") < polls[-1])
        changed = merge.upserts_in_turn(store.read("issues", only=earlier.select("number").distinct()), earlier, assignees)
        step = F.array_position(F.array(*[F.lit(poll).cast("bigint") for poll in polls]), F.col("batch_id"))
        store.write_steps("issues", changed.withColumn(STEP, step).drop("batch_id"), "number", len(polls) - 1)
    return store.write_version("issues", merge.upsert_polls(before, rows, assignees))


def sync_since(
    spark: SparkSession, data_dir: str, since=SYNC_SINCE, state: str = "all", store_path: str | None = None
) -> DataFrame:
    """Upsert issues changed since ``since`` and append their events not yet stored.

    With a ``store_path``, the tables there are brought up to date; the full export is loaded only if they are absent.
    """
    src = Exports(spark, data_dir)
    store = TableStore.at(src.spark, store_path, "sync_since")
    issues = store.read("issues") if store.exists("issues") else store_issues(store, src.issues)
    if not store.exists("issue_events"):
        store_events(store, loading.event_table(src.feed, issues.select("number")))
    return sync(store, changed_since(src.changes, since, state), src.feed, src.assignees)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next sync's starting instant: the latest ``updated_on`` after merging all polls."""
    src = Exports(spark, data_dir)
    return merge.high_water_mark(src.upserted)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct change version labelled insert, stale or update against the loaded table."""
    src = Exports(spark, data_dir)
    return merge.classify_versions(src.issues, src.changes)


# Reference SQL (DuckDB) for the merges, over the exported tables.
def _labels_sql(alias: str) -> str:
    return (
        f"CASE WHEN {alias}.labels IS NULL OR len({alias}.labels) = 0 THEN NULL ELSE "
        f"array_to_string(list_transform({alias}.labels, lambda x: ' ' || coalesce(x.name, '')), '') END"
    )


_MEMBER = "member AS (SELECT name, min(id) AS id FROM assignees WHERE name IS NOT NULL GROUP BY name)"


def _versions_sql(where: str) -> str:
    return f"""
versions AS (
  SELECT c.number, c.batch_id, c.state, c.title, c.body, c."user".login AS "user",
         c.assignee.login AS assignee_name,
         c.created_at AT TIME ZONE 'UTC' AS created_on,
         c.updated_at AT TIME ZONE 'UTC' AS updated_on,
         c.closed_at AT TIME ZONE 'UTC' AS closed_on,
         {_labels_sql('c')} AS labels
  FROM issue_changes c WHERE {where})"""


# Surviving versions of each number folded into one incoming row.
_INCOMING = """
live AS (
  SELECT v.* FROM versions v LEFT JOIN stored s ON s.number = v.number
  WHERE s.number IS NULL OR v.updated_on >= s.updated_on),
firsts AS (
  SELECT * FROM live
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_on, batch_id) = 1),
lasts AS (
  SELECT number, state, updated_on FROM live
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_on DESC, batch_id DESC) = 1),
closes AS (
  SELECT number, closed_on FROM live WHERE closed_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_on DESC, batch_id DESC) = 1),
named AS (
  SELECT number, assignee_name AS last_named FROM live WHERE assignee_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_on DESC, batch_id DESC) = 1),
incoming AS (
  SELECT l.number, l.state, l.updated_on, c.closed_on AS last_close, n.last_named,
         m.id AS looked_up, f.title, f.body, f."user", f.assignee_name, f.created_on, f.labels
  FROM lasts l JOIN firsts f ON f.number = l.number
  LEFT JOIN closes c ON c.number = l.number
  LEFT JOIN named n ON n.number = l.number
  LEFT JOIN member m ON m.name = n.last_named)
"""

_UPSERT_SELECT = """
SELECT coalesce(s.number, i.number) AS number,
       CASE WHEN i.number IS NULL THEN s.state ELSE i.state END AS state,
       CASE WHEN s.number IS NULL THEN i.title ELSE s.title END AS title,
       CASE WHEN s.number IS NULL THEN i.body ELSE s.body END AS body,
       CASE WHEN s.number IS NULL THEN i."user" ELSE s."user" END AS "user",
       CASE WHEN s.number IS NULL THEN i.assignee_name ELSE s.assignee_name END AS assignee_name,
       CASE WHEN i.last_named IS NOT NULL THEN i.looked_up
            WHEN s.number IS NULL THEN NULL ELSE s.assignee_id END AS assignee_id,
       CASE WHEN s.number IS NULL THEN i.created_on ELSE s.created_on END AS created_on,
       CASE WHEN i.number IS NULL THEN s.updated_on ELSE i.updated_on END AS updated_on,
       coalesce(i.last_close, s.closed_on) AS closed_on,
       CASE WHEN s.number IS NULL THEN i.labels ELSE s.labels END AS labels
FROM stored s FULL OUTER JOIN incoming i ON i.number = s.number
"""

_STORED = f"stored AS ({loading_sql.STORED_ISSUES_SQL})"

UPSERT_ISSUES_SQL = f"""
WITH {_STORED}, {_MEMBER}, {_versions_sql('TRUE')}, {_INCOMING}
{_UPSERT_SELECT}
"""

SYNC_SINCE_SQL = f"""
WITH {_STORED}, {_MEMBER},
{_versions_sql("c.updated_at >= TIMESTAMPTZ '2015-03-15 00:00:00+00'")}, {_INCOMING}
{_UPSERT_SELECT}
"""

UPSERT_STATE_ONLY_SQL = f"""
WITH {_STORED}, {_MEMBER}, {_versions_sql('TRUE')}, {_INCOMING}
SELECT coalesce(s.number, i.number) AS number,
       coalesce(i.state, s.state) AS state,
       CASE WHEN s.number IS NULL THEN i.title ELSE s.title END AS title,
       CASE WHEN s.number IS NULL THEN i.body ELSE s.body END AS body,
       CASE WHEN s.number IS NULL THEN i."user" ELSE s."user" END AS "user",
       CASE WHEN s.number IS NULL THEN i.assignee_name ELSE s.assignee_name END AS assignee_name,
       CASE WHEN s.number IS NULL THEN i.looked_up ELSE s.assignee_id END AS assignee_id,
       CASE WHEN s.number IS NULL THEN i.created_on ELSE s.created_on END AS created_on,
       CASE WHEN s.number IS NULL THEN i.updated_on ELSE s.updated_on END AS updated_on,
       CASE WHEN s.number IS NULL THEN i.last_close ELSE s.closed_on END AS closed_on,
       CASE WHEN s.number IS NULL THEN i.labels ELSE s.labels END AS labels
FROM stored s FULL OUTER JOIN incoming i ON i.number = s.number
"""

BACKFILL_CLOSED_SQL = f"""
WITH {_STORED},
last_closed AS (
  SELECT number, closed_at AT TIME ZONE 'UTC' AS closed_on FROM issue_changes
  WHERE state = 'closed'
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC, batch_id DESC) = 1)
SELECT s.number, s.state, s.title, s.body, s."user", s.assignee_name, s.assignee_id,
       s.created_on, s.updated_on,
       CASE WHEN c.number IS NULL THEN s.closed_on ELSE c.closed_on END AS closed_on,
       s.labels
FROM stored s LEFT JOIN last_closed c ON c.number = s.number
"""

HIGH_WATER_MARK_SQL = f"SELECT max(updated_on) AS next_since FROM ({UPSERT_ISSUES_SQL})"

CLASSIFY_CHANGES_SQL = f"""
WITH {_STORED},
versions AS (SELECT DISTINCT batch_id, number, updated_at AT TIME ZONE 'UTC' AS updated_at
             FROM issue_changes)
SELECT v.batch_id, v.number, v.updated_at,
       CASE WHEN s.number IS NULL THEN 'insert'
            WHEN v.updated_at < s.updated_on THEN 'stale' ELSE 'update' END AS kind
FROM versions v LEFT JOIN stored s ON s.number = v.number
"""

APPEND_ISSUES_SQL = f"""
WITH {_STORED}, {_MEMBER},
earliest AS (
  SELECT * FROM issue_changes
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at, batch_id) = 1)
SELECT * FROM stored
UNION ALL
SELECT e.number, e.state, e.title, e.body, e."user".login, e.assignee.login, m.id,
       e.created_at AT TIME ZONE 'UTC', e.updated_at AT TIME ZONE 'UTC',
       e.closed_at AT TIME ZONE 'UTC', {_labels_sql('e')}
FROM earliest e LEFT JOIN member m ON m.name = e.assignee.login
WHERE e.number NOT IN (SELECT number FROM stored)
"""
