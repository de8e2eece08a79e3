"""Every known version of each issue, and the state of issues at a past instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_instant, login
from ..operators.rows import first_per_key
from ..operators.sequence import time_bucket, with_neighbor
from ..sources.store import TableStore
from .common import Exports

STATE_AS_OF = "2015-04-01T00:00:00Z"


def source_rows(
    dump: DataFrame, changes: DataFrame, cols: list[str], keys: tuple[str, ...] = ("number", "updated_at")
) -> DataFrame:
    """The latest raw row of each ``keys`` over both tables, with ``number``, ``updated_at`` and ``cols``."""
    cols = ["number", "updated_at", *cols]
    rows = dump.select(*cols, F.lit(None).cast("bigint").alias("batch_id")).unionByName(
        changes.select(*cols, "batch_id")
    )
    latest = [F.col("updated_at").desc(), F.col("batch_id").desc_nulls_last()]
    return first_per_key(rows, list(keys), latest).select(*cols)


def versions(dump: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per distinct (number, updated_at) over the export and the change polls.

    Where both or several polls hold a version, the poll with the largest
    ``batch_id`` wins over earlier polls and over the export.
    """
    return source_rows(dump, changes, ["state", "assignee", "closed_at", "title"]).select(
        "number",
        "updated_at",
        "state",
        login("assignee").alias("assignee_login"),
        "closed_at",
        "title",
    )


def version_history(versions_df: DataFrame) -> DataFrame:
    """Versions with their validity period: from their ``updated_at`` to the next one's."""
    w = Window.partitionBy("number").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(w)
    return versions_df.select(
        "number",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "state",
        "assignee_login",
        "closed_at",
        "title",
    )


def issue_versions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every issue version with validity periods."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "issue_history")
    return store.write_version("issue_history", version_history(versions(src.dump, src.changes)))


def state_as_of(versions_df: DataFrame, t) -> DataFrame:
    """Each issue's latest version at or before ``t``; issues first seen later are absent."""
    known = versions_df.where(F.col("updated_at") <= as_instant(t))
    latest = known.groupBy("number").agg(
        F.max(F.struct("updated_at", "state", "assignee_login", "closed_at")).alias("_v")
    )
    return latest.select(
        "number",
        F.col("_v.updated_at").alias("version_at"),
        F.col("_v.state").alias("state"),
        F.col("_v.assignee_login").alias("assignee_login"),
        F.col("_v.closed_at").alias("closed_at"),
    )


def issue_state_as_of(spark: SparkSession, data_dir: str, t=STATE_AS_OF) -> DataFrame:
    """Each issue's state, assignee and close time as of instant ``t``."""
    src = Exports(spark, data_dir)
    return state_as_of(versions(src.dump, src.changes), t)


def field_changes(rows: DataFrame) -> DataFrame:
    """What changed between successive versions of each issue, from one raw row per version.

    State, title, body and assignee give one row where old and new value differ (NULL equals NULL). Labels give
    one row per name added or removed. Versions are compared in the skew-safe ordered scan, since one issue can
    have very many.
    """
    names = F.array_distinct(F.filter(F.transform("labels", lambda x: x.getField("name")), lambda n: n.isNotNull()))
    fields = ["state", "title", "body", "assignee"]
    named = rows.select(
        "number", "updated_at", "state", "title", "body", login("assignee").alias("assignee"),
        F.coalesce(names, F.array().cast("array<string>")).alias("labels"),
    )
    pairs = with_neighbor(
        named, ["number"], ["updated_at"], ["updated_at", *fields, "labels"], bucket=time_bucket("updated_at"), direction="prev"
    ).where(F.col("prev_updated_at").isNotNull())

    def change(field: str, old: F.Column, new: F.Column) -> F.Column:
        return F.struct(F.lit(field).alias("field"), old.alias("old_value"), new.alias("new_value"))

    none = F.lit(None).cast("string")
    values = F.array(*[change(c, F.col(f"prev_{c}"), F.col(c)) for c in fields])
    changes = F.concat(
        F.filter(values, lambda x: ~x.getField("old_value").eqNullSafe(x.getField("new_value"))),
        F.transform(F.array_except("labels", "prev_labels"), lambda n: change("label", none, n)),
        F.transform(F.array_except("prev_labels", "labels"), lambda n: change("label", n, none)),
    )
    return pairs.select("number", F.col("updated_at").alias("changed_at"), F.explode(changes).alias("c")).select(
        "number", "changed_at", "c.*"
    )


def issue_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of every issue: field, old value and new value of each change."""
    src = Exports(spark, data_dir)
    return field_changes(source_rows(src.dump, src.changes, ["state", "title", "body", "assignee", "labels"]))


# Reference SQL (DuckDB) for the version history.
VERSIONS_SQL = """
SELECT number, updated_at, state, assignee_login, closed_at, title FROM (
  SELECT number, updated_at AT TIME ZONE 'UTC' AS updated_at, state,
         assignee.login AS assignee_login, closed_at AT TIME ZONE 'UTC' AS closed_at, title,
         row_number() OVER (PARTITION BY number, updated_at ORDER BY batch_id DESC NULLS LAST) AS pick
  FROM (SELECT number, updated_at, state, assignee, closed_at, title, NULL AS batch_id FROM issue_dump
        UNION ALL
        SELECT number, updated_at, state, assignee, closed_at, title, batch_id FROM issue_changes))
WHERE pick = 1
"""

ISSUE_VERSIONS_HISTORY_SQL = f"""
WITH versions AS ({VERSIONS_SQL}),
periods AS (
  SELECT v.*, (SELECT min(n.updated_at) FROM versions n
               WHERE n.number = v.number AND n.updated_at > v.updated_at) AS valid_to
  FROM versions v)
SELECT number, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       state, assignee_login, closed_at, title
FROM periods
"""

ISSUE_STATE_AS_OF_SQL = f"""
SELECT number, updated_at AS version_at, state, assignee_login, closed_at
FROM ({VERSIONS_SQL})
WHERE updated_at <= TIMESTAMP '2015-04-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) = 1
"""

ISSUE_FIELD_CHANGES_SQL = """
WITH raw AS (
  SELECT number, updated_at, state, title, body, assignee, labels, NULL AS batch_id FROM issue_dump
  UNION ALL
  SELECT number, updated_at, state, title, body, assignee, labels, batch_id FROM issue_changes),
versions AS (
  SELECT number, updated_at AT TIME ZONE 'UTC' AS changed_at, state, title, body, assignee.login AS assignee,
         list_filter(list_transform(coalesce(labels, []), lambda x: x.name), lambda n: n IS NOT NULL) AS names
  FROM raw QUALIFY row_number() OVER (PARTITION BY number, updated_at ORDER BY batch_id DESC NULLS LAST) = 1),
pairs AS (
  SELECT n.number, n.changed_at, o.state AS s0, n.state AS s1, o.title AS t0, n.title AS t1, o.body AS b0, n.body AS b1,
         o.assignee AS a0, n.assignee AS a1, o.names AS l0, n.names AS l1
  FROM versions n ASOF JOIN versions o ON n.number = o.number AND n.changed_at > o.changed_at)
SELECT number, changed_at, 'state' AS field, s0 AS old_value, s1 AS new_value FROM pairs WHERE s0 IS DISTINCT FROM s1
UNION ALL SELECT number, changed_at, 'title', t0, t1 FROM pairs WHERE t0 IS DISTINCT FROM t1
UNION ALL SELECT number, changed_at, 'body', b0, b1 FROM pairs WHERE b0 IS DISTINCT FROM b1
UNION ALL SELECT number, changed_at, 'assignee', a0, a1 FROM pairs WHERE a0 IS DISTINCT FROM a1
UNION ALL SELECT DISTINCT number, changed_at, 'label', NULL, name
  FROM (SELECT *, unnest(l1) AS name FROM pairs) WHERE NOT list_contains(l0, name)
UNION ALL SELECT DISTINCT number, changed_at, 'label', name, NULL
  FROM (SELECT *, unnest(l0) AS name FROM pairs) WHERE NOT list_contains(l1, name)
"""
