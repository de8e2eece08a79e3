"""Finding and mending what incremental syncing leaves out of date in the stored issue table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import flatten_issues
from ..sources.schemas import ISSUE_COLUMNS
from ..sources.store import TableStore
from . import syncing as syncing_sql
from .common import Exports
from .history import source_rows

COMPARED = [c for c in ISSUE_COLUMNS if c != "number"]


def _differs(name: str) -> Column:
    """Whether a column's stored and newest values differ; a missing body is an empty one."""
    stored, newest = F.col(f"stored.{name}"), F.col(f"newest.{name}")
    if name == "body":
        stored, newest = F.coalesce(stored, F.lit("")), F.coalesce(newest, F.lit(""))
    return ~stored.eqNullSafe(newest)


def _beside(stored: DataFrame, newest: DataFrame) -> DataFrame:
    return stored.alias("stored").join(newest.alias("newest"), F.col("stored.number") == F.col("newest.number"), "left")


def outdated_fields(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """One row per issue and column whose stored value isn't the newest one."""
    def text(side: str, name: str) -> Column:
        value = F.col(f"{side}.{name}")
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss'Z'") if name.endswith("_on") else value.cast("string")

    fields = [F.when(_differs(c), F.struct(F.lit(c).alias("field"), text("stored", c).alias("stored_value"), text("newest", c).alias("newest_value")))
              for c in COMPARED]
    return _beside(stored, newest).where("newest.number IS NOT NULL").select(
        "stored.number", F.inline(F.filter(F.array(*fields), lambda f: f.isNotNull())), F.col("newest.updated_on").alias("version_at")
    ).select("number", "field", "stored_value", "newest_value", "version_at")


def mended(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The stored table with the newest value wherever the two differ."""
    known = F.col("newest.number").isNotNull()
    return _beside(stored, newest).select("stored.number", *[
        F.when(known & _differs(c), F.col(f"newest.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in COMPARED])


def newest_issues(src: Exports) -> DataFrame:
    """The latest version of every issue in the export and the change polls, flattened as the full load does."""
    raw = source_rows(src.dump, src.changes, [c for c in src.dump.columns if c not in ("number", "updated_at")], keys=("number",))
    return flatten_issues(raw, src.assignees)


def repair_synced_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what merging change polls left out of date, and store the mended issue table as its next version."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "repair")
    stored = store.write_version("issues", src.upserted)
    newest = store.write_version("newest_issues", newest_issues(src))
    store.write_version("issues", mended(stored, newest))
    return outdated_fields(stored, newest)


def _text_sql(side: str, name: str) -> str:
    return f"strftime({side}.{name}, '%Y-%m-%dT%H:%M:%SZ')" if name.endswith("_on") else f'CAST({side}."{name}" AS VARCHAR)'


def _compared_sql(name: str) -> str:
    a, b = (f"coalesce({side}.body, '')" if name == "body" else f'{side}."{name}"' for side in "sn")
    return f"""SELECT s.number, '{name}' AS field, {_text_sql("s", name)} AS stored_value, {_text_sql("n", name)} AS newest_value,
       n.updated_on AS version_at FROM stored s JOIN newest n USING (number) WHERE {a} IS DISTINCT FROM {b}"""


# Reference SQL (DuckDB): one comparison per column.
REPAIR_SYNCED_ISSUES_SQL = f"""
WITH stored AS MATERIALIZED ({syncing_sql.UPSERT_ISSUES_SQL}),
raw AS (
  SELECT number, state, title, body, "user", assignee, labels, created_at, updated_at, closed_at, NULL AS batch_id FROM issue_dump
  UNION ALL
  SELECT number, state, title, body, "user", assignee, labels, created_at, updated_at, closed_at, batch_id FROM issue_changes),
newest AS MATERIALIZED (
  SELECT c.number, c.state, c.title, coalesce(c.body, '') AS body, c."user".login AS "user", c.assignee.login AS assignee_name, m.id AS assignee_id,
         c.created_at AT TIME ZONE 'UTC' AS created_on, c.updated_at AT TIME ZONE 'UTC' AS updated_on,
         c.closed_at AT TIME ZONE 'UTC' AS closed_on, {syncing_sql._labels_sql("c")} AS labels
  FROM (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC, batch_id DESC NULLS LAST) = 1) c
  LEFT JOIN (SELECT name, min(id) AS id FROM assignees GROUP BY name) m ON m.name = c.assignee.login)
{" UNION ALL ".join(map(_compared_sql, COMPARED))}
"""
