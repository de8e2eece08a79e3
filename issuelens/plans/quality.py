"""Data-quality checks on the exports, the change polls and the assignment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import login
from ..operators import intervals as iv
from ..operators.sequence import time_bucket, with_neighbor
from ..sources.store import TableStore
from . import loading as loading_sql
from .common import Exports

def issue_rules() -> list[tuple[str, F.Column]]:
    """Rules checked on raw issue rows: name and the condition that violates it."""
    return [
        ("closed_without_time", (F.col("state") == "closed") & F.col("closed_at").isNull()),
        ("open_with_close_time", (F.col("state") == "open") & F.col("closed_at").isNotNull()),
        ("updated_before_created", F.col("updated_at") < F.col("created_at")),
        ("closed_before_created", F.col("closed_at") < F.col("created_at")),
        ("blank_title", F.col("title").rlike(r"^\s*$")),
        ("bad_state", ~F.col("state").isin("open", "closed") | F.col("state").isNull()),
    ]


def violations(rows: DataFrame) -> DataFrame:
    """One row per (source, number, updated_at, batch_id, rule) a raw row violates."""
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in issue_rules()]),
        lambda r: r.isNotNull(),
    )
    return (
        rows.select("source", "number", "updated_at", "batch_id", F.explode(broken).alias("rule"))
        .distinct()
    )


def validate_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule violations found in the export and the change polls."""
    src = Exports(spark, data_dir)
    cols = ["number", "state", "title", "created_at", "updated_at", "closed_at"]
    rows = src.dump.select(
        F.lit("dump").alias("source"), *cols, F.lit(None).cast("bigint").alias("batch_id")
    ).unionByName(src.changes.select(F.lit("changes").alias("source"), *cols, "batch_id"))
    store = TableStore.fresh(src.spark, "validate")
    return store.write_version("issue_violations", violations(rows))


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll batch: rows, issues, new issues, stale rows and versions repeated from earlier polls."""
    src = Exports(spark, data_dir)
    exported = src.dump.groupBy("number").agg(F.max("updated_at").alias("_exported"))
    first_seen = Window.partitionBy("number", "updated_at")
    rows = (
        src.changes.select("batch_id", "polled_at", "number", "updated_at")
        .withColumn("_first_batch", F.min("batch_id").over(first_seen))
        .join(exported, "number", "left")
    )
    return rows.groupBy("batch_id").agg(
        F.max("polled_at").alias("polled_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("number").cast("bigint").alias("issues"),
        F.countDistinct(F.when(F.col("_exported").isNull(), F.col("number")))
        .cast("bigint")
        .alias("new_issues"),
        F.count(F.when(F.col("updated_at") < F.col("_exported"), F.lit(1)))
        .cast("bigint")
        .alias("stale_rows"),
        F.count(F.when(F.col("batch_id") > F.col("_first_batch"), F.lit(1)))
        .cast("bigint")
        .alias("repeated_rows"),
    )


def assignment_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irregular assignment histories per issue and person, plus events naming nobody."""
    src = Exports(spark, data_dir)
    typed = src.events.where(F.col("event_type").isin(*iv.ASSIGNMENT_TYPES))
    named = typed.where(F.col("assignee").isNotNull()).select(
        "issue_number", "assignee", "created_on", "event_id", "event_type"
    )
    with_prev = with_neighbor(
        named,
        ["issue_number", "assignee"],
        ["created_on", "event_id"],
        ["event_type", "created_on"],
        bucket=time_bucket("created_on"),
        direction="prev",
    )
    kind, prev = F.col("event_type"), F.col("prev_event_type")
    per_person = with_prev.groupBy("issue_number", "assignee").agg(
        F.count(F.when((kind == "assigned") & (prev == "assigned"), F.lit(1))).alias(
            "repeated_assigned"
        ),
        F.count(
            F.when((kind == "unassigned") & (prev.isNull() | (prev == "unassigned")), F.lit(1))
        ).alias("orphan_unassigned"),
        F.count(F.when(F.col("prev_created_on") == F.col("created_on"), F.lit(1))).alias(
            "same_instant"
        ),
        F.lit(0).alias("missing_person"),
    )
    flagged = per_person.where(
        (F.col("repeated_assigned") + F.col("orphan_unassigned") + F.col("same_instant")) > 0
    )
    nobody = (
        typed.where(F.col("assignee").isNull())
        .groupBy("issue_number")
        .agg(F.count(F.lit(1)).alias("missing_person"))
        .select(
            "issue_number",
            F.lit(None).cast("string").alias("assignee"),
            F.lit(0).alias("repeated_assigned"),
            F.lit(0).alias("orphan_unassigned"),
            F.lit(0).alias("same_instant"),
            "missing_person",
        )
    )
    out = flagged.unionByName(nobody)
    return out.select(
        "issue_number",
        "assignee",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in ["repeated_assigned", "orphan_unassigned", "same_instant", "missing_person"]
        ],
    )


def trimmed_lower(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_assignee_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins in assignment events or issues that match no team member exactly,
    with how often they are named and the member they most likely mean."""
    src = Exports(spark, data_dir)
    named = (
        src.feed.where(F.col("event").isin(*iv.ASSIGNMENT_TYPES))
        .select(login("assignee").alias("login"))
        .unionByName(src.dump.select(login("assignee").alias("login")))
        .unionByName(src.changes.select(login("assignee").alias("login")))
        .where(F.col("login").isNotNull())
    )
    mentions = named.groupBy("login").agg(F.count(F.lit(1)).cast("bigint").alias("mentions"))
    members = src.assignees.where(F.col("name").isNotNull())
    unknown = mentions.join(
        members.select(F.col("name").alias("login")).distinct(), "login", "left_anti"
    )
    loose = members.groupBy(trimmed_lower(F.col("name")).alias("_key")).agg(
        F.min("id").alias("suggested_id")
    )
    return unknown.withColumn("_key", trimmed_lower(F.col("login"))).join(
        loose, "_key", "left"
    ).select("login", "mentions", "suggested_id")


def assignee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose stored assignee differs from the holder implied by their open intervals."""
    src = Exports(spark, data_dir)
    implied = (
        src.intervals.where(F.col("unassign_date").isNull())
        .groupBy(F.col("issue_number").alias("number"))
        .agg(F.max(F.struct("assign_date", "assign_event_id", "assignee")).alias("_h"))
        .select("number", F.col("_h.assignee").alias("implied_assignee"))
    )
    joined = src.issues.select("number", "assignee_name").join(implied, "number", "left")
    return joined.where(~F.col("assignee_name").eqNullSafe(F.col("implied_assignee")))


# Reference SQL (DuckDB) for the data-quality checks.
VALIDATE_ISSUE_ROWS_SQL = """
WITH raw AS (
  SELECT DISTINCT 'dump' AS source, number, state, title, created_at, updated_at, closed_at,
         CAST(NULL AS BIGINT) AS batch_id FROM issue_dump
  UNION
  SELECT DISTINCT 'changes', number, state, title, created_at, updated_at, closed_at, batch_id
  FROM issue_changes),
checked AS (
  SELECT source, number, updated_at, batch_id, 'closed_without_time' AS rule FROM raw
  WHERE state = 'closed' AND closed_at IS NULL
  UNION ALL SELECT source, number, updated_at, batch_id, 'open_with_close_time' FROM raw
  WHERE state = 'open' AND closed_at IS NOT NULL
  UNION ALL SELECT source, number, updated_at, batch_id, 'updated_before_created' FROM raw
  WHERE updated_at < created_at
  UNION ALL SELECT source, number, updated_at, batch_id, 'closed_before_created' FROM raw
  WHERE closed_at < created_at
  UNION ALL SELECT source, number, updated_at, batch_id, 'blank_title' FROM raw
  WHERE regexp_matches(title, '^\\s*$')
  UNION ALL SELECT source, number, updated_at, batch_id, 'bad_state' FROM raw
  WHERE state IS NULL OR state NOT IN ('open', 'closed'))
SELECT DISTINCT source, number, updated_at AT TIME ZONE 'UTC' AS updated_at, batch_id, rule
FROM checked
"""

CHANGE_BATCH_SUMMARY_SQL = """
WITH exported AS (SELECT number, max(updated_at) AS exported FROM issue_dump GROUP BY number),
firsts AS (SELECT number, updated_at, min(batch_id) AS first_batch FROM issue_changes GROUP BY 1, 2)
SELECT c.batch_id, max(c.polled_at) AT TIME ZONE 'UTC' AS polled_at,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT c.number) AS BIGINT) AS issues,
       CAST(count(DISTINCT c.number) FILTER (WHERE e.number IS NULL) AS BIGINT) AS new_issues,
       CAST(count(*) FILTER (WHERE c.updated_at < e.exported) AS BIGINT) AS stale_rows,
       CAST(count(*) FILTER (WHERE c.batch_id > f.first_batch) AS BIGINT) AS repeated_rows
FROM issue_changes c
LEFT JOIN exported e ON e.number = c.number
JOIN firsts f ON f.number = c.number AND f.updated_at = c.updated_at
GROUP BY c.batch_id
"""

ASSIGNMENT_SEQUENCE_ANOMALIES_SQL = f"""
WITH events AS ({loading_sql.STORED_EVENTS_SQL}),
seq AS (
  SELECT issue_number, assignee, event_type, created_on,
         lag(event_type) OVER w AS prev_type, lag(created_on) OVER w AS prev_time
  FROM events
  WHERE event_type IN ('assigned', 'unassigned') AND assignee IS NOT NULL
  WINDOW w AS (PARTITION BY issue_number, assignee ORDER BY created_on, event_id)),
per_person AS (
  SELECT issue_number, assignee,
         count(*) FILTER (WHERE event_type = 'assigned' AND prev_type = 'assigned') AS repeated_assigned,
         count(*) FILTER (WHERE event_type = 'unassigned'
                          AND (prev_type IS NULL OR prev_type = 'unassigned')) AS orphan_unassigned,
         count(*) FILTER (WHERE prev_time = created_on) AS same_instant,
         0 AS missing_person
  FROM seq GROUP BY 1, 2)
SELECT issue_number, assignee, CAST(repeated_assigned AS BIGINT) AS repeated_assigned,
       CAST(orphan_unassigned AS BIGINT) AS orphan_unassigned,
       CAST(same_instant AS BIGINT) AS same_instant, CAST(missing_person AS BIGINT) AS missing_person
FROM per_person WHERE repeated_assigned + orphan_unassigned + same_instant > 0
UNION ALL
SELECT issue_number, NULL, 0, 0, 0, CAST(count(*) AS BIGINT)
FROM events WHERE event_type IN ('assigned', 'unassigned') AND assignee IS NULL
GROUP BY issue_number
"""

UNKNOWN_ASSIGNEE_LOGINS_SQL = """
WITH named AS (
  SELECT assignee.login AS login FROM issue_event_feed WHERE event IN ('assigned', 'unassigned')
  UNION ALL SELECT assignee.login FROM issue_dump
  UNION ALL SELECT assignee.login FROM issue_changes),
loose AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS key, min(id) AS suggested_id
          FROM assignees WHERE name IS NOT NULL GROUP BY 1)
SELECT n.login, CAST(count(*) AS BIGINT) AS mentions, any_value(l.suggested_id) AS suggested_id
FROM named n
LEFT JOIN loose l ON l.key = lower(regexp_replace(n.login, '^\\s+|\\s+$', '', 'g'))
WHERE n.login IS NOT NULL AND n.login NOT IN (SELECT name FROM assignees WHERE name IS NOT NULL)
GROUP BY n.login
"""

ASSIGNEE_RECONCILIATION_SQL = f"""
WITH issues AS ({loading_sql.STORED_ISSUES_SQL}), intervals AS ({loading_sql.ASSIGNMENT_INTERVALS_SQL}),
holder AS (SELECT issue_number, assignee FROM intervals WHERE unassign_date IS NULL
           QUALIFY row_number() OVER (PARTITION BY issue_number
                                      ORDER BY assign_date DESC, assign_event_id DESC) = 1)
SELECT s.number, s.assignee_name, h.assignee AS implied_assignee
FROM issues s LEFT JOIN holder h ON h.issue_number = s.number
WHERE s.assignee_name IS DISTINCT FROM h.assignee
"""
