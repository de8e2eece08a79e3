"""Reports on who held which issue and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, days_between
from ..operators import intervals as iv
from ..operators.rows import login_ids
from ..operators.sequence import time_bucket, with_position
from . import loading as loading_sql
from .common import AS_OF, Exports


def time_assigned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue with assignment history: days open, days held per roster login,
    and the number of assignment intervals, highest issue number first."""
    src = Exports(spark, data_dir)
    return iv.time_assigned_report(src.assignments, src.issues, src.roster(), AS_OF)


def assignee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue and person: total days assigned and number of intervals."""
    src = Exports(spark, data_dir)
    return iv.assignee_totals(src.assignments, src.issues, AS_OF)


def distinct_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone ever assigned to or unassigned from each stored issue (exact logins)."""
    src = Exports(spark, data_dir)
    return iv.assignment_events(src.events).select("issue_number", "assignee").distinct()


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment events per issue and person, oldest first, with their 1-based position."""
    src = Exports(spark, data_dir)
    events = iv.assignment_events(src.events).select(
        "issue_number", "assignee", "created_on", "event_id", "event_type"
    )
    numbered = with_position(
        events,
        ["issue_number", "assignee"],
        ["created_on", "event_id"],
        bucket=time_bucket("created_on"),
    )
    return numbered.select(
        "issue_number", "assignee", "created_on", "event_id", "event_type",
        F.col("seq").cast("int").alias("seq"),
    ).orderBy("issue_number", "assignee", "created_on", "event_id")


def person_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("assignee").agg(
        F.sum("days_assigned").cast("bigint").alias("total_days"),
        F.sum("times_assigned").cast("bigint").alias("intervals"),
        F.countDistinct("issue_number").cast("bigint").alias("issues"),
    )


def person_days_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person across the project: days held, intervals and distinct issues."""
    src = Exports(spark, data_dir)
    return person_totals(iv.assignee_totals(src.assignments, src.issues, AS_OF))


def top_assignees_by_days(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The people who held issues for the most days in total, ranked."""
    src = Exports(spark, data_dir)
    people = person_totals(iv.assignee_totals(src.assignments, src.issues, AS_OF))
    best = people.orderBy(F.col("total_days").desc(), F.col("assignee").asc()).limit(top)
    w = Window.orderBy(F.col("total_days").desc(), F.col("assignee").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "assignee", "total_days", "intervals", "issues",
    ).orderBy("rank")


def stage_days_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days held per workflow stage, through the stage of each holder; unknown goes to NULL."""
    src = Exports(spark, data_dir)
    totals = iv.assignee_totals(src.assignments, src.issues, AS_OF)
    members = login_ids(src.assignees).join(
        src.assignees.select("id", "stage_id"), "id"
    )
    stages = src.stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage"), F.col("id").alias("known_stage"))
    mapped = (
        totals.join(members.select(F.col("name").alias("assignee"), "stage_id"), "assignee", "left")
        .join(stages, "stage_id", "left")
        .select(
            F.col("known_stage").alias("stage_id"),
            "stage", "assignee", "issue_number", "days_assigned",
        )
    )
    return mapped.groupBy("stage_id", "stage").agg(
        F.sum("days_assigned").cast("bigint").alias("days"),
        F.countDistinct("issue_number").cast("bigint").alias("issues"),
        F.countDistinct("assignee").cast("bigint").alias("people"),
    )


def long_held_open_issues(
    spark: SparkSession, data_dir: str, threshold: int = 30
) -> DataFrame:
    """Open issues held by one person in an open interval for more than ``threshold`` days."""
    src = Exports(spark, data_dir)
    open_issues = src.issues.where(F.col("state") == "open").select(
        F.col("number").alias("issue_number")
    )
    held = src.assignments.where(F.col("unassign_date").isNull()).join(
        open_issues, "issue_number", "left_semi"
    )
    days = days_between("assign_date", as_date(AS_OF).cast("timestamp"))
    return held.select(
        F.col("issue_number").alias("number"), "assignee", "assign_date", days.alias("held_days")
    ).where(F.col("held_days") > threshold)


# Reference SQL (DuckDB) for the reports, over the exported tables.
_ISSUES = f"issues AS ({loading_sql.STORED_ISSUES_SQL})"
_EVENTS = f"events AS ({loading_sql.STORED_EVENTS_SQL})"
_INTERVALS = f"intervals AS ({loading_sql.ASSIGNMENT_INTERVALS_SQL})"

# Days per interval, ends filled from the issue's close date, then as_of.
_HELD = """
held AS (
  SELECT i.issue_number, i.assignee,
         date_diff('day', CAST(i.assign_date AS DATE),
                   CAST(coalesce(i.unassign_date, s.closed_on, TIMESTAMP '2015-05-01') AS DATE)) AS days
  FROM intervals i JOIN issues s ON s.number = i.issue_number)
"""

ASSIGNEE_TOTALS_SQL = f"""
WITH {_ISSUES}, {_INTERVALS}, {_HELD}
SELECT issue_number, assignee, CAST(sum(days) AS BIGINT) AS days_assigned,
       CAST(count(*) AS BIGINT) AS times_assigned
FROM held GROUP BY issue_number, assignee
"""

# The default roster: the eleven members with the smallest ids, in id order.
DEFAULT_ROSTER = [
    "pajasu", "kado", "wizale", "redugo", "tuwosu53", "tiki18",
    "raze-lisa", "sefasi", "vezi", "mudiwi86", "tubigu",
]

_ROSTER_COLUMNS = ",\n       ".join(
    f"CAST(sum(CASE WHEN h.assignee = '{name}' THEN h.days ELSE 0 END) AS BIGINT) AS \"{name}\""
    for name in DEFAULT_ROSTER
)

TIME_ASSIGNED_REPORT_SQL = f"""
WITH {_ISSUES}, {_INTERVALS}, {_HELD}
SELECT h.issue_number, s.title, s.assignee_name AS currently_assigned, s.state,
       CAST(date_diff('day', CAST(s.created_on AS DATE),
                      coalesce(CAST(s.closed_on AS DATE), DATE '2015-05-01')) AS BIGINT) AS days_open,
       {_ROSTER_COLUMNS},
       CAST(count(*) AS BIGINT) AS number_of_assigns
FROM held h JOIN issues s ON s.number = h.issue_number
GROUP BY h.issue_number, s.title, s.assignee_name, s.state, s.created_on, s.closed_on
ORDER BY h.issue_number DESC
"""

DISTINCT_ASSIGNEES_SQL = f"""
WITH {_EVENTS}
SELECT DISTINCT issue_number, assignee FROM events
WHERE event_type IN ('assigned', 'unassigned') AND assignee IS NOT NULL
"""

ORDER_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT issue_number, assignee, created_on, event_id, event_type,
       CAST(row_number() OVER (PARTITION BY issue_number, assignee
                               ORDER BY created_on, event_id) AS INTEGER) AS seq
FROM events
WHERE event_type IN ('assigned', 'unassigned') AND assignee IS NOT NULL
ORDER BY issue_number, assignee, created_on, event_id
"""

PERSON_DAYS_HELD_SQL = f"""
WITH totals AS ({ASSIGNEE_TOTALS_SQL})
SELECT assignee, CAST(sum(days_assigned) AS BIGINT) AS total_days,
       CAST(sum(times_assigned) AS BIGINT) AS intervals,
       CAST(count(DISTINCT issue_number) AS BIGINT) AS issues
FROM totals GROUP BY assignee
"""

TOP_ASSIGNEES_BY_DAYS_SQL = f"""
WITH people AS ({PERSON_DAYS_HELD_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_days DESC, assignee) AS INTEGER) AS rank,
       assignee, total_days, intervals, issues
FROM people ORDER BY total_days DESC, assignee LIMIT 10
"""

STAGE_DAYS_HELD_SQL = f"""
WITH totals AS ({ASSIGNEE_TOTALS_SQL}),
member AS (SELECT name, min(id) AS id FROM assignees WHERE name IS NOT NULL GROUP BY name),
mapped AS (
  SELECT t.*, st.id AS stage_id, st.name AS stage
  FROM totals t
  LEFT JOIN member m ON m.name = t.assignee
  LEFT JOIN assignees a ON a.id = m.id
  LEFT JOIN stages st ON st.id = a.stage_id)
SELECT stage_id, stage, CAST(sum(days_assigned) AS BIGINT) AS days,
       CAST(count(DISTINCT issue_number) AS BIGINT) AS issues,
       CAST(count(DISTINCT assignee) AS BIGINT) AS people
FROM mapped GROUP BY stage_id, stage
"""

LONG_HELD_OPEN_ISSUES_SQL = f"""
WITH {_ISSUES}, {_INTERVALS}
SELECT i.issue_number AS number, i.assignee, i.assign_date,
       CAST(date_diff('day', CAST(i.assign_date AS DATE), DATE '2015-05-01') AS BIGINT) AS held_days
FROM intervals i JOIN issues s ON s.number = i.issue_number
WHERE s.state = 'open' AND i.unassign_date IS NULL
  AND date_diff('day', CAST(i.assign_date AS DATE), DATE '2015-05-01') > 30
"""
