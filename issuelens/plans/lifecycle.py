"""How issues age, flow in and out, and how long they wait and take to close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, days_between, month_start, seconds_between, week_start
from . import loading as loading_sql
from . import syncing as syncing_sql
from .common import AS_OF, Exports

BACKLOG_LAST_DAY = "2015-04-30"

AGE_BUCKETS = [("0-6", 7), ("7-29", 30), ("30-89", 90), ("90-364", 365)]
OLDEST_BUCKET = "365+"


def age_bucket(age: F.Column) -> F.Column:
    out = None
    for name, below in AGE_BUCKETS:
        out = F.when(age < below, F.lit(name)) if out is None else out.when(age < below, F.lit(name))
    return out.otherwise(F.lit(OLDEST_BUCKET))


def open_issue_aging(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Open issues per age bucket at ``as_of``, and how many of them are assigned."""
    src = Exports(spark, data_dir)
    age = days_between("created_on", as_date(as_of).cast("timestamp"))
    return (
        src.upserted.where(F.col("state") == "open")
        .groupBy(age_bucket(age).alias("bucket"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("issues"),
            F.count("assignee_id").cast("bigint").alias("assigned"),
        )
    )


def monthly_issue_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened and closed per calendar month, with the net change."""
    src = Exports(spark, data_dir)
    issues = src.upserted
    opened = issues.select(
        month_start("created_on").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")
    )
    closed = issues.where(F.col("closed_on").isNotNull()).select(
        month_start("closed_on").alias("month"),
        F.lit(0).alias("o"),
        F.when(F.col("state") == "closed", 1).otherwise(0).alias("c"),
    )
    flow = opened.unionByName(closed).groupBy("month").agg(
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed")
    )
    return flow.withColumn("net", F.col("opened") - F.col("closed"))


def backlog_daily(
    spark: SparkSession, data_dir: str, last_day: str = BACKLOG_LAST_DAY
) -> DataFrame:
    """Issues open at the end of each day from the first creation date to ``last_day``.

    Each issue adds one on its creation date and, if it is closed, removes one
    on the later of its creation and close dates; the backlog of a day is the
    running sum of these changes. Only the per-day changes (one row per
    calendar day) reach the final ordered sum, however many issues there are.
    """
    src = Exports(spark, data_dir)
    issues = src.upserted
    created = F.to_date("created_on")
    closes = (F.col("state") != "open") & F.col("closed_on").isNotNull()
    changes = issues.select(created.alias("day"), F.lit(1).alias("delta")).unionByName(
        issues.where(closes).select(
            F.greatest(created, F.to_date("closed_on")).alias("day"), F.lit(-1).alias("delta")
        )
    )
    per_day = changes.groupBy("day").agg(F.sum("delta").alias("delta"))
    first = issues.agg(F.min(created).alias("first")).where(F.col("first") <= as_date(last_day))
    days = first.select(
        F.explode(F.sequence("first", as_date(last_day), F.expr("interval 1 day"))).alias("day")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("open_issues")
    )


def time_to_first_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each issue waited from creation until its first assignment."""
    src = Exports(spark, data_dir)
    first = (
        src.events.where((F.col("event_type") == "assigned") & F.col("assignee").isNotNull())
        .groupBy(F.col("issue_number").alias("number"))
        .agg(F.min(F.struct("created_on", "event_id", "assignee")).alias("_f"))
    )
    joined = first.join(src.issues.select("number", "created_on"), "number")
    return joined.select(
        "number",
        F.col("_f.created_on").alias("first_assigned_on"),
        F.col("_f.assignee").alias("first_assignee"),
        seconds_between("created_on", "_f.created_on").alias("wait_seconds"),
    )


def time_to_close_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation month: closed issues, mean and longest days to close."""
    src = Exports(spark, data_dir)
    closed = src.upserted.where((F.col("state") == "closed") & F.col("closed_on").isNotNull())
    days = (F.unix_micros("closed_on") - F.unix_micros("created_on")) / F.lit(86_400_000_000.0)
    return closed.groupBy(month_start("created_on").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_issues"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
    )


def approx_days_open_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation month: issue count and approximate median and 90th percentile of days open."""
    src = Exports(spark, data_dir)
    issues = src.upserted
    days_open = days_between(
        "created_on", F.coalesce(F.col("closed_on"), as_date(AS_OF).cast("timestamp"))
    )
    q = F.percentile_approx(days_open, [0.5, 0.9], 10_000)
    grouped = issues.groupBy(month_start("created_on").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("issues"), q.alias("_q")
    )
    return grouped.select(
        "month",
        "issues",
        F.col("_q")[0].cast("bigint").alias("p50_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"),
    )


def closed_by_assignee_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues closed per ISO week, credited to the assignee at closing (``(none)`` if none)."""
    src = Exports(spark, data_dir)
    closed = src.upserted.where((F.col("state") == "closed") & F.col("closed_on").isNotNull())
    return closed.groupBy(
        week_start("closed_on").alias("week"),
        F.coalesce(F.col("assignee_name"), F.lit("(none)")).alias("assignee"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("closed"))


def person_daily_load(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """For each person and UTC day, the number of distinct issues they were holding.

    An interval covers the dates from its start to its end (unassignment, else
    the issue's close, else ``end``) inclusive; an end before the start covers
    nothing.

    Intervals are not expanded day by day. Each adds one to its (person, issue)
    coverage on its first date and removes one the day after its last; a
    running sum of these changes tells on which dates the issue is covered at
    all, and only the dates where that starts or stops become changes of the
    person's load. A second running sum gives the load between consecutive
    changes, and only those stretches are listed day by day, so the work
    grows with the number of intervals and the size of the result, not with
    the days that overlapping intervals repeat. Changes are summed per date
    before either running sum, so a (person, issue) or person group holds at
    most one row per calendar date of the data's span, however many
    intervals it has.
    """
    src = Exports(spark, data_dir)
    return daily_load(src.assignments, src.issues, end)


def daily_load(assignments: DataFrame, issues: DataFrame, end: str = AS_OF) -> DataFrame:
    """``person_daily_load`` over an assignment table and an issue table that has all its issues.

    Only open intervals need their issue's close time. They all end with it, so the earliest of each person and
    issue covers the others, and the join has one row per person and issue.
    """
    closes = issues.select(F.col("number").alias("issue_number"), "closed_on")
    still_open = (
        assignments.where(F.col("unassign_date").isNull())
        .groupBy("assignee", "issue_number")
        .agg(F.min("assign_date").alias("assign_date"))
        .join(closes, "issue_number")
        .withColumn("until", F.coalesce("closed_on", as_date(end).cast("timestamp")))
    )
    ended = assignments.where(F.col("unassign_date").isNotNull()).withColumnRenamed("unassign_date", "until")
    columns = ["assignee", "issue_number", F.to_date("assign_date").alias("first"), F.to_date("until").alias("last")]
    spans = (
        ended.select(*columns)
        .unionByName(still_open.select(*columns))
        .where("last >= first")
        .select("assignee", "issue_number", "first", F.date_add("last", 1).alias("after"))
    )
    coverage_changes = (
        spans.select("assignee", "issue_number", F.col("first").alias("day"), F.lit(1).alias("delta"))
        .unionByName(
            spans.select("assignee", "issue_number", F.col("after").alias("day"), F.lit(-1).alias("delta"))
        )
        .groupBy("assignee", "issue_number", "day")
        .agg(F.sum("delta").cast("bigint").alias("delta"))
    )
    per_issue = Window.partitionBy("assignee", "issue_number").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    covered = F.sum("delta").over(per_issue)
    before = covered - F.col("delta")
    load_step = (
        F.when((before == 0) & (covered > 0), F.lit(1))
        .when((before > 0) & (covered == 0), F.lit(-1))
        .otherwise(F.lit(0))
    )
    load_changes = (
        coverage_changes.select("assignee", "day", load_step.alias("step"))
        .where(F.col("step") != 0)
        .groupBy("assignee", "day")
        .agg(F.sum("step").cast("bigint").alias("step"))
    )
    per_person = Window.partitionBy("assignee").orderBy("day")
    stretches = load_changes.select(
        "assignee",
        "day",
        F.sum("step").over(per_person.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("issues"),
        F.lead("day").over(per_person).alias("next_day"),
    )
    return stretches.where((F.col("issues") > 0) & F.col("next_day").isNotNull()).select(
        "assignee",
        F.explode(F.sequence("day", F.date_sub("next_day", 1), F.expr("interval 1 day"))).alias("day"),
        F.col("issues").cast("bigint").alias("issues"),
    )


# Reference SQL (DuckDB) for the lifecycle reports, over the merged issue table.
_UPSERTED = f"upserted AS ({syncing_sql.UPSERT_ISSUES_SQL})"

OPEN_ISSUE_AGING_SQL = f"""
WITH {_UPSERTED},
aged AS (SELECT date_diff('day', CAST(created_on AS DATE), DATE '2015-05-01') AS age, assignee_id
         FROM upserted WHERE state = 'open')
SELECT CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89'
            WHEN age < 365 THEN '90-364' ELSE '365+' END AS bucket,
       CAST(count(*) AS BIGINT) AS issues, CAST(count(assignee_id) AS BIGINT) AS assigned
FROM aged GROUP BY 1
"""

MONTHLY_ISSUE_FLOW_SQL = f"""
WITH {_UPSERTED},
months AS (SELECT CAST(date_trunc('month', created_on) AS DATE) AS month FROM upserted
           UNION SELECT CAST(date_trunc('month', closed_on) AS DATE) FROM upserted
           WHERE closed_on IS NOT NULL)
SELECT month, opened, closed, opened - closed AS net FROM (
  SELECT m.month,
         CAST((SELECT count(*) FROM upserted u
               WHERE CAST(date_trunc('month', u.created_on) AS DATE) = m.month) AS BIGINT) AS opened,
         CAST((SELECT count(*) FROM upserted u WHERE u.state = 'closed'
               AND CAST(date_trunc('month', u.closed_on) AS DATE) = m.month) AS BIGINT) AS closed
  FROM months m)
"""

BACKLOG_DAILY_SQL = f"""
WITH {_UPSERTED},
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series((SELECT min(CAST(created_on AS DATE)) FROM upserted),
                              DATE '2015-04-30', INTERVAL 1 DAY) AS g(d))
SELECT d.day, CAST(count(u.number) AS BIGINT) AS open_issues
FROM days d LEFT JOIN upserted u
  ON u.created_on < d.day + INTERVAL 1 DAY
 AND (u.closed_on IS NULL OR u.state = 'open' OR u.closed_on >= d.day + INTERVAL 1 DAY)
GROUP BY d.day
"""

TIME_TO_FIRST_ASSIGNMENT_SQL = f"""
WITH issues AS ({loading_sql.STORED_ISSUES_SQL}), events AS ({loading_sql.STORED_EVENTS_SQL}),
firsts AS (SELECT issue_number, created_on, assignee FROM events
           WHERE event_type = 'assigned' AND assignee IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY issue_number ORDER BY created_on, event_id) = 1)
SELECT s.number, f.created_on AS first_assigned_on, f.assignee AS first_assignee,
       CAST(epoch(f.created_on) - epoch(s.created_on) AS BIGINT) AS wait_seconds
FROM firsts f JOIN issues s ON s.number = f.issue_number
"""

TIME_TO_CLOSE_BY_MONTH_SQL = f"""
WITH {_UPSERTED},
closed AS (SELECT CAST(date_trunc('month', created_on) AS DATE) AS month,
                  (epoch(closed_on) - epoch(created_on)) / 86400.0 AS days
           FROM upserted WHERE state = 'closed' AND closed_on IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS closed_issues, avg(days) AS mean_days, max(days) AS max_days
FROM closed GROUP BY month
"""

CLOSED_BY_ASSIGNEE_WEEKLY_SQL = f"""
WITH {_UPSERTED}
SELECT CAST(date_trunc('week', closed_on) AS DATE) AS week,
       coalesce(assignee_name, '(none)') AS assignee, CAST(count(*) AS BIGINT) AS closed
FROM upserted WHERE state = 'closed' AND closed_on IS NOT NULL GROUP BY 1, 2
"""

PERSON_DAILY_LOAD_SQL = f"""
WITH issues AS ({loading_sql.STORED_ISSUES_SQL}), intervals AS ({loading_sql.ASSIGNMENT_INTERVALS_SQL}),
spans AS (SELECT i.assignee, i.issue_number, CAST(i.assign_date AS DATE) AS first_day,
                 CAST(coalesce(i.unassign_date, s.closed_on, TIMESTAMP '2015-05-01') AS DATE) AS last_day
          FROM intervals i JOIN issues s ON s.number = i.issue_number),
covered AS (SELECT assignee, issue_number, CAST(d AS DATE) AS day
            FROM spans, generate_series(first_day, last_day, INTERVAL 1 DAY) AS g(d)
            WHERE last_day >= first_day)
SELECT assignee, day, CAST(count(DISTINCT issue_number) AS BIGINT) AS issues
FROM covered GROUP BY assignee, day
"""
