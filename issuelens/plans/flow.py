"""How work comes in and spreads over the workflow stages in the course of time."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, as_instant, normalize_label, week_start
from ..operators import intervals as iv
from ..operators import loading
from ..operators.levels import lasting_levels
from ..operators.overlay import best_by_day
from ..operators.rows import login_ids
from . import lifecycle
from . import loading as loading_sql
from . import syncing as syncing_sql
from .common import AS_OF, Exports
from .history import source_rows


def known_stages(assignees: DataFrame, stages: DataFrame) -> DataFrame:
    """``assignee`` and ``stage_id`` of every exact login whose first member row names a known stage."""
    members = login_ids(assignees).join(assignees.select("id", "stage_id"), "id")
    return members.join(stages.select(F.col("id").alias("stage_id")), "stage_id", "left_semi").select(
        F.col("name").alias("assignee"), "stage_id")


def stage_flow(issues: DataFrame, intervals: DataFrame, member_stages: DataFrame, last_day: str) -> DataFrame:
    """``day``, ``stage_id`` and ``open_issues`` for each day on which a stage has open issues.

    An issue open at the end of a day counts under the stage of the person who was assigned last among those who hold it
    then, or under NULL. Work grows with intervals and issues, not with the days that these last.
    """
    end = as_date(last_day)
    closed = (F.col("state") != "open") & F.col("closed_on").isNotNull()
    life = issues.select(
        F.col("number").alias("issue_number"), F.to_date("created_on").alias("opened"),
        F.least(end, F.when(closed, F.date_sub(F.to_date("closed_on"), 1))).alias("last_open"),
    ).where("opened <= last_open")
    held = intervals.select(
        "issue_number", F.to_date("assign_date").alias("first"),
        F.least(end, F.date_sub(F.to_date("unassign_date"), 1)).alias("last"),
        "assign_date", "assign_event_id", "assignee",
    )
    holders = best_by_day(held, "issue_number", "first", "last", ["assign_date", "assign_event_id"], "assignee")
    staged = holders.join(member_stages, "assignee").join(life, "issue_number").select(
        "stage_id", F.greatest("first", "opened").alias("first"), F.least("last", "last_open").alias("last")).where("first <= last")

    def steps(spans: DataFrame, *counts: tuple[Column, int]) -> DataFrame:
        ends = [F.struct(stage.cast("bigint").alias("stage_id"), day.alias("day"), F.lit(n).alias("n"))
                for stage, sign in counts for day, n in ((F.col("first"), sign), (F.date_add("last", 1), -sign))]
        return spans.select(F.inline(F.array(*ends)))

    # Every open issue counts under no stage, but for the time that a known stage has it.
    none = F.lit(None)
    changes = steps(life.select(F.col("opened").alias("first"), F.col("last_open").alias("last")), (none, 1)).unionByName(
        steps(staged, (F.col("stage_id"), 1), (none, -1)))
    by_day = Window.partitionBy("stage_id").orderBy("day")  # one row per stage and day at most
    levels = changes.groupBy("stage_id", "day").agg(F.sum("n").alias("n")).select(
        "stage_id", "day", F.sum("n").over(by_day).alias("open_issues"), F.lead("day").over(by_day).alias("until"))
    return levels.where("open_issues > 0").select(
        F.explode(F.sequence("day", F.date_sub("until", 1), F.expr("interval 1 day"))).alias("day"), "stage_id", "open_issues")


def cumulative_flow(spark: SparkSession, data_dir: str, last_day: str = lifecycle.BACKLOG_LAST_DAY) -> DataFrame:
    """Open issues per workflow stage at the end of each day; a day's counts add up to its backlog."""
    src = Exports(spark, data_dir)
    issues = src.upserted
    intervals = iv.build_intervals(loading.event_table(src.feed, issues.select("number")))
    flow = stage_flow(issues, intervals, known_stages(src.assignees, src.stages), last_day)
    names = src.stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage"))
    return flow.join(names, "stage_id", "left").select("day", "stage_id", "stage", "open_issues")


def inflow_levels(labelled: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """The stretches of weeks between lasting changes in how many issues came in with each label.

    ``labelled`` has ``label`` and ``created_at``, once per issue and label. Issues are counted per week first, so a label is one
    short series however common it is.
    """
    week = (F.datediff(week_start("created_at"), F.lit(first_week)) / 7).cast("int")
    counts = labelled.select("label", week.alias("week")).where(F.col("week").between(0, weeks - 1)).groupBy("label", "week").agg(
        F.count(F.lit(1)).alias("issues"))

    def levels(own: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks, np.int64)
        series[own["week"]] = own["issues"]
        rows = [
            (own["label"].iloc[0], first_week + dt.timedelta(weeks=a), first_week + dt.timedelta(weeks=b - 1), series[a:b].sum(), series[a:b].mean())
            for a, b in lasting_levels(series, 3 * math.log(weeks))]
        return pd.DataFrame(rows, columns=["label", "from_week", "to_week", "issues", "per_week"])

    return counts.groupBy("label").applyInPandas(levels, "label string, from_week date, to_week date, issues long, per_week double")


def label_inflow_levels(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """When the weekly number of new issues with a label changed lastingly, and the level of each stretch of whole weeks."""
    src = Exports(spark, data_dir)
    issues = source_rows(src.dump, src.changes, ["created_at", "labels"], keys=("number",))
    seconds = 7 * 86_400
    monday = dt.datetime(1970, 1, 5, tzinfo=dt.timezone.utc)
    offset = F.unix_micros(F.min("created_at")) / 1_000_000 - monday.timestamp()
    first, after = issues.agg(
        F.ceil(offset / seconds), F.floor((F.unix_seconds(as_instant(as_of)) - int(monday.timestamp())) / seconds)).first()
    weeks = max(0, after - first) if first is not None else 0
    labelled = issues.select("number", "created_at", F.explode("labels").alias("x")).select(
        "number", "created_at", normalize_label("x.name").alias("label")).where("label <> ''").distinct()
    return inflow_levels(labelled, monday.date() + dt.timedelta(weeks=first or 0), weeks)


# Reference SQL (DuckDB): every issue looked at on every day.
_ALL_EVENTS = loading_sql.ASSIGNMENT_INTERVALS_SQL.replace(
    "WHERE issue_number IN (SELECT number FROM issue_dump)",
    "WHERE issue_number IN (SELECT number FROM issue_dump UNION SELECT number FROM issue_changes)")

CUMULATIVE_FLOW_SQL = f"""
WITH upserted AS MATERIALIZED ({syncing_sql.UPSERT_ISSUES_SQL}), intervals AS MATERIALIZED ({_ALL_EVENTS}),
days AS (SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS day_end
         FROM generate_series((SELECT min(CAST(created_on AS DATE)) FROM upserted), DATE '2015-04-30', INTERVAL 1 DAY) AS g(d)),
open_issues AS (
  SELECT d.day, d.day_end, u.number FROM days d JOIN upserted u
    ON u.created_on < d.day_end AND (u.closed_on IS NULL OR u.state = 'open' OR u.closed_on >= d.day_end)),
holders AS (
  SELECT o.day, o.number, arg_max(i.assignee, (i.assign_date, i.assign_event_id)) AS assignee
  FROM open_issues o LEFT JOIN intervals i
    ON i.issue_number = o.number AND i.assign_date < o.day_end AND (i.unassign_date IS NULL OR i.unassign_date >= o.day_end)
  GROUP BY o.day, o.number),
member AS (SELECT name, min(id) AS id FROM assignees WHERE name IS NOT NULL GROUP BY name)
SELECT h.day, s.id AS stage_id, s.name AS stage, CAST(count(*) AS BIGINT) AS open_issues
FROM holders h LEFT JOIN member m ON m.name = h.assignee LEFT JOIN assignees a ON a.id = m.id LEFT JOIN stages s ON s.id = a.stage_id
GROUP BY ALL
"""
