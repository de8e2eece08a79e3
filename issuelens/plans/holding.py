"""Who holds issues when: waiting times, moves between stages, the holder at each event, and several projects together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_instant
from ..operators import intervals as iv
from ..operators import loading
from ..operators.overlay import best_by_number
from ..operators.sequence import time_bucket, with_neighbor, with_position
from ..sources import tables
from ..sources.store import TableStore
from . import loading as loading_sql
from . import responses
from .common import AS_OF, Exports
from .flow import known_stages
from .loading import store_events

MONTH_SECONDS = 30 * 86_400
MOST_INSTANTS = 40  # an issue can have events at up to 2**40 different instants


def presence(intervals: DataFrame) -> DataFrame:
    """``number``, ``t`` and ``people``: by how many the people who hold an issue change at an instant.

    ``intervals`` has ``number``, ``assignee``, ``start`` and ``stop``. A person with several intervals at once counts once.
    """
    ends = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("t"), F.lit(-1).alias("n")))
    steps = intervals.where("start < stop").select("number", "assignee", F.inline(ends)).groupBy("number", "assignee", "t").agg(
        F.sum("n").alias("n")).where("n <> 0")
    held = with_position(steps, ["number", "assignee"], ["t"], time_bucket("t"), out_col="held", flag="n")
    comes, goes = F.col("held") == F.col("n"), F.col("held") == 0
    return held.select("number", "t", F.when(comes, 1).when(goes, -1).otherwise(0).alias("people"))


def waits(issues: DataFrame, intervals: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """How long each issue was held by anybody, by several people at once, and at longest by nobody."""
    life = issues.select(
        "number", F.col("created_on").alias("born"), F.coalesce("closed_on", as_instant(as_of)).alias("ended")).where("born < ended")
    within = intervals.withColumnRenamed("issue_number", "number").join(life, "number").select(
        "number", "assignee", F.greatest("assign_date", "born").alias("start"),
        F.least(F.coalesce("unassign_date", "ended"), "ended").alias("stop"))
    edges = life.select("number", F.explode(F.array("born", "ended")).alias("t"), F.lit(0).alias("people"), F.lit(1).alias("edge"))
    points = presence(within).withColumn("edge", F.lit(0)).unionByName(edges).groupBy("number", "t").agg(
        F.sum("people").alias("people"), F.max("edge").alias("edge")).where("people <> 0 OR edge = 1")
    bucket = time_bucket("t")
    levels = with_position(points, ["number"], ["t"], bucket, out_col="level", flag="people")
    stretches = with_neighbor(levels, ["number"], ["t"], ["t"], bucket=bucket).withColumn("long", F.unix_micros("next_t") - F.unix_micros("t"))

    def seconds(micros):
        return F.floor(F.coalesce(micros, F.lit(0)) / 1_000_000).cast("bigint")

    return stretches.groupBy("number").agg(
        seconds(F.sum("long")).alias("life_seconds"),
        seconds(F.sum(F.when(F.col("level") >= 1, F.col("long")))).alias("held_seconds"),
        seconds(F.sum(F.when(F.col("level") >= 2, F.col("long")))).alias("shared_seconds"),
        seconds(F.max(F.when(F.col("level") == 0, F.col("long")))).alias("longest_wait_seconds"))


def waiting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue, how long somebody, several people or nobody held it, to find where work waits."""
    src = Exports(spark, data_dir)
    return waits(src.issues, src.intervals)


def stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often issues move from one workflow stage to another, and after how many days, to see rework and slow stages."""
    src = Exports(spark, data_dir)
    staged = src.intervals.join(known_stages(src.assignees, src.stages), "assignee").select(
        "issue_number", "assignee", "assign_date", F.col("unassign_date").isNull().alias("_open"),
        F.coalesce("unassign_date", "assign_date").alias("_end"), "assign_event_id", "stage_id")
    order, bucket = ["assign_date", "assignee", "_open", "_end", "assign_event_id"], time_bucket("assign_date")

    def after_previous(rows: DataFrame, cols: list[str]) -> DataFrame:
        return with_neighbor(rows, ["issue_number"], order, cols, bucket=bucket, direction="prev")

    stays = after_previous(staged, ["stage_id"]).where("prev_stage_id IS NULL OR prev_stage_id <> stage_id").drop("prev_stage_id")
    moves = after_previous(stays, ["stage_id", "assign_date"]).where("prev_stage_id IS NOT NULL")
    # Moves are counted per issue first, so that distinct issues need no list of them.
    per_issue = moves.groupBy("prev_stage_id", "stage_id", "issue_number").agg(
        F.count("*").alias("n"), F.sum(F.unix_micros("assign_date") - F.unix_micros("prev_assign_date")).alias("micros"))
    counted = per_issue.groupBy(F.col("prev_stage_id").alias("from_stage_id"), F.col("stage_id").alias("to_stage_id")).agg(
        F.sum("n").alias("moves"), F.count("*").alias("issues"), (F.sum("micros") / F.sum("n") / 86_400_000_000).alias("mean_days"))
    names = src.stages.groupBy("id").agg(F.min("name").alias("name"))
    return (
        counted.join(names.toDF("from_stage_id", "from_stage"), "from_stage_id").join(names.toDF("to_stage_id", "to_stage"), "to_stage_id")
        .select(F.col("from_stage_id").cast("bigint"), F.col("to_stage_id").cast("bigint"), "from_stage", "to_stage", "moves", "issues", "mean_days")
    )


def holders(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """``issue_number``, ``created_on`` and ``holder`` for each instant at which a held issue has an event.

    Intervals begin and end at events, so they are laid over each other on the numbered instants of their issue.
    """
    instants = with_position(
        events.select("issue_number", "created_on").distinct(), ["issue_number"], ["created_on"], time_bucket("created_on"), out_col="place")
    begins = instants.toDF("issue_number", "assign_date", "first")
    ends = instants.toDF("issue_number", "unassign_date", "until")
    last = instants.groupBy("issue_number").agg((F.max("place") + 1).alias("after_all"))
    periods = (
        intervals.join(begins, ["issue_number", "assign_date"]).join(ends, ["issue_number", "unassign_date"], "left")
        .join(last, "issue_number").withColumn("until", F.coalesce("until", "after_all"))
    )
    held = best_by_number(periods, "issue_number", "first", "until", ["assign_date", "assign_event_id"], "assignee", MOST_INSTANTS)
    places = held.select("issue_number", F.explode(F.expr("sequence(first, until - 1)")).alias("place"), F.col("assignee").alias("holder"))
    return instants.join(places, ["issue_number", "place"]).drop("place")


def with_states(events: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``events`` with the issue's ``state`` after each: that of its latest closing or reopening, else open.

    Each of the ``carried`` columns gets its greatest value up to the instant of the event. Issues are ordered month by month.
    The latest turn and the greatest values of earlier months are added to all events of a month.
    """
    keys, cols = ["issue_number", "_month"], ["_turn", *carried]
    turn = F.when(F.col("event_type").isin("closed", "reopened"), F.struct("created_on", "event_id", "event_type"))
    dealt = events.withColumns({"_turn": turn, "_month": time_bucket("created_on", MONTH_SECONDS)})
    within = Window.partitionBy(*keys)
    earlier = Window.partitionBy("issue_number").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = dealt.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols]).select(*keys, *[F.max(c).over(earlier).alias(f"{c}_before") for c in cols])
    # In this order, one sort serves both windows.
    so_far = dealt.withColumn("_turn", F.max("_turn").over(within.orderBy("created_on", "event_id"))).withColumns(
        {c: F.max(c).over(within.orderBy("created_on")) for c in carried})
    return so_far.join(months, keys).withColumns({c: F.greatest(c, f"{c}_before") for c in cols}).withColumn(
        "state", F.when(F.col("_turn.event_type") == "closed", "closed").otherwise("open")).select(*events.columns, "state")


def with_context(events: DataFrame, held: DataFrame) -> DataFrame:
    """``events`` with the issue's ``state`` and ``holder`` at each.

    An issue changes hands only at assignments. ``held`` has the ``holder`` at each of their instants at which somebody has the issue.
    """
    nobody = F.when(iv.is_assignment(), F.struct("created_on", F.lit(None).cast("string").alias("holder")))
    rows = events.withColumns({"_held": nobody, "_event": F.lit(True)})
    # NULL is less than any name, so a holder counts before the assignments of the same instant.
    changes = held.select("issue_number", "created_on", F.struct("created_on", "holder").alias("_held"), F.lit(False).alias("_event"))
    return with_states(rows.unionByName(changes, allowMissingColumns=True), ["_held"]).where("_event").select(
        *events.columns, "state", "_held.holder")


def events_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event with the issue's holder and state at that moment, as a fact table for later analyses."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "event_context")
    events = store_events(store, src.events)  # read several times below
    facts = with_context(events, holders(iv.assignment_events(events), iv.build_intervals(events)))
    return store.write_version("event_context", facts.select(
        "event_id", "issue_number", "event_type", "actor", "created_on", "holder", "state"))


def project_holdings(issues: DataFrame, intervals: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per project and person: issues and intervals held, days held and issues still held open."""
    closed, open_n, open_start = iv.interval_parts(intervals)
    per_issue = intervals.groupBy("project", "issue_number", "assignee").agg(
        closed.alias("closed_days"), open_n.alias("open_n"), open_start.alias("open_start"), F.count("*").alias("n"))
    ends = issues.select("project", F.col("number").alias("issue_number"), "state", "closed_on")
    return per_issue.join(ends, ["project", "issue_number"]).groupBy("project", "assignee").agg(
        F.count("*").alias("issues"), F.sum("n").alias("intervals"),
        F.sum(iv.finish_days(F.col("closed_days"), F.col("open_n"), F.col("open_start"), iv.open_end_day(as_of))).alias("days_held"),
        F.count_if((F.col("state") == "open") & (F.col("open_n") > 0)).alias("open_held"))


def combine_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring two projects into one store and report how long each person held issues in each.

    The first project comes from the exports, the second from saved API answers. Numbers and ids that
    occur in both mean different things, so the project is part of every key.
    """
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "projects")
    answered = tables.api_responses(src.spark, data_dir)
    answers = responses.judged(answered)
    store.write_version("set_aside", responses.set_aside(answers, answered.columns))

    def both(first: DataFrame, second: DataFrame) -> DataFrame:
        # People of the second project have no member ids.
        return first.withColumn("project", F.lit("first")).unionByName(second.withColumn("project", F.lit("second")), allowMissingColumns=True)

    issues = store.write_version("issues", both(src.issues, responses.answered_issues(answers)))
    second = loading.known_issue_events(responses.answered_events(answers), issues.where("project = 'second'"))
    events = store.write_version("issue_events", both(src.events, second))
    intervals = iv.pair_intervals(iv.assignment_events(events), keys=("project", "issue_number", "assignee"))
    return project_holdings(issues, store.write_version("assignments", intervals.drop("assign_event_id")))


# Reference SQL (DuckDB). Each issue's life is cut at every start and end of an interval.
WAITING_TIME_SQL = f"""
WITH life AS (
  SELECT number, created_on AS born, coalesce(closed_on, TIMESTAMP '2015-05-01') AS ended
  FROM ({loading_sql.STORED_ISSUES_SQL}) WHERE created_on < coalesce(closed_on, TIMESTAMP '2015-05-01')),
held AS (
  SELECT number, assignee, greatest(assign_date, born) AS s, least(coalesce(unassign_date, ended), ended) AS e
  FROM ({loading_sql.BUILD_ASSIGNMENTS_SQL}) JOIN life ON number = issue_number
  WHERE greatest(assign_date, born) < least(coalesce(unassign_date, ended), ended)),
points AS (
  SELECT number, born AS t FROM life UNION SELECT number, ended FROM life
  UNION SELECT number, s FROM held UNION SELECT number, e FROM held),
cuts AS (SELECT number, t, lead(t) OVER (PARTITION BY number ORDER BY t) AS u FROM points),
stretches AS (
  SELECT c.number, epoch_us(c.u) - epoch_us(c.t) AS long, count(DISTINCT h.assignee) AS people
  FROM cuts c LEFT JOIN held h ON h.number = c.number AND h.s <= c.t AND h.e > c.t
  WHERE c.u IS NOT NULL GROUP BY c.number, c.t, c.u)
SELECT number, CAST(sum(long) // 1000000 AS BIGINT) AS life_seconds,
       CAST(coalesce(sum(long) FILTER (WHERE people >= 1), 0) // 1000000 AS BIGINT) AS held_seconds,
       CAST(coalesce(sum(long) FILTER (WHERE people >= 2), 0) // 1000000 AS BIGINT) AS shared_seconds,
       CAST(coalesce(max(long) FILTER (WHERE people = 0), 0) // 1000000 AS BIGINT) AS longest_wait_seconds
FROM stretches GROUP BY number
"""

STAGE_MOVES_SQL = f"""
WITH members AS (SELECT name, stage_id FROM assignees QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1),
names AS (SELECT id, min(name) AS name FROM stages GROUP BY id),
staged AS (
  SELECT i.*, m.stage_id,
         row_number() OVER (PARTITION BY issue_number ORDER BY assign_date, assignee, unassign_date NULLS LAST, assign_event_id) AS place
  FROM ({loading_sql.ASSIGNMENT_INTERVALS_SQL}) i JOIN members m ON m.name = i.assignee
  WHERE m.stage_id IN (SELECT id FROM names)),
stays AS (
  SELECT b.issue_number, b.place, b.stage_id, b.assign_date FROM staged b
  LEFT JOIN staged a ON a.issue_number = b.issue_number AND a.place = b.place - 1
  WHERE a.stage_id IS DISTINCT FROM b.stage_id),
moves AS (
  SELECT issue_number, stage_id AS x, assign_date AS s, lead(stage_id) OVER w AS y, lead(assign_date) OVER w AS e
  FROM stays WINDOW w AS (PARTITION BY issue_number ORDER BY place))
SELECT CAST(x AS BIGINT) AS from_stage_id, CAST(y AS BIGINT) AS to_stage_id, f.name AS from_stage, t.name AS to_stage,
       count(*) AS moves, count(DISTINCT issue_number) AS issues, avg(epoch_us(e) - epoch_us(s)) / 86400000000 AS mean_days
FROM moves JOIN names f ON f.id = x JOIN names t ON t.id = y
GROUP BY ALL
"""

EVENTS_WITH_CONTEXT_SQL = f"""
WITH events AS MATERIALIZED ({loading_sql.STORED_EVENTS_SQL}),
intervals AS MATERIALIZED ({loading_sql.ASSIGNMENT_INTERVALS_SQL})
SELECT e.event_id, e.issue_number, e.event_type, e.actor, e.created_on, i.assignee AS holder, s.state
FROM events e
JOIN (SELECT event_id, CASE WHEN last_value(CASE WHEN event_type IN ('closed', 'reopened') THEN event_type END IGNORE NULLS)
             OVER (PARTITION BY issue_number ORDER BY created_on, event_id) = 'closed' THEN 'closed' ELSE 'open' END AS state
      FROM events) s USING (event_id)
LEFT JOIN intervals i ON i.issue_number = e.issue_number AND i.assign_date <= e.created_on
     AND (i.unassign_date IS NULL OR e.created_on < i.unassign_date)
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY i.assign_date DESC NULLS LAST, i.assign_event_id DESC) = 1
"""
