"""Activity in the raw event feed: deduplicated log, orphans, people, bots and sessions."""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import login, month_start
from ..operators import loading
from ..operators.sequence import time_bucket, with_neighbor, with_position
from ..operators.sketches import daily_sketches, distinct_in_periods
from ..sources.store import TableStore
from . import loading as loading_sql
from .common import Exports, known_numbers

SESSION_GAP_SECONDS = 30 * 60
HOUR_SECONDS = 3600


def event_log(feed: DataFrame) -> DataFrame:
    """One row per event id with the latest copy's content and fetch bookkeeping.

    A single aggregation on ``id``: the latest copy is the greatest struct led
    by ``fetched_at``; copies that tie are identical.
    """
    latest = F.max(
        F.struct(
            "fetched_at",
            "issue_number",
            "event",
            login("actor").alias("actor_login"),
            login("assignee").alias("assignee_login"),
            "created_at",
        )
    )
    grouped = feed.groupBy("id").agg(
        latest.alias("_l"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "id",
        F.col("_l.issue_number").alias("issue_number"),
        F.col("_l.event").alias("event"),
        F.col("_l.actor_login").alias("actor_login"),
        F.col("_l.assignee_login").alias("assignee_login"),
        F.col("_l.created_at").alias("created_at"),
        "first_fetched_at",
        "last_fetched_at",
        F.col("copies").cast("bigint").alias("copies"),
    )


def dedup_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed collapsed to one row per event id, with first/last fetch and copy count."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "dedup_event_log")
    return store.write_version("event_log", event_log(src.feed))


def quarantine_orphan_events(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Write aside events whose issue is in neither the export nor the change feed, and store the others as ``issue_events``."""
    src = Exports(spark, data_dir)
    numbers = known_numbers(src.dump, src.changes)
    quarantined = loading.latest_fetch(loading.unknown_issue_events(src.feed, numbers)).select(
        "id", "issue_number", "event", "created_at", F.lit("unknown issue").alias("reason")
    )
    store = TableStore.at(src.spark, store_path, "quarantine")
    aside = store.write_version("quarantined_events", quarantined)
    events = loading.event_table(src.feed, numbers)
    store.write_version("issue_events", events.join(aside.select(F.col("id").alias("event_id")), "event_id", "left_anti"))
    return aside


def actor_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and month: events performed, distinct issues, assignments made."""
    src = Exports(spark, data_dir)
    log = event_log(src.feed).where(F.col("actor_login").isNotNull())
    return log.groupBy("actor_login", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("issue_number").cast("bigint").alias("issues"),
        F.count(F.when(F.col("event") == "assigned", F.lit(1))).cast("bigint").alias(
            "assignments"
        ),
    )


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: all events, events by automation accounts (login ending in ``[bot]``)."""
    src = Exports(spark, data_dir)
    log = event_log(src.feed)
    is_bot = F.col("actor_login").endswith("[bot]")
    counts = log.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(is_bot, F.lit(1))).cast("bigint").alias("bot_events"),
        F.count(F.when(F.col("actor_login").isNull(), F.lit(1))).cast("bigint").alias(
            "unknown_actor"
        ),
    )
    return counts.withColumn("bot_share", F.col("bot_events") / F.col("events"))


def sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each login's events into sessions broken by idle gaps over ``gap_seconds``.

    Both ordered passes (previous event, running session number) split each
    person's history into hourly buckets, so an automation account with a
    large share of all events is spread over many tasks.
    """
    people = log.where(F.col("actor_login").isNotNull()).select(
        "actor_login", "created_at", "id", "issue_number"
    )
    bucket = time_bucket("created_at", HOUR_SECONDS)
    with_prev = with_neighbor(
        people, ["actor_login"], ["created_at", "id"], ["created_at"], bucket, direction="prev"
    )
    gap = F.unix_micros("created_at") - F.unix_micros("prev_created_at")
    starts = with_prev.withColumn(
        "_starts",
        F.when(
            F.col("prev_created_at").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1
        ).otherwise(0),
    )
    numbered = with_position(
        starts, ["actor_login"], ["created_at", "id"], bucket, out_col="_session", flag="_starts"
    )
    return numbered.groupBy("actor_login", "_session").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("issue_number").cast("bigint").alias("issues"),
    ).drop("_session")


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's activity split into sessions separated by over thirty idle minutes."""
    src = Exports(spark, data_dir)
    return sessions(event_log(src.feed))


def approx_distinct_actors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active logins per month (HyperLogLog++, 1% relative std. error)."""
    src = Exports(spark, data_dir)
    return src.feed.groupBy(month_start("created_at").alias("month")).agg(
        F.approx_count_distinct(login("actor"), rsd=0.01).cast("bigint").alias("approx_actors")
    )


def active_people(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 7, 30, 90), store_path: str | None = None
) -> DataFrame:
    """About how many people were active in the periods of these lengths (in days) up to each date.

    One summary per date is stored as ``daily_people``. Any other period is answered from it by
    :func:`~issuelens.operators.sketches.distinct_in_periods`, without the events.
    """
    src = Exports(spark, data_dir)
    store = TableStore.at(src.spark, store_path, "active_people")
    stored = store.write_version("daily_people", daily_sketches(src.feed, "created_at", login("actor")))
    return distinct_in_periods(stored, lengths)


def shortened(types: list[str], longest: int) -> list[str]:
    """A history without the events that no sequence of up to ``longest`` types needs to be found in it.

    A sequence is found by going from each of its events to the next one of the following type. ``steps`` holds, for each
    type, the length of the shortest sequence that would go on with the next event of that type.
    """
    kept, steps = [], {}
    for kind in types:
        step = steps.get(kind, 0) + 1
        if step <= longest:
            kept.append(kind)
            steps = {other: min(length, step) for other, length in steps.items()} | {kind: step}
    return kept


def _in_order(events: DataFrame, *keys: str) -> DataFrame:
    """The event types of each group as a list ``types``, oldest first."""
    listed = events.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("created_on", "event_id", "event_type"))).alias("e"))
    return listed.select(*keys, F.col("e.event_type").alias("types"))


def issue_histories(events: DataFrame, sizes: DataFrame, longest: int, busy: int = 10_000) -> DataFrame:
    """The event types of each issue in order, as far as sequences of up to ``longest`` types need them.

    ``sizes`` has the number of events of each issue. Issues with more than ``busy`` events are few, but one can have a large
    share of all events. Theirs are shortened day by day before they are put together, so no task holds them all.
    """
    large = F.broadcast(sizes.where(F.col("count") > busy).select("issue_number"))
    shorten = F.udf(lambda types: shortened(types, longest), "array<string>")
    days = _in_order(events.join(large, "issue_number", "left_semi").withColumn("day", time_bucket("created_on")), "issue_number", "day")
    days = days.select("issue_number", "day", shorten("types").alias("types"))
    whole = days.groupBy("issue_number").agg(F.array_sort(F.collect_list(F.struct("day", "types"))).alias("d"))
    whole = whole.select("issue_number", shorten(F.flatten("d.types")).alias("types"))
    return _in_order(events.join(large, "issue_number", "left_anti"), "issue_number").unionByName(whole)


def common_sequences(events: DataFrame, percent: int = 5, busy: int = 10_000) -> DataFrame:
    """Sequences of event types that at least ``percent`` of the issues with events contain, and two issues at least.

    An issue contains a sequence if these events happened in this order, whatever else happened in between. Sequences are
    grown type by type, from the issues that contain what they begin with; their length isn't limited. Each step counts in
    all tasks and brings together only the counts, never the issues that share a beginning.
    """
    events = events.select("issue_number", "created_on", "event_id", "event_type").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = events.groupBy("issue_number").count()
        reached = sizes.groupBy("count").agg(F.count(F.lit(1)).alias("issues")).orderBy(F.col("count").desc()).collect()
        issues = sum(r["issues"] for r in reached)
        least = max(2, -(-issues * percent // 100))
        # A sequence that so many issues contain isn't longer than the history of the last of them, by length.
        longest = next((r["count"] for r, n in zip(reached, accumulate(r["issues"] for r in reached)) if n >= least), 0)
        histories = issue_histories(events, sizes, longest, busy)
        histories = histories.select(F.transform("types", lambda t: F.array(t)).alias("sequence")).checkpoint()
    finally:
        events.unpersist()
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(issues, 1)), maxPatternLength=2**31 - 1, maxLocalProjDBSize=1)
    found = miner.findFrequentSequentialPatterns(histories).where(F.col("freq") >= least)
    return found.select(
        F.flatten("sequence").alias("sequence"), F.size("sequence").alias("length"), F.col("freq").alias("issues"),
        (F.col("freq") / F.lit(float(max(issues, 1)))).alias("share"))


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The courses that issues commonly take."""
    return common_sequences(Exports(spark, data_dir).events)


def top_issues_by_events(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The issues with the most distinct events, with distinct actors, ranked."""
    src = Exports(spark, data_dir)
    per_issue = event_log(src.feed).groupBy("issue_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("actor_login").cast("bigint").alias("people"),
    )
    best = per_issue.orderBy(F.col("events").desc(), F.col("issue_number").asc()).limit(top)
    w = Window.orderBy(F.col("events").desc(), F.col("issue_number").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "issue_number", "events", "people"
    ).orderBy("rank")


def reopen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored issues that were reopened: how often and when last."""
    src = Exports(spark, data_dir)
    return (
        src.events.where(F.col("event_type") == "reopened")
        .groupBy("issue_number")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("reopens"),
            F.max("created_on").alias("last_reopened_on"),
        )
    )


def first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation month: issues, how many got a response, mean hours to it, and how many within a day.

    A response is the first event on the issue, at or after its creation, by a
    known account that is neither the issue's author nor an automation account
    (login ending in ``[bot]``). Events joined to their issue's author are dealt
    out by issue and day and reduced to one earliest time per day, then per issue,
    so the busiest issue is spread over tasks.
    """
    src = Exports(spark, data_dir)
    issues = src.issues.select("number", F.col("user").alias("author"), "created_on")
    authors = issues.select(
        F.col("number").alias("issue_number"), "author", F.col("created_on").alias("opened")
    )
    responses = (
        src.events.join(authors, "issue_number")
        .where(
            F.col("actor").isNotNull()
            & ~F.col("actor").endswith("[bot]")
            & (F.col("author").isNull() | (F.col("actor") != F.col("author")))
            & (F.col("created_on") >= F.col("opened"))
        )
        .select(F.col("issue_number").alias("number"), time_bucket("created_on").alias("day"), "created_on")
        .repartition("number", "day")
        .groupBy("number", "day")
        .agg(F.min("created_on").alias("created_on"))
        .groupBy("number")
        .agg(F.min("created_on").alias("first_response"))
    )
    hours = (F.unix_micros("first_response") - F.unix_micros("created_on")) / F.lit(3.6e9)
    per_issue = issues.join(responses, "number", "left").select(
        month_start("created_on").alias("month"), hours.alias("hours")
    )
    return per_issue.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("issues"),
        F.count("hours").cast("bigint").alias("responded"),
        F.avg("hours").alias("avg_hours_to_response"),
        F.count(F.when(F.col("hours") <= 24, 1)).cast("bigint").alias("responded_within_day"),
    )


def issue_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored issue: lifecycle, event activity and assignment history.

    Events and intervals are aggregated per issue before joining, so the busiest
    issue is combined map-side and every join is one row to one row.
    """
    src = Exports(spark, data_dir)
    activity = src.events.groupBy(F.col("issue_number").alias("number")).agg(
        F.count(F.lit(1)).alias("_events"),
        F.countDistinct("actor").alias("_actors"),
        F.min("created_on").alias("first_event_on"),
        F.max("created_on").alias("last_event_on"),
        F.count(F.when(F.col("event_type") == "reopened", F.lit(1))).alias("_reopens"),
    )
    held = src.assignments.groupBy(F.col("issue_number").alias("number")).agg(
        F.count(F.lit(1)).alias("_intervals"),
        F.countDistinct("assignee").alias("_people"),
    )
    joined = src.issues.select("number", "state").join(activity, "number", "left").join(
        held, "number", "left"
    )

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        "number",
        "state",
        zero("_events").alias("events"),
        zero("_actors").alias("actors"),
        "first_event_on",
        "last_event_on",
        zero("_reopens").alias("reopens"),
        zero("_intervals").alias("intervals"),
        zero("_people").alias("people"),
    )


# Reference SQL (DuckDB) for the activity reports.
EVENT_LOG_SQL = """
SELECT id, arg_max_null(issue_number, fetched_at) AS issue_number,
       arg_max_null(event, fetched_at) AS event,
       arg_max_null(actor.login, fetched_at) AS actor_login,
       arg_max_null(assignee.login, fetched_at) AS assignee_login,
       arg_max_null(created_at, fetched_at) AT TIME ZONE 'UTC' AS created_at,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at,
       CAST(count(*) AS BIGINT) AS copies
FROM issue_event_feed GROUP BY id
"""

QUARANTINE_SQL = """
SELECT id, issue_number, event, created_at AT TIME ZONE 'UTC' AS created_at,
       'unknown issue' AS reason
FROM issue_event_feed
WHERE issue_number NOT IN (SELECT number FROM issue_dump UNION SELECT number FROM issue_changes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

ACTOR_ACTIVITY_MONTHLY_SQL = f"""
SELECT actor_login, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT issue_number) AS BIGINT) AS issues,
       CAST(count(*) FILTER (WHERE event = 'assigned') AS BIGINT) AS assignments
FROM ({EVENT_LOG_SQL}) WHERE actor_login IS NOT NULL GROUP BY 1, 2
"""

BOT_ACTIVITY_SHARE_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE actor_login LIKE '%[bot]') AS BIGINT) AS bot_events,
       CAST(count(*) FILTER (WHERE actor_login IS NULL) AS BIGINT) AS unknown_actor,
       count(*) FILTER (WHERE actor_login LIKE '%[bot]') / count(*) AS bot_share
FROM ({EVENT_LOG_SQL}) GROUP BY 1
"""

ACTOR_SESSIONS_SQL = f"""
WITH log AS (SELECT * FROM ({EVENT_LOG_SQL}) WHERE actor_login IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM log WINDOW w AS (PARTITION BY actor_login ORDER BY created_at, id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY actor_login ORDER BY created_at, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked)
SELECT actor_login, min(created_at) AS session_start, max(created_at) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT issue_number) AS BIGINT) AS issues
FROM numbered GROUP BY actor_login, session
"""

TOP_ISSUES_BY_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, issue_number) AS INTEGER) AS rank,
       issue_number, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT actor_login) AS BIGINT) AS people
FROM ({EVENT_LOG_SQL}) GROUP BY issue_number
ORDER BY events DESC, issue_number LIMIT 20
"""

REOPEN_COUNTS_SQL = f"""
SELECT issue_number, CAST(count(*) AS BIGINT) AS reopens, max(created_on) AS last_reopened_on
FROM ({loading_sql.STORED_EVENTS_SQL}) WHERE event_type = 'reopened' GROUP BY issue_number
"""

ISSUE_ACTIVITY_SUMMARY_SQL = f"""
WITH issues AS ({loading_sql.STORED_ISSUES_SQL}), events AS ({loading_sql.STORED_EVENTS_SQL}),
intervals AS ({loading_sql.ASSIGNMENT_INTERVALS_SQL})
SELECT s.number, s.state,
       CAST((SELECT count(*) FROM events e WHERE e.issue_number = s.number) AS BIGINT) AS events,
       CAST((SELECT count(DISTINCT actor) FROM events e WHERE e.issue_number = s.number) AS BIGINT) AS actors,
       (SELECT min(created_on) FROM events e WHERE e.issue_number = s.number) AS first_event_on,
       (SELECT max(created_on) FROM events e WHERE e.issue_number = s.number) AS last_event_on,
       CAST((SELECT count(*) FROM events e WHERE e.issue_number = s.number
             AND e.event_type = 'reopened') AS BIGINT) AS reopens,
       CAST((SELECT count(*) FROM intervals i WHERE i.issue_number = s.number) AS BIGINT) AS intervals,
       CAST((SELECT count(DISTINCT assignee) FROM intervals i WHERE i.issue_number = s.number) AS BIGINT) AS people
FROM issues s
"""

FIRST_RESPONSE_TIME_SQL = f"""
WITH issues AS ({loading_sql.STORED_ISSUES_SQL}),
events AS ({loading_sql.STORED_EVENTS_SQL}),
responses AS (
  SELECT i.number, min(e.created_on) AS first_response
  FROM issues i JOIN events e ON e.issue_number = i.number
  WHERE e.actor IS NOT NULL AND NOT ends_with(e.actor, '[bot]')
    AND (i."user" IS NULL OR e.actor <> i."user") AND e.created_on >= i.created_on
  GROUP BY i.number),
per_issue AS (
  SELECT CAST(date_trunc('month', i.created_on) AS DATE) AS month,
         (epoch_us(r.first_response) - epoch_us(i.created_on)) / 3.6e9 AS hours
  FROM issues i LEFT JOIN responses r ON r.number = i.number)
SELECT month, CAST(count(*) AS BIGINT) AS issues, CAST(count(hours) AS BIGINT) AS responded,
       avg(hours) AS avg_hours_to_response,
       CAST(count(*) FILTER (WHERE hours <= 24) AS BIGINT) AS responded_within_day
FROM per_issue GROUP BY month
"""
