"""The raw event feed as a stream.

The stored tables are the streams' state: each micro-batch is compared
with what is stored (an anti join on the event id) instead of keeping every
id ever seen in a state store, so old events are never dropped for their
age and a restart needs nothing but the store and the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import login
from ..operators import intervals as iv
from ..operators.normalize import flatten_events
from ..operators.rows import first_per_key
from ..plans.common import Exports
from ..sources import schemas, tables
from ..sources.store import TableStore

EVENT_LOG_COLUMNS = [
    "id", "issue_number", "event", "actor_login", "assignee_login", "created_at", "fetched_at"
]


def run_event_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    each: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Feed every event file available under ``source`` to ``each``, one micro-batch at a time."""
    reader = spark.readStream.schema(schemas.ISSUE_EVENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            each(batch, epoch_id)
        finally:
            batch.unpersist()

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def earliest_copies(batch: DataFrame) -> DataFrame:
    """One row per id of a micro-batch: its earliest fetched copy, flattened."""
    first = first_per_key(batch, ["id"], [F.col("fetched_at").asc()])
    return first.select(
        "id",
        "issue_number",
        "event",
        login("actor").alias("actor_login"),
        login("assignee").alias("assignee_login"),
        "created_at",
        "fetched_at",
    )


def add_unseen_events(store: TableStore, batch: DataFrame) -> None:
    """Append ids not stored yet; replace stored copies when an earlier fetch arrives late."""
    fresh = earliest_copies(batch)
    if not store.exists("event_log"):
        store.write_version("event_log", fresh)
        return
    stored = store.read("event_log")
    unseen = fresh.join(stored.select("id"), "id", "left_anti")
    earlier = fresh.alias("f").join(
        stored.select("id", F.col("fetched_at").alias("_stored_fetch")), "id"
    ).where(F.col("fetched_at") < F.col("_stored_fetch")).select(*EVENT_LOG_COLUMNS)
    if earlier.limit(1).count():
        kept = stored.join(earlier.select("id"), "id", "left_anti")
        store.write_version("event_log", kept.unionByName(earlier).unionByName(unseen))
    else:
        store.append("event_log", unseen)


def stream_unseen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an event table holding each id once (earliest fetched copy)."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "stream_unseen_events")
    run_event_stream(
        src.spark,
        tables.export_glob(data_dir, "issue_event_feed"),
        f"{store.root}/_stream_checkpoint",
        lambda batch, epoch: add_unseen_events(store, batch),
    )
    return store.read("event_log")


def add_hourly_counts(store: TableStore, batch: DataFrame) -> None:
    """Count ids not seen before into their (hour, event) cells.

    Newly seen ids are stored with the number of the next fold, and the counts table records the last
    fold it holds. Ids that a failure left stored but not counted bear the next number too, and
    are counted with the micro-batch that follows, whatever stream it belongs to.
    """
    counts = store.read("hourly_counts") if store.exists("hourly_counts") else None
    fold = 1 + ((counts.agg(F.max("fold")).first()[0] or 0) if counts is not None else 0)
    fresh = batch.select("id", F.date_trunc("hour", "created_at").alias("hour"), "event").dropDuplicates(["id"])
    if store.exists("seen_events"):
        fresh = fresh.join(store.read("seen_events").select("id"), "id", "left_anti")
    seen = store.append("seen_events", fresh.withColumn("fold", F.lit(fold).cast("bigint")))
    added = seen.where(F.col("fold") == fold)
    if counts is not None and added.isEmpty():
        return
    delta = (
        added.groupBy("hour", "event")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    if counts is not None:
        delta = (
            counts.select("hour", "event", "events")
            .unionByName(delta)
            .groupBy("hour", "event")
            .agg(F.sum("events").cast("bigint").alias("events"))
        )
    store.write_version("hourly_counts", delta.withColumn("fold", F.lit(fold).cast("bigint")))


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per hour of occurrence and event type, kept current from the stream."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "stream_hourly_counts")
    run_event_stream(
        src.spark,
        tables.export_glob(data_dir, "issue_event_feed"),
        f"{store.root}/_stream_checkpoint",
        lambda batch, epoch: add_hourly_counts(store, batch),
    )
    if not store.exists("hourly_counts"):
        return src.spark.createDataFrame([], "hour timestamp, event string, events bigint")
    return store.read("hourly_counts").select("hour", "event", "events")


def latest_copies(copies: DataFrame) -> DataFrame:
    """One row per event id: the copy fetched last."""
    return first_per_key(copies, ["id"], [F.col("fetched_at").desc()])


def refresh_intervals(store: TableStore, batch: DataFrame, issue_numbers: DataFrame) -> None:
    """Store new copies of known issues' events, then rebuild the intervals of the
    issues that the micro-batch touches; other issues keep their rows.

    A later copy of an event replaces the earlier one, whose person may differ. The touched issues come
    from the whole micro-batch, seen or not, so a micro-batch replayed after its
    events were stored still rebuilds them.
    """
    numbers = issue_numbers.select(F.col("number").alias("issue_number")).distinct()
    known = latest_copies(batch.join(numbers, "issue_number", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = known
        if store.exists("event_copies"):
            stored = store.read("event_copies").groupBy("id").agg(F.max("fetched_at").alias("stored_fetch"))
            fresh = known.join(stored, "id", "left").where(
                F.col("stored_fetch").isNull() | (F.col("fetched_at") > F.col("stored_fetch"))
            ).drop("stored_fetch")
        copies = store.append("event_copies", fresh.select(*batch.columns))
        touched = known.select("issue_number").distinct()
        events = flatten_events(latest_copies(copies.join(touched, "issue_number", "left_semi")))
        rebuilt = iv.build_intervals(events).drop("assign_event_id")
        if store.exists("assignments"):
            kept = store.read("assignments").join(touched, "issue_number", "left_anti")
            rebuilt = kept.unionByName(rebuilt)
        store.write_version("assignments", rebuilt)
    finally:
        known.unpersist()


def stream_assignment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the assignment interval table equal to a full rebuild as events stream in."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "stream_intervals")
    numbers = src.dump.select("number")
    run_event_stream(
        src.spark,
        tables.export_glob(data_dir, "issue_event_feed"),
        f"{store.root}/_stream_checkpoint",
        lambda batch, epoch: refresh_intervals(store, batch, numbers),
    )
    if not store.exists("assignments"):
        return src.spark.createDataFrame([], schemas.ASSIGNMENTS)
    return store.read("assignments")


# Reference SQL (DuckDB): what the event streams hold once the feed is consumed.
EARLIEST_COPIES_SQL = """
SELECT id, issue_number, event, actor.login AS actor_login, assignee.login AS assignee_login,
       created_at AT TIME ZONE 'UTC' AS created_at, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM issue_event_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, event,
       CAST(count(DISTINCT id) AS BIGINT) AS events
FROM issue_event_feed GROUP BY 1, 2
"""
