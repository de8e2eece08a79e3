"""The change polls as a stream: each poll batch is synced into the store in order.

Structured Streaming tracks which input files were read (the query's
checkpoint); a progress table in the store records which poll batches were
applied. A micro-batch may hold several polls: the unseen events of all their
issues are appended in one pass over the feed, then the polls are merged in ``batch_id``
order, also in one pass, each into a new issue table version. Merging a poll
again changes nothing, as versions older than the stored ones are dropped. So rows
of a recorded poll are merged all the same: they may be a replay, or the
rest of a poll that was spread over several files. A new poll that arrives
after a later one was applied is refused rather than applied out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import loading
from ..plans.common import Exports
from ..plans.loading import store_events, store_issues
from ..plans.syncing import merge_polls
from ..sources import schemas, tables
from ..sources.store import CHANGED_IN, TableStore

PROGRESS = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("applied_at", T.TimestampType())]
)


class PollOrderError(RuntimeError):
    """A poll batch arrived after a later poll had been applied."""


def applied_polls(store: TableStore) -> set[int]:
    """The recorded poll numbers; one per poll, so there are few."""
    if not store.exists("applied_polls"):
        return set()
    return {r[0] for r in store.read("applied_polls").select("batch_id").collect()}


def apply_polls(
    store: TableStore,
    rows: DataFrame,
    feed: DataFrame,
    assignees: DataFrame,
    after_polls: Callable[[TableStore, int], None] | None = None,
) -> None:
    """Sync each poll batch found in ``rows`` into ``store``, oldest first.

    ``after_polls`` gets the store and the version that the issue table had before.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        polls = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
        if not polls:
            return
        applied = applied_polls(store)
        new = [poll for poll in polls if poll not in applied]
        if new and applied and new[0] < max(applied):
            raise PollOrderError(f"poll {new[0]} arrived after poll {max(applied)} was applied")
        store_events(store, loading.event_table(feed, rows.select("number").distinct()))
        before = store.current_version("issues")
        merge_polls(store, rows, polls, assignees)
        if after_polls is not None:
            after_polls(store, before)
        if new:
            now = dt.datetime.now(dt.timezone.utc)
            store.append("applied_polls", store.spark.createDataFrame([(p, now) for p in new], PROGRESS))
    finally:
        rows.unpersist()


def start_store(store: TableStore, src: Exports) -> None:
    """Initial stored tables: the full load of issues and their events, each unless it is there."""
    issues = store.read("issues") if store.exists("issues") else store_issues(store, src.issues)
    if not store.exists("issue_events"):
        store_events(store, loading.event_table(src.feed, issues.select("number")))


def run_change_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    feed: DataFrame,
    assignees: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_polls: Callable[[TableStore, int], None] | None = None,
) -> DataFrame:
    """Consume every change file available under ``source`` and return the issue table."""
    reader = spark.readStream.schema(schemas.ISSUE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each(batch: DataFrame, epoch_id: int) -> None:
        apply_polls(store, batch, feed, assignees, after_polls)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read("issues")


def stream_sync(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Apply the change polls as a stream to the loaded tables; the final issue table.

    With a ``store_path``, the tables there are used and the stream goes on where it stopped.
    """
    src = Exports(spark, data_dir)
    store = TableStore.at(src.spark, store_path, "stream_sync")
    start_store(store, src)
    return run_change_stream(
        src.spark,
        tables.export_glob(data_dir, "issue_changes"),
        store,
        src.feed,
        src.assignees,
        f"{store.root}/_stream_checkpoint",
    )


def count_states(issues: DataFrame) -> DataFrame:
    return issues.groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("issues"))


def counts_in_turn(store: TableStore, since: int) -> DataFrame:
    """``version``, ``state`` and ``issues`` for the issue table's versions after ``since`` that consist of changes.

    An issue counts for its state from one change to the next, so the issues are read once for all versions.
    """
    until = F.lead(CHANGED_IN).over(Window.partitionBy("number").orderBy(CHANGED_IN))
    held = store.history("issues", since).select("number", "state", CHANGED_IN, until.alias("until"))
    moves = held.select("state", F.explode(F.array(
        F.struct(F.col(CHANGED_IN).alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("move"))
    moves = moves.where("move.at IS NOT NULL").groupBy("state", "move.at").agg(F.sum("move.n").alias("n"))
    versions = store.spark.range(since + 1, store.current_version("issues")).withColumnRenamed("id", "version")
    counts = versions.join(F.broadcast(moves), F.col("at") <= F.col("version")).groupBy("version", "state").agg(F.sum("n").alias("issues"))
    return counts.where("issues > 0")


def record_state_counts(store: TableStore, since: int) -> None:
    """Write the counts after each version of the issue table that follows ``since``; the last of these is whole."""
    last = store.current_version("issues")
    if last > since + 1:
        counts = counts_in_turn(store, since).coalesce(1).persist()  # a few rows per version
        try:
            for version in range(since + 1, last):
                store.write_version("state_counts", counts.where(F.col("version") == version).drop("version"))
        finally:
            counts.unpersist()
    store.write_version("state_counts", count_states(store.read("issues")))


def stream_open_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live open/closed counts kept while the change polls stream into the issue table."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "stream_state_counts")
    start_store(store, src)
    run_change_stream(
        src.spark,
        tables.export_glob(data_dir, "issue_changes"),
        store,
        src.feed,
        src.assignees,
        f"{store.root}/_stream_checkpoint",
        after_polls=record_state_counts,
    )
    if not store.exists("state_counts"):
        store.write_version("state_counts", count_states(store.read("issues")))
    return store.read("state_counts")

