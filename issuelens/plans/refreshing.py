"""The regular run: bring the lasting store up to date and report on it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import intervals as iv
from ..operators import loading, merge
from ..sources.buckets import BucketStore
from .common import AS_OF, Exports


def load_first(store: BucketStore, src: Exports) -> None:
    """Load the export into an empty store: issues and their events. Applying polls builds the intervals that these make."""
    store.replace("issues", src.issues, "number")
    store.replace("issue_events", loading.event_table(src.feed, store.read("issues", staged=True).select("number")), "issue_number")
    store.replace("applied_polls", src.changes.select("batch_id").limit(0), "batch_id")
    store.commit()


def store_intervals(store: BucketStore, touched: list[int]) -> None:
    """Stage the intervals of the stored events anew: those in ``touched`` buckets, or all if none are stored yet."""
    buckets = touched if store.exists("assignments") else None
    events = store.read("issue_events", buckets, staged=True)
    store.replace("assignments", iv.build_intervals(events).drop("assign_event_id"), "issue_number", buckets)


def apply_new_polls(store: BucketStore, src: Exports) -> bool:
    """Apply the change polls that aren't applied yet; whether there were any.

    Only the buckets of changed issues are read and written: their rows are merged, their unseen events added and
    their intervals built anew. All of it, and the list of applied polls, becomes visible in one step.
    """
    polls = src.changes.join(store.read("applied_polls"), "batch_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = store.buckets_of(polls, "number")
        if touched:
            store.replace("issues", merge.upsert_polls(store.read("issues", touched), polls, src.assignees), "number", touched)
            fetched = loading.event_table(src.feed, polls.select("number"))
            # An event id is stored once, whichever issue it was first stored for.
            store.add("issue_events", loading.unseen(fetched, store.read("issue_events"), "event_id"), "issue_number")
            store.add("applied_polls", polls.select("batch_id").distinct(), "batch_id")
        if touched or not store.exists("assignments"):
            store_intervals(store, touched)
            store.commit()
        return bool(touched)
    finally:
        polls.unpersist()


def current_report(store: BucketStore, src: Exports, as_of: str = AS_OF) -> DataFrame:
    """The time-assigned report on the stored tables. Merging keeps only ``assignee_id`` current, so people are named by it."""
    members = src.assignees.select(F.col("id").alias("assignee_id"), F.col("name").alias("assignee_name"))
    issues = store.read("issues").drop("assignee_name").join(members, "assignee_id", "left")
    return iv.time_assigned_report(store.read("assignments"), issues, src.roster(), as_of)


def refresh_report(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the store under ``store_path`` up to date with the export folder and return the report.

    The first run loads the export; later ones only apply new polls. A run that was stopped can be started again at any time,
    and a run without new polls changes nothing. Without a path, a new store is made.
    """
    src = Exports(spark, data_dir)
    store = BucketStore(src.spark, store_path or session.new_workspace(src.spark, "refresh_report"))
    if not store.version:
        load_first(store, src)
    if apply_new_polls(store, src):
        store.remove_own()
    return current_report(store, src)
