"""Streams equal their batch counterparts across restarts and replays."""

from __future__ import annotations

import functools
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.operators import intervals as iv
from issuelens.operators import loading, merge
from issuelens.plans.common import Exports
from issuelens.plans.loading import store_events, store_issues
from issuelens.sources.store import TableStore
from issuelens.streaming import change_feed, event_feed
from .builders import assignees, change_rows, issues, ts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(table, folder, name):
    """Write one file of arrow rows into a landing folder, as an exporter would."""
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return Exports(spark, small_dir)


def fresh_store(spark, src, label):
    store = TableStore.fresh(spark, label)
    stored = store_issues(store, src.issues)
    store_events(store, loading.event_table(src.feed, stored.select("number")))
    return store


def test_change_stream_restart_and_replay(spark, src, small_dir):
    changes = pq.read_table(f"{small_dir}/issue_changes.parquet")
    polls = sorted(set(changes.column("batch_id").to_pylist()))[:8]
    landing = tempfile.mkdtemp(prefix="landing-")
    store = fresh_store(spark, src, "test-change-stream")
    checkpoint = f"{store.root}/_checkpoint"

    def poll_rows(p):
        return changes.filter(pc.equal(changes.column("batch_id"), p))

    for p in polls[:4]:
        land(poll_rows(p), landing, f"poll-{p:04d}")
    change_feed.run_change_stream(spark, landing, store, src.feed, src.assignees, checkpoint)
    for p in polls[4:]:
        land(poll_rows(p), landing, f"poll-{p:04d}")
    # A restart: a new store object over the same folder and the same stream checkpoint.
    restarted = TableStore(spark, store.root)
    got = change_feed.run_change_stream(spark, landing, restarted, src.feed, src.assignees, checkpoint)

    # Replaying an applied poll changes nothing.
    replay = src.changes.where(F.col("batch_id") == polls[2])
    change_feed.apply_polls(restarted, replay, src.feed, src.assignees)
    assert rows(restarted.read("issues")) == rows(got)

    expected = src.issues
    expected_events = loading.event_table(src.feed, src.dump.select("number"))
    for p in polls:
        batch = src.changes.where(F.col("batch_id") == p)
        # Materialized each step so the expected plan stays small.
        expected = spark.createDataFrame(
            merge.upsert_issues(expected, batch, src.assignees).collect(), expected.schema
        )
        extra = loading.unseen(
            loading.event_table(src.feed, batch.select("number")), expected_events, "event_id"
        )
        expected_events = spark.createDataFrame(
            expected_events.unionByName(extra).collect(), expected_events.schema
        )
    assert rows(got) == rows(expected)
    assert rows(restarted.read("issue_events")) == rows(expected_events)


def test_poll_out_of_order_is_refused(spark, src):
    store = fresh_store(spark, src, "test-order")
    polls = sorted(r[0] for r in src.changes.select("batch_id").distinct().collect())
    change_feed.apply_polls(store, src.changes.where(F.col("batch_id") == polls[1]), src.feed, src.assignees)
    with pytest.raises(change_feed.PollOrderError):
        change_feed.apply_polls(
            store, src.changes.where(F.col("batch_id") == polls[0]), src.feed, src.assignees
        )


def made_up_polls(spark, n):
    """Polls 1 to ``n``: each closes one issue, reopens the one before, adds a new one and has a stale version."""
    polls = [change_rows(spark, [
        (i, "closed", "ann", ts(2, i), ts(2, i)), (i - 1, "open", None, ts(2, i), None),
        (100 + i, "open", "bob", ts(2, i), None), (i, "stale", "bob", ts(1, 1), None)], batch_id=i) for i in range(1, n + 1)]
    return functools.reduce(DataFrame.unionByName, polls)


def store_with_issues(spark, label):
    store = TableStore.fresh(spark, label)
    store.write_version("issues", issues(spark, [(i, "old", "open", None, None, ts(1, 5), None) for i in range(40)]))
    return store


def test_each_poll_has_its_version_and_counts(spark, src):
    store, polls = store_with_issues(spark, "test-in-turn"), made_up_polls(spark, 5)
    members = assignees(spark, [(1, "ann", 1), (2, "bob", 1)])
    change_feed.apply_polls(store, polls, src.feed, members, change_feed.record_state_counts)
    want = store.read("issues", 1)
    for poll in range(1, 6):
        merged = merge.upsert_issues(want, polls.where(F.col("batch_id") == poll), members)
        want = spark.createDataFrame(merged.collect(), want.schema)
        assert rows(store.read("issues", 1 + poll)) == rows(want)
        assert rows(store.read("state_counts", poll)) == rows(change_feed.count_states(want))
    assert store.current_version("issues") == 6 and store.current_version("state_counts") == 5


def test_polls_that_come_at_once_are_merged_in_one_pass(spark, src):
    jobs = []
    for n in (3, 15):
        store, polls = store_with_issues(spark, f"test-one-pass-{n}"), made_up_polls(spark, n).localCheckpoint()
        spark.sparkContext.setJobGroup(store.root, "merging")
        try:
            change_feed.apply_polls(store, polls, src.feed, src.assignees)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.root)))
    assert 0 < jobs[1] < jobs[0] + 12


@pytest.fixture(scope="module")
def feed_chunks(small_dir):
    """The feed split by fetch time into three files; the middle one is delivered twice."""
    feed = pq.read_table(f"{small_dir}/issue_event_feed.parquet").sort_by("fetched_at")
    third = feed.num_rows // 3
    return [feed.slice(0, third), feed.slice(third, third), feed.slice(2 * third)]


def run_in_two_sessions(spark, chunks, each_factory, label):
    landing = tempfile.mkdtemp(prefix=f"{label}-")
    store = TableStore.fresh(spark, label)
    checkpoint = f"{store.root}/_checkpoint"
    land(chunks[0], landing, "feed-1")
    land(chunks[1], landing, "feed-2")
    event_feed.run_event_stream(spark, landing, checkpoint, each_factory(store), max_files_per_trigger=1)
    land(chunks[1], landing, "feed-2-again")
    land(chunks[2], landing, "feed-3")
    restarted = TableStore(spark, store.root)
    event_feed.run_event_stream(spark, landing, checkpoint, each_factory(restarted), max_files_per_trigger=1)
    return restarted


def test_unseen_events_stream(spark, src, feed_chunks):
    store = run_in_two_sessions(
        spark, feed_chunks, lambda s: (lambda b, e: event_feed.add_unseen_events(s, b)), "unseen"
    )
    got = store.read("event_log")
    assert got.count() == got.select("id").distinct().count()
    assert rows(got) == rows(event_feed.earliest_copies(src.feed))


def test_hourly_counts_stream(spark, src, feed_chunks):
    store = run_in_two_sessions(
        spark, feed_chunks, lambda s: (lambda b, e: event_feed.add_hourly_counts(s, b)), "hourly"
    )
    got = store.read("hourly_counts").select("hour", "event", "events")
    want = src.feed.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "event").agg(
        F.countDistinct("id").alias("events")
    )
    assert rows(got) == rows(want)


def test_hourly_counts_replayed_epoch(spark, src):
    store = TableStore.fresh(spark, "hourly-replay")
    event_feed.add_hourly_counts(store, src.feed)
    once = rows(store.read("hourly_counts"))
    event_feed.add_hourly_counts(store, src.feed)
    assert rows(store.read("hourly_counts")) == once


def test_interval_stream_equals_rebuild(spark, src, feed_chunks):
    numbers = src.dump.select("number")
    store = run_in_two_sessions(
        spark, feed_chunks,
        lambda s: (lambda b, e: event_feed.refresh_intervals(s, b, numbers)), "intervals",
    )
    assert rows(store.read("assignments")) == rows(src.assignments)
    assert iv.build_intervals(src.events).count() == store.read("assignments").count()
