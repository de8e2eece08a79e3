"""Streams that are split, stopped or started anew end up where an uninterrupted run does; long chains settle."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuelens.functions.columns import normalize_label, seconds_between
from issuelens.operators import graph
from issuelens.operators.pivot import dynamic_pivot
from issuelens.plans.common import Exports
from issuelens.plans.loading import store_issues
from issuelens.sources.store import TableStore
from issuelens.streaming import change_feed, event_feed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_poll_in_two_micro_batches_is_applied_whole(spark, small_dir):
    src = Exports(spark, small_dir)
    stores = [TableStore.fresh(spark, f"split-{i}") for i in range(2)]
    for store in stores:
        store_issues(store, src.issues)
    polls = src.changes.where("batch_id <= 3")
    late = (F.col("batch_id") == 3) & (F.col("number") % 2 == 0)
    change_feed.apply_polls(stores[0], polls, src.feed, src.assignees)
    change_feed.apply_polls(stores[1], polls.where(~late), src.feed, src.assignees)
    change_feed.apply_polls(stores[1], polls.where(late), src.feed, src.assignees)
    for table in ("issues", "issue_events"):
        assert rows(stores[0].read(table)) == rows(stores[1].read(table))


def test_a_stop_between_the_initial_loads_is_made_good(spark, small_dir):
    src = Exports(spark, small_dir)
    store = TableStore.fresh(spark, "half-started")
    store_issues(store, src.issues)
    change_feed.start_store(TableStore(spark, store.root), src)
    assert rows(TableStore(spark, store.root).read("issue_events")) == rows(src.events)


def test_counts_survive_a_new_stream_and_a_stop_before_counting(spark, small_dir):
    feed = Exports(spark, small_dir).feed
    store = TableStore.fresh(spark, "counts")
    event_feed.add_hourly_counts(store, feed.where("id % 3 = 0"))
    # Stored, but the run stopped before they were counted.
    half = feed.where("id % 3 = 1").select("id", F.date_trunc("hour", "created_at").alias("hour"), "event").dropDuplicates(["id"])
    store.append("seen_events", half.withColumn("fold", F.lit(2).cast("bigint")))
    event_feed.add_hourly_counts(TableStore(spark, store.root), feed)
    want = feed.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "event").agg(F.countDistinct("id").alias("events"))
    assert rows(store_counts(spark, store)) == rows(want)


def store_counts(spark, store):
    return TableStore(spark, store.root).read("hourly_counts").select("hour", "event", "events")


def test_intervals_follow_the_copy_fetched_last(spark, data_root):
    src = Exports(spark, f"{data_root}/sf0.001")
    # The same events fetched again, with another person assigned in some.
    changed = src.feed.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 400 days")).withColumn(
        "assignee", F.when((F.col("id") % 5 == 0) & F.col("assignee").isNotNull(), F.struct(F.lit("someone").alias("login"))).otherwise(F.col("assignee")))
    store = TableStore.fresh(spark, "refetched")
    numbers = src.dump.select("number")
    for batch in (src.feed, changed.select(src.feed.columns), src.feed):
        event_feed.refresh_intervals(store, batch, numbers)
    want = Exports(spark, src.data_dir)
    want.__dict__["feed"] = src.feed.unionByName(changed)
    assert rows(store.read("assignments")) == rows(want.assignments)
    assert store.read("assignments").where("assignee = 'someone'").count() > 0


def test_a_chain_longer_than_any_number_of_rounds_is_one_component(spark):
    links = spark.range(700).select(F.explode(F.array("id", F.col("id") + 1)).alias("person"), F.col("id").alias("issue"))
    found = graph.linked_by(links, "person", "issue").collect()
    assert len(found) == 701 and {(r.component, r.component_size) for r in found} == {(0, 701)}


def test_small_column_rules(spark):
    row = spark.sql("SELECT '\t Needs \n review ' AS label, timestamp'2015-01-01 00:00:00.9' AS a, timestamp'2015-01-01 00:00:02.1' AS b").select(
        normalize_label("label"), seconds_between("a", "b"), seconds_between("b", "a")).first()
    assert tuple(row) == ("needs review", 1, -1)


def test_pivot_names_with_back_quotes(spark):
    wide = dynamic_pivot(spark.createDataFrame([(1, "a`b", 2)], "k int, p string, v int"), ["k"], "p", "v")
    assert wide.columns == ["k", "a`b"] and tuple(wide.first()) == (1, 2)
