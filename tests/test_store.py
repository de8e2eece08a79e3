"""Versioned snapshots and reruns of the loading jobs."""

from __future__ import annotations

from issuelens.plans.common import Exports
from issuelens.plans.loading import rebuild_report, store_issues
from issuelens.sources import schemas
from issuelens.sources.store import TableStore


def test_versions_stay_readable(spark):
    store = TableStore.fresh(spark, "test-versions")
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k long, v string")
    store.write_version("t", first)
    store.write_version("t", second)
    assert store.current_version("t") == 2
    assert sorted(map(tuple, store.read("t", version=1).collect())) == [(1, "a")]
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "b"), (2, "c")]
    reopened = TableStore(spark, store.root)
    assert reopened.current_version("t") == 2


def test_append_adds_files_to_current_version(spark):
    store = TableStore.fresh(spark, "test-append")
    store.append("log", spark.createDataFrame([(1,)], "k long"))
    store.append("log", spark.createDataFrame([(2,)], "k long"))
    assert sorted(r[0] for r in store.read("log").collect()) == [1, 2]
    assert store.current_version("log") == 1


def test_create_keeps_an_existing_table_unless_replaced(spark):
    store = TableStore.fresh(spark, "test-create")
    created = store.create("t", schemas.ASSIGNEES)
    assert created.count() == 0 and created.schema == schemas.ASSIGNEES
    store.append("t", spark.createDataFrame([(1, "ann", 2)], schemas.ASSIGNEES))
    assert store.create("t", schemas.ASSIGNEES).count() == 1
    assert store.create("t", schemas.ASSIGNEES, replace=True).count() == 0
    assert store.read("t", version=1).count() == 1


def test_loading_twice_changes_nothing(spark, small_dir):
    src = Exports(spark, small_dir)
    store = TableStore.fresh(spark, "test-reload")
    once = sorted(map(tuple, store_issues(store, src.issues).collect()))
    twice = sorted(map(tuple, store_issues(store, src.issues).collect()))
    assert once == twice
    assert len(once) == src.dump.select("number").distinct().count()


def test_rebuild_rerun_over_own_output(spark, small_dir):
    src = Exports(spark, small_dir)
    store = TableStore.fresh(spark, "test-rebuild")
    first = [tuple(r) for r in rebuild_report(store, src).collect()]
    events_before = store.read("issue_events").count()
    second = [tuple(r) for r in rebuild_report(store, src).collect()]
    assert first == second
    assert store.read("issue_events").count() == events_before
    numbers = [r[0] for r in first]
    assert numbers == sorted(numbers, reverse=True)


def test_a_version_of_changes_holds_only_the_changed_rows(spark):
    store = TableStore.fresh(spark, "test_changes")
    store.write_version("t", spark.range(1000).selectExpr("id", "'old' AS v"))
    store.write_changes("t", spark.createDataFrame([(3, "new"), (1000, "new")], "id long, v string"), "id")
    now = store.write_changes("t", spark.createDataFrame([(3, None)], "id long, v string"), "id")
    assert now.count() == 1001 and now.where("v = 'new' OR v IS NULL").orderBy("id").collect() == [(3, None), (1000, "new")]
    assert spark.read.parquet(store._versions("t")[-1][1]).count() == 1
    assert store.read("t", 1).where("v = 'old'").count() == 1000
    assert [r.v for r in store.read("t", 2, only=spark.range(3, 4)).collect()] == ["new"]
    assert TableStore(spark, store.root).append("t", spark.createDataFrame([(2000, "more")], "id long, v string")).count() == 1002
