"""Results do not depend on input order, partition count or shuffle width."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuelens.operators import intervals as iv
from issuelens.operators import loading, merge
from issuelens.plans.common import AS_OF, Exports


def _run(src, feed, dump, changes):
    issues = loading.issue_table(dump, src.assignees)
    events = loading.event_table(feed, dump.select("number"))
    intervals = iv.build_intervals(events)
    report = iv.time_assigned_report(intervals.drop("assign_event_id"), issues, src.roster(), AS_OF)
    upserted = merge.upsert_issues(issues, changes, src.assignees)
    return (
        sorted(map(tuple, intervals.collect())),
        [tuple(r) for r in report.collect()],
        sorted(map(tuple, upserted.collect())),
    )


def test_partitioning_and_order_do_not_change_results(spark, small_dir):
    src = Exports(spark, small_dir)
    base = _run(src, src.feed, src.dump, src.changes)
    width = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(n + 2))
            got = _run(
                src,
                src.feed.orderBy(F.rand(n)).repartition(n),
                src.dump.orderBy(F.rand(n + 1)).repartition(n),
                src.changes.orderBy(F.rand(n + 2)).repartition(n),
            )
            assert got == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
