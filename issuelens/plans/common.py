"""Inputs shared by the jobs: the exports of one folder and the tables derived from them.

Each property builds a plan; nothing runs until a job writes or returns it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import intervals as iv
from ..operators import loading, merge
from ..sources import tables

# Fixed parameters of the project's standard reports.
AS_OF = "2015-05-01"
SYNC_SINCE = "2015-03-15T00:00:00Z"


class Exports:
    """The exported tables in ``data_dir`` and the stored tables built from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir

    @cached_property
    def dump(self) -> DataFrame:
        return tables.issue_dump(self.spark, self.data_dir)

    @cached_property
    def changes(self) -> DataFrame:
        return tables.issue_changes(self.spark, self.data_dir)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.issue_event_feed(self.spark, self.data_dir)

    @cached_property
    def assignees(self) -> DataFrame:
        return tables.assignees(self.spark, self.data_dir)

    @cached_property
    def stages(self) -> DataFrame:
        return tables.stages(self.spark, self.data_dir)

    @cached_property
    def parts(self) -> DataFrame:
        return tables.product_parts(self.spark, self.data_dir)

    # Derived tables, as the loading jobs would store them.
    @cached_property
    def issues(self) -> DataFrame:
        return loading.issue_table(self.dump, self.assignees)

    @cached_property
    def events(self) -> DataFrame:
        return loading.event_table(self.feed, self.dump.select("number"))

    @cached_property
    def intervals(self) -> DataFrame:
        """Intervals with the id of their ``assigned`` event."""
        return iv.build_intervals(self.events)

    @cached_property
    def assignments(self) -> DataFrame:
        return self.intervals.drop("assign_event_id")

    @cached_property
    def upserted(self) -> DataFrame:
        """The issue table after merging every change poll."""
        return merge.upsert_issues(self.issues, self.changes, self.assignees)

    def roster(self) -> list[str]:
        return iv.default_roster(self.assignees)


def known_numbers(*frames: DataFrame) -> DataFrame:
    """Distinct ``number`` values over several raw issue tables."""
    out = None
    for frame in frames:
        part = frame.select("number")
        out = part if out is None else out.unionByName(part)
    return out.distinct()
