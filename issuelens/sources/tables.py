"""Readers for the exported tables and for JSON exports of the tracker's API.

Every reader takes the folder it reads from as an argument and applies a
declared schema, so scans prune columns and push filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

EXPORT_SCHEMAS = {
    "issue_dump": schemas.ISSUE_DUMP,
    "issue_changes": schemas.ISSUE_CHANGES,
    "issue_event_feed": schemas.ISSUE_EVENT_FEED,
    "assignees": schemas.ASSIGNEES,
    "stages": schemas.STAGES,
    "product_parts": schemas.PRODUCT_PARTS,
    "issue_archive": schemas.RAW_ISSUE,
    "api_responses": schemas.API_RESPONSES,
}


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def export_glob(data_dir: str, name: str) -> str:
    """A glob naming one exported file, for file-stream sources (which list folders or globs)."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported Parquet table, read with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(data_dir, name))


def issue_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "issue_dump")


def issue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "issue_changes")


def issue_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "issue_event_feed")


def assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "assignees")


def stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "stages")


def product_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "product_parts")


def issue_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "issue_archive")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "api_responses")


def read_issue_pages(spark: SparkSession, path: str) -> DataFrame:
    """Raw issues from JSON files that each hold one array of issues (one API result page); broken ones fail."""
    return spark.read.schema(schemas.RAW_ISSUE).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_event_histories(spark: SparkSession, path: str) -> DataFrame:
    """Raw events from JSON lines of ``{"issue_number": n, "events": [...]}``.

    Returns one row per event with the fetched issue's number beside it, in the
    shape of the event feed (without ``fetched_at``).
    """
    lines = spark.read.schema(schemas.HISTORY_LINE).option("mode", "FAILFAST").json(path)
    return lines.select("issue_number", F.explode("events").alias("e")).select(
        F.col("e.id").alias("id"),
        "issue_number",
        F.col("e.event").alias("event"),
        F.col("e.actor").alias("actor"),
        F.col("e.assignee").alias("assignee"),
        F.col("e.created_at").alias("created_at"),
        F.col("e.issue").alias("issue"),
    )
