"""Pivots and boards: parts per product, labels per state, open issues per stage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start, normalize_label
from ..operators import loading
from ..operators.pivot import dynamic_pivot as pivot_on_values, quoted
from ..sources import schemas
from ..sources.store import TableStore
from . import syncing as syncing_sql
from .common import Exports


def part_type_pivot(parts: DataFrame) -> DataFrame:
    """Per product, the largest part id of each part type, in ``part_<type>_id`` columns."""
    return pivot_on_values(
        parts.where(F.col("product_id").isNotNull()),
        ["product_id"],
        "part_type",
        "part_id",
        agg=F.max,
        name_template="part_{}_id",
    )


def dynamic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts pivoted per product into one column per part type found in the data."""
    src = Exports(spark, data_dir)
    return part_type_pivot(src.parts)


def product_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many products consist of each combination of part types, written as one sorted text; NULL for no types.

    Types are made distinct before they are joined, so a product with very many parts is a short list.
    """
    parts = Exports(spark, data_dir).parts.where("product_id IS NOT NULL").select("product_id", "part_type").distinct()
    sets = parts.groupBy("product_id").agg(F.expr("listagg(part_type, ',') WITHIN GROUP (ORDER BY part_type)").alias("part_types"))
    return sets.groupBy("part_types").agg(F.count(F.lit(1)).alias("products"))


def insert_values(
    spark: SparkSession, data_dir: str, rows: Iterable[tuple[int, str | None, int]]
) -> DataFrame:
    """Append literal ``(part_id, part_type, product_id)`` rows to a stored copy of the
    parts table; existing rows, repeats included, are kept."""
    src = Exports(spark, data_dir)
    store = TableStore.fresh(src.spark, "insert_values")
    store.write_version("product_parts", src.parts)
    literal = src.spark.createDataFrame(list(rows), schemas.PRODUCT_PARTS)
    return store.append("product_parts", literal)


def stage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open issues grouped by their assignee's workflow stage, numbers ascending."""
    src = Exports(spark, data_dir)
    return open_issues_by_stage(src.upserted, src.assignees, src.stages)


def open_issues_by_stage(issues: DataFrame, assignees: DataFrame, stages: DataFrame) -> DataFrame:
    members = assignees.select(F.col("id").alias("assignee_id"), "stage_id")
    named = stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage"))
    rows = (
        issues.where(F.col("state") == "open")
        .select("number", "assignee_id")
        .join(members, "assignee_id")
        .join(named, "stage_id")
    )
    return rows.groupBy("stage_id", "stage").agg(
        F.sort_array(F.collect_set("number")).alias("issue_numbers")
    )


def stage_load_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open issues per team member with the member's stage, for balancing work."""
    src = Exports(spark, data_dir)
    per_member = (
        src.upserted.where((F.col("state") == "open") & F.col("assignee_id").isNotNull())
        .groupBy("assignee_id")
        .agg(F.count(F.lit(1)).alias("open_issues"))
    )
    members = src.assignees.select(F.col("id").alias("assignee_id"), "name", "stage_id")
    named = src.stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage"))
    return (
        per_member.join(members, "assignee_id", "left")
        .join(named, "stage_id", "left")
        .select("assignee_id", "name", "stage_id", "stage",
                F.col("open_issues").cast("bigint").alias("open_issues"))
    )


def current_labels(dump: DataFrame) -> DataFrame:
    """(number, state, label) for each non-NULL label name of each issue's latest version, once."""
    current = loading.current_issues(dump).select("number", "state", "labels")
    return (
        current.select("number", "state", F.explode("labels").alias("l"))
        .select("number", "state", F.col("l.name").alias("label"))
        .where(F.col("label").isNotNull())
        .distinct()
    )


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues carrying each exact label text, open and closed."""
    src = Exports(spark, data_dir)
    return current_labels(src.dump).groupBy("label").agg(
        F.count(F.when(F.col("state") == "open", F.lit(1))).cast("bigint").alias("open_issues"),
        F.count(F.when(F.col("state") == "closed", F.lit(1))).cast("bigint").alias(
            "closed_issues"
        ),
    )


def label_state_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per issue state, one count column per normalized label found in the data."""
    src = Exports(spark, data_dir)
    labelled = (
        current_labels(src.dump)
        .select("number", "state", normalize_label("label").alias("label"))
        .where(F.col("label") != "")
        .distinct()
    )
    counts = pivot_on_values(
        labelled, ["state"], "label", "number", agg=F.count, name_template="label_{}"
    )
    states = loading.current_issues(src.dump).select("state").distinct()
    label_cols = [c for c in counts.columns if c != "state"]
    joined = states.join(counts, "state", "left")
    return joined.select(
        "state", *[F.coalesce(joined[quoted(c)], F.lit(0)).cast("bigint").alias(c) for c in label_cols]
    )


def label_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized label and calendar month: issues opened and issues closed carrying it.

    Labels are those of each issue's latest version, normalized, each counted
    once per issue. An issue counts as opened in its creation month and, if
    its state is closed, as closed in its close month. Every count is a
    map-side combined aggregation over (label, month).
    """
    src = Exports(spark, data_dir)
    current = loading.current_issues(src.dump).select(
        "number", "state", "created_at", "closed_at", F.explode("labels").alias("l")
    )
    labelled = (
        current.select(
            "number", "state", "created_at", "closed_at",
            normalize_label(F.col("l").getField("name")).alias("label"),
        )
        .where(F.col("label").isNotNull() & (F.col("label") != ""))
        .distinct()
    )
    opened = labelled.select(
        "label", month_start("created_at").alias("month"),
        F.lit(1).alias("opened"), F.lit(0).alias("closed"),
    )
    closed = labelled.where((F.col("state") == "closed") & F.col("closed_at").isNotNull()).select(
        "label", month_start("closed_at").alias("month"),
        F.lit(0).alias("opened"), F.lit(1).alias("closed"),
    )
    return opened.unionByName(closed).groupBy("label", "month").agg(
        F.sum("opened").cast("bigint").alias("opened"),
        F.sum("closed").cast("bigint").alias("closed"),
    )


# Reference SQL (DuckDB) for the boards and label reports.
PRODUCT_PART_SETS_SQL = """
SELECT part_types, count(*) AS products
FROM (SELECT string_agg(DISTINCT part_type, ',' ORDER BY part_type) AS part_types
      FROM product_parts WHERE product_id IS NOT NULL GROUP BY product_id)
GROUP BY part_types
"""

STAGE_BOARD_SQL = f"""
WITH upserted AS ({syncing_sql.UPSERT_ISSUES_SQL})
SELECT st.id AS stage_id, st.name AS stage, list_sort(list_distinct(list(u.number))) AS issue_numbers
FROM upserted u
JOIN assignees a ON a.id = u.assignee_id
JOIN stages st ON st.id = a.stage_id
WHERE u.state = 'open'
GROUP BY st.id, st.name
"""

STAGE_LOAD_BY_PERSON_SQL = f"""
WITH upserted AS ({syncing_sql.UPSERT_ISSUES_SQL})
SELECT u.assignee_id, a.name, a.stage_id, st.name AS stage, CAST(count(*) AS BIGINT) AS open_issues
FROM upserted u
LEFT JOIN assignees a ON a.id = u.assignee_id
LEFT JOIN stages st ON st.id = a.stage_id
WHERE u.state = 'open' AND u.assignee_id IS NOT NULL
GROUP BY u.assignee_id, a.name, a.stage_id, st.name
"""

_CURRENT_LABELS = """
current_labels AS (
  SELECT DISTINCT d.number, d.state, l.name AS label
  FROM (SELECT * FROM issue_dump
        QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) = 1) d,
       unnest(d.labels) AS t(l)
  WHERE l.name IS NOT NULL)
"""

LABEL_USAGE_SQL = f"""
WITH {_CURRENT_LABELS}
SELECT label,
       CAST(count(*) FILTER (WHERE state = 'open') AS BIGINT) AS open_issues,
       CAST(count(*) FILTER (WHERE state = 'closed') AS BIGINT) AS closed_issues
FROM current_labels GROUP BY label
"""

INSERT_VALUES_SQL = """
SELECT part_id, part_type, product_id FROM product_parts
UNION ALL
SELECT * FROM (VALUES (1, 'A', 1), (2, 'B', 1), (3, 'A', 2), (4, 'B', 2), (5, 'A', 3), (6, 'B', 3))
"""

LABEL_TRENDS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY updated_at DESC) AS rn
                 FROM issue_dump) WHERE rn = 1),
labelled AS (
  SELECT DISTINCT number, state, created_at AT TIME ZONE 'UTC' AS created_on,
         closed_at AT TIME ZONE 'UTC' AS closed_on,
         regexp_replace(lower(trim(t.l.name)), '\\s+', ' ', 'g') AS label
  FROM cur, unnest(cur.labels) AS t(l)
  WHERE t.l.name IS NOT NULL),
moves AS (
  SELECT label, CAST(date_trunc('month', created_on) AS DATE) AS month, 1 AS opened, 0 AS closed
  FROM labelled WHERE label <> ''
  UNION ALL
  SELECT label, CAST(date_trunc('month', closed_on) AS DATE), 0, 1
  FROM labelled WHERE label <> '' AND state = 'closed' AND closed_on IS NOT NULL)
SELECT label, month, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed
FROM moves GROUP BY label, month
"""
