"""What to expect of open issues, and which words mark an issue's labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, as_instant, days_between, login
from ..operators import ridge
from ..operators.loading import current_issues
from ..sources import tables
from . import syncing as syncing_sql
from .common import AS_OF, Exports
from .history import source_rows
from .models import label_names

RECENT_WEEKS = 8
WEEKS_AHEAD = 12
KEYWORDS = 20


def open_issue_forecast(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, recent_weeks: int = RECENT_WEEKS, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """Open issues expected at the end of each coming week if issues open and close as in recent weeks."""
    issues = Exports(spark, data_dir).upserted
    now = as_instant(as_of)
    since = as_instant(dt.datetime.fromisoformat(as_of) - dt.timedelta(weeks=recent_weeks))

    def recent(c: str) -> F.Column:
        return (F.col(c) >= since) & (F.col(c) < now)

    def per_week(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, 1)) / F.lit(float(recent_weeks))

    still_open = (F.col("state") == "open") | F.col("closed_on").isNull() | (F.col("closed_on") >= now)
    rates = issues.agg(
        per_week(recent("created_on")).alias("opened_per_week"),
        per_week((F.col("state") != "open") & recent("closed_on")).alias("closed_per_week"),
        F.count(F.when((F.col("created_on") < now) & still_open, 1)).alias("open_now"),
    )
    expected = F.col("open_now") + F.col("week") * (F.col("opened_per_week") - F.col("closed_per_week"))
    return rates.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead)))).select(
        "week",
        F.date_add(as_date(as_of), F.col("week") * 7).alias("week_end"),
        "opened_per_week",
        "closed_per_week",
        F.greatest(F.lit(0.0), expected).alias("expected_open"),
    )


def close_factors(issues: DataFrame) -> DataFrame:
    """``kind``, ``name``, ``issues`` and ``times`` for each label and assignee of raw closed issues, and for the base.

    ``times`` tells by how much 1 + days to close is multiplied for issues with that label or assignee, the others being equal.
    """
    days = (F.unix_micros("closed_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    names = F.array_distinct(F.filter(F.transform("labels", lambda x: x.getField("name")), lambda n: n.isNotNull()))
    labels = F.transform(names, lambda n: F.struct(F.lit("label").alias("kind"), n.alias("name")))
    person = F.when(login("assignee").isNotNull(), F.array(F.struct(F.lit("assignee").alias("kind"), login("assignee").alias("name"))))
    none = F.array().cast("array<struct<kind: string, name: string>>")
    rows = issues.where("state = 'closed' AND closed_at >= created_at").select(
        F.log1p(days).alias("y"), F.array_sort(F.concat(F.coalesce(labels, none), F.coalesce(person, none))).alias("factors"))
    found = ridge.fit(rows, "factors", "y")
    out = found.weights.select("factor.*", F.col("rows").alias("issues"), F.exp("weight").alias("times"))
    base = [("base", None, found.rows)] if found.rows else []
    base = issues.sparkSession.createDataFrame(base, "kind string, name string, issues long")
    return out.unionByName(base.withColumn("times", F.exp(F.lit(found.base))))


def close_time_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer or shorter archived issues took to close with each label and each assignee."""
    spark = Exports(spark, data_dir).spark
    return close_factors(current_issues(tables.issue_archive(spark, data_dir)))


def survival(issues: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per label from issues with ``labels``, ``days`` and whether they ``closed`` after these.

    Issues are first counted per label and day, so the running sums see one row per day however common a label is.
    """
    counts = (
        issues.select(F.explode_outer("labels").alias("label"), "days", "closed")
        .groupBy("label", "days")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("closed"), 1)).alias("closed"))
    )
    by_days = Window.partitionBy("label").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).where("closed > 0")
    # Nobody is left after a day on which all at risk closed, so only a label's last row can be 0.
    all_closed = F.col("closed") == F.col("at_risk")
    step = F.when(all_closed, 0.0).otherwise(F.log1p(-F.col("closed") / F.col("at_risk")))
    upto = F.sum(step).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "label", "days", "at_risk", "closed", F.when(all_closed, 0.0).otherwise(F.exp(upto)).alias("still_open")
    )


def close_survival_curve(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per label, the share of issues still open a number of days after creation, counting open issues fairly."""
    src = Exports(spark, data_dir)
    current = source_rows(src.dump, src.changes, ["state", "created_at", "closed_at", "labels"], keys=("number",))
    closed = F.col("state") == "closed"
    end = F.when(closed, F.col("closed_at")).otherwise(as_instant(as_of))
    return survival(
        current.select(label_names(F.col("labels")).alias("labels"), days_between("created_at", end).alias("days"),
                       closed.alias("closed")).where("days >= 0")
    )


def keywords(issues: DataFrame, top: int = KEYWORDS) -> DataFrame:
    """The ``top`` words of each label by the chi-square statistic, from raw issues (one row per number)."""
    text = F.lower(F.concat_ws(" ", "title", "body"))
    names = F.transform("labels", lambda x: x.getField("name"))
    sets = issues.select(
        F.array_distinct(F.filter(F.split(text, "[ \\t\\r\\n]+"), lambda w: w != "")).alias("words"),
        F.array_distinct(F.filter(names, lambda n: n.isNotNull())).alias("labels"),
    )
    n = issues.agg(F.count(F.lit(1)).cast("double")).scalar()
    labelled = sets.select("words", F.explode("labels").alias("label"))
    per_label = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("of_label"))
    per_word = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("of_word"))
    both = labelled.select("label", F.explode("words").alias("word")).groupBy("label", "word").agg(
        F.count(F.lit(1)).alias("with_label"))
    counted = both.join(per_word, "word").join(per_label, "label").select(
        "label", "word", "with_label", (F.col("of_word") - F.col("with_label")).alias("without_label"),
        F.col("of_label").cast("double").alias("l"), F.col("of_word").cast("double").alias("w"), n.alias("n"))
    apart = F.col("with_label") * F.col("n") - F.col("l") * F.col("w")  # equals a * d - b * c of the fourfold table
    spread = F.col("l") * (F.col("n") - F.col("l")) * F.col("w") * (F.col("n") - F.col("w"))
    scored = counted.withColumn("score", F.when(apart > 0, F.col("n") * apart * apart / spread)).where("score IS NOT NULL")
    best = Window.partitionBy("label").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "label", "rank", "word", "score", "with_label", "without_label")


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that most set archived issues with a label apart from the others, for writing triage rules."""
    return keywords(tables.issue_archive(spark, data_dir).dropDuplicates(["number"]))


# Reference SQL (DuckDB) for the planning reports.
OPEN_ISSUE_FORECAST_SQL = f"""
WITH upserted AS ({syncing_sql.UPSERT_ISSUES_SQL}),
rates AS (
  SELECT count(*) FILTER (WHERE created_on >= TIMESTAMP '2015-03-06' AND created_on < TIMESTAMP '2015-05-01') / 8.0 AS o,
         count(*) FILTER (WHERE state <> 'open' AND closed_on >= TIMESTAMP '2015-03-06'
                          AND closed_on < TIMESTAMP '2015-05-01') / 8.0 AS c,
         count(*) FILTER (WHERE created_on < TIMESTAMP '2015-05-01'
                          AND (state = 'open' OR closed_on IS NULL OR closed_on >= TIMESTAMP '2015-05-01')) AS now
  FROM upserted)
SELECT CAST(w AS INT) AS week, CAST(DATE '2015-05-01' + CAST(7 * w AS INT) AS DATE) AS week_end,
       CAST(o AS DOUBLE) AS opened_per_week, CAST(c AS DOUBLE) AS closed_per_week,
       CAST(greatest(0, now + w * (o - c)) AS DOUBLE) AS expected_open
FROM rates, range(1, 13) AS r(w)
"""

CLOSE_SURVIVAL_CURVE_SQL = """
WITH raw AS (
  SELECT number, updated_at, state, created_at, closed_at, labels, NULL AS batch_id FROM issue_dump
  UNION ALL
  SELECT number, updated_at, state, created_at, closed_at, labels, batch_id FROM issue_changes),
current AS (
  SELECT number, state = 'closed' AS closed,
         date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE),
                   CASE WHEN state = 'closed' THEN CAST(closed_at AT TIME ZONE 'UTC' AS DATE) ELSE DATE '2015-05-01' END) AS days,
         list_filter(list_transform(coalesce(labels, []), lambda x: trim(regexp_replace(lower(x.name), '\\s+', ' ', 'g'))),
                     lambda n: n IS NOT NULL AND n <> '') AS names
  FROM raw QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated_at DESC, batch_id DESC NULLS LAST) = 1),
labelled AS (
  SELECT DISTINCT number, closed, days, unnest(CASE WHEN len(names) = 0 THEN [NULL] ELSE names END) AS label
  FROM current WHERE days >= 0),
steps AS (
  SELECT label, days, count(*) FILTER (WHERE closed) AS closed,
         CAST(sum(count(*)) OVER (PARTITION BY label ORDER BY days DESC) AS BIGINT) AS at_risk
  FROM labelled GROUP BY label, days)
SELECT s.label, s.days, s.at_risk, s.closed,
       (SELECT product(1 - e.closed / e.at_risk) FROM steps e
        WHERE e.label IS NOT DISTINCT FROM s.label AND e.days <= s.days) AS still_open
FROM steps s WHERE s.closed > 0
"""

LABEL_KEYWORDS_SQL = """
WITH issues AS (SELECT * FROM issue_archive QUALIFY row_number() OVER (PARTITION BY number) = 1),
words AS (
  SELECT DISTINCT number, unnest(string_split_regex(lower(concat_ws(' ', title, body)), '[ \\t\\r\\n]+')) AS word FROM issues),
names AS (SELECT DISTINCT number, unnest(list_transform(labels, lambda x: x.name)) AS label FROM issues),
w AS (SELECT word, count(*) AS m FROM words WHERE word <> '' GROUP BY word),
l AS (SELECT label, count(*) AS m FROM names WHERE label IS NOT NULL GROUP BY label),
cells AS (
  SELECT label, word, CAST(count(*) AS DOUBLE) AS a, any_value(l.m) - a AS b, any_value(w.m) - a AS c,
         (SELECT count(*) FROM issues) - a - b - c AS d
  FROM names JOIN words USING (number) JOIN l USING (label) JOIN w USING (word) GROUP BY label, word),
scored AS (
  SELECT *, (a + b + c + d) * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) AS score
  FROM cells WHERE a * d > b * c)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY score DESC, word) AS INT) AS rank, word, score,
       CAST(a AS BIGINT) AS with_label, CAST(c AS BIGINT) AS without_label
FROM scored QUALIFY rank <= 20
"""
