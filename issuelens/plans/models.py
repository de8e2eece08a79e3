"""Learned predictions over the issue history, trained and scored with Spark ML.

* ``bug_label_classifier``: from the title and body of labelled issues,
  the probability that an unlabelled issue is a bug.
* ``close_time_predictor``: from labels, author, assignee, early history
  and age, the days each open issue still needs at its current age.
* ``assignee_recommender``: team members ranked for each unassigned open
  issue by how often they held issues with the same labels.

All features are built with DataFrame functions and hashed, so no
vocabulary or category table is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, normalize_label
from ..operators import loading
from ..operators.sequence import time_bucket
from .common import AS_OF, Exports

TEXT_FEATURES = 1 << 18
CATEGORY_FEATURES = 1 << 14
EARLY_DAYS = 7
# Ages (days) at which closed issues are observed for training the close-time model.
OBSERVED_AGES = [0, 7, 30, 90, 180, 365, 730]
SEED = 42
RECOMMENDATIONS = 3


def label_names(labels: F.Column) -> F.Column:
    """Normalized, non-empty label names of a raw label list (empty array when none)."""
    names = F.transform(F.coalesce(labels, F.array()), lambda l: normalize_label(l.getField("name")))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))


def text_tokens(*cols: str) -> F.Column:
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bug_training_rows(dump: DataFrame) -> DataFrame:
    """Current issues with their text tokens, label names and a bug flag."""
    current = loading.current_issues(dump)
    return current.select(
        "number",
        text_tokens("title", "body").alias("tokens"),
        label_names(F.col("labels")).alias("names"),
    ).withColumn("is_bug", F.array_contains("names", "bug").cast("double"))


def bug_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="is_bug", maxIter=25, regParam=0.01),
        ]
    )


def bug_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current issue without labels: probability of being a bug, and the call."""
    src = Exports(spark, data_dir)
    rows = bug_training_rows(src.dump)
    labelled = rows.where(F.size("names") > 0)
    model = bug_pipeline().fit(labelled)
    scored = model.transform(rows.where(F.size("names") == 0))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "number",
        probability.alias("bug_probability"),
        (probability >= 0.5).alias("predicted_bug"),
    )


def close_features(issues: DataFrame, events: DataFrame, dump: DataFrame) -> DataFrame:
    """Per stored issue: hashed labels, author and assignee, and its first week's activity."""
    names = loading.current_issues(dump).select("number", label_names(F.col("labels")).alias("names"))
    created = issues.select("number", "created_on")
    early = (
        events.alias("e")
        .join(created.select(F.col("number").alias("issue_number"), F.col("created_on").alias("_c")),
              "issue_number")
        .where(F.col("e.created_on") < F.col("_c") + F.expr(f"interval {EARLY_DAYS} days"))
        .select(F.col("issue_number").alias("number"), "event_type", "actor", time_bucket("e.created_on").alias("day"))
        .repartition("number", "day")  # spreads the busiest issue over tasks
        .groupBy("number", "actor")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("event_type") == "assigned", 1)).alias("assigns"))
        .groupBy("number")
        .agg(
            F.sum("n").cast("double").alias("early_events"),
            F.sum("assigns").cast("double").alias("early_assigns"),
            F.count("actor").cast("double").alias("early_actors"),
        )
    )
    categories = F.concat(
        F.transform("names", lambda n: F.concat(F.lit("label:"), n)),
        F.array(
            F.concat(F.lit("user:"), F.coalesce("user", F.lit("?"))),
            F.concat(F.lit("assignee:"), F.coalesce("assignee_name", F.lit("?"))),
        ),
    )
    return (
        issues.join(names, "number", "left")
        .join(early, "number", "left")
        .select(
            "number",
            "state",
            "created_on",
            "closed_on",
            categories.alias("categories"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["early_events", "early_assigns", "early_actors"]],
        )
    )


def close_training_rows(rows: DataFrame) -> DataFrame:
    """Closed issues seen at each of :data:`OBSERVED_AGES` while still open.

    The target is ``log1p`` of the days still to go at that age, so the model
    learns how long an issue that is already ``age`` days old still needs;
    every closed issue adds at most ``len(OBSERVED_AGES)`` rows.
    """
    total = F.greatest(
        F.lit(0.0), (F.unix_seconds("closed_on") - F.unix_seconds("created_on")) / 86400.0
    )
    ages = F.array(*[F.lit(float(a)) for a in OBSERVED_AGES])
    return (
        rows.where((F.col("state") == "closed") & F.col("closed_on").isNotNull())
        .withColumn("_total", total)
        .withColumn("age", F.explode(ages))
        .where((F.col("age") == 0.0) | (F.col("age") < F.col("_total")))
        .withColumn("log_days", F.log1p(F.col("_total") - F.col("age")))
        .drop("_total")
        .withColumns(known_activity())
    )


def known_activity() -> dict[str, Column]:
    """The first week's activity counts, only for issues observed after that week."""
    names = ["early_events", "early_assigns", "early_actors"]
    return {c: F.when(F.col("age") >= EARLY_DAYS, F.col(c)).otherwise(0.0) for c in names}


def close_time_pipeline() -> Pipeline:
    """Boosted trees over the age, the early activity and what all categories together say.

    Trees hold and search every feature of every row, present or not. So a linear model, whose cost
    depends only on the categories that a row has, first weighs the thousands of categories into one number.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol="categories", outputCol="cats", numFeatures=CATEGORY_FEATURES),
            LinearRegression(
                featuresCol="cats", labelCol="log_days", predictionCol="by_category", solver="l-bfgs", maxIter=50, regParam=0.01),
            VectorAssembler(
                inputCols=["by_category", "age", "early_events", "early_assigns", "early_actors"],
                outputCol="features",
            ),
            GBTRegressor(featuresCol="features", labelCol="log_days", maxIter=15, maxDepth=4, seed=SEED),
        ]
    )


def close_time_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open issue: predicted days still to go at ``AS_OF`` and predicted total days."""
    src = Exports(spark, data_dir)
    rows = close_features(src.issues, src.events, src.dump)
    model = close_time_pipeline().fit(close_training_rows(rows).checkpoint())
    age = F.greatest(
        F.lit(0.0),
        (F.unix_seconds(as_date(AS_OF).cast("timestamp")) - F.unix_seconds("created_on")) / 86400.0,
    )
    open_rows = rows.where(F.col("state") == "open").withColumn("age", age).withColumns(known_activity())
    remaining = F.greatest(F.lit(0.0), F.expm1(F.col("prediction")))
    return model.transform(open_rows).select(
        "number",
        (F.col("age") + remaining).alias("predicted_days_to_close"),
        remaining.alias("predicted_days_remaining"),
    )


def assignee_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top team members for each unassigned open issue, scored by label affinity.

    A member's affinity to a label is their share of all intervals held on issues with that label. Their share
    of all intervals is added, so issues without labels still get the most active members.
    """
    src = Exports(spark, data_dir)
    names = loading.current_issues(src.dump).select("number", label_names(F.col("labels")).alias("names"))
    team = (
        src.assignees.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("id").alias("assignee_id"))
        .withColumnRenamed("name", "login")
    )
    # Intervals are counted per (issue, member) first, so the busiest issue is one row per member.
    held = (
        src.assignments.groupBy(F.col("issue_number").alias("number"), F.col("assignee").alias("login"))
        .agg(F.count(F.lit(1)).alias("times"))
        .join(team, "login")
    )
    wanted = src.issues.where((F.col("state") == "open") & F.col("assignee_name").isNull()).select("number")
    return recommended(held, names, wanted)


def recommended(held: DataFrame, names: DataFrame, wanted: DataFrame, top: int = RECOMMENDATIONS) -> DataFrame:
    """The ``top`` members for each issue in ``wanted``.

    ``held`` has how many ``times`` each member (``assignee_id``, ``login``) held each issue ``number``, and ``names``
    the issues' labels. A member who shares no label with an issue scores their overall share there, so of those
    only the overall ``top`` can be among its best. These few are added to every issue as a literal.
    """
    member = ["assignee_id", "login"]
    total = held.agg(F.sum("times")).scalar()
    overall = held.groupBy(*member).agg((F.sum("times") / total).alias("share"))
    leaders = overall.orderBy(F.col("share").desc(), "assignee_id").limit(top).collect()

    labelled = held.join(names, "number").select(*member, "times", F.explode("names").alias("label"))
    per_member = labelled.groupBy("label", *member).agg(F.sum("times").alias("n"))
    per_label = labelled.groupBy("label").agg(F.sum("times").alias("total"))
    affinity = per_member.join(per_label, "label").join(overall, member).select(
        "label", *member, "share", (F.col("n") / F.col("total")).alias("affinity"))
    matched = wanted.join(names, "number").select("number", F.explode("names").alias("label")).join(affinity, "label")
    anyone = F.array(*[
        F.struct(F.lit(r.assignee_id).alias("assignee_id"), F.lit(r.login).alias("login"), F.lit(r.share).alias("share"))
        for r in leaders
    ])
    candidates = matched.select("number", *member, "share", "affinity")
    if leaders:
        candidates = candidates.unionByName(
            wanted.select("number", F.explode(anyone).alias("m")).select("number", "m.*", F.lit(0.0).alias("affinity")))
    scores = candidates.groupBy("number", *member).agg((F.max("share") + F.sum("affinity")).alias("score"))
    w = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("assignee_id"))
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("number", "rank", "assignee_id", "login", "score")
    )
