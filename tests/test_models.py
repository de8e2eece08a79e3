"""The learned queries: held-out accuracy and well-formed output."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuelens.plans import models
from issuelens.plans.common import Exports


def held_out_accuracy(rows):
    train, held_out = rows.randomSplit([0.8, 0.2], seed=models.SEED)
    model = models.bug_pipeline().fit(train)
    scored = model.transform(held_out).select("is_bug", "prediction").collect()
    accuracy = sum(r[0] == r[1] for r in scored) / len(scored)
    bugs = sum(r[0] for r in scored) / len(scored)
    return accuracy, max(bugs, 1 - bugs)


def test_bug_classifier_learns_a_text_signal(spark):
    # Made-up issues: bugs mention crashes and errors, the rest ask for features.
    import random

    rnd = random.Random(3)
    filler = ["page", "user", "list", "sync", "date", "button", "value", "form", "screen"]
    rows = []
    for n in range(600):
        bug = n % 2 == 0
        cue = rnd.choice(["crash", "error", "exception", "broken"] if bug else
                         ["feature", "support", "option", "improve"])
        words = rnd.sample(filler, 4) + [cue]
        rnd.shuffle(words)
        rows.append((n, words, float(bug)))
    df = spark.createDataFrame(rows, "number long, tokens array<string>, is_bug double")
    accuracy, majority = held_out_accuracy(df)
    assert accuracy > 0.9 > majority


def test_bug_classifier_on_the_export_is_no_worse_than_majority(spark, medium_dir):
    # The export's invented text carries no bug signal, so only sanity is checked here.
    src = Exports(spark, medium_dir)
    labelled = models.bug_training_rows(src.dump).where(F.size("names") > 0)
    accuracy, majority = held_out_accuracy(labelled)
    assert accuracy >= majority - 0.05


def test_close_time_model_beats_the_mean_on_held_out_issues(spark):
    # Made-up closed issues: "quick" issues close in about 2 days, "slow" ones in about 200.
    import datetime as dt
    import random

    rnd = random.Random(5)
    start = dt.datetime(2014, 1, 1)
    rows = []
    for n in range(400):
        quick = n % 2 == 0
        days = rnd.uniform(1, 3) if quick else rnd.uniform(150, 250)
        created = start + dt.timedelta(days=n)
        rows.append((n, "closed", created, created + dt.timedelta(days=days),
                     ["label:quick" if quick else "label:slow", f"user:u{n % 7}"], 0.0, 0.0, 0.0))
    df = spark.createDataFrame(
        rows,
        "number long, state string, created_on timestamp, closed_on timestamp, "
        "categories array<string>, early_events double, early_assigns double, early_actors double",
    )
    train, held_out = df.randomSplit([0.75, 0.25], seed=models.SEED)
    model = models.close_time_pipeline().fit(models.close_training_rows(train))
    scored = model.transform(models.close_training_rows(held_out).where(F.col("age") == 0.0))
    pairs = [(r["log_days"], r["prediction"]) for r in scored.collect()]
    mean = sum(t for t, _ in pairs) / len(pairs)
    model_error = sum(abs(t - p) for t, p in pairs) / len(pairs)
    mean_error = sum(abs(t - mean) for t, _ in pairs) / len(pairs)
    assert model_error < 0.25 * mean_error
    assert model.stages[-1].numFeatures < 10  # trees would hold thousands of categories for every row


def test_bug_classifier_scores_unlabelled_issues(spark, small_dir):
    got = models.bug_label_classifier(spark, small_dir).collect()
    src = Exports(spark, small_dir)
    unlabelled = models.bug_training_rows(src.dump).where(F.size("names") == 0).count()
    assert len(got) == unlabelled
    assert all(0.0 <= r["bug_probability"] <= 1.0 for r in got)


def test_close_time_predictor_covers_open_issues(spark, small_dir):
    got = models.close_time_predictor(spark, small_dir).collect()
    src = Exports(spark, small_dir)
    assert {r["number"] for r in got} == {
        r[0] for r in src.issues.where(F.col("state") == "open").select("number").collect()
    }
    assert all(r["predicted_days_remaining"] >= 0 for r in got)
    assert all(r["predicted_days_to_close"] >= r["predicted_days_remaining"] for r in got)
    assert any(r["predicted_days_remaining"] > 0 for r in got)


def test_recommender_suggests_team_members(spark, small_dir):
    got = models.assignee_recommender(spark, small_dir).collect()
    src = Exports(spark, small_dir)
    team = {r[0] for r in src.assignees.select("id").collect()}
    wanted = {
        r[0]
        for r in src.issues.where((F.col("state") == "open") & F.col("assignee_name").isNull())
        .select("number").collect()
    }
    assert got and {r["number"] for r in got} <= wanted
    assert all(r["assignee_id"] in team for r in got)
    per_issue = {}
    for r in got:
        per_issue.setdefault(r["number"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per_issue.values())
