"""Saved API answers, the recommender's ranking and the survival estimate on made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import json

from issuelens.plans import models, planning, responses
from issuelens.sources import schemas
from issuelens.sources.store import TableStore

T0 = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)


def issue(number, **other):
    made = {"number": number, "state": "open", "title": "t", "created_at": "2015-03-01T00:00:00Z",
            "updated_at": "2015-03-02T00:00:00Z"}
    return made | other


def event(id, **other):
    return {"id": id, "event": "closed", "created_at": "2015-03-01T00:00:00Z"} | other


def test_broken_answers_are_set_aside_whole(spark):
    # Invented answers; those from 10 on are broken on purpose.
    payloads = [
        (1, "issues", None, json.dumps([issue(1, title="old"), issue(2, labels=[{"name": "ui"}], user={"login": "ann"})])),
        (2, "issues", None, json.dumps([issue(1, title="new", updated_at="2015-03-03T00:00:00Z", extra=[1])])),
        (3, "events", 1, json.dumps([event(7), event(8, actor=None)])),
        (3, "events", 1, json.dumps([event(7), event(8, actor=None)])),
        (4, "events", 99, json.dumps([event(9)])),
        (5, "issues", None, "[]"),
        (10, "issues", None, json.dumps([issue(3), issue("4")])),
        (11, "issues", None, json.dumps([issue(5)])[:-5]),
        (12, "issues", None, json.dumps(issue(6))),
        (13, "events", 1, json.dumps([event(10, created_at="yesterday")])),
        (14, "issues", None, None),
        (15, "issues", None, json.dumps([issue(7, title=5)])),
        (16, "other", None, "[]"),
        (17, "issues", None, "[1]"),
        (17, "issues", None, "[1]"),
    ]
    rows = spark.createDataFrame([(*p, T0) for p in payloads], schemas.API_RESPONSES)
    store = TableStore.fresh(spark, "responses_test")
    got = {r["number"]: r for r in responses.load_responses(store, rows).collect()}
    assert {n: (r["title"], r["events"]) for n, r in got.items()} == {1: ("new", 2), 2: ("t", 0)}
    assert (got[2]["labels"], got[2]["user"], got[2]["body"]) == (" ui", "ann", "")
    assert sorted(r[0] for r in store.read("set_aside").select("response_id").collect()) == list(range(10, 18))


def test_recommender_ranks_by_label_and_overall_share(spark):
    held = spark.createDataFrame(
        [(1, 1, "ann", 6), (2, 2, "bob", 3), (3, 3, "cyd", 1)], "number long, assignee_id long, login string, times long")
    names = spark.createDataFrame([(1, ["ui"]), (2, ["api"]), (3, ["api"]), (8, ["api"]), (9, [])], "number long, names array<string>")
    wanted = spark.createDataFrame([(8,), (9,)], "number long")
    got = models.recommended(held, names, wanted, top=2).orderBy("number", "rank").collect()
    assert [(r["number"], r["login"], round(r["score"], 6)) for r in got] == [
        (8, "bob", 1.05), (8, "ann", 0.6), (9, "ann", 0.6), (9, "bob", 0.3)]


def test_survival_counts_open_issues_as_at_risk(spark):
    rows = spark.createDataFrame(
        [(["a"], 1, True), (["a"], 2, False), (["a"], 3, True), (["a"], 5, True), ([], 4, True), ([], 9, False)],
        "labels array<string>, days long, closed boolean")
    got = {(r["label"], r["days"]): (r["at_risk"], round(r["still_open"], 6)) for r in planning.survival(rows).collect()}
    assert got == {("a", 1): (4, 0.75), ("a", 3): (2, 0.375), ("a", 5): (1, 0.0), (None, 4): (2, 0.5)}
