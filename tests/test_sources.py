"""JSON exports of the tracker's API read back into the same rows as the Parquet exports."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from issuelens.sources import tables


def _json_value(value):
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: _json_value(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_json_value(v) for v in value]
    return value


def _rows(df):
    return sorted((json.dumps(_json_value(r.asDict()), sort_keys=True) for r in df.collect()))


def test_issue_pages_round_trip(spark, small_dir):
    dump = tables.issue_dump(spark, small_dir)
    issues = [_json_value(r.asDict()) for r in dump.collect()]
    folder = tempfile.mkdtemp(prefix="issue-pages-")
    for page, start in enumerate(range(0, len(issues), 30)):
        with open(os.path.join(folder, f"page-{page:04d}.json"), "w", encoding="utf-8") as out:
            json.dump(issues[start:start + 30], out, ensure_ascii=False, indent=1)
    got = tables.read_issue_pages(spark, folder)
    assert got.count() == dump.count()
    assert _rows(got) == _rows(dump)


def test_issue_pages_with_odd_rows(spark):
    # Made-up page: deleted author, no labels, a NULL label name, CR LF body, non-Latin title.
    page = [
        {"number": 1, "state": "open", "title": "  Absturz beim Start — 漢字 ", "body": "line 1\r\nline 2",
         "user": None, "assignee": {"login": "ann"}, "labels": [{"name": "Bug "}, {"name": None}],
         "created_at": "2015-01-02T03:04:05Z", "updated_at": "2015-01-03T00:00:00Z", "closed_at": None},
        {"number": 2, "state": "closed", "title": "", "body": None, "user": {"login": "bo"},
         "assignee": None, "labels": [], "created_at": "2015-02-01T00:00:00Z",
         "updated_at": "2015-02-02T00:00:00Z", "closed_at": "2015-02-02T00:00:00Z"},
    ]
    folder = tempfile.mkdtemp(prefix="odd-page-")
    with open(os.path.join(folder, "page.json"), "w", encoding="utf-8") as out:
        json.dump(page, out, ensure_ascii=False)
    got = {r["number"]: r for r in tables.read_issue_pages(spark, folder).collect()}
    assert got[1]["title"] == "  Absturz beim Start — 漢字 "
    assert got[1]["body"] == "line 1\r\nline 2"
    assert got[1]["user"] is None and got[1]["assignee"]["login"] == "ann"
    assert [label["name"] for label in got[1]["labels"]] == ["Bug ", None]
    assert got[1]["created_at"] == dt.datetime(2015, 1, 2, 3, 4, 5)
    assert got[2]["labels"] == [] and got[2]["body"] is None and got[2]["closed_at"] is not None


def test_event_histories_round_trip(spark, small_dir):
    feed = tables.issue_event_feed(spark, small_dir)
    by_issue: dict[int, list] = {}
    for r in feed.drop("fetched_at").collect():
        event = _json_value(r.asDict())
        by_issue.setdefault(event.pop("issue_number"), []).append(event)
    folder = tempfile.mkdtemp(prefix="histories-")
    with open(os.path.join(folder, "histories.jsonl"), "w", encoding="utf-8") as out:
        for number, events in by_issue.items():
            out.write(json.dumps({"issue_number": number, "events": events}, ensure_ascii=False) + "\n")
    got = tables.read_event_histories(spark, folder)
    want = feed.select("id", "issue_number", "event", "actor", "assignee", "created_at", "issue")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
    assert got.where(F.col("issue").isNotNull() & (F.col("issue.number") != F.col("issue_number"))).count() == 0
