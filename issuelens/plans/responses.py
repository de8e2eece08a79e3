"""Loading issues and events from saved answers of the tracker's API.

An answer is loaded whole or set aside whole. It is good if its payload is a JSON array of objects that all have
the required fields with the right types. Payloads are parsed to variants, so a number where text belongs is seen as
such instead of being converted. Optional fields of a wrong type count as missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_instant
from ..operators import loading
from ..operators.normalize import flatten_events, unnest_issues
from ..operators.rows import first_per_key
from ..session import prepare
from ..sources import tables
from ..sources.store import TableStore

# Required fields by kind of answer: whole numbers, texts, instants.
REQUIRED = {
    "issues": (["number"], ["state", "title"], ["created_at", "updated_at"]),
    "events": (["id"], ["event"], ["created_at"]),
}


def field(item: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(item, f"$.{path}", kind)


def instant(item: Column, name: str) -> Column:
    return parse_instant(field(item, name))


def _has_required(kind: str) -> Callable[[Column], Column]:
    numbers, texts, instants = REQUIRED[kind]
    types = dict.fromkeys(numbers, "BIGINT") | dict.fromkeys(texts + instants, "STRING")

    def check(item: Column) -> Column:
        found = F.lit(True)
        for name, json_type in types.items():
            found = found & F.coalesce(F.schema_of_variant(field(item, name, "variant")) == json_type, F.lit(False))
        for name in instants:
            found = found & instant(item, name).isNotNull()
        return found
    return check


def judged(responses: DataFrame) -> DataFrame:
    """Answers with their ``items`` (variants) and whether they are ``good``."""
    parsed = responses.withColumn("items", F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>"))
    good = F.lit(False)
    for kind in REQUIRED:
        good = good | ((F.col("kind") == kind) & F.forall("items", _has_required(kind)))
    return parsed.withColumn("good", F.coalesce(good, F.lit(False)))


def _items(answers: DataFrame, kind: str) -> DataFrame:
    return answers.where(F.col("good") & (F.col("kind") == kind)).select(
        "response_id", "fetched_at", "issue_number", F.posexplode("items").alias("place", "item"))


def _account(name: str) -> Column:
    return F.struct(field(F.col("item"), f"{name}.login").alias("login")).alias(name)


def answered_issues(answers: DataFrame) -> DataFrame:
    """Flat issues of good answers, the latest copy of each number."""
    item = F.col("item")
    raw = _items(answers, "issues").select(
        "response_id", "fetched_at", "place",
        field(item, "number", "bigint").alias("number"),
        *[field(item, c).alias(c) for c in ["state", "title", "body"]],
        _account("user"),
        _account("assignee"),
        field(item, "labels", "array<struct<name:string>>").alias("labels"),
        *[instant(item, c).alias(c) for c in ["created_at", "updated_at", "closed_at"]],
    )
    latest = [F.col(c).desc_nulls_last() for c in ["updated_at", "fetched_at", "response_id", "place"]]
    return unnest_issues(first_per_key(raw, ["number"], latest))


def answered_events(answers: DataFrame) -> DataFrame:
    """Flat events of good answers, the latest fetched copy of each id."""
    item = F.col("item")
    raw = _items(answers, "events").select(
        "response_id", "fetched_at", "place", "issue_number",
        field(item, "id", "bigint").alias("id"),
        field(item, "event").alias("event"),
        _account("actor"),
        _account("assignee"),
        instant(item, "created_at").alias("created_at"),
    )
    latest = [F.col(c).desc_nulls_last() for c in ["fetched_at", "response_id", "place"]]
    return flatten_events(first_per_key(raw, ["id"], latest))


def set_aside(answers: DataFrame, columns: list[str]) -> DataFrame:
    """The broken answers, each once, as they were saved."""
    return answers.where(~F.col("good")).select(*columns).dropDuplicates(["response_id"])


def load_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Write the tables ``issues``, ``issue_events`` and ``set_aside``; return issues with their number of events."""
    answers = judged(responses)
    store.write_version("set_aside", set_aside(answers, responses.columns))
    issues = store.write_version("issues", answered_issues(answers))
    events = store.write_version("issue_events", loading.known_issue_events(answered_events(answers), issues))
    counts = events.groupBy(F.col("issue_number").alias("number")).agg(F.count(F.lit(1)).alias("events"))
    return issues.join(counts, "number", "left").withColumn("events", F.coalesce("events", F.lit(0).cast("bigint")))


def load_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load issues and their event histories from saved API answers, setting broken answers aside."""
    store = TableStore.fresh(prepare(spark), "load_api_responses")
    return load_responses(store, tables.api_responses(spark, data_dir))
