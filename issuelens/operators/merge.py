"""Merging batches of changed issues into the stored issue table.

All three merges share one plan shape: the stored rows and the incoming
versions are unioned and exchanged once on ``number``; a window over each
number finds the stored ``updated_on`` to drop stale versions, and one
aggregation over the same partitioning folds the surviving versions in
time order. Nothing else is shuffled except the small member lookup, so a
merge costs one pass over the snapshot and the batch.

Folding rules (versions ordered by ``updated_at``, then ``batch_id``; rows
equal in both are copies):

* insert-only columns (title, body, user, assignee name, created_on,
  labels) come from the first version;
* ``state`` and ``updated_on`` come from the last version;
* ``closed_on`` comes from the last version with a close time;
* ``assignee_id`` is the lookup of the last named login, even when the
  lookup finds nobody; with no named login the stored id stays.

Stored rows without surviving versions are unchanged and nothing is deleted.

Merging several polls one after the other comes to the same as merging them at once, if each version is
compared with the newest one that was known before its own poll. :func:`upsert_polls` does that, so
a long list of polls costs one pass. :func:`upserts_in_turn` gives the rows in between, also in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.columns import login, fold_labels
from ..sources import schemas
from .rows import login_ids

STORED_FIELDS = [c for c in schemas.ISSUE_COLUMNS if c != "number"]
FIRST_FIELDS = ["title", "body", "user", "assignee_name", "created_on", "labels"]


def flatten_versions(batch: DataFrame) -> DataFrame:
    """Raw change rows as issue-shaped versions, NULL body kept, with their ``batch_id``."""
    return batch.select(
        "number",
        "state",
        "title",
        "body",
        login("user").alias("user"),
        login("assignee").alias("assignee_name"),
        F.lit(None).cast("bigint").alias("assignee_id"),
        F.col("created_at").alias("created_on"),
        F.col("updated_at").alias("updated_on"),
        F.col("closed_at").alias("closed_on"),
        fold_labels("labels").alias("labels"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def _union(stored: DataFrame, versions: DataFrame) -> DataFrame:
    kept = stored.select(
        "number",
        *STORED_FIELDS,
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(True).alias("_stored"),
    )
    incoming = versions.select("number", *STORED_FIELDS, "batch_id", F.lit(False).alias("_stored"))
    return kept.unionByName(incoming)


def _version_order(condition: Column | None = None) -> Column:
    cond = ~F.col("_stored")
    if condition is not None:
        cond = cond & condition
    return F.when(cond, F.struct("updated_on", "batch_id"))


def _by_turn() -> WindowSpec:
    return Window.partitionBy("number").orderBy(F.coalesce("batch_id", F.lit(-(1 << 62))))


def surviving(stored: DataFrame, versions: DataFrame, stale: str = "drop") -> DataFrame:
    """The stored rows and the versions that pass the test of :func:`summarize` for stale ones."""
    rows = _union(stored, versions)
    if stale == "drop_in_turn":
        known = F.max("updated_on").over(_by_turn().rangeBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("_known", known).where(
            F.col("_stored") | F.col("_known").isNull() | (F.col("updated_on") >= F.col("_known")))
    if stale in ("drop", "mark"):
        w = Window.partitionBy("number")
        rows = rows.withColumn(
            "_stored_updated", F.max(F.when(F.col("_stored"), F.col("updated_on"))).over(w)
        )
        fresh = F.col("_stored_updated").isNull() | (
            F.col("updated_on") >= F.col("_stored_updated")
        )
        if stale == "drop":
            rows = rows.where(F.col("_stored") | fresh)
        else:
            rows = rows.withColumn("_fresh", fresh)
    return rows


def summarize(
    stored: DataFrame, versions: DataFrame, stale: str = "drop", in_turn: bool = False
) -> DataFrame:
    """Per number: the stored row (``_s``, NULL if none) and the folded surviving versions.

    ``stale='drop'`` removes versions older than the stored ``updated_on``;
    ``stale='drop_in_turn'`` those older than what was known before their ``batch_id``;
    ``stale='mark'`` keeps them but folds only fresh ones into ``_last_fresh_state``;
    ``stale='keep'`` applies no test.
    With ``in_turn`` there is a row per number and ``batch_id`` that has surviving versions, which folds those up to it.
    """
    rows = surviving(stored, versions, stale)
    aggs = {
        "_s": F.max(F.when(F.col("_stored"), F.struct(*STORED_FIELDS))),
        "_versions": F.count(F.when(~F.col("_stored"), F.lit(1))),
        "_first": F.min_by(F.struct(*FIRST_FIELDS), _version_order()),
        "_last": F.max_by(F.struct("state", "updated_on", "closed_on"), _version_order()),
        "_last_closed": F.max_by("closed_on", _version_order(F.col("closed_on").isNotNull())),
        "_last_named": F.max_by("assignee_name", _version_order(F.col("assignee_name").isNotNull())),
    }
    if stale == "mark":
        aggs["_last_fresh_state"] = F.max_by("state", _version_order(F.col("_fresh")))
    if in_turn:
        by_turn = _by_turn()
        folded = rows.select(
            "number", "batch_id", F.lead("batch_id").over(by_turn).alias("_next"), *[c.over(by_turn).alias(name) for name, c in aggs.items()])
        # All versions of one poll have the same folded values; the last of them stands for the poll.
        return folded.where(F.col("batch_id").isNotNull() & ~F.col("batch_id").eqNullSafe(F.col("_next"))).drop("_next")
    return rows.groupBy("number").agg(*[c.alias(name) for name, c in aggs.items()])


def member_lookup(assignees: DataFrame) -> DataFrame:
    """Exact login to lowest member id, broadcast when small; build once, reuse per merge."""
    return login_ids(assignees)


def _with_lookup(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    ids = lookup.select(F.col("name").alias("_login"), F.col("id").alias("_looked_up"))
    return summary.join(ids, F.col("_last_named") == F.col("_login"), "left").drop("_login")


def _insert_or(matched: dict[str, Column], inserted: dict[str, Column]) -> list[Column]:
    """Select the stored table's columns: ``matched`` rules for stored numbers, else insert rules."""
    is_stored = F.col("_s").isNotNull()
    out = [F.col("number")]
    for c in STORED_FIELDS:
        out.append(F.when(is_stored, matched[c]).otherwise(inserted[c]).alias(c))
    return out


def _insert_rules() -> dict[str, Column]:
    rules = {c: F.col("_first").getField(c) for c in FIRST_FIELDS}
    rules["state"] = F.col("_last.state")
    rules["updated_on"] = F.col("_last.updated_on")
    rules["closed_on"] = F.col("_last_closed")
    rules["assignee_id"] = F.col("_looked_up")
    return rules


def _kept(c: str) -> Column:
    return F.col("_s").getField(c)


def upsert_polls(stored: DataFrame, polls: DataFrame, assignees: DataFrame) -> DataFrame:
    """What :func:`upsert_issues` gives when applied to each poll in turn, by ``batch_id``."""
    return upsert_issues(stored, polls, assignees, stale="drop_in_turn")


def upserts_in_turn(stored: DataFrame, polls: DataFrame, assignees: DataFrame) -> DataFrame:
    """The issues that each poll changes, as they are after it, with its ``batch_id``."""
    summary = summarize(stored, flatten_versions(polls), "drop_in_turn", in_turn=True)
    return _with_lookup(summary, member_lookup(assignees)).select("batch_id", *_upserted())


def upsert_issues(
    stored: DataFrame,
    batch: DataFrame,
    assignees: DataFrame,
    lookup: DataFrame | None = None,
    stale: str = "drop",
) -> DataFrame:
    """Update stored issues from a batch of raw change rows and insert new numbers.

    ``lookup`` is a prepared :func:`member_lookup`; without it one is built from ``assignees``.
    Columns are folded one by one, so a plan that needs only some of them reads and shuffles no others.
    """
    lookup = lookup if lookup is not None else member_lookup(assignees)
    # The stored row comes before all versions: it is the first if there is one, and the last if no version survives.
    order = F.struct(~F.col("_stored"), "updated_on", "batch_id")
    named = ~F.col("_stored") & F.col("assignee_name").isNotNull()
    folded = surviving(stored, flatten_versions(batch), stale).groupBy("number").agg(
        *[F.min_by(c, order).alias(c) for c in FIRST_FIELDS],
        *[F.max_by(c, order).alias(c) for c in ("state", "updated_on")],
        F.max_by("closed_on", F.when(F.col("closed_on").isNotNull(), order)).alias("closed_on"),
        F.max(F.when(F.col("_stored"), F.col("assignee_id"))).alias("_stored_id"),
        F.max_by("assignee_name", F.when(named, order)).alias("_last_named"),
    )
    member = F.when(F.col("_last_named").isNotNull(), F.col("_looked_up")).otherwise(F.col("_stored_id"))
    return _with_lookup(folded, lookup).withColumn("assignee_id", member).select("number", *STORED_FIELDS)


def _upserted() -> list[Column]:
    """The stored table's columns after an upsert, from a summary with looked-up members."""
    has = F.col("_versions") > 0
    matched = {c: _kept(c) for c in STORED_FIELDS}
    matched["state"] = F.when(has, F.col("_last.state")).otherwise(_kept("state"))
    matched["updated_on"] = F.when(has, F.col("_last.updated_on")).otherwise(_kept("updated_on"))
    matched["closed_on"] = F.coalesce(F.col("_last_closed"), _kept("closed_on"))
    matched["assignee_id"] = F.when(
        F.col("_last_named").isNotNull(), F.col("_looked_up")
    ).otherwise(_kept("assignee_id"))
    return _insert_or(matched, _insert_rules())


def upsert_state_only(stored: DataFrame, batch: DataFrame, assignees: DataFrame) -> DataFrame:
    """Update only ``state`` of stored issues (from the last version not older than
    the stored ``updated_on``) and insert new numbers as :func:`upsert_issues` does."""
    summary = _with_lookup(
        summarize(stored, flatten_versions(batch), "mark"), member_lookup(assignees)
    )
    matched = {c: _kept(c) for c in STORED_FIELDS}
    matched["state"] = F.coalesce(F.col("_last_fresh_state"), _kept("state"))
    return summary.select(*_insert_or(matched, _insert_rules()))


def backfill_closed(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Copy ``closed_on`` from the last closed version of each stored number; nothing else changes.

    Only rows with state ``closed`` count. The copied value may be NULL.
    Numbers that are not stored are skipped.
    """
    closed = flatten_versions(batch.where(F.col("state") == "closed"))
    summary = summarize(stored, closed, "keep").where(F.col("_s").isNotNull())
    out = [F.col("number")]
    for c in STORED_FIELDS:
        if c == "closed_on":
            value = F.when(F.col("_versions") > 0, F.col("_last.closed_on")).otherwise(_kept(c))
        else:
            value = _kept(c)
        out.append(value.alias(c))
    return summary.select(*out)


def classify_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each distinct (batch_id, number, updated_at) of a batch as insert, stale or update."""
    versions = batch.select("batch_id", "number", "updated_at").distinct()
    known = stored.select("number", F.col("updated_on").alias("_stored_updated"))
    joined = versions.join(known, "number", "left")
    kind = (
        F.when(F.col("_stored_updated").isNull(), F.lit("insert"))
        .when(F.col("updated_at") < F.col("_stored_updated"), F.lit("stale"))
        .otherwise(F.lit("update"))
    )
    return joined.select("batch_id", "number", "updated_at", kind.alias("kind"))


def high_water_mark(issues: DataFrame) -> DataFrame:
    """One row: ``next_since``, the greatest ``updated_on`` (NULL for an empty table)."""
    return issues.agg(F.max("updated_on").alias("next_since"))
