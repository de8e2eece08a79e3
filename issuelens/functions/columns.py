"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def login(struct_col: ColumnOrName) -> Column:
    """The ``login`` field of a nested account; NULL when the account is missing."""
    return col(struct_col).getField("login")


def fold_labels(labels: ColumnOrName) -> Column:
    """Label names in list order, each preceded by one space; NULL for no labels.

    A NULL name counts as empty text, so ``[NULL, 'ui']`` folds to two spaces
    and ``ui``. ``concat_ws`` would lose both the leading space and the NULL.
    """
    return F.aggregate(
        col(labels),
        F.lit(None).cast("string"),
        lambda acc, x: F.concat(
            F.coalesce(acc, F.lit("")), F.lit(" "), F.coalesce(x.getField("name"), F.lit(""))
        ),
    )


def body_or_empty(body: ColumnOrName) -> Column:
    return F.coalesce(col(body), F.lit(""))


def as_date(value: dt.date | str | None) -> Column:
    """A literal date, default today (UTC)."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_instant(value: dt.datetime | str) -> Column:
    """A literal UTC instant from a datetime or ISO-8601 text such as ``2015-05-01T11:00:00Z``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar dates crossed in UTC from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("bigint")


def epoch_day(value: ColumnOrName) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, so that day counts can be summed first."""
    return F.unix_date(F.to_date(col(value))).cast("bigint")


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: ColumnOrName) -> Column:
    """Monday of the ISO week holding ``ts``'s UTC date."""
    return F.to_date(F.date_trunc("week", col(ts)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped."""
    return ((F.unix_micros(col(end)) - F.unix_micros(col(start))) / 1_000_000).cast("bigint")


def parse_long(text: ColumnOrName) -> Column:
    """Plain decimal integer text as a long; anything else is NULL instead of an error."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_instant(text: ColumnOrName) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text as a UTC timestamp; anything else is NULL."""
    t = col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def normalize_label(name: ColumnOrName) -> Column:
    """Trimmed, lower-cased, with runs of inner white space collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(col(name)), r"\s+", " "))


def word_set(text: ColumnOrName) -> Column:
    """Distinct lower-cased words of a text split on (Unicode) white space, empty pieces dropped."""
    words = F.split(F.lower(col(text)), r"(?U)\s+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
