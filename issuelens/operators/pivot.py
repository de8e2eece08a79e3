"""Pivots whose output columns come from values found in the data.

The values are found by a ``distinct`` job, and reach the driver because they become columns.
The pivot itself is Spark's ``pivot`` with the values given, which
aggregates all value columns in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PivotNameCollision(ValueError):
    """Two generated column names are equal ignoring case."""


def discover_values(df: DataFrame, column: str) -> list:
    """Distinct non-NULL values of ``column``, sorted."""
    found = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in found)


def quoted(name: str) -> str:
    """A column name in back quotes, whatever it contains."""
    return "`" + name.replace("`", "``") + "`"


def column_names(values: Sequence, template: str) -> list[str]:
    """Output names for pivot values; raises when two are equal ignoring case."""
    names = [template.format(v) for v in values]
    seen: dict[str, str] = {}
    for name in names:
        if name.lower() in seen:
            raise PivotNameCollision(f"pivot columns {seen[name.lower()]!r} and {name!r} collide")
        seen[name.lower()] = name
    return names


def dynamic_pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    agg: Callable[[str], Column] = F.max,
    name_template: str = "{}",
    fill=None,
) -> DataFrame:
    """One row per distinct key and one column per discovered value of ``pivot_col``.

    Cells hold ``agg(value_col)`` over the key's rows with that value, or
    ``fill`` (default NULL) when there are none. Rows with a NULL pivot value
    still make their key appear. With no values the result is the keys alone.
    """
    keys = list(keys)
    values = discover_values(df, pivot_col)
    names = column_names(values, name_template)
    if not values:
        return df.select(*keys).distinct()
    wide = df.groupBy(*keys).pivot(pivot_col, values).agg(agg(value_col))
    renamed = wide.toDF(*keys, *names)
    if fill is not None:
        renamed = renamed.fillna(fill, subset=names)
    return renamed
