"""Choosing rows per key and joining small dimension tables.

``first_per_key`` is the set-based form of "look the key up and take one
matching row": one exchange on the key, a sort inside each task and a
filter, with a total order so the choice never depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def login_ids(assignees: DataFrame) -> DataFrame:
    """One row per exact member name with the lowest id bearing it: ``name``, ``id``."""
    return (
        assignees.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )


def resolve_login(
    df: DataFrame, login_col: str, assignees: DataFrame, out_col: str = "assignee_id"
) -> DataFrame:
    """Add ``out_col``: the lowest member id whose name equals ``login_col`` exactly, else NULL."""
    ids = login_ids(assignees).select(
        F.col("name").alias("_login"), F.col("id").alias(out_col)
    )
    joined = df.join(ids, F.col(login_col) == F.col("_login"), "left")
    return joined.drop("_login")
