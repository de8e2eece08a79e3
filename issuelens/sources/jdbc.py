"""Reading and writing stored tables in a relational database over JDBC.

Reads are split into ``num_partitions`` range scans of a numeric key column
(the issue number or event id), so a large table is read by many tasks in
parallel instead of through one connection. Writes run one connection per
partition; ``max_connections`` caps how many the database sees at once.
Overwriting is only done when asked for, and then truncates the table so
that its definition (keys, indexes) stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 10_000
BATCH_SIZE = 10_000


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None
) -> tuple:
    """Smallest and largest value of ``column``, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return row["lo"], row["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    bounds: tuple | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A database table as a DataFrame, read in key ranges when a key column is given.

    ``bounds`` default to the key's smallest and largest values. Rows outside
    the bounds are still read (by the first and last ranges); the bounds only
    decide how the key range is split.
    """
    props = {"fetchsize": str(FETCH_SIZE), **(properties or {})}
    if partition_column is None or not num_partitions or num_partitions < 2:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, props)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    max_connections: int | None = None,
    properties: dict | None = None,
) -> None:
    """Write ``df`` to a database table: append by default, or ``overwrite`` (truncating)."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    props = {"batchsize": str(BATCH_SIZE), **(properties or {})}
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    if max_connections is not None:
        df = df.coalesce(max_connections)  # never raises the number
    df.write.mode(mode).jdbc(url, table, properties=props)
