"""A folder of stored tables with versioned snapshots and append-only logs.

Parquet files cannot be updated in place, and overwriting a path that the
same plan reads destroys the input. A merge therefore writes each new
snapshot of a table to a new folder and only then records it in the
table's manifest, a small JSON log with one line per committed version.
Readers take the newest recorded version, so the previous version stays
readable until the new one is complete, and a failed write leaves no
trace a reader would see. Append-only tables (the event log) add files to
their current version instead.

A version may also consist of an earlier one and the rows changed since. It costs
no more to write than the change, and readers put it together. Several such versions
can be written at once; their rows then share a folder.

Everything here goes through Spark's reader and writer, so the folder can
sit on any file system the cluster uses.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..operators.rows import first_per_key

MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("changes_by", T.StringType()),  # the key, if only changed rows lie there
    ]
)
CHANGED_IN = "_changed_in"  # the version in which a changed row was written
STEP = "_step"  # which of several versions written at once changes a row


class TableStore:
    """Stored tables under one root folder, one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed versions per table, read once per store object: a store
        # has one writer, which records its own commits here as well.
        self._known: dict[str, list[tuple[int, str, str | None]]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> "TableStore":
        """A new, empty store under the session's shared checkpoint folder."""
        return cls(spark, session.new_workspace(spark, label))

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, label: str = "store") -> "TableStore":
        """The lasting store under ``path``, or a fresh one if there is no path."""
        return cls(spark, path) if path else cls.fresh(spark, label)

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def _versions(self, name: str) -> list[tuple[int, str, str | None]]:
        if name not in self._known:
            try:
                rows = self.spark.read.schema(MANIFEST).json(self._manifest_path(name)).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return []
            self._known[name] = sorted(((r["version"], r["path"], r["changes_by"]) for r in rows), key=lambda v: v[:2])
        return self._known[name]

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def current_version(self, name: str) -> int:
        versions = self._versions(name)
        return versions[-1][0] if versions else 0

    def read(self, name: str, version: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The newest committed version of a table, or the given one; of the keys in ``only``, if given."""
        versions = self._versions(name)
        if not versions:
            raise KeyError(f"no stored table {name!r} under {self.root}")
        if version is not None:
            versions = [v for v in versions if v[0] <= version]
            if not versions or versions[-1][0] != version:
                raise KeyError(f"table {name!r} has no version {version}")
        whole = max(i for i, v in enumerate(versions) if v[2] is None)
        parts = versions[whole:]
        rows = self.spark.read.parquet(parts[0][1])
        if len(parts) > 1:
            schema = T.StructType([*rows.schema, T.StructField(CHANGED_IN, T.LongType())])
            rows = self.spark.read.schema(schema).parquet(*dict.fromkeys(path for _, path, _ in parts))
            rows = rows.where(F.col(CHANGED_IN).isNull() | (F.col(CHANGED_IN) <= parts[-1][0]))
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if len(parts) > 1:
            rows = first_per_key(rows, [parts[-1][2]], [F.col(CHANGED_IN).desc_nulls_last()]).drop(CHANGED_IN)
        return rows

    def history(self, name: str, since: int) -> DataFrame:
        """The rows of version ``since`` and those that later versions changed, as long as these consist of changes.

        ``_changed_in`` has the version from which on a row holds.
        """
        later = [v for v in self._versions(name) if v[0] > since]
        whole = next((i for i, v in enumerate(later) if v[2] is None), len(later))
        rows = self.read(name, since).withColumn(CHANGED_IN, F.lit(since).cast("long"))
        if not whole:
            return rows
        return rows.unionByName(self.spark.read.schema(rows.schema).parquet(*dict.fromkeys(path for _, path, _ in later[:whole])))

    def create(self, name: str, schema: T.StructType, replace: bool = False) -> DataFrame:
        """An empty table ``name`` with ``schema``; an existing table is kept unless ``replace``.

        Replacing writes an empty new version, so earlier versions stay readable.
        """
        if self.exists(name) and not replace:
            return self.read(name)
        return self.write_version(name, self.spark.createDataFrame([], schema))

    def _commit(self, name: str, version: int, path: str, changes_by: str | None = None, steps: int = 1) -> None:
        new = [(v, path, changes_by) for v in range(version, version + steps)]
        now = dt.datetime.now(dt.timezone.utc)
        (
            self.spark.createDataFrame([(v, path, now, changes_by) for v, *_ in new], MANIFEST)
            .coalesce(1)
            .write.mode("append")
            .json(self._manifest_path(name))
        )
        self._known[name] = sorted([*self._versions(name), *new], key=lambda v: v[:2])

    def _next(self, name: str) -> tuple[int, str]:
        version = self.current_version(name) + 1
        return version, f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and return it as read back."""
        version, path = self._next(name)
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_changes(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """The next version of a table with one row per ``key``: as before, but with ``df``'s rows for their keys."""
        return self.write_steps(name, df.withColumn(STEP, F.lit(1)), key, 1)

    def write_steps(self, name: str, df: DataFrame, key: str, steps: int) -> DataFrame:
        """The next ``steps`` versions, written at once. ``df`` has the rows that each changes; ``_step`` counts the versions from 1."""
        version, path = self._next(name)
        changed_in = (F.col(STEP) + F.lit(version - 1)).cast("long")
        df.withColumn(CHANGED_IN, changed_in).drop(STEP).write.mode("errorifexists").parquet(path)
        self._commit(name, version, path, key, steps)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the current version of an append-only table."""
        versions = self._versions(name)
        if not versions:
            return self.write_version(name, df)
        if versions[-1][2] is not None:
            return self.write_version(name, self.read(name).unionByName(df))
        path = versions[-1][1]
        df.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
