"""Stored tables in buckets of a key, changed together and at the cost of the change.

Every row lies in the bucket of its key, and a version of the store is a list of each table's buckets and
their folders. A change writes only the buckets that it touches, and the new version shares the
others with the one before. All tables changed in a step are recorded by a single small file, so readers see either all of
the step or nothing, and a run that stops halfway can simply be started again: what it had written is
never read. Older versions stay readable as long as their folders are there.

One writer at a time. The number of buckets is fixed when the store is made; choose it so that a bucket of the largest
table is worth a few tasks. Rows with a NULL key have a bucket like any other.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "version long, committed_at timestamp, buckets int, name string, key string, fields string, bucket int, path string"
MANY_PIECES = 8  # a bucket in more folders than this is rewritten with the next rows added to it

Pieces = dict[int, list[str]]  # the folders of each bucket


class Table:
    """One table of a version: its key, its columns and where its buckets lie."""

    def __init__(self, key: str, schema: T.StructType, pieces: Pieces):
        self.key, self.schema, self.pieces = key, schema, pieces


class BucketStore:
    """Tables under ``root``. Changes are staged with :meth:`replace` and :meth:`add`, then take effect with :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.version = 0
        self.tables: dict[str, Table] = {}
        self._staged: dict[str, Table] = {}
        self._made: set[str] = set()  # bucket folders written by this object
        self._load(None)

    # Reading.
    def _recorded(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSIONS).json(f"{self.root}/_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _load(self, version: int | None) -> None:
        rows = self._recorded()
        if rows is None:
            return
        version = version or rows.agg(F.max("version")).first()[0] or 0
        found = rows.where(F.col("version") == version).collect()
        for row in found:
            self.version, self.buckets = row["version"], row["buckets"]
            schema = T.StructType.fromJson(json.loads(row["fields"]))
            table = self.tables.setdefault(row["name"], Table(row["key"], schema, {}))
            if row["path"] is not None:
                table.pieces.setdefault(row["bucket"], []).append(f"{self.root}/{row['path']}")

    def at_version(self, version: int) -> "BucketStore":
        """The store as it was at an earlier version, for reading."""
        earlier = BucketStore.__new__(BucketStore)
        earlier.spark, earlier.root, earlier.buckets, earlier.version = self.spark, self.root, self.buckets, 0
        earlier.tables, earlier._staged, earlier._made = {}, {}, set()
        earlier._load(version)
        if earlier.version != version:
            raise KeyError(f"no version {version} under {self.root}")
        return earlier

    def exists(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, buckets: Iterable[int] | None = None, staged: bool = False) -> DataFrame:
        """A table, or only some of its buckets. ``staged`` includes changes that aren't committed yet."""
        table = (self._staged if staged and name in self._staged else self.tables)[name]
        wanted = sorted(table.pieces if buckets is None else set(buckets) & set(table.pieces))
        paths = [path for bucket in wanted for path in table.pieces[bucket]]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)  # so that plans know that it is empty
        return self.spark.read.schema(table.schema).parquet(*paths)

    def bucket(self, key: str | Column) -> Column:
        """The bucket of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that the keys of ``rows`` lie in; there are never more than the store has."""
        return sorted(r[0] for r in rows.select(self.bucket(key)).distinct().collect())

    # Writing.
    def _write(self, name: str, rows: DataFrame, key: str) -> Pieces:
        """Write rows into a new folder. A bucket with many rows is dealt to several tasks."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        marked = rows.withColumn("_bucket", self.bucket(key))
        marked.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
        files = self.spark.read.schema(marked.schema).parquet(folder).inputFiles()
        pieces = {int(n): [f"{folder}/_bucket={n}"] for n in {re.search(r"/_bucket=(\d+)/", f)[1] for f in files}}
        self._made.update(path for paths in pieces.values() for path in paths)
        return pieces

    def replace(self, name: str, rows: DataFrame, key: str, buckets: Iterable[int] | None = None) -> None:
        """Stage ``rows`` as the new content of ``buckets``, or of the whole table; other buckets stay as they are."""
        before = self._staged.get(name) or self.tables.get(name)
        kept = {} if before is None or buckets is None else {b: p for b, p in before.pieces.items() if b not in set(buckets)}
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        self._staged[name] = Table(key, schema, kept | self._write(name, rows, key))

    def add(self, name: str, rows: DataFrame, key: str) -> None:
        """Stage ``rows`` in addition to those stored. Buckets in many pieces are put together on the way."""
        before = self._staged.get(name) or self.tables.get(name)
        if before is None:
            return self.replace(name, rows, key)
        crowded = [b for b, paths in before.pieces.items() if len(paths) >= MANY_PIECES]
        if crowded:
            rows = rows.unionByName(self.read(name, crowded, staged=True))
        new = self._write(name, rows, key)
        old = {b: paths for b, paths in before.pieces.items() if b not in crowded}
        self._staged[name] = Table(key, before.schema, {b: old.get(b, []) + new.get(b, []) for b in sorted({*old, *new})})

    def commit(self) -> int:
        """Make all staged changes the next version, in one step."""
        if self._staged:
            tables = self.tables | self._staged
            now = dt.datetime.now(dt.timezone.utc)
            rows = [
                (self.version + 1, now, self.buckets, name, table.key, table.schema.json(), bucket, path and path[len(self.root) + 1 :])
                for name, table in tables.items()
                for bucket, path in [(b, p) for b, paths in table.pieces.items() for p in paths] or [(None, None)]
            ]
            self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").json(f"{self.root}/_versions")
            self.tables, self._staged, self.version = tables, {}, self.version + 1
        return self.version

    # Old versions.
    def unneeded(self, keep: int = 1) -> list[str]:
        """Bucket folders that only versions before the last ``keep`` name, for a clean-up job to delete."""
        rows = self._recorded()
        if rows is None:
            return []
        recent = F.col("version") > self.version - keep
        last = rows.where("path IS NOT NULL").groupBy("path").agg(F.max(recent).alias("needed"))
        return sorted(f"{self.root}/{r['path']}" for r in last.where("NOT needed").collect())

    def remove_own(self, keep: int = 1) -> int:
        """Delete the unneeded bucket folders that this object wrote itself; their number.

        Folders from earlier runs are left to whoever owns the store, who can list them with :meth:`unneeded`.
        """
        mine = [path for path in self.unneeded(keep) if path in self._made]
        context = self.spark.sparkContext
        for path in mine:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made.difference_update(mine)
        return len(mine)
