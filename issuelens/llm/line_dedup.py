"""Removing lines that recur in many documents.

Every line long enough to matter has a key: a 128-bit hash of the line, trimmed and in lower case.
The keys are kept in levelled sorted runs, as in a log-structured store. A new batch of documents adds its own keys
as one sorted run; when a level holds enough runs, they are merged into one run of the next level.
A run has, per key, how many documents hold it and the largest document id among them. To strip a batch,
its keys are merged against the runs: lines that the runs show in enough documents are
left out, except in the document with the largest id.

White space is the ASCII white space and lower case concerns A-Z only. Null and empty texts have one empty line. Repeated
rows count as documents of their own, and those that share the largest id keep the line. Rows
without an id count too, but keep all their lines. An empty table gives an empty result. Columns beside the id and text pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import new_workspace, prepare

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FAN_OUT = 4
STRIPPED = " \t\n\v\f\r"


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """The line's key, or None for a line that is too short to be removed."""
    line = line.strip(STRIPPED)
    if len(line) < min_chars:
        return None
    return hashlib.md5(line.encode().lower(), usedforsecurity=False).digest()  # bytes lower A-Z only


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = [], []
        for i, text in enumerate(batch.column("text")):
            own = {line_key(line) for line in (text.as_py() or "").split("\n")} - {None}
            rows += [i] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["id", "line"])


def line_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``line``: each document's distinct line keys."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_keys, f"id {dict(rows.dtypes)['id']}, line binary")


class LineRuns:
    """Levelled sorted runs of line keys in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = FAN_OUT):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        run.sortWithinPartitions("line").write.parquet(path)
        self.written += 1
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)

    @staticmethod
    def _merge(runs: DataFrame) -> DataFrame:
        return runs.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def add(self, keys: DataFrame) -> None:
        """Add the keys of new documents, then merge every level that is full into the next."""
        self._write(self._merge(keys.select("line", F.lit(1).cast("long").alias("documents"), F.col("id").alias("keeper"))), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merge(self._read(full)), level + 1)
            level += 1

    def common(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``line``, ``documents`` and ``keeper`` of the lines in at least so many documents."""
        paths = [p for level in self.levels for p in level]
        runs = self._read(paths)
        return (runs if len(paths) == 1 else self._merge(runs)).where(F.col("documents") >= min_documents)


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are given."""
    out = []
    for text, keys in zip(texts, dropped):
        text, keys = text.as_py() or "", set(keys.as_py() or ())
        lines = text.split("\n")
        kept = [line for line in lines if line_key(line) not in keys] if keys else lines
        out.append({"text": "\n".join(kept) if keys else text, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def stripped(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             batches: int = BATCHES) -> DataFrame:
    """``docs`` with common lines removed from ``text``, and ``_lines``: a struct with n_lines and n_dropped.

    The documents' keys are extracted once, then added to the runs in so many batches.
    """
    prepare(spark)
    folder = new_workspace(spark, "lines")
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch")
    line_keys(docs, doc_id, text).select("*", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    keys = spark.read.schema(f"id {dict(docs.dtypes)[doc_id]}, line binary, batch int").parquet(f"{folder}/keys")
    runs = LineRuns(spark, f"{folder}/runs")
    for i in range(batches):
        runs.add(keys.where(F.col("batch") == i))
    dropped = (
        keys.join(runs.common(), "line").where(F.col("id") != F.col("keeper"))
        .groupBy(F.col("id").alias("_of")).agg(F.collect_set("line").alias("_keys"))
    )
    joined = docs.join(dropped, docs[doc_id] == dropped["_of"], "left")
    strip = F.arrow_udf(without_lines, "struct<text: string, n_lines: long, n_dropped: long>")
    return (
        joined.withColumn("_lines", strip(F.col(text), F.col("_keys")))
        .withColumn(text, F.col("_lines.text")).drop("_of", "_keys")
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many lines it had and lost, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return stripped(spark, docs).select(
        "doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
