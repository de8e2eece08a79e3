"""Quality rules per document and per host.

A few simple rules are checked on every document. How often a host's documents fail them says
more about the host than about one document, but small hosts have few documents to judge by.
So each host's failure rate is shrunk towards the rate of all hosts: a beta prior is
fitted to the hosts' rates by their mean and variance, and a host is rejected if its posterior
mean reaches a limit. The verdict is joined back to the host's documents.

Null and empty texts have no words and fail. Documents without a host are judged together as one host.
Repeated rows count as often as they occur. An empty table gives an empty result. Columns of the
input other than the id, text and host are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.words import shingles, slices
from issuelens.session import prepare

MIN_WORDS = 50
REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.6

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STRIPPED = " \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """How many words stand in a window of words that occurs twice or more in the text."""
    runs = shingles(hashes, window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashes), bool)
    at = np.flatnonzero(np.isin(runs, twice))
    for i in range(window):
        covered[at + i] = True
    return int(covered.sum())


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(STRIPPED)]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for part in slices(texts, lower=False):
            n = len(part.rows) - 1
            inside = np.concatenate(([0], np.cumsum(((part.data & 0xC0) != 0x80) & (part.data > 0x20)
                                                    | (part.data < 0x09) | (part.data > 0x0D) & (part.data < 0x20))))
            symbols = np.concatenate(([0], np.cumsum(SYMBOLS[part.data])))
            bounds = part.bounds
            own = texts.slice(part.first, n).to_pylist()
            columns = {
                "id": batch.column("id").slice(part.first, n),
                "host": batch.column("host").slice(part.first, n),
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "word_chars": pa.array(np.diff(inside[part.rows]), pa.int64()),
                "n_symbols": pa.array(np.diff(symbols[part.rows]), pa.int64()),
                "n_dup_lines": pa.array([repeated_lines(t) for t in own], pa.int64()),
                "n_repeat_words": pa.array(
                    [repeated_words(part.hashes[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document its id, host and :data:`MEASURES`."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_measure, f"id {kinds['id']}, host {kinds['host']}, {MEASURES}")


def base_failure() -> Column:
    """Too short, or mostly made of repeated runs of words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def rule_failure() -> Column:
    """Any rule: the base rules, many symbols, many repeated lines, or odd word lengths."""
    return (
        base_failure()
        | (10 * F.col("n_symbols") > F.col("n_words"))
        | (F.col("n_dup_lines") > 10)
        | ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words"))
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution with the mean and variance of the hosts' failure rates.

    ``hosts`` has ``documents`` and ``failures`` per host. What the rates vary by chance alone, given
    each host's size, is taken off the variance first. The prior weighs 1 document at least and 1,000 at most.
    """
    rate = F.col("failures") / F.col("documents")
    row = hosts.agg(
        F.sum("failures").alias("failures"), F.sum("documents").alias("documents"),
        F.var_samp(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("per_document"),
    ).first()
    if not row["documents"]:
        return 1.0, 1.0
    mean = (row["failures"] + 1) / (row["documents"] + 2)
    spread = mean * (1 - mean)
    between = max((row["variance"] or 0.0) - spread * row["per_document"], spread / 1001)
    weight = min(max(spread / between - 1, 1.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def judged(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
           host: str = "source", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measures, ``base_failed``, the host's shrunk ``host_failure_rate`` and ``kept`` per document."""
    prepare(spark)
    rows = measured(docs, doc_id, text, host).withColumns(
        {"base_failed": base_failure(), "failed": rule_failure()}).checkpoint()
    hosts = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select(
        F.col("host").alias("of_host"),
        ((F.col("failures") + alpha) / (F.col("documents") + alpha + beta)).alias("host_failure_rate"))
    return (
        rows.join(rates, F.col("host").eqNullSafe(F.col("of_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") < max_failures))
        .drop("of_host", "failed")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep by their own and their source's quality."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judged(spark, docs).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("host").alias("source"), "host_failure_rate")
