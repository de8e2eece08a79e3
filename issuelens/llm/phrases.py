"""Fixed phrases of a corpus: words that stand together far more often than apart.

Phrases are counted by dynamic itemset counting. The documents are cut into shards, which are scanned in a cycle. The first
cycle counts all words. As soon as both shorter phrases inside a longer one (all but its last word, all but its first)
have been found often enough, the longer one is counted as well, from the next shard on and for one full cycle. So
lengths are counted side by side, and a phrase that can't be frequent is never counted. Scanning ends once no phrase
has become frequent for a whole cycle.

Which phrases are frequent is told to the scanning tasks by a bit table of fixed size. Two phrases can share a bit; then some
phrases are counted needlessly or early, but still for exactly one cycle, so all counts are exact. Phrases are
counted by 64-bit hashes, and the frequent ones are given their words by a last scan.

Each language is counted on its own; a null language counts as ``und``. Null and empty texts have no phrases. Repeated rows count each
time. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.bits import bit_table
from issuelens.llm.words import SPACE, Slice, mix, slices
from issuelens.session import new_workspace, prepare

LONGEST = 4
AT_LEAST = 30
SHARDS = 2
SLICES = 8  # the texts are stored in so many slices; a shard is every few of them
TABLE_BITS = 26  # the bit table has 2 to this many bits: 8 MB
BUFFER = 4_000_000  # phrases that a task holds before it sums them up
KNOWN_PHRASES = 1_000_000  # phrases that a task remembers having named
OTHER_LANGUAGE = "und"

BREAKS = np.zeros(256, bool)  # these end a piece of text; no phrase reaches over them
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
GAPS = BREAKS | SPACE

NAMED = "phrase long, lang string, words string"
COUNTED = "phrase long, n_words int, seen int, times long"


# Turn the hashes of the two shorter phrases inside a phrase into its own.
FIRST, LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """The words of some texts: the slice they come from, their languages' hashes, and the piece each stands in."""

    part: Slice
    lang: np.ndarray
    piece: np.ndarray


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    langs = batch.column("lang").dictionary_encode()
    own = np.array([_language_hash(v) for v in langs.dictionary.to_pylist()] or [0], np.uint64)
    by_text = own[np.asarray(langs.indices)]
    for part in slices(batch.column("text"), space=GAPS):
        text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
        yield Words(part, by_text[part.first + text], np.cumsum(BREAKS[part.data])[part.starts] + text)


def _phrases(words: Words, longest: int, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the phrases made of frequent ones.

    Gives the length, where the phrases begin, their hashes, whether all shorter phrases inside were in the second table,
    and whether they are in it themselves. ``table`` comes from :func:`_both`; its first table tells what is frequent.
    """
    hashes = mix(words.part.hashes + words.lang)
    at = np.arange(len(hashes))
    done = np.ones(len(at), bool)
    for size in range(1, longest + 1):
        bit = hashes & np.uint64(4 * len(table) - 1)
        state = table[bit >> np.uint64(2)] >> (bit & np.uint64(3)).astype(np.uint8)
        frequent = state & 1 == 1
        yield size, at, hashes, done, state & 16 != 0
        at, hashes, over = at[frequent], hashes[frequent], done[frequent] & (state[frequent] & 16 != 0)
        both = at[1:] == at[:-1] + 1
        if size == 1:
            both &= words.piece[at[1:]] == words.piece[at[:-1]]
        left = np.flatnonzero(both)
        at, done, hashes = at[left], over[left] & over[left + 1], mix(hashes[left] * FIRST + hashes[left + 1] * LAST)


def _both(now: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Two bit tables in one: each byte holds four bits of ``now`` and the same four of ``before``."""
    low, high = now & 15 | (before & 15) << 4, now >> 4 | before & 240
    return np.stack((low, high), 1).ravel()


def _tallied(found: list[np.ndarray], size: int, step: int) -> Iterator[pa.RecordBatch]:
    hashes, times = np.unique(np.concatenate(found), return_counts=True)
    for at in range(0, len(hashes), 1 << 16):
        own = hashes[at : at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([
            pa.array(own.view(np.int64)), pa.array(np.full(len(own), size, np.int32)), pa.array(np.full(len(own), step, np.int32)),
            pa.array(times[at : at + len(own)].astype(np.int64)),
        ], ["phrase", "n_words", "seen", "times"])


def _counter(step: int, shards: int, longest: int, table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases that are in their cycle at ``step``.

    A phrase's cycle begins when the phrases inside it are known to be frequent, and is over once that has been known for a
    whole cycle. Rows of no words hold each language's number of words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {size: [] for size in range(longest + 1)}
        held = dict.fromkeys(found, 0)
        for batch in batches:
            for words in _words(batch):
                taken = {0: words.lang} if step < shards else {}
                for size, _, hashes, done, _ in _phrases(words, longest, table.value):
                    if size > 1:
                        taken[size] = hashes[~done]
                    elif step < shards:
                        taken[size] = hashes
                for size, hashes in taken.items():
                    found[size].append(hashes)
                    held[size] += len(hashes)
                    if held[size] > BUFFER:
                        yield from _tallied(found[size], size, step)
                        found[size], held[size] = [], 0
        for size, hashes in found.items():
            if held[size]:
                yield from _tallied(hashes, size, step)
    return count


def _namer(longest: int, table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives the words of every phrase in the second table, about once per task, and each language's name under no words."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            langs = batch.column("lang")
            for words in _words(batch):
                part = words.part
                data = part.data.tobytes()
                found = [(0, np.arange(len(words.lang)), words.lang)]
                found += [(size, at[wanted], hashes[wanted]) for size, at, hashes, _, wanted in _phrases(words, longest, table.value)]
                for size, at, hashes in found:
                    hashes, first = np.unique(hashes, return_index=True)
                    new = [i for i, h in enumerate(hashes.tolist()) if h not in known]
                    if not new:
                        continue
                    hashes, at = hashes[new], at[first[new]]
                    if len(known) > KNOWN_PHRASES:
                        known.clear()
                    known.update(hashes.tolist())
                    text = part.first + np.searchsorted(part.bounds, at, "right") - 1
                    ends = part.ends[at + size - 1] if size else part.starts[at]
                    plain = [b" ".join(data[a:b].split()).decode() for a, b in zip(part.starts[at].tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), langs.take(pa.array(text)), pa.array(plain, pa.string())],
                        ["phrase", "lang", "words"])
    return name


def frequent_phrases(
    spark: SparkSession, docs: DataFrame, at_least: int = AT_LEAST, longest: int = LONGEST, shards: int = SHARDS,
    bits: int = TABLE_BITS, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """``lang``, ``words`` (joined by spaces), ``n_words`` and ``times`` of every phrase found ``at_least`` times.

    Phrases have up to ``longest`` words. A row with no words holds the number of all words of its language.
    """
    folder = new_workspace(spark, "phrases")
    rows = docs.select(F.coalesce(F.col(lang), F.lit(OTHER_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    slices = shards * -(-SLICES // shards)
    rows.withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int")).write.partitionBy("slice").parquet(
        f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, slice int").parquet(f"{folder}/texts")
    send = spark.sparkContext.broadcast
    tables = [np.zeros(1 << (bits - 3), np.uint8)]  # what is frequent before each step
    counted = spark.createDataFrame([], COUNTED)
    step = 0
    while step < shards or (tables[step] != tables[step - shards]).any():
        scan = texts.where(F.col("slice") % shards == step % shards).select("lang", "text")
        table = send(_both(tables[step], tables[max(0, step - shards)]))
        new = scan.mapInArrow(_counter(step, shards, longest, table), COUNTED)
        totals = counted.unionByName(new).groupBy("phrase", "n_words").agg(F.min("seen").alias("seen"), F.sum("times").alias("times"))
        frequent = (F.col("times") >= at_least) | (F.col("n_words") == 0)
        over = F.col("seen") <= step - shards + 1  # its cycle may have begun earlier, not later
        totals.where(~over | frequent).withColumn("over", over).write.partitionBy("over").parquet(f"{folder}/counts/step={step}")
        table.destroy()  # the step's counts are stored, so no task needs it again
        stored = spark.read.schema(f"{COUNTED}, step int, over boolean").parquet(f"{folder}/counts").where(F.col("step") == step)
        counted = stored.where(~F.col("over")).drop("step", "over")
        tables.append(tables[step] | bit_table(stored.where(frequent & F.col("n_words").between(1, longest - 1)), "phrase", bits))
        step += 1
    stored = spark.read.schema(f"{COUNTED}, step int, over boolean").parquet(f"{folder}/counts")
    found = stored.where(frequent & (F.col("over") | (F.col("step") == step - 1)))
    # Most phrases occur in the first slice; the others are scanned for the rest.
    unnamed, listed = found, bit_table(found, "phrase", bits)
    for i, scan in enumerate((texts.where("slice = 0"), texts.where("slice > 0"))):
        table = send(_both(listed, bit_table(unnamed, "phrase", bits) if i else listed))
        names = scan.select("lang", "text").mapInArrow(_namer(longest, table), NAMED)
        names = unnamed.select("phrase").join(names.groupBy("phrase").agg(F.min(F.struct("lang", "words")).alias("name")), "phrase")
        names.select("phrase", "name.*").write.parquet(f"{folder}/names/scan={i}")
        table.destroy()
        names = spark.read.schema(NAMED).parquet(f"{folder}/names")
        unnamed = found.join(names, "phrase", "left_anti")
    found.join(names, "phrase").select("lang", "words", "n_words", "times").write.parquet(f"{folder}/phrases")
    return spark.read.schema("lang string, words string, n_words int, times long").parquet(f"{folder}/phrases")


def _part(start, size):
    return F.array_join(F.slice("parts", start, size), " ")


def scored(phrases: DataFrame, share: int = 80) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut, from the rows of :func:`frequent_phrases`.

    A cut's score is 1,000,000 if its two sides never occur apart. Phrases that stand inside a longer one in ``share``
    percent of cases are left out. Returns ``lang``, ``phrase``, ``a`` (times), ``l``, ``r`` (times of both sides), ``score``.
    """
    long = phrases.where("n_words > 1").withColumn("parts", F.split("words", " "))
    cuts = long.select("lang", "words", "n_words", "times", "parts", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "times", "k", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest"))
    for side, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("times").alias(times)), ["lang", side])
    score = F.expr("(cast(times AS decimal(20, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "words", "times").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = long.where("n_words > 2").select("lang", "times", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("n_words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda at: _part(at, size))))).alias("words"))
    longer = inside.groupBy("lang", "words").agg(F.max("times").alias("within"))
    free = F.col("within").isNull() | (100 * F.col("within") < share * F.col("times"))
    return weakest.join(longer, ["lang", "words"], "left").where(free).select(
        "lang", F.col("words").alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "cut.score")


def ranked(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, with their ``rank`` from 1. No task ranks a whole language's phrases."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parted = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parted = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    return parted.drop("part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of each language in the documents, best first."""
    prepare(spark)
    phrases = frequent_phrases(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    totals = phrases.where("n_words = 0").select("lang", F.col("times").alias("n"))
    return ranked(scored(phrases)).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
