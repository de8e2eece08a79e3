"""Finding benchmark items inside documents.

An item is looked for in windows of its own length. Every window and item has a SimHash fingerprint of its words. The
64 bits are cut into eight blocks: if two fingerprints differ in at most 15 bits, some block
differs in one bit at most. An index of the items' blocks with up to one bit changed therefore returns all
items within that radius. These are then compared exactly: by the weight of the item's five-word shingles that the
window has, where a shingle weighs less the more items share it.

Only windows that share a shingle with some item are fingerprinted, since no others can be similar.
Items are sent to the executors some thousands at a time, so a large benchmark takes several passes.

Words are lower-cased (A-Z). Items of fewer than five words, null ones included, are too short to tell from common phrases and are not searched. Null
and empty documents hold nothing. Repeated items and documents are each reported. If several windows of a document match an
item, the most similar counts, and of equals the first. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.words import shingle_set, shingles, slices
from issuelens.session import prepare

SHINGLE = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 8
ITEMS_PER_PASS = 5_000


def fingerprints(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 sums into 64-bit numbers: a bit is set where the sum is positive."""
    return np.packbits(bits > 0, axis=1).view(np.uint64).ravel()


def word_bits(hashes: np.ndarray) -> np.ndarray:
    """Per word 64 times +1 or -1."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


@dataclass
class Items:
    """The items of one length, with their fingerprints' index."""

    numbers: list[int]
    prints: np.ndarray
    shingles: list[np.ndarray]
    near: np.ndarray  # by block, value and item: whether the item's block is at most one bit away

    @classmethod
    def of(cls, numbers: list[int], words: list[np.ndarray]) -> Items:
        prints = np.concatenate([fingerprints(word_bits(w).sum(axis=0, keepdims=True)) for w in words])
        near = np.zeros((BLOCKS, 256, len(words)), bool)
        own = prints.view(np.uint8).reshape(-1, BLOCKS)
        for change in [0, *(1 << b for b in range(8))]:
            for block in range(BLOCKS):
                near[block, own[:, block] ^ change, np.arange(len(words))] = True
        return cls(numbers, prints, [shingle_set(w, SHINGLE) for w in words], near)

    def within_radius(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints differ in at most :data:`RADIUS` bits."""
        blocks = windows.view(np.uint8).reshape(-1, BLOCKS)
        at, item = np.nonzero(np.logical_or.reduce([self.near[b, blocks[:, b]] for b in range(BLOCKS)]))
        close = np.bitwise_count(windows[at] ^ self.prints[item]) <= RADIUS
        return at[close], item[close]


class Benchmark:
    """Items by length, and the weights of their shingles."""

    def __init__(self, texts: list[str]):
        words = [part.hashes[a:b] for part in slices(pa.array(texts, pa.string())) for a, b in zip(part.bounds, part.bounds[1:])]
        by_length: dict[int, list[int]] = {}
        for i, own in enumerate(words):
            if len(own) >= SHINGLE:
                by_length.setdefault(len(own), []).append(i)
        self.items = {n: Items.of(numbers, [words[i] for i in numbers]) for n, numbers in by_length.items()}
        every = [s for items in self.items.values() for s in items.shingles]
        self.shingles, items_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *every]), return_counts=True)
        self.weights = 1 / items_with

    def known(self, found: np.ndarray) -> np.ndarray:
        """Which shingles occur in an item."""
        if not len(self.shingles):
            return np.zeros(len(found), bool)
        return self.shingles[np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)] == found

    def weight(self, found: np.ndarray) -> float:
        """Summed weight of shingles that occur in items."""
        return float(self.weights[np.searchsorted(self.shingles, found)].sum())

    def search(self, words: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Per item found in a text: similarity, first word and end. ``hits`` are where known ``runs`` start."""
        sums = np.zeros((len(words) + 1, 64), np.int32)
        np.cumsum(word_bits(words), axis=0, out=sums[1:])
        best: dict[int, tuple[float, int, int]] = {}
        for length, items in self.items.items():
            # Windows that hold a known run; a text shorter than the item is one window.
            reach = np.arange(max(1, length - SHINGLE + 1))
            starts = np.unique(np.clip(hits[:, None] - reach, 0, max(0, len(words) - length)))
            ends = np.minimum(starts + length, len(words))
            for at, item in zip(*items.within_radius(fingerprints(sums[ends] - sums[starts]))):
                start, end = int(starts[at]), int(ends[at])
                own = items.shingles[item]
                shared = np.intersect1d(own, runs[start : end - SHINGLE + 1])
                similarity = self.weight(shared) / self.weight(own)
                number = items.numbers[item]
                if similarity >= MIN_SIMILARITY and similarity > best.get(number, (0.0,))[0]:
                    best[number] = similarity, start, end
        return best


def _searcher(texts: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(texts)
        for batch in batches:
            found = []
            for part in slices(batch.column("text")):
                runs = shingles(part.hashes, SHINGLE)
                known = np.flatnonzero(benchmark.known(runs))
                for i in np.unique(np.searchsorted(part.bounds, known, "right") - 1):
                    a, b = part.bounds[i], part.bounds[i + 1]
                    hits = known[(known >= a) & (known <= b - SHINGLE)] - a
                    if len(hits):
                        own = benchmark.search(part.hashes[a:b], runs[a : b - SHINGLE + 1], hits)
                        found += [(part.first + i, item, start, end, s) for item, (s, start, end) in sorted(own.items())]
            rows, items, starts, ends, similarities = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(similarities, pa.float64()),
            ], ["id", "item", "start_word", "end_word", "similarity"])
    return search


def leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
          item_id: str = "item_id", item_text: str = "text", per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word``, ``end_word`` and ``similarity`` per document and item found in it."""
    prepare(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    chosen = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    passes, block = [], []

    def search() -> None:
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item long, item_id {dict(chosen.dtypes)['item_id']}")
        found = rows.mapInArrow(
            _searcher([r["text"] or "" for r in block]), f"id {kind}, item long, start_word long, end_word long, similarity double")
        passes.append(found.join(F.broadcast(names), "item"))  # at most ``per_pass`` rows
        block.clear()

    for row in chosen.toLocalIterator():
        block.append(row)
        if len(block) == per_pass:
            search()
    if block or not passes:
        search()
    return reduce(DataFrame.unionByName, passes).select(
        F.col("id").alias(doc_id), F.col("item_id").alias(item_id), "start_word", "end_word", "similarity")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return leaks(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
