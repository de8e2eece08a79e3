"""Finding passages of 50 words or more that recur in other documents, exactly.

Every run of 50 words that two documents share is found. To move few of these runs, each is first known by its seed: of the 16 runs of 35 words
in it, the one with the smallest hash. The choice depends on the words alone, so equal runs have equal seeds. Seeds
that only one document has are dropped at once. Around the others, all runs of 50 words are grouped by their hash, and those
that two documents or more have are repeated. No pairs are formed, so a passage can have any number of holders. Repeated runs of a
document that overlap or touch are one passage.

Words are lower-cased (A-Z). Documents without
an id, and null or short texts, have no passages. Ids must be integers; rows that repeat an id
count as one document. An empty table gives an empty result. Columns beside the id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.words import mix, shingles, slices
from issuelens.session import prepare

MIN_WORDS = 50
NEIGHBOURS = 16  # runs among which the smallest is chosen
SEED = MIN_WORDS - NEIGHBOURS + 1  # words of a run
ODD = np.uint64(0x9E3779B97F4A7C15)


def minimisers(runs: np.ndarray) -> np.ndarray:
    """Positions of the smallest value of any window of :data:`NEIGHBOURS` values."""
    if len(runs) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS)
    chosen = np.zeros(len(runs), bool)
    chosen[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(chosen)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            runs = shingles(part.hashes, SEED)
            ids, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
                own = runs[a : max(a, b - SEED + 1)]
                own = np.unique(own[minimisers(own)])
                ids.append(np.full(len(own), part.first + i))
                seeds.append(own)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(seeds).view(np.int64)),
            ], ["id", "seed"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by seed and id, those whose seed has two ids or more. The rows of one seed and id are held back at a time."""
    held: list[pa.RecordBatch] = []
    open_run = False  # whether the held rows' seed has been seen with another id
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch])
        seed, doc = rows.column("seed").to_numpy(), rows.column("id").to_numpy()
        first = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))))
        same = seed[first][1:] == seed[first][:-1]
        keep = np.concatenate(([open_run], same)) | np.concatenate((same, [False]))
        open_run = bool(keep[-1])
        yield from rows.slice(0, first[-1]).filter(pa.array(np.repeat(keep[:-1], np.diff(first)))).to_batches()
        held = rows.slice(first[-1]).to_batches()
    if open_run:
        yield from held


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different runs of 50 words whose seeds recur, by hash, with all the places where they start."""
    for batch in batches:
        wanted = batch.column("seeds")
        for part in slices(batch.column("text")):
            runs = shingles(part.hashes, SEED)
            rows, hashes, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
            for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
                own = runs[a : max(a, b - SEED + 1)]
                if len(own) < NEIGHBOURS:
                    continue
                seeds = np.lib.stride_tricks.sliding_window_view(own, NEIGHBOURS).min(axis=1)
                at = np.flatnonzero(np.isin(seeds, wanted[part.first + i].values.to_numpy().view(np.uint64)))
                # The first and the last run of 35 words cover all 50.
                found = mix(own[at] * ODD + own[at + NEIGHBOURS - 1])
                order = np.argsort(found, kind="stable")
                different, first = np.unique(found[order], return_index=True)
                rows.append(np.full(len(different), part.first + i))
                hashes.append(different)
                places, ends = at[order].astype("<i4").tobytes(), [*first[1:].tolist(), len(at)]
                starts += [places[4 * x : 4 * y] for x, y in zip(first.tolist(), ends)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(hashes).view(np.int64)),
                pa.array(starts, pa.binary())], ["id", "seed", "starts"])


PASSAGE = pa.struct([("start_word", pa.int64()), ("end_word", pa.int64())])


def joined(starts: pa.Array) -> pa.Array:
    """Per document the passages that its repeated runs of 50 words make up."""
    found = []
    for own in starts:
        at = np.unique(np.frombuffer(b"".join(own.as_py()), "<i4")).astype(np.int64)
        breaks = np.flatnonzero(np.diff(at) > MIN_WORDS)
        found.append([{"start_word": a, "end_word": b + MIN_WORDS} for a, b in zip(
            at[np.insert(breaks + 1, 0, 0)].tolist(), at[np.append(breaks, len(at) - 1)].tolist())])
    return pa.array(found, pa.list_(PASSAGE))


def passages(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``start_word`` and ``end_word`` of each passage of 50 words or more that occurs in other documents too."""
    prepare(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    seeds = (
        rows.mapInArrow(_starts, "id long, seed long").repartition("seed").sortWithinPartitions("seed", "id")
        .mapInArrow(_shared, "id long, seed long")
    )
    by_document = seeds.groupBy(F.col("id").alias("of")).agg(F.collect_set("seed").alias("seeds"))
    windows = rows.join(by_document, F.col("id") == F.col("of")).select("id", "text", "seeds").mapInArrow(
        _windows, "id long, seed long, starts binary")
    repeated = (
        windows.repartition("seed").sortWithinPartitions("seed", "id").mapInArrow(_shared, "id long, seed long, starts binary")
        .groupBy("id").agg(F.collect_list("starts").alias("starts"))
    )
    in_order = F.arrow_udf(joined, "array<struct<start_word: long, end_word: long>>")("starts")
    return repeated.select(F.col("id").alias(doc_id), F.inline(in_order))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that recur in others."""
    return passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
