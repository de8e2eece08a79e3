"""The best documents for each of many texts, by how well their words match.

A document's score is the sum of the impacts of the terms that it shares with the text: rare terms count more, and repeats
count less and less, the more so in long documents. Documents are indexed in parts of bounded size. A part keeps, for each
term, the list of its documents with their impacts, and over each list a sparse table that gives the greatest impact
within any range of documents in constant time.

A search begins with all documents of a part as one interval. The sum of each term's greatest impact there bounds the score of
every document in it. The intervals with the highest bounds are taken first and split at the document with the greatest single
impact, which is scored exactly. A part is done once no interval can hold a document among the best. So most
documents are never looked at, and the result is exact.

Terms are runs of letters and digits; all letters beyond ASCII count, and only A-Z are lower-cased. Null and empty texts have no terms
and are never found, nor is a document without a shared term. Repeated rows count as documents of their own. Empty tables give an empty
result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.bits import among, bit_table
from issuelens.llm.words import slices
from issuelens.session import new_workspace, prepare

TOP = 50
TABLE_BITS = 24  # the bit table of wanted terms takes 2 MB
PART_BLOCKS = 8  # blocks of about 2 MB of text that are searched together
PART_QUERIES = 5_000  # texts that one task searches for
AT_ONCE = 32  # intervals that are split in one go

GAPS = np.zeros(256, bool)
GAPS[:128] = [not chr(c).isalnum() for c in range(128)]

POSTINGS = "block long, term long, docs binary, times binary, n_docs long, n_terms long"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text."""
    for batch in batches:
        for part in slices(batch.column("text"), space=GAPS):
            for i in range(len(part.bounds) - 1):
                terms = np.unique(part.hashes[part.bounds[i] : part.bounds[i + 1]])
                if len(terms):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([part.first + i])), pa.array([terms.view(np.int64)], pa.list_(pa.int64()))],
                        ["id", "terms"])


def _indexer(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per block of documents: one row with their ids and lengths (no term), and one for each wanted term."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for part in slices(batch.column("text"), space=GAPS):
                lengths = np.diff(part.bounds)
                doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
                kept = among(wanted.value, part.hashes)
                terms, doc = part.hashes[kept], doc[kept]
                order = np.lexsort((doc, terms))
                terms, doc = terms[order], doc[order]
                fresh = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])))[: len(terms)])
                times = np.diff(np.append(fresh, len(terms))).astype(np.int32)
                terms, doc = terms[fresh], doc[fresh]
                starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)])
                cuts = np.append(starts, len(terms)).tolist()
                rows = [(block, None, ids[part.first : part.first + len(lengths)].tobytes(), lengths.astype(np.int64).tobytes(),
                         int((lengths > 0).sum()), int(lengths.sum()))]
                rows += [(block, term, doc[a:b].tobytes(), times[a:b].tobytes(), b - a, 0)
                         for term, a, b in zip(terms[starts].view(np.int64).tolist(), cuts, cuts[1:])]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["block", "term", "docs", "times", "n_docs", "n_terms"])
                block += 1
    return index


class PartIndex:
    """The documents of one part and the posting lists of the wanted terms, one list after the other."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        own, lists = rows.filter(rows["term"].is_null()), rows.filter(rows["term"].is_valid())
        blocks = own["block"].to_numpy()
        ids = [np.frombuffer(x, np.int64) for x in own["docs"].to_pylist()]
        lengths = np.concatenate([np.frombuffer(x, np.int64) for x in own["times"].to_pylist()])
        first = dict(zip(blocks.tolist(), (np.cumsum(list(map(len, ids))) - list(map(len, ids))).tolist()))
        # Documents are laid out by length, so that those with many terms stand together.
        order = np.argsort(-lengths, kind="stable")
        self.ids = np.concatenate(ids)[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.size = len(order)

        docs = [np.frombuffer(x, np.int32) for x in lists["docs"].to_pylist()]
        sizes = np.array(list(map(len, docs)), np.int64)
        self.terms, term = np.unique(lists["term"].to_numpy(), return_inverse=True)
        offset = np.array([first[b] for b in lists["block"].to_pylist()], np.int64)
        doc = np.concatenate([*docs, np.zeros(0, np.int32)]) + np.repeat(offset, sizes)
        times = np.concatenate([np.frombuffer(x, np.int32) for x in lists["times"].to_pylist()] + [np.zeros(0, np.int32)]).astype(np.int64)
        drag = _drag(lengths, n_docs, n_terms)
        impact = 1_000_000_000 * times // (1000 * times + drag[doc])
        keys = np.repeat(term, sizes) * self.size + place[doc]
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order].astype(np.int32)
        self.starts = np.searchsorted(self.keys, np.arange(len(self.terms) + 1) * self.size)
        # greatest[j][i] is where the greatest of the 2**j impacts from i on stands.
        at = np.arange(len(self.keys), dtype=np.int32)
        self.greatest = [at]
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 << len(self.greatest) - 1 <= longest:
            half = 1 << len(self.greatest) - 1
            before = self.greatest[-1]
            after = np.concatenate((before[half:], before[len(before) - half :]))
            self.greatest.append(np.where(self.impact[after] > self.impact[before], after, before))
        self.greatest = np.stack(self.greatest)

    def peaks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the greatest impact of each range ``a:b`` stands; ``a`` itself for an empty one."""
        level = np.frexp(np.maximum(b - a, 1))[1] - 1
        left = self.greatest[level, np.minimum(a, len(self.keys) - 1)]
        right = self.greatest[level, np.maximum(b - (1 << level), 0)]
        return np.where(self.impact[right] > self.impact[left], right, left)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best documents, and of all that tie with the last."""
        at = np.searchsorted(self.terms, terms)
        known = (at < len(self.terms)) & (weights > 0)
        known[known] = self.terms[at[known]] == terms[known]
        at, weights = at[known], weights[known]
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if not len(at):
            return docs[0], scores[0]
        list_key = at * self.size
        # Intervals: for each term, the range of its list that lies in the interval.
        a, b = self.starts[at][None, :], self.starts[at + 1][None, :]
        bound, split = self._bounds(a, b, weights)
        least, best = 1, np.zeros(0, np.int64)
        while len(bound):
            if len(bound) > AT_ONCE:
                taken = np.zeros(len(bound), bool)
                taken[np.argpartition(-bound, AT_ONCE)[:AT_ONCE]] = True
            else:
                taken = np.ones(len(bound), bool)
            doc, low, high = split[taken], a[taken], b[taken]
            wanted = list_key + doc[:, None]
            middle = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(middle, len(self.keys) - 1)] == wanted
            score = np.where(held, self.impact[np.minimum(middle, len(self.keys) - 1)] * weights, 0).sum(1)
            docs.append(doc)
            scores.append(score)
            best = np.concatenate((best, score))
            if len(best) >= top:
                best = np.partition(best, len(best) - top)[len(best) - top :]
                least = max(1, int(best.min()))
            low, high = np.concatenate((low, middle + held)), np.concatenate((middle, high))
            more, where = self._bounds(low, high, weights)
            rest = ~taken & (bound >= least)
            good = more >= least
            a, b = np.concatenate((a[rest], low[good])), np.concatenate((b[rest], high[good]))
            bound, split = np.concatenate((bound[rest], more[good])), np.concatenate((split[rest], where[good]))
        doc, score = np.concatenate(docs), np.concatenate(scores)
        good = score >= least
        return self.ids[doc[good]], score[good]

    def _bounds(self, a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval the highest score possible, and the document with the greatest single impact."""
        peak = self.peaks(a, b)
        impact = np.where(a < b, self.impact[peak] * weights, 0)
        most = impact.argmax(1)
        return impact.sum(1), self.keys[np.take_along_axis(peak, most[:, None], 1)[:, 0]] % self.size


def _drag(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What slows the growth of a term's impact with its repeats: the document's length against the average one."""
    return 20 * (50 + np.array([50 * n * n_docs // max(1, n_terms) for n in lengths.tolist()], np.int64))


def _searcher(n_docs: int, n_terms: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(documents: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if documents.num_rows and queries.num_rows:
            index = PartIndex(documents, n_docs, n_terms)
            for query, terms, weights in zip(queries["id"].to_pylist(), queries["terms"], queries["weights"]):
                ids, scores = index.search(np.asarray(terms.values), np.asarray(weights.values), top)
                best = np.lexsort((ids, -scores))[:top]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "doc", "score"), columns)))
    return search


def best_documents(
    spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", query_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``top`` documents for each query: ``query``, ``rank`` (from 1), ``doc``, ``score``. Both ids are integers.

    Equal scores go by the smaller document id.
    """
    folder = new_workspace(spark, "ranked-search")
    texts = queries.select(F.col(query_id).cast("long").alias("id"), F.col(text).alias("text"))
    texts.mapInArrow(_terms, "id long, terms array<long>").write.parquet(f"{folder}/queries")
    texts = spark.read.schema("id long, terms array<long>").parquet(f"{folder}/queries")
    terms = texts.select("id", F.explode("terms").alias("term"))
    wanted = spark.sparkContext.broadcast(bit_table(terms, "term", TABLE_BITS))
    docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_indexer(wanted), POSTINGS).write.parquet(
        f"{folder}/postings")
    postings = spark.read.schema(POSTINGS).parquet(f"{folder}/postings")

    n_blocks, n_docs, n_terms = postings.where("term IS NULL").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = postings.where("term IS NOT NULL").groupBy("term").agg(F.sum("n_docs").alias("n"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1))).cast("long")
    weighted = terms.join(holders, "term").groupBy("id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    parts = -(-n_blocks // PART_BLOCKS) or 1
    groups = -(-texts.count() // PART_QUERIES) or 1

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = postings.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).withColumn("group", every(groups))
    right = weighted.select("id", "terms.term", "terms.weight", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
    right = right.select("id", F.col("term").alias("terms"), F.col("weight").alias("weights"), "group", every(parts).alias("part"))
    found = left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(
        _searcher(n_docs, n_terms, top), "query long, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query", "rank", "doc", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    prepare(spark)
    found = best_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
