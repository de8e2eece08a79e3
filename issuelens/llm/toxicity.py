"""Scoring texts for abuse, misspelled terms included.

A lexicon of word beginnings that mark abusive texts is learned from labelled rows. The lexicon is a trie, and
a Levenshtein automaton is run along it: together they accept every word that begins like a term, or
like a term with one letter changed, added, left out or swapped with the next. The first letter must be right,
and short terms must be spelled right. What a misspelled match is worth is learned per term too, so
that common words which merely look like a term count for nothing.

A match is weighed by the words around it: less within quotation marks or next to a reporting word,
as in a quotation, and more in the company of other matches. A small logistic regression turns the
strongest window and the matches of the whole text into a score.

Null and empty texts have no match and get the score of such texts. Repeated rows are scored each.
Labels that are null are not used. An empty table gives an empty result. Without labels of both kinds nothing can be learned:
every score is then the share of abusive labels, or 0. Only the id and text are read, whatever other columns there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.words import shingle_set, slices
from issuelens.session import prepare

MAX_LABELLED = 10_000  # about so many labelled rows are learned from at most
MAX_TERMS = 300
MIN_EVIDENCE = 25.0  # likelihood ratio statistic of a term; chance reaches it once in two million
SHORTEST, LONGEST = 4, 12  # letters of a term
SHORTEST_MISSPELLED = 5
WINDOW = 8  # words on either side that make a match's context
QUOTED = 0.1  # what a quoted match is worth

WORD = re.compile(r"\w(?:[\w*@$!]*\w)?")
QUOTES = re.compile(r"[\"“”„«»]")
# Words that introduce what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("said called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())


class Automaton:
    """Finds the best term that a word begins with, at most one edit away.

    A state is a set of places in the trie, each with the edits made so far and, halfway through a swap of
    two letters, the letter still due. States and their steps are made when first needed.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.fuzzy: list[bool] = [False]
        for i, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= len(term) >= SHORTEST_MISSPELLED
            self.term[node] = i
        self.steps: list[dict[str, int]] = []
        self.states: list[frozenset] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.ids: dict[frozenset, int] = {}
        self._state({(0, 0, "")})

    def _state(self, places: set[tuple[int, int, str]]) -> int:
        # A letter left out: go on to a child without reading.
        places |= {(child, 1, "") for node, edits, due in places if not edits and not due and node
                   for child in self.children[node].values() if self.fuzzy[child]}
        key = frozenset(places)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            found = [(edits, self.term[node]) for node, edits, due in key if not due and self.term[node] >= 0
                     and (not edits or self.fuzzy[node])]
            self.accepts.append(min(found) if found else None)
        return self.ids[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self.states[state]:
            if due:
                if letter == due:
                    after.add((node, edits, ""))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits, ""))
            if edits or not node:
                continue
            if self.fuzzy[node]:
                after.add((node, 1, ""))
            for other, child in self.children[node].items():
                if self.fuzzy[child] and other != letter:
                    after.add((child, 1, ""))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        found = self._state(after) if after else -1
        if len(self.steps[state]) < 5000:
            self.steps[state][letter] = found
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, term) of the closest term, or None."""
        state, best = 0, None
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                break
            found = self.accepts[state]
            if found and (best is None or found < best):
                best = found
                if not found[0]:
                    break
        return best


def matches(automaton: Automaton, text: str) -> tuple[int, list[tuple[int, int, int, bool]]]:
    """The number of words, and per match its word's position, term, edits and whether it is quoted."""
    low = text.lower()
    words = WORD.findall(low)
    hits = {w: m for w in set(words) if (m := automaton.match(w))}
    if not hits:
        return len(words), []
    marks = [m.start() for m in QUOTES.finditer(low)]
    found, starts = [], [m.start() for m in WORD.finditer(low)] if marks else []
    for i, word in enumerate(words):
        if word in hits:
            edits, term = hits[word]
            near = words[max(0, i - WINDOW) : i]
            quoted = not REPORTING.isdisjoint(near)
            if marks and not quoted:
                before, after = starts[max(0, i - WINDOW)], starts[min(len(starts) - 1, i + WINDOW)] + 1
                opened = sum(m < starts[i] for m in marks)
                quoted = opened % 2 == 1 and marks[opened - 1] >= before and opened < len(marks) and marks[opened] <= after
            found.append((i, term, edits, quoted))
    return len(words), found


@dataclass
class Model:
    """Terms, what an exact and a misspelled match of each is worth, and the regression's weights."""

    terms: list[str]
    worth: list[tuple[float, float]] = field(default_factory=list)
    weights: tuple[float, ...] = (-20.0, 0.0, 0.0, 0.0)

    def features(self, n_words: int, found: list[tuple[int, int, int, bool]]) -> tuple[float, float, float]:
        """The strongest window's sum, the whole text's sum, and that sum for its length."""
        at = [(i, self.worth[term][edits] * (QUOTED if quoted else 1.0)) for i, term, edits, quoted in found]
        best = total = inside = 0.0
        first = 0
        for i, value in at:
            total += value
            inside += value
            while at[first][0] < i - 2 * WINDOW:
                inside -= at[first][1]
                first += 1
            best = max(best, inside)
        return math.log1p(max(best, 0.0)), math.log1p(max(total, 0.0)), math.log1p(100 * max(total, 0.0) / (n_words + 50))

    def score(self, n_words: int, found: list[tuple[int, int, int, bool]]) -> float:
        """Between 0 and 1."""
        x = self.weights[0] + sum(w * f for w, f in zip(self.weights[1:], self.features(n_words, found)))
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            words = {w[:LONGEST] for w in WORD.findall((text.as_py() or "").lower()) if len(w) >= SHORTEST}
            counts[toxic.as_py()].update({w[:n] for w in words for n in range(SHORTEST, len(w) + 1)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
            "clean": pa.array([counts[0][t] for t in terms], pa.int64())})


def smallest_shingle(texts: pa.Array) -> pa.Array:
    """The smallest hash of a text's shingles of four words; most near copies share it."""
    out = []
    for part in slices(texts):
        for a, b in zip(part.bounds, part.bounds[1:]):
            out.append(int(shingle_set(part.hashes[a:b], 4)[0].view(np.int64)) if b > a else 0)
    return pa.array(out, pa.int64())


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Likelihood ratio statistic of a term that is more common in abusive texts, else 0."""
    if toxic * n_clean <= clean * n_toxic:
        return 0.0
    share, n = (toxic + clean) / (n_toxic + n_clean), n_toxic + n_clean
    cells = [(toxic, n_toxic * share), (clean, n_clean * share),
             (n_toxic - toxic, n_toxic * (1 - share)), (n_clean - clean, n_clean * (1 - share))]
    return 2 * sum(o * math.log(o / e) for o, e in cells if o and e) if n else 0.0


def choose_terms(counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int) -> list[str]:
    """The beginnings with the most evidence, none of which begins another."""
    ranked = sorted(((-_evidence(t, c, n_toxic, n_clean), -len(term), term) for term, t, c in counts))
    chosen: list[str] = []
    for evidence, _, term in ranked:
        if -evidence < MIN_EVIDENCE or len(chosen) == MAX_TERMS:
            break
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen.append(term)
    return chosen


def _log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def regression(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - penalty @ w)
    return tuple(float(v) for v in w)


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Model:
    """A model from texts labelled 1 (abusive) or 0. Of near copies with one label, one is used.

    The caller bounds the number of rows: their matches are brought to the driver.
    """
    rows = (
        labelled.where(F.col(toxic).isin(0, 1)).select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
        .withColumn("copies", F.arrow_udf(smallest_shingle, "long")("text")).dropDuplicates(["copies", "toxic"]).drop("copies").checkpoint()
    )
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Model([], weights=(20.0 if n_toxic else -20.0, 0.0, 0.0, 0.0))
    counts = (
        rows.mapInArrow(_beginnings, "term string, toxic long, clean long").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") * n_clean > 3 * F.col("clean") * n_toxic))
        .orderBy(F.desc(F.col("toxic") - F.col("clean") * (n_toxic / n_clean)), "term").limit(100 * MAX_TERMS)
    )
    model = Model(choose_terms([tuple(r) for r in counts.collect()], n_toxic, n_clean))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(model.terms)
        for batch in batches:
            found = [matches(automaton, t.as_py() or "") for t in batch.column("text")]
            kind = pa.list_(pa.struct([("at", pa.int64()), ("term", pa.int64()), ("edits", pa.int64()), ("quoted", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                pa.array([[dict(zip(("at", "term", "edits", "quoted"), h)) for h in own] for _, own in found], kind),
            ], ["toxic", "n_words", "found"])

    seen = [(r["toxic"], r["n_words"], [tuple(h) for h in r["found"]]) for r in rows.mapInArrow(
        find, "toxic int, n_words long, found array<struct<at: long, term: long, edits: long, quoted: boolean>>").collect()]
    documents = Counter((toxic, term, edits) for toxic, _, own in seen for term, edits in {h[1:3] for h in own})
    for i in range(len(model.terms)):
        exact = max(0.0, _log_odds(documents[1, i, 0], documents[0, i, 0], n_toxic, n_clean))
        near = documents[1, i, 1], documents[0, i, 1]
        misspelled = _log_odds(*near, n_toxic, n_clean) if sum(near) >= 3 else exact * 0.7
        model.worth.append((exact, min(exact, max(0.0, misspelled))))
    model.weights = regression(np.array([model.features(n, own) for _, n, own in seen]), np.array([t for t, _, _ in seen]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Texts and labels of about ``most`` documents at most, chosen by a hash of their ids.

    Held-out ids (CRC-32 of the id as text divisible by 5) are never used. The chosen labels are few by
    construction, so they are sent to all executors.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic")
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id: str):
    """Whether a document is kept out of learning, to measure on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for texts that are more likely abusive."""

    automaton: list[Automaton] = []  # made once by each worker

    def score(texts: pa.Array) -> pa.Array:
        if not automaton:
            automaton.append(Automaton(model.terms))
        return pa.array([model.score(*matches(automaton[0], t.as_py() or "")) for t in texts], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is abusive, learned from the labelled ones that are not held out."""
    prepare(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
