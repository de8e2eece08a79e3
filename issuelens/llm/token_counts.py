"""Counting the tokens of texts under a unigram model, without tokenizing each text.

A text has as many tokens as its words together. The distinct words of many texts form a trie. A word's best
split into vocabulary pieces is found from left to right: the best score up to a letter
depends only on the letters before it. So the scores along a shared beginning are computed once, and the trie's
ends store the token counts that the texts then sum up. The trie is walked depth first, which is the
order of the sorted words, with the scores of the current path on a stack.

Pieces are ranked by how common they are, and by Zipf's law the n-th has a probability in
proportion to 1/n. A letter that no piece covers counts as its UTF-8 bytes. Words are parted by white space. Null
and empty texts have no tokens. Repeated rows are counted each. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import prepare

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNCOVERED = -30.0  # score of each letter that no piece covers
KNOWN_WORDS = 1_000_000  # words whose counts a worker remembers


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, control and byte pieces left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    scale = math.log(sum(1 / (n + 1) for n in range(len(ids))))
    return {model.id_to_piece(i): -math.log(n + 1) - scale for n, i in enumerate(ids)}


def count_words(words: Iterable[str], scores: dict[str, float], longest: int) -> dict[str, int]:
    """Tokens of each distinct word in its most probable split; of equal splits, the one with fewer tokens."""
    counts = {}
    before = ""
    best = [(0.0, 0)]  # per letter of the current path: score and minus the tokens
    for word in sorted(set(words)):
        text = WORD_START + word
        shared = len(os.path.commonprefix((before, text)))
        del best[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            score, tokens = best[end - 1]
            found = (score + UNCOVERED, tokens - len(text[end - 1].encode(errors="replace")))
            for start in range(max(0, end - longest), end):
                value = scores.get(text[start:end])
                if value is not None:
                    score, tokens = best[start]
                    if (score + value, tokens - 1) > found:
                        found = (score + value, tokens - 1)
            best.append(found)
        counts[word] = -best[-1][1]
        before = text
    return counts


def _counter(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(path)
        longest = max(map(len, scores), default=1)
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words = [(t.as_py() or "").split() for t in part.column("text")]
                if len(known) > KNOWN_WORDS:
                    known = {}
                known.update(count_words(set().union(*words).difference(known), scores, longest))
                find = known.__getitem__
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(map(len, words), pa.int64()),
                    pa.array([sum(map(find, own)) for own in words], pa.int64()),
                ], ["id", "n_words", "n_tokens"])
    return count


def counted(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_words`` and ``n_tokens``. ``vocabulary`` is a path on every executor."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(_counter(vocabulary), f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", doc_id)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, for budgets and mixing weights."""
    prepare(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return counted(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
