"""Packing documents into training sequences of powers of two.

A document's token count is written as a sum of powers of two: as many pieces of the longest
length as fit, then one piece for each bit of what is left. Every piece is a sequence of its own, so
no sequence holds two documents and none needs padding. A training run draws each of its
batches from the sequences of one length.

Each document ends with an end token, so a null or empty text is one piece of one token. Repeated
rows are packed once each. Other columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import prepare

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
MAX_LENGTH = 2048
KNOWN_WORDS = 1_000_000  # a worker remembers the ids of twice as many words at most
WORD_END = "</w>"
SENTENCE_MARKS = ".,;:!?"
# Python's split() also parts texts at these, which the tokenizer takes as symbols.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two that sum to ``tokens``, longest first; ``longest`` is a power of two itself."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins across white space and ignores case.

    Such a tokenizer gives a text the ids of its words, one after the other. Words recur, so their
    ids are remembered, and only new words are tokenized: plain words many at a time, told apart again by
    the mark that the vocabulary puts on the last token of a word.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The same for texts of letters only, tokenized as one text."""
        [data] = self._encode([" ".join(words)])
        ends = 4 * (np.flatnonzero(self.last[np.frombuffer(data, "<u4")]) + 1)
        if len(ends) != len(words):
            return self._encode(words)
        ends = ends.tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, new: set[str]) -> None:
        parts, whole = {}, []
        for word in new:
            low = word if "\u03a3" in word else word.lower()  # the tokenizer has one small sigma only
            stem = low.rstrip(SENTENCE_MARKS)
            if stem.isalpha():
                parts[word] = stem, low[len(stem):]
            else:
                whole.append(word)
        known = self.known
        stems = list({stem for stem, _ in parts.values() if stem not in known})
        known.update(zip(stems, self._encode_words(stems)))
        whole += {marks for _, marks in parts.values() if marks not in known}
        known.update(zip(whole, self._encode(whole)))
        known.update({word: known[stem] + known[marks] for word, (stem, marks) in parts.items()})

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        words = [None if NOT_SPACE.search(t) else t.split() for t in texts]
        if len(self.known) > KNOWN_WORDS:  # words that recur come back from the older ones
            self.older, self.known = self.known, {"": b""}
        new = set().union(*filter(None, words)).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(new - again)
        find = self.known.__getitem__
        return [self._encode([t])[0] if own is None else b"".join(map(find, own)) for t, own in zip(texts, words)]


def _packer(path: str, longest: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                row, start, length, total, ids = [], [], [], [], []
                for i, own in enumerate(tokenizer.ids(texts)):
                    own += end
                    done = 0
                    for n in piece_lengths(len(own) // 4, longest):
                        row.append(i)
                        start.append(done)
                        length.append(n)
                        total.append(len(own) // 4)
                        ids.append(own[4 * done : 4 * (done + n)])
                        done += n
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(row, pa.int64())),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "doc_tokens": pa.array(total, pa.int64()), "input_ids": pa.array(ids, pa.binary()),
                })
    return pack


def packed(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
           longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``input_ids`` (little-endian unsigned 32-bit), ``sequence_id``.

    ``vocabulary`` is the path of the tokenizer's file on every executor. Sequence ids are unique, and the same again
    when a task is repeated, since they number the rows of each part of the input.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    pieces = rows.mapInArrow(
        _packer(vocabulary, longest, end_id),
        f"id {kind}, start long, length long, doc_tokens long, input_ids binary")
    return pieces.withColumnRenamed("id", doc_id).withColumn("sequence_id", F.monotonically_increasing_id())


def vocabulary_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def digest(pieces: DataFrame) -> DataFrame:
    """Sequences with a checksum in place of their ids, to compare runs without moving all tokens."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for training, with a checksum of each sequence."""
    prepare(spark)
    return digest(packed(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path()))
