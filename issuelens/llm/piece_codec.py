"""Encoding texts into the ids of a byte-pair piece vocabulary, and decoding them.

White space belongs to the word that follows it, and no piece reaches from one word into the next. So the
distinct new words of many texts are encoded together. Their letters lie in one flat array, and all words merge
at the same time: each round finds the best pair of every word, merges its occurrences from the left and
closes the gaps. A word leaves the array once none of its pairs is a piece. Few words need many rounds (very long ones, or long
runs of spaces); those are finished pair by pair with a heap, so time stays in proportion to the text.

A merge can make a pair that is better than the one just merged. Where the vocabulary allows that, a round merges the first
occurrence only. Letters outside the vocabulary become their UTF-8 bytes. Null and empty texts have the end id only and decode
to an empty text. Repeated rows are encoded each. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import prepare

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers
ROUNDS = 200  # words unfinished after these are finished one by one
NEVER = np.int32(2**31 - 1)


class Vocabulary:
    """The pieces of a model: which pairs merge into which piece, and in what order."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.end_id = model.eos_id()
        self.byte_ids = np.zeros(256, np.int32)
        self.pieces = [b""] * size
        plain = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.pieces[i] = bytes([value])
            elif model.is_unknown(i):
                self.pieces[i] = model.decode([i]).encode()
            elif not model.is_control(i):
                plain[piece] = i
                self.pieces[i] = piece.replace(SPACE, " ").encode()
        symbols = dict(plain)
        for letter in sorted(set("".join(plain))):  # letters that occur in pieces only
            symbols.setdefault(letter, size + len(symbols) - len(plain))
        self.outside = size + len(symbols) - len(plain)  # any other letter
        self.letters = np.full(0x110000, self.outside, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.letters[ord(text)] = i
        self.n_pieces = size

        scores = np.array([model.get_score(i) for i in range(size)])
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = sorted(
            (symbols[text[:cut]] * (self.outside + 1) + symbols[text[cut:]], i)
            for text, i in plain.items() for cut in range(1, len(text))
            if text[:cut] in symbols and text[cut:] in symbols)
        self.pair_keys = np.array([*(k for k, _ in pairs), 1 << 62], np.int64)
        self.pair_piece = np.array([*(i for _, i in pairs), 0], np.int32)
        self.rank = order
        # Making one of these pieces can open a pair that ranks as high or higher.
        left, right = np.divmod(self.pair_keys[:-1], self.outside + 1)
        made = order[self.pair_piece[:-1]]
        self.opens = np.zeros(int(order.max(initial=0)) + 1, bool)
        for part in (left, right):
            inside = part < size
            part, by = part[inside], made[inside]
            self.opens[order[part[by <= order[part]]]] = True
        self.newline_apart = not any("\n" in piece for piece in plain)

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes and its rank, ``NEVER`` if they make none."""
        keys = left.astype(np.int64) * (self.outside + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        piece = self.pair_piece[at]
        return piece, np.where(self.pair_keys[at] == keys, self.rank[piece], NEVER)


class Encoder:
    """Ids of texts, exactly as the model's own library gives them."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        ends = " \n" if self.vocabulary.newline_apart else " "
        self.words = re.compile(f"\n| *[^{ends}]+| +" if self.vocabulary.newline_apart else " *[^ ]+| +").findall
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit integers, without the end id."""
        words = [self.words(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self.encode_words(new)))
        find = self.known.__getitem__
        return [b"".join(map(find, own)) for own in words]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Merge all words round by round."""
        v = self.vocabulary
        text = "".join(words).replace(" ", SPACE)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = v.letters[codes]
        done: list[bytes] = [b""] * len(words)
        # A letter outside the vocabulary is carried as a negative number: its code.
        lost = symbols == v.outside
        shown = np.where(lost | (symbols >= v.n_pieces), -1 - codes.astype(np.int64), symbols).astype(np.int32)
        word = np.arange(len(words))
        piece, rank = self._pairs(symbols, lengths)
        for _ in range(ROUNDS):
            if not len(word):
                return done
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            finished = best == NEVER
            if finished.any():
                self._emit(done, word[finished], lengths[finished], shown[np.repeat(finished, lengths)])
                keep = np.repeat(~finished, lengths)
                symbols, shown, piece, rank = symbols[keep], shown[keep], piece[keep], rank[keep]
                word, lengths, best = word[~finished], lengths[~finished], best[~finished]
                if not len(word):
                    return done
                starts = np.cumsum(lengths) - lengths
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            owner = np.searchsorted(starts, hits, "right") - 1
            first = np.concatenate(([True], owner[1:] != owner[:-1]))
            fresh = np.concatenate(([True], hits[1:] != hits[:-1] + 1)) | first  # begins a run of overlapping pairs
            at = np.arange(len(hits))
            even = (at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0
            chosen = np.where(v.opens[best[owner]], first, even)
            hits, owner = hits[chosen], owner[chosen]
            symbols[hits] = shown[hits] = piece[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[hits] = True
            before = hits[hits > starts[owner]] - 1
            before -= ~keep[before]
            touched[before] = True
            symbols, shown, piece, rank, touched = symbols[keep], shown[keep], piece[keep], rank[keep], touched[keep]
            lengths = lengths - np.bincount(owner, minlength=len(lengths))
            last = np.cumsum(lengths) - 1
            again = np.flatnonzero(touched)
            piece[again], rank[again] = v.merged(symbols[again], symbols[np.minimum(again + 1, len(symbols) - 1)])
            rank[last] = NEVER
        for i, end, n in zip(word.tolist(), np.cumsum(lengths).tolist(), lengths.tolist()):
            own = self._finish(symbols[end - n : end].tolist(), shown[end - n : end].tolist())
            self._emit(done, np.array([i]), np.array([len(own)]), np.array(own, np.int32))
        return done

    def _pairs(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece, rank = self.vocabulary.merged(symbols, np.concatenate((symbols[1:], symbols[:1])))
        rank[np.cumsum(lengths) - 1] = NEVER
        return piece, rank

    def _emit(self, done: list[bytes], word: np.ndarray, lengths: np.ndarray, shown: np.ndarray) -> None:
        """Store finished words, letters outside the vocabulary as their bytes."""
        outside = np.flatnonzero(shown < 0)
        if len(outside):
            letters = [chr(-1 - c).encode("utf-8", "replace") for c in shown[outside].tolist()]
            sizes = np.ones(len(shown), np.int64)
            sizes[outside] = list(map(len, letters))
            to = np.cumsum(sizes)
            ends = to[np.cumsum(lengths) - 1]
            spread = np.repeat(shown, sizes)
            spread[np.repeat(shown < 0, sizes)] = self.vocabulary.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
            shown = spread
        else:
            ends = np.cumsum(lengths)
        data = shown.astype("<i4").tobytes()
        at = 0
        for i, end in zip(word.tolist(), (4 * ends).tolist()):
            done[i] = data[at:end]
            at = end

    def _finish(self, symbols: list[int], shown: list[int]) -> list[int]:
        """Merge one word to its end, the best and leftmost pair first."""
        v = self.vocabulary
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        keys, pieces, ranks = self._lists()
        heap = []

        def add(i: int, j: int) -> None:
            piece = keys.get(symbols[i] * (v.outside + 1) + symbols[j])
            if piece is not None:
                heapq.heappush(heap, (ranks[piece], i, j, symbols[i], symbols[j], piece))

        for i in range(n - 1):
            add(i, i + 1)
        while heap:
            _, i, j, left, right, piece = heapq.heappop(heap)
            if symbols[i] != left or symbols[j] != right or after[i] != j:
                continue
            symbols[i] = shown[i] = piece
            symbols[j] = -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                add(i, after[i])
            if before[i] >= 0:
                add(before[i], i)
        return [x for x, s in zip(shown, symbols) if s != -1]

    def _lists(self):
        if not hasattr(self, "_plain"):
            v = self.vocabulary
            self._plain = dict(zip(v.pair_keys[:-1].tolist(), v.pair_piece[:-1].tolist())), v.pieces, v.rank.tolist()
        return self._plain


def _mark_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("issuelens.mark_each_byte", _mark_each_byte)


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of ``ids``: the pieces joined, without the space that encoding puts before a text."""
    pieces = vocabulary.pieces
    text = b"".join(map(pieces.__getitem__, ids))
    if text[:1] == b" " and next(i for i in ids if pieces[i]) != vocabulary.byte_ids[0x20]:
        text = text[1:]
    return text.decode("utf-8", "issuelens.mark_each_byte")


def _encoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        end = np.array([encoder.vocabulary.end_id], "<i4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = [ids + end for ids in encoder.ids(part.column("text").to_pylist())]
                offsets = np.concatenate(([0], np.cumsum(list(map(len, own))) // 4)).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(own))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "ids"])
    return encode


def encoded(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``ids``, the end id last. ``vocabulary`` is a path on every executor."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(_encoder(vocabulary), f"id {kind}, ids array<int>").withColumnRenamed("id", doc_id)


def _decoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [decode(vocabulary, ids or []) for ids in part.column("ids").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))
    return run


def decoded(rows: DataFrame, vocabulary: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row of ``doc_id`` and ``ids`` the decoded ``text`` as well; null ids give an empty text."""
    rows = rows.select(F.col(doc_id).alias("id"), F.col(ids).alias("ids"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(_decoder(vocabulary), f"id {kind}, ids array<int>, text string").withColumnRenamed("id", doc_id)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with checksums in place of ids and texts."""
    prepare(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = decoded(encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
