"""Phrase counts, ranked search and piece encoding against brute force and the vocabulary's own library."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
from sentencepiece import SentencePieceProcessor

from issuelens.llm import phrases, piece_codec, ranked_search
from tests.llm.texts import words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_phrases(rows, at_least, longest=4):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            own = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(own)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    return counts, totals


def brute_ranks(rows, at_least, top):
    counts, totals = brute_phrases(rows, at_least)
    out = []
    for lang, times in counts.items():
        found = {p: a for p, a in times.items() if len(p) > 1 and a >= at_least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * times[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2000000 * a // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def phrase_rows(rng):
    common = [words(rng, 2), words(rng, 3), words(rng, 4), words(rng, 6)]
    rows = [(None, None), ("en", ""), ("en", " ,;. \n"), ("x y", "Once  only")]
    for i in range(300):
        text = []
        for _ in range(20):
            text += rng.choice(common) if rng.random() < 0.4 else [rng.choice("abcdefgh")]
            text.append(rng.choice(["", "", "", ",", ".\n", "É", "\t"]))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), " ".join(text)))
    return rows * 2


def test_phrases_equal_brute_force_however_they_are_sharded(spark):
    rows = phrase_rows(random.Random(2))
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string")
    counts, totals = brute_phrases(rows, 7)
    expected = {(lang, " ".join(p), a) for lang, times in counts.items() for p, a in times.items() if a >= 7}
    expected |= {(lang, "", n) for lang, n in totals.items() if n}
    for shards, bits in ((1, 20), (3, 15), (2, 26)):  # with 15 bits, many phrases share one
        found = phrases.frequent_phrases(spark, docs, at_least=7, shards=shards, bits=bits).cache()
        got = [(r.lang, r.words, r.times) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    best = phrases.ranked(phrases.scored(found), top=9).select("lang", "rank", "phrase", "a", "l", "r", "score")
    assert sorted(map(tuple, best.collect())) == brute_ranks(rows, 7, 9)


def test_no_documents_have_no_phrases(spark):
    empty = phrases.frequent_phrases(spark, spark.createDataFrame([], "lang string, text string"))
    assert phrases.ranked(phrases.scored(empty)).count() == 0


def brute_search(docs, queries, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = {i: collections.Counter(terms(text)) for i, text in docs}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holders = collections.Counter(t for c in counts.values() for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, own in counts.items():
            m = 50 + 50 * own.total() * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(terms(text)) if own[t]), i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:top], 1)]
    return sorted(out)


def test_searches_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    known = words(rng, 60)
    docs = [(i, " ".join(rng.choices(known, k=rng.choice([1, 5, 30, 200])))) for i in range(500)]
    docs += [(i, "Some copy, of many: " + known[0]) for i in range(500, 700)] + [(900, None), (901, ""), (902, "..."), (-5, known[1] * 2)]
    queries = [(i, " ".join(rng.choices(known, k=rng.choice([1, 3, 20])))) for i in range(40)]
    queries += [(50, "COPY of"), (51, None), (52, "unheard"), (53, known[0]), (54, " ".join(known))]
    monkeypatch.setattr(ranked_search, "PART_BLOCKS", 1)
    monkeypatch.setattr(ranked_search, "PART_QUERIES", 7)
    found = ranked_search.best_documents(
        spark, spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int").repartition(3),
        spark.createDataFrame(queries, "item_id int, text string"), top=10)
    assert sorted(map(tuple, found.select("query", "rank", "doc", "score").collect())) == brute_search(docs, queries, 10)


def test_searches_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(spark, docs.limit(0), queries).count() == 0
    assert ranked_search.best_documents(spark, docs, queries.limit(0)).count() == 0


def test_ids_and_texts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.VOCABULARY)
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    letters = [*"abcdeesth  \n\t▁é́梦中文日本1234.,;\r{}()", "　", "😀", "\x00", "the", "ing", "  ", "    ", " \r", "ed", "�"]
    texts = [None, "", " ", "\n", "</s>", "<0x0A>", " " * 30_000 + "x" * 3000, "".join(rng.choices("etaoinshrdlu", k=30_000))]
    texts += [" " * n + "x" for n in range(70)] + ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = piece_codec.decoded(piece_codec.encoded(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.text == library.decode(ids)
    assert piece_codec.encoded(docs.limit(0), path).count() == 0


def test_any_ids_decode_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.VOCABULARY)
    library, vocabulary = SentencePieceProcessor(model_file=path), piece_codec.Vocabulary(path)
    rng = np.random.default_rng(3)
    for _ in range(2000):
        ids = rng.permutation(np.concatenate((rng.integers(1, 32000, 5), rng.integers(3, 259, 6)))).tolist()
        assert piece_codec.decode(vocabulary, ids) == library.decode(ids)


def test_checksums_of_encoded_documents(spark, small_dir):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.VOCABULARY))
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    rows = piece_codec.document_pieces(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))))
