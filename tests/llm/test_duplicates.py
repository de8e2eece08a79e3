"""Line, passage and near-copy deduplication and benchmark search against brute force."""

from __future__ import annotations

import random

import numpy as np

from issuelens.llm import decontamination, line_dedup, passage_dedup, set_join
from tests.llm.texts import table, words


def test_common_lines_stay_in_the_largest_id_only(spark):
    common, rare = "This very line recurs in many documents, over and over.", "This line is long enough too but is held by four only."
    texts = [f"{common}\nown {i}\n {common.upper()}\t" for i in range(5)] + [f"{rare}\n{i}" for i in range(4)] + [None, "", common[:39]]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in line_dedup.stripped(spark, docs).collect()}
    assert [rows[i].text for i in range(1, 5)] == [f"own {i}" for i in range(4)]
    assert rows[5].text == texts[4] and rows[6].text == texts[5]
    assert tuple(rows[1]._lines)[1:] == (3, 2) and tuple(rows[10]._lines)[1:] == (1, 0)
    assert rows[12].text == common[:39] and rows[1].source == "host0"
    assert line_dedup.stripped(spark, table(spark, [])).count() == 0


def test_runs_give_the_same_however_they_are_batched(spark):
    rng = random.Random(3)
    lines = [" ".join(words(rng, 12)) for _ in range(30)]
    docs = table(spark, ["\n".join(rng.choices(lines, k=6)) for _ in range(60)])
    results = [sorted(map(tuple, line_dedup.stripped(spark, docs, batches=n).select("doc_id", "text").collect())) for n in (1, 5)]
    assert results[0] == results[1]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"new{rng.random()}"
    return text


def brute_components(texts, shingle, percent):
    sets = {}
    for i, text in enumerate(texts, 1):
        own = (text or "").lower().split()
        n = min(shingle, len(own))
        sets[i] = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} if own else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in range(1, i):
            if sets[i] and label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "one", "one two three", "ONE two  three"]
    for size in (6, 8, 10, 13, 20, 40, 41, 90, 200, 1500):
        base = words(rng, size)
        texts += [" ".join(edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 5, size // 40, size // 25]))) for _ in range(25)]
        texts += [" ".join(base[:n]) for n in range(size - 3, size)]
    rng.shuffle(texts)
    for shingle, percent, block in ((4, 85, set_join.BLOCK), (2, 80, 7)):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in set_join.components(spark, table(spark, texts), shingle=shingle, percent=percent, block=block).collect()}
        assert got == brute_components(texts, shingle, percent)
    assert set_join.components(spark, table(spark, [])).count() == 0


def test_a_template_that_many_different_texts_share_is_compared_block_by_block(spark):
    rng = random.Random(13)
    template = words(rng, 60, 10**6)
    texts = [" ".join(template + words(rng, rng.choice([3, 8, 20]), 10**6)) for _ in range(300)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in set_join.components(spark, table(spark, texts), block=40).collect()}
    assert got == brute_components(texts, 4, 85) and len({c for _, c in got.values()}) > 50


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in [*range(1, 40), 100, 333, 1000]:
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            lost = rng.integers(0, max(1, int(size * 0.17)) + 1)
            b = np.unique(np.concatenate((rng.permutation(a)[lost:], rng.integers(0, 1 << 63, rng.integers(0, 3), dtype=np.uint64))))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 85 * (len(a) + len(b) - shared) and not np.array_equal(a, b):
                assert len(np.intersect1d(set_join.signatures(a, 85), set_join.signatures(b, 85)))


def test_passages_of_fifty_words_are_found(spark):
    rng = random.Random(7)
    passage = words(rng, 50, 10**6)
    texts = [" ".join(words(rng, n, 10**6) + passage + words(rng, 90 - n, 10**6)) for n in (0, 7, 30, 90)]
    texts += [" ".join(words(rng, 120, 10**6)), None, "", " ".join(passage[:40]), "a " * 300]
    found = sorted(map(tuple, passage_dedup.passages(spark, table(spark, texts)).collect()))
    assert found == [(1, 0, 50), (2, 7, 57), (3, 30, 80), (4, 90, 140)]
    assert passage_dedup.passages(spark, table(spark, [])).count() == 0


def test_passages_with_a_common_ending_equal_brute_force(spark):
    rng = random.Random(11)
    ending = words(rng, 45, 10**6)
    texts = [words(rng, 30, 10**6) + ending + words(rng, 30, 10**6) for _ in range(400)]
    for i in range(0, 80, 2):  # pairs that agree in some words before the ending too
        n = rng.randrange(3, 12)
        texts[i + 1][30 - n : 30] = texts[i][30 - n : 30]
    texts += [words(rng, 3) * 40, texts[0][10:] * 2]
    holders = {}
    for i, text in enumerate(texts, 1):
        for j in range(len(text) - 49):
            holders.setdefault(tuple(text[j : j + 50]), set()).add((i, j))
    expected = {(i, j + k) for places in holders.values() if len({i for i, _ in places}) > 1 for i, j in places for k in range(50)}
    found = passage_dedup.passages(spark, table(spark, map(" ".join, texts))).collect()
    assert len(expected) > 3000 and {(r.doc_id, j) for r in found for j in range(r.start_word, r.end_word)} == expected


def test_benchmark_items_are_found_where_they_stand(spark):
    rng = random.Random(9)
    items = [words(rng, n, 10**6) for n in (6, 20, 33, 60)]
    texts = [" ".join(words(rng, 40) + item + words(rng, 25)) for item in items]
    texts += [" ".join(words(rng, 10) + edited(rng, items[3], 1) + words(rng, 10)), " ".join(items[3][:30] + words(rng, 40)), None, ""]
    benchmark = spark.createDataFrame(
        [(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(8, None), (9, "too short")], "item_id long, text string")
    for per_pass in (2, 100):
        rows = sorted(decontamination.leaks(spark, table(spark, texts), benchmark, per_pass=per_pass).collect())
        assert [tuple(r)[:4] for r in rows] == [(i + 1, i, 40, 40 + len(x)) for i, x in enumerate(items)] + [(5, 3, 10, 70)]
        assert all(r.similarity == 1 for r in rows[:4]) and 0.8 <= rows[4].similarity < 1
    assert decontamination.leaks(spark, table(spark, texts), benchmark.limit(0)).count() == 0
