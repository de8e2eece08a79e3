"""Packing and token counts against direct tokenization and a brute-force search."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from issuelens.llm import packing, token_counts
from tests.llm.texts import table

TEXTS = [None, "", " \n", "Don't STOP, éa été!", "ΟΔΟΣ İstanbul a\x1cb 12,3 ½ <|endoftext|>x", "one two " * 3000, "same", "same"]


def test_pieces_restore_every_document(spark):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    rows = packing.packed(table(spark, TEXTS), packing.vocabulary_path()).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS, 1):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in own)
        ids = np.frombuffer(b"".join(r.input_ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert {r.doc_tokens for r in own} == {len(ids)}


@pytest.mark.parametrize("tokens", [1, 2, 3, 2047, 2048, 2049, 10_000])
def test_piece_lengths_sum_up(tokens):
    assert sum(packing.piece_lengths(tokens)) == tokens


def test_counts_follow_the_best_split():
    scores = {"▁a": -1.0, "▁": -2.0, "a": -2.0, "b": -2.5, "ab": -2.0, "▁ab": -3.5, "c": -1.0}

    def best(text):
        splits = []
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(text)]
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in scores or len(p) == 1 for p in parts):
                tokens = sum(1 if p in scores else len(p.encode()) for p in parts)
                splits.append((sum(scores.get(p, token_counts.UNCOVERED) for p in parts), -tokens))
        return -max(splits)[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abcé", repeat=n)]
    assert token_counts.count_words(words, scores, 3) == {w: best("▁" + w) for w in words}


def test_counts_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    rows = {r.doc_id: r for r in token_counts.counted(table(spark, TEXTS), path).collect()}
    assert [rows[i].n_tokens for i in (1, 2, 3)] == [0, 0, 0]
    assert rows[6].n_words == 6000 and rows[7].n_tokens == rows[8].n_tokens > 0
    assert token_counts.counted(table(spark, []), path).count() == 0
    assert packing.packed(table(spark, []), packing.vocabulary_path()).count() == 0
