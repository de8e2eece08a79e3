"""Invented texts for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, id long, line string, node string"


def words(rng: random.Random, n: int, vocabulary: int = 2000) -> list[str]:
    """``n`` made-up words."""
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(n)]


def table(spark, texts, first: int = 1):
    """Documents numbered from ``first``, with columns whose names the operators use inside."""
    rows = [(first + i, text, f"host{i % 2}", None, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
