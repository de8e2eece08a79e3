"""Candidate duplicate issues: titles that share almost all their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import word_set
from ..operators import loading
from ..operators.similarity import similar_pairs
from .common import Exports

TITLE_SIMILARITY = 0.8
MIN_TITLE_WORDS = 4


def title_word_sets(dump: DataFrame, min_words: int = MIN_TITLE_WORDS) -> DataFrame:
    """Each current issue's distinct lower-cased title words, for titles with enough of them."""
    titles = loading.current_issues(dump).select("number", word_set("title").alias("words"))
    return titles.where(F.size("words") >= min_words)


def near_duplicate_titles(
    spark: SparkSession, data_dir: str, threshold: float = TITLE_SIMILARITY
) -> DataFrame:
    """Pairs of issues whose title word sets have Jaccard similarity at least ``threshold``."""
    src = Exports(spark, data_dir)
    return similar_pairs(title_word_sets(src.dump), "number", "words", threshold)
