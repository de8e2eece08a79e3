"""Pairs of word sets with high Jaccard similarity, by MinHash banding.

1. Identical word sets are collapsed first, so a title copied many times is
   one row in everything that follows (the copies are paired again only in
   the result, where each pair of copies is a true pair with similarity 1).
2. Each distinct set gets a MinHash signature: for every seed, the smallest
   ``xxhash64(seed, word)`` over its words. Two sets agree on one signature
   entry with probability equal to their Jaccard similarity.
3. The signature is cut into bands of ``rows_per_band`` entries; sets meet
   only when a whole band agrees. A pair with similarity ``s`` meets in at
   least one of ``b`` bands with probability ``1 - (1 - s**r)**b``: about
   99.8% at ``s = 0.8`` with the defaults, while dissimilar sets almost
   never share a bucket. So candidates are nearly all true pairs, and no
   group ever pairs up sets that merely share a common word.
4. Short sets that share all words but one or two also meet, and there are far more of them than true pairs. A sketch of
   64 bits per set tells most of them apart before any words are compared (:func:`may_be_similar`). Sets meet only if their
   sizes are near enough too, which also splits the bands that many sets share (:func:`size_classes`).
5. The other candidates are checked with the exact Jaccard similarity, so no
   returned pair is below the threshold and each value is exact. Words are compared by their 64-bit hashes.

The pairs grow faster than the sets do, so sets are dealt to as many tasks as the session's shuffles have, however few bytes they take.

Signatures and band keys are computed with Spark's higher-order array
functions, in the JVM, with no Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 16
ROWS_PER_BAND = 5


def minhash_bands(words: str, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND):
    """Array of ``bands`` keys, each a hash of ``rows_per_band`` MinHash values of ``words``.

    Band ``j`` uses seeds ``j * rows_per_band`` up to the next band's first
    seed, so every MinHash value is computed once (a shared signature array
    would be inlined into each band's lambda and recomputed per band).
    """

    def min_hash(seed):
        return F.array_min(F.transform(words, lambda w: F.xxhash64(seed, w)))

    def band_key(band):
        first = band * rows_per_band
        seeds = F.sequence(first, first + rows_per_band - 1)
        return F.xxhash64(band, F.transform(seeds, min_hash))

    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band_key)


def jaccard(a: str, b: str):
    """Exact Jaccard similarity of two arrays of distinct values."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def sketch(hashes: str):
    """64 bits for a set of hashes: each value flips the bit that its last six bits name."""
    one = F.lit(1).cast("long")
    bit = lambda h: F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))


def size_classes(words: str, threshold: float):
    """The size class of a set and the next one, each with 1 if it is the set's own.

    Sets with a Jaccard similarity of ``threshold`` are of the same or of adjacent classes. So of two such sets, both or only the larger
    one is in its own class in exactly one of the classes that they share.
    """
    width = max(-math.log(max(threshold, 1e-9)), 0.05)
    own = F.floor(F.log(F.size(words).cast("double")) / width + 1e-9)
    return F.array(F.struct(own.alias("class"), F.lit(1).alias("own")), F.struct((own + 1).alias("class"), F.lit(0).alias("own")))


def may_be_similar(a: str, b: str, sketch_a: str, sketch_b: str, threshold: float):
    """False only if two sets' Jaccard similarity is below ``threshold``.

    Each value that only one of them has flips one bit, so sketches differ in no more bits than there are such values.
    """
    apart = F.bit_count(F.col(sketch_a).bitwiseXOR(F.col(sketch_b)))
    both = F.size(a) + F.size(b)
    return apart * (1 + threshold) <= both * (1 - threshold) + 1e-6


def similar_pairs(
    sets: DataFrame,
    id_col: str,
    words_col: str,
    threshold: float,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` whose word sets have Jaccard >= ``threshold``.

    ``sets`` holds one row per id with an array of words. Returns
    ``{id_col}_a``, ``{id_col}_b`` and ``similarity``.
    """
    keyed = sets.select(
        F.col(id_col).alias("id"), F.array_sort(F.array_distinct(words_col)).alias("words")
    ).where(F.size("words") > 0)
    # One representative per distinct set; partial aggregation keeps copies map-side.
    distinct_sets = keyed.groupBy("words").agg(F.min("id").alias("rep"))
    members = keyed.join(distinct_sets, "words").select("rep", "id")

    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = ["band", "key", "class"]
    hashed = distinct_sets.select("rep", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    buckets = (
        hashed.withColumn("sketch", sketch("hashes"))
        .select("rep", "hashes", "sketch", F.posexplode(minhash_bands("words", bands, rows_per_band)).alias("band", "key"))
        .select("*", F.inline(size_classes("hashes", threshold)))
        .repartition(tasks, *meeting)
    )
    a = buckets.select(*meeting, F.col("rep").alias("a"), F.col("hashes").alias("wa"), F.col("sketch").alias("sa"), F.col("own").alias("oa"))
    b = buckets.select(*meeting, F.col("rep").alias("b"), F.col("hashes").alias("wb"), F.col("sketch").alias("sb"), F.col("own").alias("ob"))
    similar = (
        a.join(b, meeting)
        .where((F.col("a") < F.col("b")) & (F.col("oa") + F.col("ob") > 0) & may_be_similar("wa", "wb", "sa", "sb", threshold))
        .select("a", "b", jaccard("wa", "wb").alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
        .distinct()
    )

    ma = members.select(F.col("rep").alias("a"), F.col("id").alias("ida"))
    mb = members.select(F.col("rep").alias("b"), F.col("id").alias("idb"))
    across = similar.join(ma, "a").join(mb, "b").select("ida", "idb", "similarity")
    copies = (
        members.select("rep", F.col("id").alias("ida"))
        .join(members.select("rep", F.col("id").alias("idb")), "rep")
        .where(F.col("ida") < F.col("idb"))
        .select("ida", "idb", F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(copies).select(
        F.least("ida", "idb").alias(f"{id_col}_a"),
        F.greatest("ida", "idb").alias(f"{id_col}_b"),
        "similarity",
    )
