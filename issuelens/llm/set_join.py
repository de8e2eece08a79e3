"""Joining texts whose sets of word shingles are nearly equal, exactly.

Two sets link if their Jaccard similarity reaches a threshold. Sets of given sizes that link differ in few
elements, and the threshold and sizes say in how many at most, say h. So the universe of shingles is
parted into segments by hash, as many as the size band needs. If h + 1 segments of a set hold
elements, any set that links with it must have the same elements in one of them. Each set therefore
lists its subsets, segment by segment, until h + 1 were not empty, and sets that list a common subset are candidates.

Where that is not enough, because too many segments are empty, units are allocated by cost: a
subset's one-deletion neighbourhood counts as a second unit, for it also finds sets that differ by one element
there; and if all that still falls short of h + 1 units, the set lists its single elements.

Sets with equal elements are one node from the start. Near copies share most of their subsets, so subsets that the
same nodes list are kept once. A common subset can have very many nodes, from families of
near copies or from texts that share a template, and their pairs are not written out. Its nodes are dealt into blocks of bounded size, and tasks compare
one block with another, so no task holds them all. Nodes carry a parity sketch: the number of bits in which two sketches
differ never exceeds the number of elements in which the sets do, so most pairs are ruled out within the task. Of the rest, each
node is first paired with the hub of its family only. Once these links have formed components, only
pairs across components are left to compare. Sketches as wide as the sets rule out most false pairs of long texts,
and every link is confirmed on the full sets.

Null and empty texts have no shingles and link with nothing. Rows without an id are left out. Repeated rows are one document
per id. An empty table gives an empty result. Ids must be integers. Columns beside the id and text are not read. Sets
are told apart by 64-bit hashes: among a billion different sets, two are confused with a chance near 3 in 100.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.runs import run_bounds, whole_runs
from issuelens.llm.words import mix, shingle_set, slices
from issuelens.operators.graph import connected_components
from issuelens.session import new_workspace, prepare

SHINGLE = 4
PERCENT = 85  # least similarity of a link
BAND = 1.5  # sizes of a band differ by this factor at most
SKETCH_BITS = 512  # a wide sketch has as many bits as its set has elements, but no fewer than these
ROWS = 512  # nodes compared with a whole block at a time
BLOCK = 1024  # nodes of a list in one block; comparing a node with so many takes about as long as sending it to their task
ODD = np.uint64(0x9E3779B97F4A7C15)


def most_apart(a, b, percent: int):
    """In how many elements two sets of these sizes can differ and still link."""
    return (100 - percent) * (a + b) // (100 + percent)


def units_needed(size: int, percent: int) -> int:
    """One more than a set of this size can differ from any it links with."""
    return int(most_apart(size, 100 * size // percent, percent)) + 1


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The size bands that a set is listed in, each with its number of segments.

    These are its own and, if a larger set of the next band can link with it, that one.
    """
    found, band, low = [], 0, 1
    while low <= 100 * size // percent:
        high = max(low + 1, int(low * BAND))
        if size < high:
            found.append((band, units_needed(high - 1, percent) * 5 // 4 + 3))
        band, low = band + 1, high
    return found


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """What a set (sorted distinct hashes) is listed under; sets that link share one, unless they are equal."""
    size = len(elements)
    units = units_needed(size, percent)
    if units == 1 or not size:  # only equal sets link
        return np.zeros(0, np.uint64)
    mixed, found = mix(elements ^ ODD), []
    for band, segments in bands(size, percent):
        segment = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # in order, as the elements are
        bounds = run_bounds(segment)
        sizes = np.diff(bounds)
        sums = np.add.reduceat(mixed, bounds[:-1])
        names = (segment[bounds[:-1]] + np.uint64(band << 40)) * ODD
        found.append(mix(sums[:units] + names[:units]))
        if len(sums) < units:
            near = np.repeat(sums + names, sizes) - mixed
            found.append(mix(near[np.repeat(sizes > 1, sizes)]))
            if len(sums) + (sizes > 1).sum() < units:
                found.append(mix(mixed + np.uint64(band)))
    return np.unique(np.concatenate(found))


def wide_sketch(elements: np.ndarray) -> np.ndarray:
    """For each class of elements, by their lowest bits, whether the set has an odd number of them."""
    classes = max(SKETCH_BITS, 1 << (len(elements) - 1).bit_length())
    counts = np.bincount((elements & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.packbits(counts & 1)


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set in ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's shingles."""
    for part in slices(texts):
        for a, b in zip(part.bounds, part.bounds[1:]):
            yield shingle_set(part.hashes[a:b], shingle)


def _describe(shingle: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int] = set()  # copies within a task are listed once
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, nodes, sketches, wide, lists = [], [], [], [], []
                for own in sets(part.column("text"), shingle):
                    node = int(mix(own * ODD).sum(dtype=np.uint64).view(np.int64)) if len(own) else None
                    new = node is not None and node not in listed
                    listed.add(node)
                    sizes.append(len(own))
                    nodes.append(node)
                    bits = wide_sketch(own) if new else None
                    sketches.append(folded(bits, SKETCH_BITS // 8).tobytes() if new else None)
                    wide.append(bits.tobytes() if new else None)
                    lists.append(signatures(own, percent).view(np.int64) if new else None)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                    "sketch": pa.array(sketches, pa.binary()), "wide": pa.array(wide, pa.binary()),
                    "lists": pa.array(lists, pa.list_(pa.int64()))})
    return describe


def _without_repeats(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    """Rows sorted by list and node, each once."""
    key, node = rows.column("list").to_numpy(), rows.column("node").to_numpy()
    return rows.filter(pa.array(np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))[: len(key)]))


def _named_by_nodes(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists of two nodes or more, from rows sorted by list and node, dealt into blocks.

    Lists of the same nodes get the same name and blocks.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(map(_without_repeats, batches), "list"):
            table = _without_repeats(table)
            node = table.column("node").to_numpy()
            bounds = run_bounds(table.column("list").to_numpy())
            sizes = np.diff(bounds)
            names = mix(np.add.reduceat(mix(node.view(np.uint64) ^ ODD), bounds[:-1]))
            kept = np.zeros(len(names), bool)
            kept[np.unique(names, return_index=True)[1]] = True
            kept = np.repeat(kept & (sizes > 1), sizes)
            blocks = np.repeat(-(-sizes // block), sizes)
            place = np.arange(len(node)) - np.repeat(bounds[:-1], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, sizes)[kept].view(np.int64))] + [pa.array(x[kept]) for x in (node, place % blocks, blocks)],
                ["list", "node", "block", "blocks"])
    return name


def _buckets(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[np.ndarray]]:
    """Node, size, sketch words and further columns of the nodes of each part of a list."""
    for table in whole_runs(batches, "bucket"):
        data = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(table.num_rows, -1)
        own = [table.column(c).to_numpy() for c in ("node", "size")] + [data] + [table.column(c).to_numpy() for c in columns]
        bounds = run_bounds(table.column("bucket").to_numpy())
        for a, b in zip(bounds, bounds[1:]):
            yield [x[a:b] for x in own]


def _by_part(members: DataFrame, parts: Column) -> DataFrame:
    """Each node once for each of its list's ``parts`` that it belongs to, sorted by part."""
    dealt = members.withColumn("part", F.explode(parts)).withColumn("bucket", F.xxhash64("list", "part"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "node")


def _possible(rows: np.ndarray, columns: np.ndarray, size: np.ndarray, data: np.ndarray, percent: int) -> np.ndarray:
    """For each of the nodes ``rows`` and each of ``columns`` whether sizes and sketches allow a link."""
    one, other = data[rows], data[columns]
    apart = np.zeros((len(rows), len(columns)), np.uint16)
    for i in range(data.shape[1]):
        apart += np.bitwise_count(one[:, i, None] ^ other[:, i])
    a, b = size[rows, None], size[columns]
    return (apart <= most_apart(a, b, percent)) & (100 * a >= percent * b) & (100 * b >= percent * a)


def _hubs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs the nodes of a part with hubs: nodes with many possible neighbours, taken until all nodes have one.

    All parts of a list hold its first block. Hubs are taken from there first, and neighbours counted among nodes spread
    evenly over it, so a family that is dealt over many parts gets the same hubs in all of them. That only decides which
    links are looked for first; those it misses are found across components.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, size, data, block in _buckets(batches, "block"):
            shared = np.flatnonzero(block == 0)
            degree = _possible(shared[:: -(-len(shared) // ROWS)], np.arange(len(node)), size, data, percent).sum(axis=0)
            left = np.lexsort((node, degree, block == 0))[::-1]
            while len(left) > 1:
                hub, left = left[0], left[1:]
                near = _possible(np.array([hub]), left, size, data, percent)[0]
                found = node[left[near]]
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), node[hub])), pa.array(np.full(len(found), degree[hub]))],
                        ["a", "b", "degree"])
                left = left[~near]
    return pair


def _across(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs that may link and are in different components: one outer block of a list with one of its blocks."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, size, data, component, part, outer, block, blocks in _buckets(
                batches, "component", "part", "outer", "block", "blocks"):
            outside, columns = np.flatnonzero(outer == part // blocks), np.flatnonzero(block == part % blocks)
            for i in range(0, len(outside), ROWS):
                rows = outside[i : i + ROWS]
                a, b = np.nonzero(_possible(rows, columns, size, data, percent) & (component[rows, None] != component[columns]))
                one, other = node[rows[a]], node[columns[b]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])
    return pair


def _with_outer_blocks(labelled: DataFrame, block: int) -> DataFrame:
    """The lists whose nodes are in several components, with the ``outer`` block of each node outside the largest, else -1.

    Each pair across components has a node outside the largest one, so only outer blocks are compared with the list's blocks.
    """
    sizes = labelled.groupBy("list", "component").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks"))
    outside = sizes.groupBy("list").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / block).alias("outers"), F.expr("sequence(0, max(blocks) - 1)").alias("each")).where("outers > 0")
    # Joined block by block, so that the nodes of a large list don't meet in one task.
    return labelled.join(outside.withColumn("block", F.explode("each")).drop("each"), ["list", "block"]).withColumn(
        "outer", F.when(F.col("component") != F.col("largest"), F.pmod("node", "outers")).otherwise(-1))


def _likely(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs that wide sketches allow to link."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size_a, size_b, *pair in zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "wide_a", "wide_b"))):
                a, b = (np.frombuffer(x, np.uint8) for x in pair)
                width = min(len(a), len(b))
                apart = int(np.bitwise_count(folded(a, width) ^ folded(b, width)).sum())
                keep.append(apart <= most_apart(size_a, size_b, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _confirmed(shingle: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                links = []
                for a, b in zip(sets(part.column("text_a"), shingle), sets(part.column("text_b"), shingle)):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    links.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["a", "b"]).filter(pa.array(links, pa.bool_()))
    return confirm


def components(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to."""
    prepare(spark)
    folder = new_workspace(spark, "set-join")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    rows.mapInArrow(_describe(shingle, percent), "id long, size long, node long, sketch binary, wide binary, lists array<long>").write.parquet(
        f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))

    listed = (
        described.select(F.explode("lists").alias("list"), "node").repartition("list").sortWithinPartitions("list", "node")
        .mapInArrow(_named_by_nodes(block), "list long, node long, block long, blocks long").repartition("node").dropDuplicates(["list", "node"])
    )
    sketches = described.where("sketch IS NOT NULL").select("node", "size", "sketch").dropDuplicates(["node"])
    listed.join(sketches, "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Only nodes that share a list need their text, which is that of their smallest id.
    candidates = members.select("node").distinct().join(nodes, "node")
    rows.join(candidates, "id").select("node", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    wide = described.where("wide IS NOT NULL").select("node", "size", "wide").dropDuplicates(["node"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets link."""
        likely = (
            pairs.join(wide.toDF("a", "size_a", "wide_a"), "a").join(wide.toDF("b", "size_b", "wide_b"), "b")
            .select("a", "b", "size_a", "size_b", "wide_a", "wide_b").mapInArrow(_likely(percent), "a long, b long")
        )
        return (
            likely.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(shingle, percent), "a long, b long")
        )

    shared_or_own = F.expr("if(block = 0, sequence(1, greatest(blocks - 1, 1)), array(block))")
    hubs = _by_part(members, shared_or_own).mapInArrow(_hubs(percent), "a long, b long, degree long")
    first = confirmed(hubs.groupBy("a").agg(F.max_by("b", F.struct("degree", "b")).alias("b"))).checkpoint()
    found = connected_components(first, "a", "b")
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    as_row_or_column = F.expr("""array_union(
        if(outer < 0, array(), transform(sequence(0, blocks - 1), column -> outer * blocks + column)),
        transform(sequence(0, outers - 1), row -> row * blocks + block))""")
    across = _by_part(_with_outer_blocks(labelled, block), as_row_or_column).mapInArrow(_across(percent), "a long, b long").distinct()
    linked = connected_components(first.union(confirmed(across)), "a", "b")

    merged = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = merged.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = merged.join(smallest, "component").select("node", "component_id")
    return described.join(classes, "node", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies of one another."""
    return components(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
