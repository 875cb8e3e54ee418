"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its k smallest
hashes. Inverted lists of the rarer sketch values generate the pairs to look
at, the sketch of a pair's union estimates their similarity, and the full sets
decide. Documents with equal sets are handled as one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.components import connected_components
from roadcast.llm.word_hashes import BASES, Words, blocks, span_hashes
from roadcast.llm.storage import split_by_keys, stored

SKETCH = 32
#: By so many percent the estimate from two sketches may fall short; at 80 % alike, one pair in five million falls shorter.
STRAY = 40
#: Lists up to this length give all their pairs at once; longer ones only those that can still join two components.
SHORT_LIST = 16
#: Shingles of a long list's members that a task compares with as many others at a time.
TOGETHER = 1 << 19


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; words are lower-cased (A-Z), and a shorter text is one shingle."""
    words = Words(texts, lower=True)
    n = np.diff(words.bounds)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.repeat(words.bounds[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = span_hashes(words.hashes, first, np.minimum(first + size, np.repeat(words.bounds[1:], count)), BASES[0])
    for part in np.split(hashes, np.cumsum(count)[:-1]):
        yield np.unique(part)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                sets = list(shingle_sets(texts, size))
                whole = [int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                     pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "whole", "sketch"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), sets], ["id", "shingles"])

    return run


def _similar(percent: int):
    """Keep the pairs whose full sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def inverted_lists(classes: DataFrame, least: int) -> DataFrame:
    """The lists (key, id, n_shingles, length) that hold every pair of classes with ``least`` percent of their sketches in common.

    Two such sketches still share a value when each leaves out all but one of the values that it must share.
    The most frequent ones are left out, so that a passage in many texts makes no list of them.
    """
    values = classes.select(F.explode("sketch").alias("key"), "id", "n_shingles", F.size("sketch").alias("size"))
    common = values.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    shared = values.join(common, "key").groupBy("id", "n_shingles", "size").agg(F.array_sort(F.collect_list(F.struct("length", "key"))).alias("shared"))
    spare = F.size("shared") - F.greatest(F.ceil(F.col("size") * least / 100), F.lit(1)).cast("int")
    listed = shared.where(spare >= 0).select("id", "n_shingles", F.explode(F.slice("shared", F.lit(1), spare + 1)).alias("of")).select("of.key", "id", "n_shingles")
    listed = stored(listed, "listed")
    return listed.join(listed.groupBy("key").agg(F.count("*").alias("length")).where("length > 1"), "key")


def _pairs(both: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of the members x and y whose numbers of shingles allow the similarity."""
    alike = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return both.where((F.col("x.id") != F.col("y.id")) & alike).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def first_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of short lists, and each member of a longer one with its most typical, whose values most others have."""
    member = F.struct("id", "n_shingles")
    long = lists.where(F.col("length") > SHORT_LIST)
    typical = long.groupBy("id").agg(F.sum("length").alias("shared"))
    hubs = long.join(typical, "id").groupBy("key").agg(F.max(F.struct("shared", "id", "n_shingles")).alias("x"))
    stars = long.join(hubs, "key").select(F.struct("x.id", "x.n_shingles").alias("x"), member.alias("y"))
    groups = lists.where(F.col("length") <= SHORT_LIST).groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("all"))
    short = groups.select(F.posexplode("all").alias("at", "x"), "all").select("x", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("y"))
    return _pairs(stars.union(short), percent)


def _joining_links(percent: int):
    """For each text on the left, one link to every other component of texts on the right that it is alike to."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        sizes = right["shingles"].map(len).to_numpy() // 8
        values, code = np.unique(np.frombuffer(b"".join(right["shingles"]), np.uint64), return_inverse=True)
        starts, ids, components = np.cumsum(sizes) - sizes, right["id"].to_numpy(), right["component"].to_numpy()
        links = []
        for id, component, shingles in zip(left["id"], left["component"], left["shingles"]):
            own = np.frombuffer(shingles, np.uint64)
            inside = np.zeros(len(values), np.int32)
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            inside[at[values[at] == own]] = 1
            both = np.add.reduceat(inside[code], starts)
            alike = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (components != component))
            links += [(id, ids[alike[i]]) for i in np.unique(components[alike], return_index=True)[1]]
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _link_long_lists(lists: DataFrame, components: DataFrame, percent: int, full_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``components`` after all pairs of long lists that could still join two components.

    Most members of a list are in one component by now. The others are compared with all members outside their own, on full
    sets and in blocks, so that no task holds a whole list, and only the links found leave it.
    """
    long = lists.where(F.col("length") > SHORT_LIST)
    labelled = long.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = stored(labelled.select("key", "id", "n_shingles", "component"), "labelled")
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("n", "component", "size"))
    blocks_of = lambda size: (size / TOGETHER).cast("int") + 1
    several = parts.groupBy("key").agg(largest.alias("main"), F.sum("size").alias("size"), F.count("*").alias("n")).where("n > 1").select(
        "key", F.col("main.component").alias("main"), blocks_of(F.col("size")).alias("n_right"), blocks_of(F.col("size") - F.col("main.size")).alias("n_left")
    )
    if several.isEmpty():
        return components
    open_ = stored(labelled.join(several, "key"), "open-lists")
    members = open_.join(full_sets(open_.select("id").distinct()), "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["key", "id", "component", "shingles"]
    left = members.where("component != main").select(*columns, block("n_left").alias("left"), every("n_right").alias("right"))
    right = members.select(*columns, every("n_left").alias("left"), block("n_right").alias("right")).toDF(*columns, "left", "right")
    place, kind = ["key", "left", "right"], lists.schema["id"].dataType.simpleString()
    found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(_joining_links(percent), f"a {kind}, b {kind}")
    links = stored(found.distinct(), "further-links")
    return components if links.isEmpty() else connected_components(components.toDF("a", "b").union(links))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the smallest id linked, directly or not) and ``kept`` for every row.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` or more. Null texts and texts without words
    have no shingles and no links. Rows with one id and different texts are linked through the id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(_sketches(size), f"id {kind}, n_shingles bigint, whole bigint, sketch array<bigint>"), "sketches")
    same = ["whole", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"), F.min("sketch").alias("sketch"))
    classes = stored(classes, "sketch-classes")

    by_id = classes.select(F.col("class").alias("id"), "n_shingles", "sketch")
    a, b = (by_id.select(F.col("id").alias(x), F.col("sketch").alias(f"of_{x}")) for x in "ab")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect("union", F.array_intersect("of_a", "of_b"))) / F.size("union")

    def full_sets(ids: DataFrame) -> DataFrame:
        wanted = stored(ids, "wanted")
        return split_by_keys(texts, wanted, "id")[0].join(wanted, "id").mapInArrow(_full_sets(size), f"id {kind}, shingles binary")

    def linked(pairs: DataFrame) -> DataFrame:
        likely = pairs.join(a, "a").join(b, "b").withColumn("union", union).where(100 * estimate >= percent - STRAY).select("a", "b")
        likely = stored(likely, "likely-pairs")
        sets = full_sets(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct())
        checked = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
        return checked.mapInArrow(_similar(percent), f"a {kind}, b {kind}")

    lists = stored(inverted_lists(by_id, percent - STRAY), "lists")
    components = connected_components(linked(first_pairs(lists, percent)))
    components = _link_long_lists(lists, components, percent, full_sets)
    found = classes.join(components.withColumnRenamed("node", "class"), "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return (
        sketches.join(found, same, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
