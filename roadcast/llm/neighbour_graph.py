"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph starts from blocks of vectors that several random orders put next to
each other. NN-descent then improves it: each node compares its neighbours, in
both directions, with one another, for a neighbour's neighbour is likely a
neighbour. This goes on until few edges change. Queries walk the graph: in each round they join their nearest nodes
that are not yet expanded with the neighbours of these, and keep the best found.
The walk compares vectors of one byte a component and a scale each; the answers are ranked by their exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import stored
from roadcast.llm.vectors import finite

#: Neighbours kept of each node, and as many of those that it is a neighbour of.
DEGREE = 16
ORDERS = 4
BLOCK = 512
#: Vectors in a cell between the random planes, on average.
CELL = 32
#: The graph is done when a round of NN-descent changes a smaller share of its edges.
SETTLED = 0.01


def _codes(column: pa.BinaryArray) -> np.ndarray:
    """The vectors that codes of one length stand for, as the rows of a matrix: a code is a scale and one byte a component."""
    places = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(column.buffers()[2], np.int8)[places[0] : places[-1]].reshape(len(column), -1)
    return whole[:, 8:] * np.ascontiguousarray(whole[:, :8]).view(np.float64)


def _edges(left, right, distance) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(left, np.int64)), pa.array(np.asarray(right, np.int64)), pa.array(np.asarray(distance, np.float64))], ["node", "near", "distance"]
    )


def _nearest(ids: np.ndarray, codes: np.ndarray, k: int) -> pa.RecordBatch:
    """Edges from each vector to its k nearest in a small set."""
    norms = (codes**2).sum(axis=1)
    distance = norms[:, None] + norms[None] - 2 * codes @ codes.T
    np.fill_diagonal(distance, np.inf)
    k = min(k, len(ids) - 1)
    near = np.argpartition(distance, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    return _edges(np.repeat(ids, k), ids[near.ravel()], np.take_along_axis(distance, near, 1).ravel())


def _first_edges(vectors: DataFrame, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors that lie on the same sides of random planes."""
    planes = max(1, (vectors.count() // CELL).bit_length())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch.column(1))
            side = np.stack([codes @ np.random.default_rng([seed, n]).standard_normal((codes.shape[1], planes)) > 0 for n in range(ORDERS)], 1)
            places = (side @ (1 << np.arange(planes)[::-1])).astype(np.int64) + (np.arange(ORDERS) << planes)
            for n in range(ORDERS):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, n])], ["id", "code", "place"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                yield _nearest(part.column(0).to_numpy(), _codes(part.column(1)), DEGREE)

    placed = vectors.mapInArrow(place, "id bigint, code binary, place bigint")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return ordered.mapInArrow(link, "node bigint, near bigint, distance double")


def _best(edges: DataFrame, node: str, k: int) -> DataFrame:
    order = Window.partitionBy(node).orderBy("distance", "node", "near")
    return edges.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each node's neighbours and the nearest of those that it is a neighbour of: (node, near, fresh)."""
    back = _best(edges, "near", DEGREE).select(F.col("near").alias("node"), F.col("node").alias("near"), "fresh")
    return edges.select("node", "near", "fresh").union(back).groupBy("node", "near").agg(F.max("fresh").alias("fresh"))


def _around(both: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each node with its neighbours and their vectors: (node, around)."""
    return both.join(vectors.toDF("near", "code"), "near").groupBy("node").agg(F.collect_list(F.struct("near", "code")).alias("around"))


def build_graph(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """The neighbour graph of ``vectors`` (id, code), as (node, around)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for around in batch.column(1):
                near = around.values
                yield _nearest(near.field("near").to_numpy(), _codes(near.field("code")), 4)

    def nearest(edges: DataFrame) -> DataFrame:
        once = edges.groupBy("node", "near").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        return stored(_best(once, "node", DEGREE), "edges")

    edges = nearest(_first_edges(vectors, seed).withColumn("fresh", F.lit(True)))
    while (edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0) >= SETTLED:
        both = stored(_both_ways(edges), "both-ways")
        # Neighbours that were all there in the round before have been compared.
        changed = both.join(both.where("fresh").select("node").distinct(), "node", "left_semi")
        found = _around(changed, vectors).mapInArrow(compare, "node bigint, near bigint, distance double")
        edges = nearest(edges.withColumn("fresh", F.lit(False)).union(found.withColumn("fresh", F.lit(True))))
    return _around(_both_ways(edges), vectors)


def _walk(spark: SparkSession, graph: DataFrame, asked: DataFrame, beam: int) -> DataFrame:
    """The ``beam`` nearest nodes that each query (id, code) finds from its own place in the graph: (query, near, distance)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, code, reach, around in zip(*batch.columns):
                near = around.values
                distance = ((_codes(near.field("code")) - _codes(pa.array([code.as_py()], pa.binary()))) ** 2).sum(axis=1)
                closer = distance < reach.as_py()
                yield _edges([query.as_py()] * int(closer.sum()), near.field("near").to_numpy()[closer], distance[closer])

    found = asked.select(F.col("id").alias("query"), F.col("id").alias("near"), F.lit(0.0).alias("distance"), F.lit(False).alias("expanded"))
    order = Window.partitionBy("query").orderBy("distance", "near")
    while True:
        full = found.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("reach"))
        reach = full.select("query", F.when(F.col("n") >= beam, F.col("reach")).otherwise(F.lit(float("inf"))).alias("reach"))
        front = found.where("not expanded").select("query", F.col("near").alias("node")).join(reach, "query").join(asked.toDF("query", "code"), "query")
        seen = front.join(graph, "node").select("query", "code", "reach", "around").mapInArrow(look, "node bigint, near bigint, distance double")
        every = found.withColumn("expanded", F.lit(True)).union(seen.select("node", "near", "distance", F.lit(False)))
        merged = every.groupBy("query", "near").agg(F.min("distance").alias("distance"), F.max("expanded").alias("expanded"))
        found = merged.withColumn("n", F.row_number().over(order)).where(F.col("n") <= beam).drop("n")
        found = stored(found, "walk")
        if found.where("not expanded").isEmpty():
            return found.drop("expanded")


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int, beam: int = 400, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row where ``is_query`` holds, its k nearest others that the graph search finds: query_id, rank, vec_id, score.

    ``score`` is the exact Euclidean distance in double precision; ties go to the smaller
    id. A wider ``beam`` finds more of the true neighbours. Vectors that are null, empty, zero, or hold null or
    non-finite components take no part, and so do those whose length is not the most common one. Equal vectors are
    one node of the graph, and all of them can be answers. Repeated ids count once.
    """
    spark = vectors.sparkSession
    usable = F.when(finite(vector_col), F.exists(vector_col, lambda x: x != 0)).otherwise(False)
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("v"), F.expr(is_query).alias("asks")
    )
    rows = stored(rows.dropDuplicates(["id"]), "vectors")
    common = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dim").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("v") == common.dim)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            scales = np.abs(values).max(axis=1, keepdims=True) / 127
            codes = np.hstack([scales.view(np.int8), np.round(values / scales).astype(np.int8)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([code.tobytes() for code in codes], pa.binary())], ["id", "code"])

    # Of equal vectors the smallest id is the node; a query needs no more than the k + 1 smallest ids of each node.
    member = Window.partitionBy("v").orderBy("id")
    members = stored(rows.withColumns({"node": F.min("id").over(Window.partitionBy("v")), "n": F.row_number().over(member)}), "members")
    nodes = stored(members.where("id = node").select("id", "v").mapInArrow(encode, "id bigint, code binary"), "nodes")
    table = f"neighbour_graph_{uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept in buckets by node, so that no round of the search has to move the graph.
    build_graph(nodes).repartition(parts, "node").write.bucketBy(parts, "node").sortBy("node").saveAsTable(table)
    asking = members.where("asks").select("node").distinct().withColumnRenamed("node", "id")
    found = _walk(spark, spark.table(table), stored(nodes.join(asking, "id"), "asked"), beam)
    queries = members.where("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query"), F.col("v").alias("q"))
    close = _best(found.withColumnRenamed("query", "node"), "node", 4 * k + 1).select(F.col("node").alias("query"), F.col("near").alias("node"))
    pairs = close.join(members.where(F.col("n") <= k + 1).select("node", F.col("id").alias("vec_id"), "v"), "node").drop("node").join(queries, "query")
    square = F.aggregate(F.zip_with("q", "v", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    scored = pairs.where("vec_id != query_id").select("query_id", "vec_id", F.sqrt(square).alias("score")).withColumn("rank", F.row_number().over(order))
    result = stored(scored.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "neighbours")
    spark.sql(f"DROP TABLE {table}")
    return result
