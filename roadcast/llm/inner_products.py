"""Exact top-k search by inner product over vectors sorted by length.

Candidates are packed into blocks in order of descending length, and queries
into blocks as well. The first candidate blocks give every query a k-th best
score. Against it, the Cauchy-Schwarz inequality rules out later blocks by
length alone, and then single candidates: coordinates are rotated so that the
first ones carry most of the weight, and the product of the remaining lengths
bounds what the rest can add to a partial sum. What is left is scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.vectors import finite
from roadcast.llm.storage import stored
from roadcast.session import fresh_path

BLOCK = 1024
#: Above this bound on a score, doubles could round it, and Python's integers take over.
EXACT = 2**52
PACKED = "dim int, longest double, ids array<bigint>, packed binary, floors array<double>"


def _pack(rows: DataFrame) -> DataFrame:
    """Vectors (dim, norm, id, v, floor) in blocks of one dimension and similar length, the longest first."""
    order = [F.desc("dim"), F.desc("norm"), "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1), len(dims)]
            for start, end in ((at, min(at + BLOCK, b)) for a, b in zip(cuts, cuts[1:]) for at in range(a, b, BLOCK)):
                dim, norm, ids, v, floor = batch.slice(start, end - start).columns
                row = {"dim": dim[0].as_py(), "longest": norm[0].as_py(), "ids": ids.to_pylist(), "packed": v.flatten().to_numpy().tobytes(), "floors": floor.to_pylist()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("dim", pa.int32()), ("longest", pa.float64()), ("ids", pa.list_(pa.int64())), ("packed", pa.binary()), ("floors", pa.list_(pa.float64())),
                ]))

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("dim", "norm", "id", "v", "floor").mapInArrow(run, PACKED)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k best scores, ties to the smaller id."""
    if len(ids) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))[:k]


def _scores(candidates: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (candidates.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    sums = (sum(int(x) * int(y) for x, y in zip(row, query)) for row in candidates)
    return np.array([min(max(total, -(2**63)), 2**63 - 1) for total in sums], np.int64)


def _search(k: int):
    """For a block of queries and one of candidates, each query's k best candidates that can reach its floor."""

    def search(q_ids, q, floors, c_ids, c) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        qf, cf = q.astype(np.float64), c.astype(np.float64)
        reach = np.linalg.norm(cf, axis=1).max() * np.linalg.norm(qf, axis=1)
        slack = 1 + 1e-9 * reach  # what rounding may take from a bound
        opened = np.flatnonzero(reach + slack >= floors)
        if not len(opened):
            return
        possible = np.ones((len(opened), len(c)), bool)
        if np.isfinite(floors).any():
            rotation = np.linalg.svd(cf.T @ cf)[0]
            head = (q.shape[1] + 1) // 2
            qr, cr = qf[opened] @ rotation, cf @ rotation
            rest = np.outer(np.linalg.norm(qr[:, head:], axis=1), np.linalg.norm(cr[:, head:], axis=1))
            possible = qr[:, :head] @ cr[:, :head].T + rest + slack[opened, None] >= floors[opened, None]
        for at, i in enumerate(opened):
            left = np.flatnonzero(possible[at] & (c_ids != q_ids[i]))
            if len(left):
                scores = _scores(c[left], q[i], reach[i] < EXACT)
                top = _best(scores, c_ids[left], k)
                yield q_ids[i], c_ids[left][top], scores[top]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                pair = batch.slice(n, 1).to_pylist()[0]
                sides = [np.frombuffer(pair[x], np.int64).reshape(-1, pair["dim"]) for x in ("q_packed", "packed")]
                floors = np.array([-np.inf if x is None else x for x in pair["q_floors"]])
                found = list(search(np.array(pair["q_ids"]), sides[0], floors, np.array(pair["ids"]), sides[1]))
                if found:
                    query = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (query, np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found]))],
                        ["query_id", "vec_id", "score"],
                    )

    return run


def _top(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Every block of queries meets every block of candidates; the lanes spread these meetings over the tasks.

    Query blocks are small in files, but not once they are unpacked and repeated for each lane. So they are shuffled to
    their lanes, and never sent through Spark's driver to every task.
    """
    lanes = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.select("dim", *(F.col(c).alias(f"q_{c}") for c in ("ids", "packed", "floors")))
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    dealt = candidates.withColumn("lane", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(lanes)).cast("int")).drop("floors")
    found = dealt.join(asked.hint("merge"), ["dim", "lane"]).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scale_to_integers(vectors: DataFrame, factor: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Ids and vectors with each component x as floor(factor * x); vectors that are null or hold null or non-finite components become null."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * factor))
    return vectors.select(id_col, F.when(finite(vector_col), scaled).alias(vector_col))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank (from 1), vec_id, score.

    Vectors hold integers. Ties go to the smaller id; a query never finds its own
    id, and gets all others if there are fewer than k. Vectors that are null,
    empty or hold nulls take no part, repeated ids count once, and only vectors of one length are compared.
    Scores beyond 64 bits stop at the smallest or largest long.
    """
    spark = vectors.sparkSession

    def ready(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"))
        whole = F.col("id").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull())
        length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
        return rows.where(F.coalesce(whole, F.lit(False))).dropDuplicates(["id"]).withColumns({"dim": F.size("v"), "norm": length})

    def stored(blocks: DataFrame, name: str) -> DataFrame:
        blocks.write.parquet(at := fresh_path(spark, name))
        return spark.read.parquet(at)

    asked = ready(queries)
    candidates = stored(_pack(ready(vectors).withColumn("floor", F.lit(None).cast("double"))), "candidate-blocks")
    longest = candidates.groupBy("dim").agg(F.max_by(F.struct("longest", "ids", "packed", "floors"), "longest").alias("b")).select("dim", "b.*")
    unbounded = _pack(asked.withColumn("floor", F.lit(None).cast("double")))
    floors = _top(longest, unbounded, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    bounded = stored(_pack(asked.join(floors, "id", "left")), "query-blocks")
    return _top(candidates, bounded, k).select("query_id", "rank", "vec_id", "score")
