"""Nearest neighbours by largest inner product.

The search is exact: every query meets every distinct vector, so none is lost
however large the table. Vectors and queries are packed into blocks, and a
matrix product compares two blocks at once. The work grows with the number of
queries times the number of vectors and spreads over as many tasks as there
are blocks of vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

VECTORS = 8192
QUERIES = 512
TILE_QUERIES = 128  # blocks of queries in one task


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) without null or zero vectors and those with null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").alias("v")))


def _packed(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """(block, ids, v) with about ``size`` vectors in each row, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // size))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["vec_id"].to_numpy().tobytes()],
                             "v": [np.stack(rows["v"]).astype(np.float64).tobytes()]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
    return stored(vectors.select("vec_id", "v", block.alias("block")).groupBy("block").applyInPandas(
        pack, "block long, ids binary, v binary"), "vector-blocks"), blocks


def _unpacked(ids: bytes, v: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(v, np.float64).reshape(len(ids), -1)


def largest(scores: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` largest scores of each row; of equal ones the first."""
    rows, n = scores.shape
    if n <= keep:
        return np.broadcast_to(np.arange(n), (rows, n))
    least = np.partition(scores, n - keep, axis=1)[:, n - keep, None]
    above, equal = scores > least, scores == least
    room = keep - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= room))[1].reshape(rows, keep)


def _best_nodes(nodes: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    """(node, b, score): the ``keep`` vectors b of ``nodes`` with the largest product for each asked one."""
    vectors, n_vectors = _packed(nodes, VECTORS)
    queries, n_queries = _packed(asked, QUERIES)
    parts = -(-n_queries // TILE_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        for ids, v in map(_unpacked, held["ids"], held["v"]):
            for block, query_ids, query_v in zip(asking["block"], asking["ids"], asking["v"]):
                scores = _unpacked(query_ids, query_v)[1] @ v.T
                best = largest(scores, keep)
                out.append((block, query_ids, ids[best].tobytes(),
                            np.take_along_axis(scores, best, 1).tobytes()))
        return pd.DataFrame(out, columns=["block", "ids", "found", "scores"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(rows["ids"].iloc[0], np.int64)
        found, scores = (np.hstack([np.frombuffer(cell, kind).reshape(len(ids), -1) for cell in rows[name]])
                         for name, kind in (("found", np.int64), ("scores", np.float64)))
        order = np.argsort(found, axis=1)
        found, scores = (np.take_along_axis(x, order, 1) for x in (found, scores))
        best = largest(scores, keep)
        return pd.DataFrame({"node": np.repeat(ids, best.shape[1]),
                             "b": np.take_along_axis(found, best, 1).ravel(),
                             "score": np.take_along_axis(scores, best, 1).ravel()})

    tiles = (vectors.withColumnRenamed("block", "tile").withColumn("part", every(parts)).groupBy("tile", "part")
             .cogroup(queries.withColumn("part", F.floor(F.col("block") / TILE_QUERIES))
                      .withColumn("tile", every(n_vectors)).groupBy("tile", "part")))
    return tiles.applyInPandas(compare, "block long, ids binary, found binary, scores binary").groupBy(
        "block").applyInPandas(merge, "node long, b long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id, score.

    ``queries`` holds the vec_id of vectors in the table; a vector is never its
    own neighbour. Nearer means a larger inner product, ties go to the smaller
    vec_id. Null and zero vectors and those with null or non-finite components
    take no part. Equal vectors are compared once and told apart again in
    the result. An empty table gives no rows.
    """
    usable = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    # Nodes are the distinct vectors, numbered by their first id. Of equal
    # vectors only the first k + 1 ids can ever be among the k nearest.
    kept = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    copies = stored(usable.withColumn("node", F.min("vec_id").over(Window.partitionBy("v")))
                    .withColumn("copy", kept).select("vec_id", "node", "copy"), "vector-copies")
    nodes = stored(usable.join(copies.where("copy = 1").select("vec_id"), "vec_id"), "vector-nodes")
    asked = queries.distinct().join(copies, "vec_id").select(F.col("node").alias("vec_id")).distinct()
    # One more than asked for, as a vector finds itself too.
    found = _best_nodes(nodes, asked.join(nodes, "vec_id"), k + 1)

    answers = (queries.distinct().withColumnRenamed("vec_id", "query_id")
               .join(copies.select(F.col("vec_id").alias("query_id"), "node"), "query_id")
               .join(found, "node")
               .join(copies.where(F.col("copy") <= k + 1).select(F.col("node").alias("b"), "vec_id"), "b")
               .where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
