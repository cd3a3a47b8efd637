"""Exact nearest neighbours by largest inner product, as a join of vector blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile. In a tile, vectors are rounded to eight-bit steps and multiplied as a
matrix; the rounding error of a product has a known bound, so every candidate
that could be among the best survives. Survivors are computed again in double
precision from the original vectors and kept in a heap per query; the tiles'
lists are then merged.

Vectors that are null, zero, or hold null or non-finite components take no part.
Repeated rows are candidates of their own; a query never finds rows with its own
id. With fewer candidates than asked for, all are returned. Vectors of another
length than the query's are not compared with it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.stored import stored

#: Vectors in a block of candidates and of queries, about.
CANDIDATES, QUERIES = 8192, 2048
_COLUMNS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit steps of each vector, the size of a step, and the length of what rounding took away."""
    step = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / step[:, None])
    return whole.astype(np.int8), step, np.linalg.norm(vectors - whole * step[:, None], axis=1)


def tile_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k best candidates of one tile for each query, nearest first, ties to the smaller id."""
    whole, step, lost = rounded(vectors)
    q_whole, q_step, q_lost = rounded(queries)
    length, q_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    # Sums of products of eight-bit numbers are exact in single precision up to 1,040 components, else in double.
    exact = np.float32 if vectors.shape[1] <= 1040 else np.float64
    columns = whole.astype(exact).T
    found = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        near = (q_whole[part].astype(exact) @ columns) * (q_step[part, None] * step)
        error = q_length[part, None] * lost + q_lost[part, None] * (length + lost) + 1e-9 * q_length[part, None] * length
        near[query_ids[part, None] == ids] = -np.inf
        low = near - error
        bar = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(near), -np.inf)
        for row, keep in enumerate((near + error >= bar[:, None]) & np.isfinite(near)):
            at = np.flatnonzero(keep)
            scores = (vectors[at] * queries[start + row]).sum(1)
            best = heapq.nsmallest(k, zip((-scores).tolist(), ids[at].tolist(), strict=True))
            found += [(int(query_ids[start + row]), i, -s) for s, i in best]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, candidates: int = CANDIDATES, queries: int = QUERIES) -> DataFrame:
    """The k nearest other vectors of every query row: query_id, rank from 1, vec_id and score.

    ``vectors`` has vec_id and embedding.
    """
    known = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                   .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")), "vectors")
    n = known.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).first()
    across, down = max(1, -(-n["n"] // candidates)), max(1, -(-n["asking"] // queries))
    block = F.xxhash64("vec_id", "embedding")

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("vec_id", "embedding", F.pmod(block, F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    asked = dealt(known.where("asks").dropDuplicates(["vec_id"]), "down", down, "across", across)
    offered = dealt(known, "across", across, "down", down)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            for size in left["embedding"].map(len).unique():
                q, c = left[left["embedding"].map(len) == size], right[right["embedding"].map(len) == size]
                if len(c):
                    found += tile_best(np.stack(q["embedding"]), q["vec_id"].to_numpy(), np.stack(c["embedding"]), c["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    tiles = asked.groupBy("down", "across").cogroup(offered.groupBy("down", "across")).applyInPandas(run, _COLUMNS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
