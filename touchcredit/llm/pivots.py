"""Exact top-k search by largest inner product, over an index of distances to pivots.

Vectors are scaled to whole numbers, so scores are exact. One more coordinate
brings them all to the same length, after which the largest inner product is
the smallest distance. A vector is keyed by its nearest pivot and its distance
from it; in this order the index is cut into rings of equal numbers of vectors.

A query first searches the ring it lies in, which bounds the distance of its
k-th best. By the triangle inequality, a vector can only be nearer if its own
distance from a pivot differs from the query's by no more than that, so only
some rings are left. In a ring, the query goes from the distances next to its
own outwards and stops at the bound, which shrinks on the way.

The pivots come from a bounded sample and only affect speed: every vector is
indexed and every ring that may hold a result is searched. Where vectors have no
clusters, that is nearly all of them, so work grows with queries times vectors.

Vectors that are null or hold null or non-finite components take no part; zero
vectors do. Shorter vectors count as if zeros followed. Repeated rows are
candidates of their own, and a query never finds rows with its own id. With
fewer candidates than asked for, all are returned. Other columns are not
looked at. Scores are exact up to 2**53.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.places import with_places
from touchcredit.llm.stored import stored

#: Pivots, and vectors they are chosen from.
PIVOTS, SAMPLE = 32, 2000
#: Vectors in a ring, in a step outwards within a ring, and queries in a task, about.
RING, STEP, QUERIES = 4096, 512, 2048
#: Distances may be off by this share of the longest vector's length.
SLACK = 1e-6

_FOUND = "query_id long, vec_id long, score long"


def whole_steps(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that can't be searched."""
    steps = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), steps)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, with zeros after the shorter ones."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(float)
    return np.stack([np.pad(np.asarray(v, float), (0, width - len(v))) for v in vectors])


def spread_pivots(sample: np.ndarray, longest: float, count: int) -> np.ndarray:
    """Vectors of the sample, with their added coordinate, each as far as possible from those before it."""
    points = np.hstack([sample, np.sqrt(np.maximum(longest - (sample**2).sum(1), 0))[:, None]])
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, asking: bool) -> np.ndarray:
    """Distance of each vector from each pivot. A query's added coordinate is 0."""
    own = (vectors**2).sum(1)
    added = np.zeros(len(vectors)) if asking else np.sqrt(np.maximum(longest - own, 0))
    squares = own + added**2
    products = vectors @ pivots[:, :-1].T + added[:, None] * pivots[:, -1]
    return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(1) - 2 * products, 0))


def ring_best(queries: np.ndarray, query_ids: np.ndarray, at: np.ndarray, bars: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              distances: np.ndarray, longest: float, k: int) -> list[tuple[int, int, int]]:
    """Vectors of one ring that may be among the k best of each query: (query_id, vec_id, score).

    ``vectors`` are in the order of their ``distances`` from the pivot, ``at``
    is each query's own, and ``bars`` the score that k vectors are known to reach.
    """
    slack = SLACK * (1 + np.sqrt(longest))
    squares = (queries**2).sum(1) + longest
    cuts = range(0, len(vectors), STEP)
    low, high = distances[list(cuts)], distances[[min(c + STEP, len(vectors)) - 1 for c in cuts]]
    gaps = np.maximum(np.maximum(low - at[:, None], at[:, None] - high), 0)
    outwards = np.argsort(gaps, axis=1, kind="stable")
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, np.int64)
    bars = bars.astype(float)
    for turn in range(len(cuts)):
        reach = np.sqrt(np.maximum(squares - 2 * bars, 0)) + slack
        going = gaps[np.arange(len(queries)), outwards[:, turn]] <= reach
        for step, start in enumerate(cuts):
            rows = np.flatnonzero(going & (outwards[:, turn] == step))
            part = slice(start, start + STEP)
            products = queries[rows] @ vectors[part].T
            products[query_ids[rows, None] == ids[part]] = -np.inf
            better = (products >= bars[rows, None]) & np.isfinite(products)
            rows, products = rows[better.any(1)], np.where(better, products, -np.inf)[better.any(1)]
            if len(rows):
                both = np.hstack([scores[rows], products])
                names = np.hstack([found[rows], np.broadcast_to(ids[part], products.shape)])
                order = np.lexsort((names, -both), axis=1)[:, :k]
                scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
                bars[rows] = np.maximum(bars[rows], scores[rows, -1])
    return [(int(query_ids[q]), int(found[q, i]), int(scores[q, i])) for q, i in zip(*np.nonzero(np.isfinite(scores)), strict=True)]


def top(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS, ring: int = RING,
        queries: int = QUERIES) -> DataFrame:
    """The k other vectors with the largest inner products of every query row: query_id, rank from 1, vec_id, score.

    ``vectors`` has vec_id and embedding.
    """
    known = stored(vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), whole_steps(F.col("embedding"), scale).alias("steps"))
                   .where("vec_id is not null and steps is not null"), "steps")
    square = F.aggregate("steps", F.lit(0.0), lambda total, x: total + x * x)
    size = known.agg(F.max(F.size("steps")), F.max(square), F.count_if("asks")).first()
    width, longest, asking = size[0] or 0, size[1] or 0.0, max(1, -(-size[2] // queries))
    sample = known.select("steps").orderBy(F.xxhash64("vec_id", "steps")).limit(SAMPLE).toPandas()["steps"]
    centres = spread_pivots(matrix(sample, width), longest, pivots) if len(sample) else np.zeros((1, width + 1))

    def key(batches):
        for rows in batches:
            if len(rows):
                own = matrix(rows["steps"], width)
                near = pivot_distances(own, centres, longest, asking=False)
                away = list(pivot_distances(own, centres, longest, asking=True))
                yield rows.assign(pivot=near.argmin(1), distance=near.min(1), away=[a if q else None for a, q in zip(away, rows["asks"], strict=True)])

    keyed = known.mapInPandas(key, "vec_id long, asks boolean, steps array<double>, pivot long, distance double, away array<double>")
    placed = with_places(stored(keyed, "pivots"), "pivot", ["distance", "vec_id"])
    index = stored(placed.withColumn("ring", F.floor(F.col("place") / ring)).drop("place", "group_rows"), "rings")

    def search(offered: pd.DataFrame, asked: pd.DataFrame) -> list[tuple[int, int, int]]:
        offered = offered.sort_values("distance", kind="stable")
        return ring_best(matrix(asked["query"], width), asked["query_id"].to_numpy(), asked["at"].to_numpy(), asked["bar"].to_numpy(),
                         matrix(offered["steps"], width), offered["vec_id"].to_numpy(), offered["distance"].to_numpy(), longest, k)

    def search_home(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows[rows["asks"]].drop_duplicates("vec_id").rename(columns={"vec_id": "query_id", "steps": "query"})
        asked = asked.assign(at=[away[pivot] for away, pivot in zip(asked["away"], asked["pivot"], strict=True)], bar=-np.inf)
        return pd.DataFrame(search(rows, asked) if len(asked) else [], columns=["query_id", "vec_id", "score"])

    home = stored(index.groupBy("pivot", "ring").applyInPandas(search_home, _FOUND), "home")
    bars = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))

    asked = index.where("asks").dropDuplicates(["vec_id"]).join(bars, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "steps", "away", F.col("pivot").alias("own_pivot"), F.col("ring").alias("own_ring"),
        F.coalesce(F.col("bar").cast("double"), F.lit(float("-inf"))).alias("bar"), F.pmod(F.xxhash64("vec_id"), F.lit(asking)).alias("part"),
        F.sqrt(square + longest - 2 * F.coalesce(F.col("bar"), F.lit(float("-inf")))).alias("reach"))
    rings = index.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    slack = SLACK * (1 + longest**0.5)
    sent = asked.select("*", F.posexplode("away").alias("to_pivot", "at")).join(
        rings, (F.col("to_pivot") == F.col("pivot")) & (F.col("low") <= F.col("at") + F.col("reach") + slack) & (F.col("high") >= F.col("at") - F.col("reach") - slack)
        & ~((F.col("own_pivot") == F.col("pivot")) & (F.col("own_ring") == F.col("ring"))))
    sent = sent.select(F.col("pivot").alias("pivot"), F.col("ring").alias("ring"), "part", F.col("vec_id").alias("query_id"), F.col("steps").alias("query"), "at", "bar")
    dealt = index.select("pivot", "ring", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(asking - 1).cast("long"))).alias("part"), "vec_id", "steps", "distance")

    def search_ring(offered: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search(offered, asked) if len(offered) and len(asked) else [], columns=["query_id", "vec_id", "score"])

    tile = ["pivot", "ring", "part"]
    away = dealt.groupBy(*tile).cogroup(sent.groupBy(*tile)).applyInPandas(search_ring, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.union(away).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
