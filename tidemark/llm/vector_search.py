"""Exact search for the vectors of highest inner product.

Each vector is summarised by the means and deviations of its segments, at
several resolutions.  From these follows a lower bound on the distance of two
vectors, and so an upper bound on their inner product.  Candidates are
discarded from coarse to fine; the survivors get their exact product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Vectors of each side that one task compares, about.
CANDIDATE_ROWS, QUERY_ROWS = 1 << 13, 1 << 11


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled by the root of its width.

    The inner product of two vectors is at most that of these rows: by segment
    it is width x (product of means + covariance), and a covariance is at most
    the product of the deviations.
    """
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    rows = [np.sqrt(p.shape[1]) * f(1) for p in parts if p.shape[1] for f in (p.mean, p.std)]
    return np.stack(rows, 1) if rows else np.zeros((len(vectors), 1))


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, vector id, product) of each query's best ``k`` other vectors."""
    real, real_queries = vectors.astype(float), queries.astype(float)
    levels = [(segment_statistics(real, s), segment_statistics(real_queries, s)) for s in RESOLUTIONS]
    peak = float(np.abs(real).max(initial=0)) * float(np.abs(real_queries).max(initial=0)) * max(1, vectors.shape[1])
    exact = (real, real_queries) if peak < 2 ** 53 else (vectors, queries)
    out = []
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        floor = None
        for stats, query_stats in levels:
            bound = stats[alive] @ query_stats[q]
            if floor is None:
                # The k-th best of the most promising candidates: no worse one can be in the result.
                seeds = alive[np.argsort(-bound)[: 4 * k]]
                floor = np.sort(exact[0][seeds] @ exact[1][q])[-k] if len(seeds) >= k else -np.inf
            alive = alive[bound >= floor - 1e-9 * peak - 1e-6]
        products = exact[0][alive] @ exact[1][q]
        best = np.lexsort((ids[alive], -products))[:k]
        out += [(int(query_id), int(ids[alive[b]]), int(products[b])) for b in best]
    return out


def quantized(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Vectors with components floor(scale x component), as (vec_id, vector).

    Left out are vectors that are null or have a null, infinite or NaN
    component, and rows with a null id.
    """
    value = F.col(vector)
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    return vectors.where(value.isNotNull() & usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query.

    Both frames have ``vec_id`` and an integer ``vector``; a vector is no
    candidate for the query of its own id.  Ties go to smaller ids; a query
    with fewer candidates gets them all.  Vectors of unequal length count as
    padded with zeros.  Repeated rows are one vector.

    All queries meet all vectors in a grid of groups: each holds a bounded
    number of both, so none grows with the table.
    """
    vectors, queries = vectors.dropDuplicates(["vec_id"]), queries.dropDuplicates(["vec_id"])
    rows = max(1, -(-vectors.count() // CANDIDATE_ROWS))
    columns = max(1, -(-queries.count() // QUERY_ROWS))
    cell = [F.col("r"), F.col("c")]
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", spread(rows, 1).alias("r"), every(columns).alias("c"))
    right = queries.select("*", spread(columns, 2).alias("c"), every(rows).alias("r"))

    def matrix(frame: pd.DataFrame, width: int) -> np.ndarray:
        if all(len(v) == width for v in frame["vector"]):
            return np.stack(frame["vector"].to_numpy()).astype(np.int64)
        out = np.zeros((len(frame), width), np.int64)
        for i, v in enumerate(frame["vector"]):
            out[i, : len(v)] = v
        return out

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(asked):
            width = max(some["vector"].map(len).max(), asked["vector"].map(len).max())
            found = top_products(matrix(asked, width), asked["vec_id"].to_numpy(), matrix(some, width), some["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
