"""Exact top-k search by inner product with a table of pivot distances.

Distances to a few pivots bound every query's distance to every candidate from below, and so the
inner product from above, at a fraction of its cost. Candidates are scored in the order of that
bound until no other candidate can enter the list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

PIVOTS = 16
QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192


def usable(vector: Column) -> Column:
    """Neither null nor holding null, NaN or infinite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whole_steps(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int):
    """For each query the ids and scores of its ``k`` best points other than itself, ties to the
    smaller id. ``ids`` ascend."""
    to_query, to_point = distances(queries, pivots), distances(points, pivots).T.copy()
    squares = (points**2).sum(1)
    slack = 1e-9 * (1 + squares.max(initial=0) + (queries**2).sum(1).max(initial=0))
    for q, own, near in zip(queries, query_ids, to_query):
        apart = np.abs(to_point[0] - near[0])
        for row, d in zip(to_point[1:], near[1:]):
            np.maximum(apart, np.abs(row - d), out=apart)
        bound = (q @ q + squares - apart**2) / 2 + slack
        bound[ids == own] = -np.inf
        open_, wave = np.flatnonzero(bound > -np.inf), 4 * k
        at, scores = np.empty(0, np.int64), np.empty(0)
        while len(open_):
            if len(open_) > wave:
                split = np.argpartition(-bound[open_], wave)
                now, open_ = open_[split[:wave]], open_[split[wave:]]
            else:
                now, open_ = open_, open_[:0]
            at, scores = np.append(at, now), np.append(scores, points[now] @ q)
            order = np.lexsort((ids[at], -scores))[:k]
            at, scores = at[order], scores[order]
            if len(at) == k:
                open_ = open_[bound[open_] >= scores[-1]]
            wave *= 8
        yield own, ids[at], scores


def top_k_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` highest scores of every query row against all other rows.

    Components become ``floor(scale * x)``; the score is the integer inner product, exact while
    it stays below 2**53. Returns ``query_id, rank, vec_id, score``. Vectors that are null or hold
    null or non-finite components take no part; a repeated id counts once, with its smallest
    vector. Queries and candidates meet in blocks of bounded size, so no task holds either side;
    each block pair passes on ``k`` rows a query.
    """
    points = (
        vectors.filter(usable(F.col(vector))).groupBy(F.col(key).cast("long").alias("id"))
        .agg(F.min(whole_steps(F.col(vector), scale)).alias("point"))
    )
    queries = points.join(vectors.filter(is_query).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi").toDF("query_id", "asked")
    n, width = points.agg(F.count(F.lit(1)), F.max(F.size("point"))).first()
    n_queries, width = queries.count(), width or 0
    blocks, query_blocks = -(-n // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()["point"]
    pivots = as_matrix(chosen, width) if len(chosen) else np.zeros((1, width))

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        return rows.select(
            F.pmod(F.xxhash64(rows.columns[0]), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other), *rows.columns,
        ).groupBy("query_block", "block")

    def search(asked: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        among = among.sort_values("id")
        found = search_block(
            as_matrix(asked["asked"], width), asked["query_id"].to_numpy(), as_matrix(among["point"], width), among["id"].to_numpy(), pivots, k
        )
        parts = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s.astype(np.int64)}) for q, i, s in found]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    found = (
        spread(queries, "query_block", query_blocks, "block", blocks)
        .cogroup(spread(points, "block", blocks, "query_block", query_blocks))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    return top_k_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
