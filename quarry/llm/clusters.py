"""Cluster vectors around centroids with exact integers, by an incremental distance matrix.

Every vector keeps its dot product with every centroid. When the centroids move, only the
components that changed are multiplied and added to the kept products; the nearest centroid
then follows from the products and the centroids' lengths. All figures are whole numbers, so
the result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, read_table

STATE = "id long, point array<long>, products array<long>, cluster int, distance long"


def whole_vector(vector: Column, width: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL unless there are ``width`` finite ones."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) == width) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def rows_of(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, max(values.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def follow_move(before: np.ndarray, after: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring the state of vectors from the centroids ``before`` to the centroids ``after``."""
    step, lengths = after - before, (after**2).sum(1)
    moved = [(j, np.flatnonzero(row)) for j, row in enumerate(step) if row.any()]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, products = matrix(batch["point"], batch.num_rows), matrix(batch["products"], batch.num_rows).copy()
            for j, changed in moved:
                products[:, j] += points[:, changed] @ step[j, changed]
            apart = lengths - 2 * products
            cluster = apart.argmin(1)  # the first of equal distances
            distance = apart[np.arange(len(apart)), cluster] + (points**2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["point"], rows_of(products), pa.array(cluster, pa.int32()), pa.array(distance)],
                ["id", "point", "products", "cluster", "distance"],
            )

    return update


class StateTable:
    """The vectors' state after the last step. Each step writes a new table of the session's
    warehouse, which every executor can reach, and drops the one it was made from."""

    def __init__(self, spark: SparkSession, start: DataFrame):
        self.spark, self.name = spark, None
        self.write(start)

    def write(self, state: DataFrame) -> None:
        name, old = f"cluster_state_{uuid.uuid4().hex}", self.name
        state.write.saveAsTable(name)
        self.name = name
        if old:
            self.spark.sql(f"DROP TABLE {old}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def move(self, before: np.ndarray, after: np.ndarray) -> None:
        if (before != after).any():
            self.write(self.read().mapInArrow(follow_move(before, after), STATE))

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """The floor of every cluster's componentwise mean; an empty cluster keeps its centroid."""
        width = centroids.shape[1]
        sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(width)]
        after = centroids.copy()
        for row in self.read().groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one row a cluster
            after[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
        return after


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: str = "3",
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to one of ``clusters`` centroids: ``id, cluster, distance`` (squared),
    and the centroids.

    Components become ``floor(scale * x)``. The first centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<id>``. A round assigns all vectors (ties to the smaller number) and
    moves every centroid to the floor of its vectors' mean; vectors are assigned once more at
    the end. Rounds stop early when no centroid moves, since all later ones would be the same.

    Vectors that are null, have another length or hold null or non-finite components take no
    part. Every row counts, also with a repeated or null id; with fewer vectors than
    ``clusters`` there are as many centroids as vectors. Results are exact as long as squared
    distances, and sums of components, fit in 64 bits.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    points = vectors.select(F.col(key).cast("long").alias("id"), whole_vector(F.col(vector), width, scale).alias("point"))
    points = points.filter(F.col("point").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(order), "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "id long, cluster int, distance long"), []
    centroids = np.array([row["point"] for row in first], np.int64)
    none = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = StateTable(spark, points.select(
        "id", "point", none.alias("products"), F.lit(0).alias("cluster"), F.expr("aggregate(point, 0L, (s, x) -> s + x * x)").alias("distance")
    ))
    try:
        state.move(np.zeros_like(centroids), centroids)
        for _ in range(rounds):
            after = state.means(centroids)
            if (after == centroids).all():
                break
            state.move(centroids, after)
            centroids = after
        return state.read().select("id", "cluster", "distance").checkpoint(), centroids.tolist()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {state.name}")


def cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with the squared distances summed over each cluster and
    over all vectors, and a digest of each centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = per_cluster.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row a cluster
    named = F.array(*map(F.lit, digests)) if digests else F.array().cast("array<string>")
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.get(named, F.col("cluster")).alias("centroid_sha256")
    )
