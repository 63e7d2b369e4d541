"""Connected components of a graph given as pairs, without holding any component in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Links in a partition between turns; few links take few tasks, whatever the session's settings.
LINKS_PER_PARTITION = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``), the component being its smallest id.

    Links are turned into stars: in turn every id hands its larger neighbours, then its smaller
    ones, to the smallest id it knows, until nothing changes. The number of turns grows with the
    logarithm of the components' size. Each turn is checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def rewire(edges: DataFrame, partitions: int) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        return small.filter("a > b").distinct().coalesce(partitions).checkpoint()

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    now, before = state(edges), None
    while now != before:
        # A turn never adds links.
        partitions = now[0] // LINKS_PER_PARTITION + 1
        edges, before = rewire(edges.coalesce(partitions), partitions), now
        now = state(edges)
    return edges.toDF("id", "component").union(edges.select("b", "b").distinct())


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``n`` points, given links between them as arrays."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
