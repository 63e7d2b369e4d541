"""Follow pointers from row to row to their end, in a number of joins that grows with the
logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def follow_chains(pointers: DataFrame, source: str, target: str) -> DataFrame:
    """Where every pointer ends: ``source``, ``final`` (the first id on its way that is no
    source itself) and ``hops`` (pointers followed). Both are NULL for a row whose way never
    ends because it runs into a cycle. Each source must occur once.

    Every round joins the rows that are still on their way with the rows they point at and adds
    that row's own way, so the distance covered doubles: 10,000 pointers in a row take 14
    rounds. While a way that ends is open, the rows just beyond the covered distance end in the
    next round; a round in which no row ends therefore leaves only rows that run into cycles.
    """
    checkpoint_root(pointers.sparkSession)
    links = pointers.select(F.col(source).alias("_at"), F.col(target).alias("_next"))
    sources = links.select(F.col("_at").alias("_next"), F.lit(True).alias("_on"))
    ways = links.join(sources, "_next", "left").select(
        "_at", "_next", F.lit(1).cast("long").alias("_hops"), F.isnull("_on").alias("_ended")
    ).checkpoint()
    still_open = ways.filter(~F.col("_ended")).count()
    while still_open:
        onward = ways.select(
            F.col("_at").alias("_next"), F.col("_next").alias("_far"), F.col("_hops").alias("_more"), F.col("_ended").alias("_last")
        )
        moved = ways.filter(~F.col("_ended")).join(onward, "_next").select(
            "_at", F.col("_far").alias("_next"), (F.col("_hops") + F.col("_more")).alias("_hops"), F.col("_last").alias("_ended")
        )
        ways = ways.filter("_ended").unionByName(moved).checkpoint()
        left = ways.filter(~F.col("_ended")).count()
        if left == still_open:
            break
        still_open = left
    return ways.select(
        F.col("_at").alias(source),
        F.when(F.col("_ended"), F.col("_next")).alias("final"),
        F.when(F.col("_ended"), F.col("_hops")).alias("hops"),
    )
