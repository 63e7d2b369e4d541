"""Link analysis: one round of rank passing and iterative PageRank over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def link_weights(links: DataFrame, src: str = "src_page", dst: str = "dst_page") -> DataFrame:
    """Share of a page's rank that flows along each distinct link: repeats / out-degree.

    Repeated links are collapsed into one weighted edge, so each round joins and sums over
    distinct edges only. Self-links keep their share.
    """
    degree = links.groupBy(F.col(src).alias("src")).agg(F.count(F.lit(1)).alias("degree"))
    edges = links.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("n"))
    return edges.join(degree, "src").select("src", "dst", (F.col("n") / F.col("degree")).alias("w"))


def incoming(weights: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rank each page receives in one round: sum of rank x weight over its inbound edges.

    Pages without a current rank send nothing; the sum is combined per partition before
    the shuffle on the target page, so a popular target is not a hot spot.
    """
    sent = weights.join(ranks.withColumnRenamed("page", "src"), "src")
    return sent.groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("rank") * F.col("w")).alias("incoming"))


def link_contributions(links: DataFrame, src: str = "src_page", dst: str = "dst_page") -> DataFrame:
    """What each page receives when every linking page holds rank 1.0."""
    weights = link_weights(links, src, dst)
    senders = weights.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))
    return incoming(weights, senders)


def pagerank(
    links: DataFrame,
    rounds: int = 10,
    damping: float = 0.85,
    keep_unlinked: bool = False,
    checkpoint_every: int = 2,
    src: str = "src_page",
    dst: str = "dst_page",
) -> DataFrame:
    """Unnormalised PageRank: new rank = (1 - damping) + damping x incoming rank.

    By default only pages with outbound links start (at 1.0) and only pages that receive
    something keep a rank, so pages without inbound links drop out and rank held by pages
    without outbound links is lost. With ``keep_unlinked`` every page that appears in a link
    starts at 1.0 and keeps at least the base rank.

    Out-degrees and edge weights are computed once and checkpointed; the rank table is
    checkpointed every ``checkpoint_every`` rounds so the plan does not grow with the rounds
    and a lost executor only recomputes the last few rounds.
    """
    base = 1.0 - damping
    checkpoint_root(links.sparkSession)
    weights = link_weights(links, src, dst).checkpoint()
    if keep_unlinked:
        pages = (
            links.select(F.col(src).alias("page"))
            .union(links.select(F.col(dst).alias("page")))
            .distinct()
            .checkpoint()
        )
        ranks = pages.withColumn("rank", F.lit(1.0))
    else:
        pages = None
        ranks = weights.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        got = incoming(weights, ranks)
        if keep_unlinked:
            ranks = pages.join(got, "page", "left").select(
                "page", (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank")
            )
        else:
            ranks = got.select("page", (F.lit(base) + F.lit(damping) * F.col("incoming")).alias("rank"))
        if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
            ranks = ranks.checkpoint()
    return ranks


def pagerank_convergence(
    links: DataFrame, path: str, rounds: int = 10, damping: float = 0.85, src: str = "src_page", dst: str = "dst_page"
) -> DataFrame:
    """One row per round of :func:`pagerank`: ``round, pages, total_rank, largest_change``.

    The change is the largest difference between a page's rank after and before the round, a
    missing rank counting as 0. Every round's ranks are written to ``path`` (``round, page, rank``)
    and the next round reads them there.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    weights = link_weights(links, src, dst).checkpoint()
    before = weights.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))
    report = None
    for i in range(1, rounds + 1):
        got = incoming(weights, before)
        got.select("page", (F.lit(1.0 - damping) + F.lit(damping) * F.col("incoming")).alias("rank")).write.parquet(f"{path}/round={i}")
        ranks = spark.read.schema("page long, rank double").parquet(f"{path}/round={i}")
        change = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0)))
        row = ranks.join(before.select("page", F.col("rank").alias("_old")), "page", "full").agg(
            F.lit(i).alias("round"), F.count("rank").alias("pages"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
            F.coalesce(F.max(change), F.lit(0.0)).alias("largest_change"),
        )
        report, before = row if report is None else report.union(row), ranks
    return report
