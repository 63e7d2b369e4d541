"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks in a random but repeatable order. A target fixes how many whole
passes and how many further blocks of a source the mix takes. A binary tree over the output
shards splits these exact block quotas: each node draws its left half's share of every source
from the multivariate hypergeometric distribution. Every shard then owns disjoint stretches of
the sources' block order and shuffles its rows by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, read_table

#: A source has a block per so many words, and at most so many blocks however large it grows.
BLOCK_WORDS, MOST_BLOCKS = 20_000, 65_536
#: The mix has a shard per so many words, and at most so many shards.
SHARD_WORDS, MOST_SHARDS = 200_000, 16_384


def count_words(text: Column) -> Column:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights that repeat over the sources in the given order."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Split ``total`` by weight, no target above ``most`` times its source's size; what a full
    source cannot take is shared again among the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of every source for every shard (``shards`` x sources); columns add up to
    ``quotas``, and shards differ in size by one block at most."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        start, n, own = nodes.pop()
        if n == 1:
            out[start] = own
            continue
        draw = np.random.default_rng([seed, start, n])
        half = n // 2
        left = draw.multivariate_hypergeometric(own, int(own.sum()) * half // n, method="marginals")
        nodes += [(start, half, left), (start + half, n - half, own - left)]
    return out


def block_shards(split: np.ndarray, blocks: Sequence[int]) -> pa.Table:
    """The shards that draw each block of each source, one per pass over the source.

    Shards draw a source's blocks in order, beginning anew after the last; ``split`` has the number
    of blocks of every source (columns) for every shard."""
    columns: tuple[list, list, list] = [], [], []
    for source_no, (quota, n) in enumerate(zip(split.T, blocks)):
        drawn = np.repeat(np.arange(len(split)), quota)
        used = range(min(n, len(drawn)))
        for column, values in zip(columns, ([source_no] * len(used), used, [drawn[block::n] for block in used])):
            column += values
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.list_(pa.int32())))], ["source_no", "block", "dealt"])


def plan_mix(
    documents: DataFrame,
    weights: Callable[[Sequence[str | None]], Sequence[float]] = rotating_weights,
    share: float = 1.5,
    shards: int | None = None,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Where every document goes: ``doc_id, source, size, source_size, target, shards``.

    ``size`` is the number of words, ``target`` the words that the mix shall take of the
    document's source, ``shards`` one shard per copy taken (none, one or two). The mix takes
    ``share`` times all words; ``weights`` gets the sources in code point order, null last.
    Without ``shards``, their number follows from the words taken. Sources end within half a
    document of their target. The last block of a source is taken up to the target, document by
    document. Empty and null texts have size 0 and may be taken at no cost. The result depends on
    ids, sizes and ``seed`` only, also where rows share an id. One row per source is gathered, and
    its blocks are dealt to the shards as numbers, never as documents.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")).checkpoint()
    sums = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    names, sizes = [r["source"] for r in sums], [r["size"] for r in sums]
    targets = share_targets(sizes, list(weights(names)), share * sum(sizes))
    blocks = [max(1, min(MOST_BLOCKS, -(-s // BLOCK_WORDS))) for s in sizes]
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    known = spark.createDataFrame(
        [(n, i, s, t, b, p, t - p * s) for i, (n, s, t, b, p) in enumerate(zip(names, sizes, targets, blocks, passes))],
        "of string, source_no int, source_size long, target double, blocks int, passes int, rest double",
    )
    placed = (
        rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("block", F.pmod(F.col("place"), F.col("blocks")).cast("int"))
    )
    # Words of the source before each block, in block order.
    sizes_by_block = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes_by_block.select("source_no", "block", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")).checkpoint()
    # Blocks without documents count too, as the others keep their numbers.
    quotas = {
        r["source_no"]: r["n"]
        for r in starts.join(known, "source_no").filter("start < rest").groupBy("source_no").agg((F.max("block") + 1).alias("n")).collect()
    }
    further = np.array([quotas.get(i, 0) for i in range(len(names))], np.int64)
    whole = np.array(blocks, np.int64) * np.array(passes, np.int64)
    shards = shards or max(1, min(MOST_SHARDS, -(-int(sum(targets)) // SHARD_WORDS)))
    split = split_quotas(further + whole, shards, seed) if names else np.zeros((shards, 0), np.int64)
    dealt = spark.createDataFrame(block_shards(split, blocks))
    inside = Window.partitionBy("source_no", "block").orderBy("place", "doc_id", "size")
    # A document that starts before the target is taken if at least half of it lies before it.
    ordered = placed.join(F.broadcast(starts), ["source_no", "block"]).withColumn(
        "middle", F.col("start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    )
    copies = F.col("passes") + (F.col("middle") < F.col("rest")).cast("int")
    return ordered.join(dealt, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.slice("dealt", F.lit(1), copies), F.array().cast("array<int>")).alias("shards"),
    )


def mix_sources(documents: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row per copy taken, by shard.

    Rows are dealt to their shards and put in random order inside each. Settings are those of
    :func:`plan_mix`. Rows that share a ``doc_id`` are taken alike, as often as the one taken most.
    """
    plan = plan_mix(documents, seed=seed, **settings).groupBy("doc_id").agg(F.max_by("shards", F.struct(F.size("shards"), "shards")).alias("shards"))
    copies = plan.select(F.col("doc_id").alias("_id"), F.posexplode("shards").alias("_copy", "_shard"))
    return (
        documents.join(copies, F.col("doc_id") == F.col("_id"))
        .repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_id", "_copy", F.lit(seed)))
        .select(documents.columns)
    )


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document, and by which shards, when all sources are mixed to rotating weights."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
