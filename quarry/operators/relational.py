"""Relational building blocks: counting, ranking, previews, column selection and splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_fraction
from quarry.session import checkpoint_root


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key value; NULL keys form their own group. Partial counts are combined
    before the shuffle, so a hot key costs one row per partition on the wire."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``order`` must end in a unique tie-breaker for a repeatable cut. Spark runs sort + limit
    as a per-partition top-k followed by one merge of ``k`` rows per partition, so the input
    is never fully sorted; the rank is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col(rank_col).cast("int").alias(rank_col), *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a group limit on each side of the
    shuffle, so at most ``k`` rows per group and partition are exchanged even when one
    group is very large.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(window).cast("int"))
        .filter(F.col(rank_col) <= k)
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, unchanged; no ordering and no full scan is required."""
    return df.limit(n)


def select_cast(
    df: DataFrame,
    keep: Sequence[str] = (),
    as_double: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Keep columns, cast some to double and rename others in one projection."""
    rename = dict(rename or {})
    exprs = {c: F.col(c) for c in keep}
    exprs.update({c: F.col(c).cast("double") for c in as_double})
    exprs.update({new: F.col(old) for old, new in rename.items()})
    names = list(order) if order else list(exprs)
    return df.select(*[exprs[name].alias(name) for name in names])


def hash_split_side(key: Column, train_fraction: float, seed: int = 42) -> Column:
    """'train' or 'test' from a seeded hash of ``key``.

    Unlike ``randomSplit`` the side depends only on the key, never on partitioning or
    re-execution, and equal keys always land on the same side.
    """
    return F.when(seeded_fraction(key, seed) < train_fraction, F.lit("train")).otherwise(
        F.lit("test")
    )


def hash_split(
    df: DataFrame, key: Column, train_fraction: float, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete train and test sets by :func:`hash_split_side`."""
    frac = seeded_fraction(key, seed)
    return df.filter(frac < train_fraction), df.filter(frac >= train_fraction)


def dense_index(df: DataFrame, key: str, index_col: str = "idx", buckets: int | None = None) -> DataFrame:
    """Number the distinct ``key`` values 0..n-1 in a repeatable order, without a global
    single-partition window.

    Keys are spread over hash buckets (four per shuffle partition unless ``buckets`` is given);
    each bucket numbers its own keys, and bucket offsets come from a table with one row per
    bucket.
    """
    buckets = buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    )
    sizes = keys.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    within = F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1
    return (
        keys.withColumn("_r", within)
        .join(offsets, "_b")
        .select(key, (F.col("_off") + F.col("_r")).cast("long").alias(index_col))
    )


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3, ... in a global order, in files or partitions that follow it.

    A range-partitioned sort puts the rows in order; each partition then only needs the number
    of rows before it, one figure per partition. A random last sort key lets a long run of
    equal rows spread over several partitions. The sorted rows are checkpointed, since their
    partitions must not change between counting and numbering.
    """
    checkpoint_root(df.sparkSession)
    placed = (
        df.withColumn("_tie", F.rand(0)).orderBy(*order, "_tie").drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    )
    # An id holds the partition's number above its 33 low bits and the row's place below.
    placed = placed.withColumn("_part", F.shiftright("_at", 33)).withColumn("_place", F.col("_at").bitwiseAND((1 << 33) - 1))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # Starts has one row per partition of the sort, whatever the size of the data.
    return placed.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + F.col("_place") + 1).cast("long").alias(position_col)
    )


def equal_group(position: Column, rows: Column, groups: int) -> Column:
    """Which of ``groups`` consecutive groups (1 is the first) the row at a 1-based ``position``
    of ``rows`` rows falls in; group sizes differ by at most one, larger groups first."""
    small, larger = F.floor(rows / groups), rows % groups
    in_larger = larger * (small + 1)
    return F.when(position <= in_larger, F.ceil(position / (small + 1))).otherwise(
        larger + F.ceil((position - in_larger) / small)
    ).cast("int")


def rank_within_groups(
    df: DataFrame, group: Sequence[str], order_col: str, block: int = 4096, rank_col: str = "rank"
) -> DataFrame:
    """``row_number()`` within each group by an integer ``order_col`` that is unique per group,
    computed so that no task holds a whole group.

    Rows are cut into blocks of ``block`` consecutive order values; block sizes are counted,
    each group numbers its blocks (one row per block), and rows are numbered only inside
    their block.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    sizes = blocked.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        *group,
        "_blk",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    inner = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(order_col))
    return (
        blocked.withColumn("_in", inner)
        .join(starts, [*group, "_blk"])
        .withColumn(rank_col, (F.col("_start") + F.col("_in")).cast("long"))
        .drop("_blk", "_in", "_start")
    )
