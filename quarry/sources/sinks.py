"""Writers for text lines, key/value text and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text part files; fails if ``path`` already exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def pair_text(key: Column, value: Column) -> Column:
    """Render a pair as ``(key,value)``, the way a printed tuple looks."""
    return F.format_string("(%s,%s)", key.cast("string"), value.cast("string"))


def write_key_value(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines in ascending key order; fails if ``path`` exists.

    The sort is a range-partitioned shuffle, so part files are ordered by key and each one is
    sorted: reading the files in name order gives the whole output in key order.
    """
    lines = df.orderBy(key).select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a Parquet table, replacing an earlier run by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
