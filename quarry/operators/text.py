"""Line and token operators over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import space_tokens, text_lines


def explode_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line of each text: ``id_col``, ``line_index`` (from 0) and ``line``."""
    return df.select(
        id_col, F.posexplode(text_lines(F.col(text_col))).alias("line_index", "line")
    ).withColumn("line_index", F.col("line_index").cast("int"))


def explode_tokens(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """One row per space-separated token of each line, with ``token_index`` from 0."""
    return lines.select(
        *keys, F.posexplode(space_tokens(F.col(line_col))).alias("token_index", "token")
    ).withColumn("token_index", F.col("token_index").cast("int"))


def line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All lines and the lines that are exactly empty, in one row."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(line_col) == "").alias("blank_lines"),
    )


def word_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Occurrences of each distinct token, combined per partition before the shuffle."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("occurrences"))
