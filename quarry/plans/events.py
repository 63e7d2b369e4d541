"""Numeric and JSON event data: summaries, outlier filtering, per-file means, tolerant
JSON parsing and per-type counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.operators.relational import count_by
from quarry.operators.stats import sigma_filter, summary_stats
from quarry.session import read_table
from quarry.sources.files import parse_json_tolerant

PROPS_SCHEMA = StructType([StructField("k", LongType(), True)])


def per_file_means(files: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count and mean of the numbers in each whole file.

    ``files`` has one row per file (``path``, ``value`` and the key columns). Content is split
    at runs of whitespace, empty pieces are ignored, and every piece is cast to double; a
    piece that is not a number fails the job. Files with no number give no row.
    """
    pieces = files.select(
        "path", *key_cols, F.explode(F.split(F.col("value"), r"\s+", -1)).alias("piece")
    ).filter(F.col("piece") != "")
    return (
        pieces.withColumn(
            "x",
            F.when(
                F.col("piece").try_cast("double").isNull(),
                F.raise_error(F.concat(F.lit("not a number in "), F.col("path"), F.lit(": "), F.col("piece"))),
            ).otherwise(F.col("piece").try_cast("double")),
        )
        .groupBy("path", *key_cols)
        .agg(F.count(F.lit(1)).alias("n_values"), F.avg("x").alias("mean_value"))
    )


def mean_per_file(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read key-partitioned text files (``<key_col>=<value>/...``) whole and return
    ``key_col``, ``n_values`` and ``mean_value`` per file."""
    # The declared type keeps keys as they are written: "01" is not 1.
    files = spark.read.schema(f"value string, `{key_col}` string").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value", key_col
    )
    return per_file_means(files, [key_col]).select(key_col, "n_values", "mean_value")


def events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_stats(events_table(spark, data_dir), "value")


def outlier_filter_job(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    return sigma_filter(events_table(spark, data_dir), "value", k).select("event_id", "value")


def json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_json_tolerant(events_table(spark, data_dir), "props", PROPS_SCHEMA)
    return parsed.select("event_id", F.col("json.k").alias("k"))


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null ids per event type (NULL type is its own group)."""
    return events_table(spark, data_dir).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count("event_id").alias("ids")
    )


# ---- SQL statements of the same results --------------------------------------------------

SUMMARY_STATS_SQL = """
SELECT CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_pop(value) AS stdev_pop,
       min(value) AS min_value, max(value) AS max_value
FROM events WHERE value IS NOT NULL AND NOT isnan(value)
"""

OUTLIER_FILTER_SQL = """
WITH v AS (SELECT event_id, value FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
     s AS (SELECT avg(value) AS m, stddev_pop(value) AS sd FROM v)
SELECT event_id, value FROM v, s WHERE abs(value - m) < 3 * sd
"""

PER_FILE_MEAN_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS n_values, avg(value) AS mean_value
FROM events WHERE value IS NOT NULL AND isfinite(value) GROUP BY event_type
"""

GROUP_COUNT_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(event_id) AS BIGINT) AS ids
FROM events GROUP BY event_type
"""

JSON_RECORDS_SQL = """
SELECT event_id, CAST(json_extract(props, '$.k') AS BIGINT) AS k
FROM events
WHERE props IS NOT NULL AND json_valid(props) AND json_type(props) = 'OBJECT'
  AND (json_extract(props, '$.k') IS NULL OR json_type(props, '$.k') IN ('UBIGINT', 'BIGINT', 'NULL'))
"""
