"""Radio call signs: total contacts per country through a prefix table, and per-partition
enrichment of distinct signs through a contact-log client."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.lookup import CallSignNormaliser, Client, enrich_per_partition, prefix_totals
from quarry.session import read_table


def country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_totals(read_table(spark, data_dir, "call_sign_counts"), read_table(spark, data_dir, "sign_prefixes"))


def enrich_signs(counts: DataFrame, client_factory: Callable[[], Client] = CallSignNormaliser) -> DataFrame:
    """Distinct signs with the client's answer (``log``); signs without an answer are dropped."""
    return enrich_per_partition(counts, "sign", client_factory, answer="log")


def enrich_signs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_signs(read_table(spark, data_dir, "call_sign_counts"))


COUNTRY_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT prefix, country FROM sign_prefixes),
s AS (SELECT sign, sum(contacts) AS total FROM call_sign_counts GROUP BY sign),
m AS (SELECT s.sign, arg_max(p.country, length(p.prefix)) AS country
      FROM s JOIN p ON starts_with(s.sign, p.prefix) GROUP BY s.sign)
SELECT m.country, CAST(coalesce(sum(s.total), 0) AS BIGINT) AS total_contacts
FROM s LEFT JOIN m ON s.sign = m.sign GROUP BY m.country
"""
