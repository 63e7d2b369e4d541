"""Link analysis over the web_links table and host bucketing of page URLs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import link_contributions, pagerank, pagerank_convergence
from quarry.operators.lookup import host_bucket, host_buckets
from quarry.session import fresh_dir, read_table
from quarry.sources.sinks import pair_text, write_text_lines


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``(page,rank)`` text lines; fails if ``path`` exists."""
    write_text_lines(ranks.select(pair_text(F.col("page"), F.col("rank")).alias("value")), path)


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds where pages without inbound links drop out; ranks are also written as text."""
    ranks = pagerank(read_table(spark, data_dir, "web_links")).checkpoint()
    write_ranks(ranks, fresh_dir(spark, "pagerank"))
    return ranks


def pagerank_keep_unlinked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank(read_table(spark, data_dir, "web_links"), keep_unlinked=True)


def link_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_contributions(read_table(spark, data_dir, "web_links"))


def partition_urls_job(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return host_buckets(pages, "url", buckets).select("page_id", "url", "host", "bucket")


def _count_hosts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum ``pages`` per host over one partition sorted by host, holding one host at a time."""
    last = pd.DataFrame({"host": [], "pages": []})
    for batch in batches:
        rows = pd.concat([last, batch]) if len(last) else batch
        counts = rows.groupby("host", dropna=False, sort=False, as_index=False)["pages"].sum()
        yield counts.iloc[:-1]
        last = counts.iloc[-1:]
    if len(last):
        yield last


def host_report(pages: DataFrame, buckets: int = 8) -> DataFrame:
    """Pages per host, with the host's bucket; pages without a host share one row.

    All pages of a bucket lie in one partition, and each host's are counted there without another
    shuffle; repeated urls are counted before they move.
    """
    placed = host_buckets(pages.groupBy("url").agg(F.count(F.lit(1)).alias("pages")), "url", buckets)
    counts = placed.select("host", "pages").sortWithinPartitions("host").mapInPandas(_count_hosts, "host string, pages long")
    return counts.select("host", host_bucket(F.col("host"), buckets).alias("bucket"), "pages")


def host_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_report(read_table(spark, data_dir, "pages").select("url"))


def pagerank_convergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank_convergence(read_table(spark, data_dir, "web_links"), fresh_dir(spark, "pagerank-rounds"))


def _pagerank_sql(keep_unlinked: bool) -> str:
    deg = "deg AS (SELECT src_page, count(*) AS d FROM web_links GROUP BY src_page)"
    edges = "e AS (SELECT l.src_page, l.dst_page, 1.0 / deg.d AS w FROM web_links l JOIN deg USING (src_page))"
    if keep_unlinked:
        pages = "pages AS (SELECT src_page AS page FROM web_links UNION SELECT dst_page FROM web_links)"
        ctes = [deg, edges, pages, "r0 AS (SELECT page, 1.0 AS rank FROM pages)"]
        for i in range(1, 11):
            ctes.append(
                f"r{i} AS (SELECT p.page, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM pages p LEFT JOIN "
                f"(SELECT e.dst_page AS page, sum(r.rank * e.w) AS x FROM e JOIN r{i-1} r ON e.src_page = r.page "
                f"GROUP BY 1) s ON p.page = s.page)"
            )
    else:
        ctes = [deg, edges, "r0 AS (SELECT DISTINCT src_page AS page, 1.0 AS rank FROM web_links)"]
        for i in range(1, 11):
            ctes.append(
                f"r{i} AS (SELECT e.dst_page AS page, 0.15 + 0.85 * sum(r.rank * e.w) AS rank "
                f"FROM e JOIN r{i-1} r ON e.src_page = r.page GROUP BY 1)"
            )
    return "WITH " + ",\n".join(ctes) + "\nSELECT page, rank FROM r10"


PAGERANK_SQL = _pagerank_sql(False)
PAGERANK_KEEP_UNLINKED_SQL = _pagerank_sql(True)

LINK_CONTRIBUTIONS_SQL = """
WITH deg AS (SELECT src_page, count(*) AS d FROM web_links GROUP BY src_page)
SELECT l.dst_page AS page, sum(1.0 / deg.d) AS incoming FROM web_links l JOIN deg USING (src_page) GROUP BY 1
"""

HOST_REPORT_SQL = """
WITH h AS (
  SELECT nullif(regexp_extract(regexp_extract(url, '^.*?://([^/?#:]*)', 1), '([^@]*)$', 1), '') AS host FROM pages)
SELECT host, count(*) AS pages FROM h GROUP BY host
"""
