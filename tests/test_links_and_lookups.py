from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.hashing import java_string_hash
from quarry.functions.url import url_host
from quarry.operators.graph import link_contributions, pagerank
from quarry.operators.lookup import CallSignNormaliser, enrich_per_partition, host_buckets, prefix_totals
from quarry.plans import call_signs, links
from tests.oracle import assert_same


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "src_page long, dst_page long")


def test_pagerank_small_graph(spark):
    g = _links(spark, [(1, 1), (1, 2), (1, 3), (2, 3), (3, 2)])
    one = {r.page: round(r.rank, 6) for r in pagerank(g, rounds=1).collect()}
    assert one == {1: 0.433333, 2: 1.283333, 3: 1.283333}
    ten = {r.page: round(r.rank, 6) for r in pagerank(g, rounds=10).collect()}
    assert ten == {1: 0.209305, 2: 1.395348, 3: 1.395348}


def test_pagerank_chain_drains(spark):
    g = _links(spark, [(1, 2), (2, 3)])
    assert {r.page for r in pagerank(g, rounds=1).collect()} == {2, 3}
    assert {r.page for r in pagerank(g, rounds=2).collect()} == {3}
    assert pagerank(g, rounds=3).count() == 0
    kept = {r.page: r.rank for r in pagerank(g, rounds=3, keep_unlinked=True).collect()}
    assert set(kept) == {1, 2, 3} and min(kept.values()) >= 0.15


def test_link_contributions_sum(spark):
    g = _links(spark, [(1, 2), (1, 2), (1, 3), (2, 2), (4, 1)])
    got = {r.page: r.incoming for r in link_contributions(g).collect()}
    assert got == pytest.approx({2: 2 / 3 + 1.0, 3: 1 / 3, 1: 1.0})
    assert sum(got.values()) == pytest.approx(3)


def test_java_hash_and_host(spark):
    df = spark.createDataFrame(
        [("http://example.com/a",), ("https://user@Sub.Example.com:8080/x?y",), ("no-scheme",), ("http:///path",), ("ftp://hé.de#f",)],
        "url string",
    )
    rows = df.select(url_host(F.col("url")).alias("h")).select("h", java_string_hash(F.col("h")).alias("x")).collect()
    assert [r.h for r in rows] == ["example.com", "Sub.Example.com", None, None, "hé.de"]
    assert rows[0].x == -1944013059

    def jhash(text):
        data = text.encode("utf-16-be")
        h = 0
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    assert rows[4].x == jhash("hé.de")
    buckets = host_buckets(df, "url", 8)
    placed = buckets.select("host", "bucket", F.spark_partition_id().alias("p")).collect()
    assert [r.bucket for r in placed if r.host == "example.com"] == [5]
    hosts_per_partition = {}
    for r in placed:
        hosts_per_partition.setdefault(r.host, set()).add(r.p)
    assert all(len(p) == 1 for p in hosts_per_partition.values())


def test_prefix_totals_longest_match(spark):
    prefixes = spark.createDataFrame(
        [("Q", "A"), ("QA", "B"), ("QA7", "C"), ("QA7", "C"), ("K", "D")], "prefix string, country string"
    )
    counts = spark.createDataFrame(
        [("QA7X", 1), ("QA1", 2), ("QZ", 3), ("qa7", 4), (" K1", 5), ("K1", None), ("", 7), ("QA7X", 10)],
        "sign string, contacts long",
    )
    got = {r.country: r.total_contacts for r in prefix_totals(counts, prefixes).collect()}
    assert got == {"C": 11, "B": 2, "A": 3, None: 16, "D": 0}


def test_enrich_per_partition_uses_one_client_per_partition(spark):
    counts = spark.createDataFrame([("k1abc",), ("K1ABC",), (" W2XY/P ",), ("zz",), ("k1abc",)], "sign string")
    got = {r.sign: r.log for r in enrich_per_partition(counts, "sign", CallSignNormaliser, answer="log").collect()}
    assert got == {"k1abc": "K1ABC", "K1ABC": "K1ABC", " W2XY/P ": "W2XY"}


@pytest.mark.parametrize(
    "job, sql",
    [
        (links.pagerank_job, links.PAGERANK_SQL),
        (links.pagerank_keep_unlinked_job, links.PAGERANK_KEEP_UNLINKED_SQL),
        (links.link_contributions_job, links.LINK_CONTRIBUTIONS_SQL),
        (call_signs.country_totals_job, call_signs.COUNTRY_TOTALS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_odd_call_signs(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(call_signs.country_totals_job(spark, odd), odd, call_signs.COUNTRY_TOTALS_SQL)
