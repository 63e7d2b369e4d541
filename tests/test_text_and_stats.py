from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from quarry.operators.text import explode_tokens
from quarry.plans import documents, events
from quarry.functions.text import space_tokens, text_lines
from tests.oracle import assert_same


def test_space_tokens_follow_split_rule(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a  b ",), ("a\tb c",)], "l string")
    got = [r.t for r in df.select(space_tokens(F.col("l")).alias("t")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a\tb", "c"]]


def test_text_lines_rule(spark):
    df = spark.createDataFrame([(None,), ("",), ("\n",), ("a\n\nb\r\n",), ("a\n\n",)], "t string")
    got = [r.l for r in df.select(text_lines(F.col("t")).alias("l")).collect()]
    assert got == [[], [], [""], ["a", "", "b\r"], ["a", ""]]


def test_token_dump_writes_tokens(spark, scratch):
    docs = spark.createDataFrame([(1, "1 2 3\n\n1 2 3\n1 1 1"), (2, None)], "doc_id bigint, text string")
    out = os.path.join(scratch, "tokens")
    result = documents.run_token_dump(docs, out)
    assert result.blank_lines == 1
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(["1", "2", "3", "", "1", "2", "3", "1", "1", "1"])
    with pytest.raises(Exception):
        documents.run_token_dump(docs, out)


def test_json_tolerant(spark):
    # Made-up documents for the test, including broken ones.
    rows = [(1, '{"k": 1}'), (2, '{"k": "x"}'), (3, "[1]"), (4, "nope"), (5, None), (6, '{"a": 1}'),
            (7, '{"k":\n 7}'), (8, '{"k": 1} tail'), (9, '{"K": 3}'), (10, '{"k": 1.5}')]
    df = spark.createDataFrame(rows, "event_id long, props string")
    got = sorted((r.event_id, r.k) for r in events.parse_json_tolerant(df, "props", events.PROPS_SCHEMA).select("event_id", "json.k").collect())
    assert got == [(1, 1), (6, None), (7, 7), (9, None)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (documents.token_dump_job, documents.TOKENS_SQL),
        (documents.blank_line_count_job, documents.BLANK_LINES_SQL),
        (documents.word_count_job, documents.WORD_COUNT_SQL),
        (events.summary_stats_job, events.SUMMARY_STATS_SQL),
        (events.outlier_filter_job, events.OUTLIER_FILTER_SQL),
        (events.group_count_job, events.GROUP_COUNT_SQL),
        (events.json_records_job, events.JSON_RECORDS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(events.json_records_job(spark, odd), odd, events.JSON_RECORDS_SQL)
    assert_same(events.summary_stats_job(spark, odd), odd, events.SUMMARY_STATS_SQL)
    assert_same(documents.word_count_job(spark, odd), odd, documents.WORD_COUNT_SQL)


def test_per_file_means_and_bad_piece(spark):
    files = spark.createDataFrame(
        [("f1", "1 2 3\n\n1 2 3\n1 1 1", "a"), ("f2", "  \n", "b"), ("f3", "4\t5.5e0", "c")],
        "path string, value string, key string",
    )
    got = {r.key: (r.n_values, r.mean_value) for r in events.per_file_means(files, ["key"]).collect()}
    assert got == {"a": (9, 15 / 9), "c": (2, 4.75)}
    bad = spark.createDataFrame([("f", "1 x 2", "k")], "path string, value string, key string")
    with pytest.raises(Exception):
        events.per_file_means(bad, ["key"]).collect()
