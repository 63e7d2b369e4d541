"""Inputs at the edge of what the parsers and operators accept; all rows are made up."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.hashing import murmur3_32
from quarry.functions.text import whitespace_tokens_lower
from quarry.operators import recommend
from quarry.operators.lookup import longest_prefix_match
from quarry.plans import cover, events, incidents
from quarry.sources import plays
from quarry.sources.files import parse_json_tolerant


def one_column(spark, values, name="line"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"line_no long, {name} string")


def test_a_line_break_at_the_end_is_no_integer(spark):
    lines = one_column(spark, ["1 2 3", "1 2 3\r", "1 2 3\n"])
    assert [tuple(r) for r in plays.valid_plays(lines).collect()] == [(1, 2, 3)]
    assert plays.parse_artist_aliases(one_column(spark, ["1\t2\r"])).count() == 0
    names = plays.parse_artist_names(one_column(spark, ["5\r\tx", "6\tA \u0085"])).collect()
    assert [tuple(r) for r in names] == [(6, "A \u0085")]
    tokens = one_column(spark, ["a \u0085"]).select(whitespace_tokens_lower(F.col("line"))).first()[0]
    assert tokens == ["a", "\u0085"]


def test_json_must_be_one_valid_document(spark):
    bad = ["{'k': 1}", '{"k": 1}{"k": 2}', '{"k": 1}}', '{"a": NaN}', "[]", None, '{"k": "x"}']
    good = ['{"k": 1}', ' {"a": [1, {"b": "}{"}], "k": 2}\n', "{}"]
    schema = StructType([StructField("k", LongType())])
    found = parse_json_tolerant(one_column(spark, bad + good), "line", schema)
    assert sorted(r["line_no"] for r in found.collect()) == [len(bad), len(bad) + 1, len(bad) + 2]


def test_an_empty_prefix_matches_every_key(spark):
    keys = spark.createDataFrame([("QA1",), ("X",), ("",)], "sign string")
    prefixes = spark.createDataFrame([("", "any"), ("QA", "here")], "prefix string, country string")
    found = {r["sign"]: r["country"] for r in longest_prefix_match(keys, "sign", prefixes, "prefix", "country").collect()}
    assert found == {"QA1": "here", "X": "any", "": "any"}


def test_file_keys_stay_as_written(spark, scratch):
    rows = spark.createDataFrame([("01", "1 2"), ("1", "5")], "kind string, value string")
    rows.write.partitionBy("kind").text(f"{scratch}/files")
    assert {r["kind"]: r["mean_value"] for r in events.mean_per_file(spark, f"{scratch}/files", "kind").collect()} == {"01": 1.5, "1": 5.0}


def test_many_alike_artists_do_not_widen_the_lists(spark, monkeypatch):
    estimator = recommend.factor_estimator(recommend.FactorSettings(), 7)
    assert (estimator.getNumUserBlocks(), estimator.getNumItemBlocks()) == (7, 7)
    rows = [(1, 100 + i, 1) for i in range(2000)] + [(2, 5, 3), (2, 6, 1), (3, 5, 1)]
    model = recommend.fit_factors(spark.createDataFrame(rows, "user int, artist int, count int"))
    asked = []
    every = type(model).recommendForAllUsers
    monkeypatch.setattr(type(model), "recommendForAllUsers", lambda self, n: asked.append(n) or every(self, n))
    found = recommend.recommend_top_n(model, 5).filter("user = 1").orderBy("rank").collect()
    assert asked == [5] and [r["artist"] for r in found] == [100, 101, 102, 103, 104]


def test_probabilities_cover_all_classes(spark):
    short = spark.createDataFrame([([0.0, 1.0],), ([0.1] * 8,)], "p array<double>")
    assert [len(r[0]) for r in short.select(cover.every_class(F.col("p"))).collect()] == [8, 8]


def test_term_hashes():
    terms = [b"", b"a", b"ab", b"abc", b"abcd", b"hello, world", "café".encode()]
    found = murmur3_32(terms, 0).view("uint32").tolist()
    # Published values of the x86 32-bit variant with seed 0.
    assert (found[0], found[3], found[5]) == (0, 0xB3DD93FA, 0x149BBB7F)
    assert len({struct.pack("<I", h) for h in found}) == len(terms)


def test_played_together(spark):
    rows = [(1, 7), (1, 7), (2, 7), (1, 8), (2, 8), (2, 9), (3, 9), (3, 6), (1, 5)]
    plays_ = spark.createDataFrame(rows, "user int, artist int")
    found = recommend.played_together(plays_, recommend.most_played_artist(plays_), k=3).collect()
    assert [tuple(r) for r in found] == [(1, 8, 2), (2, 5, 1), (3, 9, 1)]
