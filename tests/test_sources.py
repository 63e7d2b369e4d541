from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quarry.sources import files, sinks


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_text_lines_keep_blank_lines(spark, scratch):
    _write(f"{scratch}/count/a.txt", "1 2 3\n\n1 2 3\n1 1 1")
    rows = [r.value for r in files.scan_text_lines(spark, f"{scratch}/count").collect()]
    assert rows == ["1 2 3", "", "1 2 3", "1 1 1"]


def test_whole_files_carry_their_path(spark, scratch):
    _write(f"{scratch}/w/one.txt", "1 2\n3")
    _write(f"{scratch}/w/two.txt", "4")
    got = {os.path.basename(r.path): r.value for r in files.scan_whole_files(spark, f"{scratch}/w").collect()}
    assert got == {"one.txt": "1 2\n3", "two.txt": "4"}


def test_csv_header_inferred_and_named(spark, scratch):
    _write(f"{scratch}/h/a.csv", "age,job,y\n30,admin.,no\n41,\" tech, ops\",yes\n")
    df = files.scan_csv(spark, f"{scratch}/h")
    assert dict(df.dtypes) == {"age": "int", "job": "string", "y": "string"}
    assert [r.job for r in df.orderBy("age").collect()] == ["admin.", " tech, ops"]
    _write(f"{scratch}/n/a.csv", "1950\t22\t1\n1949\t111\t1\n")
    named = files.scan_csv(spark, f"{scratch}/n", header=False, sep="\t", names=["year", "temperature", "quality"])
    assert sorted(tuple(r) for r in named.collect()) == [(1949, 111, 1), (1950, 22, 1)]


def test_json_files_with_declared_schema_drop_broken_files(spark, scratch):
    # Made-up documents for the test, one of them broken.
    _write(f"{scratch}/j/a.json", '{\n  "name": "lalala",\n  "lovesPandas": true\n}\n')
    _write(f"{scratch}/j/b.json", '{"name": "broken", ')
    schema = StructType([StructField("name", StringType()), StructField("lovesPandas", BooleanType())])
    got = [tuple(r) for r in files.scan_json_tolerant(spark, f"{scratch}/j", schema).collect()]
    assert got == [("lalala", True)]


def test_key_value_text_in_key_order(spark, scratch):
    df = spark.createDataFrame([("1950", 22), ("1949", 111), ("1901", 5)], "year string, t int")
    sinks.write_key_value(df, "year", "t", f"{scratch}/kv")
    parts = sorted(p for p in os.listdir(f"{scratch}/kv") if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(f"{scratch}/kv/{p}", encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    assert lines == ["1901\t5", "1949\t111", "1950\t22"]
    pairs = df.select(sinks.pair_text(F.col("year"), F.col("t")).alias("v")).orderBy("v").collect()
    assert pairs[0].v == "(1901,5)"
