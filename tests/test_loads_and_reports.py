"""File loads, cleaned tables, ranked lists and reports on small made-up input and against SQL."""

from __future__ import annotations

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from quarry.operators.lookup import enrich_per_partition
from quarry.operators.relational import equal_group, number_rows
from quarry.plans import bank, cover, incidents, recommender
from quarry.sources.files import scan_csv_untyped, typed_by_values, write_csv


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_csv_keeps_empty_text_apart_and_takes_types_from_values(spark, scratch):
    rows = [
        (1, None, "", 'a "q", b', 1.5, "007", "true"),
        (2, 5, None, "two\nlines\r\n", None, "1", "2020-01-01"),
        (3_000_000_000, -7, " Pad ", "", float("nan"), None, None),
    ]
    df = spark.createDataFrame(rows, "big long, small int, t string, q string, x double, code string, word string")
    for files in (1, 3):
        write_csv(df.repartition(files), f"{scratch}/csv{files}")
        back = typed_by_values(scan_csv_untyped(spark, f"{scratch}/csv{files}"))
        assert dict(back.dtypes) == {"big": "bigint", "small": "int", "t": "string", "q": "string", "x": "double", "code": "string", "word": "string"}
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_headers_must_agree(spark, scratch):
    write(f"{scratch}/h", "a.csv", "x,y\n1,2\n")
    write(f"{scratch}/h", "b.csv", "y,x\n3,4\n")
    with pytest.raises(Exception):
        scan_csv_untyped(spark, f"{scratch}/h").collect()


def test_cells_are_named_by_position_and_counted(spark, scratch):
    line = ",".join(str(i) for i in range(56))
    write(f"{scratch}/ok", "a.csv", f"{line}\n{line}\n")
    write(f"{scratch}/ok", "b.csv", f"{line}\n")
    got = cover.ingest_samples(spark, f"{scratch}/ok", f"{scratch}/table").collect()
    assert [(r.sample_id, r.elevation, r.soil_type_39, r.cover_type) for r in got] == [(0, 1, 54, 55.0)] * 3
    for n in (55, 57):
        write(f"{scratch}/bad{n}", "a.csv", f"{line}\n")
        write(f"{scratch}/bad{n}", "b.csv", ",".join(["1"] * n) + "\n")
        with pytest.raises(Exception):
            cover.ingest_samples(spark, f"{scratch}/bad{n}", f"{scratch}/bad-table{n}")


def test_listening_files_with_every_line_end(spark, scratch):
    write(f"{scratch}/plays", "a.txt", "1 2 3\r\n1 2 3\rx 2 3\n\n4 5 6")
    write(f"{scratch}/names", "a.txt", "7\t A\tb \n8\n9\t\n")
    write(f"{scratch}/aliases", "a.txt", "1\t2\n3\t4\n")
    write(f"{scratch}/aliases", "b.txt", "1\t5\textra\r\t6\n1\t9\n")
    out = recommender.load_listening_data(spark, *[f"{scratch}/{n}" for n in ("plays", "names", "aliases")], f"{scratch}/tables")
    got = {r.input: (r.lines, r.rejected, r.loaded) for r in out.collect()}
    assert got == {"plays": (5, 2, 3), "names": (3, 1, 2), "aliases": (5, 1, 2)}
    read = lambda name: sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/tables/{name}").collect())
    assert read("aliases") == [(1, 9, 3), (3, 4, 1)]
    assert read("names") == [(7, "A\tb"), (9, "")]
    assert read("rejected/plays") == [("",), ("x 2 3",)]
    assert read("rejected/aliases") == [("\t6",)]


def test_last_alias_wins_in_a_file_split_over_tasks(spark, scratch):
    write(f"{scratch}/plays", "a.txt", "")
    write(f"{scratch}/names", "a.txt", "")
    write(f"{scratch}/aliases", "a.txt", "".join(f"{i % 10}\t{i}\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        recommender.load_listening_data(spark, *[f"{scratch}/{n}" for n in ("plays", "names", "aliases")], f"{scratch}/t").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t/aliases").collect())
    assert got == [(i, 4990 + i, 500) for i in range(10)]


def test_rows_are_numbered_in_order_with_many_equal_rows(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id") % 50).cast("long").alias("x"))
    got = number_rows(df, [F.desc("x")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.x for r in got] == sorted((r.x for r in df.collect()), reverse=True)
    assert number_rows(df.limit(0), [F.desc("x")]).count() == 0


@pytest.mark.parametrize("rows", [1, 9, 10, 23, 100])
def test_equal_groups(spark, rows):
    df = spark.range(1, rows + 1).select(equal_group(F.col("id"), F.lit(rows), 10).alias("g"))
    sizes = [r["count"] for r in df.groupBy("g").count().orderBy("g").collect()]
    assert sizes == [rows // 10 + (i < rows % 10) for i in range(10) if rows // 10 + (i < rows % 10)]


def test_call_list(spark, sf_small, scratch):
    rows = [(i // 2, float(i % 4 == 0), 0.5 if i < 12 else i / 100) for i in range(23)]
    scored = spark.createDataFrame(rows, "contact_id long, label double, probability double")
    table = bank.write_call_list(scored, f"{scratch}/list")
    order = [(r.probability, r.contact_id) for r in table.orderBy("position").collect()]
    assert order == sorted(((p, c) for c, _, p in rows), key=lambda r: (-r[0], r[1]))
    report = {r.decile: r for r in bank.response_by_decile(table).collect()}
    assert [report[i].clients for i in range(1, 11)] == [3, 3, 3] + [2] * 7
    assert sum(r.subscribers for r in report.values()) == 6
    none = bank.response_by_decile(table.withColumn("label", F.lit(0.0))).collect()
    assert all(r.lift is None and r.response_rate == 0 for r in none)

    job = {r.decile: r for r in bank.call_list_job(spark, sf_small).collect()}
    expected = bank.response_model_job(spark, sf_small)
    assert sum(r.clients for r in job.values()) == expected.count()
    assert sum(r.subscribers for r in job.values()) == expected.filter("label = 1").count()
    assert job[1].lift >= 2


def test_clean_incidents(spark, scratch):
    base = {c: "" for c in incidents.INCIDENT_COLUMNS}
    made_up = [
        dict(base, incidentnum="1", pdid="1", date="02/28/2015", time="23:59", address=" 1 straße ", x="-122.5", y="37"),
        dict(base, incidentnum=" 1", pdid="1", date="2015-02-28", time=" 23:59", address="1 STRASSE", x="-122.5 ", y="37"),
        dict(base, incidentnum="2", pdid="2", date="02/30/2015", time="10:00"),
        dict(base, incidentnum="3", pdid="3", date="2/3/2015", time="10:00"),
        dict(base, incidentnum="4", pdid="4", date="02/03/2015", time="24:00"),
        dict(base, incidentnum="5", pdid="5", date=None, time="10:00"),
        dict(base, incidentnum="6", pdid="6", date="0000-01-01", time="10:00"),
        dict(base, incidentnum="7", pdid="7", date="2016-02-29", time="00:00", x="1.", y="+1"),
    ]
    raw = spark.createDataFrame(made_up, incidents.INCIDENT_SCHEMA)
    clean = incidents.write_clean_incidents(raw, f"{scratch}/t", f"{scratch}/q")
    got = sorted((r.incidentnum, r.at, r.address, r.longitude, r.latitude) for r in clean.withColumn("at", F.unix_seconds("occurred_at")).collect())
    assert got == [("1", 1425167940, "1 STRASSE", -122.5, 37.0), ("7", 1456704000, None, None, None)]
    kept = {r.incidentnum: r.date for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert kept == {"2": "02/30/2015", "3": "2/3/2015", "4": "02/03/2015", "5": None, "6": "0000-01-01"}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_incident_times_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Clocks in New York skip this hour.
        df = spark.createDataFrame([("03/08/2015", "02:30")], "d string, t string")
        assert df.select(F.unix_seconds(incidents.occurred_at(F.col("d"), F.col("t")))).first()[0] == 1425781800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


class SlowClient:
    """A made-up service that answers with the number of its open requests and its own name."""

    def __init__(self):
        self.open, self.lock, self.name = 0, threading.Lock(), f"{os.getpid()}-{time.monotonic_ns()}"

    def __call__(self, sign):
        with self.lock:
            self.open += 1
            seen = self.open
        time.sleep(0.02)
        with self.lock:
            self.open -= 1
        return f"{self.name} {seen}"


def test_clients_overlap_their_requests(spark):
    signs = spark.range(60).select(F.concat(F.lit("s"), F.col("id")).alias("sign"))
    for clients, in_flight in ((1, 5), (3, 4), (2, 1)):
        got = enrich_per_partition(signs.union(signs), "sign", SlowClient, clients=clients, in_flight=in_flight).collect()
        assert len({r.sign for r in got}) == len(got) == 60
        answers = [r.answer.split() for r in got]
        assert len({name for name, _ in answers}) == clients
        most = max(int(seen) for _, seen in answers)
        assert most <= in_flight and (most > 1 or in_flight == 1)
