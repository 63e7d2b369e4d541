from __future__ import annotations

import os

import pytest

from quarry.plans import incidents
from quarry.sources.files import write_csv
from tests.oracle import assert_same


def _incident(num, address, date="01/02/2010", category="C", district="D"):
    row = dict.fromkeys(incidents.INCIDENT_COLUMNS, "v")
    row.update(incidentnum=num, address=address, date=date, category=category, pddistrict=district)
    return tuple(row[c] for c in incidents.INCIDENT_COLUMNS)


def _df(spark, rows):
    return spark.createDataFrame(rows, incidents.INCIDENT_SCHEMA)


def test_top_addresses_tie_at_cut(spark):
    rows = [_incident("1", "B")] * 2 + [_incident("2", "A")] * 2 + [_incident("3", "C")] * 2
    rows += [_incident("4", "Z")] * 3 + [_incident("5", None)]
    df = incidents.clean_incidents(_df(spark, rows))
    got = [tuple(r) for r in incidents.top_addresses(df).collect()]
    assert got == [(1, "Z", 3), (2, "A", 2), (3, "B", 2)]
    sql = [tuple(r) for r in incidents.top_addresses_sql(spark, df, view="incidents_t").collect()]
    assert sql == got


def test_year_rule_and_odd_dates(spark):
    rows = [_incident("1", "a", "7/9/15"), _incident("2", "a", "x"), _incident("3", "a", "x/"),
            _incident("4", "a", None), _incident("4", "a", "1/1/15")]
    df = incidents.clean_incidents(_df(spark, rows))
    got = {(r.year, r.countbyyear) for r in incidents.top_years(spark, df, view="incidents_y").collect()}
    assert got == {("15", 2), ("x", 1), ("", 2)}
    counts = {(r.year, r.incident_rows, r.incidents) for r in incidents.year_category_counts(df).collect()}
    assert counts == {("15", 2, 2), ("x", 1, 1), ("", 2, 2)}


def test_csv_ingest_round_trip(spark, scratch):
    # Field values are made up for the test: commas, quotes, new lines, blanks and NULLs.
    rows = [_incident("1", ' 800 Block of "X" ST, apt\n2 '), _incident("2", None), _incident("3", "")]
    path = os.path.join(scratch, "csv")
    write_csv(_df(spark, rows), path)
    table = incidents.ingest_incidents(spark, path, os.path.join(scratch, "table"))
    got = sorted(tuple(r) for r in table.collect())
    assert [r[8] for r in got] == [' 800 Block of "X" ST, apt\n2 ', "", ""]
    assert table.count() == 3 and table.filter("incidentnum = ''").count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (incidents.top_addresses_job, incidents.TOP_ADDRESSES_SQL),
        (incidents.top_addresses_sql_job, incidents.TOP_ADDRESSES_SQL),
        (incidents.top_years_job, incidents.TOP_YEARS_SQL),
        (incidents.incidents_per_address_job, incidents.INCIDENTS_PER_ADDRESS_SQL),
        (incidents.top_addresses_per_year_job, incidents.TOP_ADDRESSES_PER_YEAR_SQL),
        (incidents.year_category_counts_job, incidents.YEAR_CATEGORY_COUNTS_SQL),
    ],
)
def test_incident_jobs_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_district_estimates_within_tolerance(spark, sf_small):
    from tests.oracle import duckdb_rows

    exact = dict(duckdb_rows(sf_small, "SELECT coalesce(pddistrict, ''), count(DISTINCT coalesce(address, '')) FROM incidents GROUP BY 1"))
    got = incidents.addresses_per_district_job(spark, sf_small).collect()
    assert {r.pddistrict for r in got} == set(exact)
    for r in got:
        assert abs(r.distinct_addresses - exact[r.pddistrict]) <= max(1, 0.05 * exact[r.pddistrict])


def test_preview_is_sub_multiset(spark, sf_small):
    rows = incidents.preview_rows_job(spark, sf_small).collect()
    assert len(rows) == 20


def test_preview_rows_are_table_rows(spark, sf_small):
    from collections import Counter

    table = Counter(tuple(r) for r in incidents.read_table(spark, sf_small, "incidents").select(*incidents.INCIDENT_COLUMNS).collect())
    shown = Counter(tuple(r) for r in incidents.preview_rows_job(spark, sf_small).collect())
    assert sum(shown.values()) == 20 and all(table[row] >= n for row, n in shown.items())
