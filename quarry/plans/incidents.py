"""Police incident reports: ingestion and the busiest addresses and years.

Incidents arrive as CSV with 13 text columns. Every job treats a missing field as the empty
string, so ``count(incidentnum)`` equals the number of rows, and groups addresses exactly as
stored. Rankings break ties by key in code-point order so every cut is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import text_after_last_slash
from quarry.operators.relational import count_by, preview, top_k, top_k_per_group
from quarry.session import fresh_dir, read_table
from quarry.sources.files import scan_csv, string_schema
from quarry.sources.sinks import write_table

INCIDENT_COLUMNS = (
    "incidentnum", "category", "description", "dayofweek", "date", "time", "pddistrict",
    "resolution", "address", "x", "y", "location", "pdid",
)
INCIDENT_SCHEMA = string_schema(INCIDENT_COLUMNS)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The 13 incident columns as strings, with NULL replaced by the empty string."""
    return raw.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in INCIDENT_COLUMNS])


def ingest_incidents(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read incident CSV files (header line, quoted fields) with an explicit 13-string schema,
    fill missing fields with '' and write them as a Parquet table, replacing an earlier run.
    Returns the written table."""
    raw = scan_csv(spark, csv_path, schema=INCIDENT_SCHEMA, header=True)
    write_table(clean_incidents(raw), table_path)
    return spark.read.parquet(table_path)


def incidents_per_address(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, ["address"], "inccount")


def top_addresses(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` addresses with the most rows, ties by address, with rank 1..k."""
    counts = incidents_per_address(incidents)
    return top_k(counts, k, [F.desc("inccount"), F.asc("address")]).select(
        "rank", "address", "inccount"
    )


TOP_ADDRESSES_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY inccount DESC, address) AS INT) AS rank, address, inccount
FROM (
  SELECT address, count(incidentnum) AS inccount
  FROM {view}
  GROUP BY address
  ORDER BY inccount DESC, address
  LIMIT {k}
) t
"""


def top_addresses_sql(spark: SparkSession, incidents: DataFrame, k: int = 3, view: str = "incidents") -> DataFrame:
    """:func:`top_addresses` answered through a temporary view and SQL text."""
    incidents.createOrReplaceTempView(view)
    return spark.sql(TOP_ADDRESSES_VIEW_SQL.format(view=view, k=int(k)))


def register_year_function(spark: SparkSession, name: str = "year_of_date") -> None:
    """Register the year rule (text after the last '/') as a SQL function.

    The function is a SQL expression, so it runs in generated code rather than in Python.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d STRING) RETURNS STRING "
        "RETURN substring_index(d, '/', -1)"
    )


TOP_YEARS_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY countbyyear DESC, year) AS INT) AS rank, year, countbyyear
FROM (
  SELECT year_of_date(date) AS year, count(*) AS countbyyear
  FROM {view}
  GROUP BY year_of_date(date)
  ORDER BY countbyyear DESC, year
  LIMIT {k}
) t
"""


def top_years(spark: SparkSession, incidents: DataFrame, k: int = 5, view: str = "incidents") -> DataFrame:
    """The ``k`` busiest years through a registered SQL function and SQL text."""
    register_year_function(spark)
    incidents.createOrReplaceTempView(view)
    return spark.sql(TOP_YEARS_VIEW_SQL.format(view=view, k=int(k)))


def top_addresses_per_year(incidents: DataFrame, k: int = 3) -> DataFrame:
    """For each year, the ``k`` addresses with the most rows (ties by address)."""
    counts = count_by(
        incidents.withColumn("year", text_after_last_slash(F.col("date"))),
        ["year", "address"],
        "inccount",
    )
    return top_k_per_group(counts, ["year"], k, [F.desc("inccount"), F.asc("address")]).select(
        "year", "rank", "address", "inccount"
    )


def year_category_counts(incidents: DataFrame) -> DataFrame:
    """Rows and distinct incident numbers per (year, category).

    The distinct count first reduces to unique (year, category, incidentnum) keys with a
    partial aggregate, so no group is collected in one place.
    """
    keyed = incidents.withColumn("year", text_after_last_slash(F.col("date")))
    per_incident = keyed.groupBy("year", "category", "incidentnum").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_incident.groupBy("year", "category").agg(
        F.sum("n").cast("bigint").alias("incident_rows"),
        F.count(F.lit(1)).alias("incidents"),
    )


def addresses_per_district(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct-address count per district (HyperLogLog++)."""
    return incidents.groupBy("pddistrict").agg(
        F.count(F.lit(1)).alias("incident_rows"),
        F.approx_count_distinct("address", rsd).alias("distinct_addresses"),
    )


def hour_profile(incidents: DataFrame) -> DataFrame:
    """Incident rows per weekday (as stored, null as the empty string) and hour of day; rows
    whose time is not a valid ``HH:mm`` have a null hour."""
    hour = F.when(F.col("time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.substring("time", 1, 2).cast("int"))
    return incidents.groupBy(F.coalesce("dayofweek", F.lit("")).alias("dayofweek"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("incident_rows")
    )


CLEAN_COLUMNS = (
    "incidentnum", "pdid", "occurred_at", "category", "description", "pddistrict", "resolution", "address",
    "longitude", "latitude",
)


def occurred_at(date: Column, time: Column) -> Column:
    """The moment, in UTC, of a ``MM/dd/yyyy`` or ``yyyy-MM-dd`` date and an ``HH:mm`` time; NULL
    if either has another form or the date does not exist."""
    american, iso = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    is_american = date.rlike(american)

    def part(american_group: int, iso_group: int) -> Column:
        return F.when(is_american, F.regexp_extract(date, american, american_group)).otherwise(
            F.regexp_extract(date, iso, iso_group)
        ).try_cast("int")

    year = part(3, 1)
    known = year.isNotNull() & (year > 0) & time.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")
    return F.when(known, F.try_make_timestamp(
        year, part(1, 2), part(2, 3), F.substring(time, 1, 2).try_cast("int"), F.substring(time, 4, 2).try_cast("int"),
        F.lit(0), F.lit("UTC"),
    ))


def coordinate(text: Column) -> Column:
    """A plain decimal number as a double; NULL for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def typed_incidents(raw: DataFrame) -> DataFrame:
    """The columns of the clean table. Spaces around a text go, empty texts are NULL and addresses
    are upper-cased; ``occurred_at`` is NULL without a usable date and time."""
    text = {c: F.nullif(F.trim(c), F.lit("")) for c in INCIDENT_COLUMNS}
    return raw.select(
        *[
            {
                "occurred_at": occurred_at(text["date"], text["time"]),
                "address": F.upper(text["address"]),
                "longitude": coordinate(text["x"]),
                "latitude": coordinate(text["y"]),
            }.get(c, text.get(c)).alias(c)
            for c in CLEAN_COLUMNS
        ]
    )


def write_clean_incidents(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write typed incident reports without repeats, and the raw rows that have no usable date and
    time, unchanged, to a quarantine; both replace an earlier run. Returns the clean table.

    Repeats are dropped after cleaning, so rows that differ only in padding or in the case of
    the address count as one.
    """
    clean = typed_incidents(raw).filter(F.col("occurred_at").isNotNull()).distinct()
    write_table(clean, table_path)
    when = occurred_at(F.trim("date"), F.trim("time"))
    write_table(raw.filter(when.isNull()), quarantine_path)
    return raw.sparkSession.read.parquet(table_path)


# ---- jobs over the incidents table -------------------------------------------------------


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "incidents-clean")
    return write_clean_incidents(read_table(spark, data_dir, "incidents"), f"{root}/incidents", f"{root}/quarantine")


def incidents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_incidents(read_table(spark, data_dir, "incidents"))


def top_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_addresses(incidents_table(spark, data_dir))


def top_addresses_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_addresses_sql(spark, incidents_table(spark, data_dir))


def top_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_years(spark, incidents_table(spark, data_dir))


def incidents_per_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_per_address(incidents_table(spark, data_dir))


def top_addresses_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_addresses_per_year(incidents_table(spark, data_dir))


def year_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_category_counts(incidents_table(spark, data_dir))


def addresses_per_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return addresses_per_district(incidents_table(spark, data_dir))


def hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_profile(read_table(spark, data_dir, "incidents"))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty incident rows, unchanged (NULLs stay NULL)."""
    return preview(read_table(spark, data_dir, "incidents").select(*INCIDENT_COLUMNS), 20)


def ingest_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """Ingest incident CSV files into a fresh table folder and return the table."""
    return ingest_incidents(spark, csv_path, fresh_dir(spark, "incidents-table"))


# ---- SQL statements of the same results --------------------------------------------------

HOUR_PROFILE_SQL = """
SELECT coalesce(dayofweek, '') AS dayofweek,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(time[1:2] AS INT) END AS hour,
       count(*) AS incident_rows
FROM incidents GROUP BY 1, 2
"""

_CLEAN_SQL = "SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in INCIDENT_COLUMNS) + " FROM incidents"

INCIDENT_TABLE_SQL = _CLEAN_SQL

INCIDENTS_PER_ADDRESS_SQL = f"""
SELECT address, CAST(count(*) AS BIGINT) AS inccount FROM ({_CLEAN_SQL}) i GROUP BY address
"""

TOP_ADDRESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY inccount DESC, address) AS INTEGER) AS rank, address, inccount
FROM (SELECT address, CAST(count(*) AS BIGINT) AS inccount FROM ({_CLEAN_SQL}) i
      GROUP BY address ORDER BY inccount DESC, address LIMIT 3) t
"""

TOP_YEARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY countbyyear DESC, year) AS INTEGER) AS rank, year, countbyyear
FROM (SELECT regexp_extract(date, '[^/]*$') AS year, CAST(count(*) AS BIGINT) AS countbyyear
      FROM ({_CLEAN_SQL}) i GROUP BY 1 ORDER BY countbyyear DESC, year LIMIT 5) t
"""

TOP_ADDRESSES_PER_YEAR_SQL = f"""
SELECT year, rank, address, inccount FROM (
  SELECT year, address, inccount,
         CAST(row_number() OVER (PARTITION BY year ORDER BY inccount DESC, address) AS INTEGER) AS rank
  FROM (SELECT regexp_extract(date, '[^/]*$') AS year, address, CAST(count(*) AS BIGINT) AS inccount
        FROM ({_CLEAN_SQL}) i GROUP BY 1, 2) c) r
WHERE rank <= 3
"""

YEAR_CATEGORY_COUNTS_SQL = f"""
SELECT regexp_extract(date, '[^/]*$') AS year, category,
       CAST(count(*) AS BIGINT) AS incident_rows, CAST(count(DISTINCT incidentnum) AS BIGINT) AS incidents
FROM ({_CLEAN_SQL}) i GROUP BY 1, 2
"""

CLEAN_INCIDENTS_SQL = """
WITH t AS (
  SELECT nullif(trim(incidentnum, ' '), '') AS incidentnum, nullif(trim(pdid, ' '), '') AS pdid,
         trim("date", ' ') AS d, trim("time", ' ') AS t, nullif(trim(category, ' '), '') AS category,
         nullif(trim(description, ' '), '') AS description, nullif(trim(pddistrict, ' '), '') AS pddistrict,
         nullif(trim(resolution, ' '), '') AS resolution, upper(nullif(trim(address, ' '), '')) AS address,
         trim(x, ' ') AS x, trim(y, ' ') AS y
  FROM incidents),
m AS (
  SELECT *, CASE WHEN NOT regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN NULL
                 WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d || ' ' || t, '%m/%d/%Y %H:%M')
                 WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d || ' ' || t, '%Y-%m-%d %H:%M')
            END AS occurred_at
  FROM t)
SELECT DISTINCT incidentnum, pdid, occurred_at, category, description, pddistrict, resolution, address,
       CASE WHEN regexp_full_match(x, '-?[0-9]+([.][0-9]+)?') THEN CAST(x AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(y, '-?[0-9]+([.][0-9]+)?') THEN CAST(y AS DOUBLE) END AS latitude
FROM m WHERE occurred_at IS NOT NULL
"""
