"""Readers for text lines, whole files, CSV and JSON."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

#: What Spark's JSON parser accepts beyond the standard unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); blank lines are kept."""
    return spark.read.text(path)


def scan_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``line``) with its ``place``, which sorts lines by file name and then by
    their order in the file.

    A line ends at a line feed, a carriage return or both together. Large files are split
    over tasks: the place holds the start of the split and a number that grows within it.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("place"),
    )


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and its whole content as ``value``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    names: Sequence[str] | None = None,
    sep: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """CSV with quoted fields and fields that may span lines.

    With a ``schema`` the columns are typed as declared and nothing is inferred; without one,
    types are inferred from the data. ``names`` renames columns by position, for files with
    no header. Leading and trailing blanks inside fields are kept as they are. Quoted fields
    spanning lines need ``multiline``, which reads each file in one task; inputs known to
    have no such fields can pass ``multiline=False`` so large files split across tasks.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


#: Plain decimal numbers; a leading zero marks a code such as 007, which stays text.
_WHOLE = r"\A(0|-?[1-9][0-9]*)\z"
_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")


def scan_csv_untyped(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """CSV files as text columns, with empty fields (NULL) and quoted empty fields ('') kept apart.

    Column names come from each file's header line, which must be the same in all files; with
    ``names`` the files have no header and columns are named by position. Quoted fields may
    hold separators, quotes and line breaks, so a file is read by one task. A file with another
    number of columns fails the job.
    """
    # No field can hold this text: it is made anew for every read.
    missing = f"\x00{uuid.uuid4().hex}"
    reader = (
        spark.read.option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", missing)
        .option("emptyValue", "")
        .option("columnPruning", False)
        .option("mode", "FAILFAST")
    )
    if names is not None:
        return reader.schema(string_schema(names)).csv(path)
    return reader.option("header", True).option("enforceSchema", False).csv(path)


def typed_by_values(df: DataFrame) -> DataFrame:
    """Give every text column the type that all of its values have: whole numbers ``int`` (or
    ``long`` if one needs it), other numbers ``double``, anything else text, unchanged.

    One aggregate over all rows decides; NULLs do not count, and a column of NULLs stays text.
    """
    checks = []
    for name in df.columns:
        value = F.col(f"`{name}`")
        number = value.rlike(_NUMBER)
        checks.append(F.struct(
            F.max(F.when(number, 1)).alias("some"),
            F.min(F.when(value.isNotNull(), number | value.isin(*_SPECIAL_NUMBERS))).alias("number"),
            F.min(F.when(value.isNotNull(), value.rlike(_WHOLE) & value.try_cast("long").isNotNull())).alias("long"),
            F.min(F.when(value.isNotNull(), value.rlike(_WHOLE) & value.try_cast("int").isNotNull())).alias("int"),
        ))
    found = df.agg(F.array(*checks)).first()[0]
    typed = []
    for name, seen in zip(df.columns, found):
        kind = "string"
        if seen["some"] and seen["number"]:
            kind = "int" if seen["int"] else "long" if seen["long"] else "double"
        typed.append(F.col(f"`{name}`").cast(kind).alias(name))
    return df.select(*typed)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV that :func:`scan_csv` reads back unchanged (quotes doubled, blanks kept)."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parse_json_tolerant(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse one JSON document per row with a declared schema, dropping bad documents.

    A document is dropped when it is NULL, not valid JSON, not an object, or when a declared
    field holds a value of the wrong type. Missing fields give NULL; other keys are ignored.
    Returns the input columns plus ``json`` (the parsed struct).
    """
    probe = StructType(schema.fields + [StructField("_corrupt", StringType(), True)])
    parsed = F.from_json(
        F.col(column),
        probe,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT_JSON},
    )
    # A parser stops after the first value; in brackets, anything that follows it shows.
    listed = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), ArrayType(MapType(StringType(), StringType())), STRICT_JSON)
    is_object = F.col(column).rlike(r"(?s)^\s*\{.*\}\s*$")
    return (
        df.withColumn("json", parsed)
        .filter(F.col(column).isNotNull() & is_object & (F.size(listed) == 1))
        .filter(F.col("json").isNotNull() & F.col("json._corrupt").isNull())
        .withColumn("json", F.struct(*[F.col(f"json.{f.name}").alias(f.name) for f in schema.fields]))
    )


def scan_json_tolerant(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON files with one document per file (possibly over several lines), applying a
    declared schema and dropping files that cannot be parsed."""
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "DROPMALFORMED")
        .json(path)
    )
