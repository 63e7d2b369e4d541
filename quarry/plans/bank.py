"""Bank telemarketing: profile the contact table and predict whether a client subscribes.

Six categorical columns are numbered by frequency and one-hot encoded keeping every level,
assembled with four numeric columns, and a logistic regression is fitted on a repeatable
80% split (by a seeded hash of the contact id) and scored on the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ml import feature_pipeline, frequency_index, probability_of
from quarry.operators.relational import equal_group, hash_split, hash_split_side, number_rows, select_cast
from quarry.operators.stats import binary_auc, column_cardinality, describe_columns
from quarry.session import checkpoint_root, fresh_dir, read_table
from quarry.sources.files import scan_csv_untyped, typed_by_values
from quarry.sources.sinks import write_table

CATEGORIES = ("job", "marital", "credit_default", "housing", "poutcome", "loan")
NUMERIC = ("age", "duration", "previous", "emp_var_rate")
DESCRIBED = (
    "age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
    "cons_conf_idx", "euribor3m", "nr_employed",
)
TRAIN_FRACTION = 0.8
SEED = 42


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def modelling_rows(df: DataFrame) -> DataFrame:
    """Rows usable for the model: numeric features as doubles, label 1.0 for 'yes'."""
    numeric = {c: F.col(c).cast("double") for c in NUMERIC}
    return (
        df.filter(F.col("age").isNotNull() & F.col("duration").isNotNull())
        .withColumns(numeric)
        .withColumn("label", F.when(F.col("y") == "yes", 1.0).otherwise(0.0))
    )


def fit_features(df: DataFrame) -> PipelineModel:
    """Indexers, encoders and assembler, with the numbering taken over all rows."""
    return feature_pipeline(CATEGORIES, NUMERIC).fit(df.withColumns({c: F.col(c).cast("double") for c in NUMERIC}))


def score_test_split(df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the response model on the train split and score the test split."""
    rows = fit_features(df).transform(modelling_rows(df))
    train, test = hash_split(rows, F.col("contact_id"), TRAIN_FRACTION, SEED)
    lr = LogisticRegression(maxIter=100, regParam=0.0, threshold=0.5, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[lr]).fit(train)
    return model, model.transform(test).select(
        "contact_id",
        "label",
        probability_of("probability", 1).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


@dataclass
class BankModelResult:
    scored: DataFrame
    test_auc: float | None
    label_mapping: list[str]
    model: PipelineModel


def train_response_model(df: DataFrame) -> BankModelResult:
    """Fit logistic regression (100 iterations, no regularisation, threshold 0.5) on the
    train split and score the test split.

    ``label_mapping`` lists the label values by index; indexing is alphabetical, so 'yes'
    is 1.0 whatever its frequency.
    """
    label_indexer = StringIndexer(inputCol="y", outputCol="y_index", stringOrderType="alphabetAsc").fit(df)
    model, scored = score_test_split(df)
    auc = binary_auc(scored, "probability", F.col("label") == 1.0).first()["auc"]
    return BankModelResult(scored, auc, list(label_indexer.labels), model)


def write_call_list(scored: DataFrame, path: str, groups: int = 10) -> DataFrame:
    """Write scored clients in calling order: the likeliest subscribers first, ties by
    ``contact_id``, with their ``position`` and their ``decile`` (1 is called first).

    The files follow the order, so a call centre can take them one after the other. Returns
    the written table.
    """
    ordered = number_rows(scored, [F.desc("probability"), F.asc("contact_id")])
    clients = ordered.withColumn("decile", equal_group(F.col("position"), F.lit(scored.count()), groups))
    write_table(clients, path)
    return scored.sparkSession.read.parquet(path)


def response_by_decile(clients: DataFrame) -> DataFrame:
    """Per decile of a call list: clients, subscribers, their share, and ``lift``, that share
    divided by the share of subscribers in the whole list (NULL if nobody subscribed)."""
    per_decile = clients.groupBy("decile").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col("label") == 1.0).alias("subscribers")
    )
    everyone = Window.partitionBy()  # at most ten rows
    rate = F.col("subscribers") / F.col("clients")
    overall = F.sum("subscribers").over(everyone) / F.sum("clients").over(everyone)
    return per_decile.select(
        "decile", "clients", "subscribers", rate.alias("response_rate"), F.when(overall > 0, rate / overall).alias("lift")
    )


def ingest_contacts(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load contact files with a header line into a table, replacing an earlier run, with column
    types taken from the values; ``contact_id`` is a 64-bit number even if all ids are small.
    Returns the written table."""
    contacts = scan_csv_untyped(spark, csv_path)
    write_table(typed_by_values(contacts).withColumn("contact_id", F.col("contact_id").cast("long")), table_path)
    return spark.read.parquet(table_path)


# ---- jobs -----------------------------------------------------------------------------------


def response_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_response_model(contacts(spark, data_dir)).scored


def call_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out clients, write them in calling order and report the response by tenths."""
    checkpoint_root(spark)
    _, scored = score_test_split(contacts(spark, data_dir))
    return response_by_decile(write_call_list(scored.checkpoint(), fresh_dir(spark, "call-list")))


def index_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_index(contacts(spark, data_dir), [*CATEGORIES, "y"]).select(
        "column_name", "value", "occurrences", "index"
    )


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = contacts(spark, data_dir)
    encoded = fit_features(df).transform(df.withColumns({c: F.col(c).cast("double") for c in NUMERIC}))
    return encoded.select("contact_id", *[vector_to_array(F.col(f"{c}_vec")).alias(f"{c}_vec") for c in CATEGORIES])


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = contacts(spark, data_dir)
    assembled = fit_features(df).transform(modelling_rows(df))
    return assembled.select("contact_id", vector_to_array(F.col("features")).alias("features"), "label")


def binary_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_auc(contacts(spark, data_dir), "duration", F.col("y") == "yes")


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(contacts(spark, data_dir), DESCRIBED)


def column_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_cardinality(contacts(spark, data_dir))


def random_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts(spark, data_dir).select("contact_id", hash_split_side(F.col("contact_id"), TRAIN_FRACTION, SEED).alias("side"))


def select_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_cast(
        contacts(spark, data_dir),
        keep=("contact_id", "job", "marital", "housing", "loan", "poutcome", "y"),
        as_double=("age", "duration", "previous"),
        rename={"emp_var_rate": "empvarrate", "credit_default": "default"},
        order=("contact_id", "age", "duration", "previous", "empvarrate", "job", "marital", "default",
               "housing", "loan", "poutcome", "y"),
    )


# ---- SQL statements of the same results --------------------------------------------------

INDEX_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT column_name, value, occurrences,
       CAST(row_number() OVER (ORDER BY occurrences DESC, value) - 1 AS DOUBLE) AS index
FROM (SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS occurrences FROM bank_contacts GROUP BY {c}) t"""
    for c in (*CATEGORIES, "y")
)

BINARY_AUC_SQL = """
WITH s AS (SELECT CAST(duration AS DOUBLE) AS d, y = 'yes' AS pos FROM bank_contacts WHERE duration IS NOT NULL),
p AS (SELECT d FROM s WHERE pos), n AS (SELECT d FROM s WHERE NOT pos)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
  (SELECT sum(CASE WHEN p.d > n.d THEN 1.0 WHEN p.d = n.d THEN 0.5 ELSE 0 END) FROM p, n)
  / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
  (SELECT CAST(count(*) AS BIGINT) FROM p) AS positives, (SELECT CAST(count(*) AS BIGINT) FROM n) AS negatives
"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value
FROM bank_contacts"""
    for c in DESCRIBED
)

RANDOM_SPLIT_SQL = """
SELECT contact_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(contact_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS side
FROM bank_contacts
"""

SELECT_CAST_SQL = """
SELECT contact_id, CAST(age AS DOUBLE) AS age, CAST(duration AS DOUBLE) AS duration,
       CAST(previous AS DOUBLE) AS previous, emp_var_rate AS empvarrate, job, marital,
       credit_default AS "default", housing, loan, poutcome, y
FROM bank_contacts
"""

BANK_COLUMNS = (
    "contact_id", "age", "job", "marital", "education", "credit_default", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y",
)

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM bank_contacts"""
    for c in BANK_COLUMNS
)
