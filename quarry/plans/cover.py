"""Forest cover type: a multiclass decision tree over 54 cell attributes.

The tree (gini impurity, depth 5, 32 bins) is fitted on a repeatable 90% split by a seeded
hash of the sample id. The job prints the tree's rules and scores it on both splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ml import class_metrics, tree_importances
from quarry.operators.relational import hash_split_side
from quarry.session import read_table
from quarry.sources.files import scan_csv_untyped, typed_by_values
from quarry.sources.sinks import write_table

TRAIN_FRACTION = 0.9
SEED = 42


SAMPLE_COLUMNS = (
    "sample_id", "elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology", "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon",
    "hillshade_3pm", "horizontal_distance_to_fire_points",
    *[f"wilderness_area_{i}" for i in range(4)], *[f"soil_type_{i}" for i in range(40)], "cover_type",
)


def ingest_samples(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load cell files without a header into a table, replacing an earlier run. Columns are named
    by position and typed by their values; ids are 64-bit numbers and the label a double. A
    file with more or fewer columns fails the job. Returns the written table."""
    cells = typed_by_values(scan_csv_untyped(spark, csv_path, SAMPLE_COLUMNS))
    write_table(cells.withColumns({"sample_id": F.col("sample_id").cast("long"), "cover_type": F.col("cover_type").cast("double")}), table_path)
    return spark.read.parquet(table_path)


def feature_columns(df: DataFrame) -> list[str]:
    """Every column but the id and the label, in table order."""
    return [c for c in df.columns if c not in ("sample_id", "cover_type")]


#: Class numbers run from 0 (never used) to 7.
CLASSES = 8


def every_class(probability: Column) -> Column:
    """Probabilities for all classes: 0 for the highest ones if no training row has them."""
    missing = F.greatest(F.lit(0), F.lit(CLASSES) - F.size(probability))
    return F.concat(probability, F.array_repeat(F.lit(0.0), missing))


@dataclass
class TreeResult:
    model: DecisionTreeClassificationModel
    features: list[str]
    predictions: DataFrame
    rules: str


def fit_cover_tree(samples: DataFrame, max_depth: int = 5, max_bins: int = 32) -> TreeResult:
    """Assemble all columns but the label, fit the tree on the train split and predict
    every row. ``predictions`` has sample_id, split, label, prediction and probability (one
    entry per class number, 0 included)."""
    features = feature_columns(samples)
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(
        samples.withColumn("label", F.col("cover_type").cast("double")).withColumn(
            "split", hash_split_side(F.col("sample_id"), TRAIN_FRACTION, SEED)
        )
    )
    rows = rows.select("sample_id", "split", "label", "features")
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=SEED, labelCol="label", featuresCol="features"
    )
    model = tree.fit(rows.filter(F.col("split") == "train"))
    predictions = model.transform(rows).select(
        "sample_id",
        "split",
        "label",
        F.col("prediction").cast("double").alias("prediction"),
        every_class(vector_to_array(F.col("probability"))).alias("probability"),
    )
    return TreeResult(model, features, predictions, model.toDebugString)


def run_cover_job(samples: DataFrame, verbose: bool = True) -> tuple[TreeResult, DataFrame, DataFrame]:
    """Fit, print the rules, and return (result, metrics per split, ranked importances)."""
    result = fit_cover_tree(samples)
    if verbose:
        print(result.rules)
    metrics = class_metrics(result.predictions, by=["split"])
    importances = tree_importances(samples.sparkSession, result.model, result.features)
    if verbose:
        metrics.show()
        importances.show(truncate=False)
    return result, metrics, importances


def cover_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_samples")


def cover_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result, _, _ = run_cover_job(cover_samples(spark, data_dir))
    return result.predictions


def feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = fit_cover_tree(cover_samples(spark, data_dir))
    return tree_importances(spark, result.model, result.features)


def multiclass_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = fit_cover_tree(cover_samples(spark, data_dir))
    return class_metrics(result.predictions, by=["split"]).select("split", "rows", "accuracy", "weighted_f1")
