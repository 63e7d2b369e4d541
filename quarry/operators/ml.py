"""Feature encoding, model fitting and evaluation helpers on top of ``pyspark.ml``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each column's distinct values by frequency, most frequent first from 0.0, ties
    by value; one row per (column_name, value) with its occurrences.

    The numbering equals ``StringIndexer(stringOrderType="frequencyDesc")``. Values are
    counted with one unpivot and one grouped count; the ranking window then only sees one row
    per distinct value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("column_name").orderBy(F.desc("occurrences"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def one_hot_stages(columns: Sequence[str], handle_invalid: str = "error") -> list:
    """Frequency indexers and full one-hot encoders (the last level is kept) for columns."""
    indexed = [f"{c}_index" for c in columns]
    return [
        StringIndexer(
            inputCols=list(columns),
            outputCols=indexed,
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid,
        ),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in columns], dropLast=False),
    ]


def feature_pipeline(categorical: Sequence[str], numeric: Sequence[str], output: str = "features") -> Pipeline:
    """Index and one-hot encode ``categorical``, then assemble those vectors and the
    ``numeric`` columns, in that order, into ``output``."""
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol=output)
    return Pipeline(stages=one_hot_stages(categorical) + [assembler])


def probability_of(column: str = "probability", index: int = 1):
    """Element ``index`` of a probability vector column, as a double."""
    return vector_to_array(F.col(column))[index]


def class_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-weighted F1 per group ``by``, from one grouped count.

    F1 of a class is 0 when its precision and recall are both 0; classes are weighted by
    their share of true labels, so predicted-only classes add nothing.
    """
    by = list(by)
    cells = predictions.groupBy(*by, F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    correct = cells.filter(F.col("l") == F.col("p")).select(*by, F.col("l").alias("c"), F.col("n").alias("tp"))
    actual = cells.groupBy(*by, F.col("l").alias("c")).agg(F.sum("n").alias("actual"))
    predicted = cells.groupBy(*by, F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = (
        actual.join(predicted, [*by, "c"], "left")
        .join(correct, [*by, "c"], "left")
        .fillna(0, subset=["predicted", "tp"])
    )
    f1 = F.when(
        F.col("tp") > 0, 2 * F.col("tp") / (F.col("actual") + F.col("predicted"))
    ).otherwise(F.lit(0.0))
    return per_class.groupBy(*by).agg(
        F.sum("actual").cast("bigint").alias("rows"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(F.col("actual") * f1) / F.sum("actual")).alias("weighted_f1"),
    )


def tree_importances(spark: SparkSession, model: DecisionTreeClassificationModel, features: Sequence[str]) -> DataFrame:
    """Feature importances of a fitted tree as rows, ranked by importance then name, both
    descending. The vector has one entry per feature, so it is small model metadata."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(features, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), F.desc("feature"))
    return df.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "importance")
