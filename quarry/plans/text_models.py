"""Text classification: tokenise documents, hash their terms and fit logistic regression,
with cross-validated choice of the slot count and iteration limit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import murmur3_slot
from quarry.functions.text import whitespace_tokens_lower
from quarry.operators.ml import probability_of
from quarry.operators.relational import hash_split
from quarry.session import read_table

NUM_FEATURES = 10000
TRAIN_FRACTION = 0.8
SEED = 42


def tokenize(docs: DataFrame) -> DataFrame:
    """doc_id and words: the lower-cased text split at each whitespace character (NULL for
    NULL text). Same tokens as the ``Tokenizer`` stage, as a built-in expression."""
    return docs.select("doc_id", whitespace_tokens_lower(F.col("text")).alias("words"))


def hashed_term_counts(docs: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse term counts: one row per (doc_id, slot) with a non-zero count.

    Tokens are counted per (document, term) first, so the slot hash runs once per distinct
    term of a document; slots are those of the ``HashingTF`` stage.
    """
    tokens = tokenize(docs.filter(F.col("text").isNotNull())).select("doc_id", F.explode("words").alias("term"))
    per_term = tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    slotted = per_term.withColumn("slot", murmur3_slot(F.col("term"), num_features))
    return slotted.groupBy("doc_id", "slot").agg(F.sum("n").cast("double").alias("count"))


def text_pipeline(num_features: int = NUM_FEATURES, max_iter: int = 100) -> Pipeline:
    tokenizer = Tokenizer(inputCol="text", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(maxIter=max_iter, regParam=0.0, threshold=0.5)
    return Pipeline(stages=[tokenizer, tf, lr])


@dataclass
class TextModelResult:
    model: PipelineModel
    scored: DataFrame


def train_text_classifier(docs: DataFrame) -> TextModelResult:
    """Fit tokenizer, term hashing and logistic regression together on the train split and
    label the held-out documents (rows with NULL text are left out)."""
    usable = docs.filter(F.col("text").isNotNull()).select("doc_id", "text", F.col("label").cast("double"))
    train, test = hash_split(usable, F.col("doc_id"), TRAIN_FRACTION, SEED)
    model = text_pipeline().fit(train)
    scored = model.transform(test).select(
        "doc_id", "label", probability_of("probability", 1).alias("probability"), F.col("prediction").cast("double")
    )
    return TextModelResult(model, scored)


@dataclass
class CrossValidationResult:
    model: CrossValidatorModel
    table: DataFrame


def cross_validate(
    docs: DataFrame,
    num_features: tuple[int, ...] = (10000, 20000),
    max_iters: tuple[int, ...] = (100, 200),
    folds: int = 3,
    parallelism: int = 4,
) -> CrossValidationResult:
    """Tune the whole pipeline by mean held-out-fold area under the ROC curve.

    Folds come from a seeded hash of doc_id, so they do not depend on partitioning; the best
    combination (ties to fewer features, then fewer iterations) is refitted on all rows.
    """
    usable = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", "text", F.col("label").cast("double"),
        F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id")), F.lit(folds)).cast("int").alias("fold"),
    ).cache()
    pipeline = text_pipeline()
    tf, lr = pipeline.getStages()[1], pipeline.getStages()[2]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, list(num_features)).addGrid(lr.maxIter, list(max_iters)).build()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold",
        parallelism=parallelism, seed=SEED,
    )
    try:
        model = cv.fit(usable)
    finally:
        usable.unpersist()
    rows = [
        (int(params[tf.numFeatures]), int(params[lr.maxIter]), float(metric))
        for params, metric in zip(grid, model.avgMetrics)
    ]
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    table = docs.sparkSession.createDataFrame(
        [(f, i, m, (f, i, m) == best) for f, i, m in rows],
        "num_features int, max_iter int, mean_auc double, best boolean",
    )
    return CrossValidationResult(model, table)


def labeled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_docs")


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(labeled_docs(spark, data_dir))


def hashed_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashed_term_counts(labeled_docs(spark, data_dir))


def text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_text_classifier(labeled_docs(spark, data_dir)).scored


def text_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validate(labeled_docs(spark, data_dir)).table
