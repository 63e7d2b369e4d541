"""Toxicity categories predicted one after another by a chain of linear classifiers.

Every category has a logistic regression over the presence of telling words. Each model after
the first also sees the probabilities of the earlier categories. While training, those come from
models that did not see the text (out-of-fold predictions), so later models learn how far they
can trust them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, read_table

#: Labelled texts used for training: those with the smallest hashes of their id.
TRAINING_TEXTS = 20_000
WORDS_PER_CATEGORY = 1_000
#: Least chi-squared statistic of a telling word: chance alone exceeds it once in a million words.
LEAST_DEPARTURE = 24.0
FOLDS = 3
#: Partitions of the bounded training rows, which every step of a regression visits. Spark sums
#: what up to four of them give without a shuffle.
TRAINING_PARTITIONS = 4


def letter_words(text: Column) -> Column:
    """The lower-case runs of letters of a text, an empty string where it starts or ends with
    anything else; an empty array for null."""
    return F.coalesce(F.split(F.lower(text), r"[^\p{L}]+"), F.array().cast("array<string>"))


@dataclass
class ToxicityChain:
    """Fitted models in chain order. With no categories fitted, nothing is toxic."""

    categories: list[str]
    vocabulary: list[str]
    models: list[LogisticRegressionModel]

    def predict(self, texts: DataFrame, text: str = "text") -> DataFrame:
        """Add ``p_<category>`` (double) for every category, reading only ``text``."""
        names = [f"p_{c}" for c in self.categories]
        plain = texts.drop(*names, "_words", "_presence")
        if not self.vocabulary:
            return plain.withColumns({n: F.lit(0.0) for n in names})
        found = presence(plain.withColumn("_words", letter_words(F.col(text))), self.vocabulary)
        for i, model in enumerate(self.models):
            found = probability(found, model, names[:i], names[i])
        return found.drop("_words", "_presence")


def presence(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_words", outputCol="_presence")
    return model.setBinary(True).setMinTF(1.0).transform(texts)


def probability(rows: DataFrame, model: LogisticRegressionModel, earlier: Sequence[str], name: str) -> DataFrame:
    """Add a model's probability as ``name``; ``earlier`` are the columns it saw beside words."""
    together = VectorAssembler(inputCols=["_presence", *earlier], outputCol="_features").transform(rows)
    scored = model.transform(together)
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_features", "_probability", "_raw", "_class")


def telling_words(sample: DataFrame, categories: Sequence[str], per_category: int = WORDS_PER_CATEGORY) -> list[str]:
    """Words whose presence departs most from independence of a category (chi-squared),
    among those in at least three texts. At most ``per_category`` words each reach the driver."""
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    words = (
        sample.select(F.explode(F.array_distinct("_words")).alias("word"), *categories)
        .filter("word <> ''").groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).filter("n >= 3")
    )
    chosen: set[str] = set()
    for c in categories:
        expected = F.col("n") * F.lit(totals[c] / totals["n"])
        apart = F.try_divide((F.col(c) - expected) ** 2, expected * (1 - F.col("n") / F.lit(totals["n"] + 1)))
        chosen |= {r["word"] for r in words.filter(apart >= LEAST_DEPARTURE).orderBy(F.desc(apart), "word").limit(per_category).collect()}
    return sorted(chosen)


def fit_chain(labelled: DataFrame, categories: Sequence[str], text: str = "text", key: str = "doc_id") -> ToxicityChain:
    """Fit the chain on rows with ``key``, ``text`` and a 0/1 column for every category.

    Rows with a null category are left out. A category with one class only is dropped from the
    chain's end result by fitting a constant; with no rows the chain predicts 0 everywhere.
    """
    checkpoint_root(labelled.sparkSession)
    sample = labelled.select(
        letter_words(F.col(text)).alias("_words"), *[F.col(c).cast("double").alias(c) for c in categories],
        F.pmod(F.xxhash64(key, F.lit("fold")), F.lit(FOLDS)).alias("_fold"),
    ).dropna(subset=list(categories)).checkpoint()
    vocabulary = telling_words(sample, categories) if sample.head(1) else []
    if not vocabulary:
        return ToxicityChain(list(categories), [], [])
    rows, models = presence(sample, vocabulary).drop("_words").coalesce(TRAINING_PARTITIONS).checkpoint(), []
    names = [f"p_{c}" for c in categories]
    for i, c in enumerate(categories):
        learner = LogisticRegression(
            featuresCol="_features", labelCol=c, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class",
            regParam=0.002, maxIter=60, tol=1e-4, family="binomial",
        )
        features = VectorAssembler(inputCols=["_presence", *names[:i]], outputCol="_features")
        models.append(learner.fit(features.transform(rows)))
        if i + 1 < len(categories):
            parts = []
            for fold in range(FOLDS):
                model = learner.fit(features.transform(rows.filter(F.col("_fold") != fold)))
                parts.append(probability(rows.filter(F.col("_fold") == fold), model, names[:i], names[i]))
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
            rows = rows.coalesce(TRAINING_PARTITIONS).checkpoint()
    return ToxicityChain(list(categories), vocabulary, models)


def training_texts(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """Up to ``limit`` labelled documents with the categories ``junk`` and ``toxic``.

    ``labels`` has ``doc_id, quality, toxic``; a document labelled more than once counts as junk
    or toxic if any of its labels says so. The chosen ids are few by construction and broadcast.
    """
    judged = labels.groupBy("doc_id").agg((1 - F.min("quality")).alias("junk"), F.max("toxic").alias("toxic"))
    chosen = judged.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(documents: DataFrame, labels: DataFrame, cutoff: float = 0.25) -> DataFrame:
    """Every document with ``p_junk``, ``p_toxic`` and ``toxic`` (p_toxic above ``cutoff``).

    Toxic texts are a small part of the labels, which holds probabilities down; the default cutoff
    lies well above those of clean held-out texts. All columns of ``documents`` stay, but for those
    three names, which are replaced. A null or empty text holds no telling word and is not toxic
    unless most such labelled texts are.
    """
    chain = fit_chain(training_texts(documents, labels), ["junk", "toxic"])
    return chain.predict(documents.drop("toxic")).withColumn("toxic", F.col("p_toxic") > cutoff)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and verdict for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, read_table(spark, data_dir, "labels")).drop("text")
