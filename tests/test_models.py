from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators.ml import class_metrics
from quarry.plans import bank, cover, text_models
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (bank.index_categories_job, bank.INDEX_CATEGORIES_SQL),
        (bank.binary_auc_job, bank.BINARY_AUC_SQL),
        (bank.describe_columns_job, bank.DESCRIBE_COLUMNS_SQL),
        (bank.column_cardinality_job, bank.COLUMN_CARDINALITY_SQL),
        (bank.random_split_job, bank.RANDOM_SPLIT_SQL),
        (bank.select_cast_job, bank.SELECT_CAST_SQL),
    ],
)
def test_bank_jobs_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_frequency_index_equals_string_indexer(spark, sf_small):
    df = bank.contacts(spark, sf_small)
    ours = {(r.column_name, r.value): r["index"] for r in bank.index_categories_job(spark, sf_small).collect()}
    for c in [*bank.CATEGORIES, "y"]:
        labels = StringIndexer(inputCol=c, outputCol="i", stringOrderType="frequencyDesc").fit(df).labels
        assert {(c, v): float(i) for i, v in enumerate(labels)} == {k: v for k, v in ours.items() if k[0] == c}


def test_one_hot_and_assembly(spark, sf_small):
    index = {(r.column_name, r.value): int(r["index"]) for r in bank.index_categories_job(spark, sf_small).collect()}
    sizes = {c: sum(1 for k in index if k[0] == c) for c in bank.CATEGORIES}
    raw = {r.contact_id: r for r in bank.contacts(spark, sf_small).collect()}
    for r in bank.one_hot_job(spark, sf_small).limit(200).collect():
        for c in bank.CATEGORIES:
            vec = r[f"{c}_vec"]
            assert len(vec) == sizes[c] and sum(vec) == 1.0
            assert vec[index[(c, raw[r.contact_id][c])]] == 1.0
    assembled = bank.assemble_features_job(spark, sf_small).collect()
    width = sum(sizes.values()) + 4
    assert all(len(r.features) == width for r in assembled)
    r = assembled[0]
    src = raw[r.contact_id]
    assert r.features[-4:] == [float(src.age), float(src.duration), float(src.previous), float(src.emp_var_rate)]
    assert r.label == (1.0 if src.y == "yes" else 0.0)


def test_bank_model_learns(spark, sf_small):
    result = bank.train_response_model(bank.contacts(spark, sf_small))
    assert result.label_mapping == ["no", "yes"]
    assert result.test_auc is not None and result.test_auc >= 0.80
    rows = result.scored.collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)


def test_class_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    r = class_metrics(df).first()
    assert r.rows == 5 and r.accuracy == pytest.approx(0.6) and r.weighted_f1 == pytest.approx(0.58)


def test_cover_tree(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    result, metrics, importances = cover.run_cover_job(cover.cover_samples(spark, sf), verbose=False)
    preds = result.predictions.collect()
    assert all(len(p.probability) == 8 and abs(sum(p.probability) - 1) < 1e-9 and p.probability[0] == 0 for p in preds)
    assert all(p.prediction == max(range(8), key=lambda i: p.probability[i]) for p in preds)
    m = {r.split: r for r in metrics.collect()}
    assert m["test"].accuracy >= 0.60
    imp = importances.collect()
    assert len(imp) == 54 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert imp[0].feature == "elevation" and [r.rank for r in imp] == list(range(1, 55))
    assert "If (feature" in result.rules


def test_tokens_and_slots_match_ml_stages(spark, sf_small):
    docs = text_models.labeled_docs(spark, sf_small)
    ours = {r.doc_id: r.words for r in text_models.tokenize(docs).collect()}
    ml = Tokenizer(inputCol="text", outputCol="w").transform(docs.filter("text IS NOT NULL")).collect()
    assert all(ours[r.doc_id] == r.w for r in ml)
    assert all(ours[r.doc_id] is None for r in docs.filter("text IS NULL").collect())
    tf = HashingTF(inputCol="w", outputCol="v", numFeatures=10000).transform(
        Tokenizer(inputCol="text", outputCol="w").transform(docs.filter("text IS NOT NULL"))
    )
    want = set()
    for r in tf.select("doc_id", "v").collect():
        for i, v in zip(r.v.indices, r.v.values):
            want.add((r.doc_id, int(i), float(v)))
    got = {(r.doc_id, r.slot, r["count"]) for r in text_models.hashed_term_counts(docs).collect()}
    assert got == want


def test_class_metrics_equal_spark_evaluator(spark, data_root):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    result = cover.fit_cover_tree(cover.cover_samples(spark, os.path.join(data_root, "sf0.01")))
    ours = {r.split: r for r in class_metrics(result.predictions, by=["split"]).collect()}
    for side in ("train", "test"):
        part = result.predictions.filter(F.col("split") == side)
        for metric, field in (("accuracy", "accuracy"), ("weightedFMeasure", "weighted_f1")):
            value = MulticlassClassificationEvaluator(metricName=metric).evaluate(part)
            assert abs(value - ours[side][field]) < 1e-9


def test_tokens_match_tokenizer_on_odd_docs(spark, data_root):
    docs = text_models.labeled_docs(spark, os.path.join(data_root, "odd"))
    ours = {r.doc_id: r.words for r in text_models.tokenize(docs).collect()}
    ml = Tokenizer(inputCol="text", outputCol="w").transform(docs.filter("text IS NOT NULL")).collect()
    assert ml and all(ours[r.doc_id] == r.w for r in ml)
