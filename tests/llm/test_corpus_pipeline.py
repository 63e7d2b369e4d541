"""The corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented word salad; the toxic texts are made of words of their own."""
    rnd = random.Random(8)
    clean, rude = (["".join(rnd.choice(letters) for _ in range(6)) for _ in range(n)] for letters, n in (("abcdeilnorst", 2000), ("fghkmpuvwxyz", 30)))
    prose = lambda words: "\n".join(" ".join(rnd.choices(words, k=12)) for _ in range(8))
    texts: list[str | None] = [prose(rude if i % 5 == 0 else clean) for i in range(400)]
    near = texts[1].split(" ")
    near[50] = "changed"
    texts += [" ".join(near).replace("\n", " "), texts[1].replace("\n", " "), texts[2], "Own words\n" + texts[3], None, "", " \n ", prose(clean * 2) * 40]
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows + rows[1:3] + rows[-4:-2], DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_every_stage_does_its_work(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("toxicity", "line dedup", "near copies", "mixing"):
        docs = stages[name](spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == spark.createDataFrame([], DOCS).schema.simpleString()
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    ids = {name: {i for i, _ in rows} for name, rows in kept.items()}
    toxic = set(range(0, 400, 5))
    assert len(ids["toxicity"] & toxic) <= 4 and len(set(range(400)) - toxic - ids["toxicity"]) <= 4
    assert {404, 405, 406, 407} <= ids["toxicity"]
    lines = dict(kept["line dedup"])
    assert 402 not in lines and lines[403] == "Own words" and lines[2] == texts[2]
    # Of the near copies one stays, and of repeated rows too.
    assert len(ids["near copies"] & {1, 400, 401}) == 1 and len(kept["near copies"]) == len(ids["near copies"])
    assert ids["mixing"] <= ids["near copies"]
    encoded = stages["encoding"](spark, docs, folder)
    assert encoded.count() == len(kept["mixing"]) and encoded.filter("n_tokens = 0 and doc_id < 400").count() == 0


def test_the_whole_pipeline(spark, tables):
    found = corpus_pipeline.run(spark, tables[0])
    assert found.count() > 300 and {"doc_id", "ids", "n_tokens"} <= set(found.columns)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
