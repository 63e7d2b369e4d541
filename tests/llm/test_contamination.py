from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items, size):
    """Indexes of hit words, and the items found, by comparing every window with every other."""
    own, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        theirs = plain_words(item_text)
        n = min(size, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return own, hit, sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(["a", "B", "c", "É", "é", "7"]) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 4, 5, 9]))) for i in range(12)] + [(12, None), (13, ""), (14, "?!"), (3, text(4)), (10, "zz")]
    docs = [(i, text(rng.randrange(40)), "x") for i in range(60)]
    docs += [(60, None, "x"), (61, "", "x"), (62, " .,", "x"), (63, "ZZ", "x"), (63, "zz zz", "x"), (None, "zz", "x")]
    docs += [(64, ". " + items[5][1] * 300, "x")]
    return docs, items


@pytest.mark.parametrize("size, limit", [(3, None), (4, None), (4, 0)])
def test_equals_plain_comparison(spark, monkeypatch, size, limit):
    if limit is not None:
        monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", limit)
    docs, items = made_up(size)
    if size == 4:
        items = items[:3] + items[12:]
    df = spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in contamination.find_passages(df, bench, size).collect()), key=repr)
    plain = [(i, *plain_hits(t, items, size)) for i, t, _ in docs]
    assert got == sorted(((i, len(own), len(hit), found) for i, own, hit, found in plain), key=repr)

    rest = {repr((i, [w for n, w in enumerate(own) if n not in hit])) for i, own, hit, _ in plain}
    cleaned = contamination.remove_passages(df, bench, size=size)
    assert cleaned.columns == df.columns
    assert {repr((r.doc_id, plain_words(r.text))) for r in cleaned.collect()} == rest
    left = contamination.remove_passages(df, bench, whole_documents=True, size=size)
    assert sorted((tuple(r)[:2] for r in left.collect()), key=repr) == sorted(((d[0], d[1]) for d, p in zip(docs, plain) if not p[2]), key=repr)


def test_only_hit_words_and_what_follows_them_go(spark):
    docs = spark.createDataFrame([(1, "¡Oh! One, TWO three;  four.\n"), (2, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    got = {r.doc_id: r.text for r in contamination.remove_passages(docs, items).collect()}
    assert got == {1: "¡Oh! One, four.\n", 2: "one two"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_on_given_tables(spark, data_root, folder):
    rows = {r.doc_id: r for r in contamination.contamination_job(spark, f"{data_root}/{folder}").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    grams = {}
    for item, text in items:
        theirs = plain_words(text)
        for i in range(len(theirs) - 9):
            grams.setdefault(tuple(theirs[i:i + 10]), set()).add(str(item))
    assert len(rows) == len(docs) and any(r.contaminated for r in rows.values())
    for doc_id, text in docs:
        own, hit, found = plain_words(text), set(), set()
        for i in range(len(own) - 9):
            if tuple(own[i:i + 10]) in grams:
                hit.update(range(i, i + 10))
                found |= grams[tuple(own[i:i + 10])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[doc_id]) == (doc_id, len(own), len(hit), len(found), digest, bool(hit))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    row = contamination.find_passages(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (2, 0, [], [])
