from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import phrases


def plain_collocations(docs, threshold, longest, top, share):
    """Count every phrase of every text, without any rule on what to count when."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= threshold and len(p) > 1}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i:i + n]] = max(longer[p[i:i + n]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * longer[p] >= share * a:
                continue
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["a", "B", "cc", "É", "é", "x-y", " ", "d"]
    docs = []
    for i in range(n):
        picked = [rng.choice(words[: 3 + i * 6 // n]) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n"]) for w in picked)
        docs.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", "one two THREE four five six", "one two"])))
    return docs + [("en", None), ("en", ""), ("fr", " .\n"), ("und", "a a a a a a a a")]


@pytest.mark.parametrize("threshold, shards, top, share, block", [(3, 3, 2000, 100, 300), (8, 4, 5, 50, 100), (5, 1, 2000, 100, 1 << 22)])
def test_equals_plain_counting(spark, monkeypatch, threshold, shards, top, share, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    docs = made_up(threshold, 150)
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(3)
    got = phrases.collocations(df, threshold, top=top, share=share, shards=shards)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, threshold, 5, top, share)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("phrase_counts")]


def test_a_full_filter_changes_no_count(spark):
    docs = made_up(9, 80)
    df = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    rows = lambda bits: sorted(map(tuple, phrases.frequent_phrases(df, 4, bits=bits)[0].collect()))
    assert rows(6) == rows(25)


def test_scores_beyond_64_bits(spark, monkeypatch):
    every = spark.createDataFrame([("en", "a b", 2, 5 * 10**11), ("en", "a", 1, 6 * 10**11), ("en", "b", 1, 7 * 10**11)], "lang string, phrase string, length int, n long")
    totals = spark.createDataFrame([("en", 9 * 10**13)], "lang string, total long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a, **k: (every, totals))
    assert phrases.collocations(every).first().score == 1000 * 5 * 10**11 * 9 * 10**13 // (6 * 7 * 10**22)


def test_empty_table(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(df).count() == 0


def test_job_on_given_tables(spark, sf_tiny):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.collocation_job(spark, sf_tiny).collect())) == plain_collocations(docs, 100, 5, 2000, 100)
