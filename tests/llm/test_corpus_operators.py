"""Corpus operators against brute-force versions over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.llm import bpe, language, line_dedup, mixing, near_dups, page_text, quality, repeats, toxicity, vector_search
from quarry.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, near copies, shared passages, nulls and empty texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(rnd.choices(words, k=12)) for _ in range(n // 12 + 1))
    texts: list[str | None] = [prose(rnd.randint(5, 200)) for _ in range(60)]
    shared = prose(70)
    for i in range(12):
        near = texts[3].split(" ")
        near[rnd.randrange(len(near))] = f"new{i}"
        texts += [" ".join(near), texts[i], prose(20) + "\n" + shared + "\n" + prose(20)]
    return texts + [None, "", " \n\t ", "one", "One", "é" * 300, "x" * 900, prose(8000), "A b\nA b\nA long line here\n a LONG line here "]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("node_size, block", [(400, 1500), (4, 5)])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, node_size, block):
    monkeypatch.setattr(near_dups, "NODE_SIZE", node_size)
    monkeypatch.setattr(near_dups, "BLOCK", block)
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) or {tuple(w)} - {()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_dups.group_near_duplicates(docs, shingle_words=2))
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_loose_copies_are_never_compared_in_one_task(spark, monkeypatch):
    # Made-up sketches: any two agree in some 86% of their tokens, so they stay together on all levels.
    rng = np.random.default_rng(3)
    sketches = np.where(rng.random((900, near_dups.TOKENS)) < 0.07, rng.integers(0, 256, (900, near_dups.TOKENS)), 9).astype(np.uint8)
    sets = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sketches)], "id long, sketch binary")
    monkeypatch.setattr(near_dups, "NODE_SIZE", 60)
    monkeypatch.setattr(near_dups, "DEEPEST", near_dups.FIRST_LEVEL)
    plain = near_dups.alike_by_sketch

    def watched(least_shared):
        def sized(parts):
            for part in near_dups.whole_groups(parts, ["node"]):
                assert part.groupby("node").size().max() < 240
                yield part

        return lambda parts: plain(least_shared)(sized(parts))

    monkeypatch.setattr(near_dups, "alike_by_sketch", watched)
    found = connected_components(near_dups.candidate_links(sets, 0.8)).collect()
    assert len(found) == 900 and {r["component"] for r in found} == {0}


def test_links_of_a_large_node_are_reduced_as_they_are_found():
    part = pd.DataFrame({"node": 1, "id": np.arange(3000), "sketch": [bytes(near_dups.TOKENS)] * 3000})
    tracemalloc.start()
    links = pd.concat(near_dups.alike_by_sketch(40)(iter([part])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 2999 and set(links["b"]) == {0}
    assert most < 150e6  # all 4.5 million pairs at once take over 500 MB


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 50 for i in range(50, 91)}, **{i: 7 for i in range(7, 40)}}


def test_repeated_passages_equal_all_substrings(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[p : p + 200] for t in raw.values() for p in range(len(t) - 199))
    found = by_id(repeats.remove_repeats(docs))
    for i, t in raw.items():
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p : p + 200]] > 1:
                gone[p : p + 200] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert bytes(found[i]["text"]) == bytes(np.frombuffer(t, np.uint8)[~gone])
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(t), gone.sum(), runs)


def test_lines_stay_in_the_first_document_only(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    first = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    found = by_id(line_dedup.dedup_lines(docs, batches=6))
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_leaves_no_tables_behind(spark, docs):
    line_dedup.dedup_lines(docs).count()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_encoding_equals_the_public_library(docs, texts, spark):
    tokenizers = pytest.importorskip("tokenizers")
    theirs = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["ΑΣ ΣΑΣ", "İstanbul", "a<|endoftext|>B", "we'll 'twas", "aaaaa aaa", "😀👍🏽!!", "été １２"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    vocabulary = bpe.read_vocabulary()
    found = by_id(bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "text").union(more), vocabulary), vocabulary))
    for i, t in [*texts.items(), *((1000 + i, t) for i, t in enumerate(odd))]:
        want = theirs.encode(t or "", add_special_tokens=False).ids
        back = theirs.decode(want, skip_special_tokens=False)
        assert (found[i]["ids"], found[i]["decoded"]) == (want, back)
        assert found[i]["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest()


def test_mix_comes_near_its_targets_and_repeats_itself(docs, texts):
    plan = mixing.plan_mix(docs, shards=5)
    rows = plan.collect()
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(2), shards=5).collect())
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(len(r["shards"]) * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
    assert max(len(r["shards"]) for r in rows) <= 2
    mix = mixing.mix_sources(docs, shards=5)
    assert mix.columns == docs.columns and mix.count() == sum(len(r["shards"]) for r in rows)


def test_shards_draw_the_quotas_that_the_tree_gives_them(spark):
    # Made-up documents of equal length: a source of many blocks that is taken twice, and a short one of few documents.
    rows = [(i, "word " * 500, "en", "long" if i < 400 else "short", 2500) for i in range(403)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, share=1.9, shards=4).collect()
    words = np.zeros(4)
    for r in plan:
        np.add.at(words, r["shards"], r["size"])
    assert words.sum() == pytest.approx(1.9 * 403 * 500, abs=1000) and words.min() > 0.5 * words.max()
    assert mixing.block_shards(np.array([[2, 0], [3, 1]]), [4, 9]).to_pydict() == {
        "source_no": [0, 0, 0, 0, 1], "block": [0, 1, 2, 3, 0], "dealt": [[0, 1], [0], [1], [1], [1]],
    }


def test_rows_that_share_an_id_are_mixed_alike(spark):
    rows = [(i // 2, f"{'word ' * (i % 7 + 1)}", "en", f"s{i % 2}", i) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    times = Counter((r["doc_id"], r["n_chars"]) for r in mixing.mix_sources(docs).collect())
    assert times and max(times.values()) <= 2 and all(times[i // 2, i] == times[i // 2, i ^ 1] for i in range(60))


def test_targets_and_quotas():
    assert mixing.share_targets([100, 100, 1000], [3, 1, 2], 1800) == pytest.approx([200, 200, 1400])
    quotas = np.array([17, 0, 40, 5])
    split = mixing.split_quotas(quotas, 6, seed=3)
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 1


def test_search_equals_all_scores(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, rnd.normal(size=8).tolist()) for i in range(300)]
    rows += [(300, rows[20][1]), (301, rows[20][1]), (320, None), (340, [float("nan")] * 8), (360, [None] * 8), (380, [float("inf")] * 8)]
    found = vector_search.top_k_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7)
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows if i <= 301}
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_quality_measures_and_guarantee(docs, texts):
    def repeated(words):
        seen, at = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i : i + 3])] > 1:
                at |= {i, i + 1, i + 2}
        return len(at)

    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for i, r in by_id(quality.judge_quality(docs, labels)).items():
        words = (texts[i] or "").encode().split()
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), repeated(words))
        assert r["word_chars"] == sum(len(w.decode()) for w in words)
        lines = [line for line in (texts[i] or "").split("\n") if line.strip(" \t")]
        assert r["n_dup_lines"] == sum(line in lines[:n] for n, line in enumerate(lines))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in texts[i] or "")
        assert r["base_failed"] == (len(words) < 50 or 2 * repeated(words) > len(words)) and r["kept"] == (not r["base_failed"])


def test_binomial_tail_and_cutoff(spark):
    assert quality.binomial_at_most(1, 20, 0.2) == pytest.approx(0.8**20 + 20 * 0.2 * 0.8**19)
    rows = [("a", 1, 0.001 * (i % 10)) for i in range(3000)] + [("a", 0, 0.5)] * 200 + [(None, 1, 0.9)] * 20
    rows += [("few", 1, 0.001)] * 20 + [("few", 0, 0.5), ("few", None, 0.001), ("unlabelled", None, 0.5)]
    found = quality.choose_cutoffs(spark.createDataFrame(rows, "lang string, good int, rate double"), {"r": F.col("rate")}, "lang", "good").collect()
    rate = lambda step: quality.LOWEST_RATE * 2 ** (step / quality.PER_OCTAVE)
    assert [(r["stratum"], list(r["cutoffs"])) for r in found] == [("a", ["r"])] and 0.009 <= rate(found[0]["cutoffs"]["r"]) < 0.5


def test_cutoffs_reject_few_good_texts_of_any_stratum(spark):
    # Made-up rates and labels: good and bad texts overlap, and a few labels per stratum have to do.
    rnd = np.random.default_rng(4)
    rows = []
    for lang in ("a", "b", "c", None):
        for i in range(4000):
            good = rnd.random() < 0.8
            label = int(good) if i < 200 else None
            rows.append((lang, label, bool(good), *rnd.lognormal(-3 if good else -1, 0.7, 2).tolist()))
    texts = spark.createDataFrame(rows, "lang string, good int, truth boolean, x double, y double")
    rules = {"x": F.col("x"), "y": F.col("y")}
    found = {r["stratum"]: r["cutoffs"] for r in quality.choose_cutoffs(texts, rules, "lang", "good").collect()}
    assert set(found) == {"a", "b", "c", None}
    for lang, cutoffs in found.items():
        limit = {k: quality.LOWEST_RATE * 2 ** (v / quality.PER_OCTAVE) for k, v in cutoffs.items()}
        rejected = {True: [], False: []}
        for of, _, good, x, y in rows:
            if of == lang:
                rejected[good].append(x > limit["x"] or y > limit["y"])
        assert np.mean(rejected[True]) <= 0.05 and np.mean(rejected[False]) > 0.3


def test_language_of_held_out_documents(spark, sf_small):
    found = language.language_job(spark, sf_small).filter("held_out")
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_toxicity_of_held_out_documents(spark, data_root):
    # A quarter of the labels is held out; the smaller tables have too few toxic texts to learn from.
    tables = os.path.join(data_root, "sf0.1")
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    truth = labels.filter(unseen).select("doc_id", F.col("toxic").alias("truth"))
    scored = toxicity.score_toxicity(documents.join(labels, "doc_id", "left_semi"), labels.filter(~unseen)).join(truth, "doc_id")
    caught = {r["truth"]: r["share"] for r in scored.groupBy("truth").agg(F.avg(F.col("toxic").cast("double")).alias("share")).collect()}
    assert caught[1] > 0.9 and caught[0] < 0.01


def test_language_of_odd_texts(spark, docs):
    identify = language.identify_language(language.learn_profiles(docs))
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("one more thing",)], "text string")
    found = [tuple(r["p"]) for r in odd.select(identify("text").alias("p")).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] == "en" and 0 <= found[3][1] <= 1


@pytest.mark.parametrize("max_texts", [2, 2000])
def test_copies_do_not_weigh_on_a_language(spark, max_texts):
    texts = ["one more thing", "the other day", "some words here", "nothing at all"]
    once, often = (spark.createDataFrame([(t, "en") for t in texts for _ in range(n)] + [(texts[0], "en")] * n, "text string, lang string") for n in (1, 30))
    learned = [language.learn_profiles(d, max_texts=max_texts) for d in (once.distinct(), once, often.union(once.limit(1)))]
    assert learned[0] == learned[1] == learned[2]
    chosen = sorted(once.distinct().select(F.xxhash64("text"), "text").collect())[:max_texts]
    grams = np.concatenate([language.letter_ngrams(r["text"]) for r in chosen])
    assert learned[0] == {"en": language.ranked_ngrams(grams).tolist()}


def test_page_text_leaves_out_what_stands_beside_the_article(spark):
    # Invented pages of one site; each has its own menu, notice and comments.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home %d</a></nav><main><h1>Title &amp; %d</h1>
      <p>One <b>two</b>\n three<p>Four &lt;5<div class="cookie-notice">We use %d</div><form>Name<input></form><ul class="comments"><li>nice %d</ul></main>
      <aside>side</aside><footer>foot %d</footer><script>var a = "</p>"</script></body></html>"""
    rows = [(i, "http://a.example/x", page % ((i,) * 5)) for i in range(4)] + [(9, None, None), (10, "http://b.example", ""), (11, "", "plain < text")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title & {i}\nOne two three\nFour <5" for i in range(4)}, 9: "", 10: "", 11: "plain < text"}


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>%s</p><div class="sidebar">Side</div></div>',
    '<article class="post no-comments"><p>%s</p></article><div class="comments">Nice</div>',
    '<form id="aspnetForm"><div class="menu">Home</div><p>%s</p></form>',
    '<div id="comments-on"><article>%s<div class="share-bar">Share</div></article></div>',
])
def test_wrappers_of_the_article_keep_their_text(page):
    assert page_text.article_text(page % "All that the article says", None) == "All that the article says"


@pytest.mark.parametrize("part, stays", [
    ('<section id="cookies">%s</section>', True),
    ('<section id="search-engines">%s</section>', True),
    ('<div id="related-work">%s</div>', True),
    ('<p class="header-note">%s</p>', True),
    ('<table><tr><td class="header">%s</td></tr></table>', True),
    ('<div class="related-posts">%s</div>', False),
    ('<div id="comments">%s</div>', False),
    ('<p class="ad">%s</p>', False),
    ('<div class="box newsletter-signup">%s</div>', False),
    ('<nav class="contents">%s</nav>', False),
])
def test_names_of_parts_within_the_article(part, stays):
    page = f"<article><p>All that the article says at some length</p>{part % 'Part'}<p>End</p></article>"
    for article in ("article", None):
        assert page_text.article_text(page, article).split("\n")[1:] == (["Part", "End"] if stays else ["End"])


def test_long_parts_beside_the_article_leave_out_their_text():
    page = '<nav>%s</nav><div class="comments">%s</div><article class="post no-comments">Short</article>' % (("Long " * 50,) * 2)
    assert page_text.article_text(page, None) == page_text.article_text(page, "article.post no-comments") == "Short"


def test_title_in_the_header_of_an_article_stays():
    page = "<header><h1>Site</h1></header><article><header><h1>Title</h1>3 May</header><p>All that the article says</article>"
    assert page_text.article_text(page, "article") == page_text.article_text(page, None) == "Title\nAll that the article says"


def test_page_text_leaves_out_what_a_site_repeats(spark):
    # Invented pages of a site without an article element; one is stored four times.
    page = "<body><div class=top><div>Home</div><div>Shop</div></div><div class=text><p>Story %d<p>It goes on %d</div><div class=end>All rights kept</div>"
    rows = [(i, f"http://a.example/{i}", page % ((min(i, 5),) * 2)) for i in range(9)] + [(9, "http://b.example", page % (9, 9))]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {min(i, 5)}\nIt goes on {min(i, 5)}" for i in range(9)}, 9: "Home\nShop\nStory 9\nIt goes on 9\nAll rights kept"}


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_dups.group_near_duplicates(empty), repeats.remove_repeats(empty), line_dedup.dedup_lines(empty), mixing.mix_sources(empty),
        bpe.encode_texts(empty, bpe.read_vocabulary()), quality.judge_quality(empty, labels), toxicity.score_toxicity(empty, labels),
        vector_search.top_k_inner_product(vectors, F.col("vec_id") % 20 == 0), page_text.extract_text(pages),
        empty.select(language.identify_language(language.learn_profiles(empty))("text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_clashing_columns(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    names = ["id", "repeated", "size", "shards", "ids", "hash", "batch", "component", "n_lines", "n_bytes", "toxic", "p_toxic", "sketch", "target"]
    odd = docs.union(docs.filter("doc_id < 9")).withColumns({n: F.lit("own") for n in names})
    n = odd.count()
    assert near_dups.group_near_duplicates(odd).select("doc_id").distinct().count() == docs.count()
    for result in (repeats.remove_repeats(odd), line_dedup.dedup_lines(odd), bpe.encode_texts(odd, bpe.read_vocabulary()), toxicity.score_toxicity(odd, labels)):
        assert result.count() == n and result.filter("id = 'own'").count() == n
    assert mixing.mix_sources(odd).columns == odd.columns
    assert quality.judge_quality(odd, labels).count() == n
