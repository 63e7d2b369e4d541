from __future__ import annotations

import math
import os
import time
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend as rec
from quarry.operators.chains import follow_chains
from quarry.plans import recommender as plan
from quarry.sources import plays as parse
from tests.oracle import assert_same, duckdb_rows


def test_play_line_rule(spark):
    lines = ["1 2 3", "1 2", "1 2 3 4", "1\t2 3", "1  2 3", "1 2 x12", "1 2 12.0", "-1 2 0", "1 2 2147483648", " 1 2 3"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [tuple(r) for r in parse.valid_plays(df).collect()]
    assert sorted(got) == [(-1, 2, 0), (1, 2, 3)]


def test_name_and_alias_rules(spark):
    names = spark.createDataFrame([(0, "1\t A "), (1, "2"), (2, "x\tB"), (3, "3\t"), (4, "4\ta\tb\t"), (5, " 5\tC")], "line_no long, line string")
    got = sorted(tuple(r) for r in parse.parse_artist_names(names).collect())
    assert got == [(1, "A"), (3, ""), (4, "a\tb")]
    aliases = spark.createDataFrame(
        [(0, "1\t2"), (1, "2\t3"), (2, "\t5"), (3, "7"), (4, "1\t9\textra"), (5, "8\tx")], "line_no long, line string"
    )
    got = sorted(tuple(r) for r in parse.parse_artist_aliases(aliases).collect())
    assert got == [(1, 9), (2, 3)]


def test_alias_one_hop_without_merging(spark):
    aliases = spark.createDataFrame([(1, 2), (2, 3)], "bad_id int, good_id int")
    plays = spark.createDataFrame([(7, 1, 1), (7, 2, 1), (7, 3, 1)], "user int, artist int, count int")
    got = sorted(r.artist for r in rec.resolve_aliases(plays, aliases).collect())
    assert got == [2, 3, 3]


def test_sampled_auc_rules(spark):
    # user 1: {0.9, 0.4} vs {0.4, 0.1}; user 2: {NULL} vs {0.2}; user 3: {NaN} vs {0.7}; user 4: no negatives.
    pos = spark.createDataFrame([(1, 0.9), (1, 0.4), (2, None), (3, float("nan")), (4, 0.5)], "user int, score double")
    neg = spark.createDataFrame([(1, 0.4), (1, 0.1), (2, 0.2), (3, 0.7)], "user int, score double")
    got = {r.user: r.auc for r in rec.sampled_user_auc(pos, neg).collect()}
    assert got == {1: 0.75, 2: 0.0, 3: 1.0}
    mean = sum(got.values()) / 3
    assert abs(mean - 0.583333) < 1e-6


def test_negatives_follow_the_laws(spark):
    test = spark.createDataFrame(
        [(1, a, 1) for a in range(10)] + [(2, a, 1) for a in range(45)] + [(3, 5, 1), (3, 5, 2)],
        "user int, artist int, count int",
    )
    items = spark.createDataFrame([(a,) for a in range(50)], "artist int")
    neg = rec.sample_negatives(test, items, seed=42).collect()
    per_user = {}
    for r in neg:
        per_user.setdefault(r.user, []).append(r.artist)
    assert len(per_user[1]) == 10 and all(10 <= a < 50 for a in per_user[1])
    assert len(per_user[3]) == 1 and per_user[3][0] != 5
    assert 0 < len(per_user[2]) <= 5 and all(45 <= a < 50 for a in per_user[2])
    again = sorted(tuple(r) for r in rec.sample_negatives(test.repartition(3), items, seed=42).collect())
    assert again == sorted(tuple(r) for r in neg)
    chunked = sorted(tuple(r) for r in rec.sample_negatives(test, items, seed=42, chunk=7).collect())
    assert chunked == again


def test_rank_within_groups_matches_row_number(spark):
    from pyspark.sql import Window
    from quarry.operators.relational import rank_within_groups

    df = spark.createDataFrame([(u, d) for u in range(3) for d in range(0, 50 * (u + 1), 3)], "u int, d long")
    got = rank_within_groups(df, ["u"], "d", block=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy("d")).cast("long"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize(
    "job, sql",
    [
        (plan.ingest_play_lines_job, plan.INGEST_PLAYS_SQL),
        (plan.parse_artist_names_job, plan.NAMES_SQL),
        (plan.parse_artist_aliases_job, plan.ALIASES_SQL),
        (plan.resolve_aliases_job, plan.RESOLVE_ALIASES_SQL),
        (plan.id_ranges_job, plan.ID_RANGES_SQL),
        (plan.distinct_items_job, plan.DISTINCT_ITEMS_SQL),
        (plan.item_popularity_job, plan.ITEM_POPULARITY_SQL),
        (plan.top_artists_with_names_job, plan.TOP_ARTISTS_SQL),
        (plan.user_history_names_job, plan.USER_HISTORY_SQL),
        (plan.popularity_baseline_job, plan.POPULARITY_BASELINE_SQL),
        (plan.per_user_auc_job, plan.PER_USER_AUC_SQL),
    ],
)
def test_listening_jobs_match_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_odd_listening_tables(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    for job, sql in [(plan.resolve_aliases_job, plan.RESOLVE_ALIASES_SQL), (plan.parse_artist_names_job, plan.NAMES_SQL),
                     (plan.top_artists_with_names_job, plan.TOP_ARTISTS_SQL)]:
        assert_same(job(spark, odd), odd, sql)


def test_mean_auc_close_to_exact(spark, sf_small):
    exact = [r[3] for r in duckdb_rows(sf_small, plan.PER_USER_AUC_SQL)]
    got = plan.mean_user_auc_job(spark, sf_small).first()
    assert got.users == len(exact)
    assert abs(got.mean_auc - sum(exact) / len(exact)) <= (0.03 if len(exact) >= 1000 else 0.15)
    approx = {r.artist: r for r in plan.approx_listeners_job(spark, sf_small).collect()}
    for artist, _, listeners in duckdb_rows(sf_small, plan.ITEM_POPULARITY_SQL):
        assert abs(approx[artist].listeners - listeners) <= max(1, 0.05 * listeners)


def test_factor_model_outputs(spark, sf_tiny):
    factors = plan.als_factors_job(spark, sf_tiny)
    rows = factors.collect()
    keys = [(r.kind, r.id) for r in rows]
    assert len(keys) == len(set(keys)) and all(len(r.factors) == 10 for r in rows)
    items = {r[0] for r in duckdb_rows(sf_tiny, plan.DISTINCT_ITEMS_SQL)}
    assert {r.id for r in rows if r.kind == "item"} == items
    recs = plan.recommend_top_n_job(spark, sf_tiny).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user, []).append(r)
    for user, lst in by_user.items():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, min(5, len(items)) + 1))
        assert len({r.artist for r in lst}) == len(lst)
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))
    job = plan.artist_recommendations_job(spark, sf_tiny).collect()
    assert [r.rank for r in sorted(job, key=lambda r: r.rank)] == [1, 2, 3, 4, 5]


def test_score_pair_counts_equal_brute_force(spark):
    import random

    rnd = random.Random(5)
    values = [None, float("nan"), 0.1, 0.2, 0.2, 0.5, 0.9]
    pos = [(u, rnd.choice(values)) for u in range(6) for _ in range(rnd.randint(1, 5))]
    neg = [(u, rnd.choice(values)) for u in range(5) for _ in range(rnd.randint(1, 6))]
    pdf = spark.createDataFrame(pos, "user int, score double")
    ndf = spark.createDataFrame(neg, "user int, score double")

    def above(p, n):
        if p is None or n is None:
            return False
        if p != p:
            return n == n
        return n == n and p > n

    want = {}
    for u, p in pos:
        negs = [n for v, n in neg if v == u]
        if not negs:
            continue
        pairs, correct = want.get(u, (0, 0))
        want[u] = (pairs + len(negs), correct + sum(above(p, n) for n in negs))
    got = {r.user: (r.pairs, r.correct) for r in rec.sampled_user_auc(pdf, ndf).collect()}
    assert got == want
    counted = rec.score_pair_counts(pdf, ndf).groupBy("user").agg(
        F.sum(F.col("positives") * F.col("negatives")).alias("pairs"),
        F.sum(F.col("positives") * F.col("negatives_below")).alias("correct"),
    )
    assert {r.user: (r.pairs, r.correct) for r in counted.collect() if r.pairs} == want


def test_grid_search_leaves_no_finished_iterations_on_disk(spark):
    root = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp"))

    def shuffles() -> set[str]:
        return {f.name.split("_")[1] for f in root.glob("blockmgr-*/*/shuffle_*.data")}

    before = shuffles()
    plays = spark.createDataFrame([(u, a, 1 + a) for u in range(20) for a in range(u % 5, 12)], "user int, artist int, count int").repartition(3, "user").checkpoint()
    assert shuffles() - before
    rec.grid_search(plays, plays, plays.select("user", "artist"), rec.factor_grid([2], [1.0], [1.0], max_iter=25)).collect()
    until = time.time() + 20
    while len(shuffles() - before) > 20 and time.time() < until:
        time.sleep(0.5)
    assert len(left := shuffles() - before) <= 20, sorted(left)


def test_grid_search_rows(spark, sf_tiny):
    rows = plan.als_grid_search_job(spark, sf_tiny).collect()
    assert len(rows) == 9 and [r.model for r in rows].count("popularity") == 1
    assert [r.mean_auc for r in rows] == sorted((r.mean_auc for r in rows), reverse=True)
    assert any(r.model == "als" and r.mean_auc > 0.5 for r in rows)
    pop = [r for r in rows if r.model == "popularity"][0]
    assert pop.rank is None and pop.alpha is None


def test_factor_preference_for_busiest_artist(spark, sf_small):
    import numpy as np

    data = plan.listening_data(spark, sf_small)
    resolved = data.resolved.select("user", "artist", "count")
    model = rec.fit_factors(resolved)
    busiest = resolved.groupBy("artist").count().orderBy(F.desc("count"), "artist").first().artist
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    matrix = np.array(list(items.values()))
    hot = items[busiest]
    above = sum(float(u @ hot) > float(np.median(matrix @ u)) for u in users.values())
    assert above > len(users) / 2


def test_play_pairs_ignore_extra_fields(spark):
    df = spark.createDataFrame([("1 2 3",), ("4 5",), ("6 7 x y",), ("a 1 2",)], "line string")
    assert sorted(tuple(r) for r in parse.play_pairs(df).collect()) == [(1, 2), (4, 5), (6, 7)]


def test_top_n_orders_tied_artists_by_id(spark):
    # Made-up plays: user 1 plays artists 30..39 once each, so those artists have identical
    # rating columns, identical factors and equal scores for every user.
    rows = [(1, a, 1) for a in range(39, 29, -1)]
    rows += [(u, a, 1 + (u * a) % 3) for u in range(2, 12) for a in range(1, 8)]
    plays = spark.createDataFrame(rows, "user int, artist int, count int")
    model = rec.fit_factors(plays)
    recs = rec.recommend_top_n(model, 5).filter("user = 1").orderBy("rank").collect()
    tied = [r.artist for r in recs if r.artist >= 30]
    assert tied == [30, 31, 32, 33, 34]


def test_alias_chains_and_circles(spark, sf_small):
    pairs = [(1, 2), (2, 3), (4, 4), (5, 6), (6, 7), (7, 5), (8, 5), (20, 21), (22, 21)]
    chain = [(i, i + 1) for i in range(1000, 4000)]
    aliases = spark.createDataFrame(pairs + chain, "bad_id int, good_id int")
    names = spark.createDataFrame([(2, "b"), (2, "a"), (2, "a"), (3, "")], "id int, name string")
    got = {r.bad_id: (r.good_id, r.bad_names, r.good_names, r.final_id, r.hops) for r in plan.audit_aliases(aliases, names).collect()}
    assert got[1] == (2, [], ["a", "b"], 3, 2)
    assert got[2] == (3, ["a", "b"], [""], 3, 1)
    assert [got[i][3:] for i in (4, 5, 6, 7, 8)] == [(None, None)] * 5
    assert got[20][3:] == got[22][3:] == (21, 1)
    assert got[1000][3:] == (4000, 3000) and got[3999][3:] == (4000, 1)
    assert len(got) == len(pairs) + len(chain)
    assert follow_chains(aliases.limit(0), "bad_id", "good_id").count() == 0
    assert_same(plan.audit_aliases_job(spark, sf_small), sf_small, plan.ALIAS_AUDIT_SQL)


def test_alias_audit_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(plan.audit_aliases_job(spark, odd), odd, plan.ALIAS_AUDIT_SQL)


def test_top_n_scores_few_pairs_and_equals_scoring_all(spark, monkeypatch):
    """Artists are cut into blocks by vector length; whole-number factors make many scores equal."""
    rng = np.random.default_rng(3)
    users = rng.integers(1, 4, (300, 3)).astype(float)
    artists = np.floor(40 * rng.integers(0, 3, (2000, 3)) / (1 + np.arange(2000) // 50)[:, None])
    table = "id int, features array<float>"
    model = SimpleNamespace(
        userFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], table),
        itemFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(artists)], table),
    )
    monkeypatch.setattr(rec, "ARTISTS_PER_BLOCK", 20)
    monkeypatch.setattr(rec, "PAIRS_SCORED_IN_FULL", 0)
    pairs, plain = spark.sparkContext.accumulator(0), rec._best_in_blocks

    def counted(n):
        def score(parts):
            for part in parts:
                pairs.add(sum(len(u) * len(a) for u, a in zip(part["users"].to_pylist(), part["artists"].to_pylist())))
                yield from plain(n)(iter([part]))

        return score

    monkeypatch.setattr(rec, "_best_in_blocks", counted)
    found = {(r.user, r.rank): (r.artist, r.score) for r in rec.recommend_top_n(model, 5).collect()}
    scores = users @ artists.T
    for user in range(len(users)):
        best = np.lexsort((np.arange(len(artists)), -scores[user]))[:5]
        assert [found[user, k + 1] for k in range(5)] == [(a, scores[user, a]) for a in best]
    assert len(found) == 5 * len(users)
    assert pairs.value < scores.size / 4
