"""Recommendation operators: alias resolution, popularity, negative sampling, per-user AUC
and implicit-feedback matrix factorisation.

Scores are attached by a *scorer*: a function that takes ``(user, artist)`` rows and adds a
``score`` column. The popularity baseline and a fitted factor model are both scorers, so
the same evaluation code ranks either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import dense_index, number_rows, rank_within_groups, top_k, top_k_per_group
from quarry.operators.stats import prefix_sums
from quarry.session import checkpoint_root, disk_released

Scorer = Callable[[DataFrame], DataFrame]

#: Users and artists that are scored against each other at once, and users of these at a time.
USERS_PER_BLOCK, ARTISTS_PER_BLOCK, SCORED_USERS = 4_096, 8_192, 256
#: Pairs of users and artists up to which scoring all of them is quicker than leaving some out.
PAIRS_SCORED_IN_FULL = 500_000_000


def resolve_aliases(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each artist id that has an alias by its target, one hop, keeping every row.

    Chains are not followed and rows that end up with the same (user, artist) are not merged.
    Spark picks the join by the alias table's size; where it shuffles, adaptive execution splits
    the partition of a hot artist.
    """
    table = aliases.select(F.col("bad_id").alias("_bad"), F.col("good_id").alias("_good"))
    joined = plays.join(table, plays["artist"] == table["_bad"], "left")
    resolved = F.coalesce(F.col("_good"), F.col("artist")).alias("artist")
    return joined.select(*[resolved if c == "artist" else F.col(c) for c in plays.columns])


def catalogue(plays: DataFrame) -> DataFrame:
    """Every distinct artist id in the plays."""
    return plays.select("artist").distinct()


def item_popularity(plays: DataFrame) -> DataFrame:
    """Total plays (64-bit) and distinct listeners per artist, as two partial aggregates:
    per (artist, user) first, so a hot artist is pre-reduced before its final shuffle."""
    per_pair = plays.groupBy("artist", "user").agg(F.sum(F.col("count").cast("bigint")).alias("plays"))
    return per_pair.groupBy("artist").agg(
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.count(F.lit(1)).alias("listeners"),
    )


def approx_listeners(plays: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Play rows and an approximate distinct-user count per artist.

    The sketch of an artist with few listeners stays small; a full one has
    ``2 ** log2_registers`` registers and a standard error of about 0.8%.
    """
    return plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user", F.lit(log2_registers))).alias("listeners"),
    )


def most_played_artist(plays: DataFrame) -> DataFrame:
    """One row: the artist with the most play rows, ties to the lowest id."""
    counts = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("artist")).limit(1).select("artist")


def played_together(plays: DataFrame, given: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other artists that share the most users with the ``given`` artist (one row),
    ties to the lowest id: ``rank, artist, shared_users``. No pairs of artists are formed."""
    pairs = plays.select("user", "artist").distinct()
    fans = pairs.join(given, "artist", "left_semi").select("user")
    shared = pairs.join(fans, "user", "left_semi").join(given, "artist", "left_anti")
    counts = shared.groupBy("artist").agg(F.count(F.lit(1)).alias("shared_users"))
    return top_k(counts, k, [F.desc("shared_users"), F.asc("artist")])


def most_active_user(plays: DataFrame) -> DataFrame:
    """One row: the user with the most play rows, ties to the lowest id."""
    counts = plays.groupBy("user").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("user")).limit(1).select("user")


def names_by_id(names: DataFrame, ids: DataFrame) -> DataFrame:
    """Sorted distinct names of each id in ``ids`` (usually a short ranked list)."""
    wanted = ids.select(F.col("artist").alias("id")).distinct()
    return (
        names.join(wanted, "id", "left_semi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    )


def with_names(ranked: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the sorted name list (empty if none) to a short ranked artist list."""
    found = names_by_id(names, ranked)
    return ranked.join(found, ranked["artist"] == found["id"], "left").select(
        *[ranked[c] for c in ranked.columns],
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
    )


# ---- scorers ------------------------------------------------------------------------------


def popularity_totals(train: DataFrame) -> DataFrame:
    """Sum of play counts per artist over the training rows."""
    return train.groupBy("artist").agg(F.sum(F.col("count").cast("bigint")).alias("popularity"))


def popularity_scorer(train: DataFrame) -> Scorer:
    """Score = the artist's training plays; NULL for an artist with no training row."""
    totals = popularity_totals(train)

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.join(totals, "artist", "left").withColumn("score", F.col("popularity").cast("double")).drop(
            "popularity"
        )

    return score


def model_scorer(model: ALSModel) -> Scorer:
    """Score = the factor model's predicted preference; NaN for an unseen user or artist."""

    def score(pairs: DataFrame) -> DataFrame:
        return model.transform(pairs).withColumn("score", F.col("prediction").cast("double")).drop("prediction")

    return score


# ---- negatives and per-user AUC --------------------------------------------------------


def sample_negatives(
    test: DataFrame,
    items: DataFrame,
    seed: int = 42,
    first_draws: int = 16,
    chunk: int = 65536,
) -> DataFrame:
    """Per user, uniform draws with replacement over ``items`` that reject the user's test
    artists, until the user has as many negatives as distinct test artists or has made as
    many draws as there are items.

    Draw ``d`` of user ``u`` picks item number ``xxhash64(seed, u, d) mod n`` from a dense
    numbering of the items, so draws are repeatable and independent of partitioning. Draws
    are made in rounds: each round only serves users that are still short and doubles their
    draw window; accepted draws are ranked in blocks so no user is held in one task. Each
    round's state is checkpointed to keep the plan small.
    """
    checkpoint_root(test.sparkSession)
    positives = test.select("user", "artist").distinct().checkpoint()
    index = dense_index(items, "artist", "idx").checkpoint()
    n_items = index.count()
    if n_items == 0:
        return test.sparkSession.createDataFrame([], "user int, artist int")
    need = positives.groupBy("user").agg(F.count(F.lit(1)).alias("need"))
    state = need.select(
        "user",
        "need",
        F.lit(0).cast("long").alias("got"),
        F.lit(0).cast("long").alias("lo"),
        F.least(F.lit(n_items), F.col("need") * 2 + first_draws).cast("long").alias("hi"),
    ).checkpoint()
    kept_rounds: list[DataFrame] = []
    while True:
        active = state.filter((F.col("got") < F.col("need")) & (F.col("lo") < F.col("hi")))
        # Cut each user's draw range into chunks spread over tasks, so one very active user
        # does not generate all of its draws in a single task.
        chunks = active.select(
            "user", "need", "got", "lo", "hi",
            F.explode(F.sequence(F.floor(F.col("lo") / chunk), F.floor((F.col("hi") - 1) / chunk))).alias("chunk"),
        ).repartition("user", "chunk")
        draws = chunks.select(
            "user",
            "need",
            "got",
            F.explode(
                F.sequence(
                    F.greatest(F.col("lo"), F.col("chunk") * chunk),
                    F.least(F.col("hi"), (F.col("chunk") + 1) * chunk) - 1,
                )
            ).alias("d"),
        ).withColumn("idx", F.pmod(F.xxhash64(F.lit(seed), F.col("user"), F.col("d")), F.lit(n_items)))
        accepted = draws.join(index, "idx").join(positives, ["user", "artist"], "left_anti")
        ranked = rank_within_groups(accepted, ["user"], "d")
        kept = ranked.filter(F.col("rank") <= F.col("need") - F.col("got")).select("user", "artist").checkpoint()
        kept_rounds.append(kept)
        gained = kept.groupBy("user").agg(F.count(F.lit(1)).alias("gained"))
        state = (
            active.join(gained, "user", "left")
            .select(
                "user",
                "need",
                (F.col("got") + F.coalesce("gained", F.lit(0))).alias("got"),
                F.col("hi").alias("lo"),
                F.least(F.lit(n_items), F.col("hi") * 2).cast("long").alias("hi"),
            )
            .checkpoint()
        )
        if state.filter((F.col("got") < F.col("need")) & (F.col("lo") < F.col("hi"))).isEmpty():
            break
    result = kept_rounds[0]
    for part in kept_rounds[1:]:
        result = result.unionByName(part)
    return result


def _scored_counts(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Per (user, score): positive rows, negative rows and negatives with a smaller score.

    NULL scores never count as smaller (and a NULL positive is never above anything); NaN
    sorts after every number. The per-user running total is computed in score ranges, so a
    user with very many items is spread over several tasks.
    """
    tagged = positives.select("user", "score", F.lit(1).alias("p"), F.lit(0).alias("q")).unionByName(
        negatives.select("user", "score", F.lit(0).alias("p"), F.lit(1).alias("q"))
    )
    per_score = tagged.groupBy("user", "score").agg(
        F.sum("p").cast("long").alias("pos"), F.sum("q").cast("long").alias("neg")
    )
    scored = prefix_sums(per_score.filter(F.col("score").isNotNull()), "score", ["neg"], group=["user"])
    unscored = per_score.filter(F.col("score").isNull()).withColumn("neg_before", F.lit(0).cast("long"))
    return scored.unionByName(unscored).withColumnRenamed("neg_before", "neg_below")


def score_pair_counts(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Compressed form of all positive x negative score pairs of each user.

    One row per (user, positive score): positives with that score, the user's negatives,
    and how many of them score strictly lower (a correctly ranked pair) or equal. Pair
    totals and per-user AUC follow by summing, so the pairs are never materialised.
    """
    counts = _scored_counts(positives, negatives)
    totals = counts.groupBy("user").agg(F.sum("neg").alias("negatives"))
    return (
        counts.filter(F.col("pos") > 0)
        .join(totals, "user")
        .select(
            "user",
            F.col("score").alias("positive_score"),
            F.col("pos").alias("positives"),
            "negatives",
            F.when(F.col("score").isNotNull(), F.col("neg_below")).otherwise(F.lit(0)).alias("negatives_below"),
            F.when(F.col("score").isNotNull(), F.col("neg")).otherwise(F.lit(0)).alias("negatives_tied"),
        )
    )


def sampled_user_auc(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Per user: pairs, correct pairs (positive strictly above a non-NULL negative; ties 0)
    and their share. Users without negatives drop out."""
    pairs = score_pair_counts(positives, negatives)
    per_user = pairs.groupBy("user").agg(
        F.sum("positives").alias("pos"),
        F.max("negatives").alias("neg"),
        F.sum(F.col("positives") * F.col("negatives_below")).alias("correct"),
    )
    return per_user.filter(F.col("neg") > 0).select(
        "user",
        (F.col("pos") * F.col("neg")).alias("pairs"),
        F.col("correct").cast("long").alias("correct"),
        (F.col("correct") / (F.col("pos") * F.col("neg"))).alias("auc"),
    )


def mean_user_auc(test: DataFrame, negatives: DataFrame, scorer: Scorer) -> DataFrame:
    """Unweighted mean over users of the sampled per-user AUC of ``scorer``: one row with
    ``users`` and ``mean_auc``."""
    pos = scorer(test.select("user", "artist"))
    neg = scorer(negatives.select("user", "artist"))
    return sampled_user_auc(pos, neg).agg(
        F.count(F.lit(1)).alias("users"), F.avg("auc").alias("mean_auc")
    )


def exact_user_auc(test: DataFrame, items: DataFrame, train: DataFrame) -> DataFrame:
    """Per-user AUC of the popularity score against *every* item the user did not play in
    test, without forming user x item pairs.

    For a positive with score s, the correct negatives are the catalogue items with a
    non-NULL score below s minus the user's own test items below s. Both terms are
    distributed running totals (:func:`quarry.operators.stats.prefix_sums`): over the
    catalogue's distinct scores, and per user over its distinct test scores.
    """
    scores = items.join(popularity_totals(train), "artist", "left").select(
        "artist", F.col("popularity").cast("double").alias("score")
    )
    n_items = items.agg(F.count(F.lit(1))).scalar()
    value_counts = scores.filter(F.col("score").isNotNull()).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    below_global = prefix_sums(value_counts, "score", ["n"]).select("score", F.col("n_before").alias("g"))

    test_scored = test.select("user", "artist").join(scores, "artist")
    mine = test_scored.select("user", "artist", "score").distinct()
    own = mine.groupBy("user", "score").agg(F.count(F.lit(1)).alias("t"))
    own_scored = prefix_sums(own.filter(F.col("score").isNotNull()), "score", ["t"], group=["user"])
    own = own_scored.unionByName(own.filter(F.col("score").isNull()).withColumn("t_before", F.lit(0).cast("long")))
    own = own.withColumnRenamed("t_before", "t_below")
    distinct_test = own.groupBy("user").agg(F.sum("t").alias("test_items"))

    pos = test_scored.groupBy("user", "score").agg(F.count(F.lit(1)).alias("m"))
    per_score = pos.join(own.select("user", "score", "t_below"), ["user", "score"], "left").join(
        below_global, "score", "left"
    )
    correct = F.when(F.col("score").isNotNull(), F.col("m") * (F.col("g") - F.col("t_below"))).otherwise(F.lit(0))
    per_user = per_score.groupBy("user").agg(F.sum("m").alias("pos"), F.sum(correct).alias("correct"))
    out = per_user.join(distinct_test, "user").withColumn("neg", n_items - F.col("test_items"))
    return out.filter(F.col("neg") > 0).select(
        "user",
        (F.col("pos") * F.col("neg")).cast("long").alias("pairs"),
        F.col("correct").cast("long").alias("correct"),
        (F.col("correct") / (F.col("pos") * F.col("neg"))).alias("auc"),
    )


# ---- factor model ---------------------------------------------------------------------


@dataclass(frozen=True)
class FactorSettings:
    rank: int = 10
    reg: float = 0.01
    alpha: float = 1.0
    max_iter: int = 10
    seed: int = 42


def factor_estimator(settings: FactorSettings, blocks: int, cold_start: str = "nan", checkpoint_every: int = 5) -> ALS:
    """The estimator for (user, artist, count), with users and artists cut into ``blocks`` each."""
    return ALS(
        rank=settings.rank,
        regParam=settings.reg,
        alpha=settings.alpha,
        maxIter=settings.max_iter,
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        implicitPrefs=True,
        userCol="user",
        itemCol="artist",
        ratingCol="count",
        coldStartStrategy=cold_start,
        checkpointInterval=checkpoint_every,
    )


def fit_factors(
    plays: DataFrame,
    settings: FactorSettings = FactorSettings(),
    cold_start: str = "nan",
    blocks: int | None = None,
    checkpoint_every: int = 5,
) -> ALSModel:
    """Implicit-feedback matrix factorisation on (user, artist, count).

    Spark's ALS shuffles factor blocks between iterations; with a checkpoint folder set it
    also truncates lineage every ``checkpoint_every`` iterations; the shuffle files of all
    iterations since then stay on disk. ``blocks`` sets how many tasks
    each step has; by default as many as the cluster runs at once.
    """
    als = factor_estimator(settings, blocks or plays.sparkSession.sparkContext.defaultParallelism, cold_start, checkpoint_every)
    return als.fit(plays.select("user", "artist", F.col("count").cast("float").alias("count")))


def factor_table(model: ALSModel) -> DataFrame:
    """Learned factors as rows: kind ('user' or 'item'), id, factors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id"), F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id"), F.col("features").alias("factors"))
    return users.unionByName(items)


def _best_in_blocks(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each row, a block of users beside a block of artists: every user's ``n`` best artists
    of the block (more if scores are close) that may reach the score the user has already."""

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (part.slice(i, 1) for part in parts for i in range(part.num_rows)):
            users, least, own, artists, others = (
                pair[c].flatten().to_numpy(zero_copy_only=False) for c in ("users", "least", "user_factors", "artists", "artist_factors")
            )
            own, others = own.reshape(len(users), -1), others.reshape(len(artists), -1)
            longest = np.linalg.norm(others, axis=1).max()
            for start in range(0, len(users), SCORED_USERS):
                some = own[start : start + SCORED_USERS]
                near = some @ others.T
                # Single precision may be off by this much; what is that close is scored again.
                slack = 4e-7 * (own.shape[1] + 1) * np.linalg.norm(some, axis=1) * longest
                floor = least[start : start + SCORED_USERS] - slack
                many = np.flatnonzero((near >= floor[:, None]).sum(axis=1) > n)
                if len(many):
                    floor[many] = np.maximum(floor[many], np.partition(near[many], -n, axis=1)[:, -n] - 2 * slack[many])
                row, column = np.nonzero(near >= floor[:, None])
                scores = (some[row].astype(np.float64) * others[column]).sum(axis=1).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(users[start + row]), pa.array(artists[column]), pa.array(scores)], ["user", "artist", "score"]
                )

    return score


def recommend_top_n(model: ALSModel, n: int = 5, users: DataFrame | None = None) -> DataFrame:
    """Top ``n`` artists per user by predicted preference, played artists included; equal
    scores are ordered by artist id.

    Small models are scored in full by Spark, which takes fewer steps but chooses among equal
    scores arbitrarily. Equal scores come from artists with identical factor vectors, so each
    listed artist is replaced by the ``n`` lowest ids that share its vector, at most ``n * n`` rows a
    user. Beyond ``PAIRS_SCORED_IN_FULL`` pairs, :func:`top_n_by_length` leaves most of them out.
    """
    vectors = model.itemFactors.select(F.col("id").alias("artist"), "features")
    twins = top_k_per_group(vectors, ["features"], n, [F.asc("artist")], rank_col="_twin").drop("_twin")
    people = model.userFactors.select(F.col("id").alias("user"), "features")
    if users is not None:
        people = people.join(users.select("user"), "user", "left_semi")
    if people.count() * vectors.count() > PAIRS_SCORED_IN_FULL:
        return top_n_by_length(people, twins, n)
    recs = model.recommendForAllUsers(n) if users is None else model.recommendForUserSubset(users, n)
    listed = recs.select("user", F.inline("recommendations")).join(vectors, "artist").drop("artist")
    flat = listed.distinct().join(twins, "features").select("user", "artist", F.col("rating").alias("score"))
    return top_k_per_group(flat, ["user"], n, [F.desc("score"), F.asc("artist")]).select(
        "user", "rank", "artist", "score"
    )


def top_n_by_length(people: DataFrame, artists: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of ``artists`` (``artist, features``) for each of ``people`` (``user, features``).

    A score is at most the product of both vectors' lengths. Artists are therefore cut into blocks
    by descending length. All users are scored against the first block; later blocks are only
    scored for users whose ``n``-th best score so far they could still reach. The result is that of
    scoring everything.
    """
    checkpoint_root(people.sparkSession)

    def length(vector: str) -> Column:
        return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    def scored(people: DataFrame, blocks: DataFrame) -> DataFrame:
        pairs = people.join(blocks, "block").select("users", "least", "user_factors", "artists", "artist_factors")
        found = pairs.mapInArrow(_best_in_blocks(n), "user int, artist int, score float")
        return top_k_per_group(found, ["user"], n, [F.desc("score"), F.asc("artist")])

    def packed(people: DataFrame, *keys: str) -> DataFrame:
        return people.groupBy(*keys).agg(
            F.collect_list("user").alias("users"), F.collect_list("least").alias("least"),
            F.flatten(F.collect_list("features")).alias("user_factors"),
        )

    placed = number_rows(artists.withColumn("length", length("features")), [F.desc("length"), F.asc("artist")])
    blocks = placed.groupBy(F.floor((F.col("position") - 1) / ARTISTS_PER_BLOCK).cast("int").alias("block")).agg(
        F.max("length").alias("longest"), F.collect_list("artist").alias("artists"),
        F.flatten(F.collect_list("features")).alias("artist_factors"),
    ).checkpoint()

    people = people.checkpoint()
    groups = people.count() // USERS_PER_BLOCK + 1
    dealt = people.select("*", F.lit(float("-inf")).alias("least"), F.pmod(F.xxhash64("user"), F.lit(groups)).alias("group"), F.lit(0).alias("block"))
    first = scored(packed(dealt, "group", "block"), blocks.filter("block = 0")).checkpoint()

    # Least score that still counts, and the length that an artist's vector needs to reach it.
    reached = first.groupBy("user").agg(F.when(F.count(F.lit(1)) == n, F.min("score").cast("double")).otherwise(float("-inf")).alias("least"))
    needed = F.when(F.col("least") > 0, F.col("least") / length("features") * (1 - 1e-5)).otherwise(0.0)
    waiting = people.join(reached, "user").withColumn("needed", needed)
    # One row per block, so this list is short.
    later = F.broadcast(blocks.filter("block > 0").select("block", "longest"))
    open_pairs = waiting.join(later, F.col("longest") >= F.col("needed")).withColumn("group", F.pmod(F.xxhash64("user"), F.lit(groups)))
    more = scored(packed(open_pairs, "group", "block"), blocks)
    best = first.drop("rank").union(more.drop("rank"))
    return top_k_per_group(best, ["user"], n, [F.desc("score"), F.asc("artist")]).select("user", "rank", "artist", "score")


def factor_grid(
    ranks: Iterable[int] = (5, 30),
    regs: Iterable[float] = (1.0, 0.0001),
    alphas: Iterable[float] = (1.0, 40.0),
    max_iter: int = 20,
    seed: int = 42,
) -> list[FactorSettings]:
    return [FactorSettings(r, g, a, max_iter, seed) for r in ranks for g in regs for a in alphas]


def grid_search(
    train: DataFrame,
    test: DataFrame,
    negatives: DataFrame,
    grid: list[FactorSettings],
    parallelism: int = 2,
) -> DataFrame:
    """Fit one factor model per setting on ``train`` and score each, and the popularity
    baseline, by mean per-user AUC on ``test`` with one shared set of ``negatives``.

    ``parallelism`` fits run at once (each fit is itself a distributed job), which keeps the
    cluster busy through the serial parts of every fit. Each iteration is checkpointed and what
    came before it leaves the disk. Only the nine scores reach the driver. Rows: model, rank, reg,
    alpha (NULL for popularity), mean_auc, best first.
    """
    spark = train.sparkSession

    def score_of(row) -> float | None:
        return float(row["mean_auc"]) if row["mean_auc"] is not None else None

    def evaluate(s: FactorSettings):
        model = fit_factors(train, s, checkpoint_every=1)
        return ("als", s.rank, s.reg, s.alpha, score_of(mean_user_auc(test, negatives, model_scorer(model)).first()))

    checkpoint_root(spark)
    rows = [("popularity", None, None, None, score_of(mean_user_auc(test, negatives, popularity_scorer(train)).first()))]
    with disk_released(spark), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows += list(pool.map(evaluate, grid))
    result = spark.createDataFrame(rows, "model string, rank int, reg double, alpha double, mean_auc double")
    return result.orderBy(
        F.desc_nulls_last("mean_auc"), F.desc_nulls_last("rank"), F.desc_nulls_last("reg"), F.desc_nulls_last("alpha")
    )
