"""Artist recommendation: parse listening data, resolve misspelt artist ids, measure
popularity, fit an implicit-feedback factor model and evaluate recommenders by per-user AUC.

Inputs are three line tables: plays (``user artist count``), artist names (``id<TAB>name``)
and aliases (``bad<TAB>good``). Held-out evaluation splits play rows 90/10 by a seeded hash of
the raw line, so the split does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_fraction
from quarry.operators import recommend as rec
from quarry.operators.chains import follow_chains
from quarry.operators.relational import top_k
from quarry.session import checkpoint_root, fresh_dir, read_table
from quarry.sources import plays as parse
from quarry.sources.files import scan_ordered_lines
from quarry.sources.sinks import write_table

TRAIN_FRACTION = 0.9
SEED = 42


@dataclass
class ListeningData:
    """Parsed inputs: valid plays with their raw line, aliases and names."""

    plays: DataFrame
    aliases: DataFrame
    names: DataFrame

    @property
    def resolved(self) -> DataFrame:
        """Valid plays with artist ids resolved one alias hop (columns user, artist, count, line)."""
        return rec.resolve_aliases(self.plays, self.aliases)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Resolved plays split into train and test by ``md5('42:' || line)``."""
        frac = seeded_fraction(F.col("line"), SEED)
        resolved = self.resolved
        return resolved.filter(frac < TRAIN_FRACTION), resolved.filter(frac >= TRAIN_FRACTION)


def listening_data(spark: SparkSession, data_dir: str) -> ListeningData:
    return ListeningData(
        plays=parse.valid_plays(read_table(spark, data_dir, "play_lines"), keep_line=True),
        aliases=parse.parse_artist_aliases(read_table(spark, data_dir, "artist_alias_lines")),
        names=parse.parse_artist_names(read_table(spark, data_dir, "artist_name_lines")),
    )


def ingest_play_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> int:
    """Write valid plays (user, artist, count) as a table and invalid lines, unchanged, to a
    quarantine table; both replace an earlier run. Returns the number of invalid lines,
    counted from the written quarantine (a footer-only read)."""
    parsed = parse.parse_play_lines(lines)
    write_table(parsed.filter("valid").select("user", "artist", "count"), table_path)
    write_table(parsed.filter(~F.col("valid")).select(*lines.columns), quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path).count()


def load_listening_data(spark: SparkSession, plays_path: str, names_path: str, aliases_path: str, root: str) -> DataFrame:
    """Load the three text inputs into the tables ``plays``, ``names`` and ``aliases`` below
    ``root``, replacing an earlier run, and put lines that do not parse, unchanged, into
    ``rejected/<input>``.

    Returns one row per input: ``lines`` read, ``rejected`` and ``loaded``, the rows of its table.
    All three are taken from the written tables. Of several alias lines for one id the last one
    is loaded, and its row keeps the number of them in ``alias_lines``.
    """
    plays = parse.parse_play_lines(scan_ordered_lines(spark, plays_path))
    names = parse.parse_name_lines(scan_ordered_lines(spark, names_path))
    aliases = parse.parse_alias_lines(scan_ordered_lines(spark, aliases_path))
    tables = {
        "plays": (plays, plays.filter("valid").select("user", "artist", "count")),
        "names": (names, names.filter("valid").select("id", "name")),
        "aliases": (aliases, aliases.filter("valid").groupBy("bad_id").agg(
            F.max_by("good_id", "place").alias("good_id"), F.count(F.lit(1)).alias("alias_lines")
        )),
    }
    outcome = []
    for name, (parsed, accepted) in tables.items():
        write_table(accepted, f"{root}/{name}")
        write_table(parsed.filter(~F.col("valid")).select("line"), f"{root}/rejected/{name}")
        loaded = spark.read.parquet(f"{root}/{name}")
        good_lines = F.sum("alias_lines") if name == "aliases" else F.count(F.lit(1))
        counts = loaded.agg(F.count(F.lit(1)).alias("loaded"), F.coalesce(good_lines, F.lit(0)).alias("good")).crossJoin(
            spark.read.parquet(f"{root}/rejected/{name}").agg(F.count(F.lit(1)).alias("rejected"))
        )
        outcome.append(counts.select(F.lit(name).alias("input"), (F.col("good") + F.col("rejected")).alias("lines"), "rejected", "loaded"))
    return outcome[0].union(outcome[1]).union(outcome[2])


# ---- jobs -----------------------------------------------------------------------------------


def ingest_play_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "plays")
    ingest_play_lines(read_table(spark, data_dir, "play_lines"), f"{root}/plays", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/plays")


def parse_artist_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_artist_names(read_table(spark, data_dir, "artist_name_lines"))


def parse_artist_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_artist_aliases(read_table(spark, data_dir, "artist_alias_lines"))


def resolve_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_data(spark, data_dir).resolved.select("user", "artist", "count")


def id_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = listening_data(spark, data_dir).plays
    return plays.agg(
        F.min("user").alias("min_user"),
        F.max("user").alias("max_user"),
        F.min("artist").alias("min_artist"),
        F.max("artist").alias("max_artist"),
    )


def distinct_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.catalogue(listening_data(spark, data_dir).resolved)


def item_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.item_popularity(listening_data(spark, data_dir).resolved)


def approx_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.approx_listeners(listening_data(spark, data_dir).resolved)


def top_artists_with_names_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists after alias resolution, with their sorted names."""
    data = listening_data(spark, data_dir)
    totals = rec.popularity_totals(data.resolved).select("artist", F.col("popularity").alias("total_plays"))
    top = top_k(totals, k, [F.desc("total_plays"), F.asc("artist")])
    return rec.with_names(top, data.names).select("rank", "artist", "total_plays", "names")


def user_history_names(resolved: DataFrame, names: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (artist, name) pairs for the artists the given users played."""
    played = resolved.join(users.select("user").distinct(), "user", "left_semi").select("artist").distinct()
    return names.join(played, names["id"] == played["artist"]).select("artist", "name").distinct()


def user_history_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = listening_data(spark, data_dir)
    resolved = data.resolved
    return user_history_names(resolved, data.names, rec.most_active_user(resolved))


def played_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five artists most often played by the users of the most played artist."""
    resolved = listening_data(spark, data_dir).resolved
    return rec.played_together(resolved, rec.most_played_artist(resolved))


def audit_aliases(aliases: DataFrame, names: DataFrame) -> DataFrame:
    """One row per alias pair with the distinct names of both ids (sorted, empty if none) and
    ``final_id`` and ``hops``: where following aliases ends, NULL if it runs in a circle.

    Plays are resolved over one alias only, so a pair with more than one hop or none at all
    points at plays that end up under an id that is itself misspelt.
    """
    checkpoint_root(aliases.sparkSession)
    pairs = aliases.select("bad_id", "good_id").checkpoint()
    ids = pairs.select(F.explode(F.array("bad_id", "good_id")).alias("artist"))
    found = rec.names_by_id(names, ids).checkpoint()
    none = F.array().cast("array<string>")

    def named(side: str) -> DataFrame:
        return found.select(F.col("id").alias(f"{side}_id"), F.col("names").alias(f"{side}_names"))

    ends = follow_chains(pairs, "bad_id", "good_id")
    return (
        pairs.join(ends, "bad_id").join(named("bad"), "bad_id", "left").join(named("good"), "good_id", "left")
        .select(
            "bad_id", "good_id", F.coalesce("bad_names", none).alias("bad_names"),
            F.coalesce("good_names", none).alias("good_names"),
            F.col("final").alias("final_id"), F.col("hops").cast("int").alias("hops"),
        )
    )


def audit_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = listening_data(spark, data_dir)
    return audit_aliases(data.aliases, data.names)


def popularity_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out plays scored by their artist's training plays (NULL if never in training)."""
    train, test = listening_data(spark, data_dir).split()
    totals = rec.popularity_totals(train)
    return test.join(totals, "artist", "left").select(
        "user", "artist", "count", F.col("popularity").alias("prediction")
    )


def _evaluation_inputs(spark: SparkSession, data_dir: str):
    """Train and test plays and the catalogue, from one checkpointed pass over the play lines."""
    checkpoint_root(spark)
    is_train = seeded_fraction(F.col("line"), SEED) < TRAIN_FRACTION
    plays = listening_data(spark, data_dir).resolved.select("user", "artist", "count", is_train.alias("is_train")).checkpoint()
    return plays.filter("is_train").drop("is_train"), plays.filter("not is_train").drop("is_train"), rec.catalogue(plays)


def sample_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, items = _evaluation_inputs(spark, data_dir)
    return rec.sample_negatives(test, items, seed=SEED)


def join_score_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and positive popularity score: the user's sampled negatives and how many
    score lower or equal - every positive x negative pair, in counted form."""
    train, test, items = _evaluation_inputs(spark, data_dir)
    negatives = rec.sample_negatives(test, items, seed=SEED)
    scorer = rec.popularity_scorer(train)
    return rec.score_pair_counts(scorer(test.select("user", "artist")), scorer(negatives))


def per_user_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, items = _evaluation_inputs(spark, data_dir)
    return rec.exact_user_auc(test, items, train)


def mean_user_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, items = _evaluation_inputs(spark, data_dir)
    negatives = rec.sample_negatives(test, items, seed=SEED)
    return rec.mean_user_auc(test, negatives, rec.popularity_scorer(train))


def als_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = listening_data(spark, data_dir).resolved.select("user", "artist", "count")
    return rec.factor_table(rec.fit_factors(resolved))


def recommend_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = listening_data(spark, data_dir).resolved.select("user", "artist", "count")
    return rec.recommend_top_n(rec.fit_factors(resolved), 5)


@dataclass
class RecommendationResult:
    history: DataFrame
    recommendations: DataFrame


def recommend_for_user(plays: DataFrame, names: DataFrame, users: DataFrame, n: int = 5) -> RecommendationResult:
    """Fit the factor model on all resolved ``plays`` and list ``n`` named artists for the given
    users, beside the names of the artists they already played."""
    model = rec.fit_factors(plays)
    top = rec.recommend_top_n(model, n, users=users.select("user"))
    return RecommendationResult(user_history_names(plays, names, users), rec.with_names(top, names))


def artist_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend for the most active user. The plays are parsed and resolved once: picking the
    user, fitting and the history all read the checkpointed result."""
    checkpoint_root(spark)
    data = listening_data(spark, data_dir)
    plays = data.resolved.select("user", "artist", "count").checkpoint()
    result = recommend_for_user(plays, data.names, rec.most_active_user(plays))
    result.history.orderBy("artist", "name").show(truncate=False)
    return result.recommendations.select("rank", "artist", "score", "names")


def als_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight factor-model settings and the popularity baseline ranked by mean per-user AUC,
    on one checkpointed split and one shared set of negatives."""
    train, test, items = _evaluation_inputs(spark, data_dir)
    negatives = rec.sample_negatives(test, items, seed=SEED).checkpoint()
    return rec.grid_search(train, test, negatives, rec.factor_grid())


# ---- SQL statements of the same results --------------------------------------------------

PLAYS_SQL = """
SELECT line,
       CAST(string_split(line, ' ')[1] AS INTEGER) AS "user",
       CAST(string_split(line, ' ')[2] AS INTEGER) AS artist,
       CAST(string_split(line, ' ')[3] AS INTEGER) AS "count"
FROM play_lines
WHERE regexp_full_match(line, '-?[0-9]+ -?[0-9]+ -?[0-9]+')
  AND TRY_CAST(string_split(line, ' ')[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(string_split(line, ' ')[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(string_split(line, ' ')[3] AS INTEGER) IS NOT NULL
"""

ALIASES_SQL = """
SELECT bad_id, arg_max(good_id, line_no) AS good_id FROM (
  SELECT line_no,
         TRY_CAST(string_split(line, chr(9))[1] AS INTEGER) AS bad_id,
         TRY_CAST(string_split(line, chr(9))[2] AS INTEGER) AS good_id
  FROM artist_alias_lines
  WHERE len(string_split(line, chr(9))) >= 2
    AND regexp_full_match(string_split(line, chr(9))[1], '-?[0-9]+')
    AND regexp_full_match(string_split(line, chr(9))[2], '-?[0-9]+')
) a WHERE bad_id IS NOT NULL AND good_id IS NOT NULL GROUP BY bad_id
"""

NAMES_SQL = """
SELECT CAST(substr(line, 1, instr(line, chr(9)) - 1) AS INTEGER) AS id,
       regexp_replace(substr(line, instr(line, chr(9)) + 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
FROM artist_name_lines
WHERE instr(line, chr(9)) > 0
  AND regexp_full_match(substr(line, 1, instr(line, chr(9)) - 1), '-?[0-9]+')
  AND TRY_CAST(substr(line, 1, instr(line, chr(9)) - 1) AS INTEGER) IS NOT NULL
"""

RESOLVED_SQL = f"""
SELECT p."user", coalesce(a.good_id, p.artist) AS artist, p."count", p.line
FROM ({PLAYS_SQL}) p LEFT JOIN ({ALIASES_SQL}) a ON p.artist = a.bad_id
"""

INGEST_PLAYS_SQL = f'SELECT "user", artist, "count" FROM ({PLAYS_SQL}) p'

RESOLVE_ALIASES_SQL = f'SELECT "user", artist, "count" FROM ({RESOLVED_SQL}) r'

ID_RANGES_SQL = f"""
SELECT min("user") AS min_user, max("user") AS max_user, min(artist) AS min_artist, max(artist) AS max_artist
FROM ({PLAYS_SQL}) p
"""

DISTINCT_ITEMS_SQL = f"SELECT DISTINCT artist FROM ({RESOLVED_SQL}) r"

ITEM_POPULARITY_SQL = f"""
SELECT artist, CAST(sum("count") AS BIGINT) AS total_plays, CAST(count(DISTINCT "user") AS BIGINT) AS listeners
FROM ({RESOLVED_SQL}) r GROUP BY artist
"""

TOP_ARTISTS_SQL = f"""
WITH t AS (
  SELECT artist, CAST(sum("count") AS BIGINT) AS total_plays FROM ({RESOLVED_SQL}) r
  GROUP BY artist ORDER BY total_plays DESC, artist LIMIT 10),
n AS (SELECT id, list_sort(list(DISTINCT name)) AS names FROM ({NAMES_SQL}) x GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, artist) AS INTEGER) AS rank, artist, total_plays,
       coalesce(n.names, []::VARCHAR[]) AS names
FROM t LEFT JOIN n ON t.artist = n.id
"""

USER_HISTORY_SQL = f"""
WITH r AS ({RESOLVED_SQL}),
u AS (SELECT "user" FROM r GROUP BY "user" ORDER BY count(*) DESC, "user" LIMIT 1)
SELECT DISTINCT r.artist, n.name
FROM r JOIN u ON r."user" = u."user" JOIN ({NAMES_SQL}) n ON n.id = r.artist
"""

_SPLIT_SQL = f"""
SELECT *, CAST(('0x' || substr(md5('42:' || line), 1, 8)) AS BIGINT) / 4294967296.0 < 0.9 AS is_train
FROM ({RESOLVED_SQL}) r
"""

POPULARITY_BASELINE_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
t AS (SELECT artist, CAST(sum("count") AS BIGINT) AS popularity FROM s WHERE is_train GROUP BY artist)
SELECT s."user", s.artist, s."count", t.popularity AS prediction
FROM s LEFT JOIN t ON s.artist = t.artist WHERE NOT s.is_train
"""

PER_USER_AUC_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
pop AS (SELECT artist, sum("count") AS score FROM s WHERE is_train GROUP BY artist),
items AS (SELECT DISTINCT s.artist, pop.score FROM s LEFT JOIN pop ON s.artist = pop.artist),
test AS (SELECT s."user", s.artist, pop.score FROM s LEFT JOIN pop ON s.artist = pop.artist WHERE NOT s.is_train),
test_items AS (SELECT DISTINCT "user", artist FROM test),
neg AS (
  SELECT u."user", i.artist, i.score FROM (SELECT DISTINCT "user" FROM test) u CROSS JOIN items i
  WHERE NOT EXISTS (SELECT 1 FROM test_items t WHERE t."user" = u."user" AND t.artist = i.artist)),
pairs AS (
  SELECT p."user", count(*) AS pairs,
         count(*) FILTER (WHERE p.score IS NOT NULL AND n.score IS NOT NULL AND p.score > n.score) AS correct
  FROM test p JOIN neg n ON p."user" = n."user" GROUP BY p."user")
SELECT "user", CAST(pairs AS BIGINT) AS pairs, CAST(correct AS BIGINT) AS correct, correct / pairs AS auc FROM pairs
"""

ALIAS_AUDIT_SQL = f"""
WITH RECURSIVE a AS ({ALIASES_SQL}),
walk AS (
  SELECT bad_id, good_id AS node, 1 AS hops FROM a
  UNION ALL
  SELECT w.bad_id, a.good_id, w.hops + 1 FROM walk w JOIN a ON w.node = a.bad_id
  WHERE w.hops <= (SELECT count(*) FROM a)),
ends AS (SELECT bad_id, node AS final_id, hops FROM walk WHERE node NOT IN (SELECT bad_id FROM a)),
n AS (SELECT id, list_sort(list(DISTINCT name)) AS names FROM ({NAMES_SQL}) x GROUP BY id)
SELECT a.bad_id, a.good_id, coalesce(b.names, []::VARCHAR[]) AS bad_names,
       coalesce(g.names, []::VARCHAR[]) AS good_names, e.final_id, e.hops
FROM a LEFT JOIN n b ON a.bad_id = b.id LEFT JOIN n g ON a.good_id = g.id LEFT JOIN ends e ON a.bad_id = e.bad_id
"""
