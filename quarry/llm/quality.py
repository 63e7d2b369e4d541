"""Quality rules whose cutoffs carry a statistical guarantee.

Every text gets cheap measures (symbols, repeated lines and phrases, capitals, ...), and every
measure a cutoff for each stratum. All cutoffs of a stratum tighten together, along a ladder whose
steps reject a growing share of its texts by each rule. On labelled texts an exact binomial test
shows at which steps at most a set share of good texts is wrongly rejected. Steps are tested from
the loosest to the tightest (fixed-sequence testing, which needs no correction along the ladder),
and the error level is divided by the number of strata.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, fresh_dir, read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = (
    "n_words long, word_chars long, n_lines long, n_symbols long, n_exclamations long, "
    "n_capitals long, n_dup_lines long, n_repeat_words long"
)
#: Cutoffs are rates from 1/64 upwards in steps of a quarter octave.
LOWEST_RATE, PER_OCTAVE, GRID_STEPS = 1 / 64, 4, 48
#: Share of a stratum's texts that each rule rejects, by step of the ladder.
LADDER = [2 ** (i / 2) / 1024 for i in range(21)]


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a ``size``-word window found at least twice, first finds included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = {w: i for i, w in enumerate(set(words))}
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    key, room = ids[:n], len(codes)
    for j in range(1, size):
        if room * len(codes) >= 2**62:
            key = np.unique(key, return_inverse=True)[1]
            room = n
        key, room = key * len(codes) + ids[j : j + n], room * len(codes)
    order = np.sort(key)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return 0
    twice = np.isin(key, again)
    covered = np.zeros(len(words), bool)
    for j in range(size):
        covered[j : j + n] |= twice
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; all 0 for null."""
    if text is None:
        return (0,) * 8
    raw = text.encode()
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count(WHITE_SPACE),
        len(lines),
        count(SYMBOLS),
        raw.count(b"!"),
        count(CAPITALS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def measure_texts(text: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(",")]
    return pd.DataFrame([measure_text(t) for t in text], columns=names)


def default_rules() -> dict[str, Column]:
    """Rates for which a high value speaks against a text."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": per_word("n_symbols"),
        "exclamations": per_word("n_exclamations"),
        "capitals": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": per_word("n_repeat_words"),
        "word_length": per_word("word_chars"),
    }


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly, by summing downwards from k.

    Terms shrink at least geometrically below the mean, so the sum stops early; at or above
    the mean the probability is no evidence for a small rate and 1.0 is returned.
    """
    if n == 0 or k >= n * p:
        return 1.0
    log_term = (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    term = total = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-15:
            break
    return min(1.0, math.exp(log_term) * total)


def grid_step(rate: Column) -> Column:
    """Number of grid cutoffs below a rate: it exceeds the cutoff ``i`` if this is above ``i``. Null: 0."""
    steps = F.ceil(PER_OCTAVE * F.log2(rate / LOWEST_RATE))
    return F.when(rate > LOWEST_RATE, F.least(steps, F.lit(GRID_STEPS))).otherwise(0).cast("int")


def cutoff_ladder(texts: DataFrame, rules: Mapping[str, Column], stratum: str) -> DataFrame:
    """``stratum, rule, ladder``: for every step of ``LADDER`` the lowest grid cutoff that rejects
    at most that share of a stratum's texts. Counts per grid step leave the tasks, never texts."""
    steps = texts.select(
        F.col(stratum).alias("stratum"),
        F.explode(F.create_map(*[x for name, rate in rules.items() for x in (F.lit(name), grid_step(rate))])).alias("rule", "step"),
    )
    counts = steps.groupBy("stratum", "rule", "step").agg(F.count(F.lit(1)).alias("n"))

    def climb(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        at = np.bincount(part["step"], part["n"], GRID_STEPS + 1)
        above = at[::-1].cumsum()[::-1][1:] / at.sum()
        ladder = [int(np.argmax(above <= share)) if (above <= share).any() else GRID_STEPS for share in LADDER]
        return pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "ladder": [ladder]})

    kind = texts.schema[stratum].dataType.simpleString()
    return counts.groupBy("stratum", "rule").applyInPandas(climb, f"stratum {kind}, rule string, ladder array<int>")


def choose_cutoffs(
    texts: DataFrame,
    rules: Mapping[str, Column],
    stratum: str,
    good: str,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """The cutoffs of every stratum that has any: ``stratum, cutoffs``, a map from rule to grid step.

    ``good`` is true, false, or null for texts without a label. With probability
    ``1 - error_level`` the rules together reject at most ``max_false_rejection`` of the good texts
    of every stratum. The ladder is built from the other texts, so the good ones that test it
    had no part in it. Among the steps that pass, the one that rejects the largest share of bad texts less
    the share of good ones wins; ties go to the loosest. A stratum needs some 60 to 100 good texts.
    """
    label = F.col(good).cast("boolean")
    ladders = cutoff_ladder(texts.filter(~F.coalesce(label, F.lit(False))), rules, stratum).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "ladder"))).alias("ladders")
    ).checkpoint()
    # The first step of the ladder at which any rule rejects a text.
    rejected = lambda name, rate: F.size(F.filter(F.col("ladders")[name], lambda cutoff: cutoff >= grid_step(rate)))
    labelled = texts.filter(label.isNotNull()).withColumnsRenamed({stratum: "_stratum"})
    first = labelled.join(ladders, F.col("_stratum").eqNullSafe(F.col("stratum"))).select(
        "stratum", label.alias("good"), F.least(*[rejected(name, rate) for name, rate in rules.items()], F.lit(len(LADDER))).alias("first")
    )
    counts = first.groupBy("stratum", "first").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")
    )
    level = error_level / max(1, ladders.count())

    def pick(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        lost, caught = (np.bincount(part["first"], part[label], len(LADDER) + 1).cumsum()[:-1] for label in ("good", "bad"))
        n_good, n_bad = int(part["good"].sum()), max(1, int(part["bad"].sum()))
        best = (-np.inf, -1)
        for i in range(len(LADDER)):
            if binomial_at_most(int(lost[i]), n_good, max_false_rejection) > level:
                break
            gain = caught[i] / n_bad - lost[i] / n_good
            if gain > best[0]:
                best = (gain, i)
        return pd.DataFrame({"stratum": [key[0]], "chosen": [best[1]]})

    kind = texts.schema[stratum].dataType.simpleString()
    chosen = counts.groupBy("stratum").applyInPandas(pick, f"stratum {kind}, chosen int").filter("chosen >= 0").withColumnRenamed("stratum", "_stratum")
    return ladders.join(chosen, F.col("_stratum").eqNullSafe(F.col("stratum"))).select(
        "stratum", F.transform_values("ladders", lambda _, ladder: ladder[F.col("chosen")]).alias("cutoffs")
    )


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Measures, base check and verdict of every document.

    ``documents`` has ``doc_id, text`` and the ``stratum`` column; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). ``base_failed`` marks texts with fewer than 50 words or more
    than half of their words in repeated three-word windows. Other texts are ``kept`` unless a
    rate exceeds its stratum's cutoff. A stratum with too few labels has no cutoffs and keeps
    them all; null is a stratum of its own; a null or empty text fails the base check. Documents
    labelled more than once count as bad if any label says so.
    """
    checkpoint_root(documents.sparkSession)
    measured = documents.select(
        "doc_id", F.col(stratum).alias("stratum"), F.pandas_udf(measure_texts, MEASURES)("text").alias("m")
    ).select("doc_id", "stratum", "m.*").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = default_rules()
    verdicts = labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    limits = choose_cutoffs(
        measured.filter(~failed).join(verdicts, "doc_id", "left"), rules, "stratum", "good", max_false_rejection, error_level
    ).toDF("of", "limits")
    # As a written table, Spark knows that it is small and need not gather a stratum's texts to join it.
    folder = fresh_dir(documents.sparkSession, "cutoffs")
    limits.write.parquet(folder)
    limits = documents.sparkSession.read.schema(limits.schema).parquet(folder)
    too_high = [F.coalesce(grid_step(rate) > F.col("limits")[name], F.lit(False)) for name, rate in rules.items()]
    broken = F.filter(F.array(*[F.when(high, F.lit(name)) for high, name in zip(too_high, rules)]), lambda r: r.isNotNull())
    return (
        measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", failed)
        .withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("stratum", "of", "limits")
    )


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with cutoffs learned from the labelled ones, by language."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )
