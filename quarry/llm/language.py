"""Language identification by rank-order profiles of frequent n-grams.

A language's profile lists its most frequent letter n-grams in order. A text is compared with
every profile by the out-of-place distance: how far each of the text's own most frequent n-grams
lies from its place in the profile. The language with the smallest distance wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

PROFILE_SIZE = 300
UNDETERMINED = "und"
#: Texts per language that a profile is learned from, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 2_000


def letter_ngrams(text: str) -> np.ndarray:
    """All 1-, 2- and 3-grams of a text's words as integers (21 bits a character, 0 for the
    edge of a word), with repeats. Anything but letters separates words; case is ignored."""
    lowered = text.lower()
    codes = np.frombuffer(lowered.encode("utf-32-le"), "<u4").astype(np.int64)
    if lowered.isascii():
        letters = (codes >= 97) & (codes <= 122)
    else:
        distinct, inverse = np.unique(codes, return_inverse=True)
        letters = np.array([chr(c).isalpha() for c in distinct.tolist()])[inverse]
    codes = np.concatenate(([0], np.where(letters, codes, 0), [0]))
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    return np.concatenate((codes[codes != 0], pairs, triples[codes[1:-1] != 0]))


def ranked_ngrams(grams: np.ndarray, weights: np.ndarray | None = None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by value."""
    if not len(grams):
        return grams
    if weights is None:
        grams = np.sort(grams)
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        weights, grams = np.diff(np.append(starts, len(grams))), grams[starts]
    if len(grams) > size:
        least = np.partition(weights, len(weights) - size)[len(weights) - size]
        grams, weights = grams[weights >= least], weights[weights >= least]
    return grams[np.lexsort((grams, -weights))][:size]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = TEXTS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of every language in ``labelled`` (null languages and texts are left out).

    Profiles are learned from at most ``max_texts`` texts a language, those with the smallest
    hashes, so the choice does not depend on partitioning. Copies count as one text. n-grams are counted on Spark; the
    driver receives ``PROFILE_SIZE`` per language.
    """
    from pyspark.sql import Window

    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    hashed = usable.withColumn("_hash", F.xxhash64("text"))
    # The texts are chosen by hashes alone, so that no others move between tasks. Counts by ranges of
    # hashes leave few to rank, however many texts a language has.
    hashes = hashed.select("lang", "_hash").distinct().withColumn("_range", F.shiftright("_hash", 52))
    up_to = Window.partitionBy("lang").orderBy("_range")
    ranges = hashes.groupBy("lang", "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.sum("_n").over(up_to) - F.col("_n"))
    first = hashes.join(F.broadcast(ranges.filter(F.col("_before") < max_texts).select("lang", "_range")), ["lang", "_range"])
    order = Window.partitionBy("lang").orderBy("_hash")
    least = first.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= max_texts).select("lang", "_hash")
    chosen = hashed.join(F.broadcast(least), ["lang", "_hash"]).dropDuplicates(["lang", "_hash"]).select("lang", "text")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter] = {}
        for part in parts:
            for name, body in zip(part["lang"], part["text"]):
                grams, n = np.unique(letter_ngrams(body), return_counts=True)
                totals.setdefault(name, Counter()).update(dict(zip(grams.tolist(), n.tolist())))
        for name, total in totals.items():
            yield pd.DataFrame({"lang": name, "gram": list(total.keys()), "n": list(total.values())})

    grams = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(profiles: dict[str, list[int]]):
    """A column function: text -> ``struct<lang_pred, score>``.

    The score is 1 for a text in perfect order and 0 for one that shares nothing with the best
    profile. A null text, one without letters, and any text when there are no profiles give
    ``und`` and 0. Equal distances go to the first language by name.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    places = np.full((len(names), len(known) + 1), -1, np.int64)
    for i, name in enumerate(names):
        places[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked_ngrams(letter_ngrams(text)) if text and names else np.empty(0, np.int64)
        if not len(grams) or not grams.any():
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at[at == len(known)] = 0
        at = np.where(known[at] == grams, at, len(known))
        found = places[:, at]
        apart = np.where(found >= 0, np.minimum(np.abs(found - np.arange(len(grams))), PROFILE_SIZE), PROFILE_SIZE).sum(axis=1)
        best = int(apart.argmin())
        return names[best], float(1 - apart[best] / (PROFILE_SIZE * len(grams)))

    @F.pandas_udf("lang_pred string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in text], columns=["lang_pred", "score"])

    return identify


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with profiles learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    identify = identify_language(learn_profiles(documents.filter(~F.col("held_out"))))
    return documents.select("doc_id", "held_out", identify("text").alias("_found")).select("doc_id", "held_out", "_found.*")
