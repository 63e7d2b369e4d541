"""Prepare a document collection for training a language model, stage by stage.

Toxic documents go, repeated lines and near copies are removed, sources are mixed to their target
weights and the result is encoded as token ids. Every stage takes ``(spark, docs, data_dir)`` and
works on all documents that the one before it kept; ``data_dir`` holds the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, line_dedup, mixing, near_dups, toxicity
from quarry.session import fresh_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones among them, lets pass."""
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.filter(~F.col("toxic")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every line of some length stays in one document only. Documents of which nothing is left
    are copies of others and go; ``n_chars`` follows the new text."""
    cut = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.filter(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares at least 80% of its five-word shingles. Of rows that
    share an id and a text one stays; texts without words are in no group."""
    kept = near_dups.group_near_duplicates(docs).filter("kept").select("doc_id").distinct()
    unique = docs.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return unique.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target shares; a document taken twice is two rows."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and digests of the ids and of the text that they decode to."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.read_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
