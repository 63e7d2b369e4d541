"""Remove repeated lines across documents with levelled sorted runs of line hashes.

Documents arrive in batches. The hashes of all lines seen so far lie in runs: tables bucketed and
sorted by hash. A new batch is merge-joined against the runs to find its unseen lines, and adds
them as a run of its own. When a level holds too many runs, they are merged into one run of the
next level, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import ROWS, small_batches
from quarry.session import checkpoint_root, fresh_dir, read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHORTEST_KEY = 10


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line of a UTF-8 text: stripped, A-Z in lower case; empty if too short."""
    keys = [line.strip(WHITE_SPACE) for line in text.lower().split(b"\n")]
    # A character takes up to four bytes, so only short keys must be decoded to count them.
    return [k if len(k) >= 4 * SHORTEST_KEY or len(k) >= SHORTEST_KEY and len(k.decode()) >= SHORTEST_KEY else b"" for k in keys]


class LineRuns:
    """The lines seen so far, as runs in levels; every run is a bucketed, sorted table."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, runs_per_level: int = 3):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = fresh_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.names: list[str] = []

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            hashes.repartition(self.buckets, "hash").write.bucketBy(self.buckets, "hash").sortBy("hash")
            .option("path", f"{self.folder}/{name}").saveAsTable(name)
        )
        self.names.append(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Store the unseen lines of a batch and return them: ``hash, doc_id``, each with the
        smallest document of the batch that holds it. ``lines`` has ``hash, doc_id``."""
        fresh = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        for name in [run for level in self.levels for run in level]:
            fresh = fresh.join(self.spark.table(name).select("hash"), "hash", "left_anti")
        name = self._write(fresh)
        if not self.levels:
            self.levels.append([])
        self.levels[0].append(name)
        added = self.spark.table(name)
        self._compact()
        return added

    def forget(self) -> None:
        """Take the runs out of the session's catalog."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names, self.levels = [], []

    def _compact(self) -> None:
        for depth in range(len(self.levels)):
            if len(self.levels[depth]) < self.runs_per_level:
                return
            merged = self.spark.table(self.levels[depth][0])
            for name in self.levels[depth][1:]:
                merged = merged.union(self.spark.table(name))
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(merged))
            self.levels[depth] = []


def repeated_lines(documents: DataFrame, batches: int = 4, text: str = "text") -> DataFrame:
    """For every document with lines to drop: ``doc_id`` and their hashes, ``repeated``.

    Documents are taken in batches of ascending ``doc_id``, so the first to hold a line is the
    one with the smallest id. Rows that share a ``doc_id`` count as one document.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)

    def hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            found, times = [], []
            for body in part["text"].to_pylist():
                own = set(line_keys(body or b"")) - {b""}
                found += map(xxhash.xxh3_128_digest, own)
                times.append(len(own))
            ids = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), times)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "hash"])

    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    bounds = [float("-inf")] + sorted(set(plain.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    batch = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("doc_id"))) - 1
    folder = fresh_dir(spark, "lines")
    plain.mapInArrow(hashes, "doc_id long, hash binary").withColumn("batch", batch).write.partitionBy("batch").parquet(folder)
    lines, runs, first = spark.read.schema("doc_id long, hash binary, batch int").parquet(folder), LineRuns(spark), None
    for i in range(len(bounds)):
        added = runs.add(lines.filter(F.col("batch") == i))
        first = added if first is None else first.union(added)
    # Both columns are join keys: a line that many documents share spreads over all tasks.
    repeats = lines.select("doc_id", "hash").join(first, ["doc_id", "hash"], "left_anti")
    folder = fresh_dir(spark, "repeated-lines")
    repeats.groupBy("doc_id").agg(F.collect_set("hash").alias("repeated")).write.parquet(folder)
    runs.forget()
    return spark.read.schema("doc_id long, repeated array<binary>").parquet(folder)


def drop_lines(text: bytes | None, repeated) -> tuple[bytes, int, int]:
    """The text without the lines whose hashes are given, its number of lines, and of those dropped."""
    text = text or b""
    if not repeated:
        return text, text.count(b"\n") + 1, 0
    lines, repeated = text.split(b"\n"), set(repeated)
    kept = [line for line, key in zip(lines, line_keys(text)) if not key or xxhash.xxh3_128_digest(key) not in repeated]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def dedup_lines(documents: DataFrame, batches: int = 4, text: str = "text") -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least 10 characters stays only in the smallest ``doc_id`` that holds
    it (there with all its repeats). Null and empty texts are one empty line; null becomes an
    empty text. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    def drop_some(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = [drop_lines(t, r) for t, r in zip(texts.to_pylist(), repeated.to_pylist())]
        kept, lines, dropped = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    def drop(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        starts = range(0, max(len(texts), 1), ROWS)
        return pa.concat_arrays([drop_some(texts.slice(i, ROWS), repeated.slice(i, ROWS)) for i in starts])

    drop_udf = F.arrow_udf(drop, "text string, n_lines long, n_dropped long")
    repeated = repeated_lines(documents, batches, text).toDF("_id", "_repeated")
    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    joined = documents.select(others).join(repeated, F.col("doc_id") == F.col("_id"), "left")
    new = joined.withColumn("_new", drop_udf(F.col(text).cast("binary"), "_repeated"))
    return new.select(*[F.col("_new.text").alias(c) if c == text else F.col(c) for c in others], "_new.n_lines", "_new.n_dropped")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, of dropped lines and the digest of the remaining text per document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
