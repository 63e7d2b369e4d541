"""Mine collocations by dynamic itemset counting.

The texts lie in a few shards that are scanned in turn, again and again. Words are counted from
the first scan on. A longer phrase joins as soon as both phrases that it is made of, the one
without its last word and the one without its first, have been found often enough so far, and
leaves after one full cycle, when every shard has been counted once. Short and long phrases
are so counted in the same scans, and rare ones never get counted at all.

Which phrases have been found often enough is known to every task as a filter of fixed size, a
bit per hash. Two phrases that share a bit only make a longer one join early, which changes no
count, as it still takes part for exactly one cycle.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, fresh_dir, read_table

#: Bytes of text that are encoded together.
BLOCK_BYTES = 1 << 23
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
NEXT_PIECE = re.compile(b"[" + re.escape(PIECE_ENDS) + b"]")
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(PIECE_ENDS)] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Odd factor of the phrase hash: hash(phrase) = hash(all words but the last) * FACTOR + hash(last word).
FACTOR = np.uint64(0x9E3779B97F4A7C15)
Batches = Iterator[pa.RecordBatch]


def encode(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of a text, and its words as their numbers, with -1 between pieces."""
    raw = np.frombuffer(text, np.uint8)
    kind = KIND[raw]
    is_word = kind == 0
    edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], np.empty(0, np.int32)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[is_word]])])
    coded = found.dictionary_encode()
    pieces = np.cumsum(kind == 2)[starts]
    codes = np.insert(coded.indices.to_numpy().astype(np.int32), np.flatnonzero(np.diff(pieces)) + 1, -1)
    return coded.dictionary.to_pylist(), codes


def parts(text: bytes, size: int) -> Iterator[bytes]:
    """A text longer than ``size`` bytes in parts that end where a piece ends."""
    while len(text) > size and (end := NEXT_PIECE.search(text, size)):
        yield text[: end.end()]
        text = text[end.end() :]
    yield text


def to_blocks(shards: int, block: int) -> Callable[[Batches], Batches]:
    """Encode texts (``lang, text``) in blocks of one language, dealt to the shards in turn."""

    def run(batches: Batches) -> Batches:
        waiting: dict[str, list[bytes]] = {}
        size, dealt = 0, None

        def flush() -> pa.RecordBatch:
            nonlocal dealt
            langs, blocks = list(waiting), [encode(b"\n".join(t)) for t in waiting.values()]
            if dealt is None:  # tasks start with different shards
                dealt = xxhash.xxh3_64_intdigest(blocks[0][1].tobytes())
            numbers = [(dealt + i) % shards for i in range(len(langs))]
            dealt += len(langs)
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(langs), pa.array(numbers, pa.int32()), pa.array([b" ".join(w) for w, _ in blocks], pa.binary()),
                    pa.array([word_hashes(lang, w).tobytes() for lang, (w, _) in zip(langs, blocks)], pa.binary()),
                    pa.array([c.tobytes() for _, c in blocks], pa.binary()),
                ],
                ["lang", "shard", "words", "hashes", "codes"],
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for part in parts(text or b"", block):
                    waiting.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= block:
                        yield flush()
                        size = 0
        if waiting:
            yield flush()

    return run


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of words of a language; the same word has another hash in each."""
    start = lang.encode() + b" "
    return np.fromiter((xxhash.xxh3_64_intdigest(start + w) for w in words), np.uint64, len(words))


def numbers(column: pa.BinaryArray, kind: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), kind) for value in column)


def count_words(batches: Batches) -> Batches:
    """Occurrences of each word of a block: ``lang, word, hash, n``."""
    for batch in batches:
        for lang, words, hashes, codes in zip(batch["lang"], batch["words"], numbers(batch["hashes"], np.int64), numbers(batch["codes"], np.int32)):
            if len(codes):
                counts, words = np.bincount(codes[codes >= 0], minlength=len(hashes)), words.as_py().split(b" ")
                columns = [pa.array([lang.as_py()] * len(words)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(hashes), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])


class Frequent:
    """A set of phrase hashes as a filter of ``2 ** bits`` bits; it may hold others by chance."""

    def __init__(self, bits: int, packed: np.ndarray | None = None):
        self.bits = bits
        self.packed = np.zeros(2 ** (bits - 6), np.uint64) if packed is None else packed

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.packed[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1

    def __reduce__(self):
        # Mostly zeros while the set is small, so it travels compressed.
        return _unpacked, (self.bits, zlib.compress(self.packed.tobytes(), 1))


def _unpacked(bits: int, data: bytes) -> Frequent:
    return Frequent(bits, np.frombuffer(zlib.decompress(data), np.uint64))


def count_phrases(now: Frequent, cycle_ago: Frequent, longest: int, scan: int) -> Callable[[Batches], Batches]:
    """Occurrences in a block of every phrase that takes part in this scan: ``prefix`` (the hash of
    all its words but the last), ``last`` (the hash of that), ``n`` and ``since``, the number of
    the scan times 8 plus the phrase's length.

    A phrase takes part if its two shorter phrases pass the filter of ``now``, but did not a
    full cycle of scans ago, when it would have started before.
    """

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for hashes, codes in zip(numbers(batch["hashes"], np.uint64), numbers(batch["codes"], np.int32)):
                # Code -1 is the last entry: no word, and never frequent.
                word = np.append(hashes, np.uint64(0))[codes]
                often, before = (np.append(known.has(hashes), False)[codes] for known in (now, cycle_ago))
                phrase = word
                for length in range(2, longest + 1):
                    at = np.flatnonzero(often[:-1] & often[1:])
                    if not len(at):
                        break
                    started = before[at] & before[at + 1]
                    prefix, last = phrase[at], word[at + length - 1]
                    whole = prefix * FACTOR + last
                    fresh = np.flatnonzero(~started)
                    if len(fresh):
                        _, first, n = np.unique(whole[fresh], return_index=True, return_counts=True)
                        columns = [prefix[fresh][first].view(np.int64), last[fresh][first].view(np.int64), n, np.full(len(n), 8 * scan + length, np.int32)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "last", "n", "since"])
                    if length < longest:
                        size = len(phrase) - 1
                        phrase, often, before = np.zeros(size, np.uint64), np.zeros(size, bool), np.zeros(size, bool)
                        phrase[at], often[at], before[at] = whole, now.has(whole), started & cycle_ago.has(whole)

    return run


def add_hash(batches: Batches) -> Batches:
    """Add the hash of whole phrases."""
    for batch in batches:
        prefix, last = (batch[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("prefix", "last"))
        yield batch.append_column("hash", pa.array((prefix * FACTOR + last).view(np.int64)))


class Tables:
    """Tables of one run in the session's warehouse, which every executor can reach."""

    def __init__(self, spark: SparkSession):
        self.spark, self.names = spark, []

    def write(self, rows: DataFrame) -> str:
        name = f"phrase_counts_{uuid.uuid4().hex}"
        self.names.append(name)
        rows.write.saveAsTable(name)
        return name

    def drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def frequent_phrases(
    documents: DataFrame, threshold: int = 100, longest: int = 5, shards: int = 2, bits: int = 25, lang: str = "lang", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``threshold`` occurrences in their
    language (``lang, phrase, length, n``; overlaps count), and the words of each language
    (``lang, total``).

    A-Z are lower-cased, texts are cut at punctuation and line ends into pieces, and pieces at
    spaces and tabs into words; no phrase crosses a piece. Null and empty texts have no words;
    a null language is ``und``. ``bits`` sets the size of the filter that tasks get (4 MB for
    25): with many more frequent phrases than bits, more rare ones are counted.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    tables, folder = Tables(spark), fresh_dir(spark, "phrase-blocks")
    plain = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    plain.mapInArrow(to_blocks(shards, BLOCK_BYTES), "lang string, shard int, words binary, hashes binary, codes binary").write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    blocks = spark.read.schema("lang string, words binary, hashes binary, codes binary, shard int").parquet(folder)

    word_tables: list[str] = []
    filters = [Frequent(bits)]
    state = None
    try:
        scan = 0
        while scan < shards or (filters[scan].packed != filters[scan - shards].packed).any():
            shard = blocks.filter(F.col("shard") == scan % shards)
            often = []
            if scan < shards:
                word_tables.append(tables.write(shard.drop("shard").mapInArrow(count_words, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))))
                so_far = _union(spark, word_tables).groupBy("hash").agg(F.sum("n").alias("n"))
                often.append(so_far.filter(F.col("n") >= threshold).select("hash"))
            if filters[scan].packed.any():
                counted = shard.select("hashes", "codes").mapInArrow(
                    count_phrases(filters[scan], filters[max(scan - shards, 0)], longest, scan), "prefix long, last long, n long, since int"
                )
                if state:
                    counted = counted.union(spark.table(state))
                counted = counted.groupBy("prefix", "last").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
                # After a full cycle a count is final, and rare phrases go.
                complete = F.col("since") < 8 * (scan - shards + 2)
                old, state = state, tables.write(counted.filter(~complete | (F.col("n") >= threshold)))
                tables.drop([old] if old else [])
                found = spark.table(state).filter((F.col("n") >= threshold) & (F.col("since") % 8 < longest)).select("prefix", "last")
                often.append(found.mapInArrow(add_hash, "prefix long, last long, hash long").select("hash"))
            filters.append(_with(filters[scan], often))
            scan += 1
        words = _union(spark, word_tables).groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
        totals = words.groupBy("lang").agg(F.sum("n").alias("total")).checkpoint()
        phrases = spark.table(state).filter(F.col("n") >= threshold).select("prefix", "last", "n") if state else None
        return _named(words.filter(F.col("n") >= threshold), phrases, longest).checkpoint(), totals
    finally:
        tables.drop(tables.names)


def _union(spark: SparkSession, names: list[str]) -> DataFrame:
    rows = spark.table(names[0])
    for name in names[1:]:
        rows = rows.union(spark.table(name))
    return rows


def _with(known: Frequent, often: list[DataFrame]) -> Frequent:
    """The filter with further hashes set. At most one row per 64 bits of it is collected."""
    hashes = often[0] if len(often) == 1 else often[0].union(often[1])
    slot = F.shiftrightunsigned("hash", 64 - known.bits)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    added = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    packed = known.packed.copy()
    packed[added["at"].to_numpy()] |= added["bits"].to_numpy().view(np.uint64)
    return Frequent(known.bits, packed)


def _named(words: DataFrame, phrases: DataFrame | None, longest: int) -> DataFrame:
    """Frequent words and phrases with their text, each made of its prefix's and its last word."""
    level = words.select("hash", "lang", F.col("word").alias("phrase"), F.lit(1).alias("length"), "n").checkpoint()
    if phrases is None:
        return level.drop("hash")
    last, every = level.select(F.col("hash").alias("last"), F.col("phrase").alias("word")), level
    phrases = phrases.mapInArrow(add_hash, "prefix long, last long, n long, hash long").join(last, "last").checkpoint()
    for length in range(2, longest + 1):
        shorter = level.select(F.col("hash").alias("prefix"), "lang", "phrase")
        level = phrases.join(shorter, "prefix").select(
            "hash", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(length).alias("length"), "n"
        ).checkpoint()
        every = every.union(level)
    return every.drop("hash")


def collocations(
    documents: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000, share: int = 100, shards: int = 2,
    lang: str = "lang", text: str = "text",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words belong together.

    With ``a``, ``l`` and ``r`` the occurrences of a phrase and of its two parts, and ``n`` all
    words of the language, a cut scores ``floor(1000 * a * n / (l * r))``. The cut with the
    lowest score counts, the first of equals. A phrase inside a longer frequent one that has at
    least ``share`` percent of its occurrences is left out. Returns ``lang, rank, phrase, a, l,
    r, n, score``, by score and ``a`` descending, then by phrase.
    """
    every, totals = frequent_phrases(documents, threshold, longest, shards, lang=lang, text=text)
    candidates = every.filter(F.col("length") > 1).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: str, number: str) -> str:
        return F.array_join(F.slice("words", F.expr(first), F.expr(number)), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size(words) - k").alias("right")
    )
    counts = every.select("lang", "phrase", "n")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = "cast({} as decimal(19, 0)) * cast({} as decimal(19, 0))"
    score = F.expr(f"({exact.format('1000 * a', 'total')}) div ({exact.format('l', 'r')})")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.filter(F.size("words") > 2).select("lang", "words", F.col("a").alias("longer"), F.explode(F.expr("sequence(2, size(words) - 1)")).alias("m"))
    inside = inside.select("*", F.explode(F.expr("sequence(1, size(words) - m + 1)")).alias("at")).groupBy("lang", part("at", "m").alias("phrase")).agg(F.max("longer").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= share * F.col("a"), F.lit(False))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # A first cut in slices keeps a language with very many phrases out of a single task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for within in (["lang", "slice"], ["lang"]):
        sliced = sliced.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).filter(F.col("rank") <= top)
    return sliced.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    found = collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
    return found.withColumn("rank", F.col("rank").cast("long"))
