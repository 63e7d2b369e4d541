"""Cut passages that repeat anywhere in a collection, byte for byte.

A byte goes if any string of ``LENGTH`` bytes over it also starts somewhere else. Strings are
grouped by 64-bit fingerprints of growing parts and leave as soon as they are unique. To keep the
groups small, only positions that a string's own content selects are followed: every string has one anchor, and equal strings have equal anchors, so neighbouring
strings with one anchor are settled together. They are compared by the part that all of them
share (unique: none repeats) and by the part that they cover (repeated: all do); those that stay
open are cut into narrower cells with longer common parts, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir, read_table

LENGTH = 200
#: Strings that may share an anchor, then the widths of the cells that open ones are cut into.
REACH, CELLS = 160, (16, 1)
ANCHOR = LENGTH - REACH + 1

_draw = np.random.default_rng(11)
BYTES = _draw.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(_draw.integers(2**61, 2**62)) * 2 + 1
ROWS = "id long, place long, core long, whole long"


def pack(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One number for an anchor and its strings' starts, which lie less than 256 bytes apart."""
    return low << 16 | (at - low) << 8 | (high - low)


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = place >> 16
    return low + (place >> 8 & 255), low, low + (place & 255)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as asked for so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate((self.up, self.up * np.uint64(pow(BASE, k, 2**64))))
            self.down = np.concatenate((self.down, self.down * np.uint64(pow(BASE, -k, 2**64))))
        return self.up[:n], self.down[:n]


class Prints:
    """64-bit fingerprints of any substrings of one text."""

    def __init__(self, text: bytes, powers: Powers):
        codes = np.frombuffer(text, np.uint8)
        up, self.down = powers.get(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTES[codes] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def anchors(text: bytes, powers: Powers) -> tuple[np.ndarray, ...]:
    """``at, low, high, core, whole`` of every anchor: the strings that start at ``low`` to ``high``
    have their anchor at ``at``, the first of the smallest fingerprints in them."""
    if len(text) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    prints = Prints(text, powers)
    cores = prints.all_of(ANCHOR)
    n = len(text) - LENGTH + 1
    # The smallest of REACH neighbours is the smaller of a block's tail and the next one's head.
    order = np.full(-(-len(cores) // REACH) * REACH, np.iinfo(np.int64).max)
    order[: len(cores)] = (cores >> np.uint64(33)).view(np.int64) << 32 | np.arange(len(cores))
    blocks = order.reshape(-1, REACH)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = np.minimum(tail[:n], head[REACH - 1 : REACH - 1 + n]) & 0xFFFFFFFF
    low = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    high = np.append(low[1:], n) - 1
    at = at[low]
    whole = mix(prints.of(low, high + LENGTH) + (at - low).astype(np.uint64))
    return at, low, high, cores[at].view(np.int64), whole.view(np.int64)


def cells(text: bytes, start: int, at: int, low: int, high: int, width: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """``low, high, core, whole`` of the cells of ``width`` string starts, counted back from the
    anchor; ``text`` holds the bytes from ``start`` on."""
    prints = Prints(text, powers)
    cell = np.arange((at - high) // width, (at - low) // width + 1)
    last = at - cell * width
    first = last - width + 1
    lows, highs = np.maximum(first, low), np.minimum(last, high)
    core = mix(prints.of(last - start, first + LENGTH - start) + cell.astype(np.uint64))
    whole = mix(prints.of(lows - start, highs + LENGTH - start) + (at - lows).astype(np.uint64))
    return lows, highs, core.view(np.int64), whole.view(np.int64)


def settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose strings all repeat, and one row of every kind that must be looked at closer."""
    kinds = rows.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "place")).alias("one"))
    several = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("core")
    repeated = rows.join(kinds.filter("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    return repeated.select("id", "place"), kinds.join(several, "core").select("one.*")


def repeated_spans(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, place``: strings of ``LENGTH`` bytes that start at the places packed in ``place`` of
    document ``id`` and occur more than once in the collection."""
    spark = documents.sparkSession
    plain = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for part in parts:
            found = [anchors(bytes(t or b""), powers) for t in part["text"]]
            if found:
                at, low, high, core, whole = (np.concatenate(c) for c in zip(*found))
                ids = np.repeat(part["id"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"id": ids, "place": pack(at, low, high), "core": core, "whole": whole})

    def written(rows: DataFrame, schema: str) -> DataFrame:
        folder = fresh_dir(spark, "repeats")
        rows.write.parquet(folder)
        return spark.read.schema(schema).parquet(folder)

    def not_unique(rows: DataFrame) -> DataFrame:
        rows = written(rows, ROWS)
        several = rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core")
        return written(rows.join(several, "core", "left_semi").select("id", "place", "core", "whole"), ROWS)

    def cut_out(text: pd.Series, place: pd.Series) -> pd.Series:
        _, low, high = unpack(place.to_numpy())
        return pd.Series([bytes(t)[a : b + LENGTH] for t, a, b in zip(text, low, high)], dtype=object)

    repeated, unsettled = settle(not_unique(plain.mapInPandas(find, ROWS)))
    spans = [written(repeated, "id long, place long")]
    # The strings' bytes are cut out once; an anchor keeps its position, by which they are found again.
    anchor = F.shiftright("place", 16) + F.shiftright("place", 8).bitwiseAND(255)
    around = unsettled.join(plain, "id").select("id", "place", anchor.alias("at"), F.pandas_udf(cut_out, "binary")("text", "place").alias("bytes"))
    around = written(around, "id long, place long, at long, bytes binary")
    now = around.withColumn("start", F.shiftright("place", 16))
    for width in CELLS:
        def narrow(parts: Iterator[pd.DataFrame], width=width) -> Iterator[pd.DataFrame]:
            powers = Powers()
            for part in parts:
                places = zip(part["bytes"], part["start"], *unpack(part["place"].to_numpy()), part["at"])
                found = [cells(bytes(b), start, at, low, high, width, powers) for b, start, _, low, high, at in places]
                if found:
                    low, high, core, whole = (np.concatenate(c) for c in zip(*found))
                    times = [len(f[0]) for f in found]
                    at = np.repeat(part["at"].to_numpy(), times)
                    yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), times), "place": pack(at, low, high), "core": core, "whole": whole})

        repeated, unsettled = settle(not_unique(now.mapInPandas(narrow, ROWS)))
        spans.append(written(repeated, "id long, place long"))
        if width > 1:
            start = F.shiftright("place", 16).alias("start")
            now = unsettled.withColumn("at", anchor).join(around.select("id", "at", start, "bytes"), ["id", "at"])
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    return found


def cut_spans(text: bytes | None, spans) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes removed, and of the runs they form."""
    text = bytes(text or b"")
    if spans is None or not len(spans):
        return text, 0, 0
    _, lows, highs = unpack(np.unique(np.asarray(spans, np.int64)))
    kept, removed, runs, end = [], 0, 0, 0
    for low, high in sorted(zip(lows.tolist(), (highs + LENGTH).tolist())):
        high = min(high, len(text))
        if not runs or low > end:
            kept.append(text[end:low])
            runs += 1
            removed += max(0, high - low)
            end = high
        elif high > end:
            removed += high - end
            end = high
    kept.append(text[end:])
    return b"".join(kept), removed, runs


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, which becomes binary since a cut may
    fall inside a character; plus ``n_bytes`` (before), ``n_removed`` and ``n_spans``.

    All finds of a repeated string go, the first included; overlapping ones count, and strings are
    judged on the input. Null texts count as empty; texts under 200 bytes stay. Rows that share an
    id get each other's cuts. Columns with the names of the counts are replaced.
    """
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(*cut_spans(t, s), len(t or b"")) for t, s in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["text", "n_removed", "n_spans", "n_bytes"])

    spans = repeated_spans(documents, text, key).groupBy(F.col("id").alias("_id")).agg(F.collect_list("place").alias("_spans"))
    counts = ["n_bytes", "n_removed", "n_spans"]
    others = [c for c in documents.columns if c not in counts]
    joined = documents.select(others).join(spans, F.col(key) == F.col("_id"), "left")
    new = joined.withColumn("_new", F.pandas_udf(cut, "text binary, n_removed long, n_spans long, n_bytes long")(F.col(text).cast("binary"), "_spans"))
    return new.select(*[F.col("_new.text").alias(c) if c == text else F.col(c) for c in others], *[f"_new.{c}" for c in counts])


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and passages removed from every document, and the digest of what remains."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
