"""Deterministic hash expressions: seeded splits, Java string hashes and MurmurHash3 slots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def seeded_fraction(key: Column, seed: int = 42) -> Column:
    """A repeatable number in [0, 1) from ``md5('<seed>:' || key)``.

    The first 8 hex digits of the digest are read as an unsigned integer and divided by
    2^32. Rows with equal keys get equal fractions, whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(_TWO_32))


def java_string_hash(value: Column) -> Column:
    """``String.hashCode()``: h = 31 * h + unit over UTF-16 code units, in signed 32 bits."""
    units = F.regexp_extract_all(F.hex(F.encode(value, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    unsigned = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")


def _scramble(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(0xCC9E2D51)
    return (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(0x1B873593)


def murmur3_32(terms: list[bytes], seed: int) -> np.ndarray:
    """Standard 32-bit MurmurHash3 (x86 variant) of every term, as signed integers.

    Terms of equal length are hashed together, four bytes of all of them at a time.
    """
    out = np.zeros(len(terms), np.uint32)
    lengths = np.fromiter(map(len, terms), np.int64, len(terms))
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        data = np.zeros((len(at), n + -n % 4), np.uint8)
        data[:, :n] = np.frombuffer(b"".join([terms[i] for i in at]), np.uint8).reshape(len(at), n)
        words = data.view("<u4") if n else np.zeros((len(at), 0), np.uint32)
        h = np.full(len(at), seed, np.uint32)
        for i in range(n // 4):
            h = h ^ _scramble(words[:, i])
            h = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        if n % 4:
            h = h ^ _scramble(words[:, -1])
        h = h ^ np.uint32(n)
        h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
        h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
        out[at] = h ^ h >> np.uint32(16)
    return out.view(np.int32)


def murmur3_slot(token: Column, num_slots: int, seed: int = 42) -> Column:
    """Hashed-feature slot of a term: MurmurHash3 of its UTF-8 bytes modulo ``num_slots``.

    This is the slot the ``HashingTF`` feature transformer assigns, computed per term so that
    term counts can be kept as sparse ``(slot, count)`` rows.
    """

    @F.pandas_udf("int")
    def _slot(tokens: pd.Series) -> pd.Series:
        hashes = murmur3_32([t.encode() for t in tokens], seed).astype(np.int64)
        return pd.Series(hashes % num_slots, dtype="int32")

    return _slot(token)
