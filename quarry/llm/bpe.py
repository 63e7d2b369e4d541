"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The file is a tokenizer description in JSON: byte-level BPE with an end-of-word suffix, lower
case and dropped white space. Words are encoded in batches: the symbols of many words lie in one
flat array and every merge round joins, in each word, all finds of its lowest-ranked pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import ROWS
from quarry.session import read_table

#: Words whose encodings a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000
#: Characters of text pre-split before their new words are encoded together.
CHUNK_CHARS = 500_000
#: Columns that encoding adds.
ENCODED = ["ids", "ids_sha256", "decoded_sha256"]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one
    from U+0100 on, in order."""
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in keep else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary, given as the text of its JSON file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        joined = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        keys = (left << 32) | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), joined[order]
        symbols = byte_symbols()
        self.inner = np.array([self.vocab[s] for s in symbols], np.int64)
        self.last = np.array([self.vocab[s + self.suffix] for s in symbols], np.int64)
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each (non-empty) word."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        codes = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        word = np.repeat(np.arange(len(raw)), lengths)
        done_ids, done_word = [], []
        while len(symbols):
            key = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.ranks[at], len(self.keys)), len(self.keys))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            # A word without a pair left is finished and leaves the arrays.
            over = np.repeat(lowest == len(self.keys), sizes)
            done_ids.append(symbols[over])
            done_word.append(word[over])
            join = (rank == np.repeat(lowest, sizes)) & ~over
            # Equal neighbours ("aaa") overlap: from the left, every second one joins.
            first = np.flatnonzero(join & ~np.append(False, join[:-1]))
            if len(first):
                run = np.cumsum(join & ~np.append(False, join[:-1])) - 1
                join &= ((np.arange(len(join)) - first[np.maximum(run, 0)]) % 2) == 0
            where = np.flatnonzero(join)
            symbols = symbols.copy()
            symbols[where] = self.joined[at[where]]
            keep = ~over
            keep[where + 1] = False
            symbols, word = symbols[keep], word[keep]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_word)
        order = np.argsort(owner, kind="stable")
        return np.split(ids[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def split(self, text: str) -> list[str]:
        """Words of a text, and its special tokens as they stand."""
        out: list[str] = []
        for i, part in enumerate(self.split_special.split(text)):
            if i % 2:
                out.append(part)
            elif part:
                if not unicodedata.is_normalized("NFC", part):
                    part = unicodedata.normalize("NFC", part)
                # Each character is lower-cased by itself, so a final sigma stays a plain one.
                out.extend(self.pattern.findall(regex.sub(r"\s+", " ", part).replace("Σ", "σ").lower()))
        return out

    def learn(self, words: Iterable[str]) -> None:
        new = [w for w in words if w not in self.known]
        if not new:
            return
        plain = [w for w in new if w not in self.special]
        for w in new:
            if w in self.special:
                self.known[w] = (np.array([self.special[w]], "<u4").tobytes(), w)
        if plain:
            for w, ids in zip(plain, self.merge_words(plain)):
                self.known[w] = (ids.astype("<u4").tobytes(), " ".join([self.token[i] for i in ids.tolist()]))

    def encode_batch(self, texts: Iterable[str | None]) -> Iterable[tuple[bytes, str]]:
        """For each text (null counts as empty) its ids as little-endian 32-bit integers, and
        the text that they decode to: the tokens joined by spaces."""
        waiting: list[list[str]] = []
        size = 0

        def flush():
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self.learn(set().union(*waiting))
            for words in waiting:
                found = [self.known[w] for w in words]
                yield b"".join([ids for ids, _ in found]), " ".join([text for _, text in found])

        for text in texts:
            waiting.append(self.split(text or ""))
            size += len(text or "")
            if size >= CHUNK_CHARS:
                yield from flush()
                waiting, size = [], 0
        if waiting:
            yield from flush()

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces; ids outside the vocabulary are left out."""
        return " ".join([self.token[i] for i in ids if i in self.token])


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_arrays(encoder: WordEncoder, parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each text a struct of its ids and both hashes, a few texts at a time."""
    for part in parts:
        for start in range(0, len(part), ROWS):
            rows = [
                (ids, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
                for ids, back in encoder.encode_batch(part.slice(start, ROWS).to_pylist())
            ]
            ids, *digests = zip(*rows)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.StructArray.from_arrays([lists, *map(pa.array, digests)], ENCODED)


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array<int>) to every row; the decoded text's hash rides along as
    ``decoded_sha256``, with ``ids_sha256`` over the ids' little-endian bytes.

    A null or empty text has no ids. Columns of these names in the input are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_arrays(WordEncoder(shared.value), parts)

    encode_udf = F.arrow_udf(encode, "ids array<int>, ids_sha256 string, decoded_sha256 string")
    others = [c for c in documents.columns if c not in ENCODED]
    return documents.select(*others, encode_udf(text).alias("_encoded")).select(*others, *[f"_encoded.{n}" for n in ENCODED])


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids (empty for null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(shared.value)
        for part in parts:
            yield pd.Series([encoder.decode([] if x is None else np.asarray(x).tolist()) for x in part], dtype=object)

    return encoded.withColumn("decoded", decode(ids))


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text for every document."""
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")
