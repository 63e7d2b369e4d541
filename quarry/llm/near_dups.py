"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Equal sets collapse first. Independent trees then branch the
rest: a node picks pairs of minwise tokens at random, and a document descends to the child that each
of its pairs names, so similar documents meet in many nodes and others soon part. Nodes branch
until they are small; their members are compared exhaustively by sketch. A large node compares its
members with one of them, its leader. Those that nearly equal it go no deeper, since whatever
resembles them also resembles the leader. If the leader resembles all but a few members, the node
does not branch either: it already joins the others, and the few are compared with all members. So
a large group of close or loose copies does not branch on and on.
Nodes that are still large at the last level are compared in blocks, which spread over many tasks.
What these comparisons connect is compared again on the full sets, and only confirmed links count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import small_batches
from quarry.llm.components import connected_components, local_labels
from quarry.session import checkpoint_root, read_table

TOKENS = 64  # minwise tokens in a sketch
BRANCHES = 3  # of the first levels; a pair at a similarity of 0.8 stays together in 1.9 of them
LATER_BRANCHES = 2  # of large nodes; such a pair stays together in 1.3, so near copies hardly multiply
TREES, FIRST_LEVEL = 4, 2  # every document starts in TREES * BRANCHES**FIRST_LEVEL nodes
NODE_SIZE = 400  # larger nodes branch on
DEEPEST = 8  # ... down to this level, where they are compared in blocks of this size
CLOSE = 0.9  # members of a large node that resemble its leader this much leave it
BLOCK = 1_500  # documents compared on full sets at once
REMEMBERED_WORDS = 300_000
HELD_LINKS = 500_000  # found in a batch before they are reduced to stars

_odd = np.random.default_rng(7).integers(1, 2**63, TOKENS + 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PERMUTATIONS, PLACES = _odd[:TOKENS, None], _odd[TOKENS:]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    """Remembered 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles; A-Z count as a-z.

    A text with fewer words is one shingle, one without words an empty set.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    width = min(size, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total += hashes[j : j + n] * PLACES[j % len(PLACES)]
        total = mix(total) if j % len(PLACES) == len(PLACES) - 1 else total
    return np.unique(mix(total))


def minwise_sketch(shingles: np.ndarray) -> np.ndarray:
    """``TOKENS`` minwise tokens of 8 bits; two unlike ones agree once in 256 times."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (PERMUTATIONS * shingles[i : i + 4096]).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFF)).astype(np.uint8)


def read_sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), np.uint8).reshape(-1, TOKENS)


def branch(nodes: np.ndarray, sketches: np.ndarray, branches: int = BRANCHES) -> list[np.ndarray]:
    """``branches`` children of each row's node: for each, the node decides which two tokens count
    and the row's own tokens which child it is."""
    picks, rows, children = mix(nodes), np.arange(len(nodes)), []
    for i in range(branches):
        child = nodes * PLACES[i] + np.uint64(i + 1)
        for j in range(2):
            at = (picks >> np.uint64(16 * i + 8 * j)) % np.uint64(TOKENS)
            child += sketches[rows, at.astype(np.int64)].astype(np.uint64) * PLACES[BRANCHES + j]
        children.append(mix(child))
    return children


def whole_groups(parts: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut so that no group spreads over two."""
    held: list[pd.DataFrame] = []
    for part in parts:
        if not len(part):
            continue
        last = (part[key] == part[key].iloc[-1]).all(axis=1).to_numpy()
        start = len(part) - int(last[::-1].argmin() or len(part)) if not last.all() else 0
        if start:
            yield pd.concat([*held, part.iloc[:start]], ignore_index=True)
            held = [part.iloc[start:]]
        elif held and (held[-1][key].iloc[-1] != part[key].iloc[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = [part]
        else:
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as ``a, b`` do, at most one for every id."""
    own, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    labels = local_labels(len(own), at[: len(a)], at[len(a) :])
    joined = np.flatnonzero(labels != np.arange(len(own)))
    return own[joined], own[labels[joined]]


def alike_by_sketch(least_shared: int):
    """In every node, link members whose sketches share enough tokens. Clusters of the nodes of a
    batch that have documents in common are merged; each becomes one star."""
    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(parts, ["node"]):
            node, ids = part["node"].to_numpy(), part["id"].to_numpy()
            sketches = read_sketches(part["sketch"])
            left, right, held, apart = [], [], 0, 1
            at = np.flatnonzero(node[:-1] == node[1:])
            while len(at):
                for i in range(0, len(at), 50_000):
                    some = at[i : i + 50_000]
                    alike = some[(sketches[some] == sketches[some + apart]).sum(axis=1) >= least_shared]
                    left.append(ids[alike])
                    right.append(ids[alike + apart])
                    held += len(alike)
                    if held > HELD_LINKS:
                        a, b = stars(np.concatenate(left), np.concatenate(right))
                        left, right, held = [a], [b], 0
                apart += 1
                at = at[at + apart < len(node)]
                at = at[node[at] == node[at + apart]]
            if left:
                a, b = stars(np.concatenate(left), np.concatenate(right))
                yield pd.DataFrame({"a": a, "b": b})

    return compare


def links_in_blocks(members: DataFrame, size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that connect the members of each group as a comparison of all its pairs would.

    ``members`` has ``group, id`` and what ``compare`` needs to link the rows of every ``group, block``.
    A group of up to ``size`` members is compared as a whole. A larger one is cut into blocks,
    each compared with the first block; that joins most members of a group of near copies.
    Members outside the group's largest part are then compared with all others, block by block.
    """
    columns = ["group", "block", *(c for c in members.columns if c != "group")]
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).checkpoint()
    everywhere = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    first = compare(placed.withColumn("block", F.explode(everywhere)).select(columns)).checkpoint()
    wide = placed.filter("blocks > 1")
    if not wide.head(1):
        return first
    parts = wide.join(connected_components(first), "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    counts = parts.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    parts = parts.join(main, "group").checkpoint()
    rest = parts.filter("part <> main")
    rests = rest.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("rests"))
    one = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rests")).cast("int")
    left = rest.join(rests, "group").withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: one * F.col("blocks") + b)))
    right = parts.join(rests, "group").withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: r * F.col("blocks") + F.col("own"))))
    return first.union(compare(left.select(columns).union(right.select(columns)).dropDuplicates(["group", "block", "id"])))


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between documents that meet in a node and look alike by sketch.

    ``sets`` has ``id`` and ``sketch``. A pair's estimate may fall short of ``similarity`` by 3.5
    standard deviations, so hardly any true pair is missed; false ones are sorted out later.
    """
    shared = similarity - 3.5 * (similarity * (1 - similarity) / TOKENS) ** 0.5

    least_shared = int(np.ceil(shared * TOKENS))
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def plant(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sketches, ids = read_sketches(part["sketch"]), part["id"].to_numpy()
            nodes = [np.full(len(ids), t + 1, np.uint64) for t in range(TREES)]
            for _ in range(FIRST_LEVEL):
                nodes = [child for node in nodes for child in branch(node, sketches)]
            for node in nodes:
                yield pd.DataFrame({"node": node.view(np.int64), "id": ids})

    def descend(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sketches, ids = read_sketches(part["sketch"]), part["id"].to_numpy()
            same = (sketches == read_sketches(part["leader_sketch"])).sum(axis=1)
            alike = same >= least_shared
            a, b = stars(ids[alike], part["leader"].to_numpy()[alike])
            yield pd.DataFrame({"node": None, "id": a, "leader": b, "same": 0, "children": None})
            children = branch(part["node"].to_numpy().view(np.uint64), sketches, LATER_BRANCHES)
            yield pd.DataFrame({"node": part["node"], "id": ids, "leader": None, "same": same, "children": list(np.stack(children, 1).view(np.int64))})

    def compare(members: DataFrame) -> DataFrame:
        dealt = members.repartition(partitions, "node").sortWithinPartitions("node", "id")
        return dealt.mapInPandas(alike_by_sketch(least_shared), "a long, b long").distinct()

    def compare_blocks(members: DataFrame) -> DataFrame:
        return compare(members.select(F.xxhash64("group", "block").alias("node"), "id", "sketch"))

    sketches = sets.select("id", "sketch")
    rows, level, found = sketches.mapInPandas(plant, "node long, id long").checkpoint(), FIRST_LEVEL, []
    while True:
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("id")).alias("leader")).filter("n > 1").checkpoint()
        small = rows.join(sizes.filter(F.col("n") <= NODE_SIZE).select("node"), "node").select("node", "id")
        large = sizes.filter(F.col("n") > NODE_SIZE).select("node", "leader")
        if level < DEEPEST and large.head(1):
            leaders = large.join(sketches.toDF("leader", "leader_sketch"), "leader")
            both = rows.join(leaders, "node").join(sketches, "id").mapInPandas(descend, "node long, id long, leader long, same int, children array<long>").checkpoint()
            found.append(both.filter("node is null").select(F.col("id").alias("a"), F.col("leader").alias("b")))
            members = both.filter("node is not null").withColumn("other", F.col("same") < least_shared)
            others = members.groupBy("node").agg(F.count_if("other").alias("others"), F.ceil(F.count(F.lit(1)) / NODE_SIZE).cast("int").alias("blocks"))
            members = members.join(others, "node")
            block = F.when(F.col("other"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
            few = members.filter((F.col("others") > 0) & (F.col("others") <= NODE_SIZE)).select("node", "id", F.explode(block).alias("block"))
            small = small.union(few.select(F.xxhash64("node", "block"), "id"))
        found.append(compare(small.join(sketches, "id").select("node", "id", "sketch")).checkpoint())
        if not large.head(1):
            break
        if level >= DEEPEST:
            members = rows.join(large.select("node"), "node").join(sketches, "id").withColumnRenamed("node", "group")
            found.append(links_in_blocks(members, NODE_SIZE, compare_blocks).checkpoint())
            break
        onward = members.filter((F.col("others") > NODE_SIZE) & (F.col("same") < CLOSE * TOKENS))
        rows, level = onward.select(F.explode("children").alias("node"), "id").checkpoint(), level + 1
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from the incidence matrix in slices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    column = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.cumsum(np.append(False, column[1:] != column[:-1])) if len(column) else column
    out = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        out += part @ part.T
    return out


def confirm_groups(percent: int):
    """Link members of a group whose full sets are similar enough: a star per cluster."""
    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(parts, ["group", "block"]):
            keys = part["group"].to_numpy() * 31 + part["block"].to_numpy()
            cuts = np.flatnonzero(np.append(True, (part["group"].to_numpy()[1:] != part["group"].to_numpy()[:-1]) | (keys[1:] != keys[:-1])))
            ids = part["id"].to_numpy()
            for start, end in zip(cuts, np.append(cuts[1:], len(ids))):
                if end - start < 2:
                    continue
                sets = [np.frombuffer(s, np.uint64) for s in part["shingles"].iloc[start:end]]
                sizes = np.array([len(s) for s in sets], np.float64)
                both = shared_shingles(sets)
                a, b = np.nonzero(np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1))
                labels = local_labels(end - start, a, b)
                joined = np.flatnonzero(labels != np.arange(end - start))
                yield pd.DataFrame({"a": ids[start:end][joined], "b": ids[start:end][labels[joined]]})

    return compare


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links among the members of each candidate group: ``id, group, shingles``."""
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(partitions, "group", "block").sortWithinPartitions("group", "block", "id")
        return rows.mapInPandas(confirm_groups(percent), "a long, b long")

    return links_in_blocks(members, BLOCK, compare)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, a row for every row of ``documents``.

    Documents are linked when their shingle sets overlap by at least ``percent`` of their union;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks that document.
    Null texts and texts without words have no shingles and no links. Rows that share an id are
    taken for one document that has all their links.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    plain = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def summarise(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in small_batches(parts):
            rows = []
            for body in part["text"].to_pylist():
                own = shingle_set(body, shingle_words, words)
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), minwise_sketch(own).tobytes()) if len(own) else (0, None, None))
            sizes, same, sketches = zip(*rows)
            columns = [part["id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "same", "sketch"])

    summary = plain.mapInArrow(summarise, "id long, n_shingles long, same binary, sketch binary").checkpoint()
    classes = summary.filter("n_shingles > 0").groupBy("same").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")).checkpoint()
    groups = connected_components(candidate_links(classes, percent / 100)).withColumnRenamed("component", "group").checkpoint()

    def full_sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in small_batches(parts):
            sets = [shingle_set(body, shingle_words, words).tobytes() for body in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["id"], part["group"], pa.array(sets, pa.binary())], ["id", "group", "shingles"])

    members = plain.join(groups, "id").mapInArrow(full_sets, "id long, group long, shingles binary")
    links = confirmed_links(members, percent)
    copies = summary.filter("n_shingles > 0").join(classes.select("same", F.col("id").alias("b")), "same").select(F.col("id").alias("a"), "b")
    components = connected_components(links.union(copies))
    return (
        summary.select("id", "n_shingles").join(components, "id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
