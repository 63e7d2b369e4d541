"""Find and remove passages of benchmark items in training documents.

The windows of words of all items form a set that is small enough to send to every task. Each
window of a document's words is looked up in it by hash, and a hit counts only if the words
themselves are equal. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, read_table

#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before letters are lower-cased: a word with what follows it, and what comes first.
WORD_AND_REST = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
BEFORE_WORDS = r"\A[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: The window set is sent to every task up to this number of windows (some 200 bytes each).
BROADCAST_WINDOWS = 500_000


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def words(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """Each distinct window of the items once: its words (``gram``), their number (``length``) and
    hash, and the ids of the items that hold it. An item of fewer words is one window."""
    split = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("own")).filter(F.size("own") > 0)
    length = F.least(F.size("own"), F.lit(size))
    windows = split.select("item", "own", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("own") - length + 1)).alias("at"))
    grams = windows.groupBy(F.slice("own", F.col("at"), F.col("length")).alias("gram")).agg(F.collect_set("item").alias("items"))
    return grams.select("gram", F.size("gram").alias("length"), F.xxhash64("gram").alias("hash"), "items")


def find_passages(
    documents: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document with the words that lie in a window of ``size`` consecutive words of an
    item: ``id``, ``n_words``, ``n_hit``, ``spans`` (first word, counted from 1, and number of
    words of each hit run) and the sorted ids of the ``items`` found.

    Null, empty and wordless texts have no words and no hits; such items have no windows, and
    items without an id are found but not listed. Rows that share an id stay separate rows.
    A document costs one shuffled row beside its hits, which are merged before the shuffle.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    grams = item_windows(items, size, item_key, item_text).checkpoint()
    lengths = sorted(row["length"] for row in grams.select("length").distinct().collect()) or [size]  # at most size rows
    if grams.count() <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    # Otherwise Spark joins by hash over the cluster.

    split = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), words(F.col(text)).alias("own")
    )
    last = F.greatest(F.size("own") - lengths[0] + 1, F.lit(1))
    every = split.select("*", F.explode(F.sequence(F.lit(1), last)).alias("at"))
    if len(lengths) == 1:
        every = every.withColumn("n", F.lit(lengths[0]))
    else:
        every = every.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("n"))
    fits = F.col("at") + F.col("n") <= F.size("own") + 1
    window = F.slice("own", F.col("at"), F.col("n"))
    # Where no window fits, a hash of the row keeps such rows apart if they are shuffled.
    scanned = every.withColumn("window_hash", F.when(fits, F.xxhash64(window)).otherwise(F.xxhash64("row")))
    met = scanned.join(grams, F.col("window_hash") == F.col("hash"), "left").withColumn("hit", F.coalesce(fits & (window == F.col("gram")), F.lit(False)))
    # A document's first window stays in any case, so that every document has a row.
    met = met.filter(F.col("hit") | ((F.col("at") == 1) & (F.col("n") == lengths[0])))
    found = met.groupBy("row", "id", F.size("own").alias("n_words")).agg(
        F.collect_set(F.when(F.col("hit"), F.struct("at", "n"))).alias("hits"), F.collect_set(F.when(F.col("hit"), F.col("items"))).alias("items")
    )
    return found.select(
        "id", F.col("n_words").cast("long").alias("n_words"), merge_spans(F.col("hits")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    ).select("id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("n_hit"), "spans", "items")


def merge_spans(hits: Column) -> Column:
    """Runs of words covered by at least one hit, in order. Only where a run starts or ends is
    looked at: a hit starts a run if no hit before it reaches its first word."""
    ordered = F.array_sort(hits)
    kind = "array<struct<at:int,n:int>>"

    def add(runs: Column, hit: Column) -> Column:
        last = F.element_at(runs, -1)
        joins = (F.size(runs) > 0) & (hit["at"] <= last["at"] + last["n"])
        reach = F.greatest(last["at"] + last["n"], hit["at"] + hit["n"]) - last["at"]
        longer = F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(F.struct(last["at"].alias("at"), reach.alias("n"))))
        return F.when(joins, longer).otherwise(F.concat(runs, F.array(F.struct(hit["at"].alias("at"), hit["n"].alias("n")))))

    return F.aggregate(ordered, F.array().cast(kind), add)


def remove_passages(
    documents: DataFrame, items: DataFrame, whole_documents: bool = False, size: int = 10, text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``documents`` without the words that :func:`find_passages` finds, each with the characters
    up to the next word, or without the documents that hold any."""
    digest = F.md5(text)  # what is found depends on the text alone
    found = find_passages(documents.select(digest.alias("_digest"), text), items, size, "_digest", text, item_key, item_text)
    hits = found.filter(F.col("n_hit") > 0).select(F.col("id").alias("_digest"), F.col("spans").alias("_spans")).dropDuplicates(["_digest"])
    keyed = documents.withColumn("_digest", digest)
    if whole_documents:
        return keyed.join(hits, "_digest", "left_anti").select(documents.columns)
    pieces = F.regexp_extract_all(text, F.lit(WORD_AND_REST), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i + 1 >= s["at"]) & (i + 1 < s["at"] + s["n"])))
    rest = F.concat(F.regexp_extract(text, BEFORE_WORDS, 0), F.array_join(kept, ""))
    joined = keyed.join(hits, "_digest", "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(rest)).select(documents.columns)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest of the items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
