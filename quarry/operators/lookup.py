"""Lookups against side tables: longest-prefix matching, per-partition service calls and
host-based bucketing."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import java_string_hash
from quarry.functions.url import url_host


def longest_prefix_match(
    keys: DataFrame,
    key: str,
    prefixes: DataFrame,
    prefix: str = "prefix",
    value: str = "country",
) -> DataFrame:
    """Attach to each row of ``keys`` (which holds every key once) the ``value`` of the
    longest ``prefix`` its key starts with (exact, case-sensitive), or NULL.

    Each key is expanded into its own prefixes, the empty one included, up to the longest prefix length in the table
    and equi-joined, so the cost is (keys x longest prefix) instead of keys x prefixes. The
    expansion stays in the key's partition, so picking the longest match needs no shuffle.
    """
    table = prefixes.select(F.col(prefix).alias("_prefix"), F.col(value).alias("_value")).distinct()
    longest = table.agg(F.max(F.length("_prefix"))).scalar()
    k = F.col(key)
    upto = F.least(F.length(k), F.coalesce(longest, F.lit(0)))
    lengths = F.when(upto >= 0, F.sequence(F.lit(0), upto)).otherwise(F.array().cast("array<int>"))
    candidates = keys.select("*", F.explode_outer(lengths).alias("_len")).withColumn(
        "_prefix", F.substring(k, F.lit(1), F.col("_len"))
    )
    matched = candidates.join(table, "_prefix", "left")
    found = F.col("_value").isNotNull()
    others = [c for c in keys.columns if c != key]
    return matched.groupBy(key).agg(
        *[F.first(c).alias(c) for c in others],
        F.max_by(F.when(found, F.col("_value")), F.when(found, F.col("_len"))).alias(value),
    )


def prefix_totals(
    counts: DataFrame,
    prefixes: DataFrame,
    key: str = "sign",
    amount: str = "contacts",
    prefix: str = "prefix",
    value: str = "country",
) -> DataFrame:
    """Total ``amount`` per matched ``value`` (NULL for keys that match no prefix).

    Rows are first summed per distinct key, so a key repeated on many rows is matched once.
    """
    per_key = counts.groupBy(key).agg(F.sum(amount).alias("_total"))
    matched = longest_prefix_match(per_key, key, prefixes, prefix, value)
    return matched.groupBy(value).agg(F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias(f"total_{amount}"))


Client = Callable[[str], "str | None"]


def _answers(client: Client, keys: Iterable[str], in_flight: int, pool: ThreadPoolExecutor) -> Iterator["str | None"]:
    """The client's answers in the order of the keys, with up to ``in_flight`` open requests."""
    waiting: deque[Future] = deque()
    for key in keys:
        if len(waiting) == in_flight:
            yield waiting.popleft().result()
        waiting.append(pool.submit(client, key))
    while waiting:
        yield waiting.popleft().result()


def enrich_per_partition(
    df: DataFrame,
    key: str,
    client_factory: Callable[[], Client],
    answer: str = "answer",
    clients: int | None = None,
    in_flight: int = 8,
) -> DataFrame:
    """Look up each distinct ``key`` in an outside service, keeping answered keys.

    The keys are spread over ``clients`` partitions (by default the session's number of shuffle
    partitions). ``client_factory`` runs once in each of them, inside the task, so connections
    are opened near the data and never shipped. The client is called once per key, from
    several threads: up to ``in_flight`` requests of a client are open at a time, so waiting
    for one answer does not hold up the next request. A failed request fails the task, and
    Spark's retry asks again for that partition's keys.
    """

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                out = pd.DataFrame({key: batch[key], answer: list(_answers(client, batch[key], in_flight, pool))})
                yield out[out[answer].notna()]

    clients = clients or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).distinct().repartition(clients, key)
    return keys.mapInPandas(lookup, f"{key} string, {answer} string")


_CALL_SIGN = re.compile(r"^([A-Z0-9]{1,3}[0-9][A-Z0-9]{0,4})(/(P|M|MM|AM|QRP|[0-9]))?$")


class CallSignNormaliser:
    """Offline contact-log client: the canonical base call sign (upper case, padding and
    portable or maritime suffixes removed) or None when the text is not a call sign."""

    def __call__(self, sign: str | None) -> str | None:
        if sign is None:
            return None
        m = _CALL_SIGN.match(sign.strip().upper())
        return m.group(1) if m else None


def host_bucket(host: Column, buckets: int) -> Column:
    """Java string hash of the host mod ``buckets``, made non-negative; NULL without a host."""
    return F.pmod(java_string_hash(host), F.lit(buckets)).cast("int")


def host_buckets(df: DataFrame, url: str, buckets: int) -> DataFrame:
    """Add ``host`` and ``bucket`` (see :func:`host_bucket`) and place every bucket in its own partition.

    Rows without a host go to one extra partition, so each host lives in exactly one
    partition, ready for per-host processing with ``mapInPandas`` or ``foreachPartition``.
    """
    host = url_host(F.col(url))
    with_host = df.withColumn("host", host).withColumn("bucket", host_bucket(F.col("host"), buckets))
    return with_host.repartitionById(buckets + 1, F.coalesce(F.col("bucket"), F.lit(buckets)))
