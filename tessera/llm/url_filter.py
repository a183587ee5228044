"""URL filter lists held as cascades of Bloom filters.

A filter list is a set of keys ``host + path prefix``.  The first filter of a cascade
encodes the listed keys; the second the corpus's unlisted keys that the first lets
through; the third the listed keys that the second lets through; and so on until no
key is misjudged.  Because the cascade is built against every key that occurs in the
corpus, it answers membership exactly, and judging a URL needs no join.

The filters are combined bit by bit in Spark.  What reaches the driver and is sent to
the executors is one bit set per level, at most ``MAX_BITS`` long; a longer list makes
the filters fuller and the cascade deeper, not wrong.

Defined results: a NULL URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed; repeated rows are judged alike; extra columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import job_dir

#: Rules as (host and path prefix, verdict); a rule covers the host's subdomains.
PATH_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Hosts known to serve spam; blocked, with their subdomains, where no rule applies.
SPAM_HOSTS = ("spam-farm.example.org", "spam-farm.example.com", "spam-farm.example.net")

BITS_PER_KEY = 10
PROBES = 5
MAX_BITS = 1 << 31


class Cascade(NamedTuple):
    """Bit sets of the levels, and whether a key that passes all of them is listed."""

    levels: list[np.ndarray]

    def contains(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Membership of keys given one hash per level."""
        passed = np.ones(len(hashes[0]) if hashes else 0, bool)
        listed = np.zeros(len(passed), bool)
        for level, (bits, h) in enumerate(zip(self.levels, hashes)):
            passed &= _passes(bits, h)
            listed[passed] = level % 2 == 0
        return listed


def level_hash(key: Column, level: int) -> Column:
    """Each level hashes keys afresh, so a collision in one is resolved in the next."""
    return F.xxhash64(F.lit(level), key)


def _positions(h: np.ndarray, n_bits: int) -> Iterable[np.ndarray]:
    h = h.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h + np.uint64(i) * step) % np.uint64(n_bits) for i in range(PROBES))


def _passes(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    found = np.ones(len(h), bool)
    for p in _positions(h, len(bits) * 8):
        found &= (bits[(p >> np.uint64(3)).astype(np.int64)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _bit_set(keys: DataFrame, level: int, n_keys: int) -> np.ndarray:
    """The level's filter: set bits are merged byte by byte in Spark."""
    n_bytes = min(MAX_BITS, max(64, n_keys * BITS_PER_KEY)) // 8

    @F.pandas_udf("array<long>")
    def probes(h: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack([p.astype(np.int64) for p in _positions(h.to_numpy(np.int64), n_bytes * 8)], axis=1)))

    rows = (
        keys.select(F.explode(probes(level_hash(F.col("key"), level))).alias("p"))
        .groupBy(F.shiftright("p", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(p & 7 as int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(n_bytes, np.uint8)
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint8)
    return bits


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade exact for every key of ``universe`` (columns ``key`` of distinct strings)."""
    marked = universe.join(F.broadcast(listed.withColumn("_in", F.lit(True))), "key", "left")
    sides = {True: marked.where("_in").select("key"), False: marked.where("_in IS NULL").select("key")}
    levels: list[np.ndarray] = []
    spark = universe.sparkSession
    while True:
        level = len(levels)
        todo = sides[level % 2 == 0]
        if level:
            path = job_dir(spark, "url_filter")
            todo.where(_member(Cascade(levels[-1:]), [F.array(level_hash(F.col("key"), level - 1))])[0]).write.parquet(path)
            todo = sides[level % 2 == 0] = spark.read.parquet(path)
        n = todo.count()
        if not n:
            return Cascade(levels)
        levels.append(_bit_set(todo, level, n))


def _member(cascade: Cascade, hashes: list[Column]) -> Column:
    """Membership of each element of a key array, given its hashes per level as arrays."""
    if not cascade.levels:
        return F.transform(hashes[0], lambda _: F.lit(False))
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(cascade)

    @F.pandas_udf("array<boolean>")
    def test(*columns: pd.Series) -> pd.Series:
        ends = np.cumsum([len(x) for x in columns[0]])
        flat = [np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in columns]
        return pd.Series(np.split(shared.value.contains(flat), ends[:-1]) if len(ends) else [])

    return test(*hashes)


def _hashed_keys(level: int) -> Column:
    return F.transform("keys", lambda key: level_hash(key, level))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key a list could hold for a URL, the longest first.

    Keys join the host or one of its parent domains to a path prefix of a listed length.
    """
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(parents, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    ordered = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), (F.instr(k, "/") * -1).alias("h"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(ordered, lambda x: x["key"]))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = PATH_RULES, spam_hosts: Iterable[str] = SPAM_HOSTS) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's URL."""
    spark = pages.sparkSession
    rules = dict(rules)
    lists = {
        "allow": [k for k, v in rules.items() if v == "allow"],
        "block": [k for k, v in rules.items() if v == "block"],
        "spam": list(spam_hosts),
    }
    lengths = sorted({len(k) - k.find("/") if "/" in k else 0 for k in rules} | {0})
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    stored = job_dir(spark, "url_filter")
    parsed.select(F.explode("keys").alias("key")).distinct().write.parquet(stored)
    universe = spark.read.parquet(stored)
    judged = parsed
    for name, keys in lists.items():
        cascade = build_cascade(universe, spark.createDataFrame([(k,) for k in keys], "key string"))
        hashes = [_hashed_keys(n) for n in range(max(1, len(cascade.levels)))]
        judged = judged.withColumn(f"in_{name}", _member(cascade, hashes))
    first = lambda name: F.coalesce(F.nullif(F.array_position(f"in_{name}", True), F.lit(0)), F.lit(1 << 30))
    judged = judged.withColumn("allow_at", first("allow")).withColumn("block_at", first("block"))
    at = F.least("allow_at", "block_at")
    return judged.select(
        "page_id", "host", "path",
        F.get("keys", (at - 1).cast("int")).alias("rule"),
        F.when(at == 1 << 30, F.when(F.array_contains("in_spam", True), "block").otherwise("allow"))
        .when(F.col("block_at") <= F.col("allow_at"), "block").otherwise("allow").alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every web page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
