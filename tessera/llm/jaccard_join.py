"""Exact near-duplicate groups: documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

Candidates come from partitioning the universe of shingles.  Sets whose sizes fall in
the same band hash their shingles into the same number of segments.  Similar sets differ
in at most 2/7 of the larger one's shingles, so with more non-empty segments than that,
one segment must be equal in both: its content, as one hash, is the index key.  Where
sets are small, segments may also differ by one shingle, and the keys of all one-deletion
subsets are indexed too.  For each band the cheaper scheme that covers every pair is
chosen.  A set on which the random segments fall so unevenly that it is not covered is
noticed in the first scan, which is then repeated with other segments.  No pair is lost.

Copies are joined first, by set fingerprint.  A key's sets are not paired with each
other but with the least of them; sets that this leaves in different groups are paired
afterwards.  Every candidate pair is verified on the whole sets.

Defined results: NULL and blank texts have no shingles and stand alone; a text shorter
than a shingle is one shingle; rows that repeat a document are copies; a NULL id is left
out as a group's name if another id is there; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.words import byte_blocks, mix, shingle_hashes, word_hashes
from tessera.workspace import job_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Candidate tables up to this many rows are sent to every executor (16 bytes a row); larger ones are shuffled.
BROADCAST_ROWS = 1_000_000

#: Keys with more sets than this are crowded: only sets without enough other keys are paired there.
CROWD = 32
#: Each bit of a sketch is the parity of the shingles hashed to it, so two sketches differ in no more bits than the sets in shingles.
SKETCH_WORDS = 16

#: Sets above this size would fill their sketch; they also get counts of their shingles in so many buckets.
LARGE_SET = 900
BUCKETS = 2048

_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
_SET_COLUMNS = "doc_id long, version long, set long, n_shingles long, spare long, " + ", ".join(f"{c} long" for c in _SKETCH) + ", counts binary"


def max_difference(size: np.ndarray | int) -> np.ndarray | int:
    """Most shingles by which a set no larger than ``size`` can differ from one of ``size`` and be similar."""
    return 2 * size * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)


@cache
def allocation(band: int) -> tuple[int, bool]:
    """Segments for sets of ``2^band`` to ``2^(band+1)`` shingles, and whether one-deletion subsets are indexed.

    Exact segments cost fewer keys; they are used once enough of them are non-empty with
    seven standard deviations to spare.  Small sets take the one-deletion scheme.
    """
    if band < 2:
        return 1, False
    ends = np.array([1 << band, (2 << band) - 1])
    for segments in range(8, 2 << band, max(1, (1 << band) // 64)):
        empty = np.exp(-ends / segments)
        filled = segments * (1 - empty)
        spread = np.sqrt(segments * empty * np.maximum(1 - (1 + ends / segments) * empty, 0))
        if np.all(filled - 7 * spread > max_difference(ends) + 1) and ends[0] >= segments:
            return segments, False
    return 64, True


def document_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, and the document of each, in document order."""
    words, first = word_hashes(data, offsets)
    hashes, owner = shingle_hashes(words, first, SHINGLE_WORDS)
    _, once = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True)
    once = once[np.argsort(owner[once], kind="stable")]
    return hashes[once], owner[once]


def _by_owner(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    out = np.zeros(rows, np.uint64)
    if len(owner):
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        out[owner[heads]] = np.add.reduceat(values, heads)
    return out


def segment_keys(hashes: np.ndarray, owner: np.ndarray, band: int, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of sets at one band: ``(key, owner)``, and the differences each owner is covered for."""
    segments, deletions = allocation(band)
    segment = (mix(hashes + np.uint64(salt)) % np.uint64(segments)).astype(np.int64)
    group = owner * segments + segment
    order = np.argsort(group, kind="stable")
    group, values = group[order], mix(hashes[order] ^ np.uint64(0xA5A5A5A5))
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    if not len(heads):
        return np.zeros(0, np.uint64), heads, np.zeros(0, np.int64), heads
    sums, sizes = np.add.reduceat(values, heads), np.diff(np.concatenate([heads, [len(group)]]))
    name = lambda g: mix((g % segments).astype(np.uint64) + np.uint64((band + 1) << 40))
    keys, owners = [mix(sums + name(group[heads]))], [group[heads] // segments]
    weight = np.ones(len(heads), np.int64)
    if deletions:
        several = np.repeat(sizes, sizes) > 1
        keys.append(mix(np.repeat(sums, sizes)[several] - values[several] + name(group[several])))
        owners.append(group[several] // segments)
        weight += sizes > 1
    return np.concatenate(keys), np.concatenate(owners), owners[0], weight


def _bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1).astype(float))[1] - 1


def _scan(salt: int, want: str):
    """A pass over the texts that gives set fingerprints, index keys or whole shingle sets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low, high, data, offsets in byte_blocks(batch["text"]):
                hashes, owner = document_shingles(data, offsets)
                rows = high - low
                sizes = np.bincount(owner, minlength=rows)
                sets = mix(_by_owner(mix(hashes), owner, rows) + sizes.astype(np.uint64)).view(np.int64)
                if want == "shingles":
                    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(sets), pa.ListArray.from_arrays(pa.array(first), pa.array(hashes.view(np.int64)))], ["set", "shingles"])
                    continue
                bands = _bands(sizes)
                if want == "keys":
                    new = np.zeros(rows, bool)
                    for i, s in enumerate(sets.tolist()):
                        if sizes[i] and s not in seen:
                            seen.add(s)
                            new[i] = True
                    upper = 4 * sizes >= 3 * (2 << bands)
                    for band in np.unique(bands[new]).tolist():
                        for level, chosen in ((band, new & (bands == band)), (band + 1, new & (bands == band) & upper)):
                            part = chosen[owner]
                            keys, owners, _, _ = segment_keys(hashes[part], owner[part], level, salt)
                            if len(keys):
                                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sets[owners])], ["key", "set"])
                    continue
                covered = np.zeros(rows, np.int64)
                for band in np.unique(bands[sizes > 0]).tolist():
                    part = (bands == band)[owner]
                    _, _, owners, weight = segment_keys(hashes[part], owner[part], band, salt)
                    covered += np.bincount(owners, weight, rows).astype(np.int64)
                spare = np.where(sizes > 0, covered - max_difference(sizes) - 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], batch["version"][low:high], pa.array(sets, mask=sizes == 0), pa.array(sizes.astype(np.int64)), pa.array(spare), *_sketches(hashes, owner, rows), _bucket_counts(hashes, owner, sizes)],
                    ["doc_id", "version", "set", "n_shingles", "spare", *_SKETCH, "counts"],
                )

    return scan


def _sketches(hashes: np.ndarray, owner: np.ndarray, rows: int) -> list[pa.Array]:
    bit = np.uint64(1) << (hashes & np.uint64(63))
    word = (hashes >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else owner
    out = []
    for k in range(SKETCH_WORDS):
        parity = np.zeros(rows, np.uint64)
        if len(owner):
            parity[owner[heads]] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), heads)
        out.append(pa.array(parity.view(np.int64)))
    return out


def _bucket_counts(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> pa.Array:
    out: list[bytes | None] = [None] * len(sizes)
    first = np.concatenate([[0], np.cumsum(sizes)])
    for row in np.flatnonzero(sizes > LARGE_SET).tolist():
        buckets = (hashes[first[row] : first[row + 1]] % np.uint64(BUCKETS)).astype(np.int64)
        out[row] = np.minimum(np.bincount(buckets, minlength=BUCKETS), 255).astype(np.uint8).tobytes()
    return pa.array(out, pa.binary())


def _counts_apart(a: str, b: str) -> Column:
    """How far bucket counts differ, which is at most the number of shingles in only one of the sets."""

    @F.pandas_udf("long")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, BUCKETS).astype(np.int16) for s in (a, b))
        return pd.Series(np.abs(x - y).sum(axis=1, dtype=np.int64))

    return apart(a, b)


def _possible() -> Column:
    """Whether sizes and sketches allow sets ``a`` and ``b`` to be similar."""
    n_a, n_b = F.col("a_n_shingles"), F.col("b_n_shingles")
    apart = reduce(add, [F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in _SKETCH])
    return (100 * F.least(n_a, n_b) >= MIN_PERCENT * F.greatest(n_a, n_b)) & (
        (100 + MIN_PERCENT) * apart <= (100 - MIN_PERCENT) * (n_a + n_b)
    )


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for sending to every executor if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (columns ``a``, ``b``) whose whole sets are similar enough."""
    left = shingles.join(_small(pairs), F.col("set") == F.col("a")).select("a", "b", F.col("shingles").alias("x"))
    right = shingles.join(_small(pairs.select("b").distinct()), F.col("set") == F.col("b"), "left_semi").select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return left.join(right, "b").where(100 * both >= MIN_PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b")


def _grouped(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, version, n_shingles, component_id, root`` of every row.

    ``version`` is a hash of the text and ``root`` the group, which is NULL for blank texts.
    """
    path = job_dir(spark, "jaccard_join")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    salt = 0
    while True:
        sets = stored(texts.mapInArrow(_scan(salt, "sets"), _SET_COLUMNS), f"sets-{salt}")
        if not sets.where("spare < 0").limit(1).count():
            break
        salt += 1
    facts = ["n_shingles", "spare", *_SKETCH]
    named = stored(
        sets.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first_doc"), *[F.min(c).alias(c) for c in facts]), "named"
    )
    large = sets.where("counts IS NOT NULL").select("set", "n_shingles", "counts").dropDuplicates(["set"])

    # Sets that share a key, each with the least set of that key.
    by_key = Window.partitionBy("key").orderBy("set")
    keys = texts.mapInArrow(_scan(salt, "keys"), "key long, set long").repartition("key")
    shared = (
        keys.select("key", "set", F.first("set").over(by_key).alias("leader"), F.lead("set").over(by_key).alias("next"))
        # Of repeated rows the last one stays.
        .where("(next IS NULL OR next <> set) AND (set <> leader OR next IS NOT NULL)").drop("next")
    )
    shared = stored(shared, "shared")

    def side(name: str) -> DataFrame:
        return named.select(F.col("set").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in facts])

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of the pairs (columns ``a``, ``b``), compared as whole sets."""
        pairs = stored(pairs, f"possible-{name}")
        both_large = pairs.where("large")
        for x in ("a", "b"):
            both_large = both_large.join(large.select(F.col("set").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("counts").alias(f"counts_{x}")), x)
        near = both_large.where((100 + MIN_PERCENT) * _counts_apart("counts_a", "counts_b") <= (100 - MIN_PERCENT) * (F.col("n_a") + F.col("n_b")))
        pairs = stored(pairs.where("NOT large").select("a", "b").unionByName(near.select("a", "b")), f"pairs-{name}")
        either = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
        wanted = stored(either.join(named, "set").select(F.col("first_doc").alias("_id")), f"wanted-{name}")
        chosen = texts.join(_small(wanted), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        shingles = stored(chosen.mapInArrow(_scan(salt, "shingles"), "set long, shingles array<long>").dropDuplicates(["set"]), f"shingles-{name}")
        return stored(_verified(pairs, shingles), f"links-{name}")

    both_are_large = (F.least("a_n_shingles", "b_n_shingles") > LARGE_SET).alias("large")
    led = shared.where("set <> leader").select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    links = verified(led.join(side("a"), "a").join(side("b"), "b").where(_possible()).select("a", "b", both_are_large), "leaders")

    # Then the sets of a key that are still in different groups.
    roots = components(spark, links).withColumnRenamed("node", "set")
    placed = shared.where("set <> leader").join(roots, "set", "left").select("key", "set", F.coalesce("root", "set").alias("root"))
    by_root = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = by_root.groupBy("key").agg(
        F.sum("n").alias("members"), F.count(F.lit(1)).alias("roots"), F.max(F.struct("n", "root"))["root"].alias("main")
    ).where("roots > 1")
    mixed = mixed.select("key", "main", (F.col("members") > CROWD).alias("crowded"))
    open_keys = stored(placed.join(mixed, "key"), "open")
    # A set that has enough other keys is found by those, so its crowded keys need no pairs of it.
    tied = open_keys.groupBy("set").agg(F.count_if("crowded").alias("crowded_keys"))
    tied = named.join(tied, "set").withColumn("free", F.col("spare") >= 2 * F.col("crowded_keys")).select("set", "free", *facts)
    members = open_keys.join(tied, "set")
    renamed = lambda name: members.select(
        "key", "main", "crowded", *[F.col(c).alias(name if c == "set" else f"{name}_{c}") for c in ("set", "root", "free", *facts)]
    )
    larger_free = F.when(F.col("a_n_shingles") >= F.col("b_n_shingles"), F.col("a_free")).otherwise(F.col("b_free"))
    # Sets of a key's largest group are already linked, so only the others look for partners.
    others = renamed("a").where("a_root <> main")
    rest = (
        others.join(renamed("b").drop("main", "crowded"), "key")
        .where((F.col("a_root") != F.col("b_root")) & ((F.col("a") > F.col("b")) | (F.col("b_root") == F.col("main"))))
        .where(~(F.col("crowded") & larger_free) & _possible())
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), both_are_large).distinct()
    )
    links = links.unionByName(verified(rest, "others"))
    roots = components(spark, links).withColumnRenamed("node", "set")
    grouped = named.join(roots, "set", "left").select("set", "first_doc", F.coalesce("root", "set").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids = grouped.join(smallest, "root").select("set", "component_id", "root")
    return sets.join(ids, "set", "left").select("doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root")


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    return _grouped(spark, documents).select("doc_id", "n_shingles", "component_id")


def one_per_group(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, with the same columns, less all but one row of each near-duplicate group.

    The row that stays has the group's least id.  Rows are told apart by id and text, so
    different texts under one id are judged separately.
    """
    path = job_dir(spark, "one_per_group")
    by_id = Window.partitionBy("doc_id", F.coalesce("root", "version")).orderBy("version")
    rows = _grouped(spark, documents).select(
        "doc_id", "version", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("first"),
        F.row_number().over(by_id).alias("n"), (F.first("version").over(by_id) == F.col("version")).alias("least"),
    )
    extra = rows.where("NOT first OR n > 1").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), (F.col("first") & F.col("least")).alias("_repeated"))
    extra.distinct().write.parquet(path)
    extra = spark.read.parquet(path)
    same = documents["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_version"))
    # Of a row that is there several times, one stays.
    repeated = documents.join(extra.where("_repeated"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(extra, same, "left_anti").unionByName(repeated)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
