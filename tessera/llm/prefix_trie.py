"""The trie of first turns that conversations share, with what sharing them saves.

A node is a distinct sequence of first turns.  Every prefix of a conversation has a 128-bit
digest that continues the one before it, so the texts themselves never leave their task.

A count-min sketch of all digests screens them: an estimate of one proves that no other
conversation has this prefix, nor any longer one.  What follows such a prefix is a chain of
nodes with a single member, which its own task emits.  Only the prefixes up to there are
shuffled and grouped exactly.  The sketch has a fixed size; when it fills up, more prefixes
are grouped and the result stays the same.

Sums over subtrees need no walk through the tree.  Each node belongs to its smallest member,
and the nodes of one conversation are its longest prefixes, from some depth on.  A
conversation can therefore tell how many nodes, leaves and saved bytes it adds below each of
its own prefixes, and one grouping adds these up, however deep the trie is.

Defined results: conversations without turns, or with NULL for them, are members of the root
alone; a NULL role or text counts as empty; rows that repeat an id are members of their own;
a NULL id is the smallest one and is left out of the hashed ids; without rows there is no
node; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.workspace import job_dir

#: Counters per hash of the sketch, a power of two; the sketch takes this many bytes twice per task.
WIDTH = 1 << 24
PAGE = 1 << 12
#: Conversation ids are joined in pieces of this many before a node's ids are hashed in order.
IDS_PER_PIECE = 1 << 12

_NO_IDS = hashlib.sha256().hexdigest()


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate(rows))


def _prefix_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each prefix from the empty one on, and the bytes of text before its last turn."""
    for batch in batches:
        if not batch.num_rows:
            continue
        digests, before = [], []
        for turns, sizes in zip(batch["turns"].to_pylist(), batch["sizes"].to_pylist()):
            prefix = bytes(16)
            chain = [prefix]
            for turn in turns:
                prefix = hashlib.blake2b(prefix + turn, digest_size=16).digest()
                chain.append(prefix)
            digests.append(np.frombuffer(b"".join(chain), np.int64).reshape(-1, 2))
            before.append(np.cumsum([0, 0, *sizes]))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], _lists([d[:, 0] for d in digests]), _lists([d[:, 1] for d in digests]), _lists(before)],
            ["conv_id", "high", "low", "before"],
        )


def _cells(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The counter of each prefix in either half of the sketch."""
    return [batch[half].flatten().to_numpy() % width + i * width for i, half in enumerate(("high", "low"))]


def _count_prefixes(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for half in _cells(batch, width):
                cells, times = np.unique(half, return_counts=True)
                counts[cells] = np.minimum(counts[cells] + np.minimum(times, 2), 2)
        pages = counts.reshape(-1, min(PAGE, width))
        used = np.flatnonzero(pages.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pages[i].tobytes() for i in used], pa.binary())], ["page", "counts"])

    return count


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each page; a bit is set where they exceed one."""
    pages: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, counts in zip(batch["page"].to_pylist(), batch["counts"].to_pylist()):
            counts = np.frombuffer(counts, np.uint8)
            pages[page] = np.minimum(pages[page] + counts, 2) if page in pages else counts
    bits = [np.packbits(counts > 1).tobytes() for counts in pages.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(pages), pa.int64()), pa.array(bits, pa.binary())], ["page", "crowded"])


def _crowded(paths: DataFrame, width: int) -> np.ndarray:
    """The sketch, as one bit per counter that exceeds one."""
    pages = (
        paths.select("high", "low").mapInArrow(_count_prefixes(width), "page long, counts binary")
        .repartition("page").mapInArrow(_merge_counts, "page long, crowded binary")
    )
    size = min(PAGE, width) // 8
    crowded = np.zeros(2 * width // 8, np.uint8)
    for page, bits in pages.collect():
        crowded[page * size : (page + 1) * size] = np.frombuffer(bits, np.uint8)
    return crowded


def _find_singletons(sketch, width: int) -> Callable:
    """Add ``alone``: the depth from which a conversation is proven to be alone, or its last one."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.logical_and(*[(sketch.value[cells >> 3] >> (7 - (cells & 7))) & 1 for cells in _cells(batch, width)])
            ends = np.cumsum(batch["high"].value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            single = np.append(np.flatnonzero(~shared), len(shared))
            alone = np.minimum(single[np.searchsorted(single, starts)], ends - 1) - starts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone.astype(np.int32))], [*batch.schema.names, "alone"])

    return screen


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its pieces of joined ids, which arrive in order."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["high", "low", "ends_sha256"])

    for batch in batches:
        for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield finished()
            node, digest = (high, low), hashlib.sha256(ids.encode())
    if node is not None:
        yield finished()


def _ends(prefixes: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each node."""
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (
        prefixes.where((F.col("depth") == F.col("n_turns")) & F.col("conv_id").isNotNull())
        .groupBy("high", "low", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
        .repartition("high", "low").sortWithinPartitions("high", "low", "piece")
        .mapInArrow(_hash_ids, "high long, low long, ends_sha256 string")
    )


def _shared_nodes(prefixes: DataFrame, path: str) -> DataFrame:
    """Exact nodes from one row per conversation and prefix."""
    # Stored, so that the join reads both sides as they are and can split a prefix that many share.
    prefixes.groupBy("high", "low").agg(F.min("member").alias("owner"), F.max("n_turns").alias("longest")).write.parquet(path)
    owners = prefixes.sparkSession.read.parquet(path)
    whole = Window.partitionBy("member")
    owned = F.col("owner").eqNullSafe(F.col("member"))
    childless = owned & (F.col("depth") == F.col("n_turns")) & (F.col("longest") == F.col("n_turns"))
    rows = prefixes.join(owners, ["high", "low"]).select(
        "*",
        F.coalesce(F.min(F.when(owned, F.col("depth"))).over(whole), F.col("n_turns") + 1).alias("own_from"),
        F.coalesce(F.min(F.when(owned, F.col("before"))).over(whole), F.col("total")).alias("own_before"),
        F.max(F.when(~owned, F.struct("depth", "owner.conv_id"))).over(whole)["conv_id"].alias("above"),
        F.max((F.col("alone") < F.col("n_turns")) | childless).over(whole).cast("long").alias("leaf"),
    )
    depth = F.col("depth")
    parent = F.when(depth > F.col("own_from"), F.col("conv_id")).otherwise(F.col("above"))
    return rows.groupBy("high", "low").agg(
        F.min("member")["conv_id"].alias("conv_id"),
        F.min("depth").cast("long").alias("depth"),
        F.min(F.struct("member", parent.alias("parent")))["parent"].alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if((depth + 1 >= F.col("own_from")) & (depth < F.col("n_turns"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(depth < F.col("own_from"), F.col("own_before") - F.col("before")).otherwise(0)).alias("saved_tokens"),
    )


def prefix_trie(spark: SparkSession, conversations: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per node, from ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent;
    ``saved_tokens`` counts the bytes of text that a cache of shared prefixes spares in the
    node's subtree, and ``ends_sha256`` hashes the ids of the members that end there.
    """
    path = job_dir(spark, "prefix_trie")
    turns = F.coalesce("turns", F.slice("turns", 1, 0), F.array().cast(conversations.schema["turns"].dataType))
    role, text = lambda t: F.coalesce(t.role, F.lit("")), lambda t: F.coalesce(t.text, F.lit(""))
    conversations.select(
        F.col("conv_id").cast("long"),
        F.transform(turns, lambda t: F.unhex(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256))).alias("turns"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    ).mapInArrow(
        _prefix_digests, "conv_id long, high array<long>, low array<long>, before array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/paths")
    paths = spark.read.parquet(f"{path}/paths")
    sketch = spark.sparkContext.broadcast(_crowded(paths, width))
    paths.mapInArrow(_find_singletons(sketch, width), f"{_columns(paths)}, alone int").write.parquet(f"{path}/screened")
    screened = spark.read.parquet(f"{path}/screened").withColumn("n_turns", F.size("high") - 1)

    at = lambda name, d: F.get(F.col(name), d).alias(name)
    prefix = lambda d: F.struct(d.alias("depth"), at("high", d), at("low", d), at("before", d))
    prefixes = screened.select(
        "conv_id", "n_turns", "alone", F.struct("conv_id", "row").alias("member"), F.element_at("before", -1).alias("total"),
        F.inline(F.transform(F.sequence(F.lit(0), F.col("alone")), prefix)),
    )
    nodes = _shared_nodes(prefixes, f"{path}/owners").join(_ends(prefixes), ["high", "low"], "left").drop("high", "low")
    tails = screened.where(F.col("alone") < F.col("n_turns")).select(
        "conv_id", "n_turns", F.explode(F.sequence(F.col("alone") + 1, F.col("n_turns"))).alias("depth")
    )
    last = F.col("depth") == F.col("n_turns")
    one = F.lit(1).cast("long")
    chains = tails.select(
        "conv_id", F.col("depth").cast("long"), F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(last, 0).otherwise(one).alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"),
    )
    return nodes.unionByName(chains).fillna(_NO_IDS, ["ends_sha256"])


def _columns(table: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
