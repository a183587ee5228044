"""Mix text sources to target weights by drawing fixed-length token blocks.

The words of each source are laid end to end and cut into blocks of equal length.
Every output shard gets a multinomial share of each source's slots; a slot's running
number within its source is mapped by a pseudorandom permutation to a block, and the
blocks are then joined by index.  Each pass over a source uses every full block once,
so no document is repeated more often than the number of passes.

Running word offsets are summed within hashed buckets of a source first and over the
buckets second, so a source that holds most of the rows still spreads over tasks.
Everything is a hash of ids, texts, indexes and the seed: reruns draw the same mix,
however the documents are split into partitions.

Defined results: documents without words take no part (target share but zero words
taken); a NULL source is a source of its own, ordered last; an empty table gives an
empty mix; rows that repeat a document are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import mix, split_words
from tessera.workspace import job_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 512
SHARDS = 64
BUCKETS = 1024
#: Slots are numbered in ranges of this length, which spread over tasks.
SLOT_RANGE = 65_536


def document_sizes(documents: DataFrame, *others: str) -> DataFrame:
    """Words of every document, and ``others`` of its columns.

    ``place`` orders the documents by content.  ``row`` tells apart rows that repeat a
    document; another scan may number them differently, so it is only used once stored.
    """
    return documents.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.size(split_words(F.col("text"))).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("doc_id", "source", "text").alias("place"),
        *others,
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source.

    Sources in code-point order take the weights in turn.  A source is capped where
    its weight asks for more than ``max_repeats`` times its words.  With sources
    ordered by cap per unit of weight, the capped ones come first, so the common
    level of the others follows from running sums, without repeated resharing.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ).withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
    cap = F.col("source_size") * float(max_repeats)
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    levels = ranked.withColumn(
        "level",
        (F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    ).withColumn("capped", cap <= F.col("weight") * F.col("level"))
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), "source_no", "level")))
    return levels.withColumn("shared", level.over(all_rows)["level"]).select(
        "source", "source_no", "source_size", "weight",
        F.when(F.col("capped"), cap).otherwise(F.col("weight") * F.col("shared")).alias("target"),
    )


def _shares(seed: int, shards: int):
    @F.pandas_udf("array<long>")
    def draw(source: pd.Series, slots: pd.Series) -> pd.Series:
        even = np.full(shards, 1 / shards)
        return pd.Series(
            [np.random.default_rng([seed, int(s)]).multinomial(int(n), even) for s, n in zip(source, slots)]
        )

    return draw


def _permuted(seed: int):
    @F.pandas_udf("long")
    def permute(source: pd.Series, turn: pd.Series, index: pd.Series, size: pd.Series) -> pd.Series:
        """A bijection of ``[0, size)`` for each source and turn: a Feistel network walked until it lands inside."""
        n = size.to_numpy(np.int64)
        half = np.uint64(1) * np.ceil(np.log2(np.maximum(n, 2)) / 2 + 1e-9).astype(np.uint64)
        low = (np.uint64(1) << half) - np.uint64(1)
        key = mix(source.to_numpy().astype(np.uint64) * np.uint64(1_000_003) + turn.to_numpy().astype(np.uint64) + np.uint64(seed))
        x = index.to_numpy().astype(np.uint64)
        todo = np.arange(len(x))
        while len(todo):
            left, right = x[todo] >> half[todo], x[todo] & low[todo]
            for step in range(4):
                left, right = right, left ^ (mix(right + key[todo] + np.uint64(step)) & low[todo])
            x[todo] = (left << half[todo]) | right
            todo = todo[x[todo] >= n[todo].astype(np.uint64)]
        return pd.Series(x.astype(np.int64))

    return permute


def drawn_slots(
    targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 17
) -> DataFrame:
    """One row per block drawn: ``shard, slot, source_no, block, words`` (the last draw of a source may be cut)."""
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    plan = (
        targets.where((size > 0) & (wanted > 0))
        .select("source_no", size, wanted.alias("wanted"), F.ceil(size / block_words).alias("blocks"))
        .withColumn("turns", F.floor(F.col("wanted") / size))
        .withColumn("rest", F.col("wanted") - F.col("turns") * size)
        .withColumn("slots", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .repartition("source_no")
    )
    shares = plan.select("*", F.posexplode(_shares(seed, shards)("source_no", "slots")).alias("shard", "n"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        shares.withColumn("from", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .where("n > 0")
        .withColumn("last", F.col("from") + F.col("n") - 1)
        .select("*", F.explode(F.sequence("from", "last", F.lit(SLOT_RANGE).cast("long"))).alias("first"))
        .repartition("source_no", "first")
        .select("*", F.explode(F.sequence("first", F.least("last", F.col("first") + SLOT_RANGE - 1))).alias("slot"))
        .withColumn("turn", F.floor(F.col("slot") / F.col("blocks")))
        .withColumn("index", F.col("slot") % F.col("blocks"))
    )
    # The short last block of a source comes last in every turn, so earlier slots are all full.
    full = F.col("blocks") - 1
    inside = F.col("index") < full
    block = F.when(inside, _permuted(seed)("source_no", "turn", F.least("index", F.greatest(full - 1, F.lit(0))), F.greatest(full, F.lit(1)))).otherwise(full)
    left = F.when(F.col("turn") < F.col("turns"), F.lit(block_words)).otherwise(F.col("rest") - F.col("index") * block_words)
    return numbered.select(
        "shard", "slot", "source_no", block.alias("block"), F.least(left, F.lit(block_words)).cast("long").alias("words")
    )


def document_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which document each block holds.

    ``low`` and ``high`` are word positions in the block, ``skip`` the words of the
    document that stand in earlier blocks.
    """
    docs = (
        sizes.where("size > 0")
        .join(F.broadcast(targets.select(F.col("source").alias("_source"), "source_no")), F.col("source").eqNullSafe(F.col("_source")))
        .select("row", "place", "doc_id", "source_no", "size", F.pmod("place", F.lit(BUCKETS)).alias("bucket"))
    )
    before_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        docs.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
        .select("source_no", "bucket", F.coalesce(F.sum("n").over(before_bucket), F.lit(0)).alias("base"))
    )
    before = Window.partitionBy("source_no", "bucket").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0))).join(buckets, ["source_no", "bucket"])
    start, block = F.col("ahead") + F.col("base"), F.col("block")
    return (
        placed.select("row", "doc_id", "source_no", "size", start.alias("start"))
        .select("*", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
        .select(
            "row", "doc_id", "source_no", "block",
            F.greatest(F.col("start") - block * block_words, F.lit(0)).alias("low"),
            F.least(F.col("start") + F.col("size") - block * block_words, F.lit(block_words)).alias("high"),
            F.greatest(block * block_words - F.col("start"), F.lit(0)).alias("skip"),
        )
    )


def stored_sizes(spark: SparkSession, documents: DataFrame, *others: str) -> DataFrame:
    """The document sizes as a written table, so that rows are numbered and texts are split only once."""
    path = job_dir(spark, "mixing")
    document_sizes(documents, *others).write.parquet(path)
    return spark.read.parquet(path)


def words_taken(spark: SparkSession, documents: DataFrame, seed: int = 17) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sizes = stored_sizes(spark, documents)
    targets = source_targets(sizes)
    drawn = drawn_slots(targets, seed=seed).groupBy("source_no", "block").agg(F.collect_list("words").alias("cuts"))
    overlap = F.aggregate(
        "cuts", F.lit(0).cast("long"),
        lambda total, cut: total + F.greatest(F.least("high", cut) - F.col("low"), F.lit(0)),
    )
    taken = (
        document_pieces(sizes, targets).join(drawn, ["source_no", "block"])
        .groupBy("row").agg(F.sum(overlap).alias("taken"))
    )
    return (
        sizes.join(taken, "row", "left")
        .join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def mixed_text(spark: SparkSession, documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: ``shard, slot, part, doc_id, source, text``, ordered within a shard by slot and part.

    Each row is one document's share of a drawn block, with its original spacing.
    """
    whole = stored_sizes(spark, documents, "text")
    sizes = whole.drop("text")
    targets = source_targets(sizes)
    chosen = (
        document_pieces(sizes, targets).join(drawn_slots(targets, seed=seed), ["source_no", "block"])
        .withColumn("n", F.least("high", "words") - F.col("low")).where("n > 0")
        .groupBy("row").agg(F.collect_list(F.struct("shard", "slot", F.col("low").alias("part"), "skip", "n")).alias("uses"))
    )
    # Split before each word, so that joining the parts gives back the text between two words.
    parts = F.split(F.ltrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), r"(?<=[ \t-\r])(?=[^ \t-\r])")
    return (
        whole.select("row", "doc_id", "source", "text").join(chosen, "row").withColumn("_parts", parts)
        .select("doc_id", "source", F.explode(F.transform("uses", lambda u: F.struct(
            u["shard"], u["slot"], u["part"],
            F.array_join(F.slice("_parts", (u["skip"] + 1).cast("int"), u["n"].cast("int")), "").alias("text"),
        ))).alias("use"))
        .select(F.col("use.shard"), F.col("use.slot"), F.col("use.part"), "doc_id", "source", F.col("use.text"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document contributes to a mix of all sources at the default weights."""
    return words_taken(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
