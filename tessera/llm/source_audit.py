"""How far apart the vocabularies of a language's sources are, term by term and in total.

The index is built in a single pass.  Each task collects the postings of its documents,
block by block, until its memory budget is spent; it then writes them as a run sorted by
term and starts anew.  Every hash shard of terms merges the runs it receives, by Spark's
external sort, and adds up the frequencies of one term at a time.  Terms found in too few
documents of their language end there.

Sources are compared two at a time without pairing up their terms: a task reads all terms
of a shard for two blocks of sources, and sums how much each term moves a pair away from the
distance that two sources without it would have.

Terms are runs of letters, where every character beyond ASCII counts as one, with only A-Z
folded.  The smoothed share of a term is ``1 + floor(10^9 * (count + 5) / (N + 5 * V))`` for
``V`` terms kept in the language and ``N`` occurrences of them in the source; all sums are
integers, so results do not depend on how the data is split.

Defined results: NULL texts, languages and sources count as empty strings; repeated rows
count each time; a source without kept terms is compared too; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import byte_blocks, prefix_hashes, span_hashes, word_spans
from tessera.workspace import job_dir

MIN_DOCUMENTS = 30
SMOOTHING = 5
SHARE_SCALE = 1_000_000_000
TOP_TERMS = 50

#: Postings a task holds before it writes a run; each takes about 40 bytes.
RUN_POSTINGS = 1_500_000
#: Sources are compared in blocks of this many, over shards of about this many terms.
SOURCE_BLOCK = 128
SHARD_TERMS = 1_000

#: Each byte as the index reads it: letters lower-cased, all that separates terms as a space.
_FOLDED = np.full(256, ord(" "), np.uint8)
_FOLDED[128:] = np.arange(128, 256)
for _first in (ord("a"), ord("A")):
    _FOLDED[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)

_RUNS = "lang string, term string, source string, n long, docs long"


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places]))


def _add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each count by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], *[np.add.reduceat(c[order], heads) if len(keys) else c for c in counts]


class _Postings:
    """Term counts of one task by source, until they are written as a run."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.size = 0
        self.blocks: list[tuple[np.ndarray, ...]] = []
        self.terms: list[tuple[np.ndarray, pa.Array]] = []

    def add(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> None:
        """Count the terms of a block of documents, whose group numbers are given."""
        data = _FOLDED[data]
        starts, ends, first = word_spans(data, offsets)
        hashes, place, term = np.unique(
            span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True
        )
        owner = np.repeat(np.arange(len(groups)), np.diff(first))
        found, times = np.unique(owner * max(len(hashes), 1) + term, return_counts=True)
        document, term = np.divmod(found, max(len(hashes), 1))
        keys, n, docs = _add_up(groups[document] * max(len(hashes), 1) + term, times, np.ones(len(times), np.int64))
        group, term = np.divmod(keys, max(len(hashes), 1))
        self.blocks.append((hashes[term], group, n, docs))
        self.terms.append((hashes, _slices(data, starts[place], ends[place])))
        self.size += len(keys) + len(hashes)

    def run(self) -> Iterator[pa.RecordBatch]:
        """The postings sorted by term."""
        hashes, group, n, docs = (np.concatenate(x) for x in zip(*self.blocks))
        known, place = np.unique(np.concatenate([h for h, _ in self.terms]), return_index=True)
        terms = pa.concat_arrays([t for _, t in self.terms]).take(pa.array(place))
        self.clear()
        order = pc.sort_indices(terms).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        keys, n, docs = _add_up(rank[np.searchsorted(known, hashes)] * len(self.groups) + group, n, docs)
        term, group = np.divmod(keys, len(self.groups))
        langs, sources = (pa.array(names, pa.string()) for names in zip(*self.groups))
        for low in range(0, len(keys), 1 << 16):
            part = slice(low, low + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(group[part])), terms.take(pa.array(order[term[part]])).cast(pa.string()),
                    sources.take(pa.array(group[part])), pa.array(n[part]), pa.array(docs[part]),
                ],
                ["lang", "term", "source", "n", "docs"],
            )


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of postings, then one row with an empty term for each source met."""
    postings = _Postings()
    for batch in batches:
        names = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        groups = np.array([postings.groups.setdefault(name, len(postings.groups)) for name in names], np.int64)
        for low, high, data, offsets in byte_blocks(batch["text"]):
            postings.add(data, offsets, groups[low:high])
            if postings.size >= RUN_POSTINGS:
                yield from postings.run()
    if postings.blocks:
        yield from postings.run()
    if postings.groups:
        langs, sources = zip(*postings.groups)
        none = pa.array([0] * len(langs), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs), pa.array([""] * len(langs)), pa.array(sources), none, none], ["lang", "term", "source", "n", "docs"]
        )


def _heads(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Which rows of a sorted table differ from the row before in any of the columns."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    for name in columns:
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def _merged(least: int):
    """Frequencies of the terms in at least ``least`` documents of their language, from merged runs."""
    key = ["lang", "term"]

    def summed(rows: pa.Table) -> pa.Table:
        """One row for each term and source; neighbours of different runs are added up."""
        heads = np.flatnonzero(_heads(rows, [*key, "source"]))
        sums = {c: pa.array(np.add.reduceat(rows[c].to_numpy(), heads)) for c in ("n", "docs")}
        names = rows.select([*key, "source"]).take(pa.array(heads))
        return names.append_column("n", sums["n"]).append_column("docs", sums["docs"])

    def close(rows: pa.Table) -> pa.Table:
        """Complete terms: keep the common ones, with their number over all sources."""
        new = _heads(rows, key)
        heads, number = np.flatnonzero(new), np.cumsum(new) - 1
        docs, total = (np.add.reduceat(rows[c].to_numpy(), heads)[number] for c in ("docs", "n"))
        rows = rows.drop_columns("docs").append_column("total", pa.array(total)).append_column("heads", pa.array(new))
        keep = (docs >= least) | pc.equal(rows["term"], "").to_numpy()
        return rows.filter(pa.array(keep)).combine_chunks()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = summed(rows if waiting is None else pa.concat_tables([waiting, rows]))
            last = int(np.flatnonzero(_heads(rows, key))[-1])
            waiting = rows.slice(last)
            if last:
                yield from close(rows.slice(0, last)).to_batches()
        if waiting is not None:
            yield from close(waiting).to_batches()

    return merge


def term_frequencies(spark: SparkSession, documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, source, n, total, heads``: occurrences of each common term by source.

    ``total`` adds up the sources, and ``heads`` marks one row of each term.  An empty term
    stands for the source itself.
    """
    path = job_dir(spark, "term_frequencies")
    text = lambda c: F.coalesce(documents[c].cast("string"), F.lit("")).alias(c)
    (
        documents.select(text("lang"), text("source"), text("text")).mapInArrow(_sorted_runs, _RUNS)
        .repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
        .mapInArrow(_merged(min_documents), "lang string, term string, source string, n long, total long, heads boolean")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def _share(count: Column, occurrences: Column, terms: Column) -> Column:
    """The smoothed share, in whole billionths; any value if no terms are kept."""
    exact = lambda c: c.cast("decimal(20,0)")
    part = F.lit(SHARE_SCALE).cast("decimal(10,0)") * exact(count + SMOOTHING)
    return 1 + F.call_function("div", part, exact(F.greatest(occurrences + SMOOTHING * terms, F.lit(1))))


def _pair_sums(key: tuple, rows: pa.Table) -> pa.Table:
    """Of two blocks of sources, how far the terms of a shard move each pair from its distance without them."""
    base = rows.filter(pc.equal(rows["term"], ""))
    rows = rows.filter(pc.not_equal(rows["term"], ""))
    sources, blocks, absent = base["source"].to_pylist(), base["block"].to_numpy(), base["share"].to_numpy()
    columns = pc.index_in(rows["source"], pa.array(sources, pa.string())).to_numpy()
    terms = pc.rank(rows["term"], tiebreaker="dense").to_numpy().astype(np.int64) - 1 if len(rows) else np.zeros(0, np.int64)
    order = np.argsort(terms, kind="stable")
    terms, columns, shares = terms[order], columns[order], rows["share"].to_numpy()[order]
    gaps = np.abs(absent[:, None] - absent)
    sums = np.zeros_like(gaps)
    n_terms = int(terms[-1]) + 1 if len(terms) else 0
    for low in range(0, n_terms, 2048):
        high = min(low + 2048, n_terms)
        part = slice(*np.searchsorted(terms, [low, high]))
        table = np.repeat(absent[None], high - low, 0)
        table[terms[part] - low, columns[part]] = shares[part]
        for i in range(len(sources)):
            sums[i] += np.abs(table - table[:, i, None]).sum(0) - (high - low) * gaps[i]
    one, other = key[1].as_py(), key[2].as_py()
    left, right = np.nonzero((blocks[:, None] == one) & (blocks == other) & ~np.eye(len(blocks), dtype=bool))
    names = pa.array(sources, pa.string())
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(left), pa.string()), "source": names.take(pa.array(left)), "item": names.take(pa.array(right)),
        "gap": gaps[left, right], "moved": sums[left, right],
    })


def source_divergence(spark: SparkSession, documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances to other sources, and each source's own terms.

    Part ``pair`` sums the differences in share over all kept terms, for every other source
    of the language.  Part ``term`` lists the terms that stand out most against the language
    as a whole, at most ``TOP_TERMS``.
    """
    counts = term_frequencies(spark, documents, min_documents)
    langs = counts.groupBy("lang").agg(
        F.count_if(F.col("heads") & (F.col("term") != "")).alias("terms"), F.sum("n").alias("lang_n"),
        F.count_if(F.col("term") == "").alias("n_sources"),
    )
    in_order = Window.partitionBy("lang").orderBy("source")
    groups = (
        counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
        .withColumn("block", F.floor((F.row_number().over(in_order) - 1) / SOURCE_BLOCK).cast("int"))
        .join(langs, "lang")
    )
    path = job_dir(spark, "source_groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)

    rated = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "block", "terms", "n_sources",
        _share(F.col("n"), F.col("source_n"), F.col("terms")).alias("share"),
        _share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("lang_share"),
    )
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own_terms = (
        rated.where((F.col("term") != "") & (F.col("share") > F.col("lang_share")))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TOP_TERMS)
    )

    shards = F.ceil((F.col("terms") + 1) / SHARD_TERMS).cast("int")
    shard = F.when(F.col("term") == "", F.sequence(F.lit(0), shards - 1)).otherwise(F.array(F.pmod(F.xxhash64("term"), shards).cast("int")))
    blocks = F.sequence(F.lit(0), F.floor((F.col("n_sources") - 1) / SOURCE_BLOCK).cast("int"))
    met = F.flatten(F.transform(blocks, lambda b: F.array_distinct(F.array(F.struct(F.col("block").alias("one"), b.alias("other")), F.struct(b.alias("one"), F.col("block").alias("other"))))))
    moved = (
        rated.withColumn("shard", F.explode(shard)).select("*", F.inline(F.array_distinct(met)))
        .select("lang", "one", "other", "shard", "term", "source", "block", "share")
        .groupBy("lang", "one", "other", "shard")
        .applyInArrow(_pair_sums, "lang string, source string, item string, gap long, moved long")
    )
    pairs = (
        moved.groupBy("lang", "source", "item").agg(F.min("gap").alias("gap"), F.sum("moved").alias("moved"))
        .join(langs, "lang")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("terms") * F.col("gap") + F.col("moved")).alias("value"))
        .withColumn("rank", F.row_number().over(first))
    )
    return pairs.unionByName(own_terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of each language by the terms of all documents."""
    return source_divergence(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
