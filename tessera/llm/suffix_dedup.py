"""Remove text that repeats earlier text: every byte inside a 100-byte string seen before.

Two equal 100-byte strings hold the same least-hashed 24-byte gram, their anchor.  Each
document is therefore cut into the runs of strings that share an anchor, about one run in
forty bytes, and only the runs are grouped, by anchor and by a hash of the run's text:

* A run whose whole text stands earlier is removed whole.
* Runs that have an anchor in common but differ in text may share some strings.  Their
  texts, one for each distinct run, are sorted as suffixes: multikey quicksort to
  ``SHALLOW_WORDS`` words of eight bytes, then blind tries, which compare each string with
  one of its group and branch only where the two first differ.

"Earlier" means a smaller document id, or the same document and an earlier start, and is
judged on the input, not on what is left.

Defined results: NULL texts are empty; texts under 100 bytes lose nothing; rows that repeat
a document id with the same text are one document and are cleaned alike; different texts
under one id are different documents, in an order that only depends on them; NULL ids come
first; an empty table gives an empty result; extra columns are ignored.  All distinct runs of one anchor are
sorted in one task; exact repeats of a run, however many, are settled before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.llm.words import byte_blocks, mix, prefix_hashes, span_hashes
from tessera.sources.tables import broadcast_small
from tessera.workspace import job_dir

LENGTH = 100
GRAM = 24
SHALLOW_WORDS = 2
#: Tables of spans up to this many rows are sent to every executor (under 64 MB); larger ones are shuffled.
BROADCAST_SPANS = 1_500_000
SORTED_RUNS = 20_000

_SLIDE = LENGTH - GRAM + 1
_WORDS = [*range(0, LENGTH - 8, 8), LENGTH - 8]


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(document, first start, last start, anchor hash, text hash)`` of the runs of a block of texts."""
    n = len(data)
    starts = np.zeros(n + 1, np.int64)
    long = offsets[1:] - offsets[:-1] >= LENGTH
    np.add.at(starts, offsets[:-1][long], 1)
    np.add.at(starts, offsets[1:][long] - LENGTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(starts[:-1]))
    if not len(valid):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hashes(data)
    at = np.arange(n - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    # Sliding minimum: the least of a window is that of two pieces, cut at a multiple of its width.
    bits = np.uint64(int(n).bit_length())
    places = (np.uint64(1) << bits) - np.uint64(1)
    padded = np.full(-(-(n + _SLIDE) // _SLIDE) * _SLIDE, ~np.uint64(0))
    padded[: len(grams)] = (grams & ~places) | at.astype(np.uint64)
    table = padded.reshape(-1, _SLIDE)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[valid], before[valid + _SLIDE - 1]) & places).astype(np.int64)
    owner = np.searchsorted(offsets, valid, "right") - 1
    heads = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    first, last = valid[heads], valid[np.concatenate([heads[1:] - 1, [len(valid) - 1]])]
    anchor, owner = anchor[heads], owner[heads]
    text = mix(span_hashes(sums, first, last + LENGTH) + (anchor - first).astype(np.uint64))
    return owner, first - offsets[owner], last - offsets[owner], grams[anchor], text


def equal_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A class number for each 100-byte string of ``data``, equal for equal strings."""
    eights = np.zeros(len(data), np.uint64)
    for k in range(8):
        eights[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    group = np.zeros(len(starts), np.int64)
    # Multikey quicksort: word by word, only strings that still tie go on.
    open_ = np.arange(len(starts))
    spare = 1
    for word in _WORDS[:SHALLOW_WORDS]:
        open_, spare = _split(group, open_, spare, eights[starts[open_] + word])
    # Blind tries: the branch a string takes depends only on where and how it first differs from its group's first.
    while len(open_):
        order = open_[np.argsort(group[open_], kind="stable")]
        heads = np.flatnonzero(np.concatenate([[True], group[order][1:] != group[order][:-1]]))
        model = np.repeat(order[heads], np.diff(np.concatenate([heads, [len(order)]])))
        branch = np.zeros(len(order), np.uint64)
        same = np.ones(len(order), bool)
        for depth, word in enumerate(_WORDS[SHALLOW_WORDS:]):
            rows = np.flatnonzero(same)
            own = eights[starts[order[rows]] + word]
            differs = own != eights[starts[model[rows]] + word]
            branch[rows[differs]] = mix(own[differs] + np.uint64(depth + 1)) | np.uint64(1)
            same[rows[differs]] = False
        _, spare = _split(group, order[~same], spare, branch[~same])
        _, counts = np.unique(group[order[~same]], return_counts=True)
        left = order[~same]
        sizes = np.repeat(counts, counts)
        open_ = left[np.argsort(group[left], kind="stable")][sizes > 1]
    return group


def _split(group: np.ndarray, rows: np.ndarray, spare: int, key: np.ndarray) -> tuple[np.ndarray, int]:
    """Give ``rows`` new groups by old group and key; returns the rows that share theirs, and the next free number."""
    if not len(rows):
        return rows, spare
    order = np.lexsort((key, group[rows]))
    old, key, rows = group[rows][order], key[order], rows[order]
    new = np.concatenate([[True], (old[1:] != old[:-1]) | (key[1:] != key[:-1])])
    number = np.cumsum(new) - 1
    group[rows] = spare + number
    return rows[np.bincount(number)[number] > 1], spare + int(number[-1]) + 1


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, _, data, offsets in byte_blocks(batch["text"]):
            owner, first, last, anchor, text = anchored_runs(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[c].take(pa.array(owner + low)) for c in ("id", "version")],
                    pa.array(first * 128 + last - first), pa.array(anchor.view(np.int64)), pa.array(text.view(np.int64)),
                ],
                ["id", "version", "run", "anchor", "body"],
            )


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd", 1)
    return pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())


def _bytes(text: pa.Scalar, size: pa.Scalar) -> bytes:
    """The bytes of a text, which is packed if it comes with its size."""
    return pa.decompress(text.as_buffer(), size.as_py(), "zstd", asbytes=True) if size.is_valid else text.as_py()


def _run_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted runs of each document."""
    for batch in batches:
        for doc, version, text, size, wanted in zip(*[batch[c] for c in ("id", "version", "text", "size", "wanted")]):
            data = _bytes(text, size)
            runs = wanted.values.field("run").to_numpy()
            texts = [data[r >> 7 : (r >> 7) + (r & 127) + LENGTH] for r in runs.tolist()]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(np.full(len(runs), c.as_py())) for c in (doc, version)], pa.array(runs), wanted.values.field("anchor"), pa.array(texts, pa.binary())],
                ["id", "version", "run", "anchor", "bytes"],
            )


def _shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that an earlier run with the same anchor holds too; the rows come ordered by anchor."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, versions, runs = (table[c].to_numpy() for c in ("id", "version", "run"))
        texts = table["bytes"].combine_chunks()
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        counts = (runs & 127) + 1
        base = np.concatenate([[0], np.cumsum(counts + LENGTH - 1)])[:-1]
        row = np.repeat(np.arange(len(runs)), counts)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        group = equal_strings(data, base[row] + shift)
        start = (runs >> 7)[row] + shift
        order = np.lexsort((start, versions[row], ids[row], group))
        seen = np.zeros(len(row), bool)
        same = group[order][1:] == group[order][:-1]
        # Repeated rows of one document are not earlier than each other.
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        least = np.repeat(order[heads], np.diff(np.concatenate([heads, [len(order)]])))
        one, other = row[order], row[least]
        seen[order] = (ids[one] != ids[other]) | (versions[one] != versions[other]) | (start[order] != start[least])
        hits = np.flatnonzero(seen)
        cut = np.concatenate([[True], (row[hits][1:] != row[hits][:-1]) | (hits[1:] != hits[:-1] + 1)]) if len(hits) else np.zeros(0, bool)
        first = hits[cut]
        last = hits[np.concatenate([np.flatnonzero(cut)[1:] - 1, [len(hits) - 1]])] if len(hits) else hits
        return pa.RecordBatch.from_arrays([pa.array(ids[row[first]]), pa.array(versions[row[first]]), pa.array(start[first]), pa.array(start[last] + LENGTH)], ["id", "version", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORTED_RUNS:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if end:
                yield compare(table.slice(0, end))
                held = table.slice(end).to_batches()
    if held:
        yield compare(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans and cut them from its bytes."""
    for batch in batches:
        out = []
        for text, size, spans in zip(batch["text"], batch["size"], batch["spans"]):
            data = _bytes(text, size)
            kept, done, removed, merged = [], 0, 0, 0
            if spans.is_valid:
                starts, ends = spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.concatenate([[True], starts[1:] > ends[:-1]])
                heads = np.flatnonzero(new)
                for a, b in zip(starts[heads].tolist(), ends[np.concatenate([heads[1:] - 1, [len(ends) - 1]])].tolist()):
                    kept.append(data[done:a])
                    done, removed, merged = b, removed + b - a, merged + 1
            kept.append(data[done:])
            rest = b"".join(kept)
            out.append((len(data), removed, merged, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def _joined(texts: DataFrame, spans: DataFrame, rows: int, how: str) -> DataFrame:
    """Texts as bytes, with their spans.  Texts that have to be shuffled are packed, as a shuffle keeps them on disk."""
    if rows <= BROADCAST_SPANS:
        return texts.withColumns({"text": F.col("text").cast("binary"), "size": F.lit(None).cast("int")}).join(F.broadcast(spans), ["id", "version"], how)
    return texts.withColumns({"text": _packed("text"), "size": F.octet_length("text")}).join(spans, ["id", "version"], how)


def remove_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document; ``kept`` holds the remaining bytes."""
    path = job_dir(spark, "suffix_dedup")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Texts are told apart by a hash only under an id that has several, since a hash in every run takes much disk.
    text_hash = F.xxhash64("text")
    several = texts.groupBy("id").agg(F.min(text_hash).alias("least"), F.max(text_hash).alias("greatest")).where("least < greatest")
    several = stored(several.select("id", F.lit(True).alias("several")), "several")
    texts = texts.join(broadcast_small(several), "id", "left").withColumn("version", F.when(F.col("several"), text_hash).otherwise(0)).drop("several")
    runs = texts.select("id", "version", "text").mapInArrow(_run_rows, "id long, version long, run long, anchor long, body long").repartition("anchor")
    by_text = Window.partitionBy("anchor").orderBy("body", "id", "version", "run")
    group = Window.partitionBy("anchor")
    # A repeated row brings its runs again; they are not earlier than themselves.
    same_run = F.struct("body", "id", "version", "run")
    again = F.lag(same_run).over(by_text).eqNullSafe(same_run)
    marked = runs.withColumn("again", again).where("NOT again").drop("again").select(
        "*",
        F.coalesce(F.lag("body").over(by_text) == F.col("body"), F.lit(False)).alias("repeats"),
        (F.min("body").over(group) != F.max("body").over(group)).alias("mixed"),
    ).where("repeats OR mixed")
    marked = stored(marked.select("id", "version", "run", F.when(~F.col("repeats"), F.col("anchor")).alias("anchor")), "runs")
    whole = marked.where("anchor IS NULL").select("id", "version", F.shiftright("run", 7).alias("start"), (F.shiftright("run", 7) + F.col("run").bitwiseAND(F.lit(127)) + LENGTH).alias("end"))

    unsure = marked.where("anchor IS NOT NULL")
    wanted = unsure.groupBy("id", "version").agg(F.collect_list(F.struct("run", "anchor")).alias("wanted"))
    found = _joined(texts.select("id", "version", "text"), wanted, unsure.count(), "inner")
    pieces = found.mapInArrow(_run_texts, "id long, version long, run long, anchor long, bytes binary").repartition("anchor").sortWithinPartitions("anchor")
    partly = stored(pieces.mapInArrow(_shared_strings, "id long, version long, start long, end long"), "strings")

    spans = whole.unionByName(partly)
    per_document = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _joined(texts, per_document, marked.count() + partly.count(), "left").select("doc_id", "text", "size", "spans").mapInArrow(
        _cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
