"""Find benchmark items in training text, also when they are reworded.

Benchmark items and document passages become TF-IDF vectors of hashed words, with word
frequencies counted over all documents.  The items are dealt into groups of up to
``ITEMS_PER_SPACE``, and an SVD of each group gives its latent space, which so keeps most
of every item however large the benchmark is.  Every window of
every document is projected into these spaces and compared with every item by cosine.  A window close to an item is
then checked on its words: their longest common subsequence must cover most of the item,
or a smaller share if the item's answer, its closing words, stands in the window too.

Documents are read twice, once to count words and once to search, and never shuffled.
What is broadcast is the item side: at most ``ITEMS_PER_PASS`` items at a time; a larger
benchmark takes more passes.

Defined results: only contaminated documents give rows; NULL, empty and very short items
and texts match nothing; repeated items and documents are reported once per id; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import byte_blocks, prefix_hashes, span_hashes, word_spans

TERMS = 1 << 16
RANK = 96
#: More items in a space of ``RANK`` dimensions would leave too little of each to recognise it.
ITEMS_PER_SPACE = 200
ITEMS_PER_PASS = 20 * ITEMS_PER_SPACE

#: Windows start every ``STEP`` words and are as long as the item they are compared with, rounded up.
STEP = 16
PASSAGE_WORDS = 64
MIN_ITEM_WORDS = 8
#: For items that the latent space keeps whole; others need as much less as it keeps of them.
MIN_COSINE = 0.27
#: A window that holds an item also reaches this share of the item's own length in its direction.
MIN_CONTAINED = 0.55
MIN_COMMON = 0.7
MIN_COMMON_WITH_ANSWER = 0.5
ANSWER_SHARE = 0.2
MIN_ANSWER = 0.75

_EDGE = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and outer punctuation, and the index of each document's first word."""
    starts, ends, first = word_spans(data, offsets)
    for _ in range(2):
        ends = ends - ((ends - starts > 1) & _EDGE[data[ends - 1]])
        starts = starts + ((ends - starts > 1) & _EDGE[data[starts]])
    return span_hashes(prefix_hashes(data, True), starts, ends), first


def terms_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(TERMS)).astype(np.int64)


class Items(NamedTuple):
    """Benchmark passages: ids, word hashes, latent unit vectors and their lengths before scaling.

    ``kept`` is the share of each passage's own length that the latent space keeps.
    ``term_vectors`` has a row for each term of the items (by ``term_row``) and a last one of
    zeros for all other terms.
    """

    ids: list[int]
    words: list[np.ndarray]
    latent: np.ndarray
    lengths: np.ndarray
    kept: np.ndarray
    term_row: np.ndarray
    term_vectors: np.ndarray


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse passage frequency of every hashed term over all documents; a term counts once per occurrence."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS, np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch["text"]):
                counts += np.bincount(terms_of(plain_words(data, offsets)[0]), minlength=TERMS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(counts)], ["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TERMS)
    counts[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    passages = max(1.0, counts.sum() / STEP)
    return np.maximum(np.log((passages + 1) / (np.minimum(counts, passages) + 1)), 0.05)


def latent_terms(words: list[np.ndarray], weights: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """The terms of some passages, and the right singular vectors (terms by rank) of their unit TF-IDF vectors."""
    used, column = np.unique(np.concatenate(words) % TERMS, return_inverse=True)
    rows = np.zeros((len(words), len(used)))
    np.add.at(rows, (np.repeat(np.arange(len(words)), [len(w) for w in words]), column), weights[used][column])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    # There are fewer passages than terms, so their products are the smaller matrix.
    values, vectors = np.linalg.eigh(rows @ rows.T)
    top = np.flatnonzero(values > 1e-9)[-rank:]
    return used, rows.T @ vectors[:, top] / np.sqrt(values[top])


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """``item_id, words``: items as word hashes, long ones cut into passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for low, high, data, offsets in byte_blocks(batch["text"]):
                words, first = plain_words(data, offsets)
                for row in range(high - low):
                    own = words[first[row] : first[row + 1]].view(np.int64) & ((1 << 62) - 1)
                    for part in np.array_split(own, max(1, -(-len(own) // PASSAGE_WORDS))):
                        if len(part) >= MIN_ITEM_WORDS:
                            ids.append(batch["item_id"][low + row].as_py())
                            out.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.list_(pa.int64()))], ["item_id", "words"])

    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id long, words array<long>")


def index_items(ids: list[int], words: list[np.ndarray], weights: np.ndarray) -> Items:
    """One group of passages with its latent space."""
    used, basis = latent_terms(words, weights)
    term_row = np.full(TERMS, len(used))
    term_row[used] = np.arange(len(used))
    vectors = np.concatenate([basis * weights[used, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
    latent = np.stack([vectors[term_row[w % TERMS]].sum(axis=0) for w in words])
    lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    whole = np.array([np.linalg.norm(np.bincount(np.unique(w % TERMS, return_inverse=True)[1], weights[w % TERMS])) for w in words])
    return Items(ids, words, latent / lengths[:, None], lengths, lengths / whole, term_row, vectors)


def index_groups(passages: DataFrame, weights: np.ndarray) -> list[Items]:
    """The item side of the search, in groups of up to ``ITEMS_PER_SPACE`` passages."""
    rows = passages.orderBy("item_id").toArrow()
    ids, words = rows["item_id"].to_pylist(), [w.values.to_numpy() for w in rows["words"]]
    return [index_items(ids[k : k + ITEMS_PER_SPACE], words[k : k + ITEMS_PER_SPACE], weights) for k in range(0, len(ids), ITEMS_PER_SPACE)]


def common_subsequence(item: np.ndarray, window: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    best = np.zeros(len(window) + 1, np.int64)
    for word in item:
        best[1:] = np.maximum(best[1:], best[:-1] + (window == word))
        np.maximum.accumulate(best, out=best)
    return int(best[-1])


def _matches(groups: list[Items], term_squares: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
    """``(document, item, cosine, common share, answer share)`` of the windows that hold an item."""
    words, first = plain_words(data, offsets)
    if not len(words):
        return
    words = (words.view(np.int64)) & ((1 << 62) - 1)
    terms = words % TERMS
    counts = np.diff(first)
    blocks = -(-counts // STEP)
    block_first = np.concatenate([[0], np.cumsum(blocks)])
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[owner]
    block = block_first[owner] + place // STEP
    squares = np.bincount(block, term_squares[terms], block_first[-1])
    block_owner = np.repeat(np.arange(len(counts)), blocks)
    left = block_first[block_owner + 1] - np.arange(block_first[-1])
    for items in groups:
        rows = np.full((STEP, block_first[-1]), len(items.term_vectors) - 1)
        rows[place % STEP, block] = items.term_row[terms]
        sums = np.zeros((block_first[-1], items.latent.shape[1]), np.float32)
        for step in rows:
            sums += items.term_vectors[step]
        lengths = np.array([-(-(len(w) + STEP - 1) // STEP) for w in items.words])
        total, energy, size = sums.copy(), squares.copy(), 1
        for n in np.unique(lengths):
            while size < n:
                # Windows end with their document.
                inside = np.flatnonzero(left > size)
                total[inside] += sums[inside + size]
                energy[inside] += squares[inside + size]
                size += 1
            group = np.flatnonzero(lengths == n)
            cosine = total @ items.latent[group].T
            least = np.maximum(MIN_COSINE * items.kept[group] * np.sqrt(energy)[:, None], MIN_CONTAINED * items.lengths[group])
            for at, k in np.argwhere(cosine >= least):
                item, doc = items.words[group[k]], block_owner[at]
                start = first[doc] + (at - block_first[doc]) * STEP
                window = words[start : min(start + n * STEP, first[doc + 1])]
                if np.isin(item, window).sum() < MIN_COMMON_WITH_ANSWER * len(item):
                    continue
                common = common_subsequence(item, window) / len(item)
                answer = np.isin(item[-max(1, int(len(item) * ANSWER_SHARE)) :], window).mean()
                if common >= MIN_COMMON or (common >= MIN_COMMON_WITH_ANSWER and answer >= MIN_ANSWER):
                    yield doc, items.ids[group[k]], float(cosine[at, k] / np.sqrt(energy[at])), common, float(answer)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, common, answer`` of every benchmark item found in a document."""
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, item_id long, cosine double, common double, answer double"
    weights = word_weights(documents)
    passages = benchmark_passages(benchmark)
    slices = -(-passages.count() // ITEMS_PER_PASS)
    found = []
    for part in range(slices):
        groups = index_groups(passages.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part), weights)
        if not groups:
            continue
        shared = documents.sparkSession.sparkContext.broadcast((groups, np.square(weights).astype(np.float32)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, data, offsets in byte_blocks(batch["text"]):
                    hits = list(zip(*_matches(*shared.value, data, offsets)))
                    if hits:
                        rows = pa.array([low + int(d) for d in hits[0]])
                        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), *[pa.array(h) for h in hits[1:]]], ["doc_id", "item_id", "cosine", "common", "answer"])

        found.append(documents.select("doc_id", "text").mapInArrow(search, schema))
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    every = reduce(DataFrame.unionByName, found)
    return every.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("cosine", "common", "answer")])


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with the same columns, less those that hold a benchmark item.

    Whether a document goes depends on its text alone, so rows without an id go too.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    leaked = find_leaks(texts, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaked, F.xxhash64(documents["text"]) == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
