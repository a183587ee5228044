"""Text quality scores from a factorisation machine.

The inputs of a score are hashed words, structure statistics (length, word length, case,
digits, symbols, repetition, lines) and the ``n_chars`` metadata, all as one sparse
vector per document.  Beside a weight for each input, the machine learns a short factor
vector; the factors' inner products weigh every pair of inputs.  By the identity
``2 * sum of pairs = (sum)^2 - sum of squares`` a score costs time linear in the inputs.

Training reads a bounded sample of labelled documents (``TRAINING_ROWS``), chosen by a
hash of the id, whose sparse vectors fit the driver; scoring is one scan of all texts.

Defined results: NULL, empty and one-word texts get a score from the statistics alone;
a NULL ``n_chars``, or a table without it, is a value of its own; without labelled rows
every score is 0.5; repeated rows score alike; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import byte_blocks, word_hashes, word_spans

WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 8
TRAINING_ROWS = 20_000
EPOCHS = 8
STEPS = 400
BATCH = 512

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@",
    "stop": b".,;:!?",
    "line": b"\n",
}
_TABLES = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
#: Word count, word length, repeated neighbours, distinct words, metadata, and the classes per word.
STATISTICS = 5 + len(_CLASSES)
INPUTS = WORD_BUCKETS + STATISTICS * BINS


class Vectors(NamedTuple):
    """Sparse rows: ``first`` has each row's start in ``index`` and ``value``, and the end."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def _binned(x: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.nan_to_num(np.log1p(x) * scale, nan=BINS - 1), 0, BINS - 1).astype(np.int64)


def vectors(data: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray) -> Vectors:
    """The sparse input vectors of a block of texts; word counts are scaled to length one."""
    rows = len(offsets) - 1
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(rows), counts)
    keys, times = np.unique(owner * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    row = keys // WORD_BUCKETS
    squares = np.bincount(row, times.astype(float) ** 2, rows)
    starts, ends, _ = word_spans(data, offsets)
    n = np.maximum(counts, 1)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    stats = [
        _binned(counts, 1.5),
        _binned(np.bincount(owner, ends - starts, rows) / n, 5),
        _binned(np.bincount(owner, again, rows) / n, 20),
        _binned(np.bincount(row, minlength=rows) / n, 20),
        _binned(np.where(n_chars < 0, np.nan, n_chars), 1.2),
    ]
    full = np.flatnonzero(offsets[:-1] < offsets[1:])
    for table in _TABLES.values():
        found = np.zeros(rows)
        if len(full):
            found[full] = np.add.reduceat(table[data], offsets[:-1][full], dtype=np.int64)
        stats.append(_binned(found / n, 10))
    bins = np.stack(stats, axis=1) + WORD_BUCKETS + np.arange(STATISTICS) * BINS
    index = np.concatenate([keys % WORD_BUCKETS, bins.ravel()])
    value = np.concatenate([times / np.sqrt(squares[row]), np.full(bins.size, 0.5)]).astype(np.float32)
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(rows), STATISTICS)]), kind="stable")
    sizes = np.bincount(row, minlength=rows) + STATISTICS
    return Vectors(index[order], value[order], np.concatenate([[0], np.cumsum(sizes)]))


class Machine(NamedTuple):
    """Factorisation machine: bias, one weight and ``FACTORS`` factors per input."""

    bias: float
    weights: np.ndarray

    def sums(self, x: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic, the rows' factor sums, and the scaled parameters of each entry."""
        scaled = self.weights[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.first[:-1], axis=0)
        squares = np.add.reduceat(np.square(scaled[:, 1:]).sum(axis=1), x.first[:-1])
        return self.bias + total[:, 0] + 0.5 * (np.square(total[:, 1:]).sum(axis=1) - squares), total, scaled

    def score(self, x: Vectors) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0].astype(float), -30, 30)))


def train(x: Vectors, labels: np.ndarray, seed: int = 5) -> Machine:
    """Minimise the logistic loss with Adam over shuffled batches, in ``EPOCHS`` passes or about ``STEPS`` steps."""
    random = np.random.default_rng(seed)
    weights = np.zeros((INPUTS, 1 + FACTORS), np.float32)
    weights[:, 1:] = random.normal(0, 0.05, (INPUTS, FACTORS))
    if not len(labels):
        return Machine(0.0, np.zeros_like(weights))
    rate = np.clip(labels.mean(), 0.01, 0.99)
    bias, step = float(np.log(rate / (1 - rate))), 0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sizes = np.diff(x.first)
    for _ in range(max(EPOCHS, STEPS * BATCH // max(len(labels), BATCH))):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            first = np.concatenate([[0], np.cumsum(sizes[rows])])
            entries = np.repeat(x.first[rows] - first[:-1], sizes[rows]) + np.arange(first[-1])
            part = Vectors(x.index[entries], x.value[entries], first)
            raw, total, scaled = Machine(bias, weights).sums(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            each = np.repeat(np.arange(len(rows)), sizes[rows])
            slope = np.concatenate([np.ones((len(each), 1), np.float32), total[each, 1:] - scaled[:, 1:]], axis=1)
            slope *= (part.value * error[each])[:, None]
            gradient = np.stack([np.bincount(part.index, slope[:, k], INPUTS) for k in range(1 + FACTORS)], axis=1)
            gradient += 1e-5 * weights
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (np.square(gradient) - spread)
            weights -= (0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
            bias -= 0.1 * float(error.sum())
    return Machine(bias, weights)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _texts(documents: DataFrame, *more: Column | str) -> DataFrame:
    length = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    return documents.select("doc_id", "text", F.coalesce(length.cast("long"), F.lit(-1)).alias("n_chars"), *more)


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chars = batch["n_chars"].to_numpy()
        for low, high, data, offsets in byte_blocks(batch["text"]):
            x = vectors(data, offsets, chars[low:high])
            first = pa.array(x.first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][low:high], batch["quality"][low:high], pa.ListArray.from_arrays(first, pa.array(x.index, pa.int32())), pa.ListArray.from_arrays(first, pa.array(x.value, pa.float32()))],
                ["doc_id", "quality", "index", "value"],
            )


def fit(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Machine:
    """Train on at most about ``training_rows`` labelled documents that are not held out."""
    usable = labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, training_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < int(share * (1 << 50)))
    chosen = chosen.groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("int").alias("quality"))
    sample = _texts(documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", chosen["quality"], *(["n_chars"] if "n_chars" in documents.columns else [])), "quality")
    kind = dict(documents.dtypes)["doc_id"]
    rows = sample.mapInArrow(_sample_vectors, f"doc_id {kind}, quality int, index array<int>, value array<float>").toArrow().sort_by("doc_id")
    joined = lambda name: np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in rows[name].chunks)])
    sizes = np.concatenate([[0], *(np.diff(c.offsets.to_numpy()) for c in rows["index"].chunks)])
    x = Vectors(joined("index").astype(np.int64), joined("value").astype(np.float32), np.cumsum(sizes).astype(np.int64))
    return train(x, rows["quality"].to_numpy().astype(float))


def score_quality(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = batch["n_chars"].to_numpy()
            scores = [shared.value.score(vectors(data, offsets, chars[low:high])) for low, high, data, offsets in byte_blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    scored = _texts(documents).mapInArrow(score, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(documents, fit(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
