"""Points packed in blocks, so that a k-means round costs little for each of them.

A row of a packed table holds up to :data:`BLOCK` points as plain arrays, which numpy compares
with all centres at once.  Dense points of few dimensions are packed in leaves of near
neighbours.  By the triangle inequality most leaves lie wholly with one centre and are added
as a whole; only the points of the others are compared one by one.  The distances are those
of :mod:`tessera.functions.metrics`, worked out in the same order of operations.

Spark keeps the packed rows and runs the rounds on them where they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import metrics
from tessera.functions.metrics import EARTH_RADIUS_M, Metric

BLOCK = 1 << 18
LEAF = 64

#: Points of more dimensions have no near neighbours to speak of.
MOST_SORTED_DIMS = 3

#: Points compared at a time, so that their distances stay in the processor's cache.
STEP = 1 << 14

#: Leaves are only taken whole if rounding cannot change the nearest centre.
ROUNDING = 1e-9
ROUNDING_METRES = 1.0


# --------------------------------------------------------------------------- distances


def _dot(a: Sequence, b: Sequence):
    total = a[0] * b[0]
    for x, y in zip(a[1:], b[1:]):
        total = total + x * y
    return total


def _cosine(dot, aa, bb):
    den = np.maximum(np.sqrt(aa) * np.sqrt(bb), dot)
    return np.where(den == 0, 1.0, 1.0 - dot / den)


def _tanimoto(dot, aa, bb):
    den = aa + bb - dot
    return np.where(den == 0, np.inf, 1.0 - dot / den)


def _euclidean(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = [b - a for a, b in zip(x, c)]
    return np.sqrt(_dot(d, d))


def _manhattan(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    total = np.abs(x[0] - c[0])
    for a, b in zip(x[1:], c[1:]):
        total = total + np.abs(a - b)
    return total


def _metres(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    (lon1, lat1), (lon2, lat2) = (a / 180.0 * math.pi for a in x), (a / 180.0 * math.pi for a in c)
    cosine = np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(lon1 - lon2)
    return EARTH_RADIUS_M * np.arccos(np.clip(cosine, -1.0, 1.0))


#: Metrics that only need the products of two vectors.
PRODUCTS = {metrics.cosine: _cosine, metrics.tanimoto: _tanimoto}

#: Metrics that obey the triangle inequality, with the most that a step of given width in each dimension can span.
SPANS: dict[Metric, tuple[Callable, Callable]] = {
    metrics.euclidean: (_euclidean, lambda width: np.sqrt(_dot(width, width))),
    metrics.manhattan: (_manhattan, lambda width: width.sum(axis=0)),
    metrics.great_circle_lonlat: (_metres, lambda width: EARTH_RADIUS_M * math.pi / 180.0 * width.sum(axis=0)),
}


def _distance(metric: Metric) -> Callable:
    if metric in SPANS:
        return SPANS[metric][0]
    return lambda x, c: PRODUCTS[metric](_dot(x, c), _dot(x, x), _dot(c, c))


def _least(distances: Iterator[np.ndarray]) -> np.ndarray:
    """The position of the least distance of each point, the first one of equals."""
    best = next(distances)
    found = np.zeros(len(best), np.int64)
    for j, d in enumerate(distances, 1):
        found[d < best] = j
        best = np.minimum(best, d)
    return found


def nearest(x: np.ndarray, centers: np.ndarray, metric: Metric) -> np.ndarray:
    """The nearest centre of each point; ``x`` has one row a dimension."""
    distance = _distance(metric)
    pieces = [_least(distance(x[:, i : i + STEP], c) for c in centers) for i in range(0, x.shape[1], STEP)]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int64)


def _whole_leaves(low: np.ndarray, high: np.ndarray, centers: np.ndarray, metric: Metric) -> tuple[np.ndarray, np.ndarray]:
    """The centre nearest to the middle of each leaf, and whether it is nearest to the whole leaf."""
    if metric not in SPANS:
        return np.zeros(low.shape[1], np.int64), np.zeros(low.shape[1], bool)
    distance, span = SPANS[metric]
    middle = (low + high) / 2
    far = np.stack([distance(middle, c) for c in centers])
    found = far.argmin(axis=0)
    leaves = np.arange(len(found))
    least = far[found, leaves]
    far[found, leaves] = np.inf
    width = span(high - low)
    slack = ROUNDING * (least + width + np.abs(middle).sum(axis=0)) + (ROUNDING_METRES if metric is metrics.great_circle_lonlat else 0.0)
    return found, far.min(axis=0) - least > width + slack


# --------------------------------------------------------------------------- packing


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def _row(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays.values()], list(arrays))


def _rows(batches: Iterator[pa.RecordBatch], **types: type) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch[name][i].as_buffer(), t) for name, t in types.items()]


def _near_order(x: np.ndarray) -> np.ndarray:
    """An order in which each :data:`LEAF` points are near neighbours: sorted in strips, dimension by dimension."""
    n = x.shape[1]
    order, strip = np.arange(n), n
    cuts = math.ceil((n / LEAF) ** (1 / len(x)))
    for values in x:
        order = order[np.lexsort((values[order], np.arange(n) // strip))]
        strip = LEAF * math.ceil(strip / cuts / LEAF)
    return order


def _pack_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _blocks(batches):
        marks, *columns = (c.to_numpy() for c in table.columns)
        x = np.stack(columns)
        if len(x) <= MOST_SORTED_DIMS:
            order = _near_order(x)
            x, marks = x[:, order], marks[order]
        starts = np.arange(0, len(marks), LEAF)
        leaves = [f.reduceat(x, starts, axis=1) for f in (np.minimum, np.maximum, np.add)]
        yield _row(marks=marks, points=x, leaves=np.concatenate(leaves), leaf_marks=np.bitwise_xor.reduceat(marks, starts))


def pack_dense(points: DataFrame, uid: str, columns: Sequence[str]) -> DataFrame:
    """Packed points of one number column a dimension; ``uid`` tells rows apart."""
    return points.select(F.xxhash64(uid).alias("mark"), *columns).mapInArrow(
        _pack_dense, "marks binary, points binary, leaves binary, leaf_marks binary"
    )


def _pack_sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _blocks(batches):
        marks, entries = table["mark"].to_numpy(), table["entries"].chunk(0)
        sizes = np.diff(entries.offsets.to_numpy())
        flat = entries.flatten()
        keys, at = np.unique(flat.field("key").to_numpy(), return_inverse=True)
        yield _row(marks=marks, sizes=sizes.astype(np.int64), keys=keys.astype(np.int64), at=at.astype(np.int64), values=flat.field("value").to_numpy())


def pack_sparse(points: DataFrame, uid: str, column: str) -> DataFrame:
    """Packed points of one ``map<int,double>`` column."""
    return points.select(F.xxhash64(uid).alias("mark"), F.map_entries(column).alias("entries")).mapInArrow(
        _pack_sparse, "marks binary, sizes binary, keys binary, at binary, values binary"
    )


# --------------------------------------------------------------------------- rounds


def _dense_blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, ...]]:
    for marks, points, leaves, leaf_marks in _rows(batches, marks=np.int64, points=np.float64, leaves=np.float64, leaf_marks=np.int64):
        yield marks, points.reshape(dims, -1), leaves.reshape(3, dims, -1), leaf_marks


def dense_points(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """Packed points, one row a dimension, a few at a time."""
    for _, x, _, _ in _dense_blocks(batches, dims):
        yield from (x[:, i : i + STEP] for i in range(0, x.shape[1], STEP))


def _dense_sums(batches: Iterator[pa.RecordBatch], centers: np.ndarray, metric: Metric) -> Iterator[pa.RecordBatch]:
    k, dims = centers.shape
    sizes, prints, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((dims, k))

    def add(cluster: np.ndarray, n: np.ndarray | None, marks: np.ndarray, x: np.ndarray) -> None:
        sizes[:] += np.bincount(cluster, n, k).astype(np.int64)
        np.bitwise_xor.at(prints, cluster, marks)
        for total, values in zip(sums, x):
            total += np.bincount(cluster, values, k)

    with np.errstate(all="ignore"):
        for marks, x, (low, high, total), leaf_marks in _dense_blocks(batches, dims):
            found, whole = _whole_leaves(low, high, centers, metric)
            n = np.full(len(found), LEAF)
            n[-1] = len(marks) - LEAF * (len(n) - 1)
            add(found[whole], n[whole], leaf_marks[whole], total[:, whole])
            rest = np.flatnonzero(np.repeat(~whole, n))
            x = x[:, rest]
            add(nearest(x, centers, metric), None, marks[rest], x)
    kept = np.flatnonzero(sizes)
    arrays = [kept.astype(np.int32), sizes[kept], prints[kept], *sums[:, kept]]
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["cluster", "n", "print", *[f"s{i}" for i in range(dims)]])


def dense_round(packed: DataFrame, centers: Sequence[Sequence[float]], metric: Metric) -> dict[int, tuple[int, int, list[float]]]:
    """Per cluster: member count, membership fingerprint and mean.

    One task for each core sums up its points, so only one row per core and cluster is collected.
    """
    names = [f"s{i}" for i in range(len(centers[0]))]
    sums = packed.coalesce(packed.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        partial(_dense_sums, centers=np.array(centers, np.float64), metric=metric),
        ", ".join(["cluster int, n long, print long", *[f"{s} double" for s in names]]),
    )
    total: dict[int, tuple] = {}
    for cluster, n, mark, *values in sums.collect():
        size, marks, before = total.get(cluster, (0, 0, [0.0] * len(values)))
        total[cluster] = size + n, marks ^ mark, [a + b for a, b in zip(before, values)]
    return {cluster: (n, mark, [s / n for s in values]) for cluster, (n, mark, values) in total.items()}


def _sparse_sums(batches: Iterator[pa.RecordBatch], centers: list[dict[int, float]], metric: Metric) -> Iterator[pa.RecordBatch]:
    k = len(centers)
    known = np.array(sorted({key for c in centers for key in c}), np.int64)
    table = np.array([[c.get(key, 0.0) for key in known.tolist()] + [0.0] for c in centers])
    squares = [sum((c[key] * c[key] for key in sorted(c)), 0.0) for c in centers]
    types = dict(marks=np.int64, sizes=np.int64, keys=np.int64, at=np.int64, values=np.float64)
    for marks, sizes, keys, at, values in _rows(batches, **types):
        n, row = len(marks), np.repeat(np.arange(len(marks)), sizes)
        place = np.searchsorted(known, keys)
        place[~np.isin(keys, known)] = len(known)
        own = np.bincount(row, values * values, n)
        with np.errstate(all="ignore"):
            cluster = _least(PRODUCTS[metric](np.bincount(row, values * c[place][at], n), own, s) for c, s in zip(table, squares))
        prints = np.zeros(k, np.int64)
        np.bitwise_xor.at(prints, cluster, marks)
        counts = np.bincount(cluster, minlength=k)
        code = cluster[row] * len(keys) + at
        sums, held = np.bincount(code, values, k * len(keys)), np.flatnonzero(np.bincount(code, minlength=k * len(keys)))
        kept, none = np.flatnonzero(counts), np.zeros(len(held), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([kept, held // max(len(keys), 1)]).astype(np.int32)),
                pa.concat_arrays([pa.nulls(len(kept), pa.int64()), pa.array(keys[held % max(len(keys), 1)])]),
                pa.array(np.concatenate([counts[kept], none])), pa.array(np.concatenate([prints[kept], none])),
                pa.array(np.concatenate([np.zeros(len(kept)), sums[held]])),
            ],
            ["cluster", "key", "n", "print", "s"],
        )


def sparse_round(packed: DataFrame, centers: list[dict[int, float]], metric: Metric) -> dict[int, tuple[int, int, dict[int, float]]]:
    """Per cluster: member count, membership fingerprint and mean without its zeros."""
    sums = packed.mapInArrow(partial(_sparse_sums, centers=centers, metric=metric), "cluster int, key long, n long, print long, s double")
    rows = sums.groupBy("cluster", "key").agg(F.sum("n"), F.bit_xor("print"), F.sum("s")).collect()
    out: dict = {r[0]: (r[2], r[3], {}) for r in rows if r["key"] is None}
    for cluster, key, _, _, total in sorted((r for r in rows if r["key"] is not None), key=lambda r: r[:2]):
        if total != 0.0:
            out[cluster][2][key] = total / out[cluster][0]
    return out
