"""How good a fit is, and how far two fits agree.

Both measures compare all pairs of points by definition.  Here they come from sums per
cluster, so the points are only scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.metrics import Metric
from tessera.operators import blocks, lloyd


def _squared(x: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Squared distance of each point, or of each to its own centre."""
    return sum((a - b) * (a - b) for a, b in zip(x, center))


def _spreads(batches: Iterator[pa.RecordBatch], fit: _Labels) -> Iterator[pa.RecordBatch]:
    """Per cluster, the summed squared distance of its members to their mean."""
    total = np.zeros(len(fit.centers))
    for x, label in fit.of(batches):
        total += np.bincount(label, _squared(x, fit.centers[label].T), len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cluster", "value"])


def _scores(batches: Iterator[pa.RecordBatch], fit: _Labels, sizes: np.ndarray, spreads: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The summed silhouette of all points."""
    total = 0.0
    for x, label in fit.of(batches):
        n = sizes[label]
        squared = np.stack([_squared(x, c) for c in fit.centers])
        points = np.arange(len(label))
        own = squared[label, points]
        squared += (spreads / sizes)[:, None]
        squared[label, points] = np.inf
        alone = n == 1
        inside, outside = (n * own + spreads[label]) / np.where(alone, 1, n - 1), squared.min(axis=0)
        most = np.maximum(inside, outside)
        total += float(np.sum(np.where(alone | (most == 0), 0.0, (outside - inside) / np.where(most == 0, 1.0, most))))
    yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total])], ["cluster", "value"])


@dataclass
class _Labels:
    """Labels packed points as a fit does: by the centres of its last round."""

    assign_centers: np.ndarray
    relabel: np.ndarray
    centers: np.ndarray
    metric: Metric

    def of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for x in blocks.dense_points(batches, self.centers.shape[1]):
            yield x, self.relabel[blocks.nearest(x, self.assign_centers, self.metric)]


def silhouette(prepared: DataFrame, fit: lloyd.Fit, packed: DataFrame | None = None) -> float | None:
    """Mean silhouette of all points over squared distances; None if there is only one cluster.

    The squared distances of a point to ``n`` members with mean ``m`` add up to ``n`` times its
    squared distance to ``m``, plus the members' own squared distances to ``m``.  The latter are
    summed in one scan, and a second one scores the points.  ``packed`` holds the same points in
    blocks, if the caller has them.
    """
    if len(fit.centers) < 2:
        return None
    packed = fit.space.pack(prepared, fit.metric) if packed is None else packed
    relabel = np.array([-1 if new is None else new for new in fit.relabel])
    labels = _Labels(np.array(fit.assign_centers), relabel, np.array(fit.centers), fit.metric)

    def sums(task: Callable, **values) -> np.ndarray:
        parts = packed.mapInArrow(partial(task, fit=labels, **values), "cluster long, value double")
        return np.array([r[1] for r in parts.groupBy("cluster").agg(F.sum("value")).orderBy("cluster").collect()])

    sizes = np.array(fit.sizes, np.float64)
    return float(sums(_scores, sizes=sizes, spreads=sums(_spreads))[0] / fit.n_points)


def adjusted_rand(shared: Mapping[tuple, int]) -> float:
    """Adjusted Rand index of two partitions, from how many points each pair of groups shares.

    It is 1 for equal partitions and about 0 for unrelated ones, and 1 where it is undefined:
    fewer than two points, or all points alone or together in both partitions.
    """

    def pairs(sizes) -> int:
        return sum(n * (n - 1) // 2 for n in sizes)

    left: dict = {}
    right: dict = {}
    for (a, b), n in shared.items():
        left[a] = left.get(a, 0) + n
        right[b] = right.get(b, 0) + n
    together, in_left, in_right = pairs(shared.values()), pairs(left.values()), pairs(right.values())
    every = pairs([sum(shared.values())])
    if every == 0:
        return 1.0
    expected = Fraction(in_left * in_right, every)
    most = Fraction(in_left + in_right, 2)
    return 1.0 if most == expected else float((together - expected) / (most - expected))
