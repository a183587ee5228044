"""Rounds on packed points give the clusters that the distance expressions give."""

from __future__ import annotations

import random

import pytest

from tessera.functions.metrics import resolve
from tessera.operators import blocks, lloyd


def assert_same_stats(packed: dict, expected: dict) -> None:
    assert packed.keys() == expected.keys()
    for cluster, (n, mark, mean) in expected.items():
        assert packed[cluster][:2] == (n, mark)
        assert packed[cluster][2] == pytest.approx(mean, abs=1e-9)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "great_circle", "cosine", "tanimoto"])
def test_dense_rounds(spark, metric):
    rng = random.Random(5)
    # Crowded places that lie wholly with one centre, and a grid with many ties.
    rows = [[rng.gauss(40, 0.1), rng.gauss(30, 0.1)] for _ in range(3000)]
    rows += [[float(rng.randint(-4, 4)), float(rng.randint(-4, 4))] for _ in range(3000)]
    space = lloyd.DenseSpace.for_metric(2, metric)
    points = lloyd.prepare(spark.createDataFrame([(r,) for r in rows], "features array<double>"), space)
    measure = resolve(metric)
    for centers in ([[2.0, 0.0], [-2.0, 0.0], [0.0, 2.0], [2.0, 0.0], [40.0, 30.0]], [[0.5, 0.5]], [[40.0, 29.9], [40.0, 30.1], [90.0, 80.0]]):
        expected = space.round_stats(points, lloyd.assign_column(space, centers, measure))
        assert_same_stats(space.packed_stats(space.pack(points, measure), centers, measure), expected)
    lloyd.release(points)


def test_sparse_rounds(spark):
    rng = random.Random(6)
    rows = [({k: float(rng.randint(-1, 3)) for k in rng.sample(range(9), rng.randint(0, 4))},) for _ in range(2000)]
    space, measure = lloyd.SparseSpace(), resolve("tanimoto")
    points = lloyd.prepare(spark.createDataFrame(rows, "tags map<int,double>"), space)
    for centers in ([{1: 1.0, 2: 0.5}, {3: 2.0}, {20: 1.0}, {3: 2.0}], [{}, {0: 1.0}]):
        expected = space.round_stats(points, lloyd.assign_column(space, centers, measure))
        assert_same_stats(space.packed_stats(space.pack(points, measure), centers, measure), expected)
    lloyd.release(points)


def test_most_points_are_not_compared_one_by_one(monkeypatch):
    """A round compares only the points of leaves that lie between centres."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(7)
    x = rng.uniform(0, 1, (2, 100_000))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(100_000)), *map(pa.array, x)], ["mark", "a", "b"])
    packed = list(blocks._pack_dense(iter([batch])))
    compared, nearest = [], blocks.nearest
    monkeypatch.setattr(blocks, "nearest", lambda x, *rest: compared.append(x.shape[1]) or nearest(x, *rest))
    centers = np.array([[0.2, 0.2], [0.8, 0.2], [0.5, 0.8]])
    (sums,) = blocks._dense_sums(iter(packed), centers, resolve("euclidean"))
    assert sum(sums["n"].to_pylist()) == 100_000
    assert sum(compared) < 25_000
