"""The assignment of a round: centres read from a row give the clusters that centres written as constants give."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.metrics import resolve
from tessera.operators import lloyd
from tessera.operators.assign import assigned_sql, nearest


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "great_circle", "cosine", "tanimoto", "zero"])
def test_a_row_of_centres_assigns_as_constants_do(spark, metric):
    rng = random.Random(3)
    # Points on a small grid, so that many are equally far from several centres; two centres are equal.
    rows = [(i, [float(rng.randint(-4, 4)), float(rng.randint(-4, 4))]) for i in range(600)]
    space = lloyd.DenseSpace.for_metric(2, metric)
    points = space.project(spark.createDataFrame(rows, "_uid long, features array<double>"), keep=["_uid"])
    points.createOrReplaceTempView("round_points")
    texts = []
    for centers in ([[2.0, 0.0], [-2.0, 0.0], [0.0, 2.0], [2.0, 0.0], [0.0, 0.0]], [[1.0, 1.0], [1.0, 3.0], [3.0, 1.0], [4.0, 4.0], [-1.0, 0.5]], [[0.5, 0.5]]):
        text = assigned_sql("round_points", ["_uid"], space.point(), centers, resolve(metric), "c")
        expected = points.select("_uid", nearest(space.point(), centers, resolve(metric))["cluster_id"].alias("c"))
        assert sorted(map(tuple, spark.sql(text).collect())) == sorted(map(tuple, expected.collect()))
        texts.append(spark.sql(text).select(F.sum("c")))
    # The steps over the points are the same whatever the centres are, so they are compiled once.
    steps = [
        [line.split("- ", 1)[-1].split("#")[0] for line in t._jdf.queryExecution().optimizedPlan().toString().split("\n") if "LocalRelation" not in line]
        for t in texts[:2]
    ]
    assert steps[0] == steps[1]
