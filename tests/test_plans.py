"""Physical plans: no Python in the hot path, no needless shuffles, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.metrics import euclidean
from tessera.operators import lloyd
from tessera.plans import pickups, trips, vectors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_jobs_run_without_python_or_shuffle(spark, small_dir):
    for df in (
        pickups.nearest_centroid(spark, small_dir),
        vectors.cosine_distances(spark, small_dir),
        vectors.similarity_scores(spark, small_dir),
        trips.nearest_landmark(spark, small_dir),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert "Exchange" not in plan_of(pickups.nearest_centroid(spark, small_dir))


def test_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = plan_of(pickups.nearest_centroid(spark, small_dir))
    assert "ReadSchema: struct<trip_id:bigint,pickup_lon:double,pickup_lat:double>" in plan


def test_a_round_shuffles_once_and_only_partial_sums(spark, small_dir):
    points = pickups.points_of(spark, small_dir)
    space = lloyd.DenseSpace(2)
    prepared = lloyd.prepare(points, space)
    try:
        assign = lloyd.assign_column(space, [[-73.9, 40.7], [-74.0, 40.6]], euclidean)
        round_df = prepared.groupBy(assign["cluster_id"].alias("c")).agg(F.count(F.lit(1)), *space.sums())
        plan = round_df._jdf.queryExecution().executedPlan().toString()
        after_cache = plan.split("InMemoryRelation")[0]
        assert after_cache.count("Exchange") == 1
        assert "partial_sum" in after_cache
        assert not any(node in plan for node in PYTHON_NODES)
    finally:
        lloyd.release(prepared)
