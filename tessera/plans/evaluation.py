"""Choosing the number of clusters, and checking what a sample of the data is worth."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import euclidean
from tessera.operators import lloyd
from tessera.operators.agreement import adjusted_rand, silhouette
from tessera.operators.prepare import random_centers
from tessera.plans.csv_job import lines_of, prepare_lines
from tessera.plans.fitting import DEFAULT_K, DEFAULT_SEED
from tessera.plans.pickups import in_area, service_area, service_area_points
from tessera.workspace import job_dir

#: Silhouettes closer than this are equal; the smaller number of clusters is then the better one.
EQUAL_SCORE = 1e-9

FITS_AT_ONCE = 6


def score_cluster_counts(points: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit ``points`` once for each k and score the fits by silhouette; ``best`` marks one of them.

    The fits share the cached points and run side by side, so that short rounds of one fill the
    gaps of the others.
    """
    space = lloyd.DenseSpace(2)
    prepared = lloyd.prepare(points, space)
    packed = space.pack(prepared, euclidean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = lloyd.prepared_bounds(prepared, space)
        if bounds[0][0] is None:
            raise ValueError("there are no points to fit")
        packed.count()

        def scored(k: int) -> tuple:
            fit = lloyd.fit_prepared(prepared, space, random_centers(bounds, k, seed), packed=packed)
            return k, len(fit.centers), fit.iterations, fit.converged, silhouette(prepared, fit, packed)

        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            rows = list(pool.map(scored, ks))
    finally:
        packed.unpersist()
        lloyd.release(prepared)
    greatest = max((r[4] for r in rows if r[4] is not None), default=None)
    best = min((r[0] for r in rows if r[4] is not None and r[4] >= greatest - EQUAL_SCORE), default=None)
    schema = "k int, n_clusters int, iterations int, converged boolean, silhouette double, best boolean"
    return points.sparkSession.createDataFrame([(*r, r[0] == best) for r in rows], schema)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits of the service-area pickups with 2 to 12 clusters, scored by silhouette."""
    return score_cluster_counts(service_area_points(spark, data_dir, job_dir(spark, "cluster_count")), range(2, 13))


def compare_samples(
    points: DataFrame, strides: Sequence[int], k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """How far fits of every n-th line agree with the fit of all ``points`` (``ordinal, features``).

    All fits start from the same centres and then label every point.  One scan counts how the
    labels of all fits meet, and the index of each sample follows from these few counts.
    """
    space = lloyd.DenseSpace(2)
    prepared = lloyd.prepare(points, space, keep=["ordinal"])
    fits: list[lloyd.Fit | None] = []
    try:
        bounds = lloyd.prepared_bounds(prepared, space)
        if bounds[0][0] is None:
            raise ValueError("there are no points to fit")
        init = random_centers(bounds, k, seed)
        whole = lloyd.fit_prepared(prepared, space, init)
        for stride in strides:
            sample = prepared.where(F.col("ordinal") % stride == 0).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                fits.append(lloyd.fit_prepared(sample, space, init) if sample.head(1) else None)
            finally:
                lloyd.release(sample)
        labels = [
            F.lit(0).alias(f"l{i}") if fit is None
            else lloyd.assign_column(space, fit.centers, fit.metric)["cluster_id"].alias(f"l{i}")
            for i, fit in enumerate([whole, *fits])
        ]
        met = prepared.select(*labels).groupBy(*[f"l{i}" for i in range(len(labels))]).count().collect()
    finally:
        lloyd.release(prepared)
    rows = []
    for i, (stride, fit) in enumerate(zip(strides, fits), 1):
        shared: dict[tuple, int] = {}
        for r in met:
            shared[r[0], r[i]] = shared.get((r[0], r[i]), 0) + r["count"]
        n_lines = sum(shared.values())
        if fit is None:
            rows.append((stride, 0, n_lines, 0, None))
        else:
            rows.append((stride, fit.n_points, n_lines, len(fit.centers), adjusted_rand(shared)))
    schema = "stride int, n_fitted bigint, n_lines bigint, n_clusters int, adjusted_rand double"
    return points.sparkSession.createDataFrame(rows, schema)


def sampled_fit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a 1-in-10 or 1-in-100 sample of the export lines find the clusters of the whole export?"""
    prep = prepare_lines(spark, lines_of(spark, data_dir), job_dir(spark, "sampled_fit_agreement"))
    f = F.col("features")
    return compare_samples(prep.points.where(in_area(service_area(spark, data_dir), f.getItem(0), f.getItem(1))), (10, 100))
