"""Requested clustering runs: validate every configuration, run each valid one.

Each ``run_configs`` row names a source table, k, stride, seed, metric, tol and
max_iter.  Text values are trimmed and compared ignoring case.  A request is
rejected, with the first reason that applies, before any fit starts:
``bad_k``, ``bad_stride``, ``bad_max_iter``, ``bad_metric``, ``bad_source``.
Valid requests run the single-run job of their source; each run's final model is
stored under its ``run_id``.  There is one result row per request.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.metrics import METRICS, normalise_name
from tessera.operators import lloyd
from tessera.operators.prepare import bounds_row, pickup_points, random_centers
from tessera.plans.csv_job import prepare_lines
from tessera.plans.pickups import geo_points
from tessera.plans.vectors import PROFILE_DIMS, VECTOR_DIMS, zone_profiles
from tessera.sources.models import centroid_frame, save_centroids
from tessera.sources.tables import read_table
from tessera.workspace import job_dir, join_path

log = logging.getLogger(__name__)

SOURCES = ("trip_lines", "taxi_trips", "trip_vectors", "zone_profiles")


def reject_reason(row) -> str | None:
    """The first validation failure of one request, or None."""
    if row["k"] is None or row["k"] < 1:
        return "bad_k"
    if row["stride"] is None or row["stride"] < 1:
        return "bad_stride"
    if row["max_iter"] is not None and row["max_iter"] < 1:
        return "bad_max_iter"
    if normalise_name(row["metric"]) not in METRICS:
        return "bad_metric"
    if row["source_table"] is None or row["source_table"].strip().lower() not in SOURCES:
        return "bad_source"
    return None


def with_row_ordinal(df: DataFrame) -> DataFrame:
    """Adds ``ordinal``: each row's position in (file, row within file) order.

    Uses the Parquet row index of each file plus a running sum of per-file row
    counts (a table of one row per file), so no step sorts the whole table.
    """
    base = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    return base.join(F.broadcast(offsets), "_file").withColumn("ordinal", F.col("_offset") + F.col("_row")).drop(
        "_file", "_row", "_offset"
    )


def _stride(df: DataFrame, stride: int) -> DataFrame:
    if stride == 1:
        return df
    return with_row_ordinal(df).where(F.col("ordinal") % stride == 0).drop("ordinal")


def _points_for(spark: SparkSession, data_dir: str, source: str, stride: int, on_earth: bool) -> tuple[DataFrame, int]:
    if source == "taxi_trips":
        points = pickup_points(_stride(read_table(spark, data_dir, "taxi_trips"), stride))
        return geo_points(points) if on_earth else points, 2
    if source == "trip_vectors":
        tv = _stride(read_table(spark, data_dir, "trip_vectors"), stride)
        from tessera.operators.prepare import valid_vectors

        return tv.where(valid_vectors(F.col("features"), VECTOR_DIMS)).select(
            F.col("vec_id").alias("point_id"), "features"
        ), VECTOR_DIMS
    if source == "zone_profiles":
        zp = zone_profiles(spark, data_dir)
        if stride > 1:
            zp = _stride(read_table(spark, data_dir, "zone_profiles"), stride).join(zp.select("zone_id"), "zone_id", "left_semi")
        return zp.select(F.col("zone_id").alias("point_id"), F.col("hourly_share").alias("features")), PROFILE_DIMS
    raise ValueError(f"unknown source {source!r}")


class PointSets:
    """Cached point sets shared by the requested runs, one per (source, stride).

    Each set is scanned, validated and cached once, with its bounds taken from the
    cache, or from all points if it is a sample; runs on the same source and stride reuse it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark, self.data_dir, self.out_dir = spark, data_dir, out_dir
        self.sets: dict[tuple, tuple] = {}
        self.lines = None

    def get(self, source: str, stride: int, metric: str):
        norms = metric in lloyd.NORM_METRICS
        # Great-circle fits take only coordinates that exist on Earth.
        on_earth = metric == "great_circle"
        key = (source, stride, norms, on_earth)
        if key not in self.sets:
            if source == "trip_lines":
                if self.lines is None:
                    lines = read_table(self.spark, self.data_dir, "trip_lines")
                    self.lines = prepare_lines(self.spark, lines, join_path(self.out_dir, "lines"))
                space = lloyd.DenseSpace(2, norms=norms)
                cached = lloyd.prepare(self.lines.points, space, keep=["ordinal"])
                self.sets[key] = (space, cached, self.lines.bounds)
            else:
                points, dims = _points_for(self.spark, self.data_dir, source, stride, on_earth)
                space = lloyd.DenseSpace(dims, norms=norms)
                cached = lloyd.prepare(points, space)
                # Start centres are drawn in the box of all points, sampled or not.
                every = None if stride == 1 else _points_for(self.spark, self.data_dir, source, 1, on_earth)[0]
                bounds = lloyd.prepared_bounds(cached, space) if every is None else bounds_row(every, dims)
                self.sets[key] = (space, cached, bounds)
        return self.sets[key]

    def release(self) -> None:
        for _, cached, _ in self.sets.values():
            lloyd.release(cached)
        self.sets.clear()


def run_one(sets: PointSets, row) -> lloyd.Fit:
    """Fit one valid request on its source's cached points."""
    source = row["source_table"].strip().lower()
    metric = normalise_name(row["metric"])
    tol = row["tol"] if row["tol"] is not None else 0.0
    max_iter = row["max_iter"] if row["max_iter"] is not None else 300
    stride = int(row["stride"])
    space, cached, bounds = sets.get(source, 1 if source == "trip_lines" else stride, metric)
    if metric == "great_circle" and space.dims != 2:
        raise ValueError("great-circle distance needs (lon, lat) points")
    if any(lo is None for lo, _ in bounds):
        raise ValueError("there are no points to fit")
    init = random_centers(bounds, int(row["k"]), int(row["seed"]))
    points = cached.where(F.col("ordinal") % stride == 0) if source == "trip_lines" else cached
    return lloyd.fit_prepared(points, space, init, metric=metric, tol=tol, max_iter=max_iter)


def run_requested_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every requested run, fit the valid ones and report one row per request."""
    configs = read_table(spark, data_dir, "run_configs").orderBy("run_id").collect()
    out_dir = job_dir(spark, "requested_runs")
    verdicts = [(row, reject_reason(row)) for row in configs]
    sets = PointSets(spark, data_dir, out_dir)
    results = []
    try:
        for row, reason in verdicts:
            if reason is not None:
                results.append((int(row["run_id"]), "rejected", reason, None, None, None, None))
                continue
            try:
                fit = run_one(sets, row)
            except (ValueError, PySparkException, Py4JJavaError) as err:
                log.warning("run %s failed: %s", row["run_id"], err)
                results.append((int(row["run_id"]), "failed", "no_fit", None, None, None, None))
                continue
            model_path = join_path(out_dir, "models", f"run_id={int(row['run_id'])}")
            save_centroids(centroid_frame(spark, fit.model_rows()), model_path)
            results.append(
                (int(row["run_id"]), "ok", None, int(fit.n_points), len(fit.centers), fit.iterations, fit.converged)
            )
    finally:
        sets.release()
    schema = "run_id bigint, status string, reason string, n_points bigint, n_clusters int, iterations int, converged boolean"
    return spark.createDataFrame(results, schema)
