"""Clustering taxi pickups: the fits, their variants and the one-round operators.

Points are valid pickups of ``taxi_trips``: rows whose ``pickup_lon`` and
``pickup_lat`` are both non-null and finite, as ``(lon, lat)``.  Every row counts,
repeated rows included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import euclidean, resolve
from tessera.functions.vectors import Unrolled
from tessera.operators import clusters, lloyd
from tessera.operators.assign import nearest
from tessera.operators.prepare import (
    feature_bounds as bounds_frame,
    pickup_points,
    random_centers,
    random_init as random_init_frame,
    to_points,
    bounds_row,
    valid_vectors,
)
from tessera.plans.fitting import (
    EUCLIDEAN_SQL,
    GREAT_CIRCLE_SQL,
    MANHATTAN_SQL,
    ZERO_SQL,
    fit_history_sql,
    fit_summary_sql,
    lloyd_sql,
    md5_init_sql,
    members_sql,
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    fit_dense,
    fit_summary,
    history_frame,
    labelled_points,
    random_seed,
    store_fit,
    stored_summary,
)
from tessera.sources.models import centroid_frame, load_centroids, save_centroids
from tessera.sources.tables import read_table, store_valid, stored, write_table
from tessera.workspace import job_dir, join_path

NAMES = ("lon", "lat")
SUMMARY_NAMES = ("center_lon", "center_lat")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def points_of(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return pickup_points(trips(spark, data_dir), keep=keep)


def seed_set(spark: SparkSession, data_dir: str, name: str, column: str = "center") -> list[tuple[int, object]]:
    """Centres of one supplied seed set in ``cluster_id`` order (model-sized)."""
    seeds = read_table(spark, data_dir, "centroid_seeds").where(F.col("seed_set") == name)
    ordered = seeds.dropDuplicates(["cluster_id"]).select("cluster_id", column).orderBy("cluster_id")
    return [(int(r["cluster_id"]), r[column]) for r in ordered.collect()]


def dense_seed_centers(spark: SparkSession, data_dir: str, name: str) -> list[list[float]]:
    rows = seed_set(spark, data_dir, name)
    lengths = {len(c) for _, c in rows if c is not None}
    if len(lengths) != 1 or any(c is None for _, c in rows):
        raise ValueError(f"seed set {name!r} does not hold centres of one length")
    return [[float(v) for v in c] for _, c in rows]


# --------------------------------------------------------------------------- fits


def _fit_pickups(
    points: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    metric="euclidean",
    tol: float = 0.0,
    max_iter: int = DEFAULT_MAX_ITER,
    init: list[list[float]] | None = None,
    floor_max_at_zero: bool = False,
    on_round=None,
) -> lloyd.Fit:
    if init is None:
        return lloyd.fit_in_box(
            points, lloyd.DenseSpace(2), k, seed, metric=metric, tol=tol, max_iter=max_iter,
            floor_max_at_zero=floor_max_at_zero, on_round=on_round,
        )
    return fit_dense(points, 2, init, metric=metric, tol=tol, max_iter=max_iter, on_round=on_round)


def pickup_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means of all valid pickups (k = 10, seed 42, to convergence).

    Writes the final centroid table and the labelled points table, and returns one
    row per final cluster: centre, size, rounds run and whether it converged.
    """
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points)
    out = job_dir(spark, "pickup_clustering")
    store_fit(spark, fit, labelled_points(points, fit, ["point_id"], NAMES), out)
    return stored_summary(spark, fit, out)


def seeded_pickup_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means started from the supplied ``pickup10`` centres."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, init=dense_seed_centers(spark, data_dir, "pickup10"))
    return fit_summary(spark, fit, SUMMARY_NAMES)


def reference_bounds_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means with each upper bound floored at zero before drawing centres."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, floor_max_at_zero=True)
    return fit_summary(spark, fit, SUMMARY_NAMES)


def unseeded_pickup_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means from random start centres that differ on every run."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, seed=random_seed())
    return fit_summary(spark, fit, SUMMARY_NAMES)


def manhattan_kmeans_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means assigning by L1 distance with mean updates (seed 7, 50 rounds at most)."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, seed=7, metric="manhattan", max_iter=50)
    return fit_summary(spark, fit, SUMMARY_NAMES)


def geo_points(points: DataFrame) -> DataFrame:
    f = F.col("features")
    return points.where((F.abs(f.getItem(1)) <= 90) & (F.abs(f.getItem(0)) <= 180))


def geo_kmeans_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means assigning by great-circle metres, tol 1e-4, 50 rounds at most."""
    points = geo_points(points_of(spark, data_dir))
    fit = _fit_pickups(points, metric="great_circle", tol=1e-4, max_iter=50)
    return fit_summary(spark, fit, SUMMARY_NAMES)


def zero_metric_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means under the constant-zero distance: everything joins cluster 0."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, metric="zero", max_iter=5)
    return fit_summary(spark, fit, SUMMARY_NAMES)


def service_area(spark: SparkSession, data_dir: str, margin: float = 0.05) -> tuple[float, float, float, float]:
    """(lon_lo, lon_hi, lat_lo, lat_hi) spanned by the zone centres plus a margin."""
    zones = read_table(spark, data_dir, "zone_profiles").where(
        F.col("center_lon").isNotNull() & F.col("center_lat").isNotNull()
    )
    r = zones.agg(
        F.min("center_lon").alias("a"), F.max("center_lon").alias("b"),
        F.min("center_lat").alias("c"), F.max("center_lat").alias("d"),
    ).first()
    return r["a"] - margin, r["b"] + margin, r["c"] - margin, r["d"] + margin


def in_area(area: tuple[float, float, float, float], lon: F.Column, lat: F.Column) -> F.Column:
    lon_lo, lon_hi, lat_lo, lat_hi = area
    return lon.between(lon_lo, lon_hi) & lat.between(lat_lo, lat_hi)


def service_area_points(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Pickups inside the service area, stored with the counts of those inside and outside."""
    f = F.col("features")
    inside = in_area(service_area(spark, data_dir), f.getItem(0), f.getItem(1))
    return store_valid(points_of(spark, data_dir), inside, ["point_id", "features"], out_dir)


def fit_service_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> lloyd.Fit:
    """The pickup k-means over the service area."""
    return _fit_pickups(service_area_points(spark, data_dir, out_dir or job_dir(spark, "service_area")))


def service_area_pickup_clustering(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickup k-means over pickups inside the zones' service area only."""
    return fit_summary(spark, fit_service_area(spark, data_dir, out_dir), SUMMARY_NAMES)


def capped_pickup_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup k-means stopped after five rounds; every point with its latest cluster mean."""
    points = points_of(spark, data_dir)
    fit = _fit_pickups(points, max_iter=5)
    labelled = labelled_points(points, fit, ["point_id"], ("pickup_lon", "pickup_lat"))
    return labelled.select(
        F.col("point_id").alias("trip_id"), "pickup_lon", "pickup_lat", "cluster_id",
        F.col("center_pickup_lon").alias("center_lon"), F.col("center_pickup_lat").alias("center_lat"),
        F.lit(fit.converged).alias("converged"),
    )


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round of the pickup fit: clusters kept and centres moved."""
    points = points_of(spark, data_dir)
    return history_frame(spark, _fit_pickups(points))


def best_of_seeds_clustering(spark: SparkSession, data_dir: str, seeds: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Fit from several seeds over one cached point set; keep the least total squared error."""
    points = points_of(spark, data_dir)
    space = lloyd.DenseSpace(2)
    prepared = lloyd.prepare(points, space)
    try:
        fits = []
        bounds = lloyd.prepared_bounds(prepared, space)
        for seed in seeds:
            init = random_centers(bounds, DEFAULT_K, seed)
            fit = lloyd.fit_prepared(prepared, space, init)
            fits.append((seed, _total_sse(prepared, fit), fit))
    finally:
        lloyd.release(prepared)
    # Fits that end in the same partition have the same error, though their sums may have been
    # added in another order; such ties go to the smaller seed.
    _, least, first = min(fits, key=lambda f: f[1])
    same = [f for f in fits if f[1] == least or sorted(f[2].members) == sorted(first.members)]
    seed, total, fit = min(same, key=lambda f: f[0])
    rows = [
        (int(seed), i, float(c[0]), float(c[1]), int(n), float(total))
        for i, (c, n) in enumerate(zip(fit.centers, fit.sizes))
    ]
    schema = "seed bigint, cluster_id int, center_lon double, center_lat double, n_points bigint, total_sse double"
    return spark.createDataFrame(rows, schema)


def _sq_to_center(space: lloyd.DenseSpace, dims: list) -> F.Column:
    return sum(((F.col(c) - d) * (F.col(c) - d) for c, d in zip(space.cols, dims)), F.lit(0.0))


def _total_sse(prepared: DataFrame, fit: lloyd.Fit) -> float:
    space = fit.space
    _, _, dims = lloyd.label_columns(space, fit.assign_centers, fit.relabel, fit.centers, fit.metric)
    return prepared.agg(F.sum(_sq_to_center(space, dims)).alias("s")).first()["s"]


# --------------------------------------------------------------------------- snapshots


def _snapshot_writer(points: DataFrame, path: str):
    """A round hook that stores each round's full assignment as partition ``iteration``.

    The first round of a fit replaces whatever an earlier fit left at ``path``.
    """
    written = []

    def hook(record: lloyd.Round, assign_centers: list, relabel: list) -> None:
        space = lloyd.DenseSpace(2)
        cid, _, dims = lloyd.label_columns(space, assign_centers, relabel, record.centers, euclidean)
        f = F.col("features")
        snap = space.project(points, keep=["point_id", "features"]).select(
            F.lit(record.iteration).cast("int").alias("iteration"),
            F.col("point_id").alias("trip_id"),
            f.getItem(0).alias("pickup_lon"),
            f.getItem(1).alias("pickup_lat"),
            cid.alias("cluster_id"),
            dims[0].alias("center_lon"),
            dims[1].alias("center_lat"),
        )
        write_table(snap, path, partition_by=["iteration"], keep_others=bool(written))
        written.append(record.iteration)

    return hook


def snapshot_fit(spark: SparkSession, data_dir: str, max_iter: int = 3) -> str:
    """Run the capped pickup fit storing every round; returns the snapshot path."""
    points = points_of(spark, data_dir)
    path = join_path(job_dir(spark, "round_snapshots"), "snapshots")
    _fit_pickups(points, max_iter=max_iter, on_round=_snapshot_writer(points, path))
    return path


def read_snapshot(spark: SparkSession, path: str, iteration: int | None = None) -> DataFrame:
    """One stored round (the last when ``iteration`` is None), partition-pruned."""
    snaps = spark.read.parquet(path)
    if iteration is None:
        iteration = snaps.agg(F.max("iteration")).first()[0]
    return snaps.where(F.col("iteration") == iteration)


def round_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round of a three-round pickup fit, stored partitioned by iteration."""
    path = snapshot_fit(spark, data_dir)
    return spark.read.parquet(path).select(
        "iteration", "trip_id", "pickup_lon", "pickup_lat", "cluster_id", "center_lon", "center_lat"
    )


def final_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stored round of the snapshots: every point with its cluster and centre."""
    path = snapshot_fit(spark, data_dir)
    return read_snapshot(spark, path).drop("iteration").select(
        "trip_id", "pickup_lon", "pickup_lat", "cluster_id", "center_lon", "center_lat"
    )


# --------------------------------------------------------------------------- preparation


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of pickup longitude (dim 0) and latitude (dim 1)."""
    return bounds_frame(points_of(spark, data_dir), 2)


def reference_floored_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds whose upper end never falls below zero."""
    return bounds_frame(points_of(spark, data_dir), 2, floor_max_at_zero=True)


def random_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten md5-rule start centres (seed 42) inside the pickup bounding box."""
    bounds = bounds_row(points_of(spark, data_dir), 2)
    return random_init_frame(spark, bounds, DEFAULT_K, DEFAULT_SEED)


def valid_pickup_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trip rows with finite pickup coordinates as ``point_id, features``, stored with row counts."""
    points = to_points(trips(spark, data_dir), ["pickup_lon", "pickup_lat"], "trip_id")
    return store_valid(points, valid_vectors(F.col("features")), ["point_id", "features"], out_dir or job_dir(spark, "valid_pickups"))


def pickup_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip as a 4-element vector of pickup and drop-off coordinates, nulls kept."""
    return to_points(trips(spark, data_dir), ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"], "trip_id")


def write_points(points: DataFrame, path: str) -> DataFrame:
    """Store points at ``path`` replacing any earlier set, and read them back."""
    return stored(points.sparkSession, points.select("point_id", "features"), path)


def prepared_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups stored as the clustering input table and read back."""
    path = join_path(job_dir(spark, "prepared_points"), "points")
    return write_points(points_of(spark, data_dir), path)


def centroid_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pickup10`` seed model saved as a centroid table and loaded back in order."""
    rows = seed_set(spark, data_dir, "pickup10")
    model = centroid_frame(spark, [(cid, c, 0) for cid, c in rows])
    path = join_path(job_dir(spark, "centroid_table"), "model")
    save_centroids(model, path)
    return load_centroids(spark, path)


# --------------------------------------------------------------------------- one round


def assigned_to(points: DataFrame, centers: list[list[float]], metric="euclidean") -> DataFrame:
    """Points with the ``cluster_id`` and ``distance`` of their nearest centre."""
    f = F.col("features")
    hit = nearest(Unrolled([f.getItem(i) for i in range(len(centers[0]))]), centers, resolve(metric))
    return points.select("*", hit["cluster_id"].alias("cluster_id"), hit["distance"].alias("distance"))


def _seed_assigned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[list[float]]]:
    centers = dense_seed_centers(spark, data_dir, "pickup10")
    return assigned_to(points_of(spark, data_dir), centers), centers


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup with its nearest ``pickup10`` centre and the distance to it."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return assigned.select(F.col("point_id").alias("trip_id"), "cluster_id", "distance")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per ``pickup10`` centre, non-empty clusters only."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return clusters.sizes(assigned)


def centroid_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup of each cluster after one assignment to the ``pickup10`` centres."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return clusters.means(assigned, 2).select(
        "cluster_id", F.col("mean_0").alias("mean_lon"), F.col("mean_1").alias("mean_lat")
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's ascending list of member trip ids, repeats kept."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return clusters.members(assigned).select("cluster_id", F.col("members").alias("trip_ids"))


def cluster_members_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's ascending member trip ids, cut into pages of 1000."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return clusters.member_pages(assigned).select("cluster_id", "page_no", F.col("members").alias("trip_ids"))


def _compacted(assigned: DataFrame) -> DataFrame:
    return clusters.compact(clusters.means(assigned, 2))


def compact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty clusters renumbered from 0 in old order, with their means and sizes."""
    assigned, _ = _seed_assigned(spark, data_dir)
    return _compacted(assigned).select(
        "cluster_id", "old_cluster_id",
        F.col("mean_0").alias("center_lon"), F.col("mean_1").alias("center_lat"), "n_points",
    )


def label_with_new_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup with its cluster's new id and updated mean after one round.

    The model (at most k rows) is broadcast to the points; the join needs no
    shuffle of the points.
    """
    assigned, _ = _seed_assigned(spark, data_dir)
    model = _compacted(assigned).select(
        F.col("old_cluster_id"), F.col("cluster_id").alias("new_id"),
        F.col("mean_0").alias("center_lon"), F.col("mean_1").alias("center_lat"),
    )
    joined = assigned.join(F.broadcast(model), assigned["cluster_id"] == model["old_cluster_id"])
    return joined.select(
        F.col("point_id").alias("trip_id"), F.col("new_id").alias("cluster_id"), "center_lon", "center_lat"
    )


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the ``pickup10`` centres: new centres, sizes, shifts, moved flags."""
    assigned, centers = _seed_assigned(spark, data_dir)
    old = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "old_cluster_id int, old_center array<double>"
    )
    model = _compacted(assigned).join(F.broadcast(old), "old_cluster_id")
    shift = clusters.shift(F.array("mean_0", "mean_1"), F.col("old_center"))
    return model.select(
        "cluster_id", "old_cluster_id",
        F.col("mean_0").alias("center_lon"), F.col("mean_1").alias("center_lat"),
        "n_points", shift.alias("shift"), clusters.moved(shift).alias("moved"),
    )


def merge_partial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day partial sums stored as a table, then merged into exact overall means."""
    centers = dense_seed_centers(spark, data_dir, "pickup10")
    t = trips(spark, data_dir)
    from tessera.functions.time import stored_date

    points = pickup_points(t, keep=[stored_date(t, "pickup_ts").alias("pickup_date")])
    assigned = assigned_to(points, centers)
    path = join_path(job_dir(spark, "partial_centroids"), "partials")
    partials = clusters.partial_sums(assigned, 2, by=["pickup_date"])
    write_table(partials, path, partition_by=["pickup_date"])
    merged = clusters.merge_partials(spark.read.parquet(path), 2)
    return merged.select(
        "cluster_id", F.col("sum_0").alias("sum_lon"), F.col("sum_1").alias("sum_lat"), "n",
        F.col("mean_0").alias("mean_lon"), F.col("mean_1").alias("mean_lat"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names)
# that state what the one-round queries return; tests compare the jobs with them.

VALID_PICKUPS_SQL = """
SELECT trip_id AS point_id, [pickup_lon, pickup_lat] AS features
FROM taxi_trips
WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
"""

PICKUP_BOUNDS_SQL = """
WITH p AS (""" + VALID_PICKUPS_SQL + """)
SELECT 0 AS dim, min(features[1]) AS lo, max(features[1]) AS hi FROM p
UNION ALL
SELECT 1 AS dim, min(features[2]) AS lo, max(features[2]) AS hi FROM p
"""

FLOORED_PICKUP_BOUNDS_SQL = """
SELECT dim, lo, greatest(hi, 0.0) AS hi FROM (""" + PICKUP_BOUNDS_SQL + """)
"""

NEAREST_SEED_CENTRE_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, * FROM (""" + VALID_PICKUPS_SQL + """)),
s AS (SELECT DISTINCT cluster_id, center FROM centroid_seeds WHERE seed_set = 'pickup10'),
d AS (
  SELECT p.rid, p.point_id, p.features, s.cluster_id,
         sqrt((s.center[1] - p.features[1]) * (s.center[1] - p.features[1])
            + (s.center[2] - p.features[2]) * (s.center[2] - p.features[2])) AS distance
  FROM p, s
)
SELECT rid, point_id, features, cluster_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance, cluster_id) = 1
"""

NEAREST_CENTROID_SQL = """
SELECT point_id AS trip_id, cluster_id, distance FROM (""" + NEAREST_SEED_CENTRE_SQL + """)
"""

CLUSTER_SIZES_SQL = """
SELECT cluster_id, count(*) AS n_points FROM (""" + NEAREST_SEED_CENTRE_SQL + """) GROUP BY cluster_id
"""

CENTROID_MEANS_SQL = """
SELECT cluster_id, avg(features[1]) AS mean_lon, avg(features[2]) AS mean_lat
FROM (""" + NEAREST_SEED_CENTRE_SQL + """) GROUP BY cluster_id
"""

CLUSTER_MEMBERS_SQL = """
SELECT cluster_id, list(point_id ORDER BY point_id) AS trip_ids
FROM (""" + NEAREST_SEED_CENTRE_SQL + """) GROUP BY cluster_id
"""

CLUSTER_MEMBERS_PAGED_SQL = """
SELECT cluster_id, page_no, list(point_id ORDER BY point_id) AS trip_ids
FROM (
  SELECT cluster_id, point_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY point_id) - 1) // 1000 AS page_no
  FROM (""" + NEAREST_SEED_CENTRE_SQL + """)
) GROUP BY cluster_id, page_no
"""

COMPACT_CLUSTERS_SQL = """
WITH m AS (
  SELECT cluster_id AS old_cluster_id, avg(features[1]) AS center_lon, avg(features[2]) AS center_lat,
         count(*) AS n_points
  FROM (""" + NEAREST_SEED_CENTRE_SQL + """) GROUP BY cluster_id
)
SELECT CAST(row_number() OVER (ORDER BY old_cluster_id) - 1 AS INTEGER) AS cluster_id,
       old_cluster_id, center_lon, center_lat, n_points
FROM m
"""

LABEL_WITH_NEW_CENTROID_SQL = """
WITH a AS (""" + NEAREST_SEED_CENTRE_SQL + """),
c AS (""" + COMPACT_CLUSTERS_SQL + """)
SELECT a.point_id AS trip_id, c.cluster_id, c.center_lon, c.center_lat
FROM a JOIN c ON a.cluster_id = c.old_cluster_id
"""

KMEANS_STEP_SQL = """
WITH c AS (""" + COMPACT_CLUSTERS_SQL + """),
s AS (SELECT DISTINCT cluster_id, center FROM centroid_seeds WHERE seed_set = 'pickup10')
SELECT c.cluster_id, c.old_cluster_id, c.center_lon, c.center_lat, c.n_points,
       sqrt(abs(c.center_lon - s.center[1]) + abs(c.center_lat - s.center[2])) AS shift,
       sqrt(abs(c.center_lon - s.center[1]) + abs(c.center_lat - s.center[2])) > 0 AS moved
FROM c JOIN s ON c.old_cluster_id = s.cluster_id
"""

MERGED_PARTIAL_CENTROIDS_SQL = """
SELECT cluster_id, sum(features[1]) AS sum_lon, sum(features[2]) AS sum_lat, count(*) AS n,
       sum(features[1]) / count(*) AS mean_lon, sum(features[2]) / count(*) AS mean_lat
FROM (""" + NEAREST_SEED_CENTRE_SQL + """) GROUP BY cluster_id
"""

_PICKUP_XY = """
SELECT row_number() OVER () AS pid, pickup_lon AS x, pickup_lat AS y FROM taxi_trips
WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
"""
_GEO_XY = f"SELECT * FROM ({_PICKUP_XY}) WHERE abs(y) <= 90 AND abs(x) <= 180"
_SEEDED_INIT = """
SELECT DISTINCT cluster_id AS cid, center[1] AS cx, center[2] AS cy FROM centroid_seeds WHERE seed_set = 'pickup10'
"""
_AREA_XY = f"""
SELECT p.* FROM ({_PICKUP_XY}) p,
  (SELECT min(center_lon) - 0.05 AS a, max(center_lon) + 0.05 AS b, min(center_lat) - 0.05 AS c,
          max(center_lat) + 0.05 AS d
   FROM zone_profiles WHERE center_lon IS NOT NULL AND center_lat IS NOT NULL) z
WHERE p.x BETWEEN z.a AND z.b AND p.y BETWEEN z.c AND z.d
"""

_PICKUP_FIT_SQL = lloyd_sql(_PICKUP_XY, md5_init_sql(_PICKUP_XY, 10, 42), EUCLIDEAN_SQL)

PICKUP_CLUSTERING_SQL = fit_summary_sql(_PICKUP_FIT_SQL)
PICKUP_FIT_HISTORY_SQL = fit_history_sql(_PICKUP_FIT_SQL)
SEEDED_PICKUP_CLUSTERING_SQL = fit_summary_sql(lloyd_sql(_PICKUP_XY, _SEEDED_INIT, EUCLIDEAN_SQL))
REFERENCE_BOUNDS_CLUSTERING_SQL = fit_summary_sql(
    lloyd_sql(_PICKUP_XY, md5_init_sql(_PICKUP_XY, 10, 42, floor_max_at_zero=True), EUCLIDEAN_SQL)
)
MANHATTAN_PICKUP_CLUSTERING_SQL = fit_summary_sql(
    lloyd_sql(_PICKUP_XY, md5_init_sql(_PICKUP_XY, 10, 7), MANHATTAN_SQL, max_iter=50)
)
GEO_PICKUP_CLUSTERING_SQL = fit_summary_sql(
    lloyd_sql(_GEO_XY, md5_init_sql(_GEO_XY, 10, 42), GREAT_CIRCLE_SQL, tol=1e-4, max_iter=50)
)
ZERO_METRIC_CLUSTERING_SQL = fit_summary_sql(
    lloyd_sql(_PICKUP_XY, md5_init_sql(_PICKUP_XY, 10, 42), ZERO_SQL, max_iter=5)
)
SERVICE_AREA_CLUSTERING_SQL = fit_summary_sql(lloyd_sql(_AREA_XY, md5_init_sql(_AREA_XY, 10, 42), EUCLIDEAN_SQL))

_PICKUP_ROWS = """
SELECT row_number() OVER () AS pid, trip_id, pickup_lon AS x, pickup_lat AS y, pickup_ts, pickup_zone, cab_id
FROM taxi_trips
WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
"""
_ROW_COLS = "p.pid, p.trip_id, p.x, p.y, p.pickup_ts, p.pickup_zone, p.cab_id"


def pickup_members_sql(max_iter: int = 300) -> str:
    """The pickup fit's points with their final cluster and centre, as a DuckDB ``WITH`` list."""
    prefix = lloyd_sql(_PICKUP_ROWS, md5_init_sql(_PICKUP_ROWS, 10, 42), EUCLIDEAN_SQL, max_iter=max_iter)
    return members_sql(prefix, EUCLIDEAN_SQL, _ROW_COLS)


CAPPED_PICKUP_CLUSTERING_SQL = pickup_members_sql(5) + """
SELECT trip_id, x AS pickup_lon, y AS pickup_lat, cid AS cluster_id, cx AS center_lon, cy AS center_lat,
       (SELECT max(moved) FROM fin) = 0 AS converged
FROM mem
"""

FINAL_ASSIGNMENTS_SQL = pickup_members_sql(3) + """
SELECT trip_id, x AS pickup_lon, y AS pickup_lat, cid AS cluster_id, cx AS center_lon, cy AS center_lat FROM mem
"""

ROUND_SNAPSHOTS_SQL = lloyd_sql(_PICKUP_ROWS, md5_init_sql(_PICKUP_ROWS, 10, 42), EUCLIDEAN_SQL, max_iter=3) + f"""
SELECT a.it AS iteration, a.trip_id, a.x AS pickup_lon, a.y AS pickup_lat, f.cid AS cluster_id,
       f.cx AS center_lon, f.cy AS center_lat
FROM (
  SELECT r.it, {_ROW_COLS}, arg_min(c.cid, ({EUCLIDEAN_SQL}, c.cid)) AS old
  FROM pts p, (SELECT DISTINCT it FROM fit WHERE it > 0) r, fit c
  WHERE c.it = r.it - 1
  GROUP BY r.it, {_ROW_COLS}
) a JOIN fit f ON f.it = a.it AND f.old = a.old
"""


CENTROID_TABLE_SQL = """
SELECT DISTINCT cluster_id, center, CAST(0 AS BIGINT) AS n_points FROM centroid_seeds WHERE seed_set = 'pickup10'
"""

RANDOM_INIT_SQL = f"""
SELECT cid AS cluster_id, [cx, cy] AS center FROM ({md5_init_sql(_PICKUP_XY, 10, 42)})
"""

PICKUP_FEATURE_VECTORS_SQL = """
SELECT trip_id AS point_id, [pickup_lon, pickup_lat, dropoff_lon, dropoff_lat] AS features FROM taxi_trips
"""


def _seed_fit_sql(seed: int) -> str:
    prefix = lloyd_sql(_PICKUP_ROWS, md5_init_sql(_PICKUP_ROWS, 10, seed), EUCLIDEAN_SQL)
    return members_sql(prefix, EUCLIDEAN_SQL, _ROW_COLS) + f"""
SELECT {seed} AS seed, f.cid, f.cx, f.cy, f.n,
       (SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) FROM mem) AS total_sse
FROM fin f
"""


BEST_OF_SEEDS_SQL = (
    "WITH fits AS ("
    + " UNION ALL ".join(f"SELECT * FROM ({_seed_fit_sql(s)})" for s in range(1, 6))
    + """),
least AS (SELECT min(total_sse) AS t FROM fits),
best AS (SELECT min(seed) AS seed FROM fits, least WHERE total_sse <= least.t + 1e-9 * abs(least.t))
SELECT CAST(seed AS BIGINT) AS seed, cid AS cluster_id, cx AS center_lon, cy AS center_lat, n AS n_points, total_sse
FROM fits WHERE seed = (SELECT seed FROM best)
"""
)
