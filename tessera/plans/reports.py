"""Reports over the fitted pickup model: quality, shape, timing, outliers.

Each report fits the pickup model (k = 10, seed 42) and labels every valid pickup
with its final cluster in one narrow projection; the report is then an ordinary
aggregate keyed by ``cluster_id``, combined per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import hour_of_day
from tessera.operators.prepare import pickup_points
from tessera.plans.fitting import labelled_points
from tessera.plans.pickups import NAMES, _fit_pickups, pickup_members_sql, trips

# Salt buckets for per-cluster top-k: a hot cluster is ranked in this many pieces.
TOPK_SALT = 64


def labelled_members(spark: SparkSession, data_dir: str, extra: list[Column] | None = None) -> DataFrame:
    """Valid pickups with ``cluster_id``, centre and ``dist`` to the final centre."""
    t = trips(spark, data_dir)
    keep = extra(t) if callable(extra) else (extra or [])
    points = pickup_points(t, keep=keep)
    fit = _fit_pickups(points)
    kept = ["point_id", *[c for c in points.columns if c not in ("point_id", "features")]]
    labelled = labelled_points(points, fit, kept, NAMES)
    dx = F.col("lon") - F.col("center_lon")
    dy = F.col("lat") - F.col("center_lat")
    return labelled.withColumn("sq", dx * dx + dy * dy).withColumn("dist", F.sqrt(F.col("sq")))


def cluster_quality_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared error per cluster, and each cluster's share of the total."""
    members = labelled_members(spark, data_dir)
    per = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"), F.sum("sq").alias("sse"))
    total = F.sum("sse").over(Window.partitionBy())
    return per.select(
        "cluster_id", "n_points", "sse",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("sse") / total).alias("share"),
    )


def cluster_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, size, member bounding box and member distances per cluster."""
    members = labelled_members(spark, data_dir)
    return members.groupBy("cluster_id").agg(
        F.first("center_lon").alias("center_lon"),
        F.first("center_lat").alias("center_lat"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.avg("dist").alias("mean_dist"), F.max("dist").alias("max_dist"),
    )


def top_per_cluster(members: DataFrame, k: int, order: list[Column], salt_col: Column) -> DataFrame:
    """The first ``k`` rows of each cluster under ``order``, ranked in two steps.

    Rows are first ranked within (cluster, salt) pieces, which bounds the work of
    any one task even when a cluster holds a large share of all rows; only the
    ``k`` best of each piece go on to the final ranking.
    """
    pieces = Window.partitionBy("cluster_id", "_salt").orderBy(*order)
    local = (
        members.withColumn("_salt", F.pmod(salt_col, F.lit(TOPK_SALT)))
        .withColumn("_r", F.row_number().over(pieces))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy("cluster_id").orderBy(*order)
    return local.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def cluster_outliers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickups farthest from their centre in each cluster."""
    members = labelled_members(spark, data_dir).withColumn("_row", F.monotonically_increasing_id())
    top = top_per_cluster(
        members, 10, [F.col("dist").desc(), F.col("point_id").asc()], F.xxhash64("_row")
    )
    return top.select("cluster_id", "rank", F.col("point_id").alias("trip_id"), F.col("dist").alias("distance"))


def cluster_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per cluster and hour of day."""
    members = labelled_members(spark, data_dir, lambda t: [hour_of_day(t, "pickup_ts").alias("hour")])
    return members.groupBy("cluster_id", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pickups")
    )


def cluster_zone_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per cluster and recorded pickup zone (a NULL zone is its own group)."""
    members = labelled_members(spark, data_dir, ["pickup_zone"])
    return members.groupBy("cluster_id", "pickup_zone").agg(F.count(F.lit(1)).alias("n_pickups"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of member-to-centre distance per cluster.

    ``percentile_approx`` is a mergeable sketch, so a hot cluster costs no more
    than any other; values returned are actual distances.
    """
    members = labelled_members(spark, data_dir)
    q = F.percentile_approx("dist", [0.5, 0.95], 10000)
    return members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"), q.alias("q")).select(
        "cluster_id", "n_points", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_distinct_cabs_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cab ids per cluster (HyperLogLog++, 1% relative error)."""
    members = labelled_members(spark, data_dir, ["cab_id"])
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.approx_count_distinct("cab_id", 0.01).alias("n_cabs")
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names),
# built on the whole-fit statement of the pickup model.

_FINAL = pickup_members_sql()
_DIST = "sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))"

CLUSTER_QUALITY_SSE_SQL = _FINAL + """,
s AS (SELECT cid, count(*) AS n_points, sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS sse FROM mem GROUP BY cid)
SELECT cid AS cluster_id, n_points, sse,
       CASE WHEN (SELECT sum(sse) FROM s) = 0 THEN NULL ELSE sse / (SELECT sum(sse) FROM s) END AS share
FROM s
"""

CLUSTER_SUMMARY_REPORT_SQL = _FINAL + f"""
SELECT cid AS cluster_id, any_value(cx) AS center_lon, any_value(cy) AS center_lat, count(*) AS n_points,
       min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat,
       avg({_DIST}) AS mean_dist, max({_DIST}) AS max_dist
FROM mem GROUP BY cid
"""

CLUSTER_HOURLY_COUNTS_SQL = _FINAL + """
SELECT cid AS cluster_id, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS n_pickups
FROM mem GROUP BY cid, hour(pickup_ts)
"""

CLUSTER_ZONE_CROSSTAB_SQL = _FINAL + """
SELECT cid AS cluster_id, pickup_zone, count(*) AS n_pickups FROM mem GROUP BY cid, pickup_zone
"""

CLUSTER_OUTLIERS_TOP10_SQL = _FINAL + f""",
r AS (
  SELECT cid, trip_id, {_DIST} AS distance,
         row_number() OVER (PARTITION BY cid ORDER BY {_DIST} DESC, trip_id) AS rank
  FROM mem
)
SELECT cid AS cluster_id, CAST(rank AS INTEGER) AS rank, trip_id, distance FROM r WHERE rank <= 10
"""
