"""How trips and empty cabs move between the fitted pickup clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.metrics import euclidean, great_circle_metres
from tessera.functions.time import micros_between
from tessera.functions.vectors import Unrolled
from tessera.operators.assign import nearest
from tessera.operators.prepare import is_finite
from tessera.plans.pickups import fit_service_area, in_area, service_area, trips

MINUTE = 60_000_000


def _inside(area: tuple[float, float, float, float], lon: Column, lat: Column) -> Column:
    return is_finite(lon) & is_finite(lat) & in_area(area, lon, lat)


def _cluster(centers: Sequence[Sequence[float]], lon: Column, lat: Column) -> Column:
    return nearest(Unrolled([lon, lat]), centers, euclidean)["cluster_id"]


def trip_flows(rows: DataFrame, area: tuple[float, float, float, float], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Trips from each cluster to each cluster, and their share of the origin's trips.

    Both ends are labelled in one scan; only one row per pair of clusters and task is shuffled.
    """
    ends = [(F.col(f"{end}_lon"), F.col(f"{end}_lat")) for end in ("pickup", "dropoff")]
    counted = rows.where(_inside(area, *ends[0]) & _inside(area, *ends[1])).select(
        _cluster(centers, *ends[0]).alias("from_cluster"), _cluster(centers, *ends[1]).alias("to_cluster")
    )
    flows = counted.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_trips"))
    total = F.sum("n_trips").over(Window.partitionBy("from_cluster"))
    return flows.withColumn("share", F.col("n_trips") / total)


def cluster_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between the clusters of the service area."""
    centers = fit_service_area(spark, data_dir).centers
    return trip_flows(trips(spark, data_dir), service_area(spark, data_dir), centers)


def empty_runs(rows: DataFrame, area: tuple[float, float, float, float], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Runs without a passenger, from each drop-off to the same cab's next pickup, by cluster.

    Repeated rows are one trip.  A run without a known drop-off time, or one that would end
    before it starts, is left out, and so are places outside the area.
    """
    places = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
    one_trip = rows.select("cab_id", "pickup_ts", "trip_id", "dropoff_ts", *places).distinct()
    by_time = Window.partitionBy("cab_id").orderBy("pickup_ts", "trip_id", "dropoff_ts", *places)
    following = F.lead(F.struct("pickup_ts", "pickup_lon", "pickup_lat")).over(by_time)
    runs = one_trip.select("dropoff_ts", "dropoff_lon", "dropoff_lat", following.alias("next")).select(
        "dropoff_ts", "dropoff_lon", "dropoff_lat", "next.*"
    )
    left, reached = (F.col("dropoff_lon"), F.col("dropoff_lat")), (F.col("pickup_lon"), F.col("pickup_lat"))
    counted = runs.where((F.col("dropoff_ts") <= F.col("pickup_ts")) & _inside(area, *left) & _inside(area, *reached))
    metres = great_circle_metres(left[1], left[0], reached[1], reached[0])
    return counted.select(
        _cluster(centers, *left).alias("from_cluster"), _cluster(centers, *reached).alias("to_cluster"),
        F.when((left[0] == reached[0]) & (left[1] == reached[1]), 0.0).otherwise(metres).alias("metres"),
        (micros_between(F.col("dropoff_ts"), F.col("pickup_ts")) / MINUTE).alias("minutes"),
    ).groupBy("from_cluster", "to_cluster").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("metres").alias("mean_metres"), F.median("minutes").alias("median_minutes")
    )


def cab_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs drive empty, between the clusters of the service area."""
    centers = fit_service_area(spark, data_dir).centers
    return empty_runs(trips(spark, data_dir), service_area(spark, data_dir), centers)
