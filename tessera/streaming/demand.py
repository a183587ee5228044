"""Live demand: how many trips start per hour and cluster, counted as they stream in.

The stream's state remembers each combination of hour, cluster and trip, so a trip that is
delivered again adds nothing, however much later that happens.  What a micro-batch sees for
the first time is counted and stored under the batch's number.  Demand is the sum over all
batches: a late trip corrects its own hour, a replayed batch replaces its own counts, and the
order of arrival does not matter.

The state has no time limit and grows with the number of trips.  It is spread over the
shuffle partitions; for long histories let Spark keep it on disk, with the RocksDB provider in
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import hour_start
from tessera.operators.prepare import pickup_points
from tessera.plans.pickups import assigned_to, dense_seed_centers
from tessera.streaming.trips import run_to_end, trip_stream
from tessera.workspace import job_dir, join_path


def count_new_trips(stream: DataFrame, centers: Sequence[Sequence[float]], out_dir: str) -> None:
    """Process all trips that have arrived, going on where an earlier call with this ``out_dir`` stopped."""
    pickups = pickup_points(stream, keep=[hour_start(stream, "pickup_ts").alias("hour_start")])
    first_seen = (
        assigned_to(pickups, [list(c) for c in centers])
        .select("hour_start", "cluster_id", "point_id")
        .dropDuplicates(["hour_start", "cluster_id", "point_id"])
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start", "cluster_id").agg(F.count(F.lit(1)).alias("n_trips"))
        counts.write.mode("overwrite").parquet(join_path(out_dir, "new_trips", f"batch_id={batch_id}"))

    query = (
        first_seen.writeStream.foreachBatch(store)
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def hourly_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trips per hour and cluster, over everything counted so far."""
    counts = spark.read.parquet(join_path(out_dir, "new_trips"))
    return counts.groupBy("hour_start", "cluster_id").agg(F.sum("n_trips").alias("n_trips"))


def streaming_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per clock hour and nearest ``pickup10`` centre, from the stream of trip records."""
    out = job_dir(spark, "hourly_demand")
    count_new_trips(trip_stream(spark, data_dir), dense_seed_centers(spark, data_dir, "pickup10"), out)
    return hourly_demand(spark, out)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statement over the same tables (registered as views under their names).

HOURLY_DEMAND_SQL = """
WITH s AS (SELECT DISTINCT cluster_id, center FROM centroid_seeds WHERE seed_set = 'pickup10'),
p AS (
  SELECT row_number() OVER () AS rid, trip_id, date_trunc('hour', pickup_ts) AS hour_start, pickup_lon AS x, pickup_lat AS y
  FROM taxi_trips
  WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
),
n AS (
  SELECT p.rid, p.trip_id, p.hour_start, s.cluster_id FROM p, s
  QUALIFY row_number() OVER (
    PARTITION BY p.rid ORDER BY sqrt((s.center[1] - x) * (s.center[1] - x) + (s.center[2] - y) * (s.center[2] - y)), s.cluster_id
  ) = 1
)
SELECT hour_start, cluster_id, count(DISTINCT trip_id) AS n_trips FROM n GROUP BY hour_start, cluster_id
"""
