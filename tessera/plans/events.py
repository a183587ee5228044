"""Clustering events by time of day and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import seconds_of_day
from tessera.operators.prepare import is_finite
from tessera.operators import lloyd
from tessera.plans.fitting import DEFAULT_K, DEFAULT_SEED, EUCLIDEAN_SQL, fit_summary, fit_summary_sql, lloyd_sql, md5_init_sql
from tessera.sources.tables import read_table


def event_points(events: DataFrame) -> DataFrame:
    """One point per event with a timestamp and a finite value.

    x is the second of the day, y the amount in cents rounded half up; both are
    whole numbers, so cluster sums are exact.
    """
    ok = F.col("ts").isNotNull() & is_finite(F.col("value"))
    x = seconds_of_day(events, "ts").cast("double")
    y = F.floor(F.col("value") * 100 + 0.5).cast("double")
    return events.where(ok).select(F.col("event_id").alias("point_id"), F.array(x, y).alias("features"))


def flagship_events_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 10, seed 42) of events by time of day and amount: centres and sizes."""
    points = event_points(read_table(spark, data_dir, "events"))
    fit = lloyd.fit_in_box(points, lloyd.DenseSpace(2), DEFAULT_K, DEFAULT_SEED)
    return fit_summary(spark, fit, ("center_x", "center_y")).drop("converged")


# DuckDB statement of the same fit over the events table (registered as a view).
_EVENT_XY = """
SELECT row_number() OVER () AS pid,
       CAST(hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS DOUBLE) AS x,
       floor(value * 100 + 0.5) AS y
FROM events WHERE ts IS NOT NULL AND value IS NOT NULL AND isfinite(value)
"""

EVENTS_CLUSTERING_SQL = fit_summary_sql(
    lloyd_sql(_EVENT_XY, md5_init_sql(_EVENT_XY, 10, 42), EUCLIDEAN_SQL), "center_x", "center_y", converged=False
)
