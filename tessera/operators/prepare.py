"""Turning table rows into validated points, bounds and start centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.seeding import box_point, uniform, uniform_col

INF = float("inf")


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def to_points(df: DataFrame, cols: Sequence[str], id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """``point_id`` and ``features``: the chosen columns cast to double, nulls kept."""
    feats = F.array(*[F.col(c).cast("double") for c in cols])
    return df.select(F.col(id_col).alias("point_id"), feats.alias("features"), *keep)


def valid_vectors(col: Column, dims: int | None = None) -> Column:
    """An array column that is non-null, of length ``dims`` and all elements finite."""
    ok = col.isNotNull() & F.forall(col, is_finite)
    if dims is not None:
        ok = ok & (F.size(col) == dims)
    return ok


def pickup_points(trips: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Valid pickups: ``point_id = trip_id`` and ``features = [pickup_lon, pickup_lat]``.

    Form, not plausibility, is checked: (0, 0) and out-of-range coordinates stay.
    Repeated rows stay repeated.  ``strict`` fails the job on the first row whose
    pickup is missing or not finite instead of dropping it.
    """
    ok = is_finite(F.col("pickup_lon")) & is_finite(F.col("pickup_lat"))
    if strict:
        bad = F.concat(F.lit("invalid pickup in trip "), F.col("trip_id").cast("string"))
        trips = trips.withColumn("pickup_lon", F.when(ok, F.col("pickup_lon")).otherwise(F.raise_error(bad)))
    return trips.where(ok).select(
        F.col("trip_id").alias("point_id"),
        F.array(F.col("pickup_lon"), F.col("pickup_lat")).alias("features"),
        *keep,
    )


def pickup_validity_counts(trips: DataFrame) -> DataFrame:
    """One row: trip rows read, rows kept as pickups and rows dropped."""
    ok = is_finite(F.col("pickup_lon")) & is_finite(F.col("pickup_lat"))
    return trips.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(ok).alias("rows_valid"), F.count_if(~ok).alias("rows_dropped")
    )


def bounds_row(points: DataFrame, dims: int) -> list[tuple[float, float]]:
    """Per-dimension (min, max) collected to the driver: ``dims`` pairs."""
    f = F.col("features")
    aggs = []
    for i in range(dims):
        aggs += [F.min(f.getItem(i)).alias(f"lo{i}"), F.max(f.getItem(i)).alias(f"hi{i}")]
    row = points.agg(*aggs).first()
    return [(row[f"lo{i}"], row[f"hi{i}"]) for i in range(dims)]


def feature_bounds(points: DataFrame, dims: int, floor_max_at_zero: bool = False) -> DataFrame:
    """One row per dimension: ``dim``, ``lo``, ``hi`` over all points.

    ``floor_max_at_zero`` reproduces a running maximum that starts at 0, so an
    all-negative dimension gets ``hi = 0``.
    """
    f = F.col("features")
    wide = points.agg(
        F.array(
            *[
                F.struct(F.lit(i).alias("dim"), F.min(f.getItem(i)).alias("lo"), F.max(f.getItem(i)).alias("hi"))
                for i in range(dims)
            ]
        ).alias("b")
    )
    out = wide.select(F.inline("b"))
    if floor_max_at_zero:
        out = out.withColumn("hi", F.greatest(F.col("hi"), F.lit(0.0)))
    return out.select(F.col("dim").cast("int"), "lo", "hi")


def floor_bounds(bounds: list[tuple[float, float]]) -> list[tuple[float, float]]:
    return [(lo, max(hi, 0.0)) for lo, hi in bounds]


def random_centers(bounds: Sequence[tuple[float, float]], k: int, seed: int) -> list[list[float]]:
    """k centres drawn uniformly inside the box by the md5 rule (on the driver)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return [
        [box_point(lo, hi, uniform(seed, c, d)) for d, (lo, hi) in enumerate(bounds)]
        for c in range(k)
    ]


def random_init(spark: SparkSession, bounds: Sequence[tuple[float, float]], k: int, seed: int) -> DataFrame:
    """The same centres as a DataFrame computed by Spark: ``cluster_id``, ``center``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    cid = F.col("id")
    coords = [
        F.lit(lo) + uniform_col(F.lit(seed), cid, F.lit(d)) * (F.lit(hi) - F.lit(lo))
        for d, (lo, hi) in enumerate(bounds)
    ]
    return spark.range(k).select(cid.cast("int").alias("cluster_id"), F.array(*coords).alias("center"))
