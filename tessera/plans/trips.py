"""Trip-level jobs: great-circle scoring against landmarks, data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tessera.functions import expr as E
from tessera.functions import metrics as M
from tessera.functions.metrics import great_circle_metres
from tessera.operators.assign import spread
from tessera.functions.time import micros_between, stored_date
from tessera.operators.prepare import is_finite, pickup_points
from tessera.plans.pickups import trips
from tessera.sources.tables import read_table

INF = float("inf")

# Landmarks written into one plan step; more of them take more passes over the pickups.
LANDMARKS_PER_PASS = 500


def landmarks(spark: SparkSession, data_dir: str) -> list[tuple[int, float, float, str]]:
    """Landmarks with finite coordinates: ``(place_id, lat, lon, kind)``, model-sized."""
    places = read_table(spark, data_dir, "anchor_places").where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    rows = places.select("place_id", "lat", "lon", "kind").orderBy("place_id").collect()
    return [(int(r.place_id), float(r.lat), float(r.lon), r.kind) for r in rows]


def with_great_circle_parts(points: DataFrame) -> DataFrame:
    """Adds each (lon, lat) point's sin and cos of latitude and longitude in radians."""
    f = F.col("features")
    s1, c1, l1 = M.great_circle_parts(f.getItem(1), f.getItem(0))
    return points.select("*", s1.alias("_s1"), c1.alias("_c1"), l1.alias("_l1"))


def metres_sql(place) -> str:
    parts = (E.column("_s1"), E.column("_c1"), E.column("_l1"))
    lat2, lon2 = (E.SqlExpr(E.double_literal(v)) for v in (place[1], place[2]))
    return E.sql(M.great_circle_from_parts(*parts, lat2, lon2))


def cosine_sql(place) -> str:
    """The cosine of the angle between a place and a point with great-circle parts."""
    own = [E.column(c) for c in ("_s1", "_c1", "_l1")]
    return E.sql(M.great_circle_cosine(own, M.great_circle_parts(*(E.SqlExpr(E.double_literal(v)) for v in place[1:3]))))


def metres_of(cosine: str) -> str:
    """Great-circle metres for the name of a column of :func:`cosine_sql`."""
    return E.sql(M.EARTH_RADIUS_M * E.acos(E.column(cosine)))


def great_circle_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from every valid pickup row to every landmark.

    One generate per partition expands each pickup into one row per landmark; the
    pickup's trigonometric terms are computed once, the landmark's are constants.
    """
    places = landmarks(spark, data_dir)
    points = with_great_circle_parts(spread(pickup_points(trips(spark, data_dir))))
    if not places:
        empty = F.array().cast("array<struct<place_id:bigint,metres:double>>")
        return points.select(F.col("point_id").alias("trip_id"), F.inline(empty))
    scored = []
    for i in range(0, len(places), LANDMARKS_PER_PASS):
        rows = ", ".join(
            f"named_struct('place_id', CAST({p[0]} AS BIGINT), 'metres', {metres_sql(p)})"
            for p in places[i : i + LANDMARKS_PER_PASS]
        )
        scored.append(points.select(F.col("point_id").alias("trip_id"), F.expr(f"inline(array({rows}))")))
    return reduce(DataFrame.unionByName, scored)


def nearest_place(points: DataFrame, places) -> DataFrame:
    """Adds ``place_id`` and ``metres`` of the closest place to points with great-circle parts.

    Many places are compared in several steps, each of which keeps the closest so far.
    """
    near = points.withColumn("_near", F.lit(None).cast("struct<metres:double,place_id:bigint>"))
    for i in range(0, len(places), LANDMARKS_PER_PASS):
        cands = [
            f"named_struct('metres', coalesce({metres_sql(p)}, double('Infinity')), 'place_id', CAST({p[0]} AS BIGINT))"
            for p in places[i : i + LANDMARKS_PER_PASS]
        ]
        # Least skips NULL, which stands for no place yet.
        near = near.withColumn("_near", F.expr(f"least(_near, {', '.join(cands)})"))
    return near.select("*", F.col("_near.place_id").alias("place_id"), F.col("_near.metres").alias("metres")).drop("_near")


def _nearest_landmark(points: DataFrame, places) -> DataFrame:
    return nearest_place(with_great_circle_parts(points), places)


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup row with its closest landmark (ties to the lowest place_id)."""
    places = landmarks(spark, data_dir)
    points = pickup_points(trips(spark, data_dir))
    return _nearest_landmark(points, places).select(F.col("point_id").alias("trip_id"), "place_id", "metres")


def landmark_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landmark: pickups it is nearest to, with mean and largest distance."""
    places = landmarks(spark, data_dir)
    points = pickup_points(trips(spark, data_dir))
    near = _nearest_landmark(points, places)
    per = near.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_pickups"), F.avg("metres").alias("mean_metres"), F.max("metres").alias("max_metres")
    )
    kinds = spark.createDataFrame([(p[0], p[3]) for p in places], "place_id bigint, kind string")
    return per.join(F.broadcast(kinds), "place_id").select(
        "place_id", F.lower(F.trim("kind")).alias("kind"), "n_pickups", "mean_metres", "max_metres"
    )


def pickup_dropoff_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line metres from pickup to drop-off next to the recorded trip distance."""
    t = trips(spark, data_dir)
    coords = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
    ok = is_finite(F.col(coords[0]))
    for c in coords[1:]:
        ok = ok & is_finite(F.col(c))
    metres = great_circle_metres(F.col("pickup_lat"), F.col("pickup_lon"), F.col("dropoff_lat"), F.col("dropoff_lon"))
    return t.where(ok).select("trip_id", metres.alias("metres"), "trip_distance")


def row_fingerprint(df: DataFrame) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of every column of a row (128 bits together).

    Equal rows hash equally: NULL positions are hashed as markers, every NaN
    hashes alike, and -0.0 is folded into 0.0 as SQL equality does.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = c + F.lit(0.0)
        cols += [c, c.isNull()]
    return F.xxhash64(F.lit(1), *cols), F.xxhash64(F.lit(2), *cols)


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once: rows and distinct versions among them.

    Versions compare every column (NULL equal to NULL, NaN equal to NaN) through a
    128-bit row fingerprint, so only ids, fingerprints and counts are shuffled,
    never whole rows; both steps are combined per partition before the shuffle.
    """
    t = trips(spark, data_dir)
    h1, h2 = row_fingerprint(t)
    versions = t.groupBy("trip_id", h1.alias("_h1"), h2.alias("_h2")).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("trip_id").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per.where(F.col("n_rows") > 1)


def late_trip_rows(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per pickup date: rows, rows arriving over an hour after drop-off, largest delay."""
    t = trips(spark, data_dir)
    end = F.when(F.col("dropoff_ts").isNull(), F.col("pickup_ts")).otherwise(
        F.greatest(F.col("pickup_ts"), F.col("dropoff_ts"))
    )
    delay_us = micros_between(end, F.col("ingested_at"))
    delay_s = F.floor(delay_us / F.lit(1_000_000)).cast("long")
    return (
        t.select(stored_date(t, "pickup_ts").alias("pickup_date"), delay_us.alias("us"), delay_s.alias("s"))
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("us") > F.lit(late_after_s * 1_000_000)).alias("n_late"),
            F.max("s").alias("max_delay_s"),
        )
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names).

_GC = """{r} * acos(greatest(-1.0, least(1.0,
      sin({lat1} / 180.0 * pi()) * sin({lat2} / 180.0 * pi())
    + cos({lat1} / 180.0 * pi()) * cos({lat2} / 180.0 * pi()) * cos({lon1} / 180.0 * pi() - {lon2} / 180.0 * pi()))))"""

_VALID = (
    "pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)"
)

GREAT_CIRCLE_DISTANCES_SQL = f"""
SELECT t.trip_id, a.place_id,
       {_GC.format(r=6372797.560856, lat1='t.pickup_lat', lon1='t.pickup_lon', lat2='a.lat', lon2='a.lon')} AS metres
FROM taxi_trips t, anchor_places a
WHERE {_VALID} AND a.lat IS NOT NULL AND a.lon IS NOT NULL AND isfinite(a.lat) AND isfinite(a.lon)
"""

NEAREST_LANDMARK_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM taxi_trips WHERE {_VALID}),
d AS (
  SELECT t.rid, t.trip_id, a.place_id,
         {_GC.format(r=6372797.560856, lat1='t.pickup_lat', lon1='t.pickup_lon', lat2='a.lat', lon2='a.lon')} AS metres
  FROM t, anchor_places a
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND isfinite(a.lat) AND isfinite(a.lon)
)
SELECT trip_id, place_id, metres FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY metres, place_id) = 1
"""

LANDMARK_CATCHMENT_SQL = """
SELECT n.place_id, lower(trim(a.kind)) AS kind, count(*) AS n_pickups, avg(n.metres) AS mean_metres,
       max(n.metres) AS max_metres
FROM (""" + NEAREST_LANDMARK_SQL + """) n JOIN anchor_places a USING (place_id)
GROUP BY n.place_id, a.kind
"""

PICKUP_DROPOFF_GREAT_CIRCLE_SQL = f"""
SELECT trip_id,
       {_GC.format(r=6372797.560856, lat1='pickup_lat', lon1='pickup_lon', lat2='dropoff_lat', lon2='dropoff_lon')} AS metres,
       trip_distance
FROM taxi_trips
WHERE {_VALID} AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
  AND isfinite(dropoff_lon) AND isfinite(dropoff_lat)
"""

REPEATED_TRIP_ROWS_SQL = """
SELECT trip_id, count(*) AS n_rows, count(DISTINCT t) AS n_versions
FROM taxi_trips t GROUP BY trip_id HAVING count(*) > 1
"""

LATE_TRIP_ROWS_SQL = """
WITH d AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date,
         epoch_us(ingested_at) - epoch_us(CASE WHEN dropoff_ts IS NULL THEN pickup_ts
                                              ELSE greatest(pickup_ts, dropoff_ts) END) AS us
  FROM taxi_trips
)
SELECT pickup_date, count(*) AS n_rows, count(*) FILTER (WHERE us > 3600000000) AS n_late,
       CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY pickup_date
"""
