"""Choose landmarks as taxi stands, so that pickups lie as near to a stand as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.pickups import service_area_points
from tessera.plans.trips import cosine_sql, landmarks, metres_of, nearest_place, with_great_circle_parts
from tessera.workspace import job_dir

STANDS = 10
#: Candidates summed in one scan of the points; compiled code takes no wider rows.
LANDMARKS_PER_PASS = 80
#: Sums of metres closer than this share of their size are a tie.
TIE = 1e-9


def _total_metres(points: DataFrame, chosen: Sequence[tuple], candidates: Sequence[tuple]) -> dict[int, float]:
    """Per candidate: metres from every point to the nearest stand, if it joined the chosen ones.

    One row per task is shuffled, with a sum for each candidate.  The nearer of two places is the
    one with the greater cosine, so metres are worked out only for candidates nearer than all stands.
    """
    if chosen:
        nearest = f"greatest({', '.join(map(cosine_sql, chosen))}, -1D)"
        points = points.select("*", F.expr(nearest).alias("_near")).select("*", F.expr(metres_of("_near")).alias("_nearest"))
    totals = {}
    for i in range(0, len(candidates), LANDMARKS_PER_PASS):
        some = candidates[i : i + LANDMARKS_PER_PASS]
        cosines = points.select("*", *[F.expr(cosine_sql(p)).alias(f"_d{j}") for j, p in enumerate(some)])
        metres = [metres_of(f"_d{j}") for j in range(len(some))]
        if chosen:
            metres = [f"CASE WHEN _d{j} > _near THEN {m} ELSE _nearest END" for j, m in enumerate(metres)]
        sums = cosines.agg(*[F.sum(F.expr(m)) for m in metres]).first()
        totals |= {p[0]: total for p, total in zip(some, sums) if total is not None}
    return totals


def choose_stands(points: DataFrame, places: Sequence[tuple], stands: int = STANDS) -> DataFrame:
    """``step, place_id, mean_metres, n_points`` of up to ``stands`` places, chosen one at a time.

    Each step takes the place that leaves the least sum of metres; ties go to the lowest id.
    Without points every place ties and the means are NULL.
    """
    spark, points = points.sparkSession, with_great_circle_parts(points).drop("features")
    chosen: list[tuple] = []
    sums: list[float] = []
    while len(chosen) < min(stands, len(places)):
        left = [p for p in places if p not in chosen]
        totals = _total_metres(points, chosen, left)
        least = min(totals.values(), default=0.0)
        best = min((p for p in left if totals.get(p[0], 0.0) - least <= TIE * least), key=lambda p: p[0])
        chosen.append(best)
        sums.append(totals.get(best[0], 0.0))
    sizes = {}
    if chosen:
        sizes = {r.place_id: r["count"] for r in nearest_place(points, chosen).groupBy("place_id").count().collect()}
    n = sum(sizes.values())
    rows = [(i + 1, p[0], total / n if n else None, sizes.get(p[0], 0)) for i, (p, total) in enumerate(zip(chosen, sums))]
    return spark.createDataFrame(rows, "step int, place_id bigint, mean_metres double, n_points bigint")


def taxi_stand_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten landmarks as stands for the pickups of the service area."""
    return choose_stands(service_area_points(spark, data_dir, job_dir(spark, "stands")), landmarks(spark, data_dir))
