"""A model of the pickup clusters for every day, each fitted from that of the day before.

Models are stored by date.  A refresh fits only the days after the last stored one, so a
new day costs one fit over its own points, however long the history is.  Clusters keep
their ids from day to day; one that is left without points is dropped for good.

Points that arrive late for a day with a model do not change it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import stored_date
from tessera.operators import lloyd
from tessera.operators.prepare import pickup_points
from tessera.plans.fitting import DEFAULT_MAX_ITER
from tessera.plans.pickups import in_area, seed_set, service_area, trips
from tessera.sources.tables import path_exists, write_table
from tessera.workspace import job_dir, join_path

DATE = "pickup_date"
MODEL_SCHEMA = (
    f"{DATE} date, cluster_id int, center array<double>, n_points bigint, shift double, iterations int, converged boolean"
)


def store_by_date(rows: DataFrame, area: tuple[float, float, float, float], path: str) -> DataFrame:
    """The pickups of trip rows inside an area, in a folder for each date; dates stored before are replaced."""
    points = pickup_points(rows, keep=[stored_date(rows, "pickup_ts").alias(DATE)])
    f = F.col("features")
    inside = points.where(in_area(area, f.getItem(0), f.getItem(1)) & F.col(DATE).isNotNull())
    # Rows of a date come together in a few files of bounded size, also if one date holds most of them.
    write_table(inside.hint("rebalance", DATE), path, partition_by=[DATE])
    return rows.sparkSession.read.parquet(path)


def last_model(spark: SparkSession, path: str) -> tuple[object, list[tuple[int, list[float]]]]:
    """The last date with a model, and its centres by cluster id; ``(None, [])`` before the first."""
    if not path_exists(spark, path):
        return None, []
    models = spark.read.schema(MODEL_SCHEMA).parquet(path)
    last = models.agg(F.max(DATE)).first()[0]
    rows = models.where(F.col(DATE) == F.lit(last)).orderBy("cluster_id").collect()
    return last, [(r["cluster_id"], list(r["center"])) for r in rows]


def _day_rows(day, ids: list[int], start: list[list[float]], fit: lloyd.Fit) -> list[tuple]:
    """The day's model, under the ids that the clusters had at the start of the day."""
    places = list(range(len(ids)))
    for finished in fit.history:
        places = [places[old] for old in finished.old_ids]
    return [
        (day, ids[p], [float(v) for v in center], int(n), fit.space.shift(center, start[p]), fit.iterations, fit.converged)
        for p, center, n in zip(places, fit.centers, fit.sizes)
    ]


def refresh(
    points: DataFrame, path: str, start: Sequence[tuple[int, Sequence[float]]], max_iter: int = DEFAULT_MAX_ITER
) -> list:
    """Fit every day of ``points`` after the last one with a model at ``path``; returns those days.

    ``start`` holds cluster ids and centres for the very first day.
    """
    spark = points.sparkSession
    last, model = last_model(spark, path)
    model = model or [(int(i), [float(v) for v in center]) for i, center in start]
    newer = points if last is None else points.where(F.col(DATE) > F.lit(last))
    days = [r[0] for r in newer.select(DATE).distinct().orderBy(DATE).collect()]
    for day in days:
        ids, centers = [i for i, _ in model], [center for _, center in model]
        fit = lloyd.fit(points.where(F.col(DATE) == F.lit(day)), lloyd.DenseSpace(2), centers, max_iter=max_iter)
        rows = _day_rows(day, ids, centers, fit)
        write_table(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), path, partition_by=[DATE])
        model = [(r[1], r[2]) for r in rows]
    return days


def daily_model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each day's clusters of the service area, and how far they moved since the day before.

    With an ``out_dir`` that holds models of earlier days, only later days are fitted.
    """
    out = out_dir or job_dir(spark, "daily_models")
    points = store_by_date(trips(spark, data_dir), service_area(spark, data_dir), join_path(out, "points"))
    refresh(points, join_path(out, "models"), seed_set(spark, data_dir, "pickup10"))
    center = F.col("center")
    return spark.read.schema(MODEL_SCHEMA).parquet(join_path(out, "models")).select(
        DATE, "cluster_id", center.getItem(0).alias("center_lon"), center.getItem(1).alias("center_lat"),
        "n_points", "shift", "iterations", "converged",
    )
