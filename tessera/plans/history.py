"""Stored round histories: completeness, centre shifts, scoring and resuming.

A history holds one row per (run, round, cluster) with the round's centres.  Rows
repeated identically count once; a round is complete when it holds exactly
``n_clusters`` distinct cluster ids, and torn (incomplete) rounds are never used
as a model.  Histories are small (rounds × k rows per run), but every step here
is still a DataFrame job keyed by ``run_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import normalise_name
from tessera.operators import clusters, lloyd
from tessera.operators.prepare import pickup_points
from tessera.plans.pickups import assigned_to, trips
from tessera.sources.models import HISTORY_SCHEMA, append_history
from tessera.sources.tables import path_exists, read_table
from tessera.workspace import job_dir, join_path


def saved_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_rounds")


def round_status(history: DataFrame) -> DataFrame:
    """Per run and round: distinct clusters stored, recorded size, completeness, last save."""
    rows = history.dropDuplicates()
    return rows.groupBy("run_id", "iteration").agg(
        F.count_distinct("cluster_id").alias("n_rows"),
        F.max("n_clusters").cast("int").alias("n_clusters"),
        F.max("saved_at").alias("last_saved_at"),
    ).withColumn("complete", F.col("n_rows") == F.col("n_clusters"))


def complete_rounds(history: DataFrame) -> DataFrame:
    """Centres of complete rounds only, one row per (run, round, cluster)."""
    status = round_status(history).where("complete").select("run_id", "iteration")
    rows = history.dropDuplicates(["run_id", "iteration", "cluster_id"])
    return rows.join(status, ["run_id", "iteration"])


def shifts(history: DataFrame) -> DataFrame:
    """Shift of each centre between consecutive complete rounds of the same run."""
    done = complete_rounds(history).select("run_id", "iteration", "cluster_id", "center")
    prev = done.select(
        "run_id", (F.col("iteration") + 1).alias("iteration"), "cluster_id", F.col("center").alias("prev_center")
    )
    joined = done.join(prev, ["run_id", "iteration", "cluster_id"])
    return joined.select(
        "run_id", "iteration", "cluster_id", clusters.shift(F.col("center"), F.col("prev_center")).alias("shift")
    )


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored centre moved between consecutive complete rounds."""
    return shifts(saved_rounds(spark, data_dir))


def _pairs(history: DataFrame) -> DataFrame:
    """(run, round) pairs whose round and previous round are both complete."""
    status = round_status(history).where("complete").select("run_id", "iteration")
    prev = status.select("run_id", (F.col("iteration") + 1).alias("iteration"))
    return status.join(prev, ["run_id", "iteration"])


def moved_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete round after a complete round: centres that moved (NaN counts as moved)."""
    history = saved_rounds(spark, data_dir)
    per = shifts(history).groupBy("run_id", "iteration").agg(F.count_if(clusters.moved(F.col("shift"))).alias("n_moved"))
    return _pairs(history).join(per, ["run_id", "iteration"], "left").select(
        "run_id", "iteration", F.coalesce("n_moved", F.lit(0)).cast("long").alias("n_moved")
    )


def run_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored round: clusters stored, completeness, centres moved and largest shift."""
    history = saved_rounds(spark, data_dir)
    status = round_status(history)
    per = shifts(history).groupBy("run_id", "iteration").agg(
        F.count_if(clusters.moved(F.col("shift"))).alias("n_moved"), F.max("shift").alias("max_shift")
    )
    pairs = _pairs(history).withColumn("_pair", F.lit(True))
    out = status.join(pairs, ["run_id", "iteration"], "left").join(per, ["run_id", "iteration"], "left")
    paired = F.col("_pair").isNotNull()
    return out.select(
        "run_id", "iteration", F.col("n_rows").cast("long"), "n_clusters", "complete",
        F.when(paired, F.coalesce("n_moved", F.lit(0))).cast("long").alias("n_moved"),
        F.when(paired, F.col("max_shift")).alias("max_shift"),
        "last_saved_at",
    )


def last_complete_model(history: DataFrame, with_sizes: bool = False) -> DataFrame:
    """Per run, the centres (and with ``with_sizes`` the stored sizes) of its highest complete round."""
    done = complete_rounds(history)
    top = done.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    cols = ["run_id", "iteration", "cluster_id", "center"] + (["n_points"] if with_sizes else [])
    return done.join(top, ["run_id", "iteration"]).select(*cols)


def model_of(history: DataFrame, run_id: int) -> tuple[int, list[list[float]]]:
    """(round, centres in cluster_id order) of a run's last complete round."""
    model = last_complete_model(history).where(F.col("run_id") == run_id).orderBy("cluster_id")
    rows = model.collect()
    if not rows:
        raise ValueError(f"run {run_id} has no complete stored round")
    return int(rows[0]["iteration"]), [[float(v) for v in r["center"]] for r in rows]


def kmeans_model_scoring(spark: SparkSession, data_dir: str, run_id: int = 104) -> DataFrame:
    """Every valid pickup assigned to the last complete stored model of a run."""
    _, centers = model_of(saved_rounds(spark, data_dir), run_id)
    assigned = assigned_to(pickup_points(trips(spark, data_dir)), centers)
    return assigned.select(F.col("point_id").alias("trip_id"), "cluster_id", "distance")


# --------------------------------------------------------------------------- resume


def resume_runs(
    spark: SparkSession,
    history: DataFrame,
    configs: DataFrame,
    points: DataFrame,
    history_path: str,
) -> DataFrame:
    """Continue each stopped run from its last complete round until it ends.

    New rounds are appended to the history table at ``history_path`` (one
    partition per run and round; stored rounds are never rewritten).  Rounds
    found there from an earlier restart count as stored, so a second restart
    continues where the first stopped and never repeats a round.
    """
    if path_exists(spark, history_path):
        history = history.select(*HISTORY_SCHEMA.fieldNames()).unionByName(
            spark.read.parquet(history_path).select(*HISTORY_SCHEMA.fieldNames())
        )
    models = last_complete_model(history, with_sizes=True).orderBy("run_id", "cluster_id").collect()
    by_run: dict[int, tuple[int, list]] = {}
    sizes_by_run: dict[int, list[int]] = {}
    for r in models:
        it, centers = by_run.setdefault(int(r["run_id"]), (int(r["iteration"]), []))
        centers.append([float(v) for v in r["center"]])
        sizes_by_run.setdefault(int(r["run_id"]), []).append(int(r["n_points"]))
    moved_last = _moved_in_last_round(history, {run: it for run, (it, _) in by_run.items()})
    cfg = {int(r["run_id"]): r for r in configs.collect()}
    space = lloyd.DenseSpace(2)
    prepared = lloyd.prepare(points, space)
    out = []
    try:
        for run_id in sorted(by_run):
            start, centers = by_run[run_id]
            c = cfg.get(run_id)
            metric = normalise_name(c["metric"] if c is not None else None)
            tol = c["tol"] if c is not None and c["tol"] is not None else 0.0
            max_iter = c["max_iter"] if c is not None and c["max_iter"] is not None else 300

            def save(record, _assign, _relabel, run_id=run_id):
                now = dt.datetime.now()
                rows = [
                    (run_id, record.iteration, i, [float(v) for v in cen], int(n), record.n_clusters, now)
                    for i, (cen, n) in enumerate(zip(record.centers, record.sizes))
                ]
                append_history(spark.createDataFrame(rows, HISTORY_SCHEMA), history_path)

            done = moved_last.get(run_id)
            converged = done is not None and not any(not v <= tol for v in done)
            if converged or start >= max_iter:
                # Nothing left to run (the stored run converged or used all its rounds):
                # report the stored model as it stands.
                stored_sizes = sizes_by_run.get(run_id, [0] * len(centers))
                for i, (cen, n) in enumerate(zip(centers, stored_sizes)):
                    out.append((run_id, start, i, float(cen[0]), float(cen[1]), int(n), start, converged))
                continue
            fit = lloyd.fit_prepared(
                prepared, space, centers, metric=metric, tol=tol, max_iter=max_iter,
                start_iteration=start, on_round=save,
            )
            for i, (cen, n) in enumerate(zip(fit.centers, fit.sizes)):
                out.append((run_id, start, i, float(cen[0]), float(cen[1]), int(n), fit.iterations, fit.converged))
    finally:
        lloyd.release(prepared)
    schema = (
        "run_id bigint, resumed_from int, cluster_id int, center_lon double, center_lat double, "
        "n_points bigint, iterations int, converged boolean"
    )
    return spark.createDataFrame(out, schema)


def _moved_in_last_round(history: DataFrame, last: dict[int, int]) -> dict[int, list[float]]:
    """Per run, the shifts of its last complete round against the complete round before it.

    Runs whose previous round is missing or torn are absent.
    """
    if not last:
        return {}
    wanted = history.sparkSession.createDataFrame(list(last.items()), "run_id long, iteration int")
    final = lambda table: table.join(F.broadcast(wanted), ["run_id", "iteration"], "left_semi")
    pairs = {(r["run_id"], r["iteration"]) for r in final(_pairs(history)).collect()}
    rows = final(shifts(history)).collect()
    out: dict[int, list[float]] = {}
    for r in rows:
        run, it = int(r["run_id"]), int(r["iteration"])
        if last.get(run) == it and (run, it) in pairs:
            out.setdefault(run, []).append(r["shift"] if r["shift"] is not None else float("nan"))
    return out


def resume_clustering_after_stop(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Restart stored pickup runs from their last complete round and fit to the end.

    Give the same ``history_path`` again to continue from the rounds of an earlier restart.
    """
    history = saved_rounds(spark, data_dir)
    configs = read_table(spark, data_dir, "run_configs")
    points = pickup_points(trips(spark, data_dir))
    path = history_path or join_path(job_dir(spark, "resumed_rounds"), "history")
    return resume_runs(spark, history, configs, points, path)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names).

_COMPLETE_ROUNDS = """
WITH r AS (SELECT DISTINCT * FROM saved_rounds),
st AS (SELECT run_id, iteration, count(DISTINCT cluster_id) AS n_rows, max(n_clusters) AS nc
       FROM r GROUP BY run_id, iteration),
c AS (SELECT DISTINCT r.run_id, r.iteration, r.cluster_id, r.center
      FROM r JOIN st USING (run_id, iteration) WHERE st.n_rows = st.nc)
"""

CENTROID_SHIFT_SQL = _COMPLETE_ROUNDS + """
SELECT a.run_id, a.iteration, a.cluster_id,
       sqrt(list_sum(list_transform(range(1, len(a.center) + 1), lambda i: abs(a.center[i] - b.center[i])))) AS shift
FROM c a JOIN c b ON a.run_id = b.run_id AND a.iteration = b.iteration + 1 AND a.cluster_id = b.cluster_id
"""

MOVED_COUNT_SQL = _COMPLETE_ROUNDS + """,
s AS (
  SELECT a.run_id, a.iteration,
         sqrt(list_sum(list_transform(range(1, len(a.center) + 1), lambda i: abs(a.center[i] - b.center[i])))) AS shift
  FROM c a JOIN c b ON a.run_id = b.run_id AND a.iteration = b.iteration + 1 AND a.cluster_id = b.cluster_id
),
pairs AS (
  SELECT DISTINCT a.run_id, a.iteration FROM c a JOIN c b ON a.run_id = b.run_id AND a.iteration = b.iteration + 1
)
SELECT p.run_id, p.iteration, count(s.shift) FILTER (WHERE s.shift > 0 OR isnan(s.shift)) AS n_moved
FROM pairs p LEFT JOIN s USING (run_id, iteration)
GROUP BY p.run_id, p.iteration
"""

KMEANS_MODEL_SCORING_SQL = _COMPLETE_ROUNDS + """,
last AS (SELECT max(iteration) AS it FROM c WHERE run_id = 104),
m AS (SELECT cluster_id, center FROM c WHERE run_id = 104 AND iteration = (SELECT it FROM last)),
p AS (
  SELECT row_number() OVER () AS rid, trip_id, pickup_lon, pickup_lat FROM taxi_trips
  WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
),
d AS (
  SELECT p.rid, p.trip_id, m.cluster_id,
         sqrt((m.center[1] - p.pickup_lon) * (m.center[1] - p.pickup_lon)
            + (m.center[2] - p.pickup_lat) * (m.center[2] - p.pickup_lat)) AS distance
  FROM p, m
)
SELECT trip_id, cluster_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance, cluster_id) = 1
"""

RUN_ROUND_HISTORY_SQL = _COMPLETE_ROUNDS + """,
s AS (
  SELECT a.run_id, a.iteration,
         sqrt(list_sum(list_transform(range(1, len(a.center) + 1), lambda i: abs(a.center[i] - b.center[i])))) AS shift
  FROM c a JOIN c b ON a.run_id = b.run_id AND a.iteration = b.iteration + 1 AND a.cluster_id = b.cluster_id
),
pairs AS (
  SELECT DISTINCT a.run_id, a.iteration FROM c a JOIN c b ON a.run_id = b.run_id AND a.iteration = b.iteration + 1
),
m AS (
  SELECT p.run_id, p.iteration, count(s.shift) FILTER (WHERE s.shift > 0 OR isnan(s.shift)) AS n_moved,
         max(s.shift) AS max_shift
  FROM pairs p LEFT JOIN s USING (run_id, iteration) GROUP BY p.run_id, p.iteration
),
saved AS (SELECT run_id, iteration, max(saved_at) AS last_saved_at FROM r GROUP BY run_id, iteration)
SELECT st.run_id, st.iteration, st.n_rows, CAST(st.nc AS INTEGER) AS n_clusters, st.n_rows = st.nc AS complete,
       m.n_moved, m.max_shift, saved.last_saved_at
FROM st LEFT JOIN m USING (run_id, iteration) JOIN saved USING (run_id, iteration)
"""
