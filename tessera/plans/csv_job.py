"""The CSV clustering job: export lines to labelled pickup points.

Steps, each a Spark job over the line table:

1. read the lines as CSV with a header, merge copies and number the data lines
   in file order (:mod:`tessera.sources.csv_lines`);
2. validate fields 5 and 6 as finite numbers; invalid lines go to a quarantine
   table with their reason instead of aborting the run;
3. store the valid points as the prepared points table (replacing any earlier
   set); reading it back cuts the lineage of the parsing steps;
4. keep every n-th line by ordinal (numbered before invalid lines are dropped);
5. draw start centres in the bounding box of *all* valid lines, sampled or not;
6. run k-means to convergence, storing the initial and every round's centres;
7. label every sampled point with its final cluster and centre.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import euclidean
from tessera.operators import lloyd
from tessera.operators.prepare import bounds_row, random_centers
from tessera.plans.fitting import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    EUCLIDEAN_SQL,
    labelled_points,
    lloyd_sql,
    md5_init_sql,
    members_sql,
)
from tessera.sources import csv_lines
from tessera.sources.models import HISTORY_SCHEMA
from tessera.sources.tables import read_table, store_valid, stored, write_table
from tessera.workspace import job_dir, join_path

SAMPLE_STRIDES = (1, 10, 100)


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line's field count and fields 5 and 6 as trimmed text."""
    scanned = csv_lines.scan(csv_lines.data_lines(lines_of(spark, data_dir)))
    return scanned.select("source_file", "line_no", "n_fields", "field_5", "field_6")


def trip_line_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines whose fields 5 and 6 are finite numbers, as (x, y) points, stored with line counts."""
    parsed = csv_lines.parsed_lines(lines_of(spark, data_dir))
    columns = ["source_file", "line_no", "x", "y"]
    return store_valid(parsed, F.col("reason").isNull(), columns, out_dir or job_dir(spark, "trip_line_points"))


def store_classified(spark: SparkSession, parsed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write classified lines once, partitioned by status; return (points, quarantine).

    One pass over the lines feeds both tables: valid lines are stored as points
    (with their ordinal when the lines were numbered) and rejected lines keep
    their reason and text.  Each is read back with partition pruning.
    """
    path = join_path(out_dir, "classified")
    valid = F.col("reason").isNull()
    ordinal = F.col("ordinal") if "ordinal" in parsed.columns else F.lit(None).cast("long")
    rows = parsed.select(
        "source_file", "line_no", ordinal.alias("ordinal"),
        F.when(valid, F.array("x", "y")).alias("features"),
        "reason", F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    write_table(rows, path, partition_by=["status"], keep_others=False)
    stored_rows = spark.read.parquet(path)
    points = stored_rows.where(F.col("status") == "valid").select("source_file", "line_no", "ordinal", "features")
    bad = stored_rows.where(F.col("status") == "quarantine").select("source_file", "line_no", "reason", "line")
    return points, bad


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line with its reason, stored beside the valid points."""
    parsed = csv_lines.parsed_lines(lines_of(spark, data_dir))
    _, bad = store_classified(spark, parsed, job_dir(spark, "csv_ingest"))
    return bad


def stride_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Every n-th data line in file order, valid or not (not a random sample)."""
    if n < 1:
        raise ValueError("the stride must be at least 1")
    numbered = csv_lines.numbered_lines(lines_of(spark, data_dir))
    return numbered.where(F.col("ordinal") % n == 0).select("source_file", "line_no", "ordinal")


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, valid, sampled and valid-and-sampled for strides 1, 10 and 100."""
    parsed = csv_lines.parsed_lines(lines_of(spark, data_dir), numbered=True)
    valid = F.col("reason").isNull()
    aggs = [F.count(F.lit(1)).alias("lines_read"), F.count_if(valid).alias("lines_valid")]
    for n in SAMPLE_STRIDES:
        kept = F.col("ordinal") % n == 0
        aggs += [F.count_if(kept).alias(f"s{n}"), F.count_if(kept & valid).alias(f"p{n}")]
    wide = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).cast("int").alias("stride"),
                F.col("lines_read").alias("lines_read"),
                F.col("lines_valid").alias("lines_valid"),
                F.col(f"s{n}").alias("lines_sampled"),
                F.col(f"p{n}").alias("points_sampled"),
            )
            for n in SAMPLE_STRIDES
        ]
    )
    return wide.select(F.inline(rows))


# --------------------------------------------------------------------------- the job


@dataclass
class Prepared:
    """Valid points with ordinals, stored, plus the bounds and line counts."""

    points: DataFrame
    bounds: list[tuple[float, float]]
    out_dir: str
    counts: dict


def prepare_lines(spark: SparkSession, lines: DataFrame, out_dir: str, stride: int = 1) -> Prepared:
    """Parse, number and validate the lines in one pass; bounds over all valid lines.

    The quarantine and the prepared points come from one write, and lines read,
    valid and sampled (every ``stride``-th) are counted by an observation on that write, so the raw lines are
    read once.
    """
    parsed = csv_lines.parsed_lines(lines, numbered=True)
    seen = Observation("csv_ingest")
    observed = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_valid"),
        F.count_if(F.col("ordinal") % stride == 0).alias("lines_sampled"),
    )
    points, _ = store_classified(spark, observed, out_dir)
    counts = dict(seen.get)
    bounds = bounds_row(points, 2)
    if any(lo is None for lo, _ in bounds):
        raise ValueError("no valid lines to cluster")
    return Prepared(points, bounds, out_dir, counts)


def write_rounds(spark: SparkSession, init: list, fit: lloyd.Fit, path: str) -> None:
    """Store the initial centres (round 0) and every round's centres in one write."""
    now = dt.datetime.now()
    rows = [(0, 0, i, [float(v) for v in c], 0, len(init), now) for i, c in enumerate(init)]
    for r in fit.history:
        rows += [
            (0, r.iteration, i, [float(v) for v in c], int(n), r.n_clusters, now)
            for i, (c, n) in enumerate(zip(r.centers, r.sizes))
        ]
    write_table(spark.createDataFrame(rows, HISTORY_SCHEMA).drop("run_id").coalesce(1), path, partition_by=["iteration"], keep_others=False)


def fit_lines(
    spark: SparkSession,
    prep: Prepared,
    k: int = DEFAULT_K,
    stride: int = 1,
    seed: int = DEFAULT_SEED,
    tol: float = 0.0,
    max_iter: int = DEFAULT_MAX_ITER,
    metric: str = "euclidean",
    store_rounds: bool = True,
    prepared_cache: DataFrame | None = None,
    on_round=None,
) -> tuple[DataFrame, lloyd.Fit]:
    """Fit on the stride sample of prepared points; returns (sample, fit)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if stride < 1:
        raise ValueError("the stride must be at least 1")
    sample = prep.points.where(F.col("ordinal") % stride == 0)
    init = random_centers(prep.bounds, k, seed)
    space = lloyd.DenseSpace(2)
    if prepared_cache is None:
        fit = lloyd.fit(sample, space, init, metric=metric, tol=tol, max_iter=max_iter, on_round=on_round)
    else:
        cached = prepared_cache.where(F.col("ordinal") % stride == 0)
        fit = lloyd.fit_prepared(cached, space, init, metric=metric, tol=tol, max_iter=max_iter, on_round=on_round)
    if store_rounds:
        write_rounds(spark, init, fit, join_path(prep.out_dir, f"centroids_k{k}_n{stride}"))
    return sample, fit


def cluster_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    k: int = DEFAULT_K,
    stride: int = 1,
    seed: int = DEFAULT_SEED,
    tol: float = 0.0,
    max_iter: int = DEFAULT_MAX_ITER,
    snapshots: bool = False,
) -> DataFrame:
    """The whole CSV job; returns each sampled valid line with its final cluster.

    Fails before reading anything when ``k`` or ``stride`` is below 1.  Writes,
    under ``out_dir``: the quarantine, the prepared points, the line counts
    (``counts``: read, valid, sampled, and sampled valid ones), the initial and per-round centres and,
    with ``snapshots``, every round's full assignment partitioned by iteration.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if stride < 1:
        raise ValueError("the stride must be at least 1")
    prep = prepare_lines(spark, lines, out_dir, stride)
    hook = _snapshot_hook(prep, stride, join_path(out_dir, "snapshots")) if snapshots else None
    sample, fit = fit_lines(spark, prep, k, stride, seed, tol, max_iter, on_round=hook)
    counts = [(prep.counts["lines_read"], prep.counts["lines_valid"], prep.counts["lines_sampled"], fit.n_points)]
    write_table(
        spark.createDataFrame(counts, "lines_read bigint, lines_valid bigint, lines_sampled bigint, points_sampled bigint"),
        join_path(out_dir, "counts"),
    )
    labelled = labelled_points(sample, fit, ["source_file", "line_no"], ("x", "y"))
    result = labelled.select("source_file", "line_no", "x", "y", "cluster_id", "center_x", "center_y")
    return stored(spark, result, join_path(out_dir, "labelled_points"))


def cluster_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str, below: str | None = None, **options) -> DataFrame:
    """:func:`cluster_lines` over CSV files, given as one path, several, or a folder."""
    return cluster_lines(spark, csv_lines.file_lines(spark, paths, below), out_dir, **options)


def _snapshot_hook(prep: Prepared, stride: int, path: str):
    """A round hook storing each round's assignment of the sample as partition ``iteration``."""
    sample = prep.points.where(F.col("ordinal") % stride == 0)
    written = []

    def hook(record: lloyd.Round, assign_centers: list, relabel: list) -> None:
        space = lloyd.DenseSpace(2)
        cid, _, dims = lloyd.label_columns(space, assign_centers, relabel, record.centers, euclidean)
        snap = space.project(sample, keep=["source_file", "line_no", "features"]).select(
            F.lit(record.iteration).cast("int").alias("iteration"), "source_file", "line_no",
            F.col("features").getItem(0).alias("x"), F.col("features").getItem(1).alias("y"),
            cid.alias("cluster_id"), dims[0].alias("center_x"), dims[1].alias("center_y"),
        )
        # The first round of a fit replaces whatever an earlier fit left here.
        write_table(snap, path, partition_by=["iteration"], keep_others=bool(written))
        written.append(record.iteration)

    return hook


def trip_csv_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines to labelled pickup points (k = 10, stride 1, seed 42)."""
    return cluster_lines(spark, lines_of(spark, data_dir), job_dir(spark, "trip_csv_clustering"))


def sampled_fit_full_labels(spark: SparkSession, data_dir: str, stride: int = 100) -> DataFrame:
    """Fit on a 1-in-100 stride sample, then assign every valid line to the sampled model."""
    prep = prepare_lines(spark, lines_of(spark, data_dir), job_dir(spark, "sampled_fit"))
    _, fit = fit_lines(spark, prep, stride=stride)
    from tessera.plans.pickups import assigned_to

    everyone = assigned_to(prep.points, [list(c) for c in fit.centers])
    n_all = everyone.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_all"))
    model = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), int(n)) for i, (c, n) in enumerate(zip(fit.centers, fit.sizes))],
        "cluster_id int, center_x double, center_y double, n_sampled bigint",
    )
    return model.join(n_all, "cluster_id", "left").select(
        "cluster_id", "center_x", "center_y", "n_sampled", F.coalesce("n_all", F.lit(0)).cast("long").alias("n_all")
    )


def clustering_k_stride_sweep(
    spark: SparkSession, data_dir: str, ks=(5, 10, 20), strides=(1, 10, 100)
) -> DataFrame:
    """The CSV job over a grid of k and stride: sample size, clusters, rounds, squared error.

    Lines are parsed and stored once and the valid points cached once; every
    setting then filters the cached points by stride.
    """
    prep = prepare_lines(spark, lines_of(spark, data_dir), job_dir(spark, "k_stride_sweep"))
    space = lloyd.DenseSpace(2)
    cached = lloyd.prepare(prep.points, space, keep=["ordinal"])
    rows = []
    try:
        for n in strides:
            # A sample is cached on its own, so that its rounds don't scan all points.
            sample = cached if n == 1 else cached.where(F.col("ordinal") % n == 0).persist(StorageLevel.MEMORY_AND_DISK)
            for k in ks:
                _, fit = fit_lines(spark, prep, k, n, store_rounds=False, prepared_cache=sample)
                _, _, dims = lloyd.label_columns(space, fit.assign_centers, fit.relabel, fit.centers, fit.metric)
                sq = sum(((F.col(c) - d) * (F.col(c) - d) for c, d in zip(space.cols, dims)), F.lit(0.0))
                sse = sample.agg(F.sum(sq)).first()[0]
                rows.append((k, n, fit.n_points, len(fit.centers), fit.iterations, fit.converged, float(sse)))
            if n > 1:
                lloyd.release(sample)
    finally:
        lloyd.release(cached)
    schema = "k int, stride int, n_points bigint, n_clusters int, iterations int, converged boolean, sse double"
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statement over the same table (registered as a view under its name).

STRIDE_SAMPLE_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, line FROM trip_lines),
l AS (SELECT * FROM d WHERE line_no <> 0 AND regexp_replace(line, '\\r$', '') <> ''),
n AS (SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) - 1 AS ordinal FROM l)
SELECT source_file, line_no, ordinal FROM n WHERE ordinal % 100 = 0
"""

# The CSV reader in DuckDB: each field is matched together with the comma that ends
# it (one is appended to the line), so no look-behind is needed.
_LINES_SQL = """
SELECT source_file, line_no, any_value(line) AS line FROM trip_lines GROUP BY source_file, line_no
"""
_DATA_LINES_SQL = f"""
SELECT source_file, line_no, line, regexp_replace(line, '\\r$', '') AS text
FROM ({_LINES_SQL}) WHERE line_no <> 0 AND regexp_replace(line, '\\r$', '') <> ''
"""
FIELDS_SQL = f"""
SELECT source_file, line_no, line,
       row_number() OVER (ORDER BY source_file, line_no) - 1 AS ordinal,
       list_transform(
         regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
         lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                        THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM ({_DATA_LINES_SQL})
"""
_SCAN_SQL = f"""
SELECT source_file, line_no, line, ordinal, CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN len(fields) > 5 THEN regexp_replace(fields[6], '^\\s+|\\s+$', '', 'g') END AS field_5,
       CASE WHEN len(fields) > 6 THEN regexp_replace(fields[7], '^\\s+|\\s+$', '', 'g') END AS field_6
FROM ({FIELDS_SQL})
"""
_NUMBER = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_NON_FINITE = "'^[+-]?(nan|infinity)$'"
_CLASSIFIED_SQL = f"""
SELECT *,
  CASE WHEN n_fields < 7 THEN 'too_few_fields'
       WHEN field_5 = '' OR field_6 = '' THEN 'empty_feature'
       WHEN regexp_matches(field_5, {_NON_FINITE}, 'i') OR regexp_matches(field_6, {_NON_FINITE}, 'i')
            OR (regexp_matches(field_5, {_NUMBER}) AND NOT isfinite(TRY_CAST(field_5 AS DOUBLE)))
            OR (regexp_matches(field_6, {_NUMBER}) AND NOT isfinite(TRY_CAST(field_6 AS DOUBLE))) THEN 'not_finite'
       WHEN NOT regexp_matches(field_5, {_NUMBER}) OR NOT regexp_matches(field_6, {_NUMBER}) THEN 'not_a_number'
  END AS reason,
  TRY_CAST(field_5 AS DOUBLE) AS x, TRY_CAST(field_6 AS DOUBLE) AS y
FROM ({_SCAN_SQL})
"""

TRIP_CSV_SCAN_SQL = f"SELECT source_file, line_no, n_fields, field_5, field_6 FROM ({_SCAN_SQL})"

TRIP_LINE_POINTS_SQL = f"SELECT source_file, line_no, x, y FROM ({_CLASSIFIED_SQL}) WHERE reason IS NULL"

MALFORMED_LINES_SQL = f"SELECT source_file, line_no, reason, line FROM ({_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"

INGEST_ROW_COUNTS_SQL = f"""
SELECT CAST(n AS INTEGER) AS stride, count(*) AS lines_read, count(*) FILTER (WHERE reason IS NULL) AS lines_valid,
       count(*) FILTER (WHERE ordinal % n = 0) AS lines_sampled,
       count(*) FILTER (WHERE ordinal % n = 0 AND reason IS NULL) AS points_sampled
FROM ({_CLASSIFIED_SQL}), (VALUES (1), (10), (100)) s(n)
GROUP BY n
"""

_VALID_LINE_POINTS = f"""
SELECT ordinal AS pid, source_file, line_no, x, y FROM ({_CLASSIFIED_SQL}) WHERE reason IS NULL
"""


def _csv_fit_sql(stride: int) -> str:
    sample = f"SELECT * FROM ({_VALID_LINE_POINTS}) WHERE pid % {int(stride)} = 0"
    return lloyd_sql(sample, md5_init_sql(_VALID_LINE_POINTS, 10, 42), EUCLIDEAN_SQL)


TRIP_CSV_CLUSTERING_SQL = members_sql(
    _csv_fit_sql(1), EUCLIDEAN_SQL, "p.pid, p.source_file, p.line_no, p.x, p.y"
) + """
SELECT source_file, line_no, x, y, cid AS cluster_id, cx AS center_x, cy AS center_y FROM mem
"""

SAMPLED_FIT_FULL_LABELS_SQL = _csv_fit_sql(100) + f""",
fin AS (SELECT * FROM fit WHERE it = (SELECT max(it) FROM fit)),
everyone AS (
  SELECT p.pid, arg_min(c.cid, ({EUCLIDEAN_SQL}, c.cid)) AS cid
  FROM ({_VALID_LINE_POINTS}) p, fin c GROUP BY p.pid
)
SELECT fin.cid AS cluster_id, fin.cx AS center_x, fin.cy AS center_y, fin.n AS n_sampled,
       (SELECT count(*) FROM everyone e WHERE e.cid = fin.cid) AS n_all
FROM fin
"""


def _sweep_row_sql(k: int, stride: int) -> str:
    sample = f"SELECT * FROM ({_VALID_LINE_POINTS}) WHERE pid % {int(stride)} = 0"
    prefix = lloyd_sql(sample, md5_init_sql(_VALID_LINE_POINTS, k, 42), EUCLIDEAN_SQL)
    return members_sql(prefix, EUCLIDEAN_SQL) + f"""
SELECT CAST({k} AS INTEGER) AS k, CAST({stride} AS INTEGER) AS stride,
       (SELECT count(*) FROM pts) AS n_points,
       (SELECT CAST(count(*) AS INTEGER) FROM fin) AS n_clusters,
       (SELECT max(it) FROM fit) AS iterations,
       (SELECT max(moved) FROM fin) = 0 AS converged,
       (SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) FROM mem) AS sse
"""


K_STRIDE_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_sweep_row_sql(k, n)})" for k in (5, 10, 20) for n in (1, 10, 100)
)
