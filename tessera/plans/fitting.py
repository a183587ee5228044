"""Shared building blocks for the clustering jobs: start centres, fit, summaries.

The jobs differ only in where points come from, which metric assigns them and how
the start centres are chosen; the rounds themselves are
:func:`tessera.operators.lloyd.fit`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tessera.operators import lloyd
from tessera.sources.models import centroid_frame, save_centroids
from tessera.sources.tables import stored, write_table
from tessera.workspace import join_path

DEFAULT_K = 10
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 300


def random_seed() -> int:
    """A fresh seed for the unseeded fit, different on every call."""
    return int.from_bytes(os.urandom(4), "big")


def fit_dense(
    points: DataFrame,
    dims: int,
    init: Sequence[Sequence[float]],
    metric="euclidean",
    tol: float = 0.0,
    max_iter: int = DEFAULT_MAX_ITER,
    on_round=None,
) -> lloyd.Fit:
    return lloyd.fit(points, lloyd.DenseSpace(dims), init, metric=metric, tol=tol, max_iter=max_iter, on_round=on_round)


def summary_schema(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField("cluster_id", IntegerType(), False)]
        + [StructField(n, DoubleType(), True) for n in names]
        + [
            StructField("n_points", LongType(), False),
            StructField("iterations", IntegerType(), False),
            StructField("converged", BooleanType(), False),
        ]
    )


def fit_summary(spark: SparkSession, fit: lloyd.Fit, names: Sequence[str] = ("center_lon", "center_lat")) -> DataFrame:
    """One row per final cluster: id, centre coordinates, size, rounds, converged."""
    rows = [
        (i, *[float(v) for v in c], int(n), fit.iterations, fit.converged)
        for i, (c, n) in enumerate(zip(fit.centers, fit.sizes))
    ]
    return spark.createDataFrame(rows, summary_schema(names))


def history_frame(spark: SparkSession, fit: lloyd.Fit) -> DataFrame:
    schema = StructType(
        [
            StructField("iteration", IntegerType(), False),
            StructField("n_clusters", IntegerType(), False),
            StructField("n_moved", LongType(), False),
        ]
    )
    rows = [(r.iteration, r.n_clusters, r.n_moved) for r in fit.history]
    return spark.createDataFrame(rows, schema)


def labelled_points(points: DataFrame, fit: lloyd.Fit, keep: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Every point with its final cluster and that cluster's mean from the last round.

    ``keep`` names columns of ``points`` carried through; ``names`` name the
    coordinates (``center_<name>`` for the centre).
    """
    space = fit.space
    cid, _, dims = lloyd.label_columns(space, fit.assign_centers, fit.relabel, fit.centers, fit.metric)
    projected = space.project(points, keep=[*keep, "features"])
    f = F.col("features")
    return projected.select(
        *keep,
        *[f.getItem(i).alias(n) for i, n in enumerate(names)],
        cid.alias("cluster_id"),
        *[d.alias(f"center_{n}") for d, n in zip(dims, names)],
    )


def store_fit(spark: SparkSession, fit: lloyd.Fit, labelled: DataFrame | None, out_dir: str) -> DataFrame:
    """Write the final centroid table and, if given, the labelled points table.

    Returns the stored centroid table.
    """
    model = centroid_frame(spark, fit.model_rows())
    save_centroids(model, join_path(out_dir, "centroids"))
    if labelled is not None:
        write_table(labelled, join_path(out_dir, "labelled_points"))
    return spark.read.parquet(join_path(out_dir, "centroids"))


def stored_summary(spark: SparkSession, fit: lloyd.Fit, out_dir: str, names=("center_lon", "center_lat")) -> DataFrame:
    return stored(spark, fit_summary(spark, fit, names), join_path(out_dir, "summary"))


# --------------------------------------------------------------------------- reference SQL
# A DuckDB statement of a whole two-dimensional fit, used by tests to state what
# the fit jobs return.  Sums go through DECIMAL so the result does not depend on
# the order in which DuckDB adds rows.


def md5_init_sql(points: str, k: int, seed: int, floor_max_at_zero: bool = False) -> str:
    """``cid, cx, cy``: k start centres by the md5 rule inside the box of ``points``."""
    hx = "greatest(max(x), 0.0)" if floor_max_at_zero else "max(x)"
    hy = "greatest(max(y), 0.0)" if floor_max_at_zero else "max(y)"
    u = "(('0x' || substr(md5('{seed}:' || c || ':{d}'), 1, 8))::UBIGINT / 4294967296.0)"
    return f"""
SELECT CAST(c AS INTEGER) AS cid,
       lx + {u.format(seed=seed, d=0)} * (hx - lx) AS cx,
       ly + {u.format(seed=seed, d=1)} * (hy - ly) AS cy
FROM range({k}) r(c),
     (SELECT min(x) AS lx, {hx} AS hx, min(y) AS ly, {hy} AS hy FROM ({points}))
"""


EUCLIDEAN_SQL = "sqrt((c.cx - p.x) * (c.cx - p.x) + (c.cy - p.y) * (c.cy - p.y))"
MANHATTAN_SQL = "abs(p.x - c.cx) + abs(p.y - c.cy)"
ZERO_SQL = "0.0"
GREAT_CIRCLE_SQL = """6372797.560856 * acos(greatest(-1.0, least(1.0,
    sin(p.y / 180.0 * pi()) * sin(c.cy / 180.0 * pi())
  + cos(p.y / 180.0 * pi()) * cos(c.cy / 180.0 * pi()) * cos(p.x / 180.0 * pi() - c.cx / 180.0 * pi()))))"""


def lloyd_sql(points: str, init: str, distance: str, tol: float = 0.0, max_iter: int = 300) -> str:
    """``WITH RECURSIVE`` prefix defining ``fit(it, cid, old, cx, cy, n, moved)``.

    ``points`` yields ``pid, x, y``; ``init`` yields ``cid, cx, cy``; ``distance``
    is written over ``p.x, p.y, c.cx, c.cy``.  Round 0 holds the start centres.
    """
    return f"""
WITH RECURSIVE
pts AS ({points}),
fit(it, cid, old, cx, cy, n, moved) AS (
  SELECT 0, cid, cid, cx, cy, CAST(0 AS BIGINT), CAST(1 AS BIGINT) FROM ({init})
  UNION ALL
  (
    WITH cur AS (SELECT * FROM fit),
    go AS (SELECT max(moved) AS m, max(it) AS it FROM cur),
    a AS (
      SELECT p.pid, p.x, p.y, arg_min(c.cid, ({distance}, c.cid)) AS cid
      FROM pts p, cur c GROUP BY p.pid, p.x, p.y
    ),
    m AS (
      SELECT cid AS old,
             CAST(sum(CAST(x AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS nx,
             CAST(sum(CAST(y AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS ny,
             count(*) AS n
      FROM a GROUP BY cid
    )
    SELECT go.it + 1, CAST(row_number() OVER (ORDER BY m.old) - 1 AS INTEGER), m.old, m.nx, m.ny, m.n,
           CAST(NOT (sqrt(abs(m.nx - cur.cx) + abs(m.ny - cur.cy)) <= {float(tol)!r}) AS BIGINT)
    FROM m JOIN cur ON m.old = cur.cid, go
    WHERE go.m > 0 AND go.it < {int(max_iter)}
  )
)
"""


def fit_summary_sql(prefix: str, x: str = "center_lon", y: str = "center_lat", converged: bool = True) -> str:
    """One row per final cluster of a :func:`lloyd_sql` fit."""
    flag = ", (SELECT max(moved) FROM fit WHERE it = (SELECT max(it) FROM fit)) = 0 AS converged" if converged else ""
    return prefix + f"""
SELECT cid AS cluster_id, cx AS {x}, cy AS {y}, n AS n_points, it AS iterations{flag}
FROM fit WHERE it = (SELECT max(it) FROM fit)
"""


def fit_history_sql(prefix: str) -> str:
    """Per round of a :func:`lloyd_sql` fit: clusters kept and centres moved."""
    return prefix + """
SELECT it AS iteration, CAST(count(*) AS INTEGER) AS n_clusters, sum(moved) AS n_moved
FROM fit WHERE it > 0 GROUP BY it
"""


def members_sql(prefix: str, distance: str, cols: str = "p.pid, p.x, p.y", at: str = "(SELECT max(it) FROM fit)") -> str:
    """Points of a :func:`lloyd_sql` fit labelled as round ``at`` left them.

    Each point is assigned by the centres of the round before ``at`` and carries
    the new ``cid`` and centre ``cx, cy`` of its cluster after round ``at``.
    Adds ``mem(...)`` to the ``WITH`` list started by ``prefix``.
    """
    return prefix.rstrip() + f""",
fin AS (SELECT * FROM fit WHERE it = {at}),
prev AS (SELECT * FROM fit WHERE it = {at} - 1),
mem AS (
  SELECT a.*, fin.cid, fin.cx, fin.cy
  FROM (SELECT {cols}, arg_min(c.cid, ({distance}, c.cid)) AS old FROM pts p, prev c GROUP BY {cols}) a
  JOIN fin ON a.old = fin.old
)
"""


def md5_init_list_sql(points: str, dims: int, k: int, seed: int) -> str:
    """``cid, c``: k md5-rule start centres as lists, inside the box of ``points(v)``."""
    u = f"(('0x' || substr(md5('{seed}:' || c || ':' || (i - 1)), 1, 8))::UBIGINT / 4294967296.0)"
    return f"""
SELECT CAST(c AS INTEGER) AS cid, list(lo + {u} * (hi - lo) ORDER BY i) AS c
FROM range({k}) r(c),
     (SELECT i, min(v[i]) AS lo, max(v[i]) AS hi FROM ({points}), range(1, {dims + 1}) d(i) GROUP BY i)
GROUP BY c
"""


def cosine_list_sql(dims: int) -> str:
    """Cosine distance between ``p.v`` and ``c.c`` (1 for a zero vector)."""
    fold = "list_sum(list_transform(range(1, %d), lambda i: {f}))" % (dims + 1)
    dot = fold.format(f="p.v[i] * c.c[i]")
    den = f"greatest(sqrt({fold.format(f='p.v[i] * p.v[i]')}) * sqrt({fold.format(f='c.c[i] * c.c[i]')}), {dot})"
    return f"(1.0 - coalesce({dot} / nullif({den}, 0.0), 0.0))"


def lloyd_list_sql(points: str, init: str, distance: str, dims: int, tol: float = 0.0, max_iter: int = 300) -> str:
    """Like :func:`lloyd_sql` for points ``pid, v`` and centres ``cid, c`` as lists."""
    return f"""
WITH RECURSIVE
pts AS ({points}),
fit(it, cid, old, c, n, moved) AS (
  SELECT 0, cid, cid, c, CAST(0 AS BIGINT), CAST(1 AS BIGINT) FROM ({init})
  UNION ALL
  (
    WITH cur AS (SELECT * FROM fit),
    go AS (SELECT max(moved) AS m, max(it) AS it FROM cur),
    a AS (SELECT p.pid, p.v, arg_min(c.cid, ({distance}, c.cid)) AS cid FROM pts p, cur c GROUP BY p.pid, p.v),
    e AS (
      SELECT a.cid, d.i, sum(CAST(a.v[d.i] AS DECIMAL(38, 18))) AS s, count(*) AS n
      FROM a, range(1, {dims + 1}) d(i) GROUP BY a.cid, d.i
    ),
    m AS (SELECT cid AS old, list(CAST(s AS DOUBLE) / n ORDER BY i) AS nc, max(n) AS n FROM e GROUP BY cid)
    SELECT go.it + 1, CAST(row_number() OVER (ORDER BY m.old) - 1 AS INTEGER), m.old, m.nc, m.n,
           CAST(NOT (sqrt(list_sum(list_transform(range(1, {dims + 1}), lambda i: abs(m.nc[i] - cur.c[i]))))
                     <= {float(tol)!r}) AS BIGINT)
    FROM m JOIN cur ON m.old = cur.cid, go
    WHERE go.m > 0 AND go.it < {int(max_iter)}
  )
)
"""


def list_labels_sql(prefix: str, distance: str) -> str:
    """Each point's cluster id after the last round of a :func:`lloyd_list_sql` fit, as ``lab(pid, cid)``."""
    return prefix.rstrip() + f""",
fin AS (SELECT * FROM fit WHERE it = (SELECT max(it) FROM fit)),
prev AS (SELECT * FROM fit WHERE it = (SELECT max(it) FROM fit) - 1),
lab AS (
  SELECT a.pid, fin.cid
  FROM (SELECT p.pid, arg_min(c.cid, ({distance}, c.cid)) AS old FROM pts p, prev c GROUP BY p.pid) a
  JOIN fin ON a.old = fin.old
)
"""
