"""Scoring and clustering of feature vectors, sparse tag vectors and profiles.

Anchors (seed centres, profiles, landmarks) are model-sized and embedded in the
plan as literals, so scoring a vector table is one narrow generate per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import metrics as M
from tessera.functions.vectors import MapVec, Unrolled
from tessera.operators import lloyd
from tessera.operators.assign import nearest, score_pairs
from tessera.operators.prepare import is_finite, valid_vectors
from tessera.plans.fitting import (
    DEFAULT_SEED,
    cosine_list_sql,
    list_labels_sql,
    lloyd_list_sql,
    md5_init_list_sql,
)
from tessera.plans.pickups import dense_seed_centers, seed_set
from tessera.sources.tables import read_table, store_valid
from tessera.workspace import job_dir

VECTOR_DIMS = 8
PROFILE_DIMS = 24
EMBEDDING_DIMS = 64
SCORED_METRICS = ("euclidean", "manhattan", "cosine", "tanimoto", "zero")


def trip_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip feature vectors of length 8 with every element finite."""
    tv = read_table(spark, data_dir, "trip_vectors")
    return tv.where(valid_vectors(F.col("features"), VECTOR_DIMS))


def _anchors(spark: SparkSession, data_dir: str, name: str = "profile8") -> list[tuple[int, list[float]]]:
    return list(enumerate(dense_seed_centers(spark, data_dir, name)))


def _score(spark: SparkSession, data_dir: str, metric: str, vecs: DataFrame | None = None) -> DataFrame:
    vecs = trip_vectors(spark, data_dir) if vecs is None else vecs
    point = Unrolled.of_array(F.col("features"), VECTOR_DIMS)
    return score_pairs(vecs, point, _anchors(spark, data_dir), M.resolve(metric), keep=["vec_id"])


def euclidean_distances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Euclidean distance of every valid trip vector to every ``profile8`` anchor.

    The valid vectors are stored with the counts of vectors kept and left out (null,
    wrong length or a bad element).
    """
    table, ok = read_table(spark, data_dir, "trip_vectors"), valid_vectors(F.col("features"), VECTOR_DIMS)
    return _score(spark, data_dir, "euclidean", store_valid(table, ok, ["vec_id", "features"], out_dir or job_dir(spark, "trip_vectors")))


def manhattan_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 distance of every valid trip vector to every ``profile8`` anchor."""
    return _score(spark, data_dir, "manhattan")


def cosine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance (1 for a zero vector) of every valid trip vector to every anchor."""
    return _score(spark, data_dir, "cosine")


def tanimoto_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tanimoto distance (NULL for two zero vectors) of every valid trip vector to every anchor."""
    return _score(spark, data_dir, "tanimoto")


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``1 - distance`` for every vector, anchor and metric, in one pass over the vectors."""
    vecs = trip_vectors(spark, data_dir)
    point = Unrolled.of_array(F.col("features"), VECTOR_DIMS)
    anchors = _anchors(spark, data_dir)
    cols = [
        F.struct(
            F.lit(aid).cast("int").alias("cluster_id"),
            F.lit(name).alias("metric"),
            M.similarity(M.resolve(name))(point, Unrolled.literal(vec)).alias("similarity"),
        )
        for name in SCORED_METRICS
        for aid, vec in anchors
    ]
    return vecs.select("vec_id", F.inline(F.array(*cols)))


def assign_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest ``profile8`` anchor of every vector under each metric, zero included."""
    vecs = trip_vectors(spark, data_dir)
    point = Unrolled.of_array(F.col("features"), VECTOR_DIMS)
    centers = [vec for _, vec in _anchors(spark, data_dir)]
    cols = []
    for name in SCORED_METRICS:
        hit = nearest(point, centers, M.resolve(name))
        distance = F.when(hit["distance"] == F.lit(float("inf")), F.lit(None).cast("double")).otherwise(hit["distance"])
        cols.append(F.struct(F.lit(name).alias("metric"), hit["cluster_id"].alias("cluster_id"), distance.alias("distance")))
    return vecs.select("vec_id", F.inline(F.array(*cols)))


def sparse_tag_vectors(spark: SparkSession, data_dir: str, non_empty: bool = False) -> DataFrame:
    tv = read_table(spark, data_dir, "trip_vectors")
    ok = F.col("tags").isNotNull() & F.forall(F.map_values("tags"), is_finite)
    if non_empty:
        ok = ok & (F.size("tags") > 0)
    return tv.where(ok)


def sparse_euclidean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between sparse trip tags and the ``tags6`` anchors."""
    vecs = sparse_tag_vectors(spark, data_dir)
    anchors = [(cid, {int(k): float(v) for k, v in (m or {}).items()}) for cid, m in seed_set(spark, data_dir, "tags6", "center_tags")]
    return score_pairs(vecs, MapVec(F.col("tags")), anchors, M.euclidean, keep=["vec_id"], sparse=True)


def dense_to_sparse_vectors(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Dense vectors as maps from 0-based index to value, entries above the threshold only."""
    vecs = trip_vectors(spark, data_dir)
    f = F.col("features")
    full = F.map_from_arrays(F.sequence(F.lit(0), F.size(f) - 1), f)
    return vecs.select("vec_id", F.map_filter(full, lambda _k, v: F.abs(v) > threshold).alias("sparse"))


def pairwise_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance and great-circle metres between every ordered pair of ``pickup10`` centres."""
    rows = seed_set(spark, data_dir, "pickup10")
    model = spark.createDataFrame(
        [(cid, [float(v) for v in c]) for cid, c in rows], "cluster_a int, center array<double>"
    )
    point = Unrolled.of_array(F.col("center"), 2)
    cols = [
        F.struct(
            F.lit(cid).cast("int").alias("cluster_b"),
            M.euclidean(point, Unrolled.literal(c)).alias("euclidean"),
            M.great_circle_lonlat(point, Unrolled.literal(c)).alias("metres"),
        )
        for cid, c in rows
    ]
    return model.select("cluster_a", F.inline(F.array(*cols))).where(F.col("cluster_a") != F.col("cluster_b"))


# --------------------------------------------------------------------------- profiles


def zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    zp = read_table(spark, data_dir, "zone_profiles")
    return zp.where(valid_vectors(F.col("hourly_share"), PROFILE_DIMS))


def zone_profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity between the hourly profiles of every ordered pair of zones.

    Zone profiles are a lookup table with one row per zone, so they serve as anchors too.
    """
    profiles = zone_profiles(spark, data_dir)
    rows = profiles.select("zone_id", "hourly_share").collect()
    anchors = [(int(r.zone_id), [float(v) for v in r.hourly_share]) for r in rows]
    point = Unrolled.of_array(F.col("hourly_share"), PROFILE_DIMS)
    scored = score_pairs(
        profiles.select(F.col("zone_id").alias("zone_a"), "hourly_share"),
        point, anchors, M.similarity(M.cosine), keep=["zone_a"], anchor_col="zone_b", value_col="similarity",
    )
    return scored.where(F.col("zone_a") != F.col("zone_b"))


def zone_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped by hourly demand shape: cosine k-means from the ``hours5`` centres."""
    profiles = zone_profiles(spark, data_dir).select(F.col("zone_id").alias("point_id"), F.col("hourly_share").alias("features"))
    init = dense_seed_centers(spark, data_dir, "hours5")
    fit = lloyd.fit(profiles, lloyd.DenseSpace(PROFILE_DIMS, norms=True), init, metric="cosine", max_iter=30)
    return final_labels(profiles, fit, "zone_id")


def final_labels(points: DataFrame, fit: lloyd.Fit, id_name: str, keep=()) -> DataFrame:
    """Each point's cluster id after the last round of ``fit``."""
    space = fit.space
    projected = space.project(points, keep=["point_id", *keep])
    cid, _, _ = lloyd.label_columns(space, fit.assign_centers, fit.relabel, fit.centers, fit.metric)
    return projected.select(F.col("point_id").alias(id_name), cid.alias("cluster_id"), *keep)


# --------------------------------------------------------------------------- vector fits


def run_config(spark: SparkSession, data_dir: str, run_id: int):
    rows = read_table(spark, data_dir, "run_configs").where(F.col("run_id") == run_id).limit(1).collect()
    if not rows:
        raise ValueError(f"no run configuration {run_id}")
    return rows[0]


def fit_trip_vectors(points: DataFrame, k: int, seed: int, metric: str, max_iter: int, tol: float) -> lloyd.Fit:
    space = lloyd.DenseSpace.for_metric(VECTOR_DIMS, metric)
    return lloyd.fit_in_box(points, space, k, seed, metric=metric, tol=tol, max_iter=max_iter)


def metric_kmeans_vectors(spark: SparkSession, data_dir: str, run_id: int = 108) -> DataFrame:
    """k-means of trip vectors under the metric a run requests (run 108: cosine)."""
    cfg = run_config(spark, data_dir, run_id)
    points = trip_vectors(spark, data_dir).select(F.col("vec_id").alias("point_id"), "features")
    fit = fit_trip_vectors(
        points, cfg.k, cfg.seed, M.normalise_name(cfg.metric),
        cfg.max_iter if cfg.max_iter is not None else 300, cfg.tol if cfg.tol is not None else 0.0,
    )
    rows = [(i, [float(v) for v in c], int(n), fit.iterations, fit.converged) for i, (c, n) in enumerate(zip(fit.centers, fit.sizes))]
    return spark.createDataFrame(
        rows, "cluster_id int, center array<double>, n_points bigint, iterations int, converged boolean"
    )


def tanimoto_kmeans_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse tag vectors clustered by Tanimoto distance from the ``tags6`` centres."""
    points = sparse_tag_vectors(spark, data_dir, non_empty=True).select(F.col("vec_id").alias("point_id"), "tags")
    init = [{int(k): float(v) for k, v in (m or {}).items()} for _, m in seed_set(spark, data_dir, "tags6", "center_tags")]
    fit = lloyd.fit(points, lloyd.SparseSpace("tags"), init, metric="tanimoto", max_iter=40)
    return final_labels(points, fit, "vec_id")


def embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    as_double = F.col("embedding").cast("array<double>")
    return emb.select(F.col("vec_id").alias("point_id"), as_double.alias("features"), "label").where(
        valid_vectors(F.col("features"), EMBEDDING_DIMS)
    )


def embedding_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings clustered by cosine distance (k = 10, seed 42, at most 20 rounds)."""
    points = embedding_points(spark, data_dir)
    space = lloyd.DenseSpace(EMBEDDING_DIMS, norms=True)
    fit = lloyd.fit_in_box(points, space, 10, DEFAULT_SEED, metric="cosine", max_iter=20)
    return final_labels(points, fit, "vec_id", keep=("label",))


def seed_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplied seed set: size, vector lengths, unusable rows, repeated centres, dense ids."""
    seeds = read_table(spark, data_dir, "centroid_seeds").dropDuplicates(["seed_set", "cluster_id"])
    c, tags = F.col("center"), F.col("center_tags")
    center_ok = c.isNotNull() & F.forall(c, is_finite)
    tags_ok = tags.isNotNull() & (F.size(tags) > 0) & F.forall(F.map_values(tags), is_finite)
    from pyspark.sql import Window

    first_id = F.min("cluster_id").over(Window.partitionBy("seed_set", "center"))
    flagged = seeds.select(
        "seed_set", "cluster_id", c.alias("center"),
        (~center_ok & ~tags_ok).alias("bad"),
        (c.isNotNull() & (first_id < F.col("cluster_id"))).alias("repeated"),
    )
    per = flagged.groupBy("seed_set").agg(
        F.count(F.lit(1)).alias("n_centres"),
        F.count_distinct(F.when(F.col("center").isNotNull(), F.size("center"))).alias("n_lengths"),
        F.max(F.when(F.col("center").isNotNull(), F.size("center"))).alias("_len"),
        F.count_if("bad").alias("n_bad"),
        F.count_if("repeated").alias("n_repeated"),
        F.count_distinct("cluster_id").alias("_ids"),
        F.min("cluster_id").alias("_lo"),
        F.max("cluster_id").alias("_hi"),
    )
    return per.select(
        "seed_set", "n_centres", "n_lengths",
        F.when(F.col("n_lengths") == 1, F.col("_len")).cast("int").alias("dims"),
        "n_bad", "n_repeated",
        ((F.col("_ids") == F.col("n_centres")) & (F.col("_lo") == 0) & (F.col("_hi") == F.col("n_centres") - 1)).alias("ids_dense"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their names).

_VALID_VECTORS = """
SELECT vec_id, features FROM trip_vectors
WHERE features IS NOT NULL AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

_PROFILE8 = "SELECT DISTINCT cluster_id, center FROM centroid_seeds WHERE seed_set = 'profile8'"


def _pairs_sql(value: str) -> str:
    return f"""
SELECT v.vec_id, a.cluster_id, {value} AS distance
FROM ({_VALID_VECTORS}) v, ({_PROFILE8}) a
"""


_FOLD = "list_sum(list_transform(range(1, 9), lambda i: {f}))"
_DOT = _FOLD.format(f="v.features[i] * a.center[i]")
_AA = _FOLD.format(f="v.features[i] * v.features[i]")
_BB = _FOLD.format(f="a.center[i] * a.center[i]")

EUCLIDEAN_DISTANCES_SQL = _pairs_sql(
    "sqrt(" + _FOLD.format(f="(a.center[i] - v.features[i]) * (a.center[i] - v.features[i])") + ")"
)
MANHATTAN_DISTANCES_SQL = _pairs_sql(_FOLD.format(f="abs(v.features[i] - a.center[i])"))
_COS_DEN = f"greatest(sqrt({_AA}) * sqrt({_BB}), {_DOT})"
COSINE_DISTANCES_SQL = _pairs_sql(f"CASE WHEN {_COS_DEN} = 0 THEN 1.0 ELSE 1.0 - {_DOT} / {_COS_DEN} END")
_TAN_DEN = f"({_AA} + {_BB} - {_DOT})"
TANIMOTO_DISTANCES_SQL = _pairs_sql(f"CASE WHEN {_TAN_DEN} = 0 THEN NULL ELSE 1.0 - {_DOT} / {_TAN_DEN} END")

ZONE_PROFILE_SIMILARITY_SQL = """
WITH p AS (
  SELECT zone_id, hourly_share AS h FROM zone_profiles
  WHERE hourly_share IS NOT NULL AND len(hourly_share) = 24
    AND list_bool_and(list_transform(hourly_share, lambda x: x IS NOT NULL AND isfinite(x)))
),
q AS (
  SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
         list_sum(list_transform(range(1, 25), lambda i: a.h[i] * b.h[i])) AS dot,
         list_sum(list_transform(range(1, 25), lambda i: a.h[i] * a.h[i])) AS aa,
         list_sum(list_transform(range(1, 25), lambda i: b.h[i] * b.h[i])) AS bb
  FROM p a, p b WHERE a.zone_id <> b.zone_id
)
SELECT zone_a, zone_b,
       1.0 - CASE WHEN greatest(sqrt(aa) * sqrt(bb), dot) = 0 THEN 1.0
                  ELSE 1.0 - dot / greatest(sqrt(aa) * sqrt(bb), dot) END AS similarity
FROM q
"""

PAIRWISE_CENTROID_DISTANCES_SQL = """
WITH s AS (SELECT DISTINCT cluster_id, center FROM centroid_seeds WHERE seed_set = 'pickup10')
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
       sqrt((b.center[1] - a.center[1]) * (b.center[1] - a.center[1])
          + (b.center[2] - a.center[2]) * (b.center[2] - a.center[2])) AS euclidean,
       6372797.560856 * acos(greatest(-1.0, least(1.0,
          sin(a.center[2] / 180.0 * pi()) * sin(b.center[2] / 180.0 * pi())
        + cos(a.center[2] / 180.0 * pi()) * cos(b.center[2] / 180.0 * pi())
          * cos(a.center[1] / 180.0 * pi() - b.center[1] / 180.0 * pi())))) AS metres
FROM s a, s b WHERE a.cluster_id <> b.cluster_id
"""

DENSE_TO_SPARSE_SQL = f"""
SELECT vec_id,
       map_from_entries(list_filter(
         list_transform(range(1, 9), lambda i: {{'key': CAST(i - 1 AS INTEGER), 'value': features[i]}}),
         lambda e: abs(e.value) > 0.15)) AS sparse
FROM ({_VALID_VECTORS})
"""

_METRIC_VALUES = {
    "euclidean": "sqrt(" + _FOLD.format(f="(a.center[i] - v.features[i]) * (a.center[i] - v.features[i])") + ")",
    "manhattan": _FOLD.format(f="abs(v.features[i] - a.center[i])"),
    "cosine": f"CASE WHEN {_COS_DEN} = 0 THEN 1.0 ELSE 1.0 - {_DOT} / {_COS_DEN} END",
    "tanimoto": f"CASE WHEN {_TAN_DEN} = 0 THEN NULL ELSE 1.0 - {_DOT} / {_TAN_DEN} END",
    "zero": "0.0",
}

_ALL_METRICS = " UNION ALL ".join(
    f"SELECT v.vec_id, a.cluster_id, '{name}' AS metric, {value} AS distance "
    f"FROM ({_VALID_VECTORS}) v, ({_PROFILE8}) a"
    for name, value in _METRIC_VALUES.items()
)

SIMILARITY_SCORES_SQL = f"""
SELECT vec_id, cluster_id, metric, 1.0 - distance AS similarity FROM ({_ALL_METRICS})
"""

ASSIGN_BY_METRIC_SQL = f"""
SELECT vec_id, metric, cluster_id, distance FROM ({_ALL_METRICS})
QUALIFY row_number() OVER (PARTITION BY vec_id, metric ORDER BY distance ASC NULLS LAST, cluster_id) = 1
"""

SPARSE_EUCLIDEAN_SQL = """
WITH v AS (
  SELECT vec_id, tags FROM trip_vectors
  WHERE tags IS NOT NULL
    AND coalesce(list_bool_and(list_transform(map_values(tags), lambda x: x IS NOT NULL AND isfinite(x))), true)
),
a AS (SELECT DISTINCT cluster_id, center_tags FROM centroid_seeds WHERE seed_set = 'tags6')
SELECT v.vec_id, a.cluster_id,
       sqrt(coalesce(list_sum(list_transform(
         list_distinct(list_concat(map_keys(v.tags), map_keys(a.center_tags))),
         lambda k: (coalesce(a.center_tags[k], 0.0) - coalesce(v.tags[k], 0.0))
                 * (coalesce(a.center_tags[k], 0.0) - coalesce(v.tags[k], 0.0)))), 0.0)) AS distance
FROM v, a
"""

SEED_SET_CHECK_SQL = """
WITH s AS (SELECT DISTINCT ON (seed_set, cluster_id) * FROM centroid_seeds),
f AS (
  SELECT s.*,
         NOT (center IS NOT NULL AND coalesce(list_bool_and(list_transform(center, lambda x: x IS NOT NULL AND isfinite(x))), true))
         AND NOT (center_tags IS NOT NULL AND len(map_keys(center_tags)) > 0
                  AND coalesce(list_bool_and(list_transform(map_values(center_tags), lambda x: x IS NOT NULL AND isfinite(x))), true))
           AS bad,
         center IS NOT NULL AND EXISTS (
           SELECT 1 FROM s o WHERE o.seed_set = s.seed_set AND o.center = s.center AND o.cluster_id < s.cluster_id
         ) AS repeated
  FROM s
)
SELECT seed_set, count(*) AS n_centres, count(DISTINCT len(center)) AS n_lengths,
       CASE WHEN count(DISTINCT len(center)) = 1 THEN CAST(max(len(center)) AS INTEGER) END AS dims,
       count(*) FILTER (WHERE bad) AS n_bad, count(*) FILTER (WHERE repeated) AS n_repeated,
       count(DISTINCT cluster_id) = count(*) AND min(cluster_id) = 0 AND max(cluster_id) = count(*) - 1 AS ids_dense
FROM f GROUP BY seed_set
"""

_VECTOR_POINTS = f"SELECT vec_id AS pid, features AS v FROM ({_VALID_VECTORS})"

METRIC_KMEANS_VECTORS_SQL = lloyd_list_sql(
    _VECTOR_POINTS, md5_init_list_sql(_VECTOR_POINTS, 8, 8, 42), cosine_list_sql(8), 8, max_iter=40
) + """
SELECT cid AS cluster_id, c AS center, n AS n_points, it AS iterations,
       (SELECT max(moved) FROM fit WHERE it = (SELECT max(it) FROM fit)) = 0 AS converged
FROM fit WHERE it = (SELECT max(it) FROM fit)
"""

_PROFILE_POINTS = """
SELECT zone_id AS pid, hourly_share AS v FROM zone_profiles
WHERE hourly_share IS NOT NULL AND len(hourly_share) = 24
  AND list_bool_and(list_transform(hourly_share, lambda x: x IS NOT NULL AND isfinite(x)))
"""
_HOURS5 = "SELECT DISTINCT cluster_id AS cid, center AS c FROM centroid_seeds WHERE seed_set = 'hours5'"

ZONE_PROFILE_CLUSTERING_SQL = list_labels_sql(
    lloyd_list_sql(_PROFILE_POINTS, _HOURS5, cosine_list_sql(24), 24, max_iter=30), cosine_list_sql(24)
) + """
SELECT CAST(pid AS INTEGER) AS zone_id, cid AS cluster_id FROM lab
"""

_EMBEDDING_POINTS = """
SELECT vec_id AS pid, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) = 64
  AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
"""

EMBEDDING_CLUSTERING_SQL = list_labels_sql(
    lloyd_list_sql(
        _EMBEDDING_POINTS, md5_init_list_sql(_EMBEDDING_POINTS, 64, 10, 42), cosine_list_sql(64), 64, max_iter=20
    ),
    cosine_list_sql(64),
) + """
SELECT lab.pid AS vec_id, lab.cid AS cluster_id, e.label FROM lab JOIN embeddings e ON e.vec_id = lab.pid
"""

# Tag vectors are made dense over the union of keys seen in the tags and the start
# centres; absent keys are zeros, which add nothing to any sum.
TANIMOTO_KMEANS_TAGS_SQL = """WITH RECURSIVE
pts0 AS (
  SELECT vec_id AS pid, tags FROM trip_vectors
  WHERE tags IS NOT NULL AND len(map_keys(tags)) > 0
    AND coalesce(list_bool_and(list_transform(map_values(tags), lambda x: x IS NOT NULL AND isfinite(x))), true)
),
seeds AS (SELECT DISTINCT cluster_id AS cid, center_tags AS m FROM centroid_seeds WHERE seed_set = 'tags6'),
keys AS (
  SELECT list(DISTINCT k ORDER BY k) AS ks FROM (
    SELECT unnest(map_keys(tags)) AS k FROM pts0 UNION ALL SELECT unnest(map_keys(m)) AS k FROM seeds)
),
pts AS (SELECT pid, list_transform(ks, lambda k: coalesce(tags[k], 0.0)) AS v FROM pts0, keys),
fit(it, cid, old, c, n, moved) AS (
  SELECT 0, cid, cid, list_transform(ks, lambda k: coalesce(m[k], 0.0)), CAST(0 AS BIGINT), CAST(1 AS BIGINT)
  FROM seeds, keys
  UNION ALL
  (
    WITH cur AS (SELECT * FROM fit),
    go AS (SELECT max(moved) AS mv, max(it) AS it FROM cur),
    dist AS (
      SELECT p.pid, p.v, c.cid,
             list_sum(list_transform(range(1, len(p.v) + 1), lambda i: p.v[i] * c.c[i])) AS dot,
             list_sum(list_transform(p.v, lambda x: x * x)) AS aa,
             list_sum(list_transform(c.c, lambda x: x * x)) AS bb
      FROM pts p, cur c
    ),
    a AS (
      SELECT pid, v, arg_min(cid, (coalesce(1.0 - dot / nullif(aa + bb - dot, 0.0), 'Infinity'::DOUBLE), cid)) AS cid
      FROM dist GROUP BY pid, v
    ),
    e AS (
      SELECT cid, i, sum(CAST(x AS DECIMAL(38, 18))) AS s, count(*) AS n
      FROM (SELECT cid, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM a) GROUP BY cid, i
    ),
    mm AS (SELECT cid AS old, list(CAST(s AS DOUBLE) / n ORDER BY i) AS nc, max(n) AS n FROM e GROUP BY cid)
    SELECT go.it + 1, CAST(row_number() OVER (ORDER BY mm.old) - 1 AS INTEGER), mm.old, mm.nc, mm.n,
           CAST(NOT (sqrt(list_sum(list_transform(range(1, len(mm.nc) + 1), lambda i: abs(mm.nc[i] - cur.c[i])))) <= 0.0) AS BIGINT)
    FROM mm JOIN cur ON mm.old = cur.cid, go
    WHERE go.mv > 0 AND go.it < 40
  )
),
fin AS (SELECT * FROM fit WHERE it = (SELECT max(it) FROM fit)),
prev AS (SELECT * FROM fit WHERE it = (SELECT max(it) FROM fit) - 1),
lab AS (
  SELECT a.pid, fin.cid FROM (
    SELECT p.pid, arg_min(c.cid, (coalesce(1.0 - list_sum(list_transform(range(1, len(p.v) + 1), lambda i: p.v[i] * c.c[i]))
         / nullif(list_sum(list_transform(p.v, lambda x: x * x)) + list_sum(list_transform(c.c, lambda x: x * x))
                  - list_sum(list_transform(range(1, len(p.v) + 1), lambda i: p.v[i] * c.c[i])), 0.0), 'Infinity'::DOUBLE), c.cid)) AS old
    FROM pts p, prev c GROUP BY p.pid) a JOIN fin ON a.old = fin.old
)
SELECT pid AS vec_id, cid AS cluster_id FROM lab
"""
