"""Vector k-means jobs compared with the brute-force NumPy version."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import pickups, vectors

from . import brute_force as bf


def _dense(data_dir, table, id_col, col, dims, cast=float):
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=[id_col, col]).to_pylist()
    keep = []
    for r in rows:
        v = r[col]
        if v is None or len(v) != dims or any(x is None or not np.isfinite(x) for x in v):
            continue
        keep.append((r[id_col], [cast(x) for x in v]))
    return np.array([k for k, _ in keep]), np.array([v for _, v in keep], dtype=float)


def test_metric_kmeans_vectors_cosine(spark, medium_dir):
    _, pts = _dense(medium_dir, "trip_vectors", "vec_id", "features", 8)
    init = bf.md5_centres(pts, 8, 42)
    centres, sizes, it, conv, _ = bf.lloyd_dense(pts, init, bf.cosine, max_iter=40)
    rows = sorted(vectors.metric_kmeans_vectors(spark, medium_dir).collect(), key=lambda r: r.cluster_id)
    assert [r.n_points for r in rows] == sizes
    assert rows[0].iterations == it and rows[0].converged == conv
    assert np.allclose(np.array([r.center for r in rows]), np.array(centres), rtol=1e-9, atol=1e-12)


def test_zone_profile_clustering(spark, medium_dir):
    ids, pts = _dense(medium_dir, "zone_profiles", "zone_id", "hourly_share", 24)
    init = pickups.dense_seed_centers(spark, medium_dir, "hours5")
    _, _, _, _, labels = bf.lloyd_dense(pts, init, bf.cosine, max_iter=30)
    got = {r.zone_id: r.cluster_id for r in vectors.zone_profile_clustering(spark, medium_dir).collect()}
    assert got == {int(i): int(l) for i, l in zip(ids, labels)}


def test_embedding_clustering(spark, medium_dir):
    ids, pts = _dense(medium_dir, "embeddings", "vec_id", "embedding", 64, cast=lambda x: float(np.float32(x)))
    init = bf.md5_centres(pts, 10, 42)
    _, _, _, _, labels = bf.lloyd_dense(pts, init, bf.cosine, max_iter=20)
    got = {r.vec_id: r.cluster_id for r in vectors.embedding_clustering(spark, medium_dir).collect()}
    assert got == {int(i): int(l) for i, l in zip(ids, labels)}


def test_tanimoto_kmeans_tags(spark, medium_dir):
    rows = pq.read_table(f"{medium_dir}/trip_vectors.parquet", columns=["vec_id", "tags"]).to_pylist()
    keep = [(r["vec_id"], dict(r["tags"])) for r in rows if r["tags"] and all(np.isfinite(v) for _, v in r["tags"])]
    keys = sorted({k for _, m in keep for k in m} | set(range(64)))
    index = {k: i for i, k in enumerate(keys)}
    pts = np.zeros((len(keep), len(keys)))
    for n, (_, m) in enumerate(keep):
        for k, v in m.items():
            pts[n, index[k]] = v
    seeds = pickups.seed_set(spark, medium_dir, "tags6", "center_tags")
    init = []
    for _, m in seeds:
        c = [0.0] * len(keys)
        for k, v in (m or {}).items():
            c[index[k]] = v
        init.append(c)

    def tanimoto(p, c):
        dot = p @ np.array(c)
        den = (p * p).sum(axis=1) + float(np.dot(c, c)) - dot
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(den == 0, np.nan, 1.0 - dot / den)

    _, _, _, _, labels = bf.lloyd_dense(pts, init, tanimoto, max_iter=40)
    got = {r.vec_id: r.cluster_id for r in vectors.tanimoto_kmeans_tags(spark, medium_dir).collect()}
    expected = {int(i): int(l) for (i, _), l in zip(keep, labels)}
    agree = sum(got[k] == v for k, v in expected.items()) / len(expected)
    assert set(got) == set(expected)
    assert agree == pytest.approx(1.0, abs=0.01)
