"""A plain NumPy k-means with the same rules as the Spark jobs, for checking them.

Single machine, whole arrays in memory: only for the small test tables.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

R = 6372797.560856


def valid_pickups(data_dir: str) -> np.ndarray:
    t = pq.read_table(f"{data_dir}/taxi_trips.parquet", columns=["pickup_lon", "pickup_lat"]).to_pandas()
    xy = t.to_numpy(dtype=float, na_value=np.nan)
    return xy[np.isfinite(xy).all(axis=1)]


def md5_centres(points: np.ndarray, k: int, seed: int, floor: bool = False) -> list[list[float]]:
    lo, hi = points.min(axis=0), points.max(axis=0)
    if floor:
        hi = np.maximum(hi, 0.0)
    out = []
    for c in range(k):
        row = []
        for d in range(points.shape[1]):
            u = int(hashlib.md5(f"{seed}:{c}:{d}".encode()).hexdigest()[:8], 16) / 4294967296.0
            row.append(float(lo[d]) + u * (float(hi[d]) - float(lo[d])))
        out.append(row)
    return out


def _dist(points: np.ndarray, c, metric: str) -> np.ndarray:
    x, y = points[:, 0], points[:, 1]
    if metric == "euclidean":
        return np.sqrt((c[0] - x) * (c[0] - x) + (c[1] - y) * (c[1] - y))
    if metric == "manhattan":
        return np.abs(x - c[0]) + np.abs(y - c[1])
    if metric == "zero":
        return np.zeros(len(points))
    if metric == "great_circle":
        p1, p2 = y / 180.0 * math.pi, c[1] / 180.0 * math.pi
        l1, l2 = x / 180.0 * math.pi, c[0] / 180.0 * math.pi
        cc = np.sin(p1) * np.sin(p2) + np.cos(p1) * np.cos(p2) * np.cos(l1 - l2)
        return R * np.arccos(np.clip(cc, -1.0, 1.0))
    raise ValueError(metric)


def lloyd(points: np.ndarray, centres, metric="euclidean", tol=0.0, max_iter=300):
    """Returns (centres, sizes, iterations, converged)."""
    centres = [list(c) for c in centres]
    it = 0
    while True:
        it += 1
        d = np.stack([_dist(points, c, metric) for c in centres], axis=1)
        d = np.where(np.isnan(d), np.inf, d)
        lab = np.argmin(d, axis=1)
        new, sizes, moved = [], [], 0
        for j in range(len(centres)):
            members = points[lab == j]
            if len(members) == 0:
                continue
            mean = [math.fsum(members[:, i]) / len(members) for i in range(points.shape[1])]
            shift = math.sqrt(sum(abs(a - b) for a, b in zip(mean, centres[j])))
            moved += not shift <= tol
            new.append(mean)
            sizes.append(len(members))
        centres = new
        if moved == 0 or it >= max_iter:
            return centres, sizes, it, moved == 0


def seq_sum(terms) -> np.ndarray:
    """Sum a list of arrays strictly left to right, as the Spark expressions do."""
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return acc


def cosine(points: np.ndarray, c) -> np.ndarray:
    d = points.shape[1]
    dot = seq_sum([points[:, i] * c[i] for i in range(d)])
    aa = seq_sum([points[:, i] * points[:, i] for i in range(d)])
    bb = sum_seq_scalar([c[i] * c[i] for i in range(d)])
    den = np.maximum(np.sqrt(aa) * math.sqrt(bb), dot)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(den == 0, 1.0, 1.0 - dot / den)


def sum_seq_scalar(values) -> float:
    acc = values[0]
    for v in values[1:]:
        acc = acc + v
    return acc


def lloyd_dense(points: np.ndarray, centres, dist, tol=0.0, max_iter=300):
    """Like :func:`lloyd` for any dimension; returns (centres, sizes, iterations, converged, labels)."""
    centres = [list(c) for c in centres]
    it = 0
    while True:
        it += 1
        d = np.stack([dist(points, c) for c in centres], axis=1)
        d = np.where(np.isnan(d), np.inf, d)
        lab = np.argmin(d, axis=1)
        new, sizes, moved, relabel = [], [], 0, {}
        for j in range(len(centres)):
            members = points[lab == j]
            if len(members) == 0:
                continue
            mean = [math.fsum(members[:, i]) / len(members) for i in range(points.shape[1])]
            shift = math.sqrt(sum(abs(a - b) for a, b in zip(mean, centres[j])))
            moved += not shift <= tol
            relabel[j] = len(new)
            new.append(mean)
            sizes.append(len(members))
        centres = new
        labels = np.array([relabel[j] for j in lab])
        if moved == 0 or it >= max_iter:
            return centres, sizes, it, moved == 0, labels
