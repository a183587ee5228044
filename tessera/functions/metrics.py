"""Distance and similarity metrics as native Spark column expressions.

A metric maps two :class:`~tessera.functions.vectors.Vec` views to a ``double``
column.  Nothing here runs Python per row: each metric compiles to JVM
expressions, so scoring a large table against a small set of anchors is a narrow
projection with no shuffle.

Conventions kept on purpose:

* Euclidean and Manhattan sum from the first dimension upwards.
* Cosine distance is ``1 - dot / den`` with ``den = max(|a|·|b|, dot)``; raising
  the denominator to ``dot`` keeps rounding from pushing the value below zero, and
  a zero vector scores 1.
* Tanimoto distance ``1 - dot / (A + B - dot)`` is NULL when both vectors are
  zero, and is not clamped (negative components can push it above 1).
* Great-circle distance uses the spherical law of cosines with the clamped cosine,
  so a point's distance to itself is never NaN.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import expr as E
from tessera.functions.vectors import Vec

# Earth radius in metres used by the great-circle metric.
EARTH_RADIUS_M = 6372797.560856

Metric = Callable[[Vec, Vec], Column]


def euclidean(a: Vec, b: Vec) -> Column:
    return E.sqrt(a.fold(b, lambda x, y: (y - x) * (y - x)))


def manhattan(a: Vec, b: Vec) -> Column:
    return a.fold(b, lambda x, y: E.abs_(x - y))


def cosine(a: Vec, b: Vec) -> Column:
    # 1 - dot/den, and 1 when den is 0 (a zero vector): dot/NULL is NULL, taken as 0.
    dot = a.fold(b, lambda x, y: x * y)
    den = E.greatest(E.sqrt(a.sumsq()) * E.sqrt(b.sumsq()), dot)
    return 1.0 - E.coalesce(dot / E.nullif_zero(den), 0.0)


def tanimoto(a: Vec, b: Vec) -> Column:
    # NULL when both vectors are zero (den = 0).
    dot = a.fold(b, lambda x, y: x * y)
    den = a.sumsq() + b.sumsq() - dot
    return 1.0 - dot / E.nullif_zero(den)


def zero(a: Vec, b: Vec) -> Column:
    return 0.0 if a.is_sql() else F.lit(0.0)


def radians(deg):
    """Degrees to radians written as ``x / 180 * pi``."""
    return deg / 180.0 * math.pi


def great_circle_metres(lat1, lon1, lat2, lon2):
    """Metres between two (lat, lon) points in degrees, spherical law of cosines."""
    p1, p2 = radians(lat1), radians(lat2)
    l1, l2 = radians(lon1), radians(lon2)
    c = E.sin(p1) * E.sin(p2) + E.cos(p1) * E.cos(p2) * E.cos(l1 - l2)
    clamped = E.greatest(-1.0, E.least(1.0, c))
    return EARTH_RADIUS_M * E.acos(clamped)


def great_circle_parts(lat, lon):
    """Per-point terms of the great-circle formula: (sin lat, cos lat, lon in radians).

    Computing them once per point and reusing them for every anchor gives the
    same values as :func:`great_circle_metres` with fewer trigonometric calls.
    """
    p = radians(lat)
    return E.sin(p), E.cos(p), radians(lon)


def great_circle_from_parts(sin1, cos1, lon1_rad, lat2, lon2):
    """:func:`great_circle_metres` from one point's precomputed parts."""
    return EARTH_RADIUS_M * E.acos(great_circle_cosine((sin1, cos1, lon1_rad), great_circle_parts(lat2, lon2)))


def great_circle_cosine(parts1, parts2):
    """The clamped cosine of the angle between two points, given as :func:`great_circle_parts`."""
    (sin1, cos1, lon1), (sin2, cos2, lon2) = parts1, parts2
    return E.greatest(-1.0, E.least(1.0, sin1 * sin2 + cos1 * cos2 * E.cos(lon1 - lon2)))


def great_circle_lonlat(a: Vec, b: Vec) -> Column:
    """Great-circle metres between two vectors stored as (lon, lat); both must have length 2."""
    for v in (a, b):
        if v.dims() not in (None, 2):
            raise ValueError("great-circle distance needs (lon, lat) vectors of length 2")
    return great_circle_metres(a.elem(1), a.elem(0), b.elem(1), b.elem(0))


METRICS: dict[str, Metric] = {
    "euclidean": euclidean,
    "manhattan": manhattan,
    "cosine": cosine,
    "tanimoto": tanimoto,
    "great_circle": great_circle_lonlat,
    "zero": zero,
}

# Metrics whose definition needs exactly two dimensions (lon, lat).
TWO_DIMENSIONAL = frozenset({"great_circle"})


def normalise_name(name: str | None) -> str:
    """Metric names are trimmed and compared ignoring case; NULL means euclidean."""
    if name is None:
        return "euclidean"
    return name.strip().lower()


def resolve(metric: str | Metric | None) -> Metric:
    """Look a metric up by name, or pass a caller's own ``(Vec, Vec) -> Column`` through."""
    if callable(metric):
        return metric
    key = normalise_name(metric)
    if key not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")
    return METRICS[key]


def similarity(metric: Metric) -> Metric:
    """``1 - distance`` for any metric; not bounded to [0, 1]."""

    def sim(a: Vec, b: Vec) -> Column:
        return 1.0 - metric(a, b)

    return sim
