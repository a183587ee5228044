"""Lloyd's k-means rounds on DataFrames.

One round is a single Spark job over the persisted points, which are packed once a
fit (:mod:`tessera.operators.blocks`).  Each task returns one row of partial sums per
cluster, and the driver turns these into the next centres, so each round's plan is
rebuilt from the cached points and the lineage stays flat however many rounds run.

Distances that are only known as expressions, and centres that are not finite, are
compared by an argmin expression over the unpacked points instead.

Semantics of a round:

* every point joins its nearest centre, ties to the lowest id, NULL loses;
* each non-empty cluster moves to the arithmetic mean of its members, whatever
  the assignment metric;
* clusters that received no points are dropped for good and the survivors are
  renumbered 0, 1, ... in their old order;
* ``shift = sqrt(sum |new - old|)`` (the square root of the L1 move) and a centre
  moved when ``shift > tol``; a NaN shift counts as moved;
* the fit stops after the first round in which nothing moved, or after
  ``max_iter`` rounds; at least one round always runs.

Floating-point sums depend on the order Spark combines partial results, so two
rounds over the same members can differ in the last bit.  Each cluster therefore
also carries a membership fingerprint (member count and the XOR of a 64-bit hash
of a per-row id).  A cluster whose members are exactly those that produced its
centre keeps that centre bit for bit: its mean is unchanged in exact arithmetic,
and the fit converges as it would with exact sums.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.metrics import Metric, great_circle_lonlat, resolve
from tessera.functions.vectors import MapVec, Unrolled, Vec
from tessera.operators import blocks
from tessera.operators.assign import assigned_sql, lookup, nearest, nearest_sql, spread

UID = "_uid"
CID = "_cid"
# Each point's sum of squares, stored once for metrics that use it.
NORM_SQ = "_norm_sq"
NORM_METRICS = frozenset({"cosine", "tanimoto"})


# --------------------------------------------------------------------------- spaces


class DenseSpace:
    """Dense points of a fixed dimension, cached as one double column per dimension."""

    sparse = False

    def __init__(self, dims: int, source: str = "features", norms: bool = False):
        """``norms`` stores each point's sum of squares, for metrics that use it."""
        if dims < 1:
            raise ValueError("dense points need at least one dimension")
        self.dims = dims
        self.source = source
        self.norms = norms
        self.cols = [f"_x{i}" for i in range(dims)]
        self.stored = [*self.cols, NORM_SQ] if norms else list(self.cols)

    @classmethod
    def for_metric(cls, dims: int, metric, source: str = "features") -> "DenseSpace":
        """A space that stores point norms when the metric (by name) uses them."""
        return cls(dims, source, norms=isinstance(metric, str) and metric.strip().lower() in NORM_METRICS)

    def project(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        arr = F.col(self.source)
        coords = [arr.getItem(i) for i in range(self.dims)]
        cols = [c.alias(n) for c, n in zip(coords, self.cols)]
        if self.norms:
            norm_sq = coords[0] * coords[0]
            for c in coords[1:]:
                norm_sq = norm_sq + c * c
            cols.append(norm_sq.alias(NORM_SQ))
        return df.select(*keep, *cols)

    def pack(self, prepared: DataFrame, metric: Metric) -> DataFrame | None:
        """The prepared points in blocks, or None if the metric is not known for them."""
        known = metric in blocks.SPANS or metric in blocks.PRODUCTS
        return blocks.pack_dense(prepared, UID, self.cols) if known else None

    def packed_stats(self, packed: DataFrame, centers: Sequence, metric: Metric) -> dict[int, tuple[int, int, list[float]]]:
        """:meth:`round_stats` of packed points."""
        return blocks.dense_round(packed, centers, metric)

    def finite(self, center: list[float]) -> bool:
        return all(map(math.isfinite, center))

    def point(self) -> Vec:
        return Unrolled.sql_columns(self.cols, norm_sq=NORM_SQ if self.norms else None)

    def sums(self) -> list[Column]:
        return [F.sum(c).alias(f"_s{i}") for i, c in enumerate(self.cols)]

    def round_stats(
        self, prepared: DataFrame, assign: Column | str
    ) -> dict[int, tuple[int, int, list[float]]]:
        """Per cluster: member count, membership fingerprint and mean, in one job.

        ``assign`` is the argmin expression, or SQL text of the points with their cluster;
        the whole round is then one statement over a temporary view of the cached points.
        """
        if isinstance(assign, str):
            sums = ", ".join(f"sum(`{c}`) AS `_s{i}`" for i, c in enumerate(self.cols))
            query = (
                f"SELECT `{CID}`, count(1) AS `_n`, bit_xor(xxhash64(`{UID}`)) AS `_fp`, {sums} "
                f"FROM ({assign}) GROUP BY `{CID}`"
            )
            rows = prepared.sparkSession.sql(query).collect()
        else:
            rows = (
                prepared.groupBy(assign["cluster_id"].alias(CID))
                .agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64(UID)).alias("_fp"), *self.sums())
                .collect()
            )
        out = {}
        for r in rows:
            n = int(r["_n"])
            out[int(r[CID])] = (n, int(r["_fp"]), [r[f"_s{i}"] / n for i in range(self.dims)])
        return out

    def shift(self, new, old) -> float:
        total = 0.0
        for a, b in zip(new, old):
            total += abs(a - b)
        return math.sqrt(total) if total >= 0 else float("nan")

    def center_value(self, center) -> list[float]:
        return [float(v) for v in center]


class SparseSpace:
    """Sparse points stored as ``map<int,double>``; absent keys count as zero."""

    sparse = True

    def __init__(self, source: str = "tags"):
        self.source = source

    def project(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, F.col(self.source).alias("_m"))

    def pack(self, prepared: DataFrame, metric: Metric) -> DataFrame | None:
        """The prepared points in blocks, or None if the metric is not known for them."""
        return blocks.pack_sparse(prepared, UID, "_m") if metric in blocks.PRODUCTS else None

    def packed_stats(self, packed: DataFrame, centers: Sequence, metric: Metric) -> dict[int, tuple[int, int, dict[int, float]]]:
        """:meth:`round_stats` of packed points."""
        return blocks.sparse_round(packed, centers, metric)

    def finite(self, center: dict[int, float]) -> bool:
        return all(map(math.isfinite, center.values()))

    def point(self) -> Vec:
        return MapVec(F.col("_m"))

    def round_stats(
        self, prepared: DataFrame, assign: Column
    ) -> dict[int, tuple[int, int, dict[int, float]]]:
        # One pass: each point contributes a marker entry (count and fingerprint)
        # plus one entry per stored key; grouping by (cluster, key) sums the values.
        assigned = prepared.select(UID, "_m", assign["cluster_id"].alias(CID))
        entry = "struct<marker:boolean,key:int,value:double>"
        marker = F.array(
            F.struct(F.lit(True).alias("marker"), F.lit(None).cast("int").alias("key"), F.lit(1.0).alias("value"))
        ).cast(f"array<{entry}>")
        entries = F.transform(
            F.map_entries(F.col("_m")),
            lambda e: F.struct(F.lit(False).alias("marker"), e["key"].alias("key"), e["value"].alias("value")),
        ).cast(f"array<{entry}>")
        exploded = assigned.select(CID, UID, F.inline(F.concat(marker, entries)))
        rows = (
            exploded.groupBy(CID, "marker", "key")
            .agg(
                F.sum("value").alias("_v"),
                F.count(F.lit(1)).alias("_n"),
                F.bit_xor(F.when(F.col("marker"), F.xxhash64(UID))).alias("_fp"),
            )
            .collect()
        )
        counts: dict[int, tuple[int, int]] = {}
        sums: dict[int, dict[int, float]] = {}
        for r in rows:
            cid = int(r[CID])
            if r["marker"]:
                counts[cid] = (int(r["_n"]), int(r["_fp"]))
            else:
                sums.setdefault(cid, {})[int(r["key"])] = r["_v"]
        out = {}
        for cid, (n, fp) in counts.items():
            mean = {k: v / n for k, v in sorted(sums.get(cid, {}).items())}
            out[cid] = (n, fp, {k: v for k, v in mean.items() if v != 0.0})
        return out

    def shift(self, new: dict, old: dict) -> float:
        total = 0.0
        for key in sorted(set(new) | set(old)):
            total += abs(new.get(key, 0.0) - old.get(key, 0.0))
        return math.sqrt(total) if total >= 0 else float("nan")

    def center_value(self, center) -> dict[int, float]:
        return {int(k): float(v) for k, v in dict(center).items()}


# --------------------------------------------------------------------------- results


@dataclass
class Round:
    iteration: int
    n_clusters: int
    n_moved: int
    max_shift: float | None
    centers: list
    sizes: list[int]
    shifts: list[float]
    old_ids: list[int]


@dataclass
class Fit:
    """Outcome of a fit: the final model plus what labelling needs."""

    centers: list
    sizes: list[int]
    iterations: int
    converged: bool
    n_points: int
    history: list[Round] = field(default_factory=list)
    assign_centers: list = field(default_factory=list)
    relabel: list = field(default_factory=list)
    # Member count and fingerprint of each cluster: equal in fits that end in the same partition.
    members: list = field(default_factory=list)
    metric: Metric | None = None
    space: DenseSpace | SparseSpace | None = None

    def model_rows(self) -> list[tuple[int, list, int]]:
        return [(i, c, n) for i, (c, n) in enumerate(zip(self.centers, self.sizes))]


# --------------------------------------------------------------------------- preparation


def prepare(points: DataFrame, space, keep: Sequence[str] = ()) -> DataFrame:
    """Project and persist the points the rounds read.

    Adds a per-row id for the membership fingerprint and spreads an input of a few splits
    over the default parallelism; larger inputs keep their scan splits.  The cache spills
    to disk and is recomputed from the source if an executor is lost.
    """
    df = space.project(points.withColumn(UID, F.monotonically_increasing_id()), keep=[UID, *keep])
    return spread(df).persist(StorageLevel.MEMORY_AND_DISK)


def prepared_bounds(prepared: DataFrame, space: DenseSpace) -> list[tuple[float, float]]:
    """Per-dimension (min, max) of cached dense points, read from the cache."""
    aggs = []
    for c in space.cols:
        aggs += [F.min(c), F.max(c)]
    row = prepared.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(space.dims)]


def fit_in_box(
    points: DataFrame,
    space: DenseSpace,
    k: int,
    seed: int,
    metric: str | Metric | None = "euclidean",
    tol: float = 0.0,
    max_iter: int = 300,
    floor_max_at_zero: bool = False,
    on_round: RoundHook | None = None,
) -> Fit:
    """Fit from k md5-rule centres drawn in the bounding box of ``points``.

    The points are cached first and the bounds read from the cache, so the input
    is scanned once for both the bounds and the rounds.
    """
    from tessera.operators.prepare import floor_bounds, random_centers

    if k < 1:
        raise ValueError("k must be at least 1")
    prepared = prepare(points, space)
    try:
        bounds = prepared_bounds(prepared, space)
        if any(lo is None for lo, _ in bounds):
            raise ValueError("there are no points to fit")
        if floor_max_at_zero:
            bounds = floor_bounds(bounds)
        init = random_centers(bounds, k, seed)
        return fit_prepared(prepared, space, init, metric, tol, max_iter, on_round=on_round)
    finally:
        release(prepared)


def assign_column(space, centers: Sequence, metric: Metric) -> Column:
    return nearest(space.point(), centers, metric, sparse=space.sparse)


def _assign_for_round(space, centers: Sequence, metric: Metric, view: str) -> Column | str:
    """The round's assignment: SQL text over ``view`` when it can be written as text, else the argmin."""
    if not space.sparse:
        keep = [UID, *space.cols]
        text = assigned_sql(view, keep, space.point(), centers, metric, CID)
        if text is not None:
            return text
        text = nearest_sql(space.point(), centers, metric)
        if text is not None:
            return f"SELECT ({text}).cluster_id AS `{CID}`, * FROM `{view}`"
    return assign_column(space, centers, metric)


def release(prepared: DataFrame) -> None:
    """Drop the cache of a prepared point set."""
    prepared.unpersist()


# --------------------------------------------------------------------------- the loop


RoundHook = Callable[[Round, list, list], None]


def fit_prepared(
    prepared: DataFrame,
    space,
    init_centers: Sequence,
    metric: str | Metric | None = "euclidean",
    tol: float = 0.0,
    max_iter: int = 300,
    start_iteration: int = 0,
    on_round: RoundHook | None = None,
    packed: DataFrame | None = None,
) -> Fit:
    """Run rounds from ``init_centers`` until nothing moves or ``max_iter`` is reached.

    ``start_iteration`` counts rounds already run elsewhere (a resumed fit), and
    ``max_iter`` counts them too; at least one round always runs.  ``on_round``
    is called after each round with the round record, the centres it assigned by
    and the renumbering from old to new ids.  Fits that share their points can also share
    them ``packed`` (persisted); otherwise they are packed here and released at the end.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if not init_centers:
        raise ValueError("at least one start centre is needed")
    dist = resolve(metric)
    if dist is great_circle_lonlat and not space.sparse and space.dims != 2:
        raise ValueError("great-circle distance needs (lon, lat) vectors of length 2")
    own = space.pack(prepared, dist) if packed is None else None
    if own is not None:
        own.persist(StorageLevel.MEMORY_AND_DISK)
    view = f"tessera_points_{uuid.uuid4().hex}"
    prepared.createOrReplaceTempView(view)
    try:
        return _rounds(prepared, own if packed is None else packed, view, space, init_centers, dist, tol, max_iter, start_iteration, on_round)
    finally:
        prepared.sparkSession.catalog.dropTempView(view)
        if own is not None:
            own.unpersist()


def _rounds(prepared, packed, view, space, init_centers, dist, tol, max_iter, start_iteration, on_round) -> Fit:
    centers = [space.center_value(c) for c in init_centers]
    prints: list[tuple[int, int] | None] = [None] * len(centers)
    iteration = start_iteration
    history: list[Round] = []
    n_points = 0
    while True:
        iteration += 1
        if packed is not None and all(map(space.finite, centers)):
            stats = space.packed_stats(packed, centers, dist)
        else:
            stats = space.round_stats(prepared, _assign_for_round(space, centers, dist, view))
        n_points = sum(n for n, _, _ in stats.values())
        if n_points == 0:
            raise ValueError("there are no points to fit")
        kept = sorted(stats)
        new_centers, new_prints, sizes, shifts = [], [], [], []
        for old in kept:
            n, fp, mean = stats[old]
            if prints[old] == (n, fp):
                mean, shift = centers[old], 0.0
            else:
                shift = space.shift(mean, centers[old])
            new_centers.append(mean)
            new_prints.append((n, fp))
            sizes.append(n)
            shifts.append(shift)
        moved = sum(1 for s in shifts if not s <= tol)
        record = Round(
            iteration=iteration,
            n_clusters=len(kept),
            n_moved=moved,
            max_shift=max(shifts) if shifts else None,
            centers=new_centers,
            sizes=sizes,
            shifts=shifts,
            old_ids=kept,
        )
        history.append(record)
        relabel = [None] * len(centers)
        for new_id, old in enumerate(kept):
            relabel[old] = new_id
        if on_round is not None:
            on_round(record, centers, relabel)
        assign_centers = centers
        centers, prints = new_centers, new_prints
        if moved == 0 or iteration >= max_iter:
            break
    return Fit(
        centers=centers,
        sizes=history[-1].sizes,
        iterations=iteration,
        converged=history[-1].n_moved == 0,
        n_points=n_points,
        history=history,
        assign_centers=assign_centers,
        relabel=relabel,
        members=prints,
        metric=dist,
        space=space,
    )


def _space_cols(space) -> list[str]:
    return list(space.stored) if isinstance(space, DenseSpace) else ["_m"]


def fit(
    points: DataFrame,
    space,
    init_centers: Sequence,
    metric: str | Metric | None = "euclidean",
    tol: float = 0.0,
    max_iter: int = 300,
    start_iteration: int = 0,
    on_round: RoundHook | None = None,
) -> Fit:
    """Persist ``points`` (column ``features`` or ``tags``), fit, and release the cache."""
    prepared = prepare(points, space)
    try:
        return fit_prepared(prepared, space, init_centers, metric, tol, max_iter, start_iteration, on_round)
    finally:
        release(prepared)


# --------------------------------------------------------------------------- labelling


def label_columns(space, assign_centers: Sequence, relabel: Sequence, new_centers: Sequence, metric: Metric):
    """Columns that label a projected point as a stopped or finished fit reports it.

    The point is assigned by the centres of the last round run and labelled with
    its cluster's new id and new mean.  Returns ``(cluster_id, assigned_distance)``
    and, for dense spaces, the per-dimension centre columns.
    """
    hit = assign_column(space, assign_centers, metric)
    old = hit["cluster_id"]
    new_id = lookup([(-1 if r is None else r) for r in relabel], old).cast("int")
    if isinstance(space, DenseSpace):
        centre_by_old = [
            new_centers[relabel[j]] if relabel[j] is not None else [float("nan")] * space.dims
            for j in range(len(assign_centers))
        ]
        dims = [lookup([float(c[i]) for c in centre_by_old], old) for i in range(space.dims)]
        return new_id, hit["distance"], dims
    return new_id, hit["distance"], []


def label(points: DataFrame, fit_result: Fit, keep: Sequence[str]) -> DataFrame:
    """Every dense point with its final ``cluster_id`` and ``center`` array."""
    space = fit_result.space
    projected = space.project(points, keep=list(keep))
    cid, _, dims = label_columns(
        space, fit_result.assign_centers, fit_result.relabel, fit_result.centers, fit_result.metric
    )
    return projected.select(*keep, *_space_cols(space), cid.alias("cluster_id"), *[d.alias(f"_c{i}") for i, d in enumerate(dims)])
