"""Nearest-centre assignment and all-pairs scoring against a small anchor set.

Both are narrow projections: the centres or anchors are model-sized, so they are
embedded in the plan as literals and every executor evaluates the distances in
the JVM.  No join, no shuffle and no Python worker is involved.

Tie rule: the argmin is taken over ``struct(distance, cluster_id)``, so equal
distances go to the lowest id, and a NULL distance (for example Tanimoto of two
zero vectors) is replaced by +infinity so that it loses to any number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import expr as E
from tessera.functions.metrics import EARTH_RADIUS_M, Metric, great_circle_cosine, great_circle_lonlat, great_circle_parts
from tessera.functions.vectors import ArrayVec, MapVec, Unrolled, Vec, literal_map

# Above this many centre coordinates the unrolled argmin expression is replaced by a
# higher-order function over one literal array, which keeps generated code small
# and identical from round to round.
UNROLL_LIMIT = 256

# Anchors scored in one pass over the points; a larger set takes more passes.
ANCHORS_PER_PASS = 10_000

# Inputs of more splits than this are never repartitioned to occupy idle cores.
MOST_SPREAD_SPLITS = 8

# Wider rows than this are not processed by compiled code.
WIDEST_ROW = 90

# Cosines closer than this may belong to equal distances in metres.
SAME_COSINE = 1e-12

INF = float("inf")


def _candidate(distance: Column, cluster_id: int) -> Column:
    safe = F.coalesce(distance, F.lit(INF))
    return F.struct(safe.alias("distance"), F.lit(cluster_id).cast("int").alias("cluster_id"))


def nearest(point: Vec, centers: Sequence, metric: Metric, sparse: bool = False) -> Column:
    """``struct<distance double, cluster_id int>`` of the nearest centre.

    ``centers`` holds model-sized vectors: lists of floats, or dicts for sparse
    centres.  Ids are positions in ``centers``.  When ``point`` is written as SQL
    text (:meth:`Unrolled.sql_columns`) the whole argmin is sent to the JVM as one
    expression string.
    """
    if not centers:
        raise ValueError("no centres to assign to")
    dims = 0 if sparse else len(centers[0])
    unrolled = sparse or len(centers) * max(dims, 1) <= UNROLL_LIMIT
    text = nearest_sql(point, centers, metric) if not sparse else None
    if text is not None:
        return F.expr(text)
    if point.is_sql():
        norm_sq = None if point.norm_sq is None else E.to_column(point.norm_sq)
        point = Unrolled([E.to_column(e) for e in point.elems], norm_sq)
    if unrolled or not isinstance(point, Unrolled):
        cands = [
            _candidate(E.to_column(metric(point, _literal_vec(c, sparse, point))), j)
            for j, c in enumerate(centers)
        ]
        return cands[0] if len(cands) == 1 else F.least(*cands)
    # Large models: one literal array of centres folded by higher-order functions.
    rows = ", ".join(
        f"named_struct('id', {j}, 'v', array({', '.join(E.double_literal(v) for v in c)}), 'n', {E.double_literal(_sum_of_squares(c))})"
        for j, c in enumerate(centers)
    )
    table = F.expr(f"array({rows})")

    def best(p: Column) -> Column:
        own = ArrayVec(p["v"], None if point.norm_sq is None else p["n"])
        return F.array_min(
            F.transform(table, lambda c: _candidate_col(E.to_column(metric(own, ArrayVec(c["v"], c["n"]))), c["id"]))
        )

    # The point's array is built once a row, as the one element of the outer transform.
    norm_sq = F.lit(None).cast("double") if point.norm_sq is None else point.norm_sq
    return F.get(F.transform(F.array(F.struct(F.array(*point.elems).alias("v"), norm_sq.alias("n"))), best), F.lit(0))


def _sum_of_squares(center: Sequence[float]) -> float:
    total = 0.0
    for v in center:
        total += float(v) * float(v)
    return total


def nearest_sql(point: Vec, centers: Sequence, metric: Metric) -> str | None:
    """The argmin of :func:`nearest` as SQL text, or None when it is not written as text."""
    if not centers or not point.is_sql() or len(centers) * max(len(centers[0]), 1) > UNROLL_LIMIT:
        return None
    cands = []
    for j, c in enumerate(centers):
        d = E.sql(metric(point, Unrolled.sql_literal(c)))
        cands.append(f"named_struct('distance', coalesce({d}, double('Infinity')), 'cluster_id', {j})")
    return cands[0] if len(cands) == 1 else f"least({', '.join(cands)})"


def assigned_sql(
    view: str, keep: Sequence[str], point: Unrolled, centers: Sequence, metric: Metric, cid: str
) -> str | None:
    """SQL text of ``keep`` and the nearest centre's id ``cid`` for each row of ``view``, as :func:`nearest` finds it.

    The centres come from a broadcast row, not from constants in the expressions.  So Spark
    compiles the same code for the centres of every round, and the JVM has optimised it after
    the first ones.  None if the rows would get too wide for compiled code.
    """
    k, dims, norms = len(centers), len(centers[0]) if centers else 0, point.norm_sq is not None
    if not k or not point.is_sql() or k * (dims + 1 + norms) + len(keep) > WIDEST_ROW:
        return None
    if metric is great_circle_lonlat:
        return _assigned_on_earth_sql(view, keep, point, centers, cid)
    names = [[f"_c{j}_{i}" for i in range(dims)] for j in range(k)]
    rows = [[float(v) for v in c] for c in centers]
    if norms:
        rows = [[*c, _sum_of_squares(c)] for c in rows]
    vecs = [Unrolled.sql_columns(n, f"_c{j}_n" if norms else None) for j, n in enumerate(names)]
    scores = ", ".join(f"coalesce({E.sql(metric(point, v))}, double('Infinity')) AS _d{j}" for j, v in enumerate(vecs))
    columns = [n for j, own in enumerate(names) for n in (*own, *([f"_c{j}_n"] if norms else []))]
    kept = ", ".join(f"`{c}`" for c in keep)
    scored = f"SELECT /*+ BROADCAST(centres) */ {kept}, {scores} FROM `{view}` CROSS JOIN {_one_row(columns, [v for c in rows for v in c])}"
    # NaN is the greatest number; it only gives LEAST its second argument.
    least = f"least({', '.join(f'_d{j}' for j in range(k))}, double('NaN'))"
    return f"SELECT {kept}, {_first(f'_d{{}} = _least', range(k))} AS `{cid}` FROM (SELECT *, {least} AS _least FROM ({scored}))"


def _one_row(columns: Sequence[str], values: Sequence[float]) -> str:
    """A table of one row.  Values of a table are not copied into expressions, as selected constants are."""
    return f"VALUES ({', '.join(map(E.double_literal, values))}) AS centres({', '.join(columns)})"


def _first(condition: str, ids: Sequence[int]) -> str:
    """The first of ``ids`` whose condition holds."""
    return f"CASE {' '.join(f'WHEN {condition.format(j)} THEN {j}' for j in ids)} END"


def _assigned_on_earth_sql(view: str, keep: Sequence[str], point: Unrolled, centers: Sequence, cid: str) -> str:
    """:func:`assigned_sql` for great-circle metres.

    The nearest centre has the greatest cosine of its angle to the point.  Only centres whose
    cosine is almost the greatest are compared by metres, as these may be equal after rounding.
    """
    k, kept = len(centers), ", ".join(f"`{c}`" for c in keep)

    def parts(names: Sequence[str], lat, lon) -> str:
        return ", ".join(f"{E.sql(e)} AS {n}" for n, e in zip(names, great_circle_parts(lat, lon)))

    own, others = ("_s", "_c", "_l"), [(f"_s{j}", f"_c{j}", f"_l{j}") for j in range(k)]
    degrees = _one_row([f"_{a}{j}" for j in range(k) for a in ("lon", "lat")], [v for c in centers for v in c])
    places = ", ".join(parts(names, E.column(f"_lat{j}"), E.column(f"_lon{j}")) for j, names in enumerate(others))
    located = f"SELECT *, {parts(own, point.elems[1], point.elems[0])} FROM `{view}`"
    cosines = ", ".join(
        f"{E.sql(great_circle_cosine([E.column(n) for n in own], [E.column(n) for n in names]))} AS _d{j}"
        for j, names in enumerate(others)
    )
    scored = f"SELECT /*+ BROADCAST(centres) */ {kept}, {cosines} FROM ({located}) CROSS JOIN (SELECT {places} FROM {degrees}) AS centres"
    greatest = f"greatest({', '.join(f'_d{j}' for j in range(k))}, -1D)"
    metres = f"{EARTH_RADIUS_M}D * acos({{}})"
    same = f"_d{{0}} >= _near - {SAME_COSINE}D AND {metres.format('_d{0}')} <= _least"
    return (
        f"SELECT {kept}, {_first(same, range(k))} AS `{cid}` FROM (SELECT *, {metres.format('_near')} AS _least "
        f"FROM (SELECT *, {greatest} AS _near FROM ({scored})))"
    )


def _candidate_col(distance: Column, cluster_id: Column) -> Column:
    safe = F.coalesce(distance, F.lit(INF))
    return F.struct(safe.alias("distance"), cluster_id.alias("cluster_id"))


def _literal_vec(center, sparse: bool, point: Vec) -> Vec:
    if sparse:
        return MapVec(literal_map(center))
    if isinstance(point, ArrayVec):
        return ArrayVec(F.array(*[F.lit(float(v)) for v in center]))
    return Unrolled.literal(center)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input of a few splits over the default parallelism before an expanding step.

    What is shuffled is at most :data:`MOST_SPREAD_SPLITS` scan splits, however many
    cores the cluster has; larger inputs are returned unchanged.
    """
    target, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df.repartition(target) if splits < min(target, MOST_SPREAD_SPLITS + 1) else df


def lookup(values: Sequence, index: Column) -> Column:
    """``values[index]`` for a model-sized Python list, as a literal-array lookup."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def score_pairs(
    points: DataFrame,
    point_vec: Vec,
    anchors: Sequence[tuple[object, object]],
    metric: Metric,
    keep: Sequence[str],
    anchor_col: str = "cluster_id",
    value_col: str = "distance",
    sparse: bool = False,
    anchor_type: str = "int",
) -> DataFrame:
    """One row per point and anchor with the metric's value.

    ``anchors`` is a list of ``(anchor_id, vector)`` of any length, scored in blocks of
    :data:`ANCHORS_PER_PASS`.  Each point row is expanded into one row per anchor by
    ``inline`` over a literal array, so the work is a per-partition generate with no
    shuffle; output size is points × anchors.
    """
    if len(anchors) > ANCHORS_PER_PASS:
        blocks = [anchors[i : i + ANCHORS_PER_PASS] for i in range(0, len(anchors), ANCHORS_PER_PASS)]
        scored = [
            score_pairs(points, point_vec, block, metric, keep, anchor_col, value_col, sparse, anchor_type)
            for block in blocks
        ]
        return reduce(DataFrame.unionByName, scored)
    points = spread(points)
    if not anchors:
        empty = F.array().cast(f"array<struct<{anchor_col}:{anchor_type},{value_col}:double>>")
        return points.select(*keep, F.inline(empty))
    dims = 0 if sparse else len(anchors[0][1])
    if sparse or len(anchors) * max(dims, 1) <= UNROLL_LIMIT:
        cols = [
            F.struct(
                F.lit(aid).cast(anchor_type).alias(anchor_col),
                E.to_column(metric(point_vec, _literal_vec(vec, sparse, point_vec))).alias(value_col),
            )
            for aid, vec in anchors
        ]
        return points.select(*keep, F.inline(F.array(*cols)))
    # Many anchors: one array literal of anchor vectors, scored by a higher-order
    # function, so the plan holds one constant instead of anchors × dims terms.
    point = point_vec if isinstance(point_vec, ArrayVec) else ArrayVec(F.array(*point_vec.elems))
    ids = F.lit([aid for aid, _ in anchors]).cast(f"array<{anchor_type}>")
    vecs = F.lit([[float(v) for v in vec] for _, vec in anchors])
    scored = F.transform(
        F.sequence(F.lit(0), F.lit(len(anchors) - 1)),
        lambda i: F.struct(
            F.get(ids, i).alias(anchor_col), E.to_column(metric(point, ArrayVec(F.get(vecs, i)))).alias(value_col)
        ),
    )
    return points.select(*keep, F.inline(scored))
