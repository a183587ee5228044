"""Per-cluster operators over assigned points.

Input everywhere is a DataFrame of assigned points with ``cluster_id`` and
``features`` (dense, fixed length ``dims``).  All aggregates group by
``cluster_id``: Spark combines partial sums per partition first, so only k rows
per partition cross the shuffle, however large a cluster is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sizes(assigned: DataFrame) -> DataFrame:
    """``cluster_id, n_points`` for every cluster with at least one point."""
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))


def partial_sums(assigned: DataFrame, dims: int, by: list[str] | None = None) -> DataFrame:
    """Mergeable partial state: per-dimension sums ``sum_<i>`` and count ``n``.

    With ``by`` the state is kept per extra key (for example per day), ready to be
    merged later by :func:`merge_partials`.
    """
    f = F.col("features")
    keys = [*(by or []), "cluster_id"]
    return assigned.groupBy(*keys).agg(
        *[F.sum(f.getItem(i)).alias(f"sum_{i}") for i in range(dims)],
        F.count(F.lit(1)).alias("n"),
    )


def merge_partials(partials: DataFrame, dims: int) -> DataFrame:
    """Add partial states per cluster; the mean is merged sum over merged count."""
    merged = partials.groupBy("cluster_id").agg(
        *[F.sum(f"sum_{i}").alias(f"sum_{i}") for i in range(dims)],
        F.sum("n").cast("long").alias("n"),
    )
    return merged.select(
        "*", *[(F.col(f"sum_{i}") / F.col("n")).alias(f"mean_{i}") for i in range(dims)]
    )


def means(assigned: DataFrame, dims: int) -> DataFrame:
    """Element-wise mean of each non-empty cluster: ``mean_<i>`` and ``n_points``."""
    f = F.col("features")
    return assigned.groupBy("cluster_id").agg(
        *[F.avg(f.getItem(i)).alias(f"mean_{i}") for i in range(dims)],
        F.count(F.lit(1)).alias("n_points"),
    )


def members(assigned: DataFrame, id_col: str = "point_id") -> DataFrame:
    """``cluster_id`` and the ascending list of member ids, repeats kept.

    Meant for inspection of modest clusters: each list is built in one task.
    """
    return assigned.groupBy("cluster_id").agg(F.sort_array(F.collect_list(id_col)).alias("members"))


def member_pages(assigned: DataFrame, id_col: str = "point_id", page: int = 1000, span: int = 1 << 16) -> DataFrame:
    """``cluster_id, page_no, members``: each cluster's ascending id list in pages of ``page`` entries.

    Ids are ranked within ranges of ``span`` consecutive ids and offset by the counts of
    the ranges before, so no task holds a whole cluster and no row more than a page.
    """
    ids = assigned.select("cluster_id", F.col(id_col).alias("_id"), F.floor(F.col(id_col) / span).alias("_range"))
    before = Window.partitionBy("cluster_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ids.groupBy("cluster_id", "_range").agg(F.count(F.lit(1)).alias("_n"))
        .select("cluster_id", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    ranked = ids.withColumn("_rank", F.row_number().over(Window.partitionBy("cluster_id", "_range").orderBy("_id")) - 1)
    position = F.col("_offset") + F.col("_rank")
    return (
        ranked.join(offsets, ["cluster_id", "_range"])
        .groupBy("cluster_id", F.floor(position / page).alias("page_no"))
        .agg(F.sort_array(F.collect_list("_id")).alias("members"))
    )


def compact(centroids: DataFrame) -> DataFrame:
    """Renumber non-empty clusters 0, 1, ... in their old order.

    ``centroids`` holds at most one row per cluster (a model), so the global
    window runs on a model-sized table.
    """
    w = Window.orderBy("old_cluster_id")
    return centroids.withColumnRenamed("cluster_id", "old_cluster_id").select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"), "*"
    )


def shift(new: Column, old: Column) -> Column:
    """``sqrt(sum |new - old|)`` between two centre arrays: the root of the L1 move."""
    l1 = F.aggregate(F.zip_with(new, old, lambda a, b: F.abs(a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(l1)


def moved(shift_col: Column, tol: float = 0.0) -> Column:
    """A centre moved when its shift exceeds ``tol``; a NaN shift counts as moved."""
    return (shift_col > F.lit(tol)) | F.isnan(shift_col)
