"""Stored models: centroid tables and per-round histories.

A centroid table has one row per cluster, ``cluster_id int, center array<double>,
n_points long``; ids are stored explicitly, so the order of rows in the files
never matters.  A history table adds ``iteration`` and is partitioned by it, so
a new round is appended as a new partition and rewriting one round replaces only
that round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tessera.sources.tables import append_table, write_table

CENTROID_SCHEMA = StructType(
    [
        StructField("cluster_id", IntegerType(), False),
        StructField("center", ArrayType(DoubleType()), True),
        StructField("n_points", LongType(), False),
    ]
)

HISTORY_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("iteration", IntegerType(), False),
        StructField("cluster_id", IntegerType(), False),
        StructField("center", ArrayType(DoubleType()), True),
        StructField("n_points", LongType(), False),
        StructField("n_clusters", IntegerType(), False),
        StructField("saved_at", TimestampType(), True),
    ]
)


def centroid_frame(spark: SparkSession, rows: Sequence[tuple[int, Sequence[float], int]]) -> DataFrame:
    """A centroid DataFrame from model-sized rows ``(cluster_id, center, n_points)``."""
    data = [(int(c), [float(v) for v in vec] if vec is not None else None, int(n)) for c, vec, n in rows]
    return spark.createDataFrame(data, CENTROID_SCHEMA)


def save_centroids(df: DataFrame, path: str) -> None:
    """Store a model at ``path``, replacing any earlier model there."""
    write_table(df.select("cluster_id", "center", "n_points").coalesce(1), path)


def load_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Load a model in ``cluster_id`` order."""
    return spark.read.parquet(path).select("cluster_id", "center", "n_points").orderBy("cluster_id")


def append_history(df: DataFrame, path: str) -> None:
    """Append rounds to a history table without touching stored rounds."""
    append_table(df.select(*HISTORY_SCHEMA.fieldNames()), path, partition_by=["run_id", "iteration"])
