"""Reading the input tables and storing intermediate ones as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Lookup tables up to this many rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_others: bool = True) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so rewriting one round keeps the others; without
    ``keep_others`` the whole table is replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        mode = "dynamic" if keep_others else "static"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy.

    Reading the written table back cuts the lineage: a lost executor recomputes
    from the shared table, not from the whole plan that produced it.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def store_valid(rows: DataFrame, ok: Column, columns: Sequence[Column | str], out_dir: str) -> DataFrame:
    """Store ``columns`` of the rows that pass ``ok`` and return the stored copy.

    ``<out_dir>/rows`` holds the rows and ``<out_dir>/counts`` how many were read, kept
    and left out.  The counts are observed on the write, so the input is read once.
    """
    spark, seen, valid = rows.sparkSession, Observation(), F.coalesce(ok, F.lit(False))
    observed = rows.observe(
        seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_kept"), F.count_if(~valid).alias("rows_left_out")
    )
    kept = stored(spark, observed.where(valid).select(*columns), f"{out_dir}/rows")
    names = ("rows_read", "rows_kept", "rows_left_out")
    counts = [tuple(seen.get[n] for n in names)]
    write_table(spark.createDataFrame(counts, ", ".join(f"{n} bigint" for n in names)), f"{out_dir}/counts")
    return kept


def broadcast_small(table: DataFrame) -> DataFrame:
    """A stored lookup table, marked for sending to every executor if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI with its file system, as Spark names the files it reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri().toString()
