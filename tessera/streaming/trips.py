"""Structured Streaming jobs over arriving trip records.

All three jobs read ``taxi_trips`` files as a stream and keep their progress in a
checkpoint folder, so a stopped query restarts where it stopped without losing or
repeating rows.  Results do not depend on how rows are cut into micro-batches:

* ingest upserts valid pickups by ``trip_id`` (the row with the latest
  ``ingested_at`` wins) and quarantines invalid rows.  Each micro-batch is
  appended to a change log under its batch id, so a replayed batch rewrites the
  same partition; the points table is the latest-wins view of the log;
* assignment appends each valid trip with its nearest centre of a fixed model
  to a file sink, which commits exactly once per batch;
* the centroid update keeps per-cluster sums and counts in Spark's state store;
  each batch's partial sums are merged into the running state.

Late rows are never dropped: none of these jobs needs a watermark, because the
state is keyed by cluster (bounded by k) or stored in the log, not by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.prepare import is_finite
from tessera.plans.pickups import assigned_to, dense_seed_centers
from tessera.sources.tables import path_exists, write_table
from tessera.workspace import job_dir, join_path

#: A bucket of the points table holds the trips whose ids agree but for this many bits.
BUCKET_BITS = 20


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream source watches a folder or a glob; a table stored as a single
    file is selected by a glob whose last character is a one-letter class.
    """
    return f"{path[:-1]}[{path[-1]}]"


def trip_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``taxi_trips`` read as a file stream (schema taken from the stored table).

    A micro-batch takes every file that has arrived, or at most ``files_per_batch``.
    """
    path = f"{data_dir.rstrip('/')}/taxi_trips.parquet"
    schema = spark.read.parquet(path).schema
    source = spark.readStream.schema(schema)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(stream_glob(path))


def _valid(df: DataFrame) -> F.Column:
    return is_finite(F.col("pickup_lon")) & is_finite(F.col("pickup_lat"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything, then surface errors."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


# --------------------------------------------------------------------------- ingest


def ingest(stream: DataFrame, out_dir: str) -> None:
    """Append valid pickups to the change log and invalid rows to the quarantine."""
    log_path = join_path(out_dir, "changes")
    bad_path = join_path(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(_valid(batch)).select(
            F.col("trip_id").alias("point_id"),
            F.array("pickup_lon", "pickup_lat").alias("features"),
            "ingested_at",
        )
        # A folder per batch: a replayed batch replaces its own, and one without rows still has a schema.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for df, path in ((good, log_path), (batch.where(~_valid(batch)), bad_path)):
                df.write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def _last_folded(spark: SparkSession, out_dir: str) -> int:
    """The last batch that is in the points table as a whole; -1 before the first."""
    path = join_path(out_dir, "folded")
    return spark.read.parquet(path).agg(F.max("last_batch")).first()[0] if path_exists(spark, path) else -1


def _table_and_news(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The newest version of each bucket, and the logged rows that are not in it yet.

    Both have ``bucket, point_id, features, ingested_at``.
    """
    columns = ["bucket", "point_id", "features", "ingested_at"]
    log = spark.read.parquet(join_path(out_dir, "changes")).withColumn("bucket", F.shiftright("point_id", BUCKET_BITS))
    path = join_path(out_dir, "points")
    log = log.where(F.col("batch_id") > _last_folded(spark, out_dir))
    if not path_exists(spark, path):
        return log.select(columns).where(F.lit(False)), log.select(columns)
    table = spark.read.schema(log.select(columns).withColumn("upto", F.lit(0).cast("long")).schema).parquet(path)
    versions = table.groupBy("bucket").agg(F.max("upto").alias("upto"))
    newest = table.join(versions, ["bucket", "upto"]).select(columns)
    # A compaction that was cut short has new versions of some buckets only.
    news = log.join(versions, "bucket", "left").where(F.col("upto").isNull() | (F.col("batch_id") > F.col("upto")))
    return newest, news.select(columns)


def _latest(rows: DataFrame) -> DataFrame:
    """Per trip the row with the greatest ``ingested_at``."""
    latest = F.max_by(F.struct("features", "ingested_at"), "ingested_at")
    return rows.groupBy("bucket", "point_id").agg(latest.alias("r")).select("bucket", "point_id", "r.features", "r.ingested_at")


def points_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The points table: per ``trip_id`` the row with the greatest ``ingested_at``.

    Reads the compacted buckets plus the logged batches after them, so the work of a
    read is bounded by what arrived since the last compaction.
    """
    newest, news = _table_and_news(spark, out_dir)
    return _latest(newest.unionByName(news)).drop("bucket")


def compact(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold the logged batches into the points table and return it.

    Trips are kept in buckets of neighbouring ids.  New trips have new ids, so a batch
    touches few buckets, and only these are written again, as ``points/bucket=<n>/upto=<last
    batch>``.  Earlier versions stay where they are.  A compaction that was cut short can be
    repeated; readers get the same table before, during and after it.
    """
    last = spark.read.parquet(join_path(out_dir, "changes")).agg(F.max("batch_id")).first()[0]
    if last is not None and last > _last_folded(spark, out_dir):
        newest, news = _table_and_news(spark, out_dir)
        touched = newest.join(news.select("bucket").distinct(), "bucket", "left_semi")
        rows = _latest(touched.unionByName(news)).withColumn("upto", F.lit(last).cast("long"))
        write_table(rows.hint("rebalance", "bucket"), join_path(out_dir, "points"), partition_by=["bucket", "upto"])
        write_table(spark.createDataFrame([(int(last),)], "last_batch long"), join_path(out_dir, "folded", f"upto={int(last)}"))
    return points_view(spark, out_dir)


def streaming_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips in, quarantine invalid rows and upsert valid pickups by trip id."""
    out = job_dir(spark, "trip_ingest")
    ingest(trip_stream(spark, data_dir), out)
    return compact(spark, out)


# --------------------------------------------------------------------------- assignment


def assign_stream(stream: DataFrame, centers: Sequence[Sequence[float]], out_dir: str) -> None:
    """Append each valid arriving trip with its nearest centre to a Parquet sink."""
    points = stream.where(_valid(stream)).select(
        F.col("trip_id").alias("point_id"), F.array("pickup_lon", "pickup_lat").alias("features")
    )
    assigned = assigned_to(points, [list(c) for c in centers]).select(
        F.col("point_id").alias("trip_id"), "cluster_id", "distance"
    )
    query = (
        assigned.writeStream.format("parquet")
        .option("path", join_path(out_dir, "assignments"))
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def streaming_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest ``pickup10`` centre of every valid trip as it streams in."""
    out = job_dir(spark, "stream_assign")
    assign_stream(trip_stream(spark, data_dir), dense_seed_centers(spark, data_dir, "pickup10"), out)
    return spark.read.parquet(join_path(out, "assignments"))


# --------------------------------------------------------------------------- centroid state


def centroid_state_stream(stream: DataFrame, centers: Sequence[Sequence[float]], out_dir: str) -> None:
    """Running per-cluster sums and counts in the state store, published per batch."""
    points = stream.where(_valid(stream)).select(
        F.col("trip_id").alias("point_id"), F.array("pickup_lon", "pickup_lat").alias("features")
    )
    assigned = assigned_to(points, [list(c) for c in centers])
    f = F.col("features")
    state = assigned.groupBy("cluster_id").agg(
        F.sum(f.getItem(0)).alias("sum_lon"), F.sum(f.getItem(1)).alias("sum_lat"), F.count(F.lit(1)).alias("n")
    )
    table = join_path(out_dir, "state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def streaming_centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster running sums, counts and means of streamed pickups (model ``pickup10``)."""
    out = job_dir(spark, "stream_centroids")
    centroid_state_stream(trip_stream(spark, data_dir), dense_seed_centers(spark, data_dir, "pickup10"), out)
    state = spark.read.parquet(join_path(out, "state"))
    return state.select(
        "cluster_id", "sum_lon", "sum_lat", "n",
        (F.col("sum_lon") / F.col("n")).alias("mean_lon"), (F.col("sum_lat") / F.col("n")).alias("mean_lat"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statement over the same table (registered as a view under its name).

LATEST_VALID_PICKUPS_SQL = """
SELECT trip_id AS point_id, [pickup_lon, pickup_lat] AS features, ingested_at
FROM taxi_trips
WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND isfinite(pickup_lon) AND isfinite(pickup_lat)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1
"""
