"""CSV files read by path, line numbering in one pass, stored row counts and streams without valid rows."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tessera.plans import csv_job, pickups, vectors
from tessera.streaming import trips as streaming


def write_exports(folder) -> dict[str, list[str]]:
    """Made-up export files: one longer than a split, one with odd lines, one empty."""
    files = {
        "a.csv": ["header"] + [f"{i},1,a,b,1,{i % 7}.5,{i % 5}.25,0,0,{'x' * (i % 40)}" for i in range(3000)],
        "b.csv": ["header", "1,1,a,b,1,2.5,3.5,0\r", "", "short,line", '1,"a,b",c,d,e,1,2'],
        "c.csv": [],
    }
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    return files


def counts(spark, out) -> tuple:
    return tuple(spark.read.parquet(f"{out}/counts").first())


def test_rows_left_out_are_counted(spark, tmp_path):
    # Rows made up for the test: missing, not finite, wrong length, outside the service area.
    trips = [(1, -73.9, 40.7), (2, None, 40.7), (3, math.nan, 1.0), (4, 0.0, 0.0)]
    spark.createDataFrame(trips, "trip_id long, pickup_lon double, pickup_lat double").write.parquet(str(tmp_path / "taxi_trips.parquet"))
    lines = [("f", 0, "header"), ("f", 1, "1,1,a,b,1,2.5,3.5"), ("f", 2, "short")]
    spark.createDataFrame(lines, "source_file string, line_no long, line string").write.parquet(str(tmp_path / "trip_lines.parquet"))
    assert pickups.valid_pickup_points(spark, str(tmp_path), str(tmp_path / "p")).count() == 2
    assert counts(spark, tmp_path / "p") == (4, 2, 2)
    assert csv_job.trip_line_points(spark, str(tmp_path), str(tmp_path / "l")).count() == 1
    assert counts(spark, tmp_path / "l") == (2, 1, 1)


def test_counts_of_the_stored_tables(spark, small_dir, tmp_path):
    vectors.euclidean_distances(spark, small_dir, str(tmp_path / "v"))
    read, kept, left_out = counts(spark, tmp_path / "v")
    table = spark.read.parquet(f"{small_dir}/trip_vectors.parquet")
    assert read == table.count() == kept + left_out
    assert kept == vectors.trip_vectors(spark, small_dir).count()
    points = pickups.service_area_points(spark, small_dir, str(tmp_path / "s"))
    read, kept, left_out = counts(spark, tmp_path / "s")
    assert (kept, kept + left_out) == (points.count(), read) and read == pickups.points_of(spark, small_dir).count()


def test_a_stream_without_valid_rows_gives_an_empty_table(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "taxi_trips.parquet"), str(tmp_path / "out")
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").limit(4)
    trips.withColumn("pickup_lon", F.lit(None).cast("double")).write.parquet(source)
    streaming.ingest(streaming.trip_stream(spark, str(tmp_path)), out)
    assert streaming.compact(spark, out).count() == 0
    trips.withColumn("pickup_lon", F.lit(1.0)).withColumn("pickup_lat", F.lit(2.0)).write.mode("append").parquet(source)
    for _ in range(2):
        streaming.ingest(streaming.trip_stream(spark, str(tmp_path)), out)
        assert streaming.compact(spark, out).count() == trips.select("trip_id").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == 4
