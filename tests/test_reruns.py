"""Jobs run twice into one folder, with odd rows, and restarted on long histories."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators import clusters
from tessera.plans import csv_job, history, runs


def lines(spark, n: int, bad: bool):
    """Made-up export lines; with ``bad`` one of them is malformed."""
    rows = [("f", 0, "header")] + [("f", i, f"1,1,a,b,1,{i % 3}.5,{i % 5}.25,0,0,1") for i in range(1, n)]
    return spark.createDataFrame(rows + ([("f", n, "short,line")] if bad else []), "source_file string, line_no long, line string")


def test_a_second_run_replaces_the_first(spark, tmp_path):
    out = str(tmp_path / "job")
    csv_job.cluster_lines(spark, lines(spark, 60, True), out, k=4, snapshots=True).count()
    second = csv_job.cluster_lines(spark, lines(spark, 9, False), out, k=1, max_iter=1, snapshots=True)
    assert second.count() == 8
    assert spark.read.parquet(f"{out}/classified").where("status = 'quarantine'").count() == 0
    assert spark.read.parquet(f"{out}/snapshots").count() == 8


def test_pages_hold_every_member_once(spark):
    ids = [5, 5, 1, 9, 12, 3, 3, 3, 40, 41]
    table = spark.createDataFrame([(i % 2, i) for i in ids], "cluster_id int, point_id long")
    pages = clusters.member_pages(table, page=2, span=4).orderBy("cluster_id", "page_no").collect()
    assert [tuple(p) for p in pages] == [(0, 0, [12, 40]), (1, 0, [1, 3]), (1, 1, [3, 3]), (1, 2, [5, 5]), (1, 3, [9, 41])]


def test_last_moves_read_only_the_last_rounds(spark):
    rounds = spark.range(60_000).select(
        F.lit(1).cast("long").alias("run_id"), (F.col("id") / 2).cast("int").alias("iteration"), (F.col("id") % 2).cast("int").alias("cluster_id"),
        F.array((F.col("id") / 2).cast("int").cast("double"), F.lit(0.0)).alias("center"), F.lit(1).cast("long").alias("n_points"),
        F.lit(2).alias("n_clusters"), F.current_timestamp().alias("saved_at"),
    )
    assert history._moved_in_last_round(rounds, {1: 29_999}) == {1: [1.0, 1.0]}


def test_one_row_per_request_even_without_a_source(spark, tmp_path):
    rows = [(1, "taxi_trips", 2, 1, 1, None, 3, 0.0), (2, "taxi_trips", 0, 1, 1, None, 3, 0.0)]
    spark.createDataFrame(rows, "run_id long, source_table string, k int, stride int, seed long, metric string, max_iter int, tol double").write.parquet(os.path.join(tmp_path, "run_configs.parquet"))
    found = runs.run_requested_clusterings(spark, str(tmp_path)).orderBy("run_id").collect()
    assert [(r.status, r.reason) for r in found] == [("failed", "no_fit"), ("rejected", "bad_k")]
