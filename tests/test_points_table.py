"""The streamed points table: only touched buckets are written again, also after a stop."""

from __future__ import annotations

import datetime as dt

from tessera.streaming import trips as streaming

SCHEMA = "trip_id long, pickup_lon double, pickup_lat double, ingested_at timestamp_ntz"
BUCKET = 1 << streaming.BUCKET_BITS


def rows(spark, *found):
    """Made-up trips as ``(id, longitude, hour of arrival)``."""
    return spark.createDataFrame([(i, x, 1.0, dt.datetime(2026, 3, 2, h)) for i, x, h in found], SCHEMA)


def test_only_touched_buckets_are_written(spark, tmp_path):
    source, out = str(tmp_path / "taxi_trips.parquet"), str(tmp_path / "out")

    def arrive(*found) -> dict:
        rows(spark, *found).write.mode("append").parquet(source)
        streaming.ingest(streaming.trip_stream(spark, str(tmp_path)), out)
        return {r.point_id: r.features[0] for r in streaming.points_view(spark, out).collect()}

    def versions() -> set:
        return {(p.parent.name, p.name) for p in (tmp_path / "out" / "points").glob("bucket=*/upto=*")}

    first = arrive((1, 1.0, 5), (BUCKET, 2.0, 5), (-1, 3.0, 5))
    assert {r.point_id: r.features[0] for r in streaming.compact(spark, out).collect()} == first == {1: 1.0, BUCKET: 2.0, -1: 3.0}
    assert versions() == {("bucket=0", "upto=0"), ("bucket=1", "upto=0"), ("bucket=-1", "upto=0")}
    # A newer row replaces a trip, an older one doesn't, and other buckets stay as they are.
    second = arrive((BUCKET, 7.0, 9), (BUCKET + 5, 8.0, 5), (BUCKET + 5, 9.0, 4))
    assert second == {1: 1.0, BUCKET: 7.0, -1: 3.0, BUCKET + 5: 8.0}
    assert {r.point_id: r.features[0] for r in streaming.compact(spark, out).collect()} == second
    assert versions() == {("bucket=0", "upto=0"), ("bucket=1", "upto=0"), ("bucket=-1", "upto=0"), ("bucket=1", "upto=1")}


def test_a_compaction_cut_short_can_be_repeated(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "taxi_trips.parquet"), str(tmp_path / "out")
    for found in [[(1, 1.0, 5), (BUCKET, 2.0, 5)], [(1, 4.0, 6), (BUCKET, 5.0, 6)]]:
        rows(spark, *found).write.mode("append").parquet(source)
        streaming.ingest(streaming.trip_stream(spark, str(tmp_path)), out)
    write = streaming.write_table

    def one_bucket_only(table, path, **options):
        if "partition_by" in options:
            write(table.where("bucket = 0"), path, **options)
            raise InterruptedError

    monkeypatch.setattr(streaming, "write_table", one_bucket_only)
    try:
        streaming.compact(spark, out)
    except InterruptedError:
        monkeypatch.undo()
    expected = {1: 4.0, BUCKET: 5.0}
    assert {r.point_id: r.features[0] for r in streaming.points_view(spark, out).collect()} == expected
    assert {r.point_id: r.features[0] for r in streaming.compact(spark, out).collect()} == expected
