"""Daily models and streamed demand: against plain Python, in parts, in any order and after a stop."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import daily, pickups
from tessera.streaming import demand
from tessera.streaming.trips import trip_stream

from .brute_force import _dist


def daily_fits(days: dict, seeds: list[tuple]) -> dict:
    """``(day, cluster) -> (lon, lat, size, shift, rounds)`` by the same rules, with kept ids."""
    model, out = dict(seeds), {}
    for day in sorted(days):
        points, start, rounds = np.array(days[day]), dict(model), 0
        while True:
            rounds += 1
            ids = sorted(model)
            labels = np.argmin(np.stack([_dist(points, model[i], "euclidean") for i in ids], axis=1), axis=1)
            new = {}
            for at, i in enumerate(ids):
                members = points[labels == at]
                if len(members):
                    new[i] = ([math.fsum(members[:, d]) / len(members) for d in (0, 1)], len(members))
            moved = any(list(model[i]) != center for i, (center, _) in new.items())
            model = {i: center for i, (center, _) in new.items()}
            if not moved:
                break
        for i, (center, n) in new.items():
            out[day, i] = (*center, n, math.sqrt(sum(abs(a - b) for a, b in zip(center, start[i]))), rounds)
    return out


def test_daily_models(spark, small_dir, tmp_path):
    area = pickups.service_area(spark, small_dir)
    rows = pickups.trips(spark, small_dir)
    seeds = pickups.seed_set(spark, small_dir, "pickup10")
    days = defaultdict(list)
    for r in rows.select("pickup_ts", "pickup_lon", "pickup_lat").collect():
        x, y = r.pickup_lon, r.pickup_lat
        if x is not None and y is not None and area[0] <= x <= area[1] and area[2] <= y <= area[3]:
            days[r.pickup_ts.date()].append((x, y))
    expected = daily_fits(days, seeds)

    # The days arrive in two parts; the second refresh must leave the first models alone.
    cut, models, points = sorted(days)[3], str(tmp_path / "models"), str(tmp_path / "points")
    first = daily.store_by_date(rows.where(F.to_date("pickup_ts") < F.lit(cut)), area, points)
    assert daily.refresh(first, models, seeds) == sorted(days)[:3]
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "models").rglob("*.parquet")}
    every = daily.store_by_date(rows, area, points)
    assert daily.refresh(every, models, seeds) == sorted(days)[3:]
    assert daily.refresh(every, models, seeds) == []
    assert all(p.stat().st_mtime_ns == at for p, at in written.items())

    found = {(r.pickup_date, r.cluster_id): r for r in spark.read.parquet(models).collect()}
    assert set(found) == set(expected)
    for key, (lon, lat, n, shift, rounds) in expected.items():
        r = found[key]
        assert (*r.center, r["shift"]) == pytest.approx((lon, lat, shift), abs=1e-6)
        assert (r.n_points, r.iterations, r.converged) == (n, rounds, True)


def test_a_dropped_cluster_never_returns(spark, tmp_path):
    day = lambda d: dt.date(2026, 3, d)
    rows = [(day(1), [0.0, 0.0]), (day(1), [10.0, 0.0]), (day(2), [5.0, 5.0]), (day(2), [0.0, 0.0])]
    points = spark.createDataFrame(rows, "pickup_date date, features array<double>")
    daily.refresh(points, str(tmp_path), [(3, [0.0, 0.0]), (5, [5.0, 5.0]), (8, [9.0, 0.0])])
    found = {(r.pickup_date.day, r.cluster_id): r.n_points for r in spark.read.parquet(str(tmp_path)).collect()}
    assert found == {(1, 3): 1, (1, 8): 1, (2, 3): 2}


def demand_of(rows) -> set:
    return {(r.hour_start, r.cluster_id, r.n_trips) for r in rows.collect()}


@pytest.fixture()
def arrivals(spark, small_dir, tmp_path):
    """The trips as files that arrive one after the other, some of them twice and out of order."""
    rows = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    parts = rows.repartition(4, "cab_id")
    folder = tmp_path / "in" / "taxi_trips.parquet"

    def arrive(*numbers: int) -> None:
        for n in numbers:
            parts.where(F.spark_partition_id() == n).coalesce(1).write.mode("append").parquet(str(folder))

    return arrive


def test_demand_does_not_depend_on_batches_or_stops(spark, small_dir, tmp_path, arrivals, monkeypatch):
    expected = demand_of(demand.streaming_hourly_demand(spark, small_dir))
    centers, out = pickups.dense_seed_centers(spark, small_dir, "pickup10"), str(tmp_path / "out")
    stream = lambda: trip_stream(spark, str(tmp_path / "in"), files_per_batch=1)
    arrivals(3, 1)
    demand.count_new_trips(stream(), centers, out)
    assert demand_of(demand.hourly_demand(spark, out)) != expected
    arrivals(2, 3, 0)

    # The job stops in the middle of a batch: its counts are written, but the batch is not committed.
    join = demand.join_path

    def stop(*parts):
        path = join(*parts)
        if parts[-1] == "batch_id=3":
            spark.createDataFrame([(None, 0, 99)], "hour_start timestamp_ntz, cluster_id int, n_trips long").write.parquet(path)
            raise RuntimeError("stopped for the test")
        return path

    monkeypatch.setattr(demand, "join_path", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        demand.count_new_trips(stream(), centers, out)
    monkeypatch.undo()
    demand.count_new_trips(stream(), centers, out)
    assert demand_of(demand.hourly_demand(spark, out)) == expected
