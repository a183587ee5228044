"""The typed import of export lines, and the choice of taxi stands, on small rows and by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tessera.functions.metrics import EARTH_RADIUS_M
from tessera.plans import stands, trip_import, trips

from .conftest import assert_same_rows, duck

# Made-up export lines; those from the fifth on have a fault in one field or more.
LINES = [
    "trip_id,vendor_id,pickup_ts",
    '7,1,2026-03-01 10:00:00,2026-03-01 10:09:00,2,-73.9,40.7,-73.8,40.6,1.5,9,AB-1,"a ""b"", c"',
    " +8 ,x,2026-03-08 02:30:00 ,,3000000000,1e999,.5,nan,5.,,,  , é \r",
    "7,1,2026-03-01 10:00:00",
    "",
    "trip_id,vendor_id,pickup_ts",
    "9,1,2026-02-30 10:00:00",
    "٣,1,2026-03-01 10:00:00",
    "99999999999999999999,1,2026-03-01 10:00:00",
]


def test_lines_become_records_once(spark, tmp_path):
    rows = [("f", i, line) for i, line in enumerate(LINES)]
    table = lambda rows: spark.createDataFrame(rows, "source_file string, line_no long, line string")
    path = str(tmp_path / "trips")
    trip_import.import_lines(table(rows[:3]), path)
    for again in (rows + rows[1:3], rows):
        imported, rejected = trip_import.import_lines(table(again), path)
        found = {r.line_no: tuple(r)[2:] for r in imported.collect()}
        assert imported.count() == 3 and found == {
            1: (7, 1, dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 9), 2, -73.9, 40.7, -73.8, 40.6, 1.5, 9.0, "AB-1", 'a "b", c'),
            2: (8, None, dt.datetime(2026, 3, 8, 2, 30), None, None, None, 0.5, None, 5.0, None, None, "  ", " é "),
            3: (7, 1, dt.datetime(2026, 3, 1, 10), *[None] * 10),
        }
        assert sorted((r.line_no, r.reason, r.line) for r in rejected.collect()) == [
            (5, "no_trip_id", LINES[5]), (6, "no_pickup_time", LINES[6]), (7, "no_trip_id", LINES[7]), (8, "no_trip_id", LINES[8]),
        ]


def test_import_matches_sql(spark, small_dir):
    expected = duck(small_dir).execute(trip_import.IMPORTED_TRIPS_SQL).fetchall()
    assert_same_rows(trip_import.import_trip_exports(spark, small_dir).collect(), expected)


def metres(a, b) -> float:
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    c = math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x1 - x2)
    return EARTH_RADIUS_M * math.acos(max(-1.0, min(1.0, c)))


@pytest.mark.parametrize("per_pass", [500, 3])
def test_stands(spark, monkeypatch, per_pass):
    monkeypatch.setattr(trips, "LANDMARKS_PER_PASS", per_pass)
    monkeypatch.setattr(stands, "LANDMARKS_PER_PASS", per_pass)
    rng = random.Random(2)
    spot = lambda: (rng.uniform(-74, -73), rng.uniform(40, 41))
    points = [spot() for _ in range(60)] * 2
    places = [(i, *reversed(spot()), "made up") for i in range(7)]
    places.append((7, *places[2][1:]))
    chosen: list = []
    expected = []
    while len(chosen) < 5:
        total = lambda p: sum(min(metres(a, (q[2], q[1])) for q in [*chosen, p]) for a in points)
        chosen.append(min((p for p in places if p not in chosen), key=lambda p: (round(total(p), 3), p[0])))
        expected.append(sum(min(metres(a, (q[2], q[1])) for q in chosen) for a in points) / len(points))
    nearest = [min(chosen, key=lambda q: (metres(a, (q[2], q[1])), q[0]))[0] for a in points]
    table = spark.createDataFrame([(i, list(p)) for i, p in enumerate(points)], "point_id long, features array<double>")
    found = stands.choose_stands(table, places, 5).collect()
    assert [(r.step, r.place_id, r.n_points) for r in found] == [(i + 1, p[0], nearest.count(p[0])) for i, p in enumerate(chosen)]
    assert [r.mean_metres for r in found] == pytest.approx(expected, rel=1e-6)
    if per_pass == 3:
        assert stands.choose_stands(table, [], 5).count() == 0
        assert [tuple(r) for r in stands.choose_stands(table.limit(0), places, 2).collect()] == [(1, 0, None, 0), (2, 1, None, 0)]


def test_candidates_summed_in_several_scans(spark, monkeypatch):
    rng = random.Random(8)
    points = spark.createDataFrame([([rng.uniform(-74, -73), rng.uniform(40, 41)],) for _ in range(300)], "features array<double>")
    places = [(i, rng.uniform(40, 41), rng.uniform(-74, -73), "rank") for i in range(9)]
    whole = stands.choose_stands(points, places, 4)
    plan = trips.with_great_circle_parts(points)
    monkeypatch.setattr(stands, "LANDMARKS_PER_PASS", 2)
    assert_same_rows(stands.choose_stands(points, places, 4).collect(), [tuple(r) for r in whole.collect()])
    assert stands._total_metres(plan.where("false"), places[:1], places[1:]) == {}
