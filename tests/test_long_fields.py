"""Export lines with very long quoted fields, which every job on lines has to read."""

from __future__ import annotations

import pytest

from tessera.plans import csv_job, evaluation, trip_import

# Lines made up for the test.
QUOTED = '"' + 'a ""b"",\u2028' * 20_000 + '"'
UNQUOTED = 'a "b",\u2028' * 20_000
LINES = [
    "header",
    f"1,1,2026-03-01 10:00:00,,1,2.5,3.5,,,,,AB,{QUOTED}",
    f"{QUOTED},short",
    "3,1,2026-03-01 11:00:00,,1,4.5,5.5",
]

JOBS = [
    (csv_job.clustering_k_stride_sweep, ["k", "stride", "n_points"], {(k, n, 2 if n == 1 else 1) for k in (5, 10, 20) for n in (1, 10, 100)}),
    (trip_import.import_trip_exports, ["line_no", "trip_id", "cab_id", "note"], {(1, 1, "AB", UNQUOTED), (3, 3, None, None)}),
    (csv_job.ingest_row_counts, ["stride", "lines_read", "lines_valid", "lines_sampled", "points_sampled"], {(1, 3, 2, 3, 2), (10, 3, 2, 1, 1), (100, 3, 2, 1, 1)}),
    (csv_job.malformed_line_quarantine, ["line_no", "reason", "line"], {(2, "too_few_fields", LINES[2])}),
    (evaluation.sampled_fit_agreement, ["stride", "n_fitted", "n_lines"], {(10, 1, 2), (100, 1, 2)}),
    (csv_job.sampled_fit_full_labels, ["n_sampled", "n_all"], {(1, 2)}),
    (csv_job.trip_csv_scan, ["line_no", "n_fields", "field_5", "field_6"], {(1, 13, "2.5", "3.5"), (2, 2, None, None), (3, 7, "4.5", "5.5")}),
    (csv_job.trip_csv_clustering, ["line_no", "x", "y"], {(1, 2.5, 3.5), (3, 4.5, 5.5)}),
    (csv_job.trip_line_points, ["line_no", "x", "y"], {(1, 2.5, 3.5), (3, 4.5, 5.5)}),
]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("exports"))
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "source_file string, line_no long, line string")
    lines.write.parquet(f"{folder}/trip_lines.parquet")
    zones = spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 9.0)], "zone_id int, center_lon double, center_lat double")
    zones.write.parquet(f"{folder}/zone_profiles.parquet")
    return folder


@pytest.mark.parametrize("job, columns, expected", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_long_quoted_fields_are_read(spark, exports, job, columns, expected):
    assert {tuple(r) for r in job(spark, exports).select(*columns).collect()} == expected
