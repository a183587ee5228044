"""The CSV jobs compared with Python's csv module and the NumPy k-means."""

from __future__ import annotations

import csv
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import csv_job

from . import brute_force as bf

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
NON_FINITE = re.compile(r"^[+-]?(nan|infinity)$", re.IGNORECASE)


def python_lines(data_dir: str):
    """(file, line_no, fields, reason, x, y) per data line, in file order."""
    t = pq.read_table(f"{data_dir}/trip_lines.parquet").to_pylist()
    seen = {}
    for r in t:
        seen[(r["source_file"], r["line_no"])] = r["line"]
    out = []
    for (f, n), line in sorted(seen.items(), key=lambda kv: (kv[0][0].encode(), kv[0][1])):
        text = line[:-1] if line.endswith("\r") else line
        if n == 0 or text == "":
            continue
        fields = next(csv.reader([text]))
        f5 = fields[5].strip() if len(fields) > 5 else None
        f6 = fields[6].strip() if len(fields) > 6 else None
        x = float(f5) if f5 is not None and NUMBER.match(f5) else None
        y = float(f6) if f6 is not None and NUMBER.match(f6) else None
        if len(fields) < 7:
            reason = "too_few_fields"
        elif f5 == "" or f6 == "":
            reason = "empty_feature"
        elif NON_FINITE.match(f5) or NON_FINITE.match(f6) or any(v is not None and not math.isfinite(v) for v in (x, y)):
            reason = "not_finite"
        elif x is None or y is None:
            reason = "not_a_number"
        else:
            reason = None
        out.append((f, n, len(fields), f5, f6, reason, x, y))
    return out


@pytest.fixture(scope="module")
def lines(medium_dir):
    return python_lines(medium_dir)


def test_scan_matches_python_csv(spark, medium_dir, lines):
    got = {(r.source_file, r.line_no): r for r in csv_job.trip_csv_scan(spark, medium_dir).collect()}
    assert len(got) == len(lines)
    for f, n, nf, f5, f6, *_ in lines:
        r = got[(f, n)]
        assert (r.n_fields, r.field_5, r.field_6) == (nf, f5, f6), (f, n)


def test_quarantine_reasons_match(spark, medium_dir, lines):
    got = {(r.source_file, r.line_no): r.reason for r in csv_job.malformed_line_quarantine(spark, medium_dir).collect()}
    expected = {(f, n): reason for f, n, _, _, _, reason, _, _ in lines if reason is not None}
    assert got == expected


def test_ingest_counts(spark, medium_dir, lines):
    rows = {r.stride: r for r in csv_job.ingest_row_counts(spark, medium_dir).collect()}
    valid = [i for i, line in enumerate(lines) if line[5] is None]
    for n in (1, 10, 100):
        r = rows[n]
        assert (r.lines_read, r.lines_valid) == (len(lines), len(valid))
        assert r.lines_sampled == math.ceil(len(lines) / n)
        assert r.points_sampled == sum(1 for i in valid if i % n == 0)


@pytest.mark.parametrize("stride", [1, 10])
def test_csv_clustering_matches_numpy(spark, medium_dir, lines, stride):
    from tessera.plans.csv_job import cluster_lines, lines_of
    from tessera.workspace import job_dir

    valid = [(i, line) for i, line in enumerate(lines) if line[5] is None]
    everything = np.array([[line[6], line[7]] for _, line in valid])
    sample = np.array([[line[6], line[7]] for i, line in valid if i % stride == 0])
    lo, hi = everything.min(axis=0), everything.max(axis=0)
    init = []
    for c in range(10):
        row = []
        for d in range(2):
            u = bf.md5_centres(np.array([[0.0, 0.0], [1.0, 1.0]]), 10, 42)[c][d]
            row.append(float(lo[d]) + u * (float(hi[d]) - float(lo[d])))
        init.append(row)
    centres, sizes, _, _ = bf.lloyd(sample, init)
    out = job_dir(spark, "csv_brute_force")
    got = cluster_lines(spark, lines_of(spark, medium_dir), out, stride=stride).collect()
    assert len(got) == len(sample)
    counts = np.bincount([r.cluster_id for r in got], minlength=len(sizes))
    assert list(counts) == sizes
    for r in got:
        assert [r.center_x, r.center_y] == pytest.approx(centres[r.cluster_id], rel=1e-9)


@pytest.fixture(scope="module")
def odd_dir() -> str:
    import os

    from .conftest import data_root

    return os.path.join(data_root(), "odd")


def test_scan_and_reasons_on_odd_tables(spark, odd_dir):
    lines = python_lines(odd_dir)
    got = {(r.source_file, r.line_no): r for r in csv_job.trip_csv_scan(spark, odd_dir).collect()}
    assert len(got) == len(lines)
    for f, n, nf, f5, f6, *_ in lines:
        assert (got[(f, n)].n_fields, got[(f, n)].field_5, got[(f, n)].field_6) == (nf, f5, f6)
    bad = {(r.source_file, r.line_no): r.reason for r in csv_job.malformed_line_quarantine(spark, odd_dir).collect()}
    assert bad == {(f, n): reason for f, n, _, _, _, reason, _, _ in lines if reason is not None}
