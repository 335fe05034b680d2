"""Landed-file jobs against a plain-Python statement of the parsing rules."""

from __future__ import annotations

import collections

import duckdb
import pytest

import compare
import landing_rules as LR
from salesmart import jobs


@pytest.fixture(scope="module")
def landed(odd_dir):
    return duckdb.connect().execute(
        f"SELECT line_id, file_name, line_no, loaded_at, line FROM '{odd_dir}/upload_lines.parquet'"
    ).fetchall()


def test_type_violations(spark, odd_dir, landed):
    want = [(r[0], r[1], r[2], LR.reason(r[4])) for r in landed
            if LR.is_data(r[2], r[4]) and LR.reason(r[4])]
    got = compare.spark_rows(jobs.type_violations(spark, odd_dir))
    assert compare.diff(got, (["line_id", "file_name", "line_no", "reason"], want)) is None


def test_lateness_profile(spark, odd_dir, landed):
    late = collections.Counter()
    for r in LR.first_deliveries(landed):
        if LR.is_data(r[2], r[4]) and LR.reason(r[4]) is None:
            d = LR.typed(r[4])[2]
            if d is not None:
                late[(r[3].year * 12 + r[3].month) - (d.year * 12 + d.month)] += 1
    got = compare.spark_rows(jobs.lateness_profile(spark, odd_dir))
    assert compare.diff(got, (["months_late", "lines"], list(late.items()))) is None


def test_landing_file_audit(spark, odd_dir, landed):
    audit = {}
    for r in landed:
        a = audit.setdefault(r[1], [set(), None, 0, 0])
        a[0].add(r[3])
        a[1] = r[3] if a[1] is None else min(a[1], r[3])
    for r in LR.first_deliveries(landed):
        if LR.is_data(r[2], r[4]):
            audit[r[1]][2] += 1
            audit[r[1]][3] += LR.reason(r[4]) is None
    want = [(f, len(a[0]), a[1], a[2], a[3], a[2] - a[3]) for f, a in audit.items()]
    cols = ["file_name", "deliveries", "first_loaded_at", "data_lines", "valid_lines", "invalid_lines"]
    got = compare.spark_rows(jobs.landing_file_audit(spark, odd_dir))
    assert compare.diff(got, (cols, want)) is None
