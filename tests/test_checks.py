"""Data-quality reports: reference SQL on the inputs, and pass/fail on small made-up rows."""

from __future__ import annotations

import os

import pytest
from martkit.plans import checks, reference_sql
from tests.oracle import assert_same_rows

ORACLE_QUERIES = [
    "check_has_rows",
    "check_not_null",
    "check_unique_rows",
    "check_unique_key",
    "check_references",
    "check_sql_equals",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(checks, name)(spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name))


def test_check_types_reports_each_column(spark, data_root):
    report = checks.check_types(spark, os.path.join(data_root, "sf0.001"))
    rows = {r.column_name: r for r in report.collect()}
    assert set(rows) == {n for n, _ in checks.PLAY_FACT_TYPES}
    assert all(r.passed for r in rows.values())
