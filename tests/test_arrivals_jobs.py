"""The arrivals star job and the validation report of the stored model."""

from __future__ import annotations

import os

import pytest

from martkit.plans import arrivals_jobs, reference_sql
from martkit.sources.files import SourceSpec


def test_validation_report(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    report = {(r.check_name, r.target): r for r in arrivals_jobs.validate_arrivals_model(spark, data_dir, scratch_dir).collect()}
    assert len([k for k in report if k[0] == "has_rows"]) == 10
    assert len([k for k in report if k[0] == "references"]) == 7
    assert all(report[k].observed == 0 for k in report if k[0] == "references")
    assert report[("types", "fact")].observed == 0
    # repeated arrivals are kept, so the uniqueness checks report them
    unique_rows = report[("unique_rows", "fact")]
    assert unique_rows.passed == (unique_rows.observed == 0)
    assert len({r.valid for r in report.values()}) == 1
    assert next(iter(report.values())).valid == all(r.passed for r in report.values())


def test_missing_source_fails(spark, data_root):
    specs = arrivals_jobs.source_specs(os.path.join(data_root, "sf0.001"))
    specs[0] = SourceSpec(specs[0].name, "/nonexistent/border_arrivals.parquet")
    with pytest.raises(ValueError):
        arrivals_jobs.load_catalog(spark, specs)


def test_star_job_stores_its_whole_report(spark, data_root, scratch_dir):
    arrivals_jobs.arrivals_star_job(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    report = spark.read.parquet(f"{scratch_dir}/validation")
    assert {row.check_name for row in report.collect()} == {"has_rows", "types", "unique_rows", "unique_key", "references"}
