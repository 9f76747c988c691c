"""The rebuilt bike-share summary tables and their findings."""

from __future__ import annotations

import os

import pytest

from martkit.plans import bike_summaries, reference_sql
from martkit.plans.bikes import read_stations, read_trips
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(bike_summaries.bike_summary_tables_job(spark, data_dir), data_dir, reference_sql("bike_summary_tables_job"))


def test_second_run_keeps_nothing_of_the_first(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    trips, stations = read_trips(spark, data_dir), read_stations(spark, data_dir)

    def run(rows, folder):
        found = bike_summaries.rebuild_summary_tables(spark, rows, stations, "summary_runs", f"{scratch_dir}/{folder}")
        return {r.table_name: (r.stored_rows, r.finding) for r in found.collect()}

    first = run(trips, "a")
    empty = run(trips.limit(0), "b")
    nothing = (0, None)
    assert empty == first | {"older_riders": nothing, "younger_riders": nothing, "lifetime_rides": nothing}
    assert spark.table("summary_runs.trips").count() == 0
    assert run(trips, "c") == first
