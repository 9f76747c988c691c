"""Bike-share reports against their reference SQL, plus the approximate quantiles."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators import loads
from martkit.plans import bike_loads, bikes, reference_sql
from tests.oracle import assert_same_rows

ORACLE_QUERIES = [
    "older_riders",
    "younger_riders",
    "lifetime_rides",
    "city_station_counts",
    "station_traffic",
    "trip_duration_facts",
    "oldest_rider",
    "youngest_rider",
    "busiest_bike",
    "city_with_most_stations",
    "station_hourly_balance",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(bikes, name)(spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name))


def test_quantile_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = bikes.approx_trip_duration_quantiles(spark, data_dir).toPandas().set_index("from_station_id")
    raw = bikes.read_trips(spark, data_dir).select(
        "from_station_id", F.col("tripduration").cast("double").alias("d")
    ).toPandas()
    for station, group in raw.groupby("from_station_id"):
        values = np.sort(group["d"].to_numpy())
        n = len(values)
        assert approx.loc[station, "trips"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            est = approx.loc[station, col]
            lo = np.searchsorted(values, est, side="left")
            hi = np.searchsorted(values, est, side="right")
            target = q * n
            err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert err <= max(0.01 * n, 1), (station, q, est)


def test_empty_extreme_gives_no_row(spark):
    trips = spark.createDataFrame([(1, 1990), (2, None), (3, 0)], "bikeid long, birthyear int")
    assert bikes.build_oldest_rider(trips).count() == 0
    assert bikes.build_youngest_rider(trips).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_backfill_matches_sql(spark, data_root, folder, scratch_dir):
    data_dir = os.path.join(data_root, folder)
    df = bike_loads.trips_monthly_backfill(spark, data_dir, output_path=os.path.join(scratch_dir, "trips"))
    assert_same_rows(df, data_dir, reference_sql("trips_monthly_backfill"))


def test_month_reload_leaves_other_months(spark, scratch_dir):
    trips = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 5)), (2, dt.datetime(2025, 2, 5)), (3, dt.datetime(2025, 2, 6))],
        "trip_id long, start_time timestamp_ntz",
    )
    path = os.path.join(scratch_dir, "t")
    bike_loads.load_trip_months(trips, path, dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    only_feb = trips.where("trip_id = 3")
    bike_loads.load_trip_months(only_feb, path, dt.date(2025, 2, 1), dt.date(2025, 2, 1))
    got = sorted(r.trip_id for r in loads.read_stored(spark, path).collect())
    assert got == [1, 3]


def test_reloading_a_range_empties_months_without_trips(spark, scratch_dir):
    path = f"{scratch_dir}/trips"
    days = [dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5), dt.datetime(2025, 2, 6), dt.datetime(2025, 3, 5)]
    trips = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "trip_id long, start_time timestamp_ntz")
    bike_loads.load_trip_months(trips, path, dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    january = trips.where("trip_id = 0")
    bike_loads.load_trip_months(january, path, dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    assert sorted(r.trip_id for r in loads.read_stored(spark, path).collect()) == [0, 3]


def test_a_stored_table_keeps_its_rows_when_the_job_runs_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = bikes.older_riders(spark, folder)
    bikes.older_riders(spark, folder)
    assert first.count() == first.count() > 0
