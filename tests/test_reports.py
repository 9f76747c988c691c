"""Retention, station pairs and missing songs: reference SQL, and expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from martkit.plans import bikes, listening, reference_sql
from tests.oracle import assert_same_rows

REPORTS = {
    "weekly_listener_retention": listening.weekly_listener_retention,
    "missing_catalog_songs": listening.missing_catalog_songs,
    "station_trip_pairs": bikes.station_trip_pairs,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(REPORTS[name](spark, data_dir), data_dir, reference_sql(name))


def test_retention_has_a_row_for_weeks_without_returns(spark):
    monday = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    plays = [("a", 0), ("a", 0), ("b", 6), ("a", 14), ("c", 7), ("", 21)]
    rows = [("NextSong", user, int((monday + dt.timedelta(days=day)).timestamp() * 1000)) for user, day in plays]
    log = spark.createDataFrame(rows, "page string, userId string, ts long")
    found = [tuple(r) for r in listening.build_weekly_listener_retention(log).orderBy("cohort_week", "weeks_later").collect()]
    first, second = monday.date(), monday.date() + dt.timedelta(days=7)
    assert found == [(first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (second, 1, 1, 0, 0.0)]
