"""Listening models and reports against their reference SQL, on generated and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import listening, reference_sql
from tests.oracle import assert_same_rows

ORACLE_QUERIES = [
    "top_artists",
    "plays_per_artist",
    "user_count",
    "artist_count",
    "dim_users_latest",
    "dim_users_first",
    "dim_users_versions",
    "dim_time",
    "dim_time_per_play",
    "song_artist_catalog",
    "fact_plays_by_name",
    "fact_plays_hashed",
    "fact_plays_normalized",
    "gap_free_play_ids",
    "last_activity_per_user",
    "level_changes",
    "late_event_report",
    "daily_activity",
    "session_summary",
    "sessions_per_user",
]


def test_play_extract_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    df = listening.build_play_extract(listening.read_log(spark, data_dir))
    assert_same_rows(df, data_dir, reference_sql("play_extract"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_songs_one_row_per_id(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    catalog = listening.read_catalog(spark, data_dir)
    songs = listening.dim_songs(spark, data_dir)
    assert songs.count() == catalog.select("song_id").distinct().count()
    assert songs.where(F.col("year") == 0).count() == 0
    # every row is taken whole from one catalog row
    back = songs.select(
        "song_id", "title", "artist_id", F.coalesce("year", F.lit(0)).alias("year"), "duration"
    ).exceptAll(catalog.select("song_id", "title", "artist_id", "year", "duration").distinct())
    assert back.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_artists_one_row_per_id(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    catalog = listening.read_catalog(spark, data_dir)
    artists = listening.dim_artists(spark, data_dir)
    assert artists.count() == catalog.select("artist_id").distinct().count()
    src = catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()
    assert artists.exceptAll(src).count() == 0


def test_fact_plays_exact_keys_unique(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    fact = listening.fact_plays_exact(spark, data_dir)
    log = listening.read_log(spark, data_dir)
    n = fact.count()
    assert fact.select("songplay_id").distinct().count() == n
    plays = log.where(F.col("page") == "NextSong").count()
    assert n >= plays
    assert set(fact.columns) >= {"year", "month"}


def test_approx_daily_listeners_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = listening.approx_daily_listeners(spark, data_dir).toPandas()
    log = listening.read_log(spark, data_dir)
    exact = (
        log.where((F.col("page") == "NextSong") & (F.col("userId") != "") & F.col("artist").isNotNull())
        .groupBy(F.to_date(F.timestamp_seconds(F.floor(F.col("ts") / 1000))).alias("play_date"), "artist")
        .agg(F.count_distinct("userId").alias("exact"))
        .toPandas()
    )
    merged = approx.merge(exact, on=["play_date", "artist"], how="outer")
    assert len(merged) == len(approx) == len(exact)
    for est, ex in zip(merged["listeners"], merged["exact"]):
        assert abs(est - ex) <= max(0.05 * ex, 2 if ex < 40 else 0)
