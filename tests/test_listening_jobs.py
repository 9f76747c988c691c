"""The listening star job (stored, partitioned, rerunnable) and the scheduled checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from martkit.plans import reference_sql


def test_latest_with_ties_keeps_every_version_at_the_latest_time(spark):
    from martkit.plans import listening

    # Made-up plays: user 1 has two versions at the same latest instant.
    rows = [("1", "NextSong", 5, 1, 0, "Ann", "free"), ("1", "NextSong", 5, 1, 1, "Ann", "paid"),
            ("1", "NextSong", 3, 1, 2, "Ann", "free"), ("2", "NextSong", 4, 2, 0, "Bo", "free"), ("", "NextSong", 9, 3, 0, None, "free")]
    log = spark.createDataFrame(rows, "userId string, page string, ts long, sessionId long, itemInSession int, firstName string, level string")
    log = log.withColumn("lastName", F.lit("L")).withColumn("gender", F.lit("F"))
    got = sorted((r.user_id, r.level) for r in listening.build_dim_users_latest_with_ties(log).collect())
    assert got == [(1, "free"), (1, "paid"), (2, "free")]
