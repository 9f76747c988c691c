"""Keyed lookup tables, their default lookups, the CSV extract and the lookup job."""

from __future__ import annotations

import os
import re

import pytest

from martkit.plans import reference_sql, sessions
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["song_at_session_item", "session_playlist", "song_listeners"])
def test_lookups_match_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(sessions, name)(spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name), ordered=name == "session_playlist")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_job_and_extract(spark, data_root, folder, scratch_dir):
    data_dir = os.path.join(data_root, folder)
    df = sessions.session_lookup_job(spark, data_dir, output_dir=scratch_dir, database=f"lookup_{folder.replace('.', '_')}")
    assert_same_rows(df, data_dir, reference_sql("session_lookup_job"))
    extract = sessions.read_extract(spark, os.path.join(scratch_dir, "extract_csv"))
    expected = sessions.listening.build_play_extract(sessions.listening.read_log(spark, data_dir))
    assert extract.count() == expected.count()
    # CSV writes NULL and empty text alike; every other value survives the round trip.
    assert extract.fillna("").exceptAll(expected.fillna("")).count() == 0
    with open(_first_csv(scratch_dir), encoding="utf-8") as f:
        header = f.readline().strip()
    assert header == ",".join(f'"{c}"' for c in sessions.EXTRACT_COLUMNS)


def _first_csv(scratch_dir):
    folder = os.path.join(scratch_dir, "extract_csv")
    return os.path.join(folder, next(p for p in sorted(os.listdir(folder)) if p.endswith(".csv")))


def test_explicit_lookup_arguments(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    default = sessions.song_at_session_item(spark, data_dir).collect()
    log = sessions.listening.read_log(spark, data_dir)
    first = sessions.artist_rows(log).orderBy("sessionId", "itemInSession").first()
    explicit = sessions.song_at_session_item(spark, data_dir, first.sessionId, first.itemInSession).collect()
    assert default == explicit and len(default) == 1
    assert sessions.song_at_session_item(spark, data_dir, -1, -1).count() == 0


def test_play_extract_query(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    df = sessions.play_extract(spark, data_dir, os.path.join(scratch_dir, "x"))
    assert_same_rows(df, data_dir, reference_sql("play_extract"))


def test_stored_tables_answer_lookups_from_few_buckets(spark, data_root, scratch_dir, capsys):
    data_dir = os.path.join(data_root, "sf0.01")
    names = {"output_dir": scratch_dir, "database": "lookup_buckets", "buckets": 64}
    sessions.session_lookup_job(spark, data_dir, **names)
    log = sessions.listening.read_log(spark, data_dir)
    first = sessions.artist_rows(log).orderBy("sessionId", "itemInSession").first()
    user = sessions.artist_rows(log).where("userId != ''").orderBy("sessionId", "userId").first()
    song = sessions.most_listened_song(log).first().song
    database = "lookup_buckets"
    lookups = [
        (sessions.stored_song_at(spark, first.sessionId, first.itemInSession, database), sessions.song_at_session_item(spark, data_dir), 1),
        (sessions.stored_playlist(spark, user.userId, user.sessionId, database), sessions.session_playlist(spark, data_dir), 1),
        (sessions.stored_listeners(spark, song, database), sessions.song_listeners(spark, data_dir), sessions.LISTENER_SLOTS),
    ]
    # Spark skips buckets either way, but names them in the plan only when this is off.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    for stored, scanned, most in lookups:
        capsys.readouterr()
        stored.explain("formatted")
        plan = capsys.readouterr().out
        read, all_buckets = map(int, re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan).groups())
        assert read <= most and all_buckets == 64
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, scanned.collect())) != []
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
