"""Generic helpers and edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import text, time
from martkit.operators import relational as rel
from martkit.plans import arrivals, arrivals_jobs, listening


def test_projection_filters_and_casts(spark):
    df = spark.createDataFrame([("1", "a", 2.9), ("x", "", -2.9), (None, None, None)], "s string, t string, d double")
    assert rel.project_rename(df, {"T": "tag", "s": "code"}).columns == ["tag", "code"]
    assert rel.drop_columns(df, "t", "missing").columns == ["s", "d"]
    cast = rel.cast_columns(df, {"s": "int", "d": "int"}).collect()
    assert [(r.s, r.d) for r in cast] == [(1, 2), (None, -2), (None, None)]
    assert rel.filter_non_blank(df, "t").count() == 1
    assert rel.filter_equals(df, "t", "a").count() == 1
    assert rel.filter_in_list(df, {"t": "a"}, {"s": ["1", "2"]}).count() == 1
    assert rel.filter_range(df, "d", low=-2.9, high=2.9).count() == 1


def test_pivot_summary_distinct_and_top_k(spark):
    df = spark.createDataFrame([("x", "A", 1), ("x", "B", 2), ("x", "A", 3), ("y", None, 4)], "k string, c string, v int")
    piv = {r.k: (r.A, r.B) for r in rel.pivot_sum(df, ["k"], "c", ["A", "B"], "v").collect()}
    assert piv == {"x": (4, 2), "y": (None, None)}
    summary = rel.summarize_measure(df, "k", "v").where("k = 'x'").first()
    assert (summary.max_v, summary.min_v, summary.average_v) == (3, 1, 2.0)
    with_null = spark.createDataFrame([(1, None), (1, None), (None, None)], "a int, b int")
    assert with_null.agg(rel.count_distinct_rows(with_null).alias("n")).first().n == 2
    assert [r.v for r in rel.top_k(df, [F.desc("v")], 2).collect()] == [4, 3]
    assert {r.c: r.cnt for r in rel.count_by_group(df, ["c"]).collect()} == {"A": 2, "B": 1, None: 1}


def test_sort_and_preview(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (1, "a"), (2, "a")], "k int, v string")
    assert [tuple(r) for r in rel.sort_rows(df, [F.col("k"), F.desc("v")]).collect()] == [
        (1, "z"), (1, "a"), (2, "b"), (2, "a")
    ]
    grouped = rel.sort_rows(df, [F.col("v")], within=["k"]).collect()
    by_key = {}
    for r in grouped:
        by_key.setdefault(r.k, []).append(r.v)
    assert by_key == {1: ["a", "z"], 2: ["a", "b"]}
    assert [tuple(r) for r in rel.preview_rows(df, 2, [F.col("k"), F.col("v")]).collect()] == [(1, "a"), (1, "z")]


def test_time_and_text_functions(spark):
    ms = 1_546_214_400_123  # 2018-12-31 00:00:00.123 UTC, a Monday in ISO week 1 of 2019
    df = spark.createDataFrame([(ms, "  Tom  Ray ", 5)], "ms long, name string, s long")
    row = df.select(
        time.epoch_to_millis("ms").alias("t_ms"),
        time.epoch_to_seconds("ms").alias("t_s"),
        *[v.alias(k) for k, v in time.calendar_parts(time.epoch_to_seconds("ms")).items()],
        time.weekday_sunday_one(time.epoch_to_seconds("ms")).alias("w1"),
        time.weekday_sunday_zero(time.epoch_to_seconds("ms")).alias("w0"),
        time.weekday_monday_zero(time.epoch_to_seconds("ms")).alias("m0"),
        time.time_of_day(time.epoch_to_millis("ms")).alias("clock"),
        text.normalize_text("name").alias("key"),
        text.hash_key("s", time.epoch_to_seconds("ms")).alias("h"),
        text.hash_key(F.lit(None).cast("long"), time.epoch_to_seconds("ms")).alias("h_null"),
        text.rounded_ratio(F.lit(29), F.lit(200.0)).alias("r"),
        text.rounded_ratio(F.lit(1), F.lit(0.0)).alias("r0"),
        time.day_offset_to_date(F.lit(20454.9)).alias("d"),
    ).first()
    assert row.t_ms == dt.datetime(2018, 12, 31, 0, 0, 0, 123000)
    assert row.t_s == dt.datetime(2018, 12, 31)
    assert (row.week, row.year, row.w1, row.w0, row.m0) == (1, 2018, 2, 1, 0)
    assert row.clock == "00:00:00.123" and row.key == "tomray"
    assert row.h is not None and len(row.h) == 32 and row.h_null is None
    assert row.r == 0.15 and row.r0 is None
    assert row.d == dt.date(2016, 1, 1)


def _log(spark, rows):
    # Made-up log rows: (userId, page, ts, sessionId, itemInSession, firstName, level, song, artist, length)
    schema = (
        "userId string, page string, ts long, sessionId long, itemInSession int, firstName string, level string, "
        "song string, artist string, length double"
    )
    return (
        spark.createDataFrame(rows, schema)
        .withColumn("lastName", F.lit("L"))
        .withColumn("gender", F.lit("F"))
        .withColumn("location", F.lit("Town, ST"))
        .withColumn("userAgent", F.lit("agent"))
        .withColumn("log_file", F.lit("log_data/2026/03/2026-03-01-events.json"))
    )


def test_other_events_at_the_latest_instant_do_not_repeat_users(spark):
    log = _log(spark, [("1", "NextSong", 10, 1, 0, "Ann", "free", "s", "a", 1.0),
                       ("1", "Home", 10, 1, 1, "Ann", "paid", None, None, None)])
    users = listening.build_dim_users_latest(log).collect()
    assert [(u.user_id, u.level) for u in users] == [(1, "free")]


def test_whole_second_match_and_catalog_duplicates(spark):
    log = _log(spark, [("1", "NextSong", 10, 1, 0, "Ann", "free", "s", "a", 200.9)])
    catalog = spark.createDataFrame(
        [("S1", "s", "A", "a", 200.1), ("S1", "s", "A", "a", 200.1), ("S2", "s", "A", "a", 201.0)],
        "song_id string, title string, artist_id string, artist_name string, duration double",
    )
    hashed = listening.build_fact_plays_hashed(log, catalog).collect()
    assert [r.song_id for r in hashed] == ["S1"]
    exact = listening.build_fact_plays_exact(log, catalog).collect()
    assert [r.song_id for r in exact] == [None]


def test_non_numeric_admission_class_does_not_break_the_fact(spark, data_root):
    import os

    sources = arrivals.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    raw = sources["border_arrivals"].withColumn("visatype", F.lit("WT"))
    clean = arrivals.build_clean_arrivals(raw)
    fact = arrivals.build_fact_arrivals(clean, arrivals.build_dimensions(sources))
    assert fact.count() > 0 and {r.visa_type for r in fact.select("visa_type").distinct().collect()} == {"WT"}


def test_empty_fact_fails_validation(spark, data_root):
    import os

    sources = arrivals.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    dims = arrivals.build_dimensions(sources)
    fact = arrivals.build_fact_arrivals(arrivals.build_clean_arrivals(sources["border_arrivals"]), dims).limit(0)
    report = {(r.check_name, r.target): r for r in arrivals_jobs.validate_model(spark, fact, dims).collect()}
    assert report[("has_rows", "fact")].passed is False
    assert all(r.valid is False for r in report.values())


def test_partition_sizing_and_schema_parser():
    from pyspark.sql import types as T

    from martkit.session import shuffle_partitions_for
    from martkit.types import schema

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409_600
    parsed = schema("a decimal(16,2) NOT NULL, b timestamp_ntz, c string")
    assert parsed["a"].dataType == T.DecimalType(16, 2) and parsed["a"].nullable is False
    assert parsed["b"].dataType == T.TimestampNTZType() and parsed["c"].nullable is True
