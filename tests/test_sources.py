"""File readers and JSON staging on small files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from martkit.sources import files, json_stage
from martkit.types import schema


def test_json_tree_reads_every_depth(spark, scratch_dir):
    for sub, n in (("a", 1), ("a/b/c", 2)):
        os.makedirs(os.path.join(scratch_dir, sub), exist_ok=True)
        with open(os.path.join(scratch_dir, sub, f"f{n}.json"), "w") as f:
            f.write(json.dumps({"k": n, "s": "x"}) + "\n")
    with open(os.path.join(scratch_dir, "a", "skip.txt"), "w") as f:
        f.write("{}\n")
    df = files.scan_json_tree(spark, scratch_dir)
    assert sorted(r.k for r in df.collect()) == [1, 2]
    typed = files.scan_json_schema(spark, os.path.join(scratch_dir, "a", "*.json"), schema("k bigint"))
    assert typed.columns == ["k"] and typed.count() == 1


def test_csv_folder_handles_quotes_and_headers(spark, scratch_dir):
    # Made-up event rows with a quoted comma and doubled quotes.
    for day in (1, 2):
        with open(os.path.join(scratch_dir, f"2026-03-0{day}-events.csv"), "w", encoding="utf-8") as f:
            f.write('artist,song\n"Band, The","He said ""hi"""\n')
    df = files.scan_csv_folder(spark, scratch_dir)
    rows = df.collect()
    assert len(rows) == 2 and rows[0].artist == "Band, The" and rows[0].song == 'He said "hi"'
    header = files.scan_csv_header(spark, scratch_dir)
    assert header.count() == 2
    typed = files.scan_csv_schema(spark, scratch_dir, schema("artist string, song string"), header=True)
    assert typed.count() == 2


def test_interval_reads_only_listed_months(spark, scratch_dir):
    for month in (1, 2, 3):
        folder = os.path.join(scratch_dir, "2025", str(month))
        os.makedirs(folder)
        with open(os.path.join(folder, "trips.csv"), "w") as f:
            f.write(f"id,month\n{month},{month}\n")
    template = os.path.join(scratch_dir, "{year}", "{month}", "trips.csv")
    df = files.scan_interval(spark, template, dt.date(2025, 2, 1), dt.date(2025, 3, 1), schema("id int, month int"))
    assert sorted(r.id for r in df.collect()) == [2, 3]
    assert files.month_starts(dt.date(2025, 11, 1), dt.date(2026, 1, 1))[-1] == dt.date(2026, 1, 1)


def test_load_sources_requires_a_list(spark, scratch_dir):
    with pytest.raises(TypeError):
        files.load_sources(spark, {"a": "b"})
    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([(1,)], "k int").write.parquet(path)
    loaded = files.load_sources(spark, [files.SourceSpec("t", path)])
    assert loaded["t"].count() == 1


def test_json_staging_by_key_and_path(spark):
    # Made-up log lines: a numeric user id, a text time stamp and an unknown key.
    lines = spark.createDataFrame(
        [("f", 1, '{"firstName":"Ann","ts":1700000000000,"userId":"7","extra":1}'),
         ("f", 2, '{"firstName":"Bo","ts":"x","userId":8}'),
         ("f", 3, "not json")],
        "log_file string, line_no int, line string",
    )
    auto = {r.line_no: r for r in json_stage.stage_json_auto(lines, schema("firstName string, ts bigint, userId string"), keep=["line_no"]).collect()}
    assert (auto[1].firstName, auto[1].ts, auto[1].userId) == ("Ann", 1700000000000, "7")
    assert auto[2].ts is None and auto[2].userId == "8"
    assert auto[3].firstName is None
    mapped = json_stage.stage_json_paths(lines, [("first_name", "$.firstName", "string")], keep=["line_no"])
    assert {r.line_no: r.first_name for r in mapped.collect()} == {1: "Ann", 2: "Bo", 3: None}


def test_staging_queries_cover_every_line(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = files.read_table(spark, data_dir, "log_lines").select("log_file", "line_no").distinct().count()
    auto = json_stage.stage_events_auto(spark, data_dir)
    paths = json_stage.stage_events_by_paths(spark, data_dir)
    assert auto.count() == paths.count() == lines
    assert "first_name" in paths.columns and "firstName" in auto.columns


def test_skipping_several_header_lines_per_file(spark, scratch_dir):
    # Made-up delimited files with a three-line preamble each.
    for n in (1, 2):
        with open(os.path.join(scratch_dir, f"part{n}.csv"), "w") as f:
            f.write("title line\nk|v\nunits\n")
            f.write("".join(f"{n}{i}|x{i}\n" for i in range(5)))
    df = files.scan_delimited_skipping(spark, scratch_dir, schema("k int, v string"), skip_lines=3, sep="|")
    got = sorted((r.k, r.v) for r in df.collect())
    assert got == sorted((int(f"{n}{i}"), f"x{i}") for n in (1, 2) for i in range(5))
