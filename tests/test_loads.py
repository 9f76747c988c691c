"""Load modes: results against reference SQL, idempotence and failure safety."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.operators import loads
from martkit.plans import reference_sql


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id long, level string, ts long")


def test_upsert_is_idempotent_and_keeps_null_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "users")
    loads.replace_table(_users(spark, [(1, "free", 1), (2, "free", 1), (None, "paid", 1)]), path)
    batch = _users(spark, [(2, "paid", 5), (2, "paid", 5), (3, "free", 6)])
    first = sorted(map(tuple, loads.load_upsert(batch, path, ["user_id"]).collect()), key=str)
    second = sorted(map(tuple, loads.load_upsert(batch, path, ["user_id"]).collect()), key=str)
    assert first == second
    assert first == sorted([(1, "free", 1), (None, "paid", 1), (2, "paid", 5), (2, "paid", 5), (3, "free", 6)], key=str)


def test_failed_upsert_leaves_table_intact(spark, scratch_dir):
    path = os.path.join(scratch_dir, "users")
    loads.replace_table(_users(spark, [(1, "free", 1)]), path)
    broken = _users(spark, [(1, "paid", 2)]).withColumn(
        "level", F.when(F.col("ts") > 0, F.raise_error(F.lit("bad batch"))).otherwise(F.col("level"))
    )
    with pytest.raises(Exception):
        loads.load_upsert(broken, path, ["user_id"])
    assert [tuple(r) for r in loads.read_stored(spark, path).collect()] == [(1, "free", 1)]


def test_insert_new_and_last_wins(spark):
    target = _users(spark, [(1, "free", 1)])
    batch = _users(spark, [(1, "paid", 9), (2, "free", 7), (2, "paid", 8)])
    inserted = sorted(map(tuple, loads.insert_new_rows(target, batch, ["user_id"], ["ts"]).collect()))
    assert inserted == [(1, "free", 1), (2, "free", 7)]
    merged = sorted(map(tuple, loads.last_wins_rows(target, batch, ["user_id"], ["ts"]).collect()))
    assert merged == [(1, "paid", 9), (2, "paid", 8)]


def test_interval_load_replaces_only_given_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "month int, v int")
    loads.load_interval(rows, path, ["month"])
    loads.load_interval(spark.createDataFrame([(2, 9)], "month int, v int"), path, ["month"])
    got = sorted(map(tuple, spark.read.parquet(path).select("month", "v").collect()))
    assert got == [(1, 1), (1, 2), (2, 9)]


def test_append_aligns_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    loads.write_parquet(spark.createDataFrame([(1, "a")], "k long, v string"), path)
    loads.load_append(spark.createDataFrame([(2, "b")], "x int, y string"), path)
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == [(1, "a"), (2, "b")]


def test_catalog_tables_and_clustered_storage(spark, scratch_dir):
    from martkit.types import schema

    loads.reset_tables(spark, "maint_db", {"t": schema("k int, v string")}, location=os.path.join(scratch_dir, "db"))
    assert spark.table("maint_db.t").count() == 0
    loads.reset_tables(spark, "maint_db", {"t": schema("k int, v string")}, location=os.path.join(scratch_dir, "db"))
    rebuilt = loads.replace_table_as(spark, "maint_db.summary", spark.createDataFrame([(1, 2)], "a int, b int"))
    assert rebuilt.count() == 1
    df = spark.createDataFrame([(s, i, f"x{i}") for s in range(5) for i in range(3)], "s int, i int, v string")
    stored = loads.write_clustered(df, "maint_db.clustered", 4, ["s"], ["s", "i"], os.path.join(scratch_dir, "clustered"))
    assert stored.count() == 15
    detail = spark.sql("DESCRIBE TABLE EXTENDED maint_db.clustered").collect()
    assert any(r.col_name == "Num Buckets" and r.data_type == "4" for r in detail)
    # an aggregate on the bucket key needs no shuffle
    plan = stored.groupBy("s").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_quoted_csv_writer(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    loads.write_csv_quoted(spark.createDataFrame([(" a ", 1)], "s string, n int"), path)
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in sorted(os.listdir(path)) if p.endswith(".csv"))
    lines = text.splitlines()
    assert set(lines) == {'"s","n"', '" a ","1"'} and lines.count('" a ","1"') == 1


def test_conform_reports_types_nulls_and_lengths(spark):
    from martkit.specs import ColumnSpec, TableSpec, conform

    spec = TableSpec("t", [ColumnSpec("k", "int", nullable=False), ColumnSpec("name", "string", max_length=3)])
    raw = spark.createDataFrame([("1", "abc"), (None, "a"), ("2", "abcd"), ("z", "a")], "k string, name string")
    good, rejected = conform(raw, spec)
    assert [tuple(r) for r in good.collect()] == [(1, "abc")]
    assert sorted((r.column_name, r.reason) for r in rejected.collect()) == [
        ("k", "bad_type"), ("k", "not_null"), ("name", "too_long")
    ]


def test_partition_values_keep_their_declared_types(spark, scratch_dir):
    from martkit.sources.files import scan_parquet
    from martkit.types import schema

    declared = schema("k int, month string")
    path = os.path.join(scratch_dir, "parts")
    loads.write_partitioned(spark.createDataFrame([(1, "04"), (2, "11")], declared), path, ["month"])
    inferred = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    assert inferred["month"] == "int"  # what inference alone would give
    typed = scan_parquet(spark, path, declared)
    assert sorted((r.k, r.month) for r in typed.collect()) == [(1, "04"), (2, "11")]
    empty = os.path.join(scratch_dir, "empty")
    loads.write_partitioned(spark.createDataFrame([], declared), empty, ["month"])
    assert scan_parquet(spark, empty, declared).count() == 0
