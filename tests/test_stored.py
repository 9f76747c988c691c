"""Versioned tables: failed writes, self-reading replacements and emptied partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.operators import loads, stored


def rows_of(table) -> list[tuple]:
    return sorted(tuple(row) for row in table.collect())


def months(spark, rows):
    return spark.createDataFrame(rows, "v string, month int, city string")


def test_a_failed_write_leaves_the_old_rows(spark, scratch_dir):
    path = f"{scratch_dir}/users"
    loads.replace_table(spark.createDataFrame([(1, "free"), (2, "paid")], "user_id int, level string"), path)
    failing = loads.read_stored(spark, path).withColumn(
        "level", F.when(F.col("user_id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("level"))
    )
    with pytest.raises(Exception, match="lost"):
        loads.load_upsert(failing, path, ["user_id"])
    assert rows_of(loads.read_stored(spark, path)) == [(1, "free"), (2, "paid")]


def test_a_write_that_stops_before_its_version_is_listed_changes_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/users"
    loads.replace_table(spark.range(3), path)
    monkeypatch.setattr(stored, "_commit", lambda *_: pytest.fail("stopped"))
    with pytest.raises(pytest.fail.Exception):
        loads.replace_table(spark.range(9), path)
    assert loads.read_stored(spark, path).count() == 3


def test_partitions_are_replaced_emptied_and_kept(spark, scratch_dir):
    path, parts = f"{scratch_dir}/trips", ["month", "city"]
    stored.replace_partitions(months(spark, [("a", 1, "Bad Ems/x"), ("b", 2, "é=1"), ("c", 3, "x"), ("d", 3, "y")]), path, parts)
    before = stored.latest_version(spark, path)
    table = stored.replace_partitions(months(spark, [("e", 3, "x")]), path, parts, lambda p: int(p["month"]) >= 2 and p["city"] != "y")
    assert rows_of(table) == [("a", 1, "Bad Ems/x"), ("d", 3, "y"), ("e", 3, "x")]
    after = stored.latest_version(spark, path)
    assert len(set(after.folders) & set(before.folders)) == 2
    assert rows_of(stored.read_version(spark, path, before))[1] == ("b", 2, "é=1")
    emptied = stored.replace_partitions(months(spark, []), path, parts, lambda _: True)
    assert emptied.columns == ["v", "month", "city"] and emptied.count() == 0


def test_appended_rows_follow_the_columns_by_position(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    loads.load_append(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    loads.load_append(spark.createDataFrame([(2, "b")], "p long, q string"), path)
    assert rows_of(loads.read_stored(spark, path)) == [(1, "a"), (2, "b")]
