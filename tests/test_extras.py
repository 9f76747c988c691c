"""The caller-SQL transform with each load mode, and the churn model's held-out accuracy."""

from __future__ import annotations

import os
import random

import pytest

from martkit.operators import loads
from martkit.plans import churn, reference_sql, sql_transform
from tests.oracle import assert_same_rows


def test_default_transform_matches_sql(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    df = sql_transform.sql_transform(spark, data_dir, output_path=os.path.join(scratch_dir, "t"))
    assert_same_rows(df, data_dir, reference_sql("sql_transform"))


def test_transform_load_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, o int")
    frames = {"src": base}
    sql_transform.run_transform(spark, "SELECT * FROM {src}", frames, path)
    sql_transform.run_transform(spark, "SELECT k, 'c' AS v, 2 AS o FROM {src} WHERE k = 2", frames, path, "append")
    assert loads.read_stored(spark, path).count() == 3
    got = sql_transform.run_transform(
        spark, "SELECT 2 AS k, 'z' AS v, 3 AS o UNION ALL SELECT 3, 'y', 1", {}, path, "upsert", keys=["k"]
    )
    assert sorted(map(tuple, got.collect())) == [(1, "a", 1), (2, "z", 3), (3, "y", 1)]
    with pytest.raises(ValueError):
        sql_transform.run_transform(spark, "SELECT 1", {}, path, "merge")


def _made_up_users(n: int, seed: int):
    # Made-up per-user activity: churners give more thumbs down and fewer plays.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        churned = int(rng.random() < 0.4)
        plays = rng.randint(5, 40) if churned else rng.randint(30, 120)
        downs = rng.randint(3, 12) if churned else rng.randint(0, 4)
        rows.append((str(i), churned, float(plays), float(downs)))
    return rows


def test_churn_model_beats_majority_on_held_out_users(spark):
    rows = _made_up_users(400, 7)
    schema = "user_id string, churned int, pages_nextsong double, pages_thumbs_down double"
    df = spark.createDataFrame(rows, schema)
    for c in churn.FEATURE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, df["pages_nextsong"] * 0.0)
    train, test = df.randomSplit([0.7, 0.3], seed=11)
    model = churn.fit_churn_model(train)
    scored = churn.score_users(model, test).toPandas()
    accuracy = ((scored["churn_probability"] > 0.5).astype(int) == scored["churned"]).mean()
    majority = max(scored["churned"].mean(), 1 - scored["churned"].mean())
    assert accuracy > majority + 0.1
    report = churn.evaluate_churn_model(df, seed=3)
    assert report["auc"] > 0.8 and report["test_users"] > 0


def test_churn_query_scores_every_user(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = churn.user_churn_model(spark, data_dir)
    log = churn.listening.read_log(spark, data_dir)
    users = log.where("userId <> ''").select("userId").distinct().count()
    assert scored.count() == users
    assert scored.where("churn_probability < 0 OR churn_probability > 1").count() == 0


def test_command_line_runner(spark, data_root, scratch_dir, capsys):
    from martkit import jobs

    assert jobs.main(["list"]) == 0
    assert "top_artists" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "busiest")
    assert jobs.main(["run", "busiest_bike", os.path.join(data_root, "sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() == 1
