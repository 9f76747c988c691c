"""Level history, regional songs and the scheduled load, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from martkit.plans import reference_sql, user_levels
from tests.oracle import assert_same_rows

DAY = 86_400_000


def moment(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_history_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(user_levels.user_level_history(spark, data_dir), data_dir, reference_sql("user_level_history"))


def test_a_returning_level_is_a_new_period_and_may_have_length_zero(spark):
    plays = [(5, 1, "free"), (DAY, 1, "free"), (DAY + 7, 1, "paid"), (DAY + 7, 2, "free"), (3 * DAY, 1, "free"), (4 * DAY, 1, "paid")]
    rows = [("NextSong", "7", level, ts, item) for ts, item, level in plays for _ in range(2)] + [("Home", "7", "gold", 6, 1)]
    log = spark.createDataFrame(rows, "page string, userId string, level string, ts long, itemInSession int").selectExpr(
        "*", "1L AS sessionId", "'' AS firstName", "'' AS lastName", "'' AS gender"
    )
    found = [tuple(row) for row in user_levels.build_user_level_history(log).orderBy("period").collect()]
    starts = [moment(ts) for ts in (5, DAY + 7, DAY + 7, 4 * DAY)]
    assert found == [(7, i + 1, level, starts[i], [*starts, None][i + 1]) for i, level in enumerate(["free", "paid", "free", "paid"])]
