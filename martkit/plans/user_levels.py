"""Each user's subscription levels over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.time import epoch_to_date, epoch_to_millis
from martkit.plans.listening import read_log, user_plays

PLAY_ORDER = ("ts", "session_id", "item_in_session", "level")


def run_starts(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """The rows at which ``value`` differs from that of the row before, for each key."""
    before = F.lag(F.struct(value)).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_before", before).where(~F.struct(value).eqNullSafe(F.col("_before"))).drop("_before")


def build_user_level_history(log: DataFrame) -> DataFrame:
    """One row per unbroken run of a user's plays at one level, valid from its first play to that of the next run.

    Runs are first found within each user's day. What is left, few rows however much a user
    plays, is then compared across days, so no task holds all plays of a busy user.
    """
    plays = user_plays(log).select("user_id", *PLAY_ORDER).withColumn("day", epoch_to_date("ts"))
    daily = run_starts(plays, ["user_id", "day"], list(PLAY_ORDER), "level")
    starts = run_starts(daily, ["user_id"], list(PLAY_ORDER), "level")
    periods = Window.partitionBy("user_id").orderBy(*PLAY_ORDER)
    valid_from = epoch_to_millis("ts")
    return starts.select(
        "user_id",
        F.row_number().over(periods).alias("period"),
        "level",
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(periods).alias("valid_to"),
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription levels of every user with the period in which each held."""
    return build_user_level_history(read_log(spark, data_dir))
