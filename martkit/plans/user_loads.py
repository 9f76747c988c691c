"""Loading a batch of users into a stored users table with each load mode.

The stored table starts as each user's state at their last play before a cutoff instant;
the batch is every later play of an identified user, with repeats. The three entry
points apply the upsert, insert-new and last-wins modes to the stored table and return it
as stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import loads
from martkit.operators.relational import pick_per_key
from martkit.plans import listening
from martkit.session import fresh_path

USER_KEY = ["user_id"]
USER_TABLE_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
BATCH_ORDER = ["ts", "session_id", "item_in_session"]
DEFAULT_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def cutoff_millis(cutoff: datetime) -> int:
    return int(cutoff.timestamp() * 1000)


def users_before(log: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each user's attributes at their last play strictly before ``cutoff``."""
    plays = listening.user_plays(log).where(F.col("ts") < F.lit(cutoff_millis(cutoff)))
    picked = pick_per_key(plays, USER_KEY, BATCH_ORDER, listening.USER_COLUMNS, latest=True)
    return picked.select(*USER_TABLE_COLUMNS)


def user_batch(log: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every play of an identified user at or after ``cutoff``, repeats included."""
    return listening.user_plays(log).where(F.col("ts") >= F.lit(cutoff_millis(cutoff))).select(
        *USER_TABLE_COLUMNS, *BATCH_ORDER
    )


def _stage(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    log = listening.read_log(spark, data_dir)
    path = fresh_path(spark, "users", name)
    loads.replace_table(users_before(log), path)
    return path, user_batch(log)


def load_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every stored user whose key is in the batch, then insert the whole batch."""
    path, batch = _stage(spark, data_dir, "upsert")
    return loads.load_upsert(batch.select(*USER_TABLE_COLUMNS), path, USER_KEY)


def load_insert_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new users; the first batch row of a new key wins."""
    path, batch = _stage(spark, data_dir, "insert_new")
    target = loads.read_stored(spark, path)
    rows = loads.insert_new_rows(target, batch, USER_KEY, BATCH_ORDER)
    return loads.replace_table(rows.select(*USER_TABLE_COLUMNS), path)


def load_last_wins_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user keeps their last written values: the batch's last row replaces theirs."""
    path, batch = _stage(spark, data_dir, "last_wins")
    target = loads.read_stored(spark, path)
    return loads.replace_table(loads.last_wins_rows(target, batch, USER_KEY, BATCH_ORDER), path)
