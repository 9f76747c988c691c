"""Run a caller's SELECT over named tables and store the result with a load mode.

The query names its inputs as ``{name}`` placeholders, which are bound to DataFrames (so
no temporary views leak into the session), and may take named parameters (``:param``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import loads
from martkit.plans import listening
from martkit.session import fresh_path

# Default transform: every play with the song id of each exact catalog match.
PLAYS_WITH_SONG_IDS = """
SELECT l.sessionId AS session_id, l.itemInSession AS item_in_session, l.ts, l.userId AS user_id, c.song_id
FROM {listen_log} l
LEFT JOIN {song_catalog} c ON l.song = c.title AND l.artist = c.artist_name AND l.length = c.duration
WHERE l.page = :page
"""

MODES = ("append", "replace", "upsert", "insert_new", "last_wins")


def run_transform(
    spark: SparkSession,
    query: str,
    frames: Mapping[str, DataFrame],
    path: str,
    mode: str = "replace",
    keys: Sequence[str] = (),
    order: Sequence[str] = (),
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Evaluate ``query`` over ``frames`` and load the result into the table at ``path``."""
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {MODES}")
    result = spark.sql(query, args=dict(args or {}), **dict(frames))
    exists = loads.table_exists(spark, path)
    if mode == "replace" or not exists:
        return loads.replace_table(result, path)
    if mode == "append":
        loads.load_append(result, path)
        return loads.read_stored(spark, path)
    if mode == "upsert":
        return loads.load_upsert(result, path, keys)
    if mode == "insert_new":
        return loads.load_insert_new(result, path, keys, order)
    return loads.load_last_wins(result, path, keys, order)


def sql_transform(
    spark: SparkSession,
    data_dir: str,
    query: str = PLAYS_WITH_SONG_IDS,
    mode: str = "replace",
    output_path: str | None = None,
) -> DataFrame:
    """Run ``query`` over the log and catalog of ``data_dir`` and store it (default: the
    plays with their matched song ids, replacing the table)."""
    frames = {"listen_log": listening.read_log(spark, data_dir), "song_catalog": listening.read_catalog(spark, data_dir)}
    path = output_path or fresh_path(spark, "transforms", "plays_with_song_ids")
    return run_transform(spark, query, frames, path, mode, args={"page": listening.PLAY_PAGE})
