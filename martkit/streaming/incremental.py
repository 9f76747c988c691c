"""Keeping listening tables current as daily log files arrive.

Each job reads the log folder with a file-stream source (each file is read once; the
checkpoint records which files are done, so a restart resumes) and applies every
micro-batch with ``foreachBatch`` as a merge into a stored table:

* the merge is keyed and idempotent, so a replayed batch writes nothing twice;
* it touches only the partitions (event dates, or user buckets) that the batch holds,
  with dynamic partition overwrite, so late files update their own dates;
* the merged rows are materialised in the checkpoint folder before the overwrite,
  because the merge reads the partitions it replaces.

No watermark is used: lateness is unbounded, and no state is kept outside the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martkit.functions.time import epoch_to_hour, epoch_to_seconds
from martkit.operators import loads, quality
from martkit.operators.relational import pick_per_key
from martkit.plans import listening
from martkit.session import cut_lineage

EVENT_KEY = listening.EVENT_KEY
# Columns a stored play keeps so that a later copy of the same event can be compared.
PLAY_SOURCE_COLUMNS = ["song", "artist", "length", "userId", "level"]
USER_BUCKETS = 64


def log_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 8) -> DataFrame:
    """A file stream over a folder of log files, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_available(
    stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Process every file available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _any_of(conditions: list[Column]) -> Column:
    """OR of many conditions as a balanced tree, so the expression stays shallow."""
    if not conditions:
        return F.lit(False)
    while len(conditions) > 1:
        conditions = [
            conditions[i] | conditions[i + 1] if i + 1 < len(conditions) else conditions[i]
            for i in range(0, len(conditions), 2)
        ]
    return conditions[0]


def _partition_filter(columns: Sequence[str], touched: Sequence[tuple]) -> Column:
    """A filter on the touched partition values that the scan prunes partitions with:
    one ``leading = v AND last IN (...)`` term per value of the leading columns."""
    groups: dict[tuple, list] = {}
    for values in touched:
        groups.setdefault(tuple(values[:-1]), []).append(values[-1])
    terms = []
    for leading, lasts in groups.items():
        term = F.col(columns[-1]).isin(lasts)
        for c, v in zip(columns[:-1], leading):
            term = (F.col(c) == F.lit(v)) & term
        terms.append(term)
    return _any_of(terms)


def _merge_partitions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    partitions: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
) -> list[tuple]:
    """Merge ``batch`` with the stored partitions it touches and overwrite just those.

    Returns the touched partition values (a handful of hours or buckets per batch).
    """
    touched = [tuple(r) for r in batch.select(*partitions).distinct().collect()]
    if not touched:
        return touched
    rows = batch
    if loads.table_exists(spark, path):
        stored = spark.read.parquet(path).where(_partition_filter(partitions, touched))
        rows = stored.select(*batch.columns).unionByName(batch)
    merged = cut_lineage(merge(rows))
    loads.load_interval(merged, path, list(partitions))
    return touched


# ---------------------------------------------------------------------------------------
# Play fact


# Stored plays are partitioned by event date. Late rows mostly belong to the previous day and
# spread over its hours, so finer partitions would add files without saving rewrites.
PLAY_PARTITIONS = ["play_date"]


def _event_partitions() -> list[Column]:
    return [F.to_date(epoch_to_seconds("ts")).alias("play_date")]


def play_rows(batch: DataFrame) -> DataFrame:
    """Plays of a batch with their event key, comparison columns and event date."""
    return listening.song_plays(batch).select(*EVENT_KEY, *PLAY_SOURCE_COLUMNS, *_event_partitions())


def merge_plays(rows: DataFrame) -> DataFrame:
    """One row per event: the copy with the least comparison columns (as in batch)."""
    return pick_per_key(rows, EVENT_KEY + PLAY_PARTITIONS, PLAY_SOURCE_COLUMNS, [], latest=False)


def fact_view(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The play fact over stored plays: start second, user id and the smallest exact song."""
    matched = listening.match_exact(stored, listening.song_lookup(catalog))
    return matched.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_to_seconds("ts").alias("start_time"),
        listening.user_id().alias("user_id"),
        "level",
        "song_id",
    )


def incremental_play_fact(
    spark: SparkSession, source_dir: str, catalog: DataFrame, table_path: str, checkpoint: str,
    schema: StructType, files_per_batch: int = 8,
) -> DataFrame:
    """Bring the stored plays up to date with every new log file; return the play fact."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        _merge_partitions(spark, play_rows(batch), table_path, PLAY_PARTITIONS, merge_plays)

    run_available(log_stream(spark, source_dir, schema, files_per_batch), apply, checkpoint)
    return fact_view(spark.read.parquet(table_path), catalog)


# ---------------------------------------------------------------------------------------
# Users dimension

USER_VALUES = ["first_name", "last_name", "gender", "level"]
USER_ORDER = ["ts", "session_id", "item_in_session"]


def user_rows(batch: DataFrame, buckets: int = USER_BUCKETS) -> DataFrame:
    latest = pick_per_key(listening.user_plays(batch), ["user_id"], USER_ORDER, USER_VALUES, latest=True)
    return latest.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))


def merge_users(rows: DataFrame) -> DataFrame:
    """Each user's latest play state; an older late row never beats a newer one."""
    return pick_per_key(rows, ["user_id", "bucket"], USER_ORDER, USER_VALUES, latest=True)


def users_view(stored: DataFrame) -> DataFrame:
    return stored.select("user_id", *USER_VALUES, F.col("ts").alias("last_ts"))


def incremental_user_dimension(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, schema: StructType,
    files_per_batch: int = 8, buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Upsert each batch's latest user states into the stored users table, checking the
    table after every batch; return the users dimension."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        touched = _merge_partitions(spark, user_rows(batch, buckets), table_path, ["bucket"], merge_users)
        if touched or loads.table_exists(spark, table_path):
            quality.check_table(spark, spark.read.parquet(table_path), "users", not_null=["user_id"])

    run_available(log_stream(spark, source_dir, schema, files_per_batch), apply, checkpoint)
    return users_view(spark.read.parquet(table_path))


# ---------------------------------------------------------------------------------------
# Hourly play counts


def hourly_rows(batch: DataFrame) -> DataFrame:
    return listening.song_plays(batch).select(*EVENT_KEY, "userId", *_event_partitions())


def merge_hourly(rows: DataFrame) -> DataFrame:
    return pick_per_key(rows, EVENT_KEY + PLAY_PARTITIONS, ["userId"], [], latest=False)


def hourly_counts(plays: DataFrame) -> DataFrame:
    """Plays and distinct identified listeners per event hour."""
    return plays.groupBy(epoch_to_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners"),
    )


def hourly_play_counts_stream(
    spark: SparkSession, source_dir: str, plays_path: str, counts_path: str, checkpoint: str,
    schema: StructType, files_per_batch: int = 8,
) -> DataFrame:
    """Maintain distinct plays and per-hour counts as log files arrive.

    The dates a batch touches are recounted from the stored plays of those dates; the
    counts of the recounted hours replace theirs in the counts table.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        touched = _merge_partitions(spark, hourly_rows(batch), plays_path, PLAY_PARTITIONS, merge_hourly)
        if not touched:
            return
        plays = spark.read.parquet(plays_path).where(_partition_filter(PLAY_PARTITIONS, touched))
        fresh = hourly_counts(plays).withColumn("play_date", F.to_date("hour_start"))
        dates = sorted({values[0] for values in touched})
        rows = fresh
        if loads.table_exists(spark, counts_path):
            kept = (
                spark.read.parquet(counts_path)
                .where(F.col("play_date").isin(dates))
                .join(fresh.select("hour_start"), "hour_start", "left_anti")
            )
            rows = kept.select(*fresh.columns).unionByName(fresh)
        loads.load_interval(cut_lineage(rows), counts_path, ["play_date"])

    run_available(log_stream(spark, source_dir, schema, files_per_batch), apply, checkpoint)
    return spark.read.parquet(counts_path).select("hour_start", "plays", "listeners")
