"""Query-shaped listening tables: one table per lookup question.

Each table holds the event-file rows that name an artist (the page is not tested), keyed
for one question. When several rows share a key, the row from the latest log file wins,
then the greatest ``ts``; exact repeats are one row. Picks are aggregates, so a hot key
is reduced map-side. The tables are stored bucketed on the lookup key and sorted within
buckets, so a lookup reads one bucket and later joins on the key need no shuffle.

Lookups without arguments answer for a default key computed in Spark (a one-row
aggregate joined back), not collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import non_blank
from martkit.operators import loads
from martkit.operators.relational import pick_per_key
from martkit.plans import listening
from martkit.session import fresh_path

WINNER_ORDER = ["log_file", "ts"]
EXTRACT_COLUMNS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]


# The default of spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000
# Over how many slots the listeners of one song are spread.
LISTENER_SLOTS = 16


def artist_rows(log: DataFrame) -> DataFrame:
    """Event-file rows with an artist (neither NULL nor empty)."""
    return log.where(non_blank("artist"))


def build_session_item_table(log: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist, song, length."""
    picked = pick_per_key(
        artist_rows(log), ["sessionId", "itemInSession"], WINNER_ORDER, ["artist", "song", "length"], latest=True
    )
    return picked.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        "length",
    )


def build_user_session_table(log: DataFrame) -> DataFrame:
    """(session_id, user_id, item_in_session) -> artist, song, first and last name."""
    picked = pick_per_key(
        artist_rows(log),
        ["sessionId", "userId", "itemInSession"],
        WINNER_ORDER,
        ["artist", "song", "firstName", "lastName"],
        latest=True,
    )
    return picked.select(
        F.col("sessionId").alias("session_id"),
        F.col("userId").alias("user_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def build_song_listener_table(log: DataFrame) -> DataFrame:
    """(song, user_id) -> first and last name, for identified users."""
    rows = artist_rows(log).where(F.col("userId") != F.lit(""))
    picked = pick_per_key(rows, ["song", "userId"], WINNER_ORDER, ["firstName", "lastName"], latest=True)
    return picked.select(
        "song",
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def song_at_session_item(
    spark: SparkSession, data_dir: str, session_id: int | None = None, item_in_session: int | None = None
) -> DataFrame:
    """Artist, song and length heard at a session and item (default: the smallest key)."""
    log = listening.read_log(spark, data_dir)
    if session_id is None or item_in_session is None:
        smallest = artist_rows(log).agg(F.min(F.struct("sessionId", "itemInSession")).alias("k")).select("k.*")
        # One row: the log is cut down to it before events are picked per key.
        events = log.join(F.broadcast(smallest), ["sessionId", "itemInSession"], "left_semi")
    else:
        events = log.where((F.col("sessionId") == session_id) & (F.col("itemInSession") == item_in_session))
    return build_session_item_table(events).select("artist", "song", "length")


def session_playlist(
    spark: SparkSession, data_dir: str, user_id: str | None = None, session_id: int | None = None
) -> DataFrame:
    """The songs of one user's session in item order, with the user's name (default: the
    smallest session of an identified user)."""
    log = listening.read_log(spark, data_dir)
    if user_id is None or session_id is None:
        identified = artist_rows(log).where(F.col("userId") != F.lit(""))
        smallest = identified.agg(F.min(F.struct("sessionId", "userId")).alias("k")).select("k.*")
        events = log.join(F.broadcast(smallest), ["sessionId", "userId"], "left_semi")
    else:
        events = log.where((F.col("sessionId") == session_id) & (F.col("userId") == user_id))
    playlist = build_user_session_table(events)
    return playlist.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def most_listened_song(log: DataFrame) -> DataFrame:
    """The song with the most distinct identified listeners (ties: smallest song)."""
    pairs = artist_rows(log).where(F.col("userId") != F.lit("")).select("song", "userId").distinct()
    per_song = pairs.groupBy("song").agg(F.count(F.lit(1)).alias("listeners"))
    return per_song.orderBy(F.desc("listeners"), F.asc_nulls_last("song")).limit(1).select("song")


def song_listeners(spark: SparkSession, data_dir: str, song: str | None = None) -> DataFrame:
    """Every identified user who listened to a song title, once each."""
    log = listening.read_log(spark, data_dir)
    if song is None:
        events = log.join(F.broadcast(most_listened_song(log)), "song", "left_semi")
    else:
        events = log.where(F.col("song") == F.lit(song))
    return build_song_listener_table(events).select("user_id", "first_name", "last_name")


def write_extract(log: DataFrame, path: str) -> None:
    """Write the eleven-column listening extract as quoted UTF-8 CSV."""
    loads.write_csv_quoted(listening.build_play_extract(log), path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV extract back with its declared types."""
    schema = (
        "artist string, firstName string, gender string, itemInSession int, lastName string, length double, "
        "level string, location string, sessionId bigint, song string, userId string"
    )
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def play_extract(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the listening extract as CSV and return the extract rows.

    The rows are returned from the source rather than re-read from the CSV files: in CSV
    an empty text and a NULL are written alike, and the extract keeps values unchanged.
    """
    path = output_path or fresh_path(spark, "sessions", "extract_csv")
    log = listening.read_log(spark, data_dir)
    write_extract(log, path)
    return listening.build_play_extract(log)


def session_lookup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "listening_lookup",
    buckets: int | None = None,
) -> DataFrame:
    """Build the CSV extract and the three keyed lookup tables; return the session-item
    table as stored.

    ``buckets`` is the number of files of each table; by default it follows the session's shuffle
    partitions, up to the most buckets that Spark accepts. The ``stored_*`` functions answer from
    these tables. Spark skips buckets only where one column decides about them, so the tables of users
    and listeners have a ``slot`` made from their key; a popular song's listeners take several slots.
    """
    root = (output_dir or fresh_path(spark, "sessions")).rstrip("/")
    n = buckets or min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    log = listening.read_log(spark, data_dir)
    write_extract(log, f"{root}/extract_csv")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    user_sessions = build_user_session_table(log).withColumn("slot", F.xxhash64("session_id", "user_id"))
    order = ["session_id", "user_id", "item_in_session"]
    loads.write_clustered(user_sessions, f"{database}.user_session", n, ["slot"], order, f"{root}/user_session")
    share = F.pmod(F.xxhash64("user_id"), F.lit(LISTENER_SLOTS))
    listeners = build_song_listener_table(log).withColumn("slot", F.xxhash64("song", share))
    loads.write_clustered(listeners, f"{database}.song_listener", n, ["slot"], ["song", "user_id"], f"{root}/song_listener")
    return loads.write_clustered(
        build_session_item_table(log),
        f"{database}.session_item",
        n,
        ["session_id"],
        ["session_id", "item_in_session"],
        f"{root}/session_item",
    )


def stored_song_at(spark: SparkSession, session_id: int, item_in_session: int, database: str = "listening_lookup") -> DataFrame:
    """Artist, song and length at a session and item, from one bucket of the stored table."""
    rows = spark.table(f"{database}.session_item")
    found = rows.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session))
    return found.select("artist", "song", "length")


def stored_playlist(spark: SparkSession, user_id: str, session_id: int, database: str = "listening_lookup") -> DataFrame:
    """The songs of a user's session in item order, from one bucket of the stored table."""
    slot = F.xxhash64(F.lit(session_id).cast("bigint"), F.lit(user_id))
    key = (F.col("slot") == slot) & (F.col("session_id") == session_id) & (F.col("user_id") == user_id)
    rows = spark.table(f"{database}.user_session").where(key)
    return rows.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def stored_listeners(spark: SparkSession, song: str, database: str = "listening_lookup") -> DataFrame:
    """The identified users who listened to a song, from the few buckets that can hold them."""
    slots = [F.xxhash64(F.lit(song), F.lit(share).cast("bigint")) for share in range(LISTENER_SLOTS)]
    rows = spark.table(f"{database}.song_listener").where(F.col("slot").isin(*slots) & (F.col("song") == song))
    return rows.select("user_id", "first_name", "last_name")
