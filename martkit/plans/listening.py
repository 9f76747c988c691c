"""Music listening: plays, star-schema dimensions and facts, and reports.

Inputs are the activity log (one row per app event, ``page == 'NextSong'`` marks a play)
and the song catalog (one row per song file). The functions named after a table or report
take ``(spark, data_dir)`` and read ``listen_log`` / ``song_catalog`` from ``data_dir``;
the ``build_*`` functions hold the logic and take DataFrames.

Scale notes. The log is the big, growing input and one user id holds a large share of it.
All per-user and per-song work is done with aggregates (combined map-side), never with
windows partitioned by user. Plays are reduced to one row per song key before they meet
the catalog, so the catalog join sees distinct song keys rather than every play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.keys import gap_free_number, unique_key
from martkit.functions.text import hash_key, non_blank, normalize_text, row_key, sentinel_to_null
from martkit.functions.time import (
    calendar_parts,
    epoch_to_millis,
    epoch_to_seconds,
    time_of_day,
    weekday_monday_zero,
    weekday_sunday_one,
    weekday_sunday_zero,
)
from martkit.operators.relational import pick_per_key
from martkit.sources.files import read_table

PLAY_PAGE = "NextSong"
EVENT_KEY = ["sessionId", "itemInSession", "ts"]
USER_COLUMNS = ["first_name", "last_name", "gender", "level"]
# Log columns the play fact is built from.
FACT_SOURCE_COLUMNS = ["song", "artist", "length", "userId", "level", "location", "userAgent"]


# ---------------------------------------------------------------------------------------
# Inputs and shared steps


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def song_plays(log: DataFrame) -> DataFrame:
    """Rows whose page is exactly ``NextSong``."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def distinct_events(log: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per event, keeping the event key and ``columns``.

    Rows equal in session, item and ``ts`` are repeats or re-deliveries of one event. When
    copies disagree, the copy with the least ``columns`` (in the given order, NULL first)
    represents the event, so the choice is repeatable. Carrying only the needed columns
    keeps the shuffle narrow.
    """
    if not columns:
        return log.select(*EVENT_KEY).distinct()
    return pick_per_key(log, EVENT_KEY, list(columns), [], latest=False)


def user_id(c: str = "userId") -> Column:
    """The numeric user id; NULL for the empty id of logged-out and guest rows."""
    return F.col(c).try_cast("bigint")


def user_plays(log: DataFrame) -> DataFrame:
    """Plays of identified users, with the user's attributes under dimension names."""
    return song_plays(log).where(F.col("userId") != F.lit("")).select(
        user_id().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
    )


def song_lookup(catalog: DataFrame) -> DataFrame:
    """One row per exact (title, artist_name, duration): the smallest song id and its artist."""
    return catalog.groupBy("title", "artist_name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("m")
    ).select("title", "artist_name", "duration", F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id"))


def normalized_song_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (title key, artist key, duration), names lower-cased without spaces."""
    keyed = catalog.select(
        normalize_text("title").alias("title_key"),
        normalize_text("artist_name").alias("artist_key"),
        "duration",
        "song_id",
        "artist_id",
    )
    return keyed.groupBy("title_key", "artist_key", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("m")
    ).select("title_key", "artist_key", "duration", F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id"))


def match_exact(plays: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``song_id``/``artist_id`` by exact title, artist name and duration."""
    cond = (
        (plays["song"] == lookup["title"])
        & (plays["artist"] == lookup["artist_name"])
        & (plays["length"] == lookup["duration"])
    )
    return plays.join(lookup, cond, how).drop("title", "artist_name", "duration")


def play_counts_per_song(log: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Distinct plays counted per song key, with the matched ``song_id``/``artist_id``.

    Plays are counted before the catalog join, so the join handles one row per distinct
    song key however many times a popular song was played.
    """
    per_song = (
        distinct_events(song_plays(log), ["song", "artist", "length"])
        .groupBy("song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return match_exact(per_song, song_lookup(catalog), how)


def play_counts_per_artist(log: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Distinct plays counted per matched ``artist_id`` (NULL for unmatched when ``how='left'``)."""
    matched = play_counts_per_song(log, catalog, how)
    return matched.groupBy("artist_id").agg(F.sum("plays").alias("listen_count"))


def fact_columns(start_time: Column) -> list[Column]:
    """The play fact's columns after ``start_time``, from a matched log row."""
    return [
        start_time.alias("start_time"),
        user_id().alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


# ---------------------------------------------------------------------------------------
# Dimensions


def build_dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id, values taken together from one catalog row; year 0 is NULL."""
    picked = pick_per_key(catalog, ["song_id"], [], ["title", "artist_id", "year", "duration"], latest=False)
    return picked.select(
        "song_id", "title", "artist_id", sentinel_to_null("year", 0).alias("year"), "duration"
    )


def build_dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id with name, location and coordinates from one catalog row."""
    src = catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return pick_per_key(src, ["artist_id"], [], ["name", "location", "latitude", "longitude"], latest=False)


def build_dim_songs_rows(catalog: DataFrame, year_zero_as_null: bool = True) -> DataFrame:
    """Songs as distinct catalog rows (an id with two versions keeps both)."""
    year = sentinel_to_null("year", 0) if year_zero_as_null else F.col("year")
    return catalog.select("song_id", "title", "artist_id", year.alias("year"), "duration").distinct()


def build_dim_artists_rows(catalog: DataFrame) -> DataFrame:
    """Artists as distinct catalog rows: an id with several names or places repeats."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_dim_users_latest_with_ties(log: DataFrame) -> DataFrame:
    """Every distinct user version at the user's latest play time, ties included."""
    from martkit.operators.relational import latest_rows_with_ties

    rows = latest_rows_with_ties(user_plays(log), ["user_id"], "ts")
    return rows.select("user_id", *USER_COLUMNS).distinct()


def build_dim_users_latest(log: DataFrame) -> DataFrame:
    """Users as of their latest play (greatest ts, then session, then item)."""
    picked = pick_per_key(
        user_plays(log), ["user_id"], ["ts", "session_id", "item_in_session"], USER_COLUMNS, latest=True
    )
    return picked.select("user_id", *USER_COLUMNS)


def build_dim_users_first(log: DataFrame) -> DataFrame:
    """Users as first seen playing (least ts, then session, then item)."""
    picked = pick_per_key(
        user_plays(log), ["user_id"], ["ts", "session_id", "item_in_session"], USER_COLUMNS, latest=False
    )
    return picked.select("user_id", *USER_COLUMNS)


def build_dim_users_versions(log: DataFrame) -> DataFrame:
    """Every distinct (user, names, gender, level) combination seen in plays."""
    return user_plays(log).select("user_id", *USER_COLUMNS).distinct()


WEEKDAYS = {
    "sunday_one": weekday_sunday_one,
    "sunday_zero": weekday_sunday_zero,
    "monday_zero": weekday_monday_zero,
}


def build_dim_time(log: DataFrame, weekday: str = "sunday_one") -> DataFrame:
    """One row per distinct second in which a play started, with calendar parts.

    ``weekday`` picks the numbering: Sunday = 1 (default), Sunday = 0 or Monday = 0.
    """
    seconds = song_plays(log).select(epoch_to_seconds("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return seconds.select(
        "start_time",
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        WEEKDAYS[weekday]("start_time").alias("weekday"),
    )


def build_dim_time_per_play(log: DataFrame) -> DataFrame:
    """Time parts of every distinct play, keeping milliseconds; weekday Monday = 0."""
    plays = distinct_events(song_plays(log)).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_to_millis("ts").alias("start_time"),
    )
    parts = calendar_parts("start_time")
    return plays.select(
        "session_id",
        "item_in_session",
        "start_time",
        time_of_day("start_time").alias("time_of_day"),
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        weekday_monday_zero("start_time").alias("weekday"),
    )


def build_song_artist_catalog(catalog: DataFrame) -> DataFrame:
    """Full outer join of song versions and artist names on ``artist_id``.

    Written as inner join plus two anti joins against distinct ids: a plain full outer
    join cannot have a hot artist split across tasks, the inner and anti joins can.
    """
    songs = catalog.select("song_id", "title", "artist_id", "duration").distinct()
    artists = catalog.select("artist_id", "artist_name").distinct()
    song_ids = songs.select("artist_id").distinct()
    artist_ids = artists.select("artist_id").distinct()
    cols = ["artist_id", "artist_name", "song_id", "title", "duration"]
    both = songs.join(artists, "artist_id", "inner").select(*cols)
    songs_only = songs.join(artist_ids, "artist_id", "left_anti").withColumn(
        "artist_name", F.lit(None).cast("string")
    ).select(*cols)
    artists_only = artists.join(song_ids, "artist_id", "left_anti").select(
        "artist_id",
        "artist_name",
        F.lit(None).cast("string").alias("song_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("duration"),
    )
    return both.unionByName(songs_only).unionByName(artists_only)


# ---------------------------------------------------------------------------------------
# Facts


def build_fact_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The star's play fact: one row per distinct play, matched on exact title, artist and
    duration (smallest song id on several matches), keyed by a repeatable hash."""
    plays = distinct_events(song_plays(log), FACT_SOURCE_COLUMNS)
    matched = match_exact(plays, song_lookup(catalog))
    start = epoch_to_seconds("ts")
    return matched.select(
        row_key("sessionId", "itemInSession", "ts").alias("songplay_id"),
        *fact_columns(start),
    ).withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


def build_fact_plays_exact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play row joined to every distinct catalog row with equal title, artist and
    duration; unmatched plays keep one row. Keys are unique but arbitrary."""
    versions = catalog.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()
    matched = match_exact(song_plays(log), versions)
    start = epoch_to_seconds("ts")
    out = matched.select(*fact_columns(start)).withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    out = unique_key(out, "songplay_id")
    return out.select("songplay_id", *[c for c in out.columns if c != "songplay_id"])


def build_fact_plays_by_name(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play rows matched on title and artist name only, numbered from 0 in time order."""
    versions = catalog.select("song_id", "title", "artist_id", "artist_name").distinct()
    plays = song_plays(log)
    cond = (plays["song"] == versions["title"]) & (plays["artist"] == versions["artist_name"])
    matched = plays.join(versions, cond, "left")
    start = epoch_to_seconds("ts")
    rows = matched.select(*fact_columns(start), "ts", "itemInSession")
    numbered = gap_free_number(
        rows,
        [
            F.col("start_time"),
            F.col("session_id"),
            F.col("ts"),
            F.col("song_id").asc_nulls_first(),
            F.col("itemInSession"),
            *[F.col(c).asc_nulls_first() for c in ("artist_id", "user_id", "level", "location", "user_agent")],
        ],
        name="songplay_id",
        start=0,
    )
    return numbered.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )


def build_fact_plays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play rows matched on title, artist and whole-second duration, keyed by an MD5 of
    session id and start time (not unique)."""
    versions = catalog.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()
    plays = song_plays(log)
    cond = (
        (plays["song"] == versions["title"])
        & (plays["artist"] == versions["artist_name"])
        & (F.floor(plays["length"]) == F.floor(versions["duration"]))
    )
    matched = plays.join(versions, cond, "left")
    start = epoch_to_seconds("ts")
    rows = matched.select(*fact_columns(start))
    return rows.select(hash_key("session_id", "start_time").alias("songplay_id"), *rows.columns)


def build_fact_plays_normalized(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one row per play row, matched on case- and space-insensitive names and
    exact duration; numbered from 1 in order of ts, session, item and log file."""
    plays = song_plays(log).withColumns(
        {"_title_key": normalize_text("song"), "_artist_key": normalize_text("artist")}
    )
    lookup = normalized_song_lookup(catalog)
    cond = (
        (plays["_title_key"] == lookup["title_key"])
        & (plays["_artist_key"] == lookup["artist_key"])
        & (plays["length"] == lookup["duration"])
    )
    matched = plays.join(lookup, cond, "left")
    start = epoch_to_millis("ts")
    rows = matched.select(*fact_columns(start), "ts", "itemInSession", "log_file")
    numbered = gap_free_number(
        rows,
        [
            F.col("ts"),
            F.col("session_id"),
            F.col("itemInSession"),
            F.col("log_file"),
            *[
                F.col(c).asc_nulls_first()
                for c in ("song_id", "artist_id", "user_id", "level", "location", "user_agent")
            ],
        ],
        name="songplay_id",
        start=1,
    )
    return numbered.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )


def build_gap_free_play_ids(log: DataFrame) -> DataFrame:
    """Distinct plays numbered 1..N without gaps in order of ts, session and item."""
    plays = distinct_events(song_plays(log)).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts"
    )
    numbered = gap_free_number(plays, ["ts", "session_id", "item_in_session"], name="play_number", start=1)
    return numbered.select("play_number", "session_id", "item_in_session", "ts")


# ---------------------------------------------------------------------------------------
# Reports


def build_top_artists(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artist names, counting matched plays through the artists
    table (one name per artist id, its smallest). Ties go to the smaller name."""
    per_song = play_counts_per_song(log, catalog, how="inner")
    artists = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    # Song-key counts go straight to the artist names: one shuffle fewer than counting
    # per artist id first, and the counted rows are already one per song key.
    per_name = (
        per_song.join(artists, "artist_id")
        .groupBy("artist_name")
        .agg(F.sum("plays").cast("bigint").alias("listen_count"))
    )
    top = per_name.orderBy(F.desc("listen_count"), F.asc("artist_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("listen_count"), F.asc("artist_name")))
    return top.select(rank.cast("int").alias("rank"), "artist_name", "listen_count")


def build_plays_per_artist(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays per matched artist id, unmatched plays as a NULL group, most first."""
    counts = play_counts_per_artist(log, catalog, how="left")
    return counts.select("artist_id", F.col("listen_count").cast("bigint").alias("listen_count")).orderBy(
        F.desc("listen_count"), F.col("artist_id").asc_nulls_last()
    )


def build_user_count(log: DataFrame) -> DataFrame:
    """Number of distinct non-empty user ids among plays."""
    plays = song_plays(log).where(F.col("userId") != F.lit(""))
    return plays.agg(F.count_distinct("userId").alias("users"))


def build_artist_count(catalog: DataFrame) -> DataFrame:
    """Rows of the distinct-rows artists table, and its number of distinct ids."""
    rows = catalog.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    return rows.agg(F.count(F.lit(1)).alias("artist_rows"), F.count_distinct("artist_id").alias("artist_ids"))


def build_last_activity_per_user(log: DataFrame) -> DataFrame:
    """Per user id (empty id as its own group): latest ts, distinct events and plays."""
    events = distinct_events(log, ["userId", "page"])
    return events.groupBy(F.col("userId").alias("user_id")).agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
    )


def build_level_changes(log: DataFrame) -> DataFrame:
    """Users whose level at their first play differs from their level at their latest."""
    order = F.struct("ts", "session_id", "item_in_session", "level")
    ends = user_plays(log).groupBy("user_id").agg(F.min(order).alias("f"), F.max(order).alias("l"))
    return ends.where(~F.col("f.level").eqNullSafe(F.col("l.level"))).select(
        "user_id", F.col("f.level").alias("first_level"), F.col("l.level").alias("latest_level")
    )


def build_late_event_report(log: DataFrame) -> DataFrame:
    """Per log file: rows, rows whose event day precedes the file's day, and the most
    days late."""
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    dated = log.select(
        "log_file",
        F.datediff(file_date, F.to_date(epoch_to_seconds("ts"))).alias("days_late"),
    )
    return dated.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_late") > 0).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("days_late") > 0, F.col("days_late"))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def build_play_extract(log: DataFrame) -> DataFrame:
    """Rows with an artist (page not tested), reduced to the eleven listening columns."""
    return log.where(non_blank("artist")).select(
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
    )


def build_approx_daily_listeners(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct listeners per UTC day and artist name.

    Sketches of ``2 ** sketch_bits`` registers have a standard error of about 0.8%. They start small
    and grow with the listeners of their group, so the many small groups stay cheap to shuffle.
    """
    plays = song_plays(log).where((F.col("userId") != F.lit("")) & F.col("artist").isNotNull())
    return plays.groupBy(F.to_date(epoch_to_seconds("ts")).alias("play_date"), "artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", sketch_bits)).alias("listeners")
    )


def build_weekly_listener_retention(log: DataFrame) -> DataFrame:
    """For the users first playing in each week, the share who play again in each later week.

    Every later week up to the latest one with plays has a row. The log is reduced to one row per
    user and week before anything is joined, so a user with very many plays costs no more than others.
    """
    week = F.trunc(F.to_date(epoch_to_seconds("ts")), "week").alias("week")
    active = song_plays(log).where(F.col("userId") != F.lit("")).select("userId", week).distinct()
    first = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    returned = (
        active.join(first, "userId")
        .where(F.col("week") > F.col("cohort_week"))
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("returned_users"))
    )
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    last_week = active.agg(F.max("week")).scalar()
    span = F.floor(F.date_diff(last_week, "cohort_week") / 7).cast("int")
    followed = cohorts.withColumn("span", span).where("span > 0")
    weeks = F.explode(F.sequence(F.lit(1), "span")).alias("weeks_later")
    rows = followed.select("cohort_week", weeks, "cohort_users")
    users = F.coalesce("returned_users", F.lit(0))
    return rows.join(returned, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week",
        "weeks_later",
        "cohort_users",
        users.alias("returned_users"),
        (users / F.col("cohort_users")).alias("retention"),
    )


def build_missing_catalog_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs played but absent from the catalog, names compared without case and spaces.

    Plays are reduced to one row per song before the catalog is consulted.
    """
    keys = [normalize_text("song").alias("song_key"), normalize_text("artist").alias("artist_key")]
    plays = song_plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select("*", *keys)
    names = plays.groupBy("song_key", "artist_key").agg(F.min("song").alias("song"), F.min("artist").alias("artist"))
    events = plays.select("song_key", "artist_key", *EVENT_KEY).distinct()
    counts = events.groupBy("song_key", "artist_key").agg(F.count(F.lit(1)).alias("plays"))
    users = plays.where(F.col("userId") != F.lit("")).select("song_key", "artist_key", "userId").distinct()
    listeners = users.groupBy("song_key", "artist_key").agg(F.count(F.lit(1)).alias("listeners"))
    known = catalog.select(normalize_text("title").alias("song_key"), normalize_text("artist_name").alias("artist_key"))
    song = ["song_key", "artist_key"]
    missing = names.join(known, song, "left_anti").join(counts, song).join(listeners, song, "left")
    return missing.select("song", "artist", "plays", F.coalesce("listeners", F.lit(0)).alias("listeners"))


# ---------------------------------------------------------------------------------------
# Entry points over a data folder


def weekly_listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weekly_listener_retention(read_log(spark, data_dir))


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_missing_catalog_songs(read_log(spark, data_dir), read_catalog(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_songs(read_catalog(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_artists(read_catalog(spark, data_dir))


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_users_latest(read_log(spark, data_dir))


def dim_users_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_users_first(read_log(spark, data_dir))


def dim_users_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_users_versions(read_log(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_time(read_log(spark, data_dir))


def dim_time_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_time_per_play(read_log(spark, data_dir))


def song_artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_song_artist_catalog(read_catalog(spark, data_dir))


def fact_plays_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_plays_exact(read_log(spark, data_dir), read_catalog(spark, data_dir))


def fact_plays_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_plays_by_name(read_log(spark, data_dir), read_catalog(spark, data_dir))


def fact_plays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_plays_hashed(read_log(spark, data_dir), read_catalog(spark, data_dir))


def fact_plays_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_plays_normalized(read_log(spark, data_dir), read_catalog(spark, data_dir))


def gap_free_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gap_free_play_ids(read_log(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_artists(read_log(spark, data_dir), read_catalog(spark, data_dir))


def plays_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_plays_per_artist(read_log(spark, data_dir), read_catalog(spark, data_dir))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_count(read_log(spark, data_dir))


def artist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artist_count(read_catalog(spark, data_dir))


def last_activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_last_activity_per_user(read_log(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_level_changes(read_log(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_late_event_report(read_log(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_daily_listeners(read_log(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Engagement reports


def build_daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC day of play: distinct plays, identified listeners, paid plays and seconds
    listened."""
    plays = distinct_events(song_plays(log), ["userId", "level", "length"])
    return plays.groupBy(F.to_date(epoch_to_seconds("ts")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
    )


def build_session_summary(log: DataFrame) -> DataFrame:
    """Per session over distinct events of all pages: the identified user (if any), first
    and last event time, events, plays and seconds listened."""
    events = distinct_events(log, ["userId", "page", "length"])
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_activity(read_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_session_summary(read_log(spark, data_dir))


def build_sessions_per_user(log: DataFrame) -> DataFrame:
    """Per identified user and UTC day of play: sessions with a play, distinct plays and
    seconds listened."""
    plays = distinct_events(song_plays(log), ["userId", "length"]).where(F.col("userId") != F.lit(""))
    return plays.groupBy(
        user_id().alias("user_id"), F.to_date(epoch_to_seconds("ts")).alias("play_date")
    ).agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
    )


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sessions_per_user(read_log(spark, data_dir))
