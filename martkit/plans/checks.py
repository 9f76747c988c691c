"""Data-quality reports over the input tables and the built play fact.

Each function takes ``(spark, data_dir)`` and returns one report row per checked table or
column, so a scheduler can store the report and alert on ``passed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.operators.relational import orphan_keys_by_relationship
from martkit.plans import listening
from martkit.sources.files import read_table

INPUT_TABLES = [
    "listen_log",
    "song_catalog",
    "log_lines",
    "bike_trips",
    "bike_stations",
    "border_arrivals",
    "arrival_codes",
    "city_demographics",
    "airports",
    "airlines",
]

# Tables that carry an identifier, and the identifier column.
TABLE_KEYS = [
    ("song_catalog", "song_id"),
    ("bike_trips", "trip_id"),
    ("bike_stations", "id"),
    ("border_arrivals", "cicid"),
    ("airlines", "airline_id"),
    ("airports", "ident"),
]

# Declared columns of the listening star's play fact.
PLAY_FACT_TYPES = [
    ("songplay_id", "string"),
    ("start_time", "timestamp_ntz"),
    ("user_id", "bigint"),
    ("level", "string"),
    ("song_id", "string"),
    ("artist_id", "string"),
    ("session_id", "bigint"),
    ("location", "string"),
    ("user_agent", "string"),
    ("year", "int"),
    ("month", "int"),
]

# Default check query: catalog rows with a zero duration (expected none).
ZERO_DURATION_QUERY = "SELECT count(*) FROM {song_catalog} WHERE duration = 0"


def check_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = [quality.check_has_rows(read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    return quality.union_all(reports).select("table_name", "observed", "passed")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = [quality.check_not_null(read_table(spark, data_dir, t), t) for t in ("listen_log", "bike_trips")]
    return quality.union_all(reports).select("table_name", "column_name", "observed", "passed")


def check_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = [quality.check_unique_rows(read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    return quality.union_all(reports).select("table_name", "observed", "passed")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = [quality.check_unique_key(read_table(spark, data_dir, t), t, k) for t, k in TABLE_KEYS]
    return quality.union_all(reports).select("table_name", "column_name", "observed", "passed")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip station ids without a station row, for departures and arrivals,
    found in one pass over the trips."""
    trips = read_table(spark, data_dir, "bike_trips")
    stations = read_table(spark, data_dir, "bike_stations")
    columns = ["from_station_id", "to_station_id"]
    links = [(c, stations, c, "id") for c in columns]
    orphans = orphan_keys_by_relationship(trips, links).groupBy("relationship").agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame([(c,) for c in columns], "relationship string")
    observed = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return listed.join(orphans, "relationship", "left").select(
        F.col("relationship").alias("column_name"),
        observed.alias("observed"),
        F.lit(0).cast("bigint").alias("expected"),
        (observed == 0).alias("passed"),
    )


def check_sql_equals(
    spark: SparkSession, data_dir: str, query: str = ZERO_DURATION_QUERY, expected=0
) -> DataFrame:
    """Compare a check query over the catalog with a required value (default: no song
    has a zero duration)."""
    catalog = read_table(spark, data_dir, "song_catalog")
    return quality.check_sql_equals(spark, query, expected, {"song_catalog": catalog})


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = listening.build_fact_plays(listening.read_log(spark, data_dir), listening.read_catalog(spark, data_dir))
    return quality.check_types(spark, fact, PLAY_FACT_TYPES)
