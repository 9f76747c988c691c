"""Bike share: rider filters, per-bike and per-station summaries, and single-row reports.

Trips are loaded by appending, so exactly repeated rows count as separate trips
throughout. Per-bike and per-station numbers are plain aggregates (combined map-side, so
the station with a large share of departures costs no more than others); the single-row
reports are distributed top-1 selections, not sorts of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import loads
from martkit.operators.relational import count_by_group, filter_range, summarize_measure
from martkit.session import fresh_path
from martkit.sources.files import read_table

# Riders born in or before this year are "older"; after the second, "younger".
OLDER_BORN_BY = 1945
YOUNGER_BORN_AFTER = 2000


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations")


def build_older_riders(trips: DataFrame) -> DataFrame:
    """Trips with ``0 < birthyear <= 1945``; unknown years (NULL, 0) are excluded."""
    return filter_range(trips, "birthyear", low=0, high=OLDER_BORN_BY)


def build_younger_riders(trips: DataFrame) -> DataFrame:
    """Trips with ``birthyear > 2000``."""
    return filter_range(trips, "birthyear", low=YOUNGER_BORN_AFTER)


def build_lifetime_rides(trips: DataFrame) -> DataFrame:
    return count_by_group(trips, ["bikeid"], "cnt")


def build_city_station_counts(stations: DataFrame) -> DataFrame:
    return count_by_group(stations, ["city"], "cnt")


def build_station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, one row per spelling of its departure name.

    Departures and arrivals are counted per station before the joins, and the spellings
    are distinct (station, name) pairs, so the joins see one row per station or pair.
    """
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures")
    )
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals")
    )
    names = trips.select(
        F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")
    ).distinct().where(F.col("station_name").isNotNull())
    both = departures.join(arrivals, "station_id")
    return names.join(both, "station_id").select("station_id", "station_name", "num_departures", "num_arrivals")


def build_trip_duration_facts(trips: DataFrame) -> DataFrame:
    """Longest, shortest and average duration per bike (negative durations included)."""
    return summarize_measure(trips, "bikeid", "tripduration")


def build_station_trip_pairs(trips: DataFrame) -> DataFrame:
    """Trips and their exact median duration per departure and arrival station; direction matters.

    The median is merged from counts per distinct duration, so a busy pair is combined map-side.
    """
    return trips.groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.median(F.col("tripduration").cast("double")).alias("median_duration")
    )


def build_station_hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and hour, for rebalancing.

    Both sides are counted per (station, hour) first, so the outer join sees one row per
    station-hour on each side however busy a station is.
    """
    from martkit.functions.time import hour_floor

    out = trips.groupBy(F.col("from_station_id").alias("station_id"), hour_floor("start_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    inn = trips.groupBy(F.col("to_station_id").alias("station_id"), hour_floor("end_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    both = out.join(inn, ["station_id", "hour_start"], "full")
    departures = F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")
    arrivals = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return both.select(
        "station_id",
        "hour_start",
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        (arrivals - departures).alias("net_change"),
    )


def _extreme_birthyear(trips: DataFrame, lowest: bool) -> DataFrame:
    order = F.asc("birthyear") if lowest else F.desc("birthyear")
    per_year = trips.groupBy("birthyear").agg(F.count(F.lit(1)).alias("trips"))
    return per_year.orderBy(order).limit(1)


def build_oldest_rider(trips: DataFrame) -> DataFrame:
    """Lowest birth year among older riders and its number of trips; no row if none."""
    return _extreme_birthyear(build_older_riders(trips), lowest=True)


def build_youngest_rider(trips: DataFrame) -> DataFrame:
    """Highest birth year among younger riders and its number of trips; no row if none."""
    return _extreme_birthyear(build_younger_riders(trips), lowest=False)


def build_busiest_bike(trips: DataFrame) -> DataFrame:
    """The bike with the most rides; ties go to the smaller id."""
    return build_lifetime_rides(trips).orderBy(F.desc("cnt"), F.asc("bikeid")).limit(1)


def build_city_with_most_stations(stations: DataFrame) -> DataFrame:
    """The city with the most stations; ties go to the smaller city text."""
    return build_city_station_counts(stations).orderBy(F.desc("cnt"), F.asc("city")).limit(1)


def build_approx_trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile duration per departure station.

    ``percentile_approx`` keeps a mergeable sketch per station, so a station with a large
    share of trips is summarised in every map task; the rank error is at most
    ``1 / accuracy`` of the station's trips.
    """
    duration = F.col("tripduration").cast("double")
    return trips.groupBy("from_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(duration, [0.5, 0.95], accuracy).alias("q"),
    ).select("from_station_id", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# ---------------------------------------------------------------------------------------
# Entry points over a data folder. The summary tables are rebuilt (dropped and written
# again) under ``output_dir``, by default the session warehouse, and returned as stored.


def _store(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    root = output_dir or fresh_path(spark, "bikes")
    return loads.replace_table(df, f"{root.rstrip('/')}/{name}")


def older_riders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_older_riders(read_trips(spark, data_dir)), "older_riders", output_dir)


def younger_riders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_younger_riders(read_trips(spark, data_dir)), "younger_riders", output_dir)


def lifetime_rides(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_lifetime_rides(read_trips(spark, data_dir)), "lifetime_rides", output_dir)


def city_station_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_city_station_counts(read_stations(spark, data_dir)), "city_station_counts", output_dir)


def station_traffic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_station_traffic(read_trips(spark, data_dir)), "station_traffic", output_dir)


def trip_duration_facts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _store(spark, build_trip_duration_facts(read_trips(spark, data_dir)), "fact_tripduration", output_dir)


def oldest_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_oldest_rider(read_trips(spark, data_dir))


def youngest_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_youngest_rider(read_trips(spark, data_dir))


def busiest_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_busiest_bike(read_trips(spark, data_dir))


def city_with_most_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_city_with_most_stations(read_stations(spark, data_dir))


def station_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_station_trip_pairs(read_trips(spark, data_dir))


def station_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_station_hourly_balance(read_trips(spark, data_dir))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_trip_duration_quantiles(read_trips(spark, data_dir))
