"""Rebuild the bike-share summary tables in the catalog and report what each one shows.

A run drops and declares the trip and station tables, loads them, replaces the four summary tables
by queries over them, and reads the findings from the stored summaries. All tables lie in folders of
the run, so nothing of an earlier input remains in them, and dropping a table deletes no files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.operators import loads
from martkit.operators.quality import union_all
from martkit.plans import bikes
from martkit.plans.bike_loads import STATIONS, TRIPS
from martkit.session import fresh_path


def most(count: str, name: str) -> Column:
    """The ``name`` with the highest ``count``, the smallest one if several tie."""
    return F.min(F.struct((-F.col(count)).alias("order"), F.col(name).alias("name"))).getField("name")


def rebuild_summary_tables(spark: SparkSession, trips: DataFrame, stations: DataFrame, database: str, root: str) -> DataFrame:
    """Load trips and stations, rebuild their summaries in ``database`` and return one row per summary.

    ``root`` is a new folder for the tables' files. An empty summary has no finding.
    """
    declared = {
        spec.name: StructType([StructField(field.name, field.dataType) for field in spec.schema]) for spec in (TRIPS, STATIONS)
    }
    loads.reset_tables(spark, database, declared, f"{root}/loaded")
    for spec, rows in ((TRIPS, trips), (STATIONS, stations)):
        rows.select(*declared[spec.name].fieldNames()).write.insertInto(f"{database}.{spec.name}")
    trips, stations = spark.table(f"{database}.{TRIPS.name}"), spark.table(f"{database}.{STATIONS.name}")

    summaries = {
        "older_riders": (bikes.build_older_riders(trips), F.min("birthyear")),
        "younger_riders": (bikes.build_younger_riders(trips), F.max("birthyear")),
        "lifetime_rides": (bikes.build_lifetime_rides(trips), most("cnt", "bikeid")),
        "city_station_counts": (bikes.build_city_station_counts(stations), most("cnt", "city")),
    }
    findings = []
    for name, (rows, finding) in summaries.items():
        stored = loads.replace_table_as(spark, f"{database}.{name}", rows, f"{root}/{name}")
        findings.append(
            stored.agg(F.count(F.lit(1)).alias("stored_rows"), finding.cast("string").alias("finding")).select(
                F.lit(name).alias("table_name"), "stored_rows", "finding"
            )
        )
    return union_all(findings)


def bike_summary_tables_job(spark: SparkSession, data_dir: str, database: str = "bike_summaries") -> DataFrame:
    """Rebuild the summary tables from the trips and stations in ``data_dir``."""
    trips, stations = bikes.read_trips(spark, data_dir), bikes.read_stations(spark, data_dir)
    return rebuild_summary_tables(spark, trips, stations, database, fresh_path(spark, "bike_summaries"))
