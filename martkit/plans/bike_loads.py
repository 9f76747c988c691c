"""Loading trip and station files into declared tables.

``load_and_check_job`` is the reusable "create, empty, load from delimited files, check"
job: it creates each table if absent, reads the files under an all-text schema (one header
line per file is skipped), applies the table declaration (types and NOT NULL), replaces
the table's contents with the accepted rows, keeps the rejected rows aside and fails when
a table ends up empty.

``load_trip_months`` loads or backfills trips by month into a table partitioned by year
and month; only the months loaded are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.operators import loads, stored
from martkit.operators.quality import DataQualityError
from martkit.session import fresh_path
from martkit.sources.files import month_starts, read_table, scan_delimited_skipping
from martkit.specs import ColumnSpec, TableSpec, conform

TRIPS = TableSpec(
    "trips",
    [
        ColumnSpec("trip_id", "bigint", nullable=False),
        ColumnSpec("start_time", "timestamp_ntz", nullable=False),
        ColumnSpec("end_time", "timestamp_ntz", nullable=False),
        ColumnSpec("bikeid", "bigint", nullable=False),
        ColumnSpec("tripduration", "decimal(16,2)", nullable=False),
        ColumnSpec("from_station_id", "int", nullable=False),
        ColumnSpec("from_station_name", "string", nullable=False),
        ColumnSpec("to_station_id", "int", nullable=False),
        ColumnSpec("to_station_name", "string", nullable=False),
        ColumnSpec("usertype", "string"),
        ColumnSpec("gender", "string"),
        ColumnSpec("birthyear", "int"),
    ],
)

STATIONS = TableSpec(
    "stations",
    [
        ColumnSpec("id", "int", nullable=False),
        ColumnSpec("name", "string"),
        ColumnSpec("city", "string"),
        ColumnSpec("latitude", "decimal(9,6)"),
        ColumnSpec("longitude", "decimal(9,6)"),
        ColumnSpec("dpcapacity", "int"),
        ColumnSpec("online_date", "timestamp_ntz"),
    ],
)


@dataclass(frozen=True)
class DelimitedSource:
    """Where a table's delimited files are and how they are written."""

    spec: TableSpec
    path: str
    sep: str = ","
    header_lines: int = 1


def text_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(c.name, StringType(), True) for c in spec.columns])


def create_table(spark: SparkSession, database: str, spec: TableSpec, location: str) -> str:
    """Create ``database.spec.name`` as a Parquet table at ``location`` if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{spec.name}"
    columns = ", ".join(f"{c.name} {c.type}" for c in spec.columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return name


def load_and_check_job(
    spark: SparkSession, sources: Mapping[str, DelimitedSource], database: str, root: str
) -> DataFrame:
    """Create, empty and load each table from its delimited files, then check for rows.

    Each source skips its ``header_lines`` first lines per file.

    Returns ``(table_name, loaded_rows, has_rows)``; raises ``DataQualityError`` when a
    table is empty after its load. Rejected rows go to ``<root>/<table>_rejects``.
    """
    rows = []
    for table, source in sources.items():
        name = create_table(spark, database, source.spec, f"{root.rstrip('/')}/{table}")
        if source.header_lines <= 1:
            raw = (
                spark.read.schema(text_schema(source.spec))
                .option("header", str(source.header_lines == 1).lower())
                .option("sep", source.sep)
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .csv(source.path)
            )
        else:
            raw = scan_delimited_skipping(spark, source.path, text_schema(source.spec), source.header_lines, source.sep)
        good, rejected = conform(raw, source.spec)
        good.write.insertInto(name, overwrite=True)
        loads.write_parquet(rejected, f"{root.rstrip('/')}/{table}_rejects")
        loaded = spark.table(name).count()
        rows.append((table, loaded, loaded > 0))
        if loaded == 0:
            raise DataQualityError(f"table {name} has no rows after its load")
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint, has_rows boolean")


def trips_with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


def load_trip_months(trips: DataFrame, path: str, first: date, last: date) -> None:
    """Replace the stored months ``first``..``last`` (by start time) with the input trips
    of those months, repeats kept; other months stay as they are.

    The month range is a filter on ``start_time`` that reaches the scan. Only the (year, month)
    partitions of the range are replaced; a month that has no input trips any more is emptied.
    """
    months = month_starts(first, last)
    low = F.lit(months[0]).cast("timestamp_ntz")
    after = months[-1]
    end = date(after.year + (after.month == 12), after.month % 12 + 1, 1)
    batch = trips.where((F.col("start_time") >= low) & (F.col("start_time") < F.lit(end).cast("timestamp_ntz")))

    def in_range(month: dict[str, str]) -> bool:
        return months[0] <= date(int(month["year"]), int(month["month"]), 1) <= after

    stored.replace_partitions(trips_with_month(batch), path, ["year", "month"], in_range)


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Stored trips per month, as ``(month_start, trips)``."""
    return trips.groupBy(F.make_date("year", "month", F.lit(1)).alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 12, 1),
    output_path: str | None = None,
) -> DataFrame:
    """Load the month range, then reload it again quarter by quarter from the last
    quarter back, and report the stored trips per month. Reloading leaves the result
    unchanged because each load replaces only its own months."""
    trips = read_table(spark, data_dir, "bike_trips")
    path = output_path or fresh_path(spark, "bike_backfill", "trips")
    load_trip_months(trips, path, first, last)
    months = month_starts(first, last)
    chunks = [months[i : i + 3] for i in range(0, len(months), 3)]
    for chunk in reversed(chunks):
        load_trip_months(trips, path, chunk[0], chunk[-1])
    return monthly_counts(loads.read_stored(spark, path))
