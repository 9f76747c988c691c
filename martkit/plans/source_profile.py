"""Profile the arrivals sources as they are delivered, before they are modelled.

All columns of all sources are profiled together: each row becomes one (source, column, value) entry
per column, equal entries are counted, and the counts are summed up per column. Counting combines
within each task first, so a value that most rows share costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import union_all
from martkit.plans.arrivals_jobs import load_catalog
from martkit.sources.files import SourceSpec
from martkit.types import schema

#: The airline file has no header line, so its columns are declared.
AIRLINE_SCHEMA = schema(
    "airline_id int, name string, alias string, iata string, icao string, call_sign string, country string, active string"
)
#: Quoted fields may hold delimiters, doubled quotes and line breaks; backslashes and spaces are part of the value.
DELIMITED = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def delivered_sources(folder: str) -> list[SourceSpec]:
    """The five sources in the formats they are delivered in, one subfolder each."""
    root = folder.rstrip("/")
    return [
        SourceSpec("border_arrivals", f"{root}/border_arrivals"),
        SourceSpec("arrival_codes", f"{root}/arrival_codes", "csv", DELIMITED | {"header": "true"}),
        SourceSpec("city_demographics", f"{root}/city_demographics", "csv", DELIMITED | {"header": "true", "sep": ";"}),
        SourceSpec("airports", f"{root}/airports", "csv", DELIMITED | {"header": "true"}),
        SourceSpec("airlines", f"{root}/airlines", "csv", DELIMITED, AIRLINE_SCHEMA),
    ]


def column_values(source: str, rows: DataFrame) -> DataFrame:
    """How many rows of ``source`` hold each value of each column; a column without rows has one entry of 0 rows."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in rows.columns]
    counted = rows.select(F.inline(F.array(*entries))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = rows.sparkSession.createDataFrame([(c, None, 0) for c in rows.columns], "column_name string, value string, n bigint")
    return counted.unionByName(columns).select(F.lit(source).alias("source"), "*")


def build_source_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, missing values (NULL or empty), distinct values and rows of the most common value per source and column."""
    present = F.col("value") != ""
    in_present = F.when(present, F.col("n"))
    return (
        union_all([column_values(name, rows) for name, rows in sources.items()])
        .groupBy("source", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            (F.sum("n") - F.coalesce(F.sum(in_present), F.lit(0))).alias("missing"),
            F.count(in_present).alias("distinct_values"),
            F.coalesce(F.max(in_present), F.lit(0)).alias("most_common_rows"),
        )
    )


def arrivals_sources_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the delivered files below ``folder``; a missing source raises ``ValueError`` that names it."""
    return build_source_profile(load_catalog(spark, delivered_sources(folder)))
