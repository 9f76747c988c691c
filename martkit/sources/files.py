"""File readers.

Each reader is a thin, declarative use of ``spark.read`` so that Catalyst can push filters
and column selections into the scan. Types are declared wherever the layout is known;
inference costs an extra pass over the data and is only used when asked for.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one Parquet input table by name, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder, partitioned or not.

    Pass the declared schema for partitioned folders: partition values such as ``"04"``
    would otherwise come back as integers, and an empty folder has no schema to infer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_json_tree(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read every ``*.json`` file at any depth below ``root`` as JSON lines.

    Without a schema the types are inferred, which scans the files once more.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def scan_json_schema(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Read JSON lines matching a glob under a declared schema; other fields are ignored."""
    return spark.read.schema(schema).json(pattern)


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with a header line; every column is a string."""
    return spark.read.option("header", "true").option("sep", sep).option("escape", '"').csv(path)


def scan_csv_schema(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """Read delimited text under a declared schema, by position."""
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_csv_folder(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Concatenate the CSV files of a folder, skipping each file's header line.

    Quoted fields may hold commas, doubled quotes and line breaks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(folder)


def month_starts(first: date, last: date) -> list[date]:
    """First days of the months from ``first`` to ``last``, inclusive."""
    months = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        months.append(date(year, month, 1))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def render_interval_paths(template: str, first: date, last: date) -> list[str]:
    """Render a ``{year}``/``{month}`` path template for every month of a range."""
    return [template.format(year=m.year, month=m.month) for m in month_starts(first, last)]


def scan_interval(
    spark: SparkSession,
    template: str,
    first: date,
    last: date,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read only the files of a run interval, given by a path template.

    All months are read by one scan, so Spark plans one job over the selected files.
    """
    paths = render_interval_paths(template, first, last)
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("escape", '"')
        .csv(paths)
    )


@dataclass(frozen=True)
class SourceSpec:
    """How to read one named dataset: its format, path, options and optional schema."""

    name: str
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None


def load_sources(spark: SparkSession, specs: Iterable[SourceSpec]) -> dict[str, DataFrame]:
    """Load every dataset of a catalog by name, as lazy DataFrames.

    Raises ``TypeError`` when ``specs`` is not a list or tuple of ``SourceSpec``.
    """
    if not isinstance(specs, (list, tuple)) or not all(isinstance(s, SourceSpec) for s in specs):
        raise TypeError("load_sources expects a list of SourceSpec")
    loaded: dict[str, DataFrame] = {}
    for spec in specs:
        reader = spark.read.format(spec.format).options(**dict(spec.options))
        if spec.schema is not None:
            reader = reader.schema(spec.schema)
        loaded[spec.name] = reader.load(spec.path)
    return loaded


def scan_delimited_skipping(
    spark: SparkSession, path: str | list[str], schema: StructType, skip_lines: int, sep: str = ","
) -> DataFrame:
    """Read delimited text under a declared schema, skipping the first ``skip_lines`` lines
    of every file (Spark's ``header`` option skips exactly one).

    Header lines can only be in the block that starts a file. Only rows of such blocks are
    numbered, per file, by a window whose partitions are single file blocks; rows of
    later blocks pass straight through. Lines are parsed with ``from_csv``, so a quoted
    field must not span lines. Empty lines are ignored.
    """
    base = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    first_blocks = base.where(F.col("_block") == 0).withColumn("_row", F.monotonically_increasing_id())
    per_file = Window.partitionBy("_file")
    numbered = first_blocks.withColumn("_offset", F.col("_row") - F.min("_row").over(per_file))
    kept_first = numbered.where(F.col("_offset") >= F.lit(skip_lines)).select("value")
    later = base.where(F.col("_block") != 0).select("value")
    lines = kept_first.unionByName(later).where(F.col("value") != F.lit(""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(F.from_csv(F.col("value"), ddl, {"sep": sep, "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("r.*")
