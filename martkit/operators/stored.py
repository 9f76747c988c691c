"""Tables that stay readable while they are rewritten.

A stored table is a folder with ``data/load=<id>`` folders and a list of versions. Every write goes
to a folder of its own; then one small file that names the folders of the new version is added to
``versions``. Readers use the latest version, so a write that fails midway, at any point, leaves
the old rows in place, and a query may read the table that its result replaces. A version shares the
partitions it doesn't change with its predecessor, so replacing or emptying a partition costs
nothing for the others.

One writer per table at a time is assumed. Folders of old versions are kept: they let a result
that was read earlier be read again, and are for the table's owner to remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

VERSION_COLUMNS = "version bigint, table_schema string, partition_by array<string>, folders array<string>"


class Version(NamedTuple):
    number: int
    schema: StructType
    partition_by: list[str]
    #: Folders below ``data``: one per partition and load, or one per load without partitions.
    folders: list[str]


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSION_COLUMNS).parquet(f"{path.rstrip('/')}/versions")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers see, or None if no table is stored at ``path``."""
    versions = _versions(spark, path)
    row = versions.orderBy(F.desc("version")).first() if versions is not None else None
    return row and Version(row.version, StructType.fromJson(json.loads(row.table_schema)), row.partition_by, row.folders)


def read_version(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of a version, with the columns of the table in their order."""
    if not version.folders:
        return spark.createDataFrame([], version.schema)
    root = f"{path.rstrip('/')}/data"
    schema = StructType(version.schema.fields).add("load", StringType())
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in version.folders)).select(*version.schema.fieldNames())


def partition_values(folder: str) -> dict[str, str]:
    """The partition values that a folder's name holds, as text."""
    return {name: unquote(value) for name, value in (part.split("=", 1) for part in folder.split("/")[1:])}


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> list[str]:
    """Write rows to a folder of their own and return the folders of its partitions."""
    load = f"load={uuid.uuid4().hex}"
    target = f"{path.rstrip('/')}/data/{load}"
    if not partition_by:
        rows.write.parquet(target)
        return [load]
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(target)
    # One row per file; the folders of a load are as many as its partitions.
    try:
        files = rows.sparkSession.read.parquet(target).select(F.col("_metadata.file_path").alias("file")).distinct()
    except AnalysisException:  # no rows, so no files
        return []
    folders = files.select(F.regexp_extract("file", rf"({re.escape(load)}/.*)/[^/]*$", 1).alias("folder")).distinct()
    return sorted(unquote(row.folder) for row in folders.collect())


def _commit(spark: SparkSession, path: str, version: Version) -> DataFrame:
    row = (version.number, version.schema.json(), list(version.partition_by), version.folders)
    spark.createDataFrame([row], VERSION_COLUMNS).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/versions")
    return read_version(spark, path, version)


def replace_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make the table exactly ``rows``, which may be read from it, and return the stored table."""
    spark, before = rows.sparkSession, latest_version(rows.sparkSession, path)
    folders = _write(rows, path, partition_by)
    return _commit(spark, path, Version(before.number + 1 if before else 1, rows.schema, list(partition_by), folders))


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Add rows with the table's columns to the table."""
    spark, before = rows.sparkSession, latest_version(rows.sparkSession, path)
    folders = before.folders + _write(rows, path, before.partition_by)
    return _commit(spark, path, before._replace(number=before.number + 1, folders=folders))


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], covered: Callable[[dict[str, str]], bool] = lambda _: False
) -> DataFrame:
    """Replace the partitions that ``rows`` hold or ``covered`` names, and leave the others untouched.

    ``covered`` gets a partition's values as text. A partition that it names and that has no rows
    any more is empty afterwards. The table is created if there is none.
    """
    spark, before = rows.sparkSession, latest_version(rows.sparkSession, path)
    folders = _write(rows, path, partition_by)
    if before is None:
        return _commit(spark, path, Version(1, rows.schema, list(partition_by), folders))
    if before.partition_by != list(partition_by):
        raise ValueError(f"the table is partitioned by {before.partition_by}")
    written = [partition_values(folder) for folder in folders]
    kept = [f for f in before.folders if partition_values(f) not in written and not covered(partition_values(f))]
    return _commit(spark, path, before._replace(number=before.number + 1, folders=kept + folders))
