"""Writers and load modes for Parquet tables stored at a path.

Load modes:

* ``load_append``      - add rows by column position, no duplicate check
* ``load_replace``     - replace the whole table with a query result
* ``load_upsert``      - drop target rows whose key is in the batch, then add the whole batch
* ``load_insert_new``  - keep existing rows; add the first batch row of each new key
* ``load_last_wins``   - each key keeps its last written values
* ``load_interval``    - replace only the partitions (e.g. months) present in the batch

All but ``load_interval`` keep their tables in versions (see ``operators.stored``): a load may read
the table it replaces, and one that fails at any point leaves the stored rows as they were.
Single writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from martkit.operators import stored
from martkit.operators.relational import pick_per_key
from martkit.session import warehouse_path


def table_exists(spark: SparkSession, path: str) -> bool:
    if stored.latest_version(spark, path):
        return True
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A table stored in versions or as plain Parquet; ``schema`` declares the columns of the latter."""
    version = stored.latest_version(spark, path)
    if version:
        return stored.read_version(spark, path, version)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite") -> None:
    """Write a Parquet dataset (overwrite by default)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str = "overwrite",
    compression: str = "snappy",
    dynamic: bool = False,
    small_folders: bool = False,
) -> None:
    """Write partitioned by ``columns``.

    Rows are rebalanced on the partition columns first: each output partition gets few
    files, and adaptive execution splits a partition value that holds a large share of
    the rows across several tasks instead of one.

    Set ``small_folders`` for very many partition values with few rows each. Creating the folders
    then takes the time, not the rows, so they are dealt over all cores however small the table is.
    """
    if small_folders:
        spark = df.sparkSession
        tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        rows = df.repartition(tasks, *columns)
    else:
        rows = df.hint("rebalance", *columns)
    writer = rows.write.mode(mode).option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header and every field quoted; spaces are kept as they are."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _aligned(batch: DataFrame, target_schema: StructType) -> DataFrame:
    """Align a batch to the target's columns by position, casting to the target types."""
    if len(batch.columns) != len(target_schema.fields):
        raise ValueError(
            f"batch has {len(batch.columns)} columns, the table has {len(target_schema.fields)}"
        )
    return batch.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(batch.columns, target_schema.fields)]
    )


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may read it, and return the stored table."""
    return stored.replace_rows(df, path, partition_by)


def load_append(batch: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a batch by column position, with no duplicate check."""
    version = stored.latest_version(batch.sparkSession, path)
    if version:
        stored.append_rows(_aligned(batch, version.schema), path)
    elif table_exists(batch.sparkSession, path):
        rows = _aligned(batch, read_stored(batch.sparkSession, path).schema)
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.mode("append").parquet(path)
    else:
        stored.replace_rows(batch, path, partition_by)


def load_replace(batch: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate-and-insert: the table becomes exactly the batch."""
    return replace_table(batch, path, partition_by)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Batch duplicates survive; NULL keys never match, so target rows with a NULL key stay.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Target unchanged plus, for each key absent from it, the batch row first in ``order``."""
    values = [c for c in target.columns if c not in keys]
    first = pick_per_key(batch, keys, order, values, latest=False).select(*target.columns)
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def last_wins_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each key keeps its last written values: the batch's last row in ``order`` replaces
    the target row; keys only in the target keep theirs."""
    values = [c for c in target.columns if c not in keys]
    last = pick_per_key(batch, keys, order, values, latest=True).select(*target.columns)
    return upsert_rows(target, last, keys)


def load_upsert(batch: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    spark = batch.sparkSession
    target = read_stored(spark, path)
    return replace_table(upsert_rows(target, batch, keys), path, partition_by)


def load_insert_new(
    batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = batch.sparkSession
    target = read_stored(spark, path)
    return replace_table(insert_new_rows(target, batch, keys, order), path, partition_by)


def load_last_wins(
    batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = batch.sparkSession
    target = read_stored(spark, path)
    return replace_table(last_wins_rows(target, batch, keys, order), path, partition_by)


def load_interval(batch: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``batch``; other partitions are untouched."""
    write_partitioned(batch, path, partition_by, mode="overwrite", dynamic=True)


def replace_table_as(spark: SparkSession, name: str, df: DataFrame, path: str | None = None) -> DataFrame:
    """Rebuild a catalog table from a query, taking its schema from the query.

    With ``path``, a new folder, the table's files go there and those of its predecessor stay.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def reset_tables(spark: SparkSession, database: str, tables: dict[str, StructType], location: str | None = None) -> None:
    """Create a namespace and (re)create its declared, empty Parquet tables.

    Each table gets a new folder below ``location`` (by default the warehouse), so dropping it later
    deletes no files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    root = (location or warehouse_path(spark, database)).rstrip("/")
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        path = f"{root}/{name}-{uuid.uuid4().hex}"
        spark.catalog.createTable(f"{database}.{name}", path=path, schema=schema, source="parquet")


def write_clustered(
    df: DataFrame, table: str, buckets: int, key: Sequence[str], order: Sequence[str], path: str | None = None
) -> DataFrame:
    """Store rows bucketed by ``key`` and sorted by ``order`` within each bucket, so later
    joins and aggregations on ``key`` need no shuffle.

    Rows are first hash-partitioned on ``key`` into ``buckets`` partitions (the same hash
    the buckets use), so each task writes one file of one bucket rather than a file for
    every bucket it happens to hold.
    """
    rows = df.repartition(buckets, *key)
    writer = rows.write.mode("overwrite").format("parquet").bucketBy(buckets, *key).sortBy(*order)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
