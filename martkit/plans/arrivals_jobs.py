"""The arrivals star job and the validation of the stored model.

``arrivals_star_job`` loads the five sources from a catalog of ``SourceSpec`` (failing
when one is missing), cleans and transforms them, writes the nine dimensions, an
unfiltered backup of the cleaned arrivals and the fact partitioned by arrival year, month
and day, reads everything back under declared schemas, validates the stored model and
returns the stored fact.

Validation shares work between checks: row counts, distinct rows and distinct keys of the
fact come from one aggregate, and each relationship is one distinct-key anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.operators import loads
from martkit.operators.quality import DataQualityError, union_all
from martkit.operators.relational import orphan_keys_by_relationship
from martkit.plans import arrivals
from martkit.session import fresh_path
from martkit.sources.files import SourceSpec, load_sources, table_path
from martkit.types import schema

FACT_SCHEMA = schema(arrivals.FACT_DDL)
FACT_TABLE = "fact_arrivals"
# Checks whose failure stops the job. Repeated arrivals are kept in the fact, so the
# uniqueness checks are reported but do not stop it.
BLOCKING_CHECKS = ("has_rows", "types", "references")


def source_specs(data_dir: str) -> list[SourceSpec]:
    """The catalog of the five arrivals sources, all Parquet."""
    return [SourceSpec(name, table_path(data_dir, name), "parquet") for name in arrivals.SOURCE_TABLES]


def load_catalog(spark: SparkSession, specs: Sequence[SourceSpec]) -> dict[str, DataFrame]:
    """Load every source, raising ``ValueError`` naming a source that cannot be read."""
    loaded = {}
    for spec in specs:
        try:
            loaded.update(load_sources(spark, [spec]))
        except AnalysisException as err:
            raise ValueError(f"source {spec.name!r} is missing at {spec.path}") from err
    return loaded


def publish_model(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write dimensions, the cleaned-arrivals backup and the partitioned fact; return the
    stored fact and dimensions, read back under their declared schemas."""
    dims = arrivals.build_dimensions(sources)
    clean = arrivals.build_clean_arrivals(sources["border_arrivals"])
    stored_dims = {}
    for name, df in dims.items():
        path = f"{root}/dimensions/{name}"
        loads.write_parquet(df, path)
        stored_dims[name] = loads.read_stored(spark, path, df.schema)
    loads.write_parquet(clean, f"{root}/arrivals_backup")
    fact = arrivals.build_fact_arrivals(clean, dims)
    loads.write_partitioned(fact, f"{root}/{FACT_TABLE}", arrivals.PARTITION_COLUMNS)
    stored_fact = loads.read_stored(spark, f"{root}/{FACT_TABLE}", FACT_SCHEMA).select(*FACT_SCHEMA.fieldNames())
    return stored_fact, stored_dims


def validate_model(spark: SparkSession, fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One report over the stored model: rows in every table, fact types, uniqueness and
    orphan counts per relationship; ``valid`` is whether every row passed."""
    parts = []
    for name, df in [("fact", fact), *dims.items()]:
        parts.append(
            df.agg(F.count(F.lit(1)).alias("observed")).select(
                F.lit("has_rows").alias("check_name"), F.lit(name).alias("target"), "observed",
                F.lit(1).cast("bigint").alias("expected"), (F.col("observed") > 0).alias("passed"),
            )
        )
    declared = dict(arrivals.FACT_TYPES)
    actual = {f.name: f.dataType.simpleString() for f in fact.schema.fields}
    type_misses = sum(1 for n, t in declared.items() if actual.get(n) != t)
    parts.append(
        spark.range(1).select(
            F.lit("types").alias("check_name"), F.lit("fact").alias("target"),
            F.lit(type_misses).cast("bigint").alias("observed"), F.lit(0).cast("bigint").alias("expected"),
            F.lit(type_misses == 0).alias("passed"),
        )
    )
    everything = F.struct(*[F.col(c) for c in fact.columns])
    counts = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(everything).alias("rows"),
        F.count_distinct(F.struct("cic_id")).alias("keys"),
    )
    for check, distinct in (("unique_rows", "rows"), ("unique_key", "keys")):
        parts.append(
            counts.select(
                F.lit(check).alias("check_name"), F.lit("fact").alias("target"),
                (F.col("n") - F.col(distinct)).alias("observed"), F.lit(0).cast("bigint").alias("expected"),
                (F.col("n") == F.col(distinct)).alias("passed"),
            )
        )
    links = arrivals.fact_links(dims)
    orphans = orphan_keys_by_relationship(fact, links).groupBy("relationship").agg(F.count(F.lit(1)).alias("n"))
    relationships = fact.sparkSession.createDataFrame([(name,) for name, *_ in links], "relationship string")
    parts.append(
        relationships.join(orphans, "relationship", "left").select(
            F.lit("references").alias("check_name"),
            F.col("relationship").alias("target"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("observed"),
            F.lit(0).cast("bigint").alias("expected"),
            (F.coalesce(F.col("n"), F.lit(0)) == 0).alias("passed"),
        )
    )
    report = union_all(parts)
    # The report has one row per check (twenty rows), so a window over all of it is cheap.
    everyone = Window.partitionBy(F.lit(1))
    return report.withColumn("valid", F.min(F.col("passed").cast("int")).over(everyone) == 1)


def build_and_validate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    root = (output_dir or fresh_path(spark, "arrivals_star")).rstrip("/")
    sources = load_catalog(spark, source_specs(data_dir))
    fact, dims = publish_model(spark, sources, root)
    report = validate_model(spark, fact, dims)
    loads.write_parquet(report, f"{root}/validation")
    return fact, loads.read_stored(spark, f"{root}/validation", report.schema)


def arrivals_star_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, store and validate the arrivals star; return the stored fact.

    The whole report, uniqueness checks included, is stored as ``validation`` beside the model.
    Raises ``DataQualityError`` when a blocking check (rows, types, references) fails.
    """
    fact, report = build_and_validate(spark, data_dir, output_dir)
    failed = report.where(F.col("check_name").isin(list(BLOCKING_CHECKS)) & ~F.col("passed")).collect()
    if failed:
        raise DataQualityError("arrivals model invalid: " + "; ".join(f"{r.check_name} {r.target}={r.observed}" for r in failed))
    return fact


def validate_arrivals_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The validation report of the stored arrivals model."""
    return build_and_validate(spark, data_dir, output_dir)[1]
