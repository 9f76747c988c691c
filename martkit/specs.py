"""Declared table layouts: column types, NOT NULL columns and text length limits.

A ``TableSpec`` is what a DDL statement says about a table. Spark's Parquet tables do not
enforce keys or ``NOT NULL``, so ``conform`` applies the declaration to each load: it
casts every column with ``try_cast`` and sets aside the rows that break a rule, with the
column and the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.types import data_type


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Sequence[ColumnSpec] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, data_type(c.type), c.nullable) for c in self.columns]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" + ("" if c.nullable else " NOT NULL") for c in self.columns)


def _violation(spec: TableSpec) -> Column:
    """The first broken rule of a row as ``struct(column, reason)``, or NULL."""
    checks = []
    for c in spec.columns:
        raw = F.col(f"`{c.name}`")
        typed = raw.try_cast(c.type)
        if not c.nullable:
            checks.append((raw.isNull(), c.name, "not_null"))
        checks.append((raw.isNotNull() & typed.isNull(), c.name, "bad_type"))
        if c.max_length is not None:
            checks.append((F.length(raw.cast("string")) > c.max_length, c.name, "too_long"))
    out = F.lit(None).cast("struct<column_name:string,reason:string>")
    for cond, name, reason in reversed(checks):
        out = F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason"))).otherwise(out)
    return out


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows typed to ``spec`` and rejected rows with column and reason.

    Both outputs come from one tagged projection, so callers that persist or write both
    read the input once per action.
    """
    tagged = df.withColumn("_violation", _violation(spec))
    good = tagged.where(F.col("_violation").isNull()).select(
        *[F.col(f"`{c.name}`").try_cast(c.type).alias(c.name) for c in spec.columns]
    )
    rejected = tagged.where(F.col("_violation").isNotNull()).select(
        *[F.col(f"`{c.name}`") for c in spec.columns],
        F.col("_violation.column_name").alias("column_name"),
        F.col("_violation.reason").alias("reason"),
    )
    return good, rejected
