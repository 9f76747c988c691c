"""Relational building blocks: projections, filters, keyed picks, joins and aggregates.

Per-key picks ("first", "latest", "last written") are aggregates of a struct rather than
windows, so Spark combines them map-side: a key holding a third of the rows is reduced in
every map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.text import non_blank


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns of ``mapping`` in its order, renamed to its values.

    Names are matched case-insensitively, as Spark resolves them.
    """
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, ignoring names that are not present."""
    return df.drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``: a value that does not convert becomes NULL.

    Doubles cast to integers are truncated toward zero.
    """
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case-sensitive for text)."""
    return df.where(F.col(column) == F.lit(value))


def filter_non_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every named text column is neither NULL nor empty."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & non_blank(c)
    return df.where(cond)


def filter_in_list(df: DataFrame, equals: Mapping[str, object], members: Mapping[str, Sequence]) -> DataFrame:
    """Combine equality tests with list membership tests."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, values in members.items():
        cond = cond & F.col(c).isin(list(values))
    return df.where(cond)


def filter_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Keep ``low < column <= high``; either bound may be omitted. NULL never passes."""
    cond = F.col(column).isNotNull()
    if low is not None:
        cond = cond & (F.col(column) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return df.where(cond)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the values of the row with the greatest (or least) ``order``.

    Implemented as ``max``/``min`` of ``struct(order..., values...)``; partial aggregation
    keeps hot keys cheap. Ties on ``order`` are broken by the values themselves, so the
    result is repeatable.
    """
    agg = F.max if latest else F.min
    fields = list(dict.fromkeys([*order, *values]))
    packed = F.struct(*[F.col(c) for c in fields])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in fields])


def latest_rows_with_ties(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row of each key whose ``order`` value is the key's greatest, ties included.

    Rows with a NULL ``order`` never qualify. The key maxima are computed with partial
    aggregation and joined back (adaptive skew handling splits hot keys on the big side).
    """
    best = df.where(F.col(order).isNotNull()).groupBy(*keys).agg(F.max(order).alias("_best"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[order] == best["_best"]]
    return df.join(best, cond, "left_semi")


def semi_join_chain(fact: DataFrame, links: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Keep fact rows whose every foreign key exists in its dimension.

    ``links`` holds ``(dimension, fact_column, dimension_column)``. NULL keys drop out and
    repeated dimension keys multiply nothing (semi joins).
    """
    out = fact
    for dim, fk, pk in links:
        keys = dim.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
        out = out.join(keys, out[fk] == keys["_pk"], "left_semi")
    return out


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Distinct foreign-key values with no dimension row; NULL counts as one value."""
    values = fact.select(F.col(fk).alias("key_value")).distinct()
    keys = dim.select(F.col(pk).alias("_pk")).distinct()
    return values.join(keys, values["key_value"] == keys["_pk"], "left_anti")


def orphan_keys_by_relationship(
    fact: DataFrame, links: Sequence[tuple[str, DataFrame, str, str]]
) -> DataFrame:
    """Orphan foreign-key values of several relationships in one pass over the fact.

    ``links`` holds ``(relationship, dimension, fact_column, dimension_column)``. Each fact
    row contributes one ``(relationship, value)`` pair per relationship; distinct pairs are
    combined map-side, then one anti join against the tagged dimension keys leaves the
    orphans. Values are compared as text; NULL counts as one orphan value.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("relationship"), F.col(fk).cast("string").alias("key_value")) for name, _, fk, _ in links]
    )
    values = fact.select(F.explode(pairs).alias("p")).select("p.*").distinct()
    keys = None
    for name, dim, _, pk in links:
        tagged = dim.select(F.lit(name).alias("relationship"), F.col(pk).cast("string").alias("key_value"))
        keys = tagged if keys is None else keys.unionByName(tagged)
    keys = keys.where(F.col("key_value").isNotNull()).distinct()
    return values.join(keys, ["relationship", "key_value"], "left_anti")


def count_by_group(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per group; the NULL group is counted like any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize_measure(df: DataFrame, group: str, column: str) -> DataFrame:
    """``max_<c>``, ``min_<c>`` and ``average_<c>`` per group."""
    return df.groupBy(group).agg(
        F.max(column).alias(f"max_{column}"),
        F.min(column).alias(f"min_{column}"),
        F.avg(F.col(column).cast("double")).alias(f"average_{column}"),
    )


def pivot_sum(
    df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence[str], measure: Column | str
) -> DataFrame:
    """One summed column per listed category. Listing the values fixes the schema and
    saves the job that would otherwise discover them."""
    return df.groupBy(*keys).pivot(pivot_col, list(values)).agg(F.sum(measure))


def count_distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Aggregate counting distinct rows over ``columns`` (all by default), NULL as a value."""
    cols = columns or df.columns
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()) -> DataFrame:
    """Sort a whole result (a distributed range sort), or, with ``within``, only the rows
    of each key, after hash-partitioning on that key (no global order is paid for)."""
    if within:
        return df.repartition(*within).sortWithinPartitions(*within, *order)
    return df.orderBy(*order)


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[Column] = ()) -> DataFrame:
    """A few rows of a table; ordered by ``order`` when given, so the preview repeats."""
    return (df.orderBy(*order) if order else df).limit(n)
