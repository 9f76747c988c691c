"""Exact deduplication by sorting content.

Sampled splitters range-partition the rows by the leading characters of their normalised
text, an external sort brings equal texts together, and each run of neighbours whose full
texts agree keeps its smallest identifier. The splitters hold a short lead and a digest, so
what Spark's driver samples is small however long the texts are.

A text that very many rows share is split over several runs before the shuffle. Its size and
smallest identifier come from an aggregate that is combined in every map task; only texts
above the splitting size are broadcast, and there are at most ``2 * shuffle partitions`` of
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.files import read_table

LEAD_CHARS = 32
MIN_RUN_ROWS = 200


def normalized_text(text: Column) -> Column:
    """Runs of ASCII white space as one space; NULL as the empty text."""
    # A single space is left alone: it needs no replacement, and most runs are one.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.coalesce(F.regexp_replace(text, runs, " "), F.lit(""))


def mark_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row as struct ``row``, with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest identifier among the rows of equal normalised text, and exactly
    one of those rows is ``kept``. A NULL text equals the empty text. NULL identifiers come
    last: such a row stays only if its text has no row with an identifier. Of repeated rows one
    stays. An empty input gives an empty result, and input columns may have any names.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"))
    key, text = F.col("row")[id_col], F.col("row")[text_col]
    digest = F.coalesce(F.sha2(normalized_text(text), 256), F.lit(""))

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_rows = max(MIN_RUN_ROWS, documents.count() // (2 * partitions))
    hot = (
        rows.select(digest.alias("digest"), key.alias("key"))
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("hot_size"), F.min("key").alias("hot_keep"))
        .where(F.col("hot_size") > run_rows)
    )
    keyed = rows.select(
        "row", F.substring(normalized_text(text), 1, LEAD_CHARS).alias("lead"), digest.alias("digest")
    ).join(F.broadcast(hot), "digest", "left")
    runs = F.ceil(F.coalesce("hot_size", F.lit(1)) / F.lit(run_rows))
    placed = keyed.withColumn("run", F.pmod(F.xxhash64(key), runs)).repartitionByRange("lead", "digest", "run")

    # The range partitioning already keeps each run in one partition, so the window only sorts.
    ordered = Window.partitionBy("lead", "digest", "run", "content").orderBy(key.asc_nulls_last())
    run = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        placed.withColumn("content", normalized_text(text))
        .select(
            "row",
            F.coalesce("hot_keep", F.min(key).over(run)).alias("keep_id"),
            F.coalesce("hot_size", F.count(F.lit(1)).over(run)).alias("group_size"),
            F.row_number().over(ordered).alias("position"),
            F.col("digest").alias("text_sha256"),
        )
        .withColumn("kept", (F.col("position") == 1) & key.eqNullSafe(F.col("keep_id")))
        .drop("position")
    )


def drop_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept rows of ``mark_duplicates``, with the columns of the input."""
    return mark_duplicates(documents, id_col, text_col).where("kept").select("row.*")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the identifier that stays for its text, and how many rows share the text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_duplicates(documents).select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )
