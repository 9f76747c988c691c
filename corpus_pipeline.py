"""Turn raw documents into tokenised training text.

The stages run in this order: drop documents of low quality, keep one of each set of equal texts,
keep one of each group of near-duplicates, drop documents that hold benchmark passages, and
encode what is left. Every stage takes all that its predecessor kept, is written as Parquet to
shared storage and read again, so a lost executor or a stopped job never costs more than the
stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, exact_dedup, ngram_join, quality_classifier, sentence_pieces
from martkit.session import warehouse_path
from martkit.sources.files import read_table

MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the quality labels scores at ``MIN_QUALITY`` or more."""
    model = quality_classifier.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= MIN_QUALITY)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, up to white space, the one with the smallest identifier."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of linked near-duplicates the document with the smallest identifier."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids and the number of these."""
    vocabulary = sentence_pieces.load_vocabulary()
    encoded = docs.withColumn("tokens", sentence_pieces.encode_text(F.col("text"), vocabulary))
    return encoded.withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct_texts),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    root = warehouse_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{root}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
