"""Bounded labelled samples for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the evaluation fold: its identifier's CRC-32 modulo ``folds`` is ``fold``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_rows(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int, extra: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, label, text, *extra)`` for up to ``rows_per_class`` texts of each class 0 and 1.

    ``documents`` has ``doc_id``, ``text`` and the ``extra`` columns to bring along, ``labels`` has ``doc_id`` and the 0/1 column
    ``label``; rows without an identifier or label are left out. The rows are picked by a hash of
    the identifier, so the same input always gives the same sample. Only the picked identifiers,
    a bounded number, meet the texts.
    """
    known = _known(labels, label)
    pick = F.xxhash64(F.col("doc_id").cast("string"))
    classes = [known.where(F.col("label") == value).orderBy(pick, "doc_id").limit(rows_per_class) for value in (0, 1)]
    chosen = classes[0].unionByName(classes[1])
    rows = documents.select("doc_id", "text", *extra).join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"), *extra)


def _known(labels: DataFrame, label: str) -> DataFrame:
    return labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))


def class_share(labels: DataFrame, label: str) -> float:
    """The share of class 1 among all labels 0 and 1, or a half if there are none."""
    share = _known(labels, label).where(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0]
    return float(share if share is not None else 0.5)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int, extra: tuple[str, ...] = ()
) -> tuple[pd.DataFrame, float]:
    """``labelled_rows`` gathered for fitting, and the ``class_share`` of the labels."""
    sample = labelled_rows(documents, labels, label, rows_per_class, extra).toPandas()
    # Sorted, because the order in which partitions arrive may differ between runs.
    return sample.sort_values(["doc_id", "label", "text"], ignore_index=True), class_share(labels, label)
