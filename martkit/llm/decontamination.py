"""Find benchmark passages in documents by winnowing.

Every sequence of ``GRAM`` words is hashed, and from each ``window - GRAM + 1`` neighbouring
hashes the smallest is kept as a fingerprint. Two texts that share ``window`` words in a row
keep the same fingerprint there, so a join of the fingerprints finds every such passage. The
matched documents are then compared with the items' words to mark the full extent of each hit.

An item of fewer than ``window`` words counts as one window. Below ``GRAM`` words it has no
fingerprint, and between the two sizes a document need not keep the item's; both are looked up
by the hash of the whole item instead, at every position of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.wordhash import ALPHANUMERIC, gram_hashes, hash_words, text_blocks
from martkit.sources.files import read_table

WINDOW = 13
GRAM = 7


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours, by doubling the span."""
    span, minima = 1, values
    while span < size:
        step = min(span, size - span)
        minima = np.minimum(minima[: len(minima) - step], minima[step:])
        span += step
    return minima


def _word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, content, offsets in text_blocks(texts):
        words = hash_words(content, offsets, ALPHANUMERIC)
        yield from (words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:]))


def fingerprints(words: np.ndarray, window: int, short_sizes: tuple[int, ...] = ()) -> np.ndarray:
    """The distinct fingerprints of a text, and the hashes of all its runs of each short size."""
    grams = gram_hashes(words, GRAM)
    kept = [window_minima(grams, window - GRAM + 1)] if len(words) >= window else []
    return np.unique(np.concatenate([*kept, *(gram_hashes(words, size) for size in short_sizes), grams[:0]]))


def _fingerprint_rows(rows: DataFrame, window: int, short_sizes: tuple[int, ...], items: bool) -> DataFrame:
    """``(id, print)``; an item shorter than ``window`` has the hash of its whole text as only print."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in _word_lists(batch.column(1)):
                short = items and len(words) < window
                found.append(gram_hashes(words, len(words)) if short and len(words) else fingerprints(words, window, short_sizes))
            bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            values = np.concatenate([*found, np.zeros(0, dtype=np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, values)], ["id", "prints"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "text").mapInArrow(collect, f"id {kind}, prints array<bigint>")
    return found.select("id", F.explode("prints").alias("print"))


def _short_sizes(items: DataFrame, window: int) -> tuple[int, ...]:
    """The word counts below ``window`` that occur among the items: fewer than ``window`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = {len(words) for words in _word_lists(batch.column(0))}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(n for n in sizes if 0 < n < window), pa.int64())], ["n"])

    return tuple(sorted(row.n for row in items.select("text").mapInArrow(count, "n bigint").distinct().collect()))


def mark_hits(words: np.ndarray, item: np.ndarray, window: int) -> np.ndarray:
    """Which words of a document lie in an occurrence of any window of the item."""
    size = min(window, len(item))
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    if size:
        starts = np.flatnonzero(np.isin(gram_hashes(words, size), gram_hashes(item, size)))
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + size, -1)
    return np.cumsum(hit[:-1]) > 0


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW,
) -> DataFrame:
    """``(row, n_words, n_hit, items)`` for every document; ``row`` holds its columns.

    Words are runs of digits, letters (A-Z as a-z) and characters beyond ASCII. ``n_hit`` counts
    the words inside an occurrence of any ``window`` consecutive words of an item, ``items`` lists
    the items with such occurrences in the order of their identifiers as strings. NULL and empty
    texts have no words, on either side. Items of equal identifier count as one; items without an
    identifier are ignored. Documents without an identifier are judged too, and a document that is
    repeated gives a row each time.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # A hash of text and identifier names the document: repeated or missing identifiers do no harm, and
    # the copies of one text stay spread over all tasks.
    rows = documents.select(F.struct("*").alias("row")).withColumn("id", F.xxhash64(f"row.{text_col}", f"row.{id_col}"))
    texts = rows.select("id", F.col(f"row.{text_col}").alias("text"))
    sizes = _short_sizes(items, window)
    sought = _fingerprint_rows(items, window, (), items=True).withColumnRenamed("id", "item").distinct()
    seen = _fingerprint_rows(texts, window, sizes, items=False)
    matches = seen.join(sought, "print").select("id", "item").distinct()
    passages = items.withColumnRenamed("id", "item").withColumnRenamed("text", "passage")
    matched = matches.join(passages, "item").groupBy("id").agg(F.collect_list(F.struct("item", "passage")).alias("passages"))

    @F.arrow_udf("struct<n_words: bigint, n_hit: bigint, items: array<string>>")
    def compare(text: pa.Array, passages: pa.Array) -> pa.Array:
        results = []
        known: dict[str, np.ndarray] = {}
        for words, found in zip(_word_lists(text), passages.to_pylist()):
            hit, names = np.zeros(len(words), dtype=bool), set()
            for passage in found or ():
                content = passage["passage"] or ""
                if content not in known:
                    known[content] = next(_word_lists(pa.array([content])))
                marked = mark_hits(words, known[content], window)
                if marked.any():
                    hit |= marked
                    names.add(passage["item"])
            results.append({"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(names)})
        kind = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string())})
        return pa.array(results, kind)

    compared = rows.join(matched, "id", "left").select("row", compare(F.col(f"row.{text_col}"), "passages").alias("found"))
    return compared.select("row", "found.*")


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items they come from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
