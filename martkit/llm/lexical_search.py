"""Ranked lexical search: the best documents for each of many query texts, exactly.

A document scores the weighted, saturated counts of the query's terms, so a score is the inner
product of two vectors without negative coordinates. Queries and documents are arranged in
hierarchies whose nodes hold the coordinate maxima of what lies below them. The product of two
nodes' maxima is a bound for all pairs below; where it doesn't reach the weakest of the best scores found so
far for the node's queries, the whole batch of pairs is left out. Everything else is descended
into, down to the scores themselves, so nothing is lost.

Every task searches its own documents, whose hierarchies are built from some thousand rows at a
time, and passes on no more than the best of each query. Queries are taken in passes of bounded
size, because each task holds those of a pass. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martkit.llm.wordhash import ALPHANUMERIC, hash_words, text_blocks
from martkit.sources.files import read_table

#: Characters of query text in one pass over the documents, and queries in one hierarchy.
PASS_CHARS = 1 << 24
TREE_QUERIES = 256
#: Documents in one hierarchy, and children of a node in either kind.
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 16
FANOUT = 8
#: Slices in which the results of many tasks are thinned out before their last ranking.
SLICES = 64
NO_ID = 2**63 - 1
#: Whole numbers below this are exact in floating point.
EXACT_FLOATS = 2**53


class Queries(NamedTuple):
    """Queries as rows of a sparse matrix: how often query ``row`` holds the term ``terms[term]``."""

    ids: pa.Array
    terms: np.ndarray
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


class Corpus(NamedTuple):
    """Documents with terms, their terms with repeats, and the documents that hold each query term."""

    documents: int
    terms: int
    holders: np.ndarray


def count_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    """The terms of each query text, with repeats."""
    hashes, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, content, offsets in text_blocks(texts):
        found = hash_words(content, offsets, ALPHANUMERIC)
        hashes.append(found.hashes)
        rows.append(first + np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds)))
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    keys, count = np.unique(np.concatenate(rows) * max(1, len(terms)) + term, return_counts=True)
    return Queries(ids, terms, keys // max(1, len(terms)), keys % max(1, len(terms)), count)


def term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(length, row, term, count)`` for blocks of texts: each text's number of terms, and the counts of known ones."""
    for _, content, offsets in text_blocks(texts):
        found = hash_words(content, offsets, ALPHANUMERIC)
        place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
        known = np.flatnonzero(terms[place] == found.hashes)
        rows = np.searchsorted(found.bounds, known, "right") - 1
        keys, counts = np.unique(rows * len(terms) + place[known], return_counts=True)
        yield np.diff(found.bounds), keys // len(terms), keys % len(terms), counts


def corpus_counts(documents: DataFrame, terms: np.ndarray) -> Corpus:
    """What the weights depend on, counted over all ``documents(doc_id, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count documents and terms.
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for lengths, _, term, _ in term_counts(batch.column(1), terms):
                totals[:-2] += np.bincount(term, minlength=len(terms))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "n"])

    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in documents.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect():
        totals[row.place] = row.n
    return Corpus(int(totals[-2]), int(totals[-1]), totals[:-2])


def term_weights(corpus: Corpus) -> np.ndarray:
    """Rare terms weigh more; terms that no document holds weigh nothing, as they never match."""
    return np.array([floor(1000 * log((2 * corpus.documents + 2) / (2 * n + 1))) if n else 0 for n in corpus.holders.tolist()])


class QueryTree:
    """A hierarchy over a block of queries, with the best documents found for each so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, first: int, last: int, top: int):
        held = np.arange(*np.searchsorted(queries.row, [first, last]))
        held = held[weights[queries.term[held]] > 0]
        self.terms, term = np.unique(queries.term[held], return_inverse=True)
        row, value = queries.row[held] - first, queries.count[held] * weights[queries.term[held]]
        # Queries that share their most common word, such as an article of their language, are neighbours.
        common = np.full(last - first, -1)
        by_weight = np.lexsort((-weights[queries.term[held]], row))
        common[row[by_weight]] = term[by_weight]
        self.order = first + np.argsort(common, kind="stable")
        # The matrix product of floating-point numbers is fast.
        limit = np.bincount(row, value, minlength=1).max(initial=0) * 1_000_000
        vectors = np.zeros((last - first, len(self.terms)), dtype=np.float64 if limit < EXACT_FLOATS else np.int64)
        vectors[row, term] = value
        self.levels = [vectors[self.order - first]]
        for _ in range(2):
            self.levels.insert(0, _maxima(self.levels[0]))
        self.scores = np.zeros((last - first, top), dtype=np.int64)
        self.ids = np.full((last - first, top), NO_ID)

    def weakest(self, level: int) -> np.ndarray:
        """The score that a document must reach to matter to any query of each node."""
        step = FANOUT ** (2 - level)
        return np.minimum.reduceat(self.scores[:, -1], np.arange(0, len(self.scores), step))

    def search(self, ids: np.ndarray, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Rank documents, given as the entries of a sparse matrix over all query terms."""
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        held = self.terms[place] == term
        row, term, value = row[held], place[held], value[held]
        if not len(row):
            return
        # Neighbours share their most frequent word and have like lengths.
        frequent = np.full(len(ids), -1)
        by_value = np.lexsort((value, row))
        frequent[row[by_value]] = term[by_value]
        order = np.lexsort((lengths, frequent))
        rank = np.argsort(order)
        by_rank = np.argsort(rank[row], kind="stable")
        self.found = ids[order], rank[row][by_rank], term[by_rank], value[by_rank]
        leaves = np.zeros((-(-len(ids) // LEAF_DOCUMENTS), len(self.terms)), dtype=self.levels[-1].dtype)
        keys = self.found[1] // LEAF_DOCUMENTS * len(self.terms) + self.found[2]
        by_key = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[by_key], prepend=-1))
        leaves.reshape(-1)[keys[by_key][starts]] = np.maximum.reduceat(self.found[3][by_key], starts)
        nodes = [leaves]
        for _ in range(2):
            nodes.insert(0, _maxima(nodes[0]))
        self._descend(nodes, 0, 0, len(nodes[0]), np.arange(len(self.levels[0])))

    def _descend(self, nodes: list[np.ndarray], level: int, first: int, last: int, queries: np.ndarray) -> None:
        """Follow all pairs of document nodes ``first:last`` and query nodes whose bound may matter."""
        bounds = nodes[level][first:last] @ self.levels[level][queries].T
        # The most promising nodes first: their scores let more of the others be left out.
        for node in np.argsort(-bounds.max(axis=1)).tolist():
            open_ = queries[(bounds[node] > 0) & (bounds[node] >= self.weakest(level)[queries])]
            if not len(open_):
                continue
            if level == 2:
                self._score(first + node, open_)
                continue
            below = (open_[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
            start = (first + node) * FANOUT
            stop = min(start + FANOUT, len(nodes[level + 1]))
            self._descend(nodes, level + 1, start, stop, below[below < len(self.levels[level + 1])])

    def _score(self, leaf: int, queries: np.ndarray) -> None:
        ids, rank, term, value = self.found
        first, last = leaf * LEAF_DOCUMENTS, min((leaf + 1) * LEAF_DOCUMENTS, len(ids))
        held = slice(*np.searchsorted(rank, [first, last]))
        vectors = np.zeros((last - first, len(self.terms)), dtype=self.levels[-1].dtype)
        vectors[rank[held] - first, term[held]] = value[held]
        scores = (self.levels[-1][queries] @ vectors.T).astype(np.int64)
        best = scores.max(axis=1)
        better = (best > 0) & (best >= self.scores[queries, -1])
        queries, top = queries[better], self.scores.shape[1]
        all_scores = np.concatenate([self.scores[queries], scores[better]], axis=1)
        all_ids = np.concatenate([self.ids[queries], np.broadcast_to(ids[first:last], (len(queries), last - first))], axis=1)
        ranked = np.lexsort((all_ids, -all_scores))[:, :top]
        self.scores[queries] = np.take_along_axis(all_scores, ranked, 1)
        self.ids[queries] = np.take_along_axis(all_ids, ranked, 1)


def _maxima(rows: np.ndarray) -> np.ndarray:
    """The maxima of every ``FANOUT`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), FANOUT), axis=0) if len(rows) else rows


def _search_pass(documents: DataFrame, queries: Queries, id_type: str, top: int) -> DataFrame:
    """``(query, item_id, doc_id, score)``: the best documents of each task for each query."""
    corpus = corpus_counts(documents, queries.terms)
    weights = term_weights(corpus)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = range(0, len(queries.ids), TREE_QUERIES)
        trees = [QueryTree(queries, weights, i, min(i + TREE_QUERIES, len(queries.ids)), top) for i in blocks]

        def rank(waiting: list[tuple[np.ndarray, ...]]) -> None:
            ids, lengths, row, term, count = (np.concatenate(part) for part in zip(*waiting))
            discount = 75 + 25 * lengths * corpus.documents // corpus.terms
            value = 1_000_000_000 * count // (1000 * count + 12 * discount[row])
            for tree in trees:
                if len(tree.terms):
                    tree.search(ids, lengths, row, term, value)

        waiting, held = [], 0
        for batch in batches:
            ids, done = batch.column(0).fill_null(NO_ID).to_numpy(), 0
            for lengths, row, term, count in term_counts(batch.column(1), queries.terms):
                if held + len(lengths) > TREE_DOCUMENTS and waiting:
                    rank(waiting)
                    waiting, held = [], 0
                waiting.append((ids[done : done + len(lengths)], lengths, row + held, term, count))
                held, done = held + len(lengths), done + len(lengths)
        if waiting and corpus.terms:
            rank(waiting)
        for tree in trees:
            query, place = np.nonzero(tree.scores)
            found = pa.array(tree.order[query])
            scores, ids = tree.scores[query, place], tree.ids[query, place]
            columns = [found, queries.ids.take(found), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return documents.mapInArrow(search, f"query bigint, item_id {id_type}, doc_id bigint, score bigint")


def _best(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = 20,
    doc_id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` highest-scoring documents for the text of each item.

    Terms are runs of digits, letters and other characters beyond ASCII; only A-Z is lower-cased. With
    N documents that have terms, of which df hold a term, it weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    That is multiplied by ``10**9 * tf div (1000 * tf + 12 * m)``, where tf counts the term in the
    document and ``m = 75 + 25 * length * N div L``, L being the length of all documents. An item's repeated terms count repeatedly.

    Equal scores are ranked by ascending ``doc_id``, which must be a whole number; documents without one
    come last among equals. Only scores above 0 are returned, so items and documents without text
    have no rows. Rows that repeat an item's or a document's identifier are ranked for themselves.
    """
    kind = items.schema[item_id_col].dataType.simpleString()
    rows = documents.select(F.col(doc_id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = to_arrow_type(items.schema[item_id_col].dataType)
    ranked, ids, texts, chars = [], [], [], 0

    def search() -> None:
        queries = count_queries(pa.array(ids, id_type), pa.array(texts, pa.large_string()))
        if len(queries.terms):
            found = _search_pass(rows, queries, kind, top).withColumn("slice", F.spark_partition_id() % SLICES)
            ranked.append(_best(_best(found, top, "query", "slice"), top, "query"))

    for item in asked.toLocalIterator():
        ids.append(item.id)
        texts.append(item.text)
        chars += len(item.text)
        if chars >= PASS_CHARS:
            search()
            ids, texts, chars = [], [], 0
    if ids:
        search()
    if not ranked:
        nothing = items.limit(0).select(F.col(item_id_col).alias("item_id"))
        return nothing.select("item_id", *(F.lit(None).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "bigint"), ("score", "bigint"))))
    return reduce(DataFrame.unionByName, ranked).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
