"""The ranking against a plain scoring of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from martkit.llm import lexical_search
from tests.llm.odd import odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(documents, items, top=20) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    filled = sum(1 for _, count in counts if count)
    total = sum(sum(count.values()) for _, count in counts)
    holders = Counter(term for _, count in counts for term in count)
    expected = []
    for item_id, text in items:
        asked, scores = Counter(terms(text)), []
        for doc_id, count in counts:
            score = 0
            for term, repeats in asked.items():
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                    m = 100 - 25 + (25 * sum(count.values()) * filled) // total
                    score += repeats * weight * ((1000000000 * count[term]) // (1000 * count[term] + 12 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:top], start=1):
            expected.append((item_id, rank, None if doc_id == math.inf else doc_id, -score))
    return sorted(expected, key=str)


def found_rows(result) -> list[tuple]:
    return sorted((tuple(row) for row in result.collect()), key=str)


@pytest.mark.parametrize("top", [1, 5, 20])
def test_ranking_equals_scoring_all_pairs(spark, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 300)
    monkeypatch.setattr(lexical_search, "TREE_QUERIES", 30)
    source = random.Random(top)
    vocabulary = ["the", "of", "THE", "É", "漢字", "x-y", "3,4"] + [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    documents = [(i, " ".join(source.choices(vocabulary, weights, k=source.choice([0, 3, 20, 200])))) for i in range(1500)]
    documents += [(2000 + i, documents[i][1]) for i in range(100)]
    items = [(f"item {i}", " ".join(source.choices(vocabulary, weights, k=source.randrange(0, 40)))) for i in range(80)]
    items += [("nothing", None), ("unknown", "zzz"), ("twice", "w1 w1 w250"), ("twice", "w1 w1 w250")]
    result = lexical_search.search_documents(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id string, text string"),
        top,
    )
    assert found_rows(result) == brute_force(documents, items, top)


def test_queries_in_several_passes_give_the_same(spark, monkeypatch):
    documents = [(i, f"alpha beta w{i % 7}") for i in range(60)]
    items = [(i, f"w{i} alpha") for i in range(9)]
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 20)
    result = lexical_search.search_documents(
        spark.createDataFrame(documents, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert found_rows(result) == brute_force(documents, items)


def test_scores_beyond_floating_point_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "EXACT_FLOATS", 0)
    documents = [(i, "rare " + "common " * (i % 3)) for i in range(3)] + [(i, "other") for i in range(3, 60)]
    items = [(1, "rare common " * 3_000)]
    result = lexical_search.search_documents(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert found_rows(result) == brute_force(documents, items)


def test_odd_and_empty_tables(spark):
    documents = odd_documents(spark)
    items = spark.createDataFrame([(1, "the lazy dog word", "x"), (None, "identifier", "x"), (3, "é", None)], "item_id long, text string, doc_id string")
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    assert found_rows(lexical_search.search_documents(documents, items)) == brute_force(rows, [(r.item_id, r.text) for r in items.collect()])
    assert lexical_search.search_documents(documents.limit(0), items).collect() == []
    assert lexical_search.search_documents(documents, items.limit(0)).collect() == []
