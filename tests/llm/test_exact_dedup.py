"""Exact deduplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from martkit.llm import exact_dedup
from tests.llm.odd import odd_documents


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[plain(row.text)].append(row.doc_id)
    return groups


def test_marks_agree_with_plain_grouping(spark):
    documents = odd_documents(spark)
    groups = expected_groups(documents.collect())
    marked = exact_dedup.mark_duplicates(documents).collect()
    assert len(marked) == documents.count()
    for row in marked:
        ids = groups[plain(row.row.text)]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
        assert row.text_sha256 == hashlib.sha256(plain(row.row.text).encode()).hexdigest()
    assert sum(row.kept for row in marked) == len(groups)


def test_drop_keeps_columns_and_one_row_per_text(spark):
    documents = odd_documents(spark)
    kept = exact_dedup.drop_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted(expected_groups(documents.collect()))


def test_a_text_with_very_many_copies_is_split_and_still_one_group(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MIN_RUN_ROWS", 10)
    rows = [(i, "the same text") for i in range(500, 3000)] + [(i, f"text {i}") for i in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marked = exact_dedup.mark_duplicates(documents).where("group_size > 1")
    assert {(r.keep_id, r.group_size) for r in marked.collect()} == {(500, 2500)}
    assert [r.row.doc_id for r in marked.where("kept").collect()] == [500]


def test_empty_table(spark):
    assert exact_dedup.mark_duplicates(odd_documents(spark).limit(0)).count() == 0
