"""Collocations against a plain count of all phrases in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martkit.llm import phrases
from tests.llm.odd import odd_documents


def brute_force(rows, max_words=3, min_count=10, percent=50, top=2000) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for longer, f in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    part = longer[i : i + size]
                    inside[part] = max(inside[part], f)
        rated = []
        for phrase, a in candidates.items():
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if 100 * inside[phrase] < percent * a:
                rated.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], start=1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return expected


def made_up_rows(count: int) -> list[tuple[str | None, str | None]]:
    source = random.Random(3)
    words = ["New", "new", "york", "of", "the", "É", "漢字", "x-y", "a", "b"] + [f"w{i}" for i in range(30)]
    fixed = ["new york city", "out of the blue", "ad hoc"]
    rows = []
    for _ in range(count):
        parts = [source.choice([*source.choices(words, weights=range(len(words), 0, -1), k=3), *fixed]) for _ in range(12)]
        text = "".join(part + source.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for part in parts)
        rows.append((text, source.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (" \n.", "fr"), ("alone", "fr"), ("en de", "de"), ("en de", "en")]


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "FILTER_ENTRIES", 500)
    monkeypatch.setattr(phrases, "PENDING_WORDS", 100)
    rows = made_up_rows(400)
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = phrases.collocations(documents, max_words=max_words, top=70)
    assert {tuple(row) for row in found.collect()} == brute_force(rows, max_words, top=70)


def test_filters_give_back_what_they_hold():
    source = np.random.default_rng(1)
    ids = [source.integers(0, 2**64, 3000, dtype=np.uint64) for _ in range(3)]
    ids = [np.concatenate([column, column[:1000]]) for column in ids]
    columns, counts = phrases.tally([phrases.mixed_first(ids), *ids[1:]], np.ones(4000, dtype=np.int64) * 200)
    assert len(counts) == 3000 and counts.max() == 400
    for bucket in range(4):
        held = columns[0] >> np.uint64(62) == bucket
        stored = phrases.pack_filter([c[held] for c in columns], counts[held], bucket, 2)
        restored, again = phrases.unpack_filter(stored, bucket, 2, 3)
        assert all((a == b[held]).all() for a, b in zip(restored, columns)) and (again == counts[held]).all()
    firsts = phrases.plain_first(columns[0], columns[1:])
    assert set(zip(firsts, *columns[1:])) == set(zip(*ids))


def test_tally_keeps_phrases_apart_that_share_their_first_column():
    first = np.array([5, 5, 5, 5], dtype=np.uint64)
    columns, counts = phrases.tally([first, np.array([1, 2, 1, 2], dtype=np.uint64)], np.ones(4, dtype=np.int64))
    assert columns[1].tolist() == [1, 2] and counts.tolist() == [2, 2]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 10**13 + 7, 10**14 + 1, 3 * 10**13
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(phrases.cut_score(row.a, row.l, row.r)).first()[0] == 10**6 * a * a // (left * right)


def test_odd_and_empty_tables(spark):
    documents = odd_documents(spark)
    found = phrases.collocations(documents, min_count=2)
    rows = [(row.text, row.lang) for row in documents.collect()]
    assert {tuple(row) for row in found.collect()} == brute_force(rows, min_count=2)
    assert phrases.collocations(documents.limit(0)).collect() == []
