"""Winnowing against a comparison of all windows."""

from __future__ import annotations

import random
import re

from martkit.llm import decontamination
from tests.llm.odd import odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    found, hit, names = words(text), set(), set()
    for name, item in items:
        wanted = words(item)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(found), len(hit), sorted(names)


def test_hits_equal_brute_force(spark):
    source = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "x-y", "3,4"]
    items = [(i, " ".join(source.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 7, 12, 13, 14, 30, 60])]
    items += [(10, None), (11, ""), (12, "..."), (13, items[6][1])]
    rows = []
    for i in range(150):
        parts = [" ".join(source.choices(vocabulary, k=source.randrange(0, 20)))]
        item = words(source.choice(items)[1])
        cut = source.randrange(0, len(item) + 1)
        parts += [" ".join(item[cut : cut + source.randrange(5, 40)]).upper(), " ".join(source.choices(vocabulary, k=9))]
        rows.append((i, "\n".join(parts)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.row.text, items)
    assert any(row["items"] for row in found)


def test_odd_rows_and_empty_tables(spark):
    documents = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "quick brown fox"), (None, "lazy dog")], "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert len(found) == documents.count()
    assert sorted(r.row.doc_id for r in found if r.n_hit) == [1, 2, 2]
    assert decontamination.find_contamination(documents.limit(0), benchmark).count() == 0
    untouched = decontamination.find_contamination(documents, benchmark.limit(0))
    assert untouched.where("n_hit > 0").count() == 0 and untouched.count() == documents.count()
