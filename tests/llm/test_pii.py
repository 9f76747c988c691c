"""Personal data: strict patterns against plain regular expressions, and added spans. All data here is made up."""

from __future__ import annotations

import random
import re

from martkit.llm import pii
from tests.llm.odd import odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        odd, even = digits[::-1][::2], digits[::-1][1::2]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns():
    source = random.Random(1)
    parts = ["a.b", "@", "x-1.com", ".", "1.2.3.4", "255", "4539 1488 0343 6467", "+1 (499) 555-6503", " ", "é", "-", "300.1.1.1", "0"]
    for _ in range(4000):
        text = "".join(source.choices(parts, k=source.randrange(1, 9)))
        expected = [
            (m.start(), i, kind, m.end())
            for i, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if holds(kind, m[0])
        ]
        assert pii.base_spans(text) == [(kind, start, end) for start, _, kind, end in sorted(expected)], text


def test_long_runs_take_linear_time():
    assert pii.base_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_votes_add_spans_that_the_strict_patterns_miss(spark):
    rows = [(i, f"Please call {200 + i} 555-01{i % 90 + 10} or mail joe{i}@mail.example.com from +1 (499) 555-65{i % 90 + 10}") for i in range(150)]
    rows += [(1000 + i, f"see order {200 + i}-555-01{i % 90 + 10}/x") for i in range(100)]
    found = {r.id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([(s.kind, s.base) for s in found[i]] == [("phone", False), ("email", True), ("phone", True)] for i in range(150))
    assert not any(found[1000 + i] for i in range(100))


def test_odd_rows_and_empty_table(spark):
    documents = odd_documents(spark)
    found = pii.find_personal_data(documents).collect()
    assert len(found) == documents.count() and not any(r.spans for r in found)
    assert pii.find_personal_data(documents.limit(0)).count() == 0
