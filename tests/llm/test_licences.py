"""Licence notices in made-up documents."""

from __future__ import annotations

import textwrap

from martkit.llm import licences
from tests.llm.odd import odd_documents


def test_notices_and_texts_are_found(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and len(text) > 200)
    rows = [
        (1, "Some text.\nLicensed under CC BY-NC 4.0.\nMore text."),
        (2, "Some text. LICENSED under the apache license version 2.0! More text."),
        (3, mit.replace(" ", "\n ", 40)),
        (4, "This text was licensed to nobody, under the rain."),
        (5, "Released under the MIT License.\nLicensed under CC BY 4.0."),
        (6, mit.replace("Software", "Program", 2)),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {(r.id, r.licence) for r in found}
    assert names == {(1, "CC-BY-NC-4.0"), (2, "Apache-2.0"), (3, "MIT"), (5, "MIT"), (5, "CC-BY-4.0"), (6, "MIT")}
    assert {r.id: r.similarity for r in found if r.id in (1, 3)} == {1: 1.0, 3: 1.0}


def test_size_bounds_never_exclude_a_similar_passage():
    for size in range(1, 60):
        low, high = licences.size_bounds(size, 0.8)
        similar = [n for n in range(1, 200) if 2 * min(n, size) / (n + size) >= 0.8]
        assert all(low - 1e-9 <= n <= high + 1e-9 for n in similar)


def test_odd_rows_and_empty_table(spark):
    assert licences.find_licences(odd_documents(spark)).count() == 0
    assert licences.find_licences(odd_documents(spark).limit(0)).count() == 0


def test_wrapped_licence_inside_a_longer_document(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and len(text) > 200)
    grant, notice = mit.split(" The above copyright notice ")
    # The files are made up; the licence texts in them have their usual wording.
    parts = ["A tool.", "Copyright (c) 2020 Somebody", grant, f"The above copyright notice {notice}", "More on the tool. " * 40]
    wrapped = ["\n".join(textwrap.wrap(part, 70)) for part in parts]
    sentence = "The tool is small. It is here for all. This work is licensed under the GNU\nGeneral Public License, version 3. It works."
    rows = [(1, "\n\n".join(wrapped)), (2, "\r\n\r\n".join(wrapped)), (3, "\n#\n".join(wrapped).replace("\n", "\n# ")), (4, sentence)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.licence) for r in found} == {(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, "GPL-3.0-only")}
    assert all(r.similarity == 1 for r in found)


def test_every_similar_passage_holds_a_needed_word():
    pairs = [f"w{i} w{i + 1}" for i in range(30)]
    words = licences.needed_words([pairs], 0.8)
    without = [pair for pair in pairs if not set(pair.split()) & set(words)]
    assert 2 * len(without) / (len(without) + len(pairs)) < 0.8


def test_standard_texts_and_file_headers(spark):
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public"
        " License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any"
        " later version.\n#\n# This program is distributed in the hope that it will be useful.\n\nimport os\n"
    )
    bsd = {name: text for name, text in licences.TEMPLATES if name.startswith("BSD") and "\n\n" in text}
    isc = (
        "Copyright 2020 Somebody\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or"
        " without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all"
        " copies.\n\nTHE SOFTWARE IS PROVIDED AS IS."
    )
    texts = {
        "GPL-2.0-or-later": gpl.format(2),
        "GPL-3.0-or-later": gpl.format(3),
        "ISC": isc,
        "Unlicense": "A tool.\n\nThis is free and unencumbered software released into the\npublic domain.\n\nMore.",
        "Apache-2.0": "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS",
        "BSD-2-Clause": f"A tool.\n\n{bsd['BSD-2-Clause']}\n\n" + "More on the tool. " * 40,
        "BSD-3-Clause": f"A tool.\n\n{bsd['BSD-3-Clause']}\n\n" + "More on the tool. " * 40,
    }
    found = licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.id, r.licence) for r in found) == sorted((name, name) for name in texts)
