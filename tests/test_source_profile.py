"""Column profiles of delivered files."""

from __future__ import annotations

import pytest

from martkit.plans import source_profile


def test_profile_counts(spark):
    # Values made up to hold what delimited files find hard to carry.
    values = ['a "b"', 'a "b"', "\\N", " x", "x", "é;,\\", "two\nlines", "", None]
    rows = spark.createDataFrame([(v, None) for v in values], "v string, none int")
    found = source_profile.build_source_profile({"s": rows, "empty": rows.limit(0)}).orderBy("source", "column_name").collect()
    assert [tuple(r) for r in found] == [
        ("empty", "none", 0, 0, 0, 0),
        ("empty", "v", 0, 0, 0, 0),
        ("s", "none", 9, 9, 0, 0),
        ("s", "v", 9, 2, 6, 2),
    ]


def test_files_profile_like_tables(spark, scratch_dir):
    # Values made up to hold what delimited files find hard to carry.
    texts = ['a "b"', "\\N", " x ", "x", "é;,\\", "two\nlines", 'q"', "\\", "#1", "", None]
    tables = {}
    for spec in source_profile.delivered_sources(scratch_dir):
        row = "(id int, a string, b string)" if spec.schema is None else None
        columns = "id string, a string, b string" if row else source_profile.AIRLINE_SCHEMA
        width = 3 if row else len(source_profile.AIRLINE_SCHEMA)
        rows = [((str(i) if row else i), *[texts[(i + k) % len(texts)] for k in range(width - 1)]) for i in range(len(texts))]
        tables[spec.name] = spark.createDataFrame(rows, columns)
        options = {name: value for name, value in spec.options.items() if name != "multiLine"}
        tables[spec.name].write.format(spec.format).options(**options).save(spec.path)
    expected = source_profile.build_source_profile(tables)
    found = source_profile.arrivals_sources_profile(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_missing_source(spark, scratch_dir):
    with pytest.raises(ValueError, match="border_arrivals"):
        source_profile.arrivals_sources_profile(spark, scratch_dir)
