"""Documents with everything that can be odd about a table. All texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Extra columns carry names that operators use for their own results.
SCHEMA = (
    "doc_id long, text string, lang string, kept string, row string, id string, score string, "
    "digest string, n_words string, component_id string, tokens string"
)
LONG_TEXT = " ".join(f"word{i} and" for i in range(20_000))


def odd_documents(spark: SparkSession) -> DataFrame:
    texts = [
        (1, "the quick brown fox jumps over the lazy dog near the old mill"),
        (2, "the quick  brown fox\njumps over the lazy dog near the old mill"),
        (2, "the quick  brown fox\njumps over the lazy dog near the old mill"),
        (3, None),
        (4, ""),
        (5, " \t\n"),
        (None, "a text without an identifier"),
        (None, None),
        (6, LONG_TEXT),
        (7, LONG_TEXT + " end"),
        (8, "word"),
        (9, "é漢字😀 ▁ mixed signs"),
    ]
    return spark.createDataFrame([(*row, None, *["x"] * 8) for row in texts], SCHEMA).repartition(4)
