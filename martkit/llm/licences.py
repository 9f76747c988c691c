"""Scan documents for licence notices and licence texts.

A document's whole text, its paragraphs, lines and sentences, and runs of neighbouring paragraphs are
normalised to lower-case words and compared with licence templates by the Dice coefficient of their
sets of word pairs. The coefficient bounds how much the sizes of two similar texts can differ and how
many pairs they share at least. So a passage only meets templates of about its own size, and texts
without any of the words that every similar passage must hold are left out before their pairs are
made. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import groupby
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.licence_texts import TEMPLATES
from martkit.sources.files import read_table

MIN_SIMILARITY = 0.8
LINE_END = r"\r?\n"
#: Lines without letters and digits part paragraphs, as in comments whose lines all start with a sign.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"

#: Words that notices and licence texts hold and most other texts don't.
TELLING_WORDS = frozenset(
    """
    advised affero apache binary bsd cc cc0 commercial commons compile compiled consequential contributors copyleft
    copyright derivative disclaimed disclaimer distribute distributed distribution endorse exemplary fitness
    furnished gnu granted incidental interruption legal liability liable licence license licensed licenses
    merchantability modification modify mozilla mpl negligence neighboring procurement redistribute redistribution
    redistributions reproduction retain sell sublicense software substitute tort unencumbered waived warranties
    """.split()
)


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_distinct(
        F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    )


def size_bounds(pairs: int, similarity: float) -> tuple[float, float]:
    """The numbers of word pairs that a passage similar to a template of ``pairs`` pairs can have."""
    return pairs * similarity / (2 - similarity), pairs * (2 - similarity) / similarity


def needed_words(templates: list[list[str]], similarity: float) -> list[str]:
    """Words of which every passage that is similar to a template holds one; a template is a list of word pairs."""
    needed: set[str] = set()
    for pairs in templates:
        # A similar passage lacks fewer pairs than are covered, so it holds a covered one with its word.
        lacking = len(pairs) - ceil(size_bounds(len(pairs), similarity)[0] - 1e-9)
        words = sorted({word for pair in pairs for word in pair.split(" ")}, key=lambda w: (w not in TELLING_WORDS, -len(w), w))
        covered: set[str] = set()
        for word in words:
            if len(covered) > lacking:
                break
            covered.update(pair for pair in pairs if word in pair.split(" "))
            needed.add(word)
    return sorted(needed)


def holds_word(text: Column, words: list[str]) -> Column:
    """Whether one of the lower-case ``words`` stands in the text as a whole word."""
    sign = r"[\p{L}\p{N}]"
    # Words with the same first letter share a branch, which most places of a text then leave at once.
    branches = (f"{first}(?:{'|'.join(word[1:] for word in same)})" for first, same in groupby(sorted(words), lambda w: w[0]))
    return F.lower(text).rlike(f"(?<!{sign})(?:{'|'.join(branches)})(?!{sign})")


def passages_of(text: Column, longest_run: int) -> Column:
    """The parts of a text that can be a notice or a licence; runs have up to ``longest_run`` paragraphs."""
    paragraphs = F.split(text, PARAGRAPH_END)

    def runs(length: int) -> Column:
        return F.transform(paragraphs, lambda _, i: F.array_join(F.slice(paragraphs, i + 1, length), "\n\n"))

    ends = (PARAGRAPH_END, LINE_END, f"{LINE_END}|{SENTENCE_END}", f"{PARAGRAPH_END}|{SENTENCE_END}")
    parts = [F.split(text, end) for end in ends] + [runs(length) for length in range(2, longest_run + 1)]
    return F.array_distinct(F.concat(F.array(text), *parts))


def find_licences(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``(id, licence, similarity, passage)`` for each licence that a document states.

    ``passage`` is the text that comes closest to a template and ``similarity`` how close it comes. If
    a passage suits several licences, those with the highest similarity count. Documents without a
    licence, NULL and empty texts give no rows. Rows that repeat an identifier count as one document.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(list(enumerate(templates)), "template int, t struct<licence: string, text: string>")
    known = known.select("template", "t.licence", word_pairs(F.col("t.text")).alias("pairs"))
    sought = known.select("template", "licence", F.size("pairs").alias("template_size"), F.explode("pairs").alias("pair"))
    least, most = size_bounds(1, similarity)
    # A little wider than the bounds, so that rounding never excludes a similar passage.
    sought = sought.withColumns(
        {"least": F.col("template_size") * least - 1e-6, "most": F.col("template_size") * most + 1e-6}
    )

    template_pairs = [row.pairs for row in known.select("pairs").collect()]
    words = needed_words(template_pairs, similarity)
    longest_run = max((text.count("\n\n") + 1 for _, text in templates), default=1)
    text = F.col("text")
    passages = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(holds_word(text, words))
    passages = passages.select("id", F.explode(passages_of(text, longest_run)).alias("passage"))
    passages = passages.where(holds_word(F.col("passage"), words))
    sizes = set()
    for pairs in template_pairs:
        low, high = size_bounds(len(pairs), similarity)
        sizes.update(range(ceil(low), floor(high) + 1))
    # Filtering a list of one entry makes the pairs and tests their number in one evaluation.
    suitable = F.filter(F.array(word_pairs(F.col("passage"))), lambda pairs: F.size(pairs).isin(sorted(sizes)))
    paired = passages.select("id", "passage", F.explode(suitable).alias("pairs")).withColumn("size", F.size("pairs"))
    # The templates are an argument held in memory, so they are small enough to go to every task.
    common = (
        paired.select("id", "passage", "size", F.explode("pairs").alias("pair"))
        .join(F.broadcast(sought), "pair")
        .where(F.col("size").between(F.col("least"), F.col("most")))
        .groupBy("id", "passage", "size", "licence", "template", "template_size")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    dice = 2 * F.col("common") / (F.col("size") + F.col("template_size"))
    similar = common.withColumn("similarity", dice).where(F.col("similarity") >= similarity)
    # Notices of related licences resemble each other: only the best ones of a passage count.
    best = similar.groupBy("id", "passage").agg(
        F.max("similarity").alias("similarity"), F.collect_set(F.struct("similarity", "licence")).alias("found")
    )
    named = best.select("id", "passage", "similarity", F.explode("found").alias("one")).where("one.similarity = similarity")
    best_passage = F.max(F.struct("similarity", "passage")).alias("best")
    return named.groupBy("id", F.col("one.licence").alias("licence")).agg(best_passage).select("id", "licence", "best.*")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the passage that matches best."""
    return find_licences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
