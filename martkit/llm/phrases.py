"""Mine collocations: word sequences that occur together far more often than their parts would suggest.

Every word of a language gets a 64-bit id, drawn by hashing and checked to be its own. A phrase is
the sequence of its words' ids. Tasks count phrases in quotient filters: an invertible mixing step
spreads the first id over all bits, its leading bits (the quotient) are kept as positions in a bit
string, and everything else (the remainder) is stored in full. So a filter is a sorted table that
loses nothing, and filters of one range of quotients merge by sorting them together.

A phrase is counted only if the two phrases it consists of, without its last and without its first
word, may be frequent themselves. Bit tables of fixed size tell that; what they let through in
error is counted and then found to be rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.wordhash import hash_words, mixed, text_blocks
from martkit.session import cut_lineage
from martkit.sources.files import read_table

#: Bytes that end a piece of text, and bytes inside words.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
WORD_BYTES = ~(BREAKS | np.isin(np.arange(256), [32, 9]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Phrases that a task counts in one filter, and the most that one merging group should receive.
FILTER_ENTRIES = 1 << 20
#: Bits of the tables that tell which phrases may be frequent, and of the parts they are built in.
TABLE_BITS, PART_BITS = 26, 19
#: Different words that a task holds before it passes their counts on.
PENDING_WORDS = 250_000
ID_KEYS = ("collocation-ids0", "collocation-ids1", "collocation-ids2", "collocation-ids3")


class WordBlock(NamedTuple):
    """The words of a block of texts: the distinct ones, and each occurrence's word, id, piece and text."""

    words: pa.Array
    codes: np.ndarray
    ids: np.ndarray
    pieces: np.ndarray
    rows: np.ndarray


def _hashes(values: pa.Array, key: str) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), hash_key=key, categorize=False)


def word_blocks(texts: pa.Array, languages: pa.Array, key: str) -> Iterator[WordBlock]:
    """Cut texts into lower-cased (A-Z) words with ids that depend on the language."""
    coded = languages.dictionary_encode()
    # Mixed, so that a word that is also a language's name stays apart from that language's words.
    language_ids = mixed(_hashes(coded.dictionary, key))[coded.indices.to_numpy()]
    for first, content, offsets in text_blocks(texts):
        content = LOWER[content]
        found = hash_words(content, offsets, WORD_BYTES)
        if not len(found.starts):
            continue
        ends = np.concatenate([[0], np.cumsum(found.stops - found.starts)])
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(content[WORD_BYTES[content]])]
        words = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, buffers).dictionary_encode()
        codes, inner = words.indices.to_numpy(), np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
        ids = mixed(_hashes(words.dictionary, key)[codes] + language_ids[first + inner])
        pieces = np.cumsum(BREAKS[content])[found.starts] + inner
        yield WordBlock(words.dictionary, codes, ids, pieces, first + inner)


def count_words(documents: DataFrame, key: str) -> DataFrame:
    """``(lang, word, w1, f)``: how often each word occurs in each language, ``w1`` being its id."""
    names = ["lang", "word", "w1", "f"]

    def summed(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(names[:3], use_threads=False).aggregate([("f", "sum")])
        return grouped.rename_columns(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            names_of_rows = languages.indices.to_numpy()
            for block in word_blocks(batch.column(0), batch.column(1), key):
                pair = names_of_rows[block.rows].astype(np.int64) * len(block.words) + block.codes
                pairs, at, counts = np.unique(pair, return_index=True, return_counts=True)
                columns = [
                    languages.dictionary.take(pa.array(pairs // len(block.words))),
                    block.words.take(pa.array(pairs % len(block.words))).cast(pa.string()),
                    pa.array(block.ids[at].view(np.int64)),
                    pa.array(counts),
                ]
                pending.append(pa.table(columns, names))
                size += len(pairs)
                if size > PENDING_WORDS:
                    pending = [summed(pending)]
                    size = len(pending[0])
                    if size > PENDING_WORDS // 2:
                        yield from pending.pop().to_batches()
                        size = 0
        if pending:
            yield from summed(pending).to_batches()

    counted = documents.mapInArrow(count, "lang string, word string, w1 bigint, f bigint")
    return counted.groupBy("lang", "word", "w1").agg(F.sum("f").alias("f"))


def mixed_first(ids: list[np.ndarray]) -> np.ndarray:
    """The first id of each phrase, changed by all others so that it spreads over all bits; ``plain_first`` undoes it."""
    return ids[0] ^ _folded(ids[1:]) if len(ids) > 1 else ids[0]


def plain_first(first: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
    return first ^ _folded(rest)


def _folded(ids: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda total, column: mixed(total * np.uint64(3) + column), ids, np.uint64(len(ids)))


def tally(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort entries by their columns and add up the counts of equal ones."""
    if not len(counts):
        return columns, counts
    order = np.argsort(columns[0])
    ordered = [column[order] for column in columns]
    same = ordered[0][1:] == ordered[0][:-1]
    if any((same & (column[1:] != column[:-1])).any() for column in ordered[1:]):
        order = np.lexsort(columns[::-1])  # different phrases share their first column
        ordered = [column[order] for column in columns]
    fresh = np.ones(len(counts), dtype=bool)
    fresh[1:] = np.any([column[1:] != column[:-1] for column in ordered], axis=0)
    starts = np.flatnonzero(fresh)
    return [column[starts] for column in ordered], np.add.reduceat(counts[order], starts)


def quotient_bits(bucket_bits: int) -> int:
    """How many leading bits of a mixed phrase a filter keeps as positions: whole bytes, beyond those of its bucket."""
    return 8 * (bucket_bits // 8 + 1)


def pack_filter(columns: list[np.ndarray], counts: np.ndarray, bucket: int, bucket_bits: int) -> dict[str, bytes]:
    """Store sorted entries whose first column starts with the bits of ``bucket``.

    ``quotients`` holds a 1 for every entry and a 0 after the entries of every quotient.
    """
    leading = quotient_bits(bucket_bits)
    span = leading - bucket_bits
    quotients = (columns[0] >> np.uint64(64 - leading)).astype(np.int64) - (bucket << span)
    marks = np.zeros(len(counts) + (1 << span), dtype=np.uint8)
    marks[quotients + np.arange(len(counts))] = 1
    remainder = columns[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (64 - leading) // 8]
    width = np.min_scalar_type(counts.max())
    return {
        "quotients": np.packbits(marks).tobytes(),
        "remainders": remainder.tobytes(),
        "others": b"".join(column.tobytes() for column in columns[1:]),
        "counts": counts.astype(width).tobytes(),
    }


def unpack_filter(stored: dict[str, bytes], bucket: int, bucket_bits: int, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns and counts that ``pack_filter`` stored; phrases have ``size`` words."""
    leading = quotient_bits(bucket_bits)
    places = np.flatnonzero(np.unpackbits(np.frombuffer(stored["quotients"], dtype=np.uint8)))
    quotients = places - np.arange(len(places)) + (bucket << (leading - bucket_bits))
    first = np.zeros((len(places), 8), dtype=np.uint8)
    kept = (64 - leading) // 8
    first[:, :kept] = np.frombuffer(stored["remainders"], dtype=np.uint8).reshape(-1, kept)
    columns = [first.reshape(-1).view("<u8") | quotients.astype(np.uint64) << np.uint64(64 - leading)]
    columns += list(np.frombuffer(stored["others"], dtype=np.uint64).reshape(size - 1, len(places)))
    counts = np.frombuffer(stored["counts"], dtype=f"u{len(stored['counts']) // len(places)}").astype(np.int64)
    return columns, counts


def _is_set(table: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    slots = firsts >> np.uint64(64 - TABLE_BITS)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """One bit for each leading part of a mixed phrase: set if a phrase of the table has that part."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns]
            found = np.unique(mixed_first(ids) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found >> PART_BITS), pa.array(found)], ["part", "slot"])

    def build(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, dtype=np.uint8)
        bits[group.column("slot").to_numpy() & ((1 << PART_BITS) - 1)] = 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"part": group.column("part")[:1], "bits": pa.array([packed], pa.binary())})

    found = phrases.select(*(f"w{i}" for i in range(1, size + 1))).mapInArrow(slots, "part bigint, slot bigint")
    parts = found.distinct().groupBy("part").applyInArrow(build, "part bigint, bits binary").collect()
    table = np.zeros((1 << (TABLE_BITS - PART_BITS), (1 << PART_BITS) // 8), dtype=np.uint8)
    for row in parts:
        table[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.reshape(-1)


def count_phrases(documents: DataFrame, size: int, table: np.ndarray, key: str, min_count: int, bucket_bits: int) -> DataFrame:
    """``(w1, .., w<size>, f)`` for each phrase of ``size`` words that occurs ``min_count`` times or more.

    ``table`` is the ``bit_table`` of the frequent phrases that are one word shorter.
    """
    stored = ["quotients", "remainders", "others", "counts"]

    def phrases(block: WordBlock) -> list[np.ndarray]:
        places = len(block.ids) - size + 1
        if places <= 0:
            return [block.ids[:0]] * size
        shorter = mixed_first([block.ids[i : len(block.ids) - size + 2 + i] for i in range(size - 1)])
        frequent = _is_set(table, shorter)
        starts = np.flatnonzero(frequent[:-1] & frequent[1:] & (block.pieces[:places] == block.pieces[size - 1 :]))
        return [block.ids[starts + i] for i in range(size)]

    def filters(pending: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        ids = [np.concatenate(column) for column in zip(*pending)]
        pending.clear()
        if not len(ids[0]):
            return
        columns, counts = tally([mixed_first(ids), *ids[1:]], np.ones(len(ids[0]), dtype=np.int64))
        buckets = (columns[0] >> np.uint64(64 - bucket_bits)).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]])
        rows = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            bucket = int(buckets[a])
            rows.append({"bucket": bucket, **pack_filter([column[a:b] for column in columns], counts[a:b], bucket, bucket_bits)})
        yield from pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in stored)])).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, entries = [], 0
        for batch in batches:
            for block in word_blocks(batch.column(0), batch.column(1), key):
                pending.append(phrases(block))
                entries += len(pending[-1][0])
                if entries > FILTER_ENTRIES:
                    yield from filters(pending)
                    entries = 0
        if pending:
            yield from filters(pending)

    def merge(group: pa.Table) -> pa.Table:
        parts = [unpack_filter(row, row["bucket"], bucket_bits, size) for row in group.to_pylist()]
        columns = [np.concatenate(column) for column in zip(*(columns for columns, _ in parts))]
        columns, counts = tally(columns, np.concatenate([counts for _, counts in parts]))
        kept = counts >= min_count
        first, *rest = (column[kept] for column in columns)
        ids = [plain_first(first, rest), *rest]
        return pa.table([pa.array(column.view(np.int64)) for column in ids] + [pa.array(counts[kept])], [*names, "f"])

    names = [f"w{i}" for i in range(1, size + 1)]
    packed = documents.mapInArrow(count, "bucket bigint, " + ", ".join(f"{name} binary" for name in stored))
    return packed.groupBy("bucket").applyInArrow(merge, ", ".join(f"{name} bigint" for name in [*names, "f"]))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * whole ** 2 / (left * right))`` in exact arithmetic, for counts below 10 ** 15."""
    a, l, r = (column.cast("decimal(15,0)") for column in (whole, left, right))
    squared = F.lit(1_000_000).cast("decimal(7,0)") * a * a
    return F.call_function("div", squared, l * r)


def _rated(levels: dict[int, DataFrame], size: int) -> DataFrame:
    """The phrases of ``size`` words with language, text, and the parts and score of their lowest-scoring cut."""
    rated, cuts = levels[size].withColumnRenamed("f", "a"), []
    for i in range(1, size + 1):
        own = levels[1].select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}_{i}"), "lang")
        rated = rated.join(own if i == 1 else own.drop("lang"), f"w{i}")
    for part in range(2, size):
        for start in {1, size - part + 1}:
            names = [f"w{i}" for i in range(start, start + part)]
            counts = levels[part].toDF(*names, f"f{start}_{start + part - 1}")
            rated = rated.join(counts, names)
    for k in range(1, size):
        left, right = F.col(f"f1_{k}"), F.col(f"f{k + 1}_{size}")
        cuts.append(F.struct(cut_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    lowest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    words = F.concat_ws(" ", *(F.col(f"word{i}") for i in range(1, size + 1)))
    ids = [f"w{i}" for i in range(1, size + 1)]
    return rated.select("lang", words.alias("phrase"), "a", lowest.alias("cut"), *ids)


def _without_contained(phrases: DataFrame, longer: DataFrame, size: int, percent: int) -> DataFrame:
    """Leave out phrases of which at least ``percent`` per cent lie in one phrase that is a word longer."""
    names = [f"w{i}" for i in range(1, size + 1)]
    ends = [longer.select(*(F.col(f"w{i + shift}").alias(f"w{i}") for i in range(1, size + 1)), "f") for shift in (0, 1)]
    around = ends[0].unionByName(ends[1]).groupBy(*names).agg(F.max("f").alias("longer"))
    inside = F.coalesce(F.col("longer") * 100 >= F.col("a") * percent, F.lit(False))
    return phrases.join(around, names, "left").where(~inside).drop("longer")


def collocations(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of 2 to ``max_words`` words of each language.

    Only A-Z is lower-cased. Words end at spaces and tabs, and no phrase reaches across ``.,;:!?``
    or a line end. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its lowest-scoring cut,
    and ``n`` all words of the language. The score is ``floor(1000000 * a * a / (l * r))``; ties go
    to the more frequent phrase, then to the one whose text comes first. Phrases that occur less
    than ``min_count`` times are left out, and so are those of which ``contained_percent`` per cent
    or more lie in one longer phrase. A NULL text has no words, a NULL language is ``und``, and every
    copy of a repeated row counts. Without frequent phrases the result is empty.
    """
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = documents.select(F.col(text_col).alias("text"), language.alias("lang"))
    for key in ID_KEYS:
        vocabulary = cut_lineage(count_words(rows, key))
        if vocabulary.groupBy("w1").count().where("count > 1").isEmpty():
            break
    else:
        raise ValueError("no hash key gives every word an id of its own")
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    words = vocabulary.agg(F.sum("f")).first()[0] or 0
    groups = max(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), words // FILTER_ENTRIES)
    bucket_bits = groups.bit_length()
    levels = {1: vocabulary.where(F.col("f") >= min_count)}
    for size in range(2, max_words + 1):
        table = bit_table(levels[size - 1], size - 1)
        levels[size] = cut_lineage(count_phrases(rows, size, table, key, min_count, bucket_bits))
    rated = []
    for size in range(2, max_words + 1):
        phrases = _rated(levels, size)
        if size < max_words:
            phrases = _without_contained(phrases, levels[size + 1], size, contained_percent)
        rated.append(phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.unionByName, rated).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
