"""Store token ids in binary files with as few bits as the vocabulary needs, and read them back.

``write_tokens`` puts the documents in the order of their identifiers, encodes them and writes one
file per range of identifiers. Each id takes the same number of bits. A file is a sequence of
packed blocks, followed by a table of its documents (an Arrow stream) and a footer:

    blocks     ``BLOCK_IDS`` ids each (the last one fewer), bit-packed, least significant bit first
    documents  Arrow stream with ``doc_id`` and ``n_tokens``, in the order of the ids
    offsets    position of each block in the file, and of the end of the last, as 64-bit integers
    footer     four 64-bit integers: ids in the file, bits per id, size of the table, number of blocks
    end        the 8 bytes ``TOKPACK1``

The offsets find the block of any id, and a block unpacks in a few numpy steps, so a reader can
start anywhere. The Parquet table ``files/ordered`` beside the files names each with the number of ids
before it. A file belongs to the data set only once it is listed there, so files that a lost or
repeated task left behind do no harm.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.wordhash import NOT_SPACE, text_blocks
from martkit.session import fresh_path
from martkit.sources.files import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
MAGIC = b"TOKPACK1"
#: Where one of the stops follows an ASCII letter, tokens end as they do at white space.
LETTERS = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
STOPS = np.isin(np.arange(256), [*b".,;:!?"])
#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` as a string of bits, eight ids in every ``bits`` bytes."""
    groups = np.zeros(-(-len(ids) // 8) * 8, dtype=np.uint64)
    groups[: len(ids)] = ids
    packed = np.zeros((len(groups) // 8, bits), dtype=np.uint8)
    for place, column in enumerate(groups.reshape(-1, 8).T):
        first, shift = divmod(place * bits, 8)
        shifted = column << np.uint64(shift)
        for byte in range(-(-(shift + bits) // 8)):
            packed[:, first + byte] |= (shifted >> np.uint64(8 * byte)).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack_ids`` stored."""
    content = np.zeros((-(-count // 8), bits), dtype=np.uint8)
    content.reshape(-1)[: len(packed)] = np.frombuffer(packed, dtype=np.uint8)
    ids = np.zeros((len(content), 8), dtype=np.uint32)
    for place in range(8):
        first, shift = divmod(place * bits, 8)
        value = np.zeros(len(content), dtype=np.uint64)
        for byte in range(-(-(shift + bits) // 8)):
            value |= content[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        ids[:, place] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:count]


class TokenWriter:
    """Write one token file piece by piece; at most one block is held in memory."""

    def __init__(self, out: BinaryIO, bits: int):
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.held, self.count, self.offsets = 0, 0, [0]

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._write(ids[start : start + BLOCK_IDS])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.out.write(packed)
        self.offsets.append(self.offsets[-1] + len(packed))
        self.count += len(ids)

    def close(self, documents: pa.Table) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        table = sink.getvalue()
        self.out.write(table)
        self.out.write(np.array(self.offsets, dtype="<i8").tobytes())
        self.out.write(struct.pack("<4q", self.count, self.bits, table.size, len(self.offsets) - 1) + MAGIC)


class TokenFile:
    """A token file opened for reading from any position."""

    def __init__(self, path: str):
        filesystem, location = file_system(path)
        self.source = filesystem.open_input_file(location)
        size = self.source.size()
        footer = self.source.read_at(40, size - 40) if size >= 40 else b""
        if footer[32:] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        self.count, self.bits, self.table_size, blocks = struct.unpack("<4q", footer[:32])
        offsets = self.source.read_at(8 * (blocks + 1), size - 40 - 8 * (blocks + 1))
        self.offsets = np.frombuffer(offsets, dtype="<i8")

    def documents(self) -> pa.Table:
        """``doc_id`` and ``n_tokens`` of the file's documents, in order."""
        return pa.ipc.open_stream(self.source.read_at(self.table_size, int(self.offsets[-1]))).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start:stop`` of the file; only their blocks are read."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        blocks = []
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            first, last = int(self.offsets[block]), int(self.offsets[block + 1])
            held = min(BLOCK_IDS, self.count - block * BLOCK_IDS)
            blocks.append(unpack_ids(self.source.read_at(last - first, first), self.bits, held))
        skipped = start // BLOCK_IDS * BLOCK_IDS
        return np.concatenate(blocks)[start - skipped : stop - skipped]

    def close(self) -> None:
        self.source.close()


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return LocalFileSystem(), path


class WordTokenizer:
    """Encode texts with a tokenizer that treats white space as a mere separator.

    Such a tokenizer encodes the words between white space, and the stops that follow a word,
    independently of each other, so every distinct one is encoded once and remembered. Each text's ids are followed by ``end_id``.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        # The ids of all known words one after the other, behind the end id.
        self.ids, self.ends = np.array([self.end_id], dtype=np.uint32), np.ones(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        encoded = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in encoded])
        fresh = np.fromiter((i for ids in encoded for i in ids), dtype=np.uint32)
        self.ids, self.ends = np.concatenate([self.ids, fresh]), np.concatenate([self.ends, ends])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, lengths)`` for blocks of texts."""
        for _, content, offsets in text_blocks(texts):
            inside = NOT_SPACE[content]
            first = inside.copy()
            first[1:] &= ~inside[:-1] | (LETTERS[content[:-1]] & STOPS[content[1:]])
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            first[heads] = inside[heads]
            places = np.flatnonzero(first)
            # Without the white space, each word reaches to the start of the next.
            starts = np.append((np.cumsum(inside) - inside)[places], np.count_nonzero(inside))
            buffers = [None, pa.py_buffer(starts), pa.py_buffer(content[inside])]
            words = pa.Array.from_buffers(pa.large_string(), len(places), buffers).dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.places) + len(distinct) > REMEMBERED_WORDS:
                self.forget()
            known = list(map(self.places.get, distinct))
            if None in known:
                self.learn([word for word, place in zip(distinct, known) if place is None])
                known = list(map(self.places.get, distinct))
            known = np.array(known, dtype=np.int64)[words.indices.to_numpy()]
            last = np.searchsorted(places, offsets[1:])
            starts = np.insert(self.ends[known], last, 0)
            sizes = np.insert(self.ends[known + 1] - self.ends[known], last, 1)
            until = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(until[-1]) + np.repeat(starts - until[:-1], sizes)]
            yield ids, np.diff(until[np.concatenate([[0], last + np.arange(1, len(last) + 1)])])


@lru_cache(maxsize=2)
def load_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer per Python worker and file, so that its words are remembered from task to task."""
    return WordTokenizer(path, end_id)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all documents to the folder ``path``, in ascending order of their identifiers.

    A NULL or empty text has the end id alone. Documents without an identifier come first; those
    that share one are in the order of a hash of their texts. By default the tokenizer is
    ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names. The folder must be one that all
    executors can write to.
    """
    vocabulary = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    # A partition number orders the files, because the ranges ascend.
    numbered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, writer, tables, part = load_tokenizer(vocabulary, end_id), None, [], 0
        filesystem, folder = file_system(path)
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                part = batch.column(2)[0].as_py()
                filesystem.create_dir(folder, recursive=True)
                writer = TokenWriter(filesystem.open_output_stream(f"{folder}/{name}"), tokenizer.bits)
            lengths = [np.zeros(0, dtype=np.int64)]
            for ids, sizes in tokenizer.encode(batch.column(1)):
                writer.add(ids)
                lengths.append(sizes)
            tables.append(pa.table({"doc_id": batch.column(0), "n_tokens": np.concatenate(lengths)}))
        if writer is not None:
            with writer.out:
                writer.close(pa.concat_tables(tables))
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "ids": writer.count}])

    listed = f"{path.rstrip('/')}/files"
    numbered.mapInArrow(write, "part bigint, file string, ids bigint").write.parquet(f"{listed}/written")
    # One row per file: few enough for a single running sum.
    written = documents.sparkSession.read.parquet(f"{listed}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("ids").over(before), F.lit(0))
    written.select("file", start.alias("start"), "ids").write.parquet(f"{listed}/ordered")


def read_documents(
    spark: SparkSession, path: str, columns: str, summarise: Callable[[np.ndarray], tuple], id_type: str = "bigint"
) -> DataFrame:
    """``(doc_id, start, n_tokens, *columns)`` for each document of a folder that ``write_tokens`` wrote.

    ``start`` counts the ids of all documents before it. ``columns`` declares what ``summarise``
    returns for a document's ids. Files are read in parallel, and one document's ids at a time.
    """
    names = ["doc_id", "start", "n_tokens", *(part.split()[0] for part in columns.split(","))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = TokenFile(f"{path.rstrip('/')}/{row['file']}")
                for part in stored.documents().to_batches(max_chunksize=10_000):
                    yield from _summaries(stored, part, row)
                stored.close()

    def _summaries(stored: TokenFile, part: pa.RecordBatch, row: dict) -> Iterator[pa.RecordBatch]:
        sizes = part.column(1).to_numpy()
        ends = row.setdefault("read", 0) + np.cumsum(sizes)
        row["read"] = int(ends[-1])
        starts, found, first = ends - sizes, [], 0
        while first < len(sizes):
            # Short documents share a read of about one block.
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_IDS, "right")))
            ids = stored.ids(int(starts[first]), int(ends[last - 1]))
            cuts = (ends[first:last] - starts[first]).tolist()
            found += [summarise(ids[a:b]) for a, b in zip([0, *cuts[:-1]], cuts)]
            first = last
        summaries = [pa.array(column) for column in zip(*found)]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(starts + row["start"]), part.column(1), *summaries], names)

    files = spark.read.parquet(f"{path.rstrip('/')}/files/ordered")
    count = max(1, files.count())
    # About one file for each task.
    return files.repartitionByRange(count, "start").mapInArrow(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, {columns}"
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files, and report from these each document's position, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    path = fresh_path(spark, "tokens")
    write_tokens(documents, path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return read_documents(
        spark, path, "ids_crc32 bigint", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), kind
    )
