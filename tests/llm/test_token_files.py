"""Token files give back what the tokenizers library encodes."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martkit.llm import token_files
from tests.llm.odd import odd_documents


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def library_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    source = np.random.default_rng(bits)
    for count in (0, 1, 7, 8, 9, 1000):
        ids = source.integers(0, 2**bits, count, dtype=np.uint64)
        packed = token_files.pack_ids(ids, bits)
        assert len(packed) == -(-count * bits // 8)
        assert (token_files.unpack_ids(packed, bits, count) == ids).all()


def test_words_encode_as_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 500)
    source = random.Random(2)
    texts = ["End. a.b,c;'d x…. e,.́", "", None, " ", "It's one text", "a ́b é 하 ᅡ", "<|endoftext|> <|ENDOFTEXT|>x", "ΑΣ ΑΣ"]
    for letters in ("ab.,:;!?…'́ ", "ab AB.,'s 12\n\t", "éÉ漢 😀́e", "the and <|>endoftext "):
        texts += ["".join(source.choices(letters, k=source.randrange(1, 80))) for _ in range(300)]
    blocks = list(token_files.WordTokenizer(tokenizer_path(), 1).encode(pa.array(texts)))
    ids = np.concatenate([ids for ids, _ in blocks])
    cuts = np.cumsum(np.concatenate([sizes for _, sizes in blocks]))
    assert [part.tolist() for part in np.split(ids, cuts)[:-1]] == library_ids(texts)


def test_reads_start_anywhere(scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    ids = np.random.default_rng(1).integers(0, 5000, 1000, dtype=np.uint32)
    path = os.path.join(scratch_dir, "one.tokens")
    with open(path, "wb") as out:
        writer = token_files.TokenWriter(out, 13)
        for part in np.split(ids, [3, 3, 300, 999]):
            writer.add(part)
        writer.close(pa.table({"doc_id": [5], "n_tokens": [1000]}))
    stored = token_files.TokenFile(path)
    for start, stop in [(0, 1000), (0, 0), (63, 65), (64, 128), (999, 2000), (500, 501)]:
        assert (stored.ids(start, stop) == ids[start:stop]).all()
    assert stored.documents().to_pylist() == [{"doc_id": 5, "n_tokens": 1000}]


def test_a_file_cut_short_is_refused(scratch_dir):
    path = os.path.join(scratch_dir, "short.tokens")
    content = io.BytesIO()
    token_files.TokenWriter(content, 16).close(pa.table({"doc_id": [1], "n_tokens": [0]}))
    with open(path, "wb") as out:
        out.write(content.getvalue()[:-1])
    with pytest.raises(ValueError, match="not a whole token file"):
        token_files.TokenFile(path)


def test_documents_come_back_in_order(spark, scratch_dir, monkeypatch):
    documents = odd_documents(spark)
    token_files.write_tokens(documents, f"{scratch_dir}/tokens")
    found = token_files.read_documents(
        spark, f"{scratch_dir}/tokens", "crc bigint, ids array<bigint>", lambda ids: (zlib.crc32(ids.tobytes()), ids.tolist())
    ).collect()
    rows = documents.collect()
    expected = sorted((row.doc_id or 0, ids) for row, ids in zip(rows, library_ids(row.text for row in rows)))
    assert sorted((row.doc_id or 0, row.ids) for row in found) == expected
    position = 0
    for row in sorted(found, key=lambda row: row.start):
        assert row.start == position and row.n_tokens == len(row.ids)
        assert row.crc == zlib.crc32(np.array(row.ids, dtype="<u4").tobytes())
        position += row.n_tokens
    ids = [row.doc_id for row in sorted(found, key=lambda row: row.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_empty_table(spark, scratch_dir):
    token_files.write_tokens(odd_documents(spark).limit(0), f"{scratch_dir}/none")
    assert token_files.read_documents(spark, f"{scratch_dir}/none", "n bigint", lambda ids: (len(ids),)).collect() == []
