"""Tokens equal those of the SentencePiece library, and decode to the text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martkit.llm import sentence_pieces
from tests.llm.odd import odd_documents


def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))


def test_tokens_equal_the_library():
    source = random.Random(1)
    texts = ["", None, " ", "   ", " lead", "trail ", "a  b", "\n\t x", "é漢字😀 ", "▁a▁▁b", "aaaaaaaaaaaaaaaaa", "=" * 500]
    for letters in ("ab aA.  1\n'éß", "aaab== --", "the and ing er"):
        texts += ["".join(source.choices(letters, k=source.randrange(1, 60))) for _ in range(800)]
    encoder, model = sentence_pieces.WordEncoder(sentence_pieces.load_vocabulary()), library()
    assert encoder.encode(pa.array(texts)).to_pylist() == [model.encode(text or "") for text in texts]


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", 3)
    encoder, model = sentence_pieces.WordEncoder(sentence_pieces.load_vocabulary()), library()
    for text in ("one two three four", "five six one two", "one"):
        assert encoder.encode(pa.array([text])).to_pylist() == [model.encode(text)]


def test_odd_rows_round_trip(spark):
    vocabulary = sentence_pieces.load_vocabulary()
    documents = odd_documents(spark)
    tokens = documents.select("text", sentence_pieces.encode_text(F.col("text"), vocabulary).alias("ids"))
    rows = tokens.select("text", "ids", sentence_pieces.decode_tokens(F.col("ids"), vocabulary).alias("decoded")).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert (row.ids == []) == (not row.text)
    assert tokens.limit(0).count() == 0


def test_texts_are_encoded_once_for_tokens_and_round_trip(spark):
    vocabulary = sentence_pieces.load_vocabulary()
    documents = odd_documents(spark)
    found = documents.select("text", sentence_pieces.round_trip(F.col("text"), vocabulary).alias("found"))
    result = found.select("text", F.size("found.tokens").alias("n"), "found.tokens", "found.restored")
    assert result._jdf.queryExecution().optimizedPlan().toString().count("convert(") == 1
    for row in result.collect():
        assert row.restored and row.tokens == library().encode(row.text or "") and row.n == len(row.tokens)
