"""Encode text to SentencePiece tokens and decode it, with work shared between words.

A text is cut into marked words: a run of spaces and what follows it up to the next space. No
piece reaches across such a cut, so each distinct word is encoded once. The distinct words are
sorted and traversed as a depth-first walk over their trie: what the forward pass found for the
characters that a word has in common with its predecessor is kept.

The forward pass stores for every prefix of a word the last piece of that prefix's encoding, and
the tokens are read off backwards, as in Viterbi decoding. The vocabulary holds merge ranks, whose
sums do not rank segmentations. A piece therefore extends a prefix when the merge rules leave it
and the piece before it apart; exactly one piece does so at each position.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martkit.llm.wordhash import CASED, running_sums, text_blocks, word_hashes
from martkit.sources.files import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Tokens that are decoded at a time.
DECODED_TOKENS = 200_000


class Vocabulary:
    """The pieces of a SentencePiece model with merge ranks and byte fallback, without the model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # Lengths of the pieces that end in the same two characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items() if len(ending) == 2}
        self.contents = [b""] * size
        for i in plain:
            self.contents[i] = pieces[i].replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.contents[i] = bytes([byte])


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces that remain when neighbours are merged, best score first, until none can be."""
    parts = list(text)
    while len(parts) > 1:
        joined = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        best = max((score for score in joined if score is not None), default=None)
        if best is None:
            break
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class WordEncoder:
    """Tokens of marked words, remembered by the hash of the word."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.tokens, self.ends = array("i"), array("q", [0])

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether the merge rules keep two neighbouring pieces as they are."""
        key = (left, right)
        if key not in self.apart:
            if len(self.apart) > 4 * REMEMBERED_WORDS:
                self.apart.clear()
            self.apart[key] = merged(left + right, self.vocabulary.scores) == [left, right]
        return self.apart[key]

    def add(self, words: list[tuple[str, int]]) -> None:
        """Encode ``(word, hash)`` pairs in the order of their trie."""
        ids, byte_ids, lengths, apart = self.vocabulary.ids, self.vocabulary.byte_ids, self.vocabulary.lengths, self.apart
        last: list[str] = [""]  # last[i]: the last piece of the encoding of the first i characters
        before = ""
        for word, key in sorted(words):
            common = 0
            for ours, theirs in zip(word, before):
                if ours != theirs:
                    break
                common += 1
            del last[common + 1 :]
            for end in range(common + 1, len(word) + 1):
                found = word[end - 1]  # a single character always fits where no longer piece does
                for length in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length > end:
                        continue
                    piece = word[end - length : end]
                    if piece in ids:
                        if length == end:
                            found = piece
                            break
                        left = last[end - length]
                        holds = apart.get((left, piece))
                        if self.stays_apart(left, piece) if holds is None else holds:
                            found = piece
                            break
                last.append(found)
            before = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            for piece in reversed(pieces):
                token = ids.get(piece)
                self.tokens.extend([token] if token is not None else [byte_ids[b] for b in piece.encode()])
            self.places[key] = len(self.ends) - 1
            self.ends.append(len(self.tokens))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The tokens of each text; NULL and empty texts have none."""
        space, nothing = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
        marked = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), nothing)
        lengths, tokens = [np.zeros(1, dtype=np.int64)], []
        for _, content, offsets in text_blocks(marked):
            blank = content == 32
            first = blank.copy()
            first[1:] &= ~blank[:-1]
            first[offsets[:-1]] = True
            starts = np.flatnonzero(first)
            stops = np.append(starts[1:], len(content))
            # The space that was put before an empty text is no word.
            filled = ~(np.isin(starts, offsets[:-1][np.diff(offsets) == 1]))
            starts, stops = starts[filled], stops[filled]
            hashes, at, inverse = np.unique(
                word_hashes(content, running_sums(content, CASED), starts, stops, CASED), return_index=True, return_inverse=True
            )
            if len(self.places) > REMEMBERED_WORDS:
                self.forget()
            keys = hashes.tolist()
            raw, places = content.tobytes(), self.places
            fresh = [i for i, key in enumerate(keys) if key not in places]
            spans = zip(starts[at[fresh]].tolist(), stops[at[fresh]].tolist(), fresh)
            self.add([(raw[a:b].decode().replace(" ", MARK), keys[i]) for a, b, i in spans])
            place = np.array([places[key] for key in keys], dtype=np.int64)[inverse]
            ends = np.frombuffer(self.ends, dtype=np.int64)
            size = ends[place + 1] - ends[place]
            until = np.concatenate([[0], np.cumsum(size)])
            source = np.arange(until[-1]) + np.repeat(ends[place] - until[:-1], size)
            tokens.append(np.frombuffer(self.tokens, dtype=np.int32)[source] if len(source) else np.zeros(0, dtype=np.int32))
            del ends  # a view keeps the array from growing
            lengths.append(np.diff(until[np.searchsorted(starts, offsets)]))
        values = np.concatenate([*tokens, np.zeros(0, dtype=np.int32)])
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(lengths)).astype(np.int32), values)


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of each whole text, as the model's own encoder gives them; none for NULL and empty texts."""
    encoder = WordEncoder(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    return encode(text)


class TokenDecoder:
    """Texts of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.content = np.frombuffer(b"".join(vocabulary.contents), dtype=np.uint8)
        self.sizes = np.array([len(piece) for piece in vocabulary.contents])
        self.places = np.cumsum(self.sizes) - self.sizes

    def decode(self, rows: pa.Array) -> pa.Array:
        content, sizes, places = self.content, self.sizes, self.places
        ends, values = rows.offsets.to_numpy(), rows.values.to_numpy()
        texts, row = [], 0
        while row < len(rows):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + DECODED_TOKENS, "right")) - 1)
            tokens = values[ends[row] : ends[stop]]
            size = sizes[tokens]
            until = np.concatenate([[0], np.cumsum(size)])
            joined = content[np.arange(until[-1]) + np.repeat(places[tokens] - until[:-1], size)].tobytes()
            bounds = until[ends[row : stop + 1] - ends[row]].tolist()
            texts += [joined[a + 1 : b].decode(errors="replace") for a, b in zip(bounds[:-1], bounds[1:])]
            row = stop
        return pa.array(texts, pa.string())


def decode_tokens(tokens: Column, vocabulary: Vocabulary) -> Column:
    """The text of token ids. It equals the encoded text, but that a U+2581 in it comes back as a space."""
    decoder = TokenDecoder(vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return decoder.decode(rows)

    return decode(tokens)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Each text's ``tokens`` and whether decoding them gives the text back (``restored``), encoded once for both."""
    encoder, decoder = WordEncoder(vocabulary), TokenDecoder(vocabulary)

    @F.arrow_udf("tokens array<int>, restored boolean")
    def convert(texts: pa.Array) -> pa.Array:
        tokens = encoder.encode(texts)
        plain = pc.replace_substring(texts.fill_null(""), MARK, " ")
        return pa.StructArray.from_arrays([tokens, pc.equal(decoder.decode(tokens), plain)], ["tokens", "restored"])

    return convert(text)


@lru_cache(maxsize=4)
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a model file, by default ``MODEL_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, their number, and whether decoding them gives the text back."""
    vocabulary = load_vocabulary()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", round_trip(F.col("text"), vocabulary).alias("found"))
    return encoded.select("doc_id", F.size("found.tokens").cast("bigint").alias("n_tokens"), "found.tokens", "found.restored")
