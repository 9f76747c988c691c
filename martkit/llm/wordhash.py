"""64-bit hashes of words and word n-grams, computed over whole Arrow columns with numpy.

A word's hash is a polynomial of its bytes modulo 2^64, taken from running sums, so a block of
texts is hashed in a few array passes whatever the number of words. Such polynomials confuse some
long words that repeat two letters in a pattern, so words of more than ``SUMMED_BYTES`` get a digest
each. Blocks are cut between texts at about ``BLOCK_BYTES``; one longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SUMMED_BYTES = 64
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


#: One code per byte, for hashes that tell upper from lower case, and for those that don't.
CASED = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
CASELESS = CASED.copy()
CASELESS[65:91] = CASED[97:123]

#: Bytes inside words when words end at ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes inside words made of digits, ASCII letters and all other characters beyond ASCII.
ALPHANUMERIC = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``size``."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class Words(NamedTuple):
    """The words of a block of texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes (of the whole word if it is shorter)."""
        return span_hashes(self.sums, self.starts, np.minimum(self.starts + size, self.stops))


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``starts:stops`` from running sums."""
    inverse = _powers(_room(len(sums)))[1]
    return mixed((sums[stops] - sums[starts]) * inverse[starts])


def word_hashes(content: np.ndarray, sums: np.ndarray, starts: np.ndarray, stops: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts:stops``, which may be of any length."""
    hashes = span_hashes(sums, starts, stops)
    long = np.flatnonzero(stops - starts > SUMMED_BYTES)
    if len(long):
        # Bytes with the same code count as the same letter.
        _, first, code = np.unique(codes, return_index=True, return_inverse=True)
        letters = memoryview(first[code].astype(np.uint8)[content])
        digests = [blake2b(letters[a:b], digest_size=8).digest() for a, b in zip(starts[long].tolist(), stops[long].tolist())]
        hashes[long] = np.frombuffer(b"".join(digests), dtype=np.uint64)
    return hashes


def _room(size: int) -> int:
    return max(2 * BLOCK_BYTES, 1 << int(size).bit_length())


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks ``(first row, bytes, offsets)``; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        yield row, content[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def running_sums(content: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The running sums from which ``span_hashes`` takes the hash of any byte span."""
    sums = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(codes[content] * _powers(_room(len(content) + 1))[0][: len(content)], out=sums[1:])
    return sums


def hash_words(
    content: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, codes: np.ndarray = CASELESS
) -> Words:
    """Split the texts at bytes outside ``word_bytes`` and hash every word."""
    inside = word_bytes[content]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = running_sums(content, codes)
    return Words(word_hashes(content, sums, starts, stops, codes), starts, stops, np.searchsorted(starts, offsets), sums)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position (positions near the end are missing)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mixed(total)
