"""Vectorised word splitting and hashing over Arrow string columns.

Texts are never turned into Python strings here: the functions work on the UTF-8 bytes of a whole
batch at once. Work is cut into chunks of a few megabytes, so memory does not follow the batch; a
single text larger than a chunk is handled alone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1024

U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

LETTER, IN_WORD, ALONE = 1, 2, 4
# Characters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, kana, bopomofo and Han.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
            (0x3031, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
            (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Texts ``first`` to ``last`` (excluded) of a batch: their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words and the text (numbered within the chunk) that each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES, max_texts: int = CHUNK_TEXTS) -> Iterator[Chunk]:
    """Cut a string column into chunks. Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_texts, n)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # of earlier batches; workers live on beside later stages


def runs(kinds: np.ndarray, offsets: np.ndarray) -> Words:
    """Longest runs of bytes of one non-zero kind; no run crosses from one text into the next."""
    if kinds.size == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    change = np.empty(kinds.size + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    inside = kinds[start] != 0
    start, end = start[inside], end[inside]
    return Words(start, end, np.searchsorted(offsets, start, side="right") - 1)


def words(chunk: Chunk) -> Words:
    """Words are runs of anything but white space."""
    return runs((~WHITE_SPACE[chunk.data]).view(np.uint8), chunk.offsets)


def letter_kinds(punctuation: bool) -> np.ndarray:
    """Kind of each byte: 1 for letters and digits, 2 for punctuation if it is wanted, else 0."""
    kinds = np.full(256, 2 if punctuation else 0, np.uint8)
    kinds[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
    kinds[WHITE_SPACE] = 0
    return kinds


@cache
def character_kinds() -> np.ndarray:
    """By code point: ``LETTER`` for letters, ``IN_WORD`` for these, marks, digits and joiners, ``ALONE`` for those among them that
    belong to a script without spaces."""
    kind = {"L": LETTER | IN_WORD, "M": IN_WORD, "N": IN_WORD}
    kinds = np.array([kind.get(unicodedata.category(chr(k))[0], 0) for k in range(0x110000)], np.uint8)
    kinds[0x200C:0x200E] = IN_WORD
    for low, high in UNSPACED:
        kinds[low:high + 1] |= np.where(kinds[low:high + 1] > 0, ALONE, 0).astype(np.uint8)
    return kinds


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every character beyond ASCII begins, its number of bytes and its kind."""
    start = np.flatnonzero(data >= 0xC0)
    first = data[start].astype(np.int32)
    length = 2 + (first >= 0xE0) + (first >= 0xF0)
    point = first & (0x7F >> length)
    for k in range(1, 4):
        more = np.flatnonzero(length > k)
        point[more] = point[more] << 6 | data[np.minimum(start[more] + k, data.size - 1)] & 0x3F
    return start, length, character_kinds()[np.minimum(point, 0x10FFFF)]


def plain_words(chunk: Chunk) -> Words:
    """Words are runs of letters, marks and digits; in scripts without spaces every character is a word."""
    kinds = letter_kinds(False)[chunk.data]
    start, length, kind = wide_characters(chunk.data)
    kind = np.where(kind & ALONE, 2 + np.arange(kind.size) % 2, kind > 0).astype(np.uint8)  # neighbours differ, which parts them
    other = np.flatnonzero(kind != 1)
    for k in range(4):
        other = other[length[other] > k]
        kinds[np.minimum(start[other] + k, kinds.size - 1)] = kind[other]
    return runs(kinds, chunk.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or table.size < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:size]


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte range: a polynomial over the bytes, from one running sum."""
    if start.size == 0:
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    total = np.zeros(data.size + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, data.size), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(_BASE_INVERSE, data.size + 1)[start])


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` words in a row, and its text. A text with fewer words, but at least
    one, gives its whole word sequence as one shingle."""
    n = hashes.size
    if n == 0:
        return hashes, text
    counts = np.bincount(text)
    first = np.cumsum(counts) - counts
    length = np.minimum(counts[text], size)
    keep = np.arange(n) - first[text] <= counts[text] - length
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        step = hashes[k:] * U64((_MULTIPLIER * (2 * k + 1) ** 3) % (1 << 64) | 1)
        if k:
            step[length[:n - k] <= k] = 0
        out[:n - k] += step
    return mix(out[keep] + length[keep].astype(np.uint64)), text[keep]
