"""Words, word hashes and shingle sets of whole texts, computed over Arrow buffers.

Texts arrive in Arrow batches.  :func:`blocks` cuts a batch into runs of whole
texts of about ``BLOCK_BYTES`` bytes, and everything else works on the UTF-8
bytes of one such run with numpy, without a Python loop over words.  Memory is
therefore bounded by the larger of one block and one text.

Separators are ASCII, so a byte of 0x80 or more always belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes of words that white space (U+0020, U+0009 to U+000D) separates.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, ASCII digits and all non-ASCII characters.
ALNUM = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


# A word's hash is the sum of value(byte) * base ** position over its bytes.  The
# byte values are scrambled constants, so equal hashes of different words are as
# rare as for random 64-bit numbers.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64, built by doubling."""
    table = np.ones(1, np.uint64)
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    return table[:n]


@dataclass
class Block:
    """Consecutive whole texts of a batch: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray     # the texts' UTF-8 bytes, one after another
    bounds: np.ndarray   # where each text starts in data, and the end

    def text(self, i: int) -> bytes:
        """The bytes of the block's i-th text."""
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """The words of a block: byte ranges, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all else unchanged."""
    return _LOWER[data]


def find_words(block: Block, word_bytes: np.ndarray = SPACED) -> Words:
    """The maximal runs of word bytes in each text of a block."""
    n = len(block.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[block.data]
    border = np.zeros(n + 1, bool)           # a text begins or ends here
    border[block.bounds] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (border | ~before))
    ends = np.flatnonzero(before & (border | ~inside))
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    own = sums[words.ends] - sums[words.starts]
    own *= _power_table(_BASE_INVERSE, n + 1)[words.starts]
    return mix(own)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, text borders ignored."""
    n = max(len(hashes) - width + 1, 0)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k:k + n]
    return mix(out)


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """Each text's set of word shingles, as sorted distinct 64-bit hashes.

    ASCII letters compare without case.  A text with fewer than ``width`` words
    has its whole word sequence as its only shingle; one without words has none.
    """
    data = lower_ascii(block.data)
    words = find_words(Block(block.first, block.last, data, block.bounds))
    hashes = hash_words(data, words)
    windows = hash_windows(hashes, width)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(windows[lo:hi - width + 1])
        elif hi > lo:
            yield hash_windows(hashes[lo:hi], hi - lo)
        else:
            yield np.zeros(0, np.uint64)
