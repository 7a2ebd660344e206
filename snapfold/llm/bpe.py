"""Byte-level BPE: texts to token ids and back, from a public vocabulary file.

A word's tokens are found in contiguous arrays: its parts, and the merge rank of
every adjacent pair.  The lowest rank is merged first, which deletes the boundary
between its two parts and changes only the neighbouring ranks.  All new words of some
texts lie in the same arrays and take each step together.  Scanning for the minimum
costs the square of a word's length, so words over ``SCAN_BYTES`` bytes find it through
a heap instead; both give the same tokens.

A text is cut at single spaces first, because most of what lies between them has been met
before.  Only what is new is cut into words and merged.

Token ids are held as little-endian unsigned 32-bit integers in a binary column,
a third of the size of an array column's rows.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCAN_BYTES = 128
CACHED_WORDS = 150_000         # in each of two generations
GROUP_CHARACTERS = 1 << 20     # of texts whose new words are merged together
ROWS = 512
NO_MERGE = 1 << 40

# A text may be cut before every space between two other characters.  If no space has white
# space or the end behind it, that is every space.
WIDE_SPACE = re.compile(r" (?=\s|\Z)")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

# How byte-level vocabularies split a text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def read_vocabulary(folder_or_file: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    path = folder_or_file or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, name)
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Encodes and decodes by a vocabulary in the ``tokenizers`` JSON format.

    It travels to the workers as the vocabulary's text; tables are built on first use.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._ready = False

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "_ready": False}

    def _prepare(self) -> None:
        spec = json.loads(self.vocabulary)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]
                or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                             for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if sys.byteorder != "little":
            raise ValueError("packed ids need a little-endian machine")
        letters, ids = _byte_letters(), model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            self._bytes[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self._bytes[i] = token.encode()
        self._byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self._byte_ids[b] = ids[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._rank_of = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int64)
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], np.int64)
        self._ranks = np.append(np.argsort(keys), NO_MERGE)
        self._pairs = np.append(np.sort(keys), -1)
        self._special = {token: i.to_bytes(4, "little") for token, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self._words = regex.compile(WORD_PATTERN).findall
        self._known: dict[str, bytes] = {}       # ids of what follows a space, met lately
        self._older: dict[str, bytes] = {}       # and before that
        self._ready = True

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; strings of special tokens become those tokens."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        if not self._ready:
            self._prepare()
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if any(token in text for text in texts for token in self._special):
            for text in texts:
                pieces = self._cut.split(text)
                plain = self._encode_plain(pieces[::2])
                yield b"".join(self._special[piece] if i % 2 else next(plain) for i, piece in enumerate(pieces))
        else:
            yield from self._encode_plain(texts)

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        chunks = [SINGLE_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        firsts = self._encode_new([own.pop(0) for own in chunks])
        if len(self._known) > CACHED_WORDS:
            self._older, self._known = self._known, {}
        known = self._known
        missing = set().union(*chunks).difference(known)
        known.update((chunk, self._older[chunk]) for chunk in missing.intersection(self._older))
        new = [*missing.difference(known)]
        known.update(zip(new, self._encode_new([" " + chunk for chunk in new])))
        for first, own in zip(firsts, chunks):
            yield first + b"".join(map(known.__getitem__, own))

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        """The ids of short texts, without looking at what is known."""
        words = [self._split(text) for text in texts]
        ids, ends = self._merge([word.encode() for own in words for word in own])
        ends = np.append(0, ends)[np.cumsum([0, *map(len, words)])] * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[first:last] for first, last in zip(ends.tolist(), ends[1:].tolist())]

    def _split(self, text: str) -> list[str]:
        letters = text[1:] if text.startswith(" ") else text
        return [text] if letters.isascii() and letters.isalpha() else self._words(text)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._pairs[:-1], keys)
        return np.where(self._pairs[at] == keys, self._ranks[at], NO_MERGE)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word's end."""
        sizes = np.array([*map(len, words)], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        parts = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        done = []
        for i in np.flatnonzero(sizes > SCAN_BYTES).tolist():
            merged = np.array(self._merge_by_heap(parts[word == i].tolist()), np.int64)
            done.append((np.full(len(merged), i), merged))
        short = sizes[word] <= SCAN_BYTES
        word, parts = word[short], parts[short]
        ranks = np.full(len(parts), NO_MERGE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._rank(parts[inner], parts[inner + 1])
        while len(parts):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            left = lowest < NO_MERGE
            done.append((word[~left], parts[~left]))
            word, parts, ranks, lowest = word[left], parts[left], ranks[left], lowest[left]
            at = np.flatnonzero(ranks == lowest)                   # the first in each word is merged
            at = at[np.append(True, word[at][1:] != word[at][:-1])[:len(at)]]
            parts[at] = self._merged[lowest[at]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            word, parts, ranks = word[keep], parts[keep], ranks[keep]
            at -= np.arange(len(at))
            for pair in (at, at[at > 0] - 1):                      # the pairs that begin and end there
                follows = pair + 1 < len(parts)
                follows[follows] = word[pair[follows] + 1] == word[pair[follows]]
                ranks[pair] = NO_MERGE
                ranks[pair[follows]] = self._rank(parts[pair[follows]], parts[pair[follows] + 1])
        word, parts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*done)) if done else (word, parts)
        order = np.argsort(word, kind="stable")
        return parts[order], np.cumsum(np.bincount(word, minlength=len(words)))

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        if not self._ready:
            self._prepare()
        parts = map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace")

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """The ids of each text and the text decoded from them, for ``ROWS`` texts at a time."""
        for first in range(0, max(len(texts), 1), ROWS):
            ids = [*self.encode_all(t.as_py() or "" for t in texts.slice(first, ROWS))]
            decoded = pa.array([self.decode(i) for i in ids], pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "text"])

    def _merge_by_heap(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n:
                rank = self._rank_of.get((parts[i], parts[j]))
                if rank is not None:
                    heapq.heappush(queue, (rank, i, parts[i], parts[j]))

        for i in range(n - 1):
            offer(i)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue                     # one of the two has been merged since
            parts[i], parts[j], after[i] = int(self._merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p >= 0]


def _shared(tokenizer: Tokenizer) -> Broadcast:
    """The tokenizer for all workers; each keeps its tables and known words from task to task."""
    return SparkSession.active().sparkContext.broadcast(tokenizer)


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Token ids of each text as packed little-endian 32-bit integers; null text counts as empty."""
    shared = _shared(tokenizer)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([*shared.value.encode_all(t.as_py() or "" for t in texts)], pa.binary())

    # Spark repeats a deterministic function for every use of its result, so for decoding, too.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The text of packed token ids; null ids give an empty text."""
    shared = _shared(tokenizer)

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(i.as_py() or b"") for i in packed], pa.string())

    return decoded(ids)


def encode_and_decode(text: Column, tokenizer: Tokenizer) -> Column:
    """A struct of each text's ids, as :func:`encode` gives them, and the ``text`` decoded from them.

    One worker does both.  It hands on some rows at a time, so neither their Python objects nor
    the results of a whole batch are held at once.
    """
    shared = _shared(tokenizer)

    @F.arrow_udf("ids binary, text string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from shared.value.round_trip(texts)

    return coded.asNondeterministic()(text)
