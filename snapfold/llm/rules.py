"""Quality rules on the make-up of a text and on how well a public tokeniser fits it.

Text in a real language falls into few, long tokens; noise falls into many short ones
and into single bytes.  Each text is measured by its letters per token, the share
of tokens that are bare bytes, and the entropy of its tokens.  Only letters count,
because runs of symbols such as ``***`` are long tokens too and would pass for words.
What is normal differs by language, so each language's own quartiles over the whole
corpus set its bands.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.session import written

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAST_WORDS = 50
REPEATED_PERCENT = 50
CACHED_WORDS = 400_000
MEASURES = ("letters_per_token", "byte_share", "entropy")
#: The least width of a band around the quartiles, in units of each measure.  Tables with
#: a bar between words lose up to 0.5 letters per token, texts strewn with symbols more.
SLACK = {"letters_per_token": 0.5, "byte_share": 0.05, "entropy": 1.0}


class PieceCounter:
    """Token ids of words by a sentencepiece model, remembered for words met before."""

    def __init__(self, model: bytes):
        self.model = model
        self._pieces = None

    def __getstate__(self):
        return {"model": self.model, "_pieces": None}

    def measure(self, text_words: list[bytes]) -> tuple[float, float, float]:
        """Tokens, share of byte tokens and entropy in bits of a text's words."""
        if self._pieces is None:
            self._pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            self._is_byte = np.array([self._pieces.is_byte(i) for i in range(self._pieces.vocab_size())])
            self._known: dict[bytes, bytes] = {}
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        fresh = [w for w in set(text_words) if w not in known]
        for word, ids in zip(fresh, self._pieces.encode([w.decode() for w in fresh], num_threads=1)):
            known[word] = np.array(ids, np.uint16).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, text_words)), np.uint16)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        shares = counts[counts > 0] / len(ids)
        byte_tokens = counts[self._is_byte[:len(counts)]].sum()
        return float(len(ids)), byte_tokens / len(ids), float(-(shares * np.log2(shares)).sum())


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def count_letters(block: words.Block) -> np.ndarray:
    """How many letters of any script, and marks on them, each text has."""
    codes = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    letter = np.zeros(sys.maxunicode + 1, bool)
    letter[codes] = True
    met = np.flatnonzero(letter)             # few; only these are looked up
    letter[met] = [unicodedata.category(chr(c))[0] in "LM" for c in met]
    marks = (block.data & 0xC0) != 0x80      # the first byte of each character
    marks[marks] = letter[codes]
    return _per_text(marks, block.bounds)


def _seen_twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it did before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return counts[inverse] > 1, earlier


def make_up(block: words.Block) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    data, n_texts = block.data, len(block.bounds) - 1
    found = words.find_words(block)
    n_words = np.diff(found.bounds)
    salt = words.mix(np.arange(1, n_texts + 1, dtype=np.uint64))     # keeps texts apart

    lines = words.find_words(block, np.arange(256) != 0x0A)
    with_word = np.diff(np.searchsorted(found.starts, np.append(lines.starts, len(data)))) > 0
    # A word starts in the line, so the next line's start bounds it.
    line_keys = words.hash_words(data, lines) ^ np.repeat(salt, np.diff(lines.bounds))
    repeated_line = np.zeros(len(line_keys), bool)
    repeated_line[with_word] = _seen_twice(line_keys[with_word])[1]

    text_of = np.repeat(np.arange(n_texts), n_words)
    windows = words.hash_windows(words.hash_words(data, found), 3)
    whole = text_of[:len(windows)] == text_of[2:] if len(windows) else np.zeros(0, bool)
    often = np.zeros(len(windows), bool)
    often[whole] = _seen_twice(windows[whole] ^ salt[text_of[:len(windows)][whole]])[0]
    covered = np.zeros(len(text_of), bool)
    for k in range(3):
        covered[k:k + len(often)] |= often
    return {
        "n_words": n_words,
        "word_chars": _per_text(words.SPACED[data] & ((data & 0xC0) != 0x80), block.bounds),
        "n_symbols": _per_text(SYMBOLS[data], block.bounds),
        "n_dup_lines": _per_text(repeated_line, lines.bounds),
        "n_repeat_words": _per_text(covered, found.bounds),
    }


def apply_rules(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id",
                text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Every document's measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word
    runs that the text holds twice or more.  ``kept`` is false for these, and for texts
    with a measure outside the bands of their language: the quartiles, widened by
    three times their distance and at least ``SLACK``.  Bands are learned from texts that
    did not fail; a null language is a group of its own.  One row per row of
    ``docs``; a null text counts as empty.  ``model_file`` defaults to
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counter = PieceCounter(f.read())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                made = make_up(block)
                fit = np.array([counter.measure(block.text(i).split())
                                for i in range(len(block.bounds) - 1)]).reshape(-1, 3)
                per_token = count_letters(block) / np.maximum(fit[:, 0], 1)
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("lang"), *(pa.array(made[c], pa.int64()) for c in counts),
                     pa.array(per_token), pa.array(fit[:, 1]), pa.array(fit[:, 2])],
                    names=["id", "lang", *counts, *MEASURES])

    rows = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                       F.col(text_column).alias("text"))
    schema = rows.drop("text").schema
    for name in counts:
        schema = schema.add(name, "long")
    for name in MEASURES:
        schema = schema.add(name, "double")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    measured = written(rows.mapInArrow(measure, schema), "measures").withColumn("base_failed", failed)

    bands = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band_lang")).agg(
        *[F.percentile_approx(m, [0.25, 0.75]).alias(f"{m}_band") for m in MEASURES])
    outside = F.lit(False)
    for m in MEASURES:
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        slack = F.greatest(3 * (high - low), F.lit(SLACK[m]))
        outside |= (F.col(m) < low - slack) | (F.col(m) > high + slack)
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(F.col("id").alias(id_column), *counts, "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"), *MEASURES))
