"""Licence notices in files, found by the rare words of known notices.

Most words of a notice are common.  So the index holds only each notice's few words
with the highest inverse document frequency over the whole corpus, with their
positions.  A file's words are looked up there; hits that agree on where the notice
would begin point to it, and the notice counts if its mandatory phrase stands exactly
there.  Small changes elsewhere in the notice do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words

RARE_WORDS = 4

#: Phrases that name a licence by themselves, wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names of further licences.  A version tells plain attribution from the licences with more terms.
NAMES = {
    "affero general public license": "agpl", "boost software license": "boost",
    **{f"{name} {version}": "cc-by" for name in ("cc by", "creative commons attribution")
       for version in ("1 0", "2 0", "2 5", "3 0", "4 0")},
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd", "attribution noncommercial noderivatives": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa", "attribution noncommercial sharealike": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd", "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa", "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0", "common development and distribution license": "cddl",
    "eclipse public license": "epl", "european union public licence": "eupl", "isc license": "isc",
    "lesser general public license": "lgpl", "library general public license": "lgpl",
    "mozilla public license": "mpl", "sil open font license": "ofl",
}

#: Notices: label, words, and the phrase that must be there.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work",
     "waived all copyright and related or neighboring rights"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("isc", "with or without fee is hereby granted provided that the above copyright notice and this permission "
     "notice appear in all copies", "copyright notice and this permission notice appear in all copies"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
    *((label, name, name) for name, label in NAMES.items()),
]


def _hashes(text: str) -> np.ndarray:
    """Word hashes of a text, as :func:`_word_hashes` gives them."""
    block = next(words.blocks(pa.array([text])))
    return _word_hashes(block)[1]


def _word_hashes(block: words.Block) -> tuple[words.Words, np.ndarray]:
    found = words.find_words(block, words.ALNUM)
    return found, words.hash_words(words.lower_ascii(block.data), found)


def _phrase_starts(hashes: np.ndarray, text_of: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The words from which on a phrase stands within one text."""
    n = max(len(hashes) - len(phrase) + 1, 0)
    same = text_of[:n] == text_of[len(phrase) - 1:len(phrase) - 1 + n]
    for k, word in enumerate(phrase):
        same &= hashes[k:k + n] == word
    return np.flatnonzero(same)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray, text_column: str = "text") -> np.ndarray:
    """In how many texts each word hash of a sorted, fixed vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in words.blocks(batch.column(0)):
                found, hashes = _word_hashes(block)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                text_of = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
                pairs = np.unique(text_of[hit] * len(vocabulary) + place[hit])
                totals += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(totals)],
                                         names=["word", "n"])

    rows = docs.select(text_column).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(vocabulary), np.int64)
    for row in rows.collect():                # one row for each word of the vocabulary
        totals[row["word"]] = row["n"]
    return totals


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None,
                  phrases: dict[str, str] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The licences that every document names.

    Words are runs of ASCII letters and digits and of non-ASCII characters, compared
    with A-Z in lower case.  Returns one row per row of ``docs``: the id, ``n_words``,
    ``n_base`` (places where a phrase of ``phrases`` stands), ``first_word`` and
    ``last_word`` (their smallest and largest first word, from 0; null if none),
    ``base_labels``, ``labels`` (with those of notices; sorted arrays) and ``score``: 1 for
    a phrase, else the largest share of a notice's words found in place, 0 without any.
    A null text counts as empty.
    """
    notices, phrases = notices or NOTICES, phrases or PHRASES
    bodies = [_hashes(text) for _, text, _ in notices]
    keys = []
    for (label, text, key), body in zip(notices, bodies):
        starts = _phrase_starts(body, np.zeros(len(body), int), _hashes(key))
        if not len(starts):
            raise ValueError(f"the {label} notice {text!r} lacks its phrase {key!r}")
        keys.append((int(starts[0]), _hashes(key)))
    base = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
    vocabulary = np.unique(np.concatenate(bodies))
    frequency = document_frequencies(docs, vocabulary, text_column)
    postings: dict[int, list[tuple[int, int]]] = {}      # word hash: notices and positions
    for k, body in enumerate(bodies):
        rarest = np.argsort(frequency[np.searchsorted(vocabulary, body)], kind="stable")[:RARE_WORDS]
        for q in rarest.tolist():
            postings.setdefault(int(body[q]), []).append((k, q))
    rare = np.array(sorted(postings), np.uint64)
    least = [min(2, min(RARE_WORDS, len(body))) for body in bodies]

    def aligned(hashes: np.ndarray) -> dict[str, float]:
        """Labels of the notices in one text, with the share of words found in place."""
        votes: dict[tuple[int, int], int] = {}
        for p in np.flatnonzero(np.isin(hashes, rare)).tolist():
            for k, q in postings[int(hashes[p])]:
                votes[k, p - q] = votes.get((k, p - q), 0) + 1
        out: dict[str, float] = {}
        for (k, start), n in votes.items():
            at, key = keys[k][0] + start, keys[k][1]
            if n < least[k] or at < 0 or not np.array_equal(hashes[at:at + len(key)], key):
                continue
            body = bodies[k][max(-start, 0):]
            there = hashes[max(start, 0):max(start, 0) + len(body)]
            share = float((there == body[:len(there)]).sum() / len(bodies[k]))
            out[notices[k][0]] = max(out.get(notices[k][0], 0.0), share)
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                found, hashes = _word_hashes(block)
                n_texts = len(block.bounds) - 1
                text_of = np.repeat(np.arange(n_texts), np.diff(found.bounds))
                places: list[list[int]] = [[] for _ in range(n_texts)]
                own: list[set[str]] = [set() for _ in range(n_texts)]
                for label, phrase in base:
                    for p in _phrase_starts(hashes, text_of, phrase).tolist():
                        places[text_of[p]].append(p - int(found.bounds[text_of[p]]))
                        own[text_of[p]].add(label)
                more: list[dict[str, float]] = [{} for _ in range(n_texts)]
                for i in np.unique(text_of[np.isin(hashes, rare)]).tolist():
                    more[i] = aligned(hashes[found.bounds[i]:found.bounds[i + 1]])
                score = [1.0 if o else max(m.values(), default=0.0) for o, m in zip(own, more)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first, n_texts),
                    pa.array(np.diff(found.bounds), pa.int64()), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([sorted(o) for o in own], pa.list_(pa.string())),
                    pa.array([sorted(o | m.keys()) for o, m in zip(own, more)], pa.list_(pa.string())),
                    pa.array(score, pa.float64())], schema=schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    longs = ["id", "n_words", "n_base", "first_word", "last_word"]
    schema = pa.schema([*((c, pa.int64()) for c in longs), ("base_labels", pa.list_(pa.string())),
                        ("labels", pa.list_(pa.string())), ("score", pa.float64())])
    return rows.mapInArrow(scan, ", ".join(f"{c} long" for c in longs)
                           + ", base_labels array<string>, labels array<string>, score double") \
        .withColumnRenamed("id", id_column)
