"""Passages that a document repeats from documents with smaller ids.

A window is a run of ``width`` consecutive words.  A word goes if a window over it also
starts in a document with a smaller id, so the first document keeps the passage.

Most windows occur once, and shuffling all of them would cost several times the
corpus.  Therefore:

1. Each window is represented by the smallest hash among its runs of ``GRAM`` words, its
   anchor.  Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so there are about five times fewer anchors than windows.
2. Only windows whose anchor occurs in several documents are hashed whole and compared.
3. Each document is then cut by the list of its own repeated windows.

A passage may stand in a large share of all documents.  Occurrences are combined
within blocks of texts before they are shuffled, so its windows bring one row a block.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.session import written

GRAM = 5


def _windows(block: words.Block, width: int) -> tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, and for each window within one text: its first word, hash and anchor."""
    found = words.find_words(block)
    hashes = words.hash_words(block.data, found)
    text_of = np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.bounds))
    if len(hashes) < width:
        return found, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    first = np.flatnonzero(text_of[:len(hashes) - width + 1] == text_of[width - 1:])
    grams = words.hash_windows(hashes, GRAM)
    n = len(hashes) - width + 1
    anchors = grams[:n].copy()
    for k in range(1, width - GRAM + 1):
        np.minimum(anchors, grams[k:k + n], out=anchors)
    return found, first, words.hash_windows(hashes, width)[first], anchors[first]


def _keys(lists: pa.Array, i: int) -> np.ndarray:
    """The i-th list of hashes, sorted."""
    return np.sort(lists[i].values.to_numpy().view(np.uint64)) if lists[i].is_valid else np.zeros(0, np.uint64)


def _combined(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A row for each distinct key: the smallest of its ids, and the others if there are any."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[fresh], ids[fresh]
    lead = np.ones(len(keys), bool)
    lead[1:] = keys[1:] != keys[:-1]
    offsets = np.append(np.cumsum(~lead)[lead] , (~lead).sum()) if len(keys) else np.zeros(1, np.int64)
    offsets = offsets.astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[~lead], pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[lead].view(np.int64)), pa.array(ids[lead], pa.int64()), others],
        names=["key", "first", "others"])


def _occurrences(width: int, whole: bool):
    """Rows of :func:`_combined` for anchors, or for windows with one of the anchors in ``keys``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for block in words.blocks(batch.column("text")):
                found, first, windows, anchors = _windows(block, width)
                text_of = np.searchsorted(found.bounds, first, side="right") - 1
                if whole:
                    wanted = np.zeros(len(first), bool)
                    cuts = np.searchsorted(text_of, np.arange(len(block.bounds)))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        wanted[a:b] = np.isin(anchors[a:b], _keys(batch.column("keys"), block.first + i))
                    windows, text_of = windows[wanted], text_of[wanted]
                yield _combined(windows if whole else anchors, ids[block.first + text_of])

    return rows


def _repeated(occurrences: DataFrame, later_only: bool) -> DataFrame:
    """By document, the keys that other documents hold too, or that earlier ones do."""
    group = Window.partitionBy("key")
    last = F.greatest("first", F.coalesce(F.array_max("others"), F.col("first")))
    shared = (occurrences.withColumn("least", F.min("first").over(group))
              .withColumn("greatest", F.max(last).over(group)).where("least < greatest")
              .select("key", "least", F.explode(F.concat(F.array("first"), "others")).alias("id")))
    if later_only:
        shared = shared.where("id > least")
    return shared.groupBy("id").agg(F.collect_list("key").alias("keys"))


def remove_repeated_passages(docs: DataFrame, width: int = 13, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Every document without the passages that documents with smaller ids hold.

    Words are separated by white space and compare exactly.  Windows are judged on the
    input, not on what is left.  Returns one row per row of ``docs``: the id, ``text`` (the
    kept words joined by one blank), ``n_words`` and ``n_removed``.

    * A null text counts as empty; texts shorter than a window stay whole.
    * Rows with the same id do not take words from each other.
    * A row without an id stays whole, and no other row is compared with it.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    named = docs.where("id IS NOT NULL")
    schema = "key long, first long, others array<long>"
    anchors = _repeated(named.mapInArrow(_occurrences(width, whole=False), schema), later_only=False)
    windows = _repeated(named.join(anchors, "id").mapInArrow(_occurrences(width, whole=True), schema),
                        later_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                found, first, hashes, _ = _windows(block, width)
                cuts = np.searchsorted(first, found.bounds)
                texts, removed = [], []
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = block.text(i).split()
                    hit = first[a:b][np.isin(hashes[a:b], _keys(batch.column("keys"), block.first + i))]
                    gone = np.zeros(len(own) + 1, np.int64)
                    np.add.at(gone, hit - found.bounds[i], 1)
                    np.add.at(gone, hit - found.bounds[i] + width, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g]
                                           if removed[-1] else own).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.last - block.first), pa.array(texts, pa.string()),
                     pa.array(np.diff(found.bounds), pa.int64()), pa.array(removed, pa.int64())],
                    names=["id", "text", "n_words", "n_removed"])

    out = docs.join(written(windows, "repeated-windows"), "id", "left").mapInArrow(
        cut, "id long, text string, n_words long, n_removed long")
    return out.withColumnRenamed("id", id_column)
