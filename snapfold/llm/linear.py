"""Linear machines on byte runs of texts, learned from a bounded sample.

Features are runs of three bytes of a text, after a byte table has folded what
should not matter.  They are hashed to ``BUCKETS`` numbers, so a model has a fixed
size and a text of any length is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words

BUCKETS = 4096


def text_vectors(block: words.Block, fold: np.ndarray) -> np.ndarray:
    """A row for each text: the shares of its features, of length 1 after taking roots."""
    data = fold[block.data].astype(np.uint32)
    runs = np.full(len(data), 0x20, np.uint32)
    runs += data << 8
    runs[1:] += data[:-1] << 16
    runs[2:] += data[:-2] << 24
    features = (runs >> 8) * np.uint32(0x9E3779B1) >> np.uint32(20)
    rows = np.zeros((len(block.bounds) - 1, BUCKETS), np.float32)
    for row, first, last in zip(rows, block.bounds, block.bounds[1:]):
        if last > first:
            row[:] = np.sqrt(np.bincount(features[first:last], minlength=BUCKETS) / (last - first))
    return rows


def draw(labelled: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, and never over twice that for all labels together.

    ``labelled`` has the columns ``label`` (string) and ``seed``; the same rows are drawn on
    every run, by a hash of ``seed``.  Rows without a label are not drawn.  Raises ValueError
    if there are none.
    """
    rows = labelled.where("label IS NOT NULL")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        raise ValueError("no labelled text to learn from")
    shares = F.create_map(*[F.lit(x) for label in sorted(sizes)
                            for x in (label, int(min(1, per_label / sizes[label]) * (1 << 30)))])
    chance = F.pmod(F.xxhash64("seed"), F.lit(1 << 30))
    return rows.where(chance < shares[F.col("label")]).limit(2 * per_label * len(sizes))


def sample_vectors(drawn: DataFrame, fold: np.ndarray) -> tuple[np.ndarray, list]:
    """Vectors and labels of a bounded sample with the columns ``text`` and ``label``."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [row.tobytes() for block in words.blocks(batch.column("text"))
                    for row in text_vectors(block, fold)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(data, pa.binary())],
                                             names=["label", "vector"])

    sample = (drawn.select("text", "label").mapInArrow(vectors, "label string, vector binary").toArrow()
              .sort_by([("label", "ascending"), ("vector", "ascending")]))
    data = b"".join(sample["vector"].to_pylist())
    return np.frombuffer(data, np.float32).reshape(-1, BUCKETS), sample["label"].to_pylist()


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300):
    """A linear machine with squared hinge loss, by accelerated gradient descent."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, b = np.zeros(x.shape[1]), 0.0
    old_w, old_b = w, b
    for t in range(steps):
        pull = t / (t + 3)
        at_w, at_b = w + pull * (w - old_w), b + pull * (b - old_b)
        slack = np.maximum(1 - y * (x @ at_w + at_b), 0) * weight * y
        old_w, old_b = w, b
        w = at_w + 0.25 * (2 * (slack @ x) - penalty * at_w)     # rows have length 1
        b = at_b + 0.25 * 2 * slack.sum()
    return w, b
