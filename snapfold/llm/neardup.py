"""Near-duplicate documents, found with SetSketch registers.

A register keeps the smallest of a set's hash values on a logarithmic scale, in
two bytes.  Registers of a union are the maxima of the parts' registers, and two
sets agree in a register about as often as their Jaccard similarity says.

1. Every document becomes a set of word shingles and its sketch.  Documents with
   the same set form one class; from here on, only classes are compared.
2. Bands of registers are hashed.  Classes that share a band form a bucket.
3. Within a bucket, the likelihood of what two sketches show decides whether the
   pair can reach the threshold at all; the full sets then decide exactly.
4. Links are followed to components, whose smallest document stays.

A bucket may hold a large share of all documents.  One that outgrows a block is
cut into several, and every pair of blocks is compared in a task of its own.  A
task returns at most one link per class, never all pairs.

With the defaults, a pair exactly at similarity 0.85 shares no band once in four
million times, and more similar pairs still less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.llm.tables import runs
from snapfold.operators.components import connected_components
from snapfold.session import written

BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
BASE = 1.001                  # ratio of neighbouring register values
RATE = 20.0                   # rate of the exponential variates
TOP = 2 ** 16 - 1             # largest register value
BLOCK_SHINGLES = 400_000      # most shingles of one bucket in one block
SURE = 20.0                   # log likelihood ratio beyond which a pair is ruled out

_SLOPES = words.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = words.mix(np.arange(REGISTERS + 1, 2 * REGISTERS + 1, dtype=np.uint64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 512):
        part = shingles[None, i:i + 512] * _SLOPES[:, None] + _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    variates = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(variates) / np.log(BASE)), 0, TOP).astype("<u2")


def unlikely(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray,
             similarity: float) -> np.ndarray:
    """Which of the other sketches show that their sets are less similar than asked.

    Two sketches agree, or differ upwards or downwards, with probabilities that
    follow from the sizes and the similarity.  A pair is ruled out if fewer
    registers agree than expected at the threshold and what is seen is e^20 times
    likelier under its own frequencies.
    """
    share = size / (size + sizes)

    def differs(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    up = np.clip(differs(share - (1 - share) * similarity), 1e-9, 1)
    down = np.clip(differs((1 - share) - share * similarity), 1e-9, 1)
    same = np.maximum(1 - up - down, 1e-9)
    above, equal = (own > others).sum(axis=1), (own == others).sum(axis=1)
    ratio = np.zeros(len(others))
    for seen, expected in ((above, up), (REGISTERS - above - equal, down), (equal, same)):
        ratio += seen * np.log(np.maximum(seen, 1) / REGISTERS / expected)
    return (equal < REGISTERS * same) & (ratio > SURE)


def _sketch_rows(width: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.binary()), ("registers", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, registers = [], [], []
            for block in words.blocks(batch.column("text")):
                for shingles in words.shingle_sets(block, width):
                    sizes.append(len(shingles))
                    set_ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
                 pa.array(registers, pa.binary())], schema=schema)

    return rows


def _member_rows(width: int):
    """A row for each block pair that a class takes part in, with its whole set."""
    schema = pa.schema([("task", pa.int64()), ("set_id", pa.binary()),
                        ("registers", pa.binary()), ("shingles", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, registers, tasks = (batch.column(c) for c in ("set_id", "registers", "tasks"))
            for block in words.blocks(batch.column("text")):
                out = []
                for i, shingles in enumerate(words.shingle_sets(block, width), block.first):
                    data = shingles.tobytes()
                    # Another document may carry the same id; its set is not the one asked for.
                    if hashlib.blake2b(data, digest_size=16).digest() == ids[i].as_py():
                        out += [(t, ids[i].as_py(), registers[i].as_py(), data)
                                for t in tasks[i].as_py()]
                columns = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return rows


def link_sets(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component, by links within this list alone."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, bool)
    first = np.arange(len(sets))
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        open_pairs = first[rest] != first[i]
        if open_pairs.any():
            open_pairs &= ~unlikely(registers[i], registers[rest], sizes[i], sizes[rest],
                                    percent / 100)
        if not open_pairs.any():
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[starts[i + 1]:]].astype(np.int64),
                                 starts[i + 1:-1] - starts[i + 1])
        marked[own] = False
        linked = 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
        merged = np.unique(np.append(first[rest][linked], first[i]))
        if len(merged) > 1:
            first[np.isin(first, merged)] = merged[0]
    return first


def _link_rows(percent: int):
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[bytes, bytes]] = []
        for group in runs(batches, "task"):
            ids = group["set_id"].to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2")
            first = link_sets(sets, registers.reshape(-1, REGISTERS), percent)
            links += [(ids[i], ids[k]) for i, k in enumerate(first.tolist()) if i != k]
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links)],
                                                 schema=schema)
                links = []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links)],
                                             schema=schema)

    return rows


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if their sets of ``width``-word shingles satisfy
    ``100 * intersection >= percent * union`` (``percent`` of 80 or more).  Returns
    one row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable through links) and ``kept`` (whether that is its own).

    * Null, empty and word-free texts have no shingles and are linked with nothing.
    * Repeated rows share their component, and all rows of a kept id are kept.
    * A row without an id belongs with documents of exactly the same set and is
      kept only where no document with an id is in its component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = written(docs.mapInArrow(
        _sketch_rows(width), "id long, n_shingles long, set_id binary, registers binary"), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"))
    classes = written(classes, "classes")
    links = _links(docs, classes, width, percent)
    roots = connected_components(links)

    rooted = (classes.select("set_id", "id")
              .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    found = rooted.join(smallest, "root").select("set_id", "component_id")
    out = sketched.select("id", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between classes, confirmed on full sets."""
    size = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", 1 + b * size, size))
                      for b in range(BANDS)])
    members = classes.where("id IS NOT NULL").select(
        "set_id", "n_shingles", F.explode(bands).alias("band"))
    # Buckets with the same members need comparing only once.
    buckets = (members.groupBy("band")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                    F.bit_xor(F.xxhash64("set_id")).alias("mark"), F.min("set_id").alias("least"))
               .where("n > 1")
               .groupBy("n", "shingles", "mark", "least").agg(F.min("band").alias("band"))
               .select("band", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("set_id", "band"), F.col("blocks"))
    block_pairs = F.when(F.col("blocks") == 1, F.array(F.col("band"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own),
        lambda k: F.xxhash64("band", F.least(own, k), F.greatest(own, k))))
    tasks = (members.join(buckets, "band")
             .groupBy("set_id").agg(F.flatten(F.collect_list(block_pairs)).alias("tasks")))
    wanted = classes.select("set_id", "id", "registers").join(tasks, "set_id")
    rows = docs.join(wanted, "id").select("set_id", "registers", "tasks", "text").mapInArrow(
        _member_rows(width), "task long, set_id binary, registers binary, shingles binary")
    return (rows.repartition("task").sortWithinPartitions("task")
            .mapInArrow(_link_rows(percent), "a binary, b binary"))
