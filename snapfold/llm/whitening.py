"""Embedding whitening: directions of greatest variance, scaled to variance one.

The spectrum of the covariance is built while vectors stream past, without a
covariance matrix:

1. Every partition keeps a mean and an eigendecomposition.  A further vector changes
   the scatter by one rank-one term, so its eigenvalues are the roots of a secular
   equation.  Directions that the term doesn't touch stay as they are (deflation).
2. Spectra of partitions are combined the same way, one eigenpair after another, in
   groups on the executors.
3. The result is a basis in which the covariance is nearly diagonal.  A last pass sums
   the exact covariance in that basis, and its small eigenproblem removes what rounding
   the updates have left (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.session import written

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")
LARGEST = 2.0 ** 54          # entries of this size or more have no exact steps
NO_VARIANCE = 1e-12          # share of the total variance below which a direction is flat
GROUPS = (256, 16, 1)        # states are combined into so many, then so many, then one
_EPS = np.finfo(float).eps


# -- eigendecompositions under rank-one updates -------------------------------------------

def row_sums(a: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, weights)


def secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """Distances between the roots of 1 + sum(z2 / (d - x)) = 0 and every d.

    ``d`` rises strictly and ``z2`` is above 0.  Row j of the result is d - x for the root
    x between d[j] and the next pole; it keeps its relative precision next to a pole.
    """
    n = len(d)
    gaps = np.append(np.diff(d), z2.sum())
    differences = d[None, :] - d[:, None]                  # row j: poles seen from d[j]
    below = np.tri(n)                                      # 1 for the poles up to d[j]
    above = 1 - below
    # Measure each root from the nearer end of its interval.
    middle = differences - gaps[:, None] / 2
    upper = (1 + (z2 / middle).sum(1) < 0) & (np.arange(n) < n - 1)
    shift = np.where(upper, gaps, 0.0)
    poles = differences - shift[:, None]
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    low[-1], high[-1] = 0.0, gaps[-1]
    at = (low + high) / 2
    last = np.arange(n) == n - 1
    for _ in range(100):
        delta = poles - at[:, None]
        share = z2 / delta
        lower_sum, upper_sum = row_sums(share, below), row_sums(share, above)
        f = 1 + lower_sum + upper_sum
        if np.all(np.abs(f) <= 8 * n * _EPS * (1 + np.abs(lower_sum) + upper_sum)):
            break
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        slope = share / delta
        lower_slope, upper_slope = row_sums(slope, below), row_sums(slope, above)
        left, right = np.diagonal(delta), np.append(np.diagonal(delta, 1), 1.0)
        # The rational function with the same value and slopes, and poles at both ends.
        a = (left + right) * f - left * right * (lower_slope + upper_slope)
        b = left * right * f
        c = f - left * lower_slope - right * upper_slope
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step = np.where(last, left + left * left * lower_slope / (f - left * lower_slope), step)
        new = at + step
        still = np.abs(new - at) <= 4 * _EPS * np.abs(at)
        if still.all():
            break
        at = np.where(still | (new > low) & (new < high), np.where(still, at, new), (low + high) / 2)
    return poles - at[:, None]


def rank_one(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``update`` times its transpose."""
    z = update @ vectors
    norm2 = float(z @ z)
    if norm2 == 0:
        return values, vectors
    near = 8 * _EPS * max(values[-1], norm2)
    equal = np.diff(values) <= near
    if equal.any():
        # Turn the vectors of equal eigenvalues, so that the update touches only the last.
        vectors, z = vectors.copy(), z.copy()
        starts = np.flatnonzero(~np.concatenate([[False], equal]))
        for first, end in zip(starts, [*starts[1:], len(values)]):
            length = np.linalg.norm(z[first:end])
            if end - first > 1 and length:
                mirror = z[first:end].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                own = vectors[:, first:end]
                vectors[:, first:end] = own - 2 * np.outer(own @ mirror, mirror)
                z[first:end - 1], z[end - 1] = 0, -np.copysign(length, z[end - 1])
    touched = np.abs(z) * np.sqrt(norm2) > near
    if not touched.any():
        return values, vectors
    d, z = values[touched], z[touched]
    distances = secular_roots(d, z * z)
    n = len(d)
    # The z for which these roots are exact; it keeps the eigenvectors orthogonal.
    others = d[None, :] - d[:, None]
    np.fill_diagonal(others, 1.0)
    ratio = np.abs(distances) / np.abs(others)
    z = np.copysign(np.sqrt(np.prod(ratio, axis=0)), z)
    turned = z / distances                                   # row j: the j-th new eigenvector
    turned /= np.sqrt((turned * turned).sum(1))[:, None]
    nearest = np.abs(distances).argmin(1)
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[touched] = d[nearest] - distances[np.arange(n), nearest]
    new_vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


@dataclass
class Spectrum:
    """Mean and scatter (the covariance times n) of some vectors, the scatter by eigenpairs."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Take in one vector."""
        away = x - self.mean
        if self.n:
            self._update(away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        if not other.n:
            return
        away, n = other.mean - self.mean, self.n + other.n
        self._update(away * np.sqrt(self.n * other.n / n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._update(vector * np.sqrt(value))
        self.mean, self.n = self.mean + away * (other.n / n), n

    def _update(self, term: np.ndarray) -> None:
        self.values, self.vectors = rank_one(self.values, self.vectors, term)

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def unpack(cls, packed: np.ndarray, size: int) -> Spectrum:
        mean, values, vectors = np.split(packed[1:], [size, 2 * size])
        return cls(float(packed[0]), mean, values, vectors.reshape(size, size))


# -- passes over distributed vectors ------------------------------------------------------

def _matrices(batches: Iterator[pa.RecordBatch], size: int, column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as the rows of a matrix of integers."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _reduced(vectors: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
             merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One array from the arrays that ``summarise`` makes of each partition.

    Arrays are merged in groups on the executors, so that only one reaches the driver.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"state": [summarise(batches).tobytes()]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, packed in zip(batch.column("part").to_pylist(), batch.column("state")):
                state = np.frombuffer(packed.as_buffer(), float)
                held[group] = merge(held[group], state) if group in held else state.copy()
        if held:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(held), pa.int32()),
                                              "state": [s.tobytes() for s in held.values()]})

    states = vectors.mapInArrow(summaries, "state binary").withColumn("part", F.spark_partition_id())
    for groups in GROUPS:
        part = F.pmod("part", F.lit(groups)).cast("int").alias("part")
        states = states.select(part, "state").repartition("part").mapInArrow(merged, "part int, state binary")
    return np.frombuffer(states.first()["state"], float)


def _spectrum(vectors: DataFrame, size: int) -> Spectrum:
    def summarise(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = Spectrum.empty(size)
        for _, x in _matrices(batches, size):
            for row in x.astype(float):
                own.add(row)
        return own.pack()

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = Spectrum.unpack(a, size)
        both.combine(Spectrum.unpack(b, size))
        return both.pack()

    return Spectrum.unpack(_reduced(vectors, summarise, merge), size)


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' coordinates in a basis, centred before multiplying."""
    width = basis.shape[1]

    def summarise(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for _, x in _matrices(batches, len(mean)):
            y = (x - mean) @ basis
            total += y.T @ y
        return total.ravel()

    return _reduced(vectors, summarise, np.add).reshape(width, width) / n


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Coordinates of every embedding along the directions of greatest variance.

    Entries are taken in whole steps of 1 / ``scale``, rounded down, and the covariance is
    that of the distinct vectors, so copies don't weigh more.  Returns a row for each
    embedding and component, with the columns of ``SCHEMA``: the number of distinct vectors,
    the squared distance from their mean in steps times n (null where no long holds it), the
    coordinate at variance one, the component's share of all variance, and how far the
    covariance of the coordinates is from the identity at most.

    Embeddings that are null, empty, or hold null, NaN, infinite or huge entries (2**54 and
    beyond) are left out, and so are those of another length than most.  Directions without
    variance are no components: one distinct vector alone gives no rows.  Repeated rows are
    returned as often as they come.
    """
    spark = embeddings.sparkSession
    steps = F.transform("vector", lambda c: F.floor(F.lit(scale) * c.cast("double")))
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = (embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
            .where(F.size("vector") > 0).where(usable).select("vec_id", steps.alias("x")))
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))      # few bytes, but much work
    distinct = written(rows.select("x").distinct().repartition(tasks), "distinct-vectors")
    n = distinct.count()
    sums = (distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect())
    totals = [int(r["total"]) for r in sorted(sums, key=lambda r: r["pos"])]
    mean = np.array([total / n for total in totals])

    basis, _ = np.linalg.qr(_spectrum(distinct, size).vectors)
    values, turn = np.linalg.eigh(_covariance(distinct, n, mean, basis))
    chosen = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * values.sum()]
    if not chosen:
        return spark.createDataFrame([], SCHEMA)
    directions = (basis @ turn)[:, chosen]
    directions *= np.sign(directions[np.abs(directions).argmax(0), range(len(chosen))])
    directions /= np.sqrt((directions ** 2).sum(0))
    explained = values[chosen] / values.sum()
    scaled = directions / np.sqrt(values[chosen])
    error = float(np.abs(_covariance(distinct, n, mean, scaled) - np.eye(len(chosen))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(chosen)
        for batch, x in _matrices(batches, size):
            exact = x.astype(object)         # whole numbers of any size
            if (int(np.abs(x).max()) * n + max(map(abs, totals))) ** 2 * size < 2 ** 63:
                exact = x
            away = exact * n - np.array(totals, exact.dtype)
            deviation = pa.array([d if d < 2 ** 63 else None for d in (away * away).sum(1).tolist()], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))], names=SCHEMA_NAMES)

    return rows.mapInArrow(coordinates, SCHEMA.replace("vec_id long", f"vec_id {rows.schema['vec_id'].dataType.simpleString()}"))


SCHEMA_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
