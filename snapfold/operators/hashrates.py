"""Where mining power goes: steady periods of each coin's hash rate, and coins whose rates move together."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.archive import Archive
from snapfold.operators.mining import DAY, captured_snapshots
from snapfold.operators.sequence import join_small, previous_within
from snapfold.session import written

# Workers get the functions below by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK = 7 * DAY                # of capture time in one matrix of changes
SLICE = 256                   # coins compared with all others at once
CONSTANT = 1e-12              # share of the squares below which a variance is rounding


def hash_rates(archive: Archive) -> DataFrame:
    """Positive hash rates of every captured snapshot, with the capture time of the one before."""
    snaps = previous_within(captured_snapshots(archive), ["feed"], "epoch", DAY, [], "last").select(
        "file_name", F.col("last.epoch").alias("epoch_before"))
    rates = archive.accepted_records().where("hash_rate > 0").select(
        "feed", "symbol", "algo", "file_name", "epoch", "scrape_time",
        F.log(F.col("hash_rate").cast("double")).alias("log_rate"))
    return join_small(rates, snaps, "file_name", "inner", archive.broadcast_rows, cheap_to_count=True)


@dataclass(slots=True)
class Period:
    """A period still open: its readings, and the cheapest periods before it.

    If its level were x, everything up to now would cost ``n * x * x - 2 * total * x + rest``.
    """

    start: object
    rest: float
    before: tuple | None
    n: int = 0
    total: float = 0.0


def steady_periods(readings: Iterable[tuple[object, float]], penalty: float) -> list[tuple]:
    """The cheapest cut of (time, value) readings: (start, end, number, mean) of each period.

    A cut costs ``penalty`` for each period and the squared distance of each reading from its
    period's mean.  For every level that the open period might have, only the cheapest start is
    remembered.  These are few however long the history is, and the result is exact.
    """
    starts: list[tuple[float, float, Period]] = []     # from level, to level, cheapest period
    cost, closed, origin = 0.0, None, None
    for time, value in readings:
        origin = value if origin is None else origin
        value -= origin
        fresh = Period(time, cost + penalty, closed)
        kept, edge = [], -math.inf
        for low, high, period in starts:
            mean = period.total / period.n
            spare = fresh.rest - (period.rest - period.total * mean)
            if spare > 0:
                reach = math.sqrt(spare / period.n)
                low, high = max(low, mean - reach), min(high, mean + reach)
                if low < high:
                    if edge < low:
                        kept.append((edge, low, fresh))
                    kept.append((low, high, period))
                    edge = high
        if edge < math.inf:
            kept.append((edge, math.inf, fresh))
        starts = kept
        for period in {id(p): p for _, _, p in starts}.values():
            period.n += 1
            period.total += value
            period.rest += value * value
        cost, best = math.inf, None
        for low, high, period in starts:
            level = min(max(period.total / period.n, low), high)
            here = (period.n * level - 2 * period.total) * level + period.rest
            if here < cost:
                cost, best = here, period
        closed = (best.before, (best.start, time, best.n, best.total / best.n + origin))
    periods = []
    while closed is not None:
        closed, period = closed
        periods.append(period)
    return periods[::-1]


def hashrate_regimes(archive: Archive, penalty: float = 0.5) -> DataFrame:
    """Periods in which a coin's hash rate kept its level, by the logarithms of its readings.

    Each coin's readings stream through one task in order; it holds the coin's periods, not its
    readings.
    """
    schema = pa.schema([("feed", pa.string()), ("symbol", pa.string()), ("start_time", pa.timestamp("us")),
                        ("end_time", pa.timestamp("us")), ("n_readings", pa.int64()), ("level", pa.float64())])

    def periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        found = ((*coin, start, end, n, math.exp(mean))
                 for coin, own in groupby(readings, itemgetter(0, 1))
                 for start, end, n, mean in steady_periods((r[2:] for r in own), penalty))
        for rows in batched(found, 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (hash_rates(archive).select("feed", "symbol", "scrape_time", "log_rate")
            .repartition("feed", "symbol").sortWithinPartitions("feed", "symbol", "scrape_time")
            .mapInArrow(periods, "feed string, symbol string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                 "n_readings bigint, level double"))


def _pair_sums(changes: pd.DataFrame) -> pd.DataFrame:
    """For all pairs of coins with a change in the same snapshot, the sums that a correlation needs."""
    table = changes.pivot(index="epoch", columns="symbol", values="change")
    symbols, x = table.columns.to_numpy(), table.to_numpy()
    seen = (~np.isnan(x)).astype(float)
    x = np.nan_to_num(x)
    parts = []
    for i in range(0, len(symbols), SLICE):
        own, own_seen = x[:, i:i + SLICE].T, seen[:, i:i + SLICE].T
        n = own_seen @ seen
        a, b = np.nonzero(np.triu(n, i + 1))
        sums = {"n": n, "a": own @ seen, "b": own_seen @ x, "aa": own ** 2 @ seen, "bb": own_seen @ x ** 2, "ab": own @ x}
        parts.append(pd.DataFrame({"symbol_a": symbols[i + a], "symbol_b": symbols[b]} |
                                  {k: v[a, b] for k, v in sums.items()}))
    return pd.concat(parts).assign(feed=changes["feed"].iloc[0])


def coins_moving_together(archive: Archive, min_changes: int = 20, min_correlation: float = 0.5) -> DataFrame:
    """Pairs of a feed's coins of one algorithm whose hash rates rise and fall together, or oppositely.

    A week's changes of one algorithm form a matrix, whose products hold the sums of all its
    pairs.  So a pair brings one row a week to the shuffle, not one for each snapshot.  Coins
    that changed too rarely, or always alike, can't correlate and are left out before.
    """
    rates = written(hash_rates(archive), "hash-rates")
    before = rates.select("feed", "symbol", F.col("epoch").alias("epoch_before"), F.col("log_rate").alias("log_before"))
    changes = written(rates.where("algo IS NOT NULL").join(before, ["feed", "symbol", "epoch_before"]).select(
        "feed", "symbol", "algo", "epoch", (F.col("log_rate") - F.col("log_before")).alias("change")), "changes")
    moving = changes.groupBy("feed", "symbol").agg(
        F.count("*").alias("n"), F.min("change").alias("least"), F.max("change").alias("most")).where(
        (F.col("n") >= min_changes) & (F.col("least") < F.col("most")))
    sums = (changes.join(moving.select("feed", "symbol"), ["feed", "symbol"], "left_semi")
            .groupBy("feed", "algo", F.floor(F.col("epoch") / WEEK).alias("week"))
            .applyInPandas(_pair_sums, "feed string, symbol_a string, symbol_b string, n double, a double, b double, "
                                       "aa double, bb double, ab double"))
    pairs = sums.groupBy("feed", "symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "a", "b", "aa", "bb", "ab")]).where(F.col("n") >= min_changes)
    spread_a, spread_b = (F.expr(f"{s}{s} - {s} * {s} / n") for s in "ab")
    varies = (spread_a > CONSTANT * F.col("aa")) & (spread_b > CONSTANT * F.col("bb"))
    correlation = F.when(varies, F.expr("ab - a * b / n") / F.sqrt(spread_a) / F.sqrt(spread_b))
    return pairs.select("feed", "symbol_a", "symbol_b", F.col("n").cast("long").alias("n_changes"),
                        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)).alias("correlation"), varies.alias("varies")
                        ).where(F.col("varies") & (F.abs("correlation") >= min_correlation)).drop("varies")
