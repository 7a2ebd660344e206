"""Steady periods of hash rates and coins that move together, against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from conftest import data_dir
from snapfold import jobs
from snapfold.operators import hashrates


def cost(values, penalty, sizes):
    """What a cut into periods of these sizes costs."""
    parts = np.split(np.array(values), np.cumsum(sizes)[:-1])
    return penalty * len(sizes) + sum(float(((p - p.mean()) ** 2).sum()) for p in parts)


def least_cost(values, penalty):
    """The least cost of any cut, by trying every start of every period."""
    x = np.array(values) - values[0]
    s, q = (np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x))
    best = np.zeros(len(x) + 1)
    for end in range(1, len(x) + 1):
        start = np.arange(end)
        best[end] = (best[:end] + penalty + q[end] - q[:end] - (s[end] - s[:end]) ** 2 / (end - start)).min()
    return best[-1]


@pytest.fixture(scope="module")
def captured(spark):
    """The archive, and by feed and capture time the coins of the snapshot that counts."""
    archive = jobs.archive_of(spark, data_dir("sf0.1"))
    last = {}
    for r in archive.manifest.where("verdict = 'accepted' AND epoch IS NOT NULL").orderBy("seq").collect():
        last[r.feed, r.epoch] = r.file_name
    snaps = {time: {} for time in last}                             # some hold no coins
    for r in archive.accepted_records().where("epoch IS NOT NULL").select(
            "feed", "epoch", "scrape_time", "file_name", "symbol", "algo", "hash_rate").collect():
        if r.file_name == last[r.feed, r.epoch]:
            snaps[r.feed, r.epoch][r.symbol] = r
    yield archive, snaps
    archive.unpersist()


@pytest.mark.parametrize("penalty", [0.01, 0.5, 3.0])
def test_no_cut_is_cheaper(penalty):
    rng = random.Random(7)
    for n in (1, 2, 3, 40, 300):
        for noise in (0.0, 0.05, 1.0):
            level, values = 20.0, []
            for _ in range(n):
                level += rng.choice([-2, 1]) if rng.random() < 0.05 else 0
                values.append(level + rng.gauss(0, noise))
            periods = hashrates.steady_periods(enumerate(values), penalty)
            assert [p[0] for p in periods] == [0, *[p[1] + 1 for p in periods[:-1]]] and periods[-1][1] == n - 1
            assert math.isclose(cost(values, penalty, [p[2] for p in periods]), least_cost(values, penalty), abs_tol=1e-6)


def test_planted_shifts_are_found_in_a_long_history():
    rng = random.Random(3)
    values = [[10, 12, 11][i // 10_000] + rng.gauss(0, 0.1) for i in range(30_000)]
    periods = hashrates.steady_periods(enumerate(values), 5.0)
    assert [p[:3] for p in periods] == [(0, 9_999, 10_000), (10_000, 19_999, 10_000), (20_000, 29_999, 10_000)]


def test_regimes_cut_every_coin_s_readings_at_least_cost(captured):
    archive, snaps = captured
    readings, periods = defaultdict(list), defaultdict(list)
    for (feed, _), coins in sorted(snaps.items()):
        for r in coins.values():
            if r.hash_rate and r.hash_rate > 0:
                readings[feed, r.symbol].append((r.scrape_time, math.log(r.hash_rate)))
    for r in hashrates.hashrate_regimes(archive).orderBy("start_time").collect():
        periods[r.feed, r.symbol].append(r)
    assert periods.keys() == readings.keys() and len(readings) > 100
    for coin, own in readings.items():
        at, values = 0, [v for _, v in own]
        for p in periods[coin]:
            part = own[at:at + p.n_readings]
            assert (p.start_time, p.end_time) == (part[0][0], part[-1][0])
            assert math.isclose(p.level, math.exp(sum(v for _, v in part) / len(part)), rel_tol=1e-9)
            at += p.n_readings
        assert at == len(own)
        assert cost(values, 0.5, [p.n_readings for p in periods[coin]]) <= least_cost(values, 0.5) + 1e-6


def test_pairs_that_move_together_equal_a_comparison_of_all(captured):
    archive, snaps = captured
    pairs, before = defaultdict(list), {}
    for (feed, _), coins in sorted(snaps.items()):
        old = before.get(feed, {})
        before[feed] = coins
        changes = [(s, r.algo, math.log(r.hash_rate) - math.log(old[s].hash_rate)) for s, r in sorted(coins.items())
                   if r.hash_rate and s in old and old[s].hash_rate]
        for (a, algo, x), (b, other, y) in combinations(changes, 2):
            if algo == other:
                pairs[feed, a, b].append((x, y))
    expected = {}
    for pair, both in pairs.items():
        x, y = np.array(both).T
        if len(both) >= 20 and np.ptp(x) > 0 and np.ptp(y) > 0:
            expected[pair] = len(both), float(np.corrcoef(x, y)[0, 1])
    for limit in (0.5, 0.1):
        found = {(r.feed, r.symbol_a, r.symbol_b): (r.n_changes, r.correlation)
                 for r in hashrates.coins_moving_together(archive, min_correlation=limit).collect()}
        assert found and found.keys() == {k for k, (_, c) in expected.items() if abs(c) >= limit}
        assert all(n == expected[k][0] and math.isclose(c, expected[k][1], abs_tol=1e-9) for k, (n, c) in found.items())
