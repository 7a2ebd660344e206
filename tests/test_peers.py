"""Comparing and merging feeds that report on the same coins.  All snapshots are made up."""

from __future__ import annotations

import json
from decimal import Decimal

from conftest import landed
from snapfold.operators import peers
from snapfold.operators.archive import Archive

HOUR = 1_709_251_200


def snapshot(feed, second, *coins):
    """A landed snapshot of (symbol, height, difficulty) coins."""
    return f"{feed}_{HOUR + second}.json", json.dumps([
        {"symbol": s, "name": s, "algo": "x", "currentBlocks": b, "difficulty": d, "reward": None,
         "networkhashrate": "1", "avgHash": "1"} for s, b, d in coins])


def archive(spark):
    return Archive(landed(spark, [
        snapshot("a", 5, ("X", "10", "1"), ("Y", "7", "5")), snapshot("a", 900, ("X", "12", "2")),
        snapshot("b", 60, ("X", "11", "9"), ("Y", "7", None)), snapshot("c", 70, ("X", "12", "3"), ("Z", "1", "1")),
        snapshot("c", 3700, ("X", "99", "1")), snapshot("d", 80, ("X", None, "4"))]))


def test_feed_lag_ranking(spark):
    got = {r.feed: (r.n_compared, r.n_behind, r.behind_share, r.rank)
           for r in peers.feed_lag_ranking(archive(spark)).collect()}
    assert got == {"a": (2, 0, 0.0, 1), "b": (2, 1, 0.5, 3), "c": (1, 0, 0.0, 1)}


def test_merge_feeds(spark):
    rows = peers.merge_feeds(archive(spark)).collect()
    got = {(r.symbol, r.hour.hour): (r.n_feeds, r.current_blocks, r.difficulty, r.reward) for r in rows}
    assert got == {("X", 0): (4, 12, Decimal(3), None), ("X", 1): (1, 99, Decimal(1), None),
                   ("Y", 0): (2, 7, Decimal(5), None), ("Z", 0): (1, 1, Decimal(1), None)}
