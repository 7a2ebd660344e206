"""Withdrawing snapshots, trial rebuilds, mining returns and coins matched across feeds."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb
import pytest

import brute
from conftest import data_dir, landed
from snapfold import jobs
from snapfold.operators import mining, peers, reports
from snapfold.operators.archive import Archive

HOUR = 1_709_251_200


def snapshot(feed, second, *coins):
    """A made-up landed snapshot; each coin gives the keys that matter."""
    rest = {"currentBlocks": "1", "difficulty": "1", "reward": "1", "networkhashrate": "1", "avgHash": "1"}
    return f"{feed}_{HOUR + second}.json", json.dumps([rest | c for c in coins])


def coin(symbol, name="n", algo="x", **more):
    return {"symbol": symbol, "name": name, "algo": algo} | more


def test_withdrawal_leaves_what_a_replay_without_the_files_gives(spark):
    folder = data_dir("odd")
    rows = duckdb.sql(f"select path, file_name, landed_at, payload from '{folder}/snapshot_files.parquet'").fetchall()
    files = [dict(zip(["path", "file_name", "landed_at", "payload"], r)) for r in rows]
    start, end = datetime(2024, 4, 1), datetime(2024, 5, 1)
    before = brute.Model(files)
    gone = {s["file_name"] for s in before.snaps if start <= s["scrape_time"] < end}
    assert gone
    after = brute.Model([f for f in files if f["file_name"] not in gone])
    old, new = ({(r["feed"], r["scrape_time"], r["symbol"]) for r in m.status_log()} for m in (before, after))
    root = jobs.new_run_dir(spark, "withdraw-test")
    got = [(r.feed, r.scrape_time, r.symbol, r.change)
           for r in jobs.withdraw_snapshots(spark, folder, root=root).collect()]
    assert sorted(got) == sorted([(*k, "removed") for k in old - new] + [(*k, "added") for k in new - old])
    with pytest.raises(ValueError, match="withdrawn"):
        jobs.ingest_snapshot(spark, folder, sorted(gone)[0], root=root)


def test_shadow_rebuild_drops_its_tables(spark):
    folder = data_dir("odd")
    got = {(r.feed, r.symbol): r.difference for r in jobs.shadow_rebuild(spark, folder, database="trial").collect()}
    live = {(r.feed, r.symbol): (r.name, r.algo) for r in jobs.state_table(spark, folder, "currency").collect()}
    rebuilt = {(r.feed, r.symbol): (r.name, r.algo) for r in jobs.replay_currency(spark, folder).collect()}
    assert got == {k: "missing" if k not in rebuilt else "new" if k not in live else "changed"
                   for k in live.keys() | rebuilt.keys() if live.get(k) != rebuilt.get(k)}
    assert not spark.catalog.listTables("trial")


def test_dimension_difference_compares_nulls(spark):
    ddl = "feed string, symbol string, name string, algo string"
    live = spark.createDataFrame([("f", "A", None, "x"), ("f", "B", None, "x"), ("f", "C", "c", "x")], ddl)
    rebuilt = spark.createDataFrame([("f", "A", None, "x"), ("f", "B", "b", "x"), ("f", "D", None, None)], ddl)
    assert {(r.symbol, r.difference) for r in reports.dimension_difference(live, rebuilt).collect()} == {
        ("B", "changed"), ("C", "missing"), ("D", "new")}


def test_mining_backtest(spark):
    a, b = (lambda price, **k: coin("A", price=price, **k)), (lambda price, **k: coin("B", price=price, **k))
    files = [snapshot("f", 0, a("2"), b(1.5), coin("C", algo="y", price="1e9")),
             snapshot("f", 3600, a("1"), b("3", difficulty="2")),         # B pays 1.5 an hour
             snapshot("f", 10800, a("-4"), b("0")),                       # nobody is paid
             snapshot("f", 14400, a("5"), b("5")),                        # equal: A counts
             snapshot("f", 18000, a("100"), b("1"))]                      # the last has no length
    [row] = mining.mining_backtest(Archive(landed(spark, files))).collect()
    assert tuple(row) == ("f", "x", 2 + 2 * 1.5 + 5, 2, "B", 1.5 + 3 + 5)


def test_matched_coins(spark):
    files = [snapshot("a", 0, coin("X", "Gold"), coin("Y", "  "), coin("Z", "Tin", "y")),
             snapshot("a", 60, coin("X", "Silver")),
             snapshot("b", 0, coin("G", " gold "), coin("Y", " "), coin("Z", "tin", "x")),
             snapshot("c", 0, coin("S", "SILVER"), coin("X", "Iron"))]
    got = {(r.feed, r.symbol): (r.coin_feed, r.coin_symbol, r.n_listings)
           for r in peers.match_coins(Archive(landed(spark, files))).collect()}
    alone = [("a", "Y"), ("a", "Z"), ("b", "Y"), ("b", "Z"), ("c", "X")]
    assert got == {k: (*k, 1) for k in alone} | {k: ("a", "X", 3) for k in [("a", "X"), ("b", "G"), ("c", "S")]}


def test_late_arrivals_behind_a_far_future_name(spark):
    files = [("f_32503680000.json", "[]"), *[(f"f_{HOUR + s}.json", "[]") for s in (50, 10, 30, 90, 20)]]
    got = {r.file_name: r.newer_before for r in reports.late_arrivals(Archive(landed(spark, files))).collect()}
    assert got == {f"f_{HOUR + s}.json": n for s, n in ((50, 1), (10, 2), (30, 2), (90, 1), (20, 4))}
