"""The Spark jobs against a one-snapshot-at-a-time model, on the test tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is the
regular small scale.
"""

from __future__ import annotations

from datetime import timezone
from decimal import Decimal

import duckdb
import pytest

import brute
from conftest import data_dir
from snapfold import jobs
from snapfold.operators import history, replay, reports
from snapfold.plans.catchup import catch_up
from snapfold.plans.loads import State

SCALES = ["odd", "sf0.01"]
MEASURES = ["current_blocks", "difficulty", "reward", "hash_rate", "avg_hash_rate"]


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


_cache = {}


def model_of(name):
    if name not in _cache:
        d = data_dir(name)
        rows = duckdb.sql(f"select path, file_name, landed_at, payload "
                          f"from '{d}/snapshot_files.parquet'").fetchall()
        _cache[name] = brute.Model([dict(zip(["path", "file_name", "landed_at", "payload"], r))
                                    for r in rows])
    return _cache[name]


@pytest.fixture(params=SCALES)
def case(request, spark):
    d = data_dir(request.param)
    return jobs.archive_of(spark, d), model_of(request.param), d


def test_manifest(case):
    a, m, _ = case
    got = {r.file_name: (r.feed, r.verdict, list(r.reasons), r.seq, r.n_records)
           for r in a.manifest.collect()}
    exp = {s["file_name"]: (s["feed"], s["verdict"], s["reasons"], s["seq"], s["n_records"])
           for s in m.snaps}
    assert got == exp


def test_replay_tables(case):
    a, m, _ = case
    key = lambda r: (r["feed"], r["scrape_time"], r["symbol"], tuple(norm(r[c]) for c in MEASURES))
    got = sorted(key(r.asDict()) for r in replay.replay_status_log(a).collect())
    assert got == sorted(key(r) for r in m.status_log())
    got = sorted(key(r.asDict()) for r in replay.replay_status_latest(a).collect())
    assert got == sorted(key(r) for r in m.status_latest())
    dim, hist = m.currency()
    assert {(r.feed, r.symbol): (r.name, r.algo, norm(r.db_update_time))
            for r in replay.replay_currency(a).collect()} == dim
    assert {(r.feed, r.symbol, r.name, r.algo): norm(r.db_update_time)
            for r in replay.replay_currency_history(a).collect()} == hist


def test_catch_up(case, spark):
    a, m, d = case
    q = lambda t: duckdb.sql(f"select * from '{d}/{t}.parquet'").fetchall()
    cur = {(r[0], r[1]): (r[2], r[3], norm(r[4])) for r in q("currency")}
    hist = {(r[0], r[1], r[2], r[3]): norm(r[4]) for r in q("currency_historical")}
    cols = ["feed", "scrape_time", "symbol"] + MEASURES
    sql = f"select {','.join(cols)} from '{d}/network_status_latest.parquet'"
    lat = {}
    for r in duckdb.sql(sql).fetchall():
        lat.setdefault(r[0], []).append(dict(zip(cols, r)))
    ecur, ehist, _, elat, eapp = brute.catch_up(m, cur, hist, [], lat)
    state = State(*[jobs.state_table(spark, d, t) for t in
                    ("currency", "currency_historical", "network_status", "network_status_latest")])
    out = catch_up(a, state)
    assert {(r.feed, r.symbol): (r.name, r.algo, norm(r.db_update_time))
            for r in out["currency"].collect()} == ecur
    assert {(r.feed, r.symbol, r.name, r.algo): norm(r.db_update_time)
            for r in out["currency_historical"].collect()} == ehist
    key = lambda r: (r["feed"], r["scrape_time"], r["symbol"], tuple(norm(r[c]) for c in MEASURES))
    assert sorted(key(r.asDict()) for r in out["appended_status"].collect()) == \
        sorted(key(r) for r in eapp)
    assert sorted(key(r.asDict()) for r in out["network_status_latest"].collect()) == \
        sorted(key(r) for rs in elat.values() for r in rs)


def test_history_reports(case):
    a, m, _ = case
    assert {r.file_name: (r.n_added, r.n_dropped, r.n_kept)
            for r in history.listing_churn(a).collect()} == brute.listing_churn(m)
    assert {(r.feed, r.symbol, r.first_seq, r.last_seq, r.n_snapshots)
            for r in history.presence_runs(a).collect()} == brute.presence_runs(m)
    assert {(r.feed, r.symbol): (r.current_blocks, r.since_time, r.n_snapshots)
            for r in history.stale_coins(a).collect()} == brute.stale_coins(m)
    assert {(r.feed, r.symbol, r.name, r.algo, r.valid_from, r.valid_to, r.n_appearances)
            for r in history.version_intervals(a).collect()} == brute.version_intervals(m)
    assert {(r.feed, r.symbol, r.scrape_time): (r.old_reward, r.new_reward)
            for r in history.reward_changes(a).collect()} == brute.pairs(m, "reward")
    assert {(r.feed, r.symbol, r.scrape_time): (r.old_difficulty, r.new_difficulty)
            for r in history.difficulty_retargets(a).collect()} == brute.pairs(m, "difficulty")
    assert {r.feed: (r.n_records, r.n_logged, r.n_new, r.n_changed, r.n_null)
            for r in history.log_compression(a).collect()} == brute.log_compression(m)


def test_coin_renames(case):
    a, m, _ = case
    exp = set()
    for f, ss in m.by_feed.items():
        last = {}
        for s in ss:
            if s["verdict"] not in ("accepted", "status_rejected"):
                continue
            for r in m.typed(s):
                p = last.get(r["symbol"])
                if p is not None and p != (r["name"], r["algo"]):
                    exp.add((f, r["symbol"], s["scrape_time"]) + p + (r["name"], r["algo"]))
                last[r["symbol"]] = (r["name"], r["algo"])
    assert {tuple(r) for r in history.coin_renames(a).collect()} == exp


def test_feed_reports(case):
    a, m, _ = case
    assert {r.file_name: r.newer_before for r in reports.late_arrivals(a).collect()} == \
        brute.late_arrivals(m)
    assert {(r.feed, r.gap_start, r.gap_end, r.gap_seconds)
            for r in reports.feed_gaps(a).collect()} == brute.feed_gaps(m)


def test_tiny_buckets_cross_every_edge(spark):
    """Buckets of three snapshots and forty ranges of arrival: every carry across a bucket edge is used."""
    from snapfold.operators.archive import Archive
    d = data_dir("odd")
    m = model_of("odd")
    a = Archive(jobs.snapshot_files(spark, d), arrival_ranges=40, seq_bucket=3)
    got = {r.file_name: (r.seq, r.arank is not None) for r in a.manifest.collect()}
    assert got == {s["file_name"]: (s["seq"], s["verdict"] == "accepted") for s in m.snaps}
    dim, hist = m.currency()
    assert {(r.feed, r.symbol): (r.name, r.algo, norm(r.db_update_time))
            for r in replay.replay_currency(a).collect()} == dim
    assert {(r.feed, r.symbol, r.name, r.algo, r.valid_from, r.valid_to, r.n_appearances)
            for r in history.version_intervals(a).collect()} == brute.version_intervals(m)
    assert {(r.feed, r.symbol, r.first_seq, r.last_seq, r.n_snapshots)
            for r in history.presence_runs(a).collect()} == brute.presence_runs(m)
    assert {r.file_name: r.newer_before for r in reports.late_arrivals(a, 600).collect()} == \
        brute.late_arrivals(m)
    assert {(r.feed, r.gap_start, r.gap_end, r.gap_seconds)
            for r in reports.feed_gaps(a, bucket_seconds=600).collect()} == brute.feed_gaps(m)
    a.unpersist()
