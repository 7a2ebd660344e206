"""Parsing, checks and record-level reports against the one-by-one model."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

import brute
from conftest import data_dir
from snapfold import jobs
from snapfold.operators import parse, checks, history, reports, replay
from test_against_model import MEASURES, model_of, norm

KEYS8 = ("symbol", "name", "algo", "currentBlocks", "difficulty", "reward", "networkhashrate",
         "avgHash")


@pytest.fixture(params=["odd", "sf0.01"])
def case(request, spark):
    d = data_dir(request.param)
    return jobs.archive_of(spark, d), model_of(request.param), d


def decodable(m):
    return [s for s in m.snaps if s["recs"] is not None]


def test_explode_and_stamp(case):
    a, m, _ = case
    got = {(r.file_name, r.pos): dict(r.record) for r in parse.explode_payload(a).collect()}
    exp = {(s["file_name"], i): r for s in decodable(m) for i, r in enumerate(s["recs"])}
    assert got == exp
    got = {(r.file_name, r.pos): (r.symbol, r.scrape_time)
           for r in parse.stamp_scrape_time(a).collect()}
    assert got == {(s["file_name"], i): (r.get("symbol"), s["scrape_time"])
                   for s in decodable(m) for i, r in enumerate(s["recs"])}


def test_parse_projections(case):
    a, m, _ = case
    got = sorted((r.file_name, r.pos, r.symbol, r.name, r.algo)
                 for r in parse.parse_currencies(a).collect())
    exp = sorted((s["file_name"], i, r.get("symbol"), r.get("name"), r.get("algo"))
                 for s in m.snaps if s["verdict"] != "rejected" for i, r in enumerate(s["recs"]))
    assert got == exp
    got = sorted((r.file_name, r.symbol, tuple(norm(r[c]) for c in MEASURES))
                 for r in parse.parse_network_status(a).collect())
    exp = sorted((r["file_name"], r["symbol"], tuple(norm(r[c]) for c in MEASURES))
                 for s in m.snaps if s["verdict"] == "accepted" for r in m.typed(s))
    assert got == exp


def test_casts_and_checks(case):
    a, m, _ = case
    exp_int, exp_dec, exp_payload = set(), set(), set()
    for s in m.snaps:
        if s["recs"] is None:
            exp_payload.add((s["file_name"], None, None, "bad_json", None))
            continue
        for i, r in enumerate(s["recs"]):
            for k in KEYS8:
                if k not in r:
                    exp_payload.add((s["file_name"], i, k, "missing_key", None))
            for k, c, integer, scale, digits in brute.MEASURES:
                if k not in r:
                    continue
                v = brute.exact(r[k], integer, scale, digits)
                ok = r[k] is None or v is not None
                if not ok:
                    exp_payload.add((s["file_name"], i, k, "bad_number", r[k]))
                if integer:
                    exp_int.add((s["file_name"], i, k, r[k], None if v is None else int(v), ok))
                else:
                    exp_dec.add((s["file_name"], i, k, r[k], None if v is None else norm(v), ok))
    got = {(r.file_name, r.pos, r.field, r.raw, None if r.value is None else int(r.value), r.ok)
           for r in parse.cast_integer(a).collect()}
    assert got == exp_int
    got = {(r.file_name, r.pos, r.field, r.raw,
            norm(r.value18 if r.value18 is not None else r.value8), r.ok)
           for r in parse.cast_decimal(a).collect()}
    assert got == exp_dec
    assert {tuple(r) for r in checks.check_payload(a).collect()} == exp_payload
    recs = [(s, i, r) for s in decodable(m) for i, r in enumerate(s["recs"])]
    assert {(r.file_name, r.pos, r.field) for r in checks.check_not_null(a).collect()} == \
        {(s["file_name"], i, k) for s, i, r in recs for k in ("symbol", "name", "algo")
         if r.get(k) is None}
    assert {(r.file_name, r.pos, r.field, r.len) for r in checks.check_length(a).collect()} == \
        {(s["file_name"], i, k, len(r[k])) for s, i, r in recs
         for k, n in brute.MAXLEN.items() if r.get(k) is not None and len(r[k]) > n}
    counts = defaultdict(int)
    for s, i, r in recs:
        if r.get("symbol") is not None:
            counts[(s["feed"], s["file_name"], r["symbol"])] += 1
    assert {(r.feed, r.file_name, r.symbol, r.cnt) for r in checks.check_unique_key(a).collect()} \
        == {k + (c,) for k, c in counts.items() if c > 1}


def test_record_reports(case):
    a, m, _ = case
    acc = [r for s in m.snaps if s["verdict"] == "accepted" for r in m.typed(s)]
    by_coin = defaultdict(list)
    for r in acc:
        by_coin[(r["feed"], r["symbol"])].append(r)
    exp = set()
    for k, rows in by_coin.items():
        for c in MEASURES:
            nulls = [r for r in rows if r[c] is None]
            if nulls:
                exp.add(k + (c, len(nulls), len(rows), max(r["scrape_time"] for r in nulls)))
    assert {(r.feed, r.symbol, r.measure, r.n_null, r.n_records, r.last_null)
            for r in reports.null_readings(a).collect()} == exp
    exp = {}
    for k, rows in by_coin.items():
        rows = [r for r in rows if r["current_blocks"] is not None]
        times = sorted({r["scrape_time"] for r in rows})
        if len(times) >= 2:
            f = next(r for r in rows if r["scrape_time"] == times[0])
            last = next(r for r in rows if r["scrape_time"] == times[-1])
            hours = (times[-1] - times[0]).total_seconds() / 3600
            exp[k] = (times[0], times[-1],
                      (last["current_blocks"] - f["current_blocks"]) / hours)
    got = {(r.feed, r.symbol): (r.first_time, r.last_time, r.blocks_per_hour)
           for r in reports.block_rate(a).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k][:2] == exp[k][:2] and abs(got[k][2] - exp[k][2]) < 1e-6 for k in exp)
    day = defaultdict(list)
    for r in acc:
        day[(r["feed"], r["symbol"], r["scrape_time"].date())].append(r)
    exp = set()
    for k, rows in day.items():
        d = [r["difficulty"] for r in rows if r["difficulty"] is not None]
        b = [r["current_blocks"] for r in rows if r["current_blocks"] is not None]
        exp.add(k + (len(rows), norm(min(d)) if d else None, norm(max(d)) if d else None,
                     max(b) if b else None))
    assert {(r.feed, r.symbol, r.day, r.n_readings, norm(r.min_difficulty),
             norm(r.max_difficulty), r.max_blocks)
            for r in reports.daily_status_rollup(a).collect()} == exp
    top = set()
    snaps = defaultdict(list)
    for r in acc:
        snaps[r["file_name"]].append(r)
    for fn, rows in snaps.items():
        ranked = sorted((r for r in rows if r["hash_rate"] is not None),
                        key=lambda r: (-r["hash_rate"], r["symbol"].encode("utf-8")))
        for i, r in enumerate(ranked[:5], 1):
            top.add((fn, i, r["symbol"], r["hash_rate"]))
    assert {(r.file_name, r.rank, r.symbol, int(r.hash_rate))
            for r in reports.top_hashrate_per_snapshot(a).collect()} == top


def test_log_reads(case):
    a, m, _ = case
    log = m.status_log()
    by = defaultdict(list)
    for r in log:
        by[(r["feed"], r["symbol"])].append(r)
    assert {(r.feed, r.symbol): r.cnt for r in reports.count_by_key(
        replay.replay_status_log(a)).collect()} == {k: len(v) for k, v in by.items()}
    got = {(r.feed, r.symbol): r.scrape_time
           for r in reports.latest_for_key(replay.replay_status_log(a)).collect()}
    assert got == {k: max(r["scrape_time"] for r in v) for k, v in by.items()}
    t = datetime(2024, 5, 1)
    got = {(r.feed, r.symbol): r.scrape_time
           for r in reports.status_as_of(replay.replay_status_log(a), t).collect()}
    exp = {}
    for k, v in by.items():
        before = [r["scrape_time"] for r in v if r["scrape_time"] <= t]
        if before:
            exp[k] = max(before)
    assert got == exp
    exp = set()
    for k, v in by.items():
        v = sorted(v, key=lambda r: r["scrape_time"])
        for p, c in zip([None] + v, v):
            bd = None if p is None or p["current_blocks"] is None or c["current_blocks"] is None \
                else c["current_blocks"] - p["current_blocks"]
            dd = None if p is None or p["difficulty"] is None or c["difficulty"] is None \
                else norm(c["difficulty"] - p["difficulty"])
            exp.add(k + (c["scrape_time"], None if p is None else p["scrape_time"], bd, dd))
    assert {(r.feed, r.symbol, r.scrape_time, r.prev_scrape_time, r.blocks_delta,
             norm(r.difficulty_delta))
            for r in reports.reading_deltas(replay.replay_status_log(a)).collect()} == exp


def test_feed_daily_stats(case):
    a, m, _ = case
    exp = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for s in m.snaps:
        e = exp[(s["feed"], s["scrape_time"].date())]
        e[0] += 1
        e[{"accepted": 1, "status_rejected": 2, "rejected": 3}[s["verdict"]]] += 1
        if s["verdict"] == "accepted":
            e[4] += s["n_records"]
        landed = norm(s["landed_at"])
        if landed > s["scrape_time"] + timedelta(seconds=3600):
            e[5] += 1
    got = {(r.feed, r.day): [r.n_snapshots, r.n_accepted, r.n_status_rejected, r.n_rejected,
                             r.n_records, r.n_late]
           for r in reports.feed_daily_stats(a).collect()}
    assert got == dict(exp)


def test_lifespans(case):
    a, m, _ = case
    exp = {}
    for f in m.by_feed:
        acc = brute.accepted(m, f)
        last = {r["symbol"] for r in m.typed(acc[-1])} if acc else set()
        for s in acc:
            for r in m.typed(s):
                k = (f, r["symbol"])
                e = exp.setdefault(k, [s["scrape_time"], s["scrape_time"], 0, r["symbol"] in last])
                e[0] = min(e[0], s["scrape_time"])
                e[1] = max(e[1], s["scrape_time"])
                e[2] += 1
    assert {(r.feed, r.symbol): [r.first_seen, r.last_seen, r.n_snapshots, r.listed_at_end]
            for r in history.coin_lifespans(a).collect()} == exp


def test_cross_feed_spread(case):
    a, m, _ = case
    groups = defaultdict(list)
    for s in m.snaps:
        if s["verdict"] == "accepted":
            for r in m.typed(s):
                hour = brute.epoch_ntz(s["epoch"] // 3600 * 3600)
                groups[(r["symbol"], hour)].append(r)
    exp = set()
    for (sym, hour), rows in groups.items():
        feeds = {r["feed"] for r in rows}
        if len(feeds) < 2:
            continue
        b = [r["current_blocks"] for r in rows if r["current_blocks"] is not None]
        d = [r["difficulty"] for r in rows if r["difficulty"] is not None]
        exp.add((sym, hour, len(feeds), len(rows), min(b) if b else None, max(b) if b else None,
                 norm(min(d)) if d else None, norm(max(d)) if d else None))
    got = {(r.symbol, r.hour, r.n_feeds, r.n_readings, r.min_blocks, r.max_blocks,
            norm(r.min_difficulty), norm(r.max_difficulty))
           for r in reports.cross_feed_spread(a).collect()}
    assert got == exp
