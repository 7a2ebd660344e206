"""Single-load steps, whole-archive jobs and streams."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from snapfold import jobs
from snapfold.operators import replay, reports
from snapfold.plans.catchup import catch_up
from snapfold.plans.loads import State
from test_against_model import MEASURES, model_of


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def first_batches(m):
    out = {}
    for f in m.by_feed:
        acc = brute.accepted(m, f)
        if acc:
            out[f] = acc[0]
    return out


def test_single_steps(spark, folder):
    m = model_of("sf0.01")
    batches = first_batches(m)
    cur = {(r.feed, r.symbol): r for r in jobs.state_table(spark, folder, "currency").collect()}
    hist = {(r.feed, r.symbol, r.name, r.algo) for r in
            jobs.state_table(spark, folder, "currency_historical").collect()}
    latest = defaultdict(dict)
    for r in jobs.state_table(spark, folder, "network_status_latest").collect():
        latest[r.feed][r.symbol] = r.asDict()
    rows = [r for s in batches.values() for r in m.typed(s)]
    assert jobs.stage_batch(spark, folder).count() == len(rows)
    def differs(old, new):
        return old is not None and new is not None and old != new

    changed = {(r["feed"], r["symbol"]) for r in rows if (r["feed"], r["symbol"]) in cur
               and (differs(cur[(r["feed"], r["symbol"])].name, r["name"])
                    or differs(cur[(r["feed"], r["symbol"])].algo, r["algo"]))}
    assert {(r.feed, r.symbol) for r in jobs.filter_changed_attributes(spark, folder).collect()} \
        == changed
    assert {(r.feed, r.symbol) for r in jobs.anti_join_new_keys(spark, folder).collect()} == \
        {(r["feed"], r["symbol"]) for r in rows if (r["feed"], r["symbol"]) not in cur}
    assert {(r.feed, r.symbol) for r in jobs.anti_join_new_versions(spark, folder).collect()} == \
        {(r["feed"], r["symbol"]) for r in rows
         if (r["feed"], r["symbol"], r["name"], r["algo"]) not in hist}
    exp = set()
    for r in rows:
        p = latest[r["feed"]].get(r["symbol"])
        same = p is not None and all(p[c] is not None and r[c] is not None and p[c] == r[c]
                                     for c in MEASURES)
        if not same:
            exp.add((r["feed"], r["symbol"]))
    assert {(r.feed, r.symbol) for r in jobs.anti_join_changed_status(spark, folder).collect()} \
        == exp
    n_log = jobs.state_table(spark, folder, "network_status").count()
    assert jobs.append_rows(spark, folder).count() == n_log + len(exp)
    kept = sum(len(v) for f, v in latest.items() if f not in batches)
    assert jobs.replace_latest(spark, folder).count() == kept + len(rows)
    updated = jobs.update_changed(spark, folder)
    assert updated.count() == len(cur)


def test_streams_match_catch_up_and_resume(spark, folder):
    expected_log = sorted(map(tuple, jobs.catch_up_archive(spark, folder).collect()))
    root = tempfile.mkdtemp(prefix="stream-test-")
    first = jobs.stream_change_log(spark, folder, root)
    given = jobs.state_table(spark, folder, "network_status").count()
    assert first.count() == len(expected_log) - given
    # A restart finds nothing new and adds nothing.
    again = jobs.stream_change_log(spark, folder, root)
    assert again.count() == first.count()
    latest = jobs.stream_ingest(spark, folder, root)
    state = State(*[jobs.state_table(spark, folder, t) for t in
                    ("currency", "currency_historical", "network_status",
                     "network_status_latest")])
    expected_latest = catch_up(jobs.archive_of(spark, folder), state)["network_status_latest"]
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, expected_latest.collect()))


def test_stream_archive_and_validation(spark, folder):
    archived = jobs.stream_archive(spark, folder)
    batch = jobs.archive_snapshots(spark, folder)
    assert sorted(map(tuple, archived.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, jobs.stream_validation(spark, folder).collect())) == \
        sorted(map(tuple, jobs.validate_snapshots(spark, folder).collect()))


def test_hourly_counts(spark, folder):
    m = model_of("sf0.01")
    exp = defaultdict(lambda: [0, 0])
    for s in m.snaps:
        hour = brute.epoch_ntz(s["epoch"] // 3600 * 3600)
        e = exp[(s["feed"], hour)]
        e[0] += 1
        if s["verdict"] == "accepted":
            e[1] += s["n_records"]
    got = {(r.feed, r.window_start): [r.n_snapshots, r.n_records]
           for r in jobs.stream_hourly_counts(spark, folder).collect()}
    assert got == dict(exp)


def test_whole_archive_jobs(spark, folder):
    m = model_of("sf0.01")
    report = {r.feed: r for r in jobs.replay_archive(spark, folder).collect()}
    log = Counter(r["feed"] for r in m.status_log())
    for f, ss in m.by_feed.items():
        r = report[f]
        assert r.n_snapshots == len(ss)
        assert r.n_accepted == sum(s["verdict"] == "accepted" for s in ss)
        assert r.log_rows == log.get(f, 0)
    assert {r.file_name for r in jobs.quarantine_snapshots(spark, folder).collect()} == \
        {s["file_name"] for s in m.snaps if s["verdict"] != "accepted"}
    last_nulls = {(r["feed"], r["symbol"]) for r in m.status_latest()
                  if any(r[c] is None for c in MEASURES)}
    assert {(r.feed, r.symbol) for r in jobs.reload_last_snapshot(spark, folder).collect()} == \
        last_nulls
    counts = {r.table_name: r.cnt for r in jobs.count_rows(spark, folder).collect()}
    assert counts["network_status"] == sum(log.values())


def test_approximate_reports(spark, folder):
    m = model_of("sf0.01")
    a = jobs.archive_of(spark, folder)
    acc = [r for s in m.snaps if s["verdict"] == "accepted" for r in m.typed(s)]
    days = defaultdict(set)
    for r in acc:
        days[r["scrape_time"].date()].add((r["feed"], r["symbol"]))
    got = {r.day: r.approx_coins for r in reports.approx_distinct_coins_daily(a).collect()}
    assert got.keys() == days.keys()
    assert all(abs(got[d] - len(v)) <= 0.05 * len(v) for d, v in days.items())
    algos = defaultdict(list)
    for r in acc:
        if r["difficulty"] is not None:
            algos[r["algo"]].append(r["difficulty"])
    for row in reports.approx_difficulty_quantiles(a).collect():
        vals = sorted(algos[row.algo])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
    counts = Counter((r["feed"], r["symbol"]) for r in m.status_log())
    total = sum(counts.values())
    top = sorted(counts.values(), reverse=True)
    twentieth = top[min(19, len(top) - 1)]
    got = reports.approx_top_changers(replay.replay_status_log(a)).collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.approx_cnt - counts[(r.feed, r.symbol)]) <= 0.001 * total
        assert counts[(r.feed, r.symbol)] >= twentieth - 0.002 * total


def test_key_drift_lookalikes_and_share(spark, folder):
    m = model_of("sf0.01")
    a = jobs.archive_of(spark, folder)
    with_key = Counter()
    totals = Counter()
    for s in m.snaps:
        for r in s["recs"] or []:
            totals[s["feed"]] += 1
            for k in r:
                with_key[(s["feed"], k)] += 1
    got = {(r.feed, r.key): (r.n_with, r.n_total, r.expected)
           for r in reports.payload_key_drift(a).collect()}
    keys = {(f, k) for f in totals for k in brute_expected()} | set(with_key)
    assert got == {(f, k): (with_key[(f, k)], totals[f], k in brute_expected()) for f, k in keys}
    syms = defaultdict(set)
    for s in m.snaps:
        if s["verdict"] != "rejected":
            for r in s["recs"]:
                syms[s["feed"]].add(r["symbol"])
    exp = set()
    for f, ss in syms.items():
        canon = defaultdict(set)
        for x in ss:
            canon[x.strip().upper()].add(x)
        for c, xs in canon.items():
            if len(xs) > 1:
                exp |= {(f, x, c, len(xs)) for x in xs}
    assert {tuple(r) for r in reports.symbol_lookalikes(a).collect()} == exp
    share = defaultdict(lambda: defaultdict(list))
    for s in m.snaps:
        if s["verdict"] == "accepted":
            for r in m.typed(s):
                share[s["file_name"]][r["algo"]].append(r["hash_rate"])
    for row in reports.algo_share(a).collect():
        vals = share[row.file_name][row.algo]
        assert row.n_coins == len(vals)
        nn = [v for v in vals if v is not None]
        assert (row.total_hash_rate is None) == (not nn)
        snap_total = sum(v for xs in share[row.file_name].values() for v in xs if v is not None)
        if snap_total:
            assert abs(row.share - sum(nn) / snap_total) < 1e-9


def brute_expected():
    from snapfold.functions.payload import EXPECTED_KEYS
    return EXPECTED_KEYS


def test_enrich(spark, folder):
    a = jobs.archive_of(spark, folder)
    enriched = reports.enrich_status_log(replay.replay_status_log(a), replay.replay_currency(a),
                                         a.broadcast_rows)
    assert enriched.count() == replay.replay_status_log(a).count()
    assert enriched.where("name IS NULL").count() == 0


def test_rerun_of_a_stopped_load_adds_nothing_twice(spark, folder):
    from snapfold.plans import sinks
    root = tempfile.mkdtemp(prefix="retry-test-")
    log = jobs.state_table(spark, folder, "network_status")
    extra = log.orderBy("feed", "scrape_time", "symbol").limit(5)
    sinks.write_load(spark, root, 1, {"network_status": log})
    # Load 2 stops after writing its rows but before committing: not visible.
    sinks.write_tables(root, 2, {"network_status": extra})
    assert sinks.read_table(spark, root, "network_status").count() == log.count()
    # Rerunning it, even twice, rewrites the same folder.
    sinks.write_load(spark, root, 2, {"network_status": extra})
    sinks.write_load(spark, root, 2, {"network_status": extra})
    assert sinks.read_table(spark, root, "network_status").count() == log.count() + 5
