"""Forecasts, feed choices, the coin directory, silences and the compact store, against plain Python."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, landed
from snapfold import jobs
from snapfold.operators import mining, peers
from snapfold.operators.archive import Archive
from snapfold.streaming import ingest


@pytest.fixture(scope="module")
def peer(spark, sf001):
    archive = jobs.peer_archive(spark, sf001)
    records = archive.records.collect()
    yield archive, records
    archive.unpersist()


def accepted(records):
    return [r for r in records if r.verdict == "accepted"]


def test_readings_rebuilt_from_the_store_equal_the_parsed_ones(spark, sf001):
    rebuilt = jobs.snapshot_from_log(spark, sf001)
    parsed = jobs.parse_network_status(spark, sf001).select(rebuilt.columns)
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, parsed.collect()))


def test_forecasts_beat_the_last_reading_and_ignore_later_ones(spark):
    cutoff, folder = datetime(2024, 6, 1), data_dir("sf0.1")
    archive = jobs.archive_of(spark, folder)
    forecast = {(r.feed, r.symbol, r.day): r.forecast for r in mining.difficulty_forecast(archive, cutoff).collect()}
    last, actual = {}, {}
    for r in archive.accepted_records().where("difficulty > 0").orderBy("scrape_time", "seq").collect():
        if r.scrape_time < cutoff:
            last[r.feed, r.symbol] = float(r.difficulty)
        else:
            actual[r.feed, r.symbol, r.scrape_time.date()] = float(r.difficulty)
    assert len(forecast) == 28 * len(last) and all(0 < f < math.inf for f in forecast.values())
    scored = [(abs(math.log(forecast[k] / a)), abs(math.log(last[k[:2]] / a)))
              for k, a in actual.items() if k in forecast]
    own, naive = map(sum, zip(*scored))
    assert len(scored) > 100 and own <= 0.95 * naive
    early = Archive(archive.files.where(F.regexp_extract("file_name", r"_(\d{10})\.json", 1) < str(
        int((cutoff - datetime(1970, 1, 1)).total_seconds()))))
    for r in mining.difficulty_forecast(early, cutoff).collect():
        assert math.isclose(r.forecast, forecast.pop((r.feed, r.symbol, r.day)), rel_tol=1e-9)
    assert not forecast


def test_chosen_feeds_are_those_of_a_greedy_search(peer):
    archive, records = peer
    covers = defaultdict(set)
    for r in accepted(records):
        covers[r.feed].add((r.symbol, r.epoch // 3600))
    every, covered, expected = set().union(*covers.values()), set(), []
    while len(covered) < 0.9 * len(every):
        feed = min(covers, key=lambda f: (-len(covers[f] - covered), f))
        new = len(covers[feed] - covered)
        covered |= covers[feed]
        expected.append((len(expected) + 1, feed, new, len(covered) / len(every)))
    assert [tuple(r) for r in peers.choose_feeds(archive).orderBy("step").collect()] == expected


def test_replacements_are_judged_by_each_record_s_last_counterpart(peer):
    archive, records = peer
    records = accepted(records)
    counts = Counter(r.feed for r in records)
    feed = min(counts, key=lambda f: (-counts[f], f))
    own = [r for r in records if r.feed == feed]
    by_coin = defaultdict(list)
    for r in records:
        by_coin[r.feed, r.symbol].append(r)
    expected = set()
    for other in counts.keys() - {feed}:
        paired, behind = 0, []
        for r in own:
            near = [o for o in by_coin.get((other, r.symbol), ()) if 0 <= r.epoch - o.epoch <= 3600]
            if near:
                paired += 1
                best = max(near, key=lambda o: (o.epoch, o.seq))
                if None not in (r.current_blocks, best.current_blocks):
                    behind.append(r.current_blocks - best.current_blocks)
        coins = len({r.symbol for r in own} & {s for f, s in by_coin if f == other})
        expected.add((other, coins, paired / len(own), sorted(behind)[(len(behind) + 1) // 2 - 1] if behind else None))
    assert set(map(tuple, peers.replacement_feeds(archive).collect())) == expected


def test_the_directory_holds_what_most_feeds_say(peer):
    archive, records = peer
    coin_of = {(r.feed, r.symbol): (r.coin_feed, r.coin_symbol) for r in peers.match_coins(archive).collect()}
    newest, seen = {}, {}
    for r in records:
        if r.verdict != "rejected":
            coin = coin_of[r.feed, r.symbol]
            key = (-r.seq, r.symbol)
            if (coin, r.feed) not in newest or key < newest[coin, r.feed][0]:
                newest[coin, r.feed] = key, (r.symbol, r.name.strip(" "), r.algo)
            seen[coin] = max(seen.get(coin, r.scrape_time), r.scrape_time)
    votes = defaultdict(list)
    for (coin, _), (_, vote) in newest.items():
        votes[coin].append(vote)

    def winner(values):
        counts = Counter(values)
        return min(counts, key=lambda v: (-counts[v], v.encode()))

    expected = {(*coin, *(winner(v) for v in zip(*said)), len(said), seen[coin]) for coin, said in votes.items()}
    assert set(map(tuple, peers.coin_directory(archive).collect())) == expected


def test_every_silence_is_raised_once_however_the_stream_is_cut(spark):
    start, hour = datetime(2024, 3, 1), timedelta(hours=1)
    lands = [("f", 0), ("f", 1), ("g", 2), ("f", 9), ("g", 9), ("x.tmp", 16), ("f", 16), ("y.tmp", 40)]
    files = [(name if "." in name else f"{name}_{1709251200 + i}.json", "[]", start + at * hour)
             for i, (name, at) in enumerate(lands)]
    files.append((files[1][0], "[]", start + 12 * hour))           # delivered again
    files.sort(key=lambda f: f[2])
    expected = {("f", 1, 9), ("g", 2, 9), ("f", 9, 16), ("g", 9, None), ("f", 16, None)}
    for size in (len(files), 1, 3):
        root = tempfile.mkdtemp(prefix="silence-test-")
        handle = ingest.silence_handler(root)
        batches = [files[i:i + size] for i in range(0, len(files), size)]
        for batch_id, batch in enumerate(batches):
            handle(landed(spark, batch), batch_id)
            handle(landed(spark, batch), batch_id)                  # a batch repeated after a failure
        found = ingest.silences(spark, root).collect()
        hours = {(r.feed, (r.silent_since - start) // hour, r.resumed_at and (r.resumed_at - start) // hour) for r in found}
        assert hours == expected and len(found) == len(expected)
        assert all(r.alert_at - r.silent_since == 6 * hour for r in found)
