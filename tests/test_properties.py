"""Random snapshot sequences: one-pass replay, catch-up and one-by-one loads agree.

Snapshots are made up for the test from small value pools, so that repeats,
reverts, NULL readings, gaps, empty and bad payloads, repeated deliveries and
late arrivals all occur.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from conftest import landed
from snapfold.operators import replay
from snapfold.operators.archive import Archive
from snapfold.operators.nohistory import replay_currency_without_history
from snapfold.plans.catchup import catch_up
from snapfold.plans.loads import State
from snapfold.schemas import empty_table

T0 = 1709251200
SYMBOLS = ["A", "B", "C", "a "]


def record(draw_vals):
    name, algo, blocks, reward = draw_vals
    return {"symbol": None, "name": name, "algo": algo, "currentBlocks": blocks,
            "difficulty": "1.5", "reward": reward, "networkhashrate": "0", "avgHash": 0}


@st.composite
def archives(draw):
    files = []
    for feed in ("f", "g"):
        n = draw(st.integers(2, 6))
        for i in range(n):
            kind = draw(st.sampled_from(["ok"] * 6 + ["empty", "bad", "nullname"]))
            epoch = T0 + 600 * i + draw(st.integers(0, 300))
            if kind == "bad":
                payload = '[{"symbol": "A"'
            elif kind == "empty":
                payload = "[]"
            else:
                recs = []
                for sym in draw(st.lists(st.sampled_from(SYMBOLS), unique=True, max_size=4)):
                    name = draw(st.sampled_from(["N1", "N2"]))
                    if kind == "nullname" and sym == "A":
                        name = None
                    r = record((name, draw(st.sampled_from(["x", "y"])),
                                draw(st.sampled_from(["1", "2", "2.0"])),
                                draw(st.sampled_from(["50", "50.000", None]))))
                    r["symbol"] = sym
                    recs.append(r)
                payload = json.dumps(recs)
            landed_at = epoch + draw(st.sampled_from([5] * 5 + [1500]))
            files.append((f"{feed}_{epoch}.json", payload,
                          datetime.fromtimestamp(landed_at, tz=timezone.utc)))
            if draw(st.integers(0, 9)) == 0:
                files.append((f"{feed}_{epoch}.json", payload,
                              datetime.fromtimestamp(landed_at + 7, tz=timezone.utc)))
    return files


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


COLS = ["current_blocks", "difficulty", "reward", "hash_rate", "avg_hash_rate"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(archives())
def test_replay_matches_one_by_one(spark, files):
    df = landed(spark, files)
    rows = [dict(zip(["path", "file_name", "landed_at", "payload"], r)) for r in df.collect()]
    model = brute.Model(rows)
    a = Archive(df)
    key = lambda r: (r["feed"], r["scrape_time"], r["symbol"], tuple(norm(r[c]) for c in COLS))
    log = sorted(key(r.asDict()) for r in replay.replay_status_log(a).collect())
    assert log == sorted(key(r) for r in model.status_log())
    assert sorted(key(r.asDict()) for r in replay.replay_status_latest(a).collect()) == \
        sorted(key(r) for r in model.status_latest())
    dim, hist = model.currency()
    assert {(r.feed, r.symbol): (r.name, r.algo, norm(r.db_update_time))
            for r in replay.replay_currency(a).collect()} == dim
    assert {(r.feed, r.symbol, r.name, r.algo): norm(r.db_update_time)
            for r in replay.replay_currency_history(a).collect()} == hist
    assert {(r.feed, r.symbol): (r.name, r.algo, norm(r.db_update_time))
            for r in replay_currency_without_history(a, 2).collect()} == \
        model.currency_without_history()
    empty = State(*[empty_table(spark, t) for t in
                    ("currency", "currency_historical", "network_status",
                     "network_status_latest")])
    out = catch_up(a, empty)
    assert sorted(key(r.asDict()) for r in out["network_status"].collect()) == log
    a.unpersist()
