"""The change-capture rules, one scenario each, on small hand-built snapshots.

Payloads are made up for the tests, but for a few that use values of real coins.
Each scenario lands a few snapshots
of one feed and checks the one-pass replay, the catch-up fold and the
single-snapshot loads against the expected tables.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import landed
from snapfold.operators import replay
from snapfold.operators.archive import Archive
from snapfold.operators.nohistory import replay_currency_without_history
from snapfold.plans import catchup, loads
from snapfold.plans.loads import State
from snapfold.schemas import empty_table

T0 = 1709251200  # 2024-03-01 00:00:00 UTC


def rec(symbol, name="N", algo="scrypt", blocks="1", diff="1.5", reward="50", rate="0",
        avg=0, drop=()):
    r = {"symbol": symbol, "name": name, "algo": algo, "currentBlocks": blocks,
         "difficulty": diff, "reward": reward, "networkhashrate": rate, "avgHash": avg}
    return {k: v for k, v in r.items() if k not in drop}


def snap(i, records, feed="f"):
    return (f"{feed}_{T0 + 3600 * i}.json", json.dumps(records))


def archive(spark, snaps):
    return Archive(landed(spark, snaps))


def log_times(df, symbol=None):
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return sorted(int(r.s) for r in df.select(
        ((F.unix_seconds(F.col("db_update_time")) - T0) / 3600).alias("s")).collect())


def empty_state(spark):
    return State(*[empty_table(spark, t) for t in
                   ("currency", "currency_historical", "network_status", "network_status_latest")])


def test_two_load_scenarios(spark):
    # Four named coins plus 55 padding coins, then a second, smaller load.
    base = [rec("ALF", "Alphacoin", "scrypt", "655258", "1.52109832", "50", "10308452",
                "10308452.0000"),
            rec("BTB", "BitBar", "scrypt", "57967", "19.827", "0.15196042209492", "0", 0),
            rec("BTC", "Bitcoin", "SHA-256", "315116", "19729645940.577133", "25",
                "177518649511980000", "169778771008858580.0000")]
    base += [rec(f"X{i:02d}", f"Coin{i}") for i in range(55)]
    base.append(rec("GLC", "GlobalCoin", "scrypt", "300011", "0.768", "100", "0", 0))
    second = [rec("ALF", "Alphacoin", "scrypt", "655258", "1.52109832", "50", "10308452",
                  "10308452.0000"),
              rec("GLC", "GlobalCoin", "scrypt", "300155", "1.234", "100", "20", "20.34")]
    a = archive(spark, [snap(0, base), snap(24, second)])
    log = replay.replay_status_log(a)
    assert log.count() == 60
    assert log.where(F.col("symbol") == "ALF").count() == 1
    assert log.where(F.col("symbol") == "GLC").count() == 2
    latest = replay.replay_status_latest(a)
    assert latest.count() == 2
    btc = log.where(F.col("symbol") == "BTC").first()
    assert btc.avg_hash_rate == Decimal("169778771008858580")
    assert btc.difficulty == Decimal("19729645940.577133")
    edits = [rec("ALF", "XXAlphacoinXX", "scrypt"), rec("GLC", "GlobalCoin", "SHA-256")]
    a2 = archive(spark, [snap(0, base), snap(24, edits)])
    assert replay.replay_currency(a2).count() == 59
    assert replay.replay_currency_history(a2).count() == 61
    dim = {r.symbol: (r.name, r.algo) for r in replay.replay_currency(a2).collect()}
    assert dim["ALF"] == ("XXAlphacoinXX", "scrypt") and dim["GLC"] == ("GlobalCoin", "SHA-256")


def test_dimension_never_loses_rows_and_keeps_change_time(spark):
    a = archive(spark, [snap(0, [rec("X"), rec("Y")]), snap(1, [rec("X"), rec("Z")]),
                        snap(2, [rec("X"), rec("Z")])])
    dim = {r.symbol: r for r in replay.replay_currency(a).collect()}
    assert set(dim) == {"X", "Y", "Z"}
    assert log_times(replay.replay_currency(a), "X") == [0]


def test_revert_is_a_new_change_but_one_version(spark):
    a = archive(spark, [snap(0, [rec("X", "A")]), snap(1, [rec("X", "B")]),
                        snap(2, [rec("X", "A")])])
    assert log_times(replay.replay_currency(a)) == [2]
    hist = {r.name: r for r in replay.replay_currency_history(a).collect()}
    assert set(hist) == {"A", "B"}
    assert log_times(replay.replay_currency_history(a).where(F.col("name") == "A")) == [0]


def test_status_log_rules(spark):
    snaps = [snap(0, [rec("X", blocks="1")]), snap(1, [rec("X", blocks="1")]),
             snap(2, [rec("X", blocks="2")]), snap(3, [rec("X", blocks="1")]),
             snap(4, []), snap(5, [rec("X", blocks="1")]),
             snap(6, [rec("X", blocks="1", reward="50.000")]),
             snap(7, [rec("X", blocks="1", reward="25")])]
    a = archive(spark, snaps)
    assert log_times(replay.replay_status_log(a)) == [0, 2, 3, 5, 7]
    assert replay.replay_status_latest(a).count() == 1


def test_null_measure_logged_every_time(spark):
    a = archive(spark, [snap(0, [rec("X", reward=None)]), snap(1, [rec("X", reward=None)])])
    assert log_times(replay.replay_status_log(a)) == [0, 1]


def test_empty_snapshot_empties_latest(spark):
    a = archive(spark, [snap(0, [rec("X")]), snap(1, [])])
    assert replay.replay_status_latest(a).count() == 0


def test_arrival_order_wins(spark):
    late = (f"f_{T0}.json", json.dumps([rec("X", blocks="1")]),
            datetime.fromtimestamp(T0 + 7200, tz=timezone.utc))
    newer = (f"f_{T0 + 3600}.json", json.dumps([rec("X", blocks="2")]),
             datetime.fromtimestamp(T0 + 3601, tz=timezone.utc))
    a = Archive(landed(spark, [newer, late]))
    latest = replay.replay_status_latest(a).first()
    assert latest.current_blocks == 1
    assert replay.replay_status_log(a).count() == 2


def test_rejections(spark):
    snaps = [snap(0, [rec("X"), rec("X")]),
             snap(1, [rec("X", algo=None)]),
             snap(2, [rec("X", drop=("reward",))]),
             snap(3, [rec("X", blocks="1.5")]),
             snap(4, [rec("ABCDEFGHIJK")]),
             ("f_%d.json" % (T0 + 5 * 3600), '[{"symbol": "X"'),
             snap(6, [rec("Y", blocks="abc")]),
             snap(7, [rec("Z"), None])]
    a = archive(spark, snaps)
    got = {r.file_name: (r.verdict, list(r.reasons)) for r in a.manifest.collect()}
    v = [got[f"f_{T0 + 3600 * i}.json"] for i in range(8)]
    assert v[0] == ("rejected", ["repeated_symbol"])
    assert v[1] == ("rejected", ["null_key"])
    assert v[2] == ("status_rejected", ["missing_key"])
    assert v[3] == ("status_rejected", ["bad_number"])
    assert v[4] == ("rejected", ["too_long"])
    assert v[5] == ("rejected", ["bad_json"])
    assert v[6] == ("status_rejected", ["bad_number"])
    assert v[7] == ("rejected", ["bad_json"])
    # Status-rejected snapshots still load currencies; rejected ones nothing.
    assert {r.symbol for r in replay.replay_currency(a).collect()} == {"X", "Y"}
    assert replay.replay_status_log(a).count() == 0


def test_history_off_three_valued_updates(spark):
    cases = {
        "P": [("n", None), ("n", "a")],
        "Q": [("n", "a"), ("m", None)],
        "R": [(None, None), ("m", "b")],
        "S": [("n", None), ("n", "a"), ("m", "b"), ("m", "b")],
        "U": [("n", "a"), (None, "b"), ("n", "c")],
    }
    expected = {"P": ("n", None, 0), "Q": ("m", None, 1), "R": (None, None, 0),
                "S": ("m", "b", 2), "U": ("n", "c", 2)}
    snaps = []
    for i in range(4):
        snaps.append(snap(i, [rec(s, n, al) for s, seq in cases.items() if i < len(seq)
                              for n, al in [seq[i]]]))
    a = archive(spark, snaps)
    for bucket in (1024, 1):
        got = {r.symbol: (r.name, r.algo, (int(r.t) - T0) // 3600) for r in
               replay_currency_without_history(a, bucket).select(
                   "symbol", "name", "algo", F.unix_seconds("db_update_time").alias("t")).collect()}
        assert got == expected


def test_catch_up_equals_replay_from_empty(spark):
    snaps = [snap(0, [rec("X", "A"), rec("Y")]), snap(1, [rec("X", "B", blocks="2")]),
             snap(2, [rec("X", "A", blocks="2"), rec("Y", reward=None)]), snap(3, [])]
    a = archive(spark, snaps)
    out = catchup.catch_up(a, empty_state(spark))
    assert sorted(map(tuple, out["network_status"].collect())) == \
        sorted(map(tuple, replay.replay_status_log(a).collect()))
    assert sorted(map(tuple, out["currency"].collect())) == \
        sorted(map(tuple, replay.replay_currency(a).collect()))
    assert out["network_status_latest"].count() == 0


def test_single_loads(spark):
    a = archive(spark, [snap(0, [rec("X", "A"), rec("Y", "B", reward=None)])])
    t = datetime(2024, 7, 1, tzinfo=timezone.utc)
    state = empty_state(spark)
    f = f"f_{T0}.json"
    out = loads.ingest_snapshot(a, state, f, t)
    assert out["appended_status"].count() == 2
    assert out["currency"].count() == 2 and out["currency_historical"].count() == 2
    state2 = State(out["currency"], out["currency_historical"], out["network_status"],
                   out["network_status_latest"])
    again = loads.ingest_snapshot(a, state2, f, t)
    # Reloading the same snapshot adds only the reading with a NULL measure,
    # whose key is already in the log, so the status load must be refused.
    assert [r.symbol for r in again["appended_status"].collect()] == ["Y"]
    assert again["appended_versions"].count() == 0
    clash = loads.status_key_collisions(again["appended_status"], state2.network_status)
    assert [r.symbol for r in clash.collect()] == ["Y"]


def test_history_off_then_on(spark):
    a = archive(spark, [snap(0, [rec("X", "A")]), snap(1, [rec("X", "A")])])
    state = empty_state(spark)
    t1 = datetime(2024, 7, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 7, 2, tzinfo=timezone.utc)
    dim, versions = loads.load_currencies(a, state, f"f_{T0}.json", t1, with_history=False)
    assert versions.count() == 0
    state = State(dim, state.currency_historical, state.network_status,
                  state.network_status_latest)
    dim2, versions2 = loads.load_currencies(a, state, f"f_{T0 + 3600}.json", t2)
    # The version skipped by the first load is recorded when next seen.
    got = [(r.symbol, r.name, r.db_update_time.astimezone(timezone.utc)) for r in versions2.collect()]
    assert got == [("X", "A", t2)]
    # The dimension did not change, so it keeps the first load's time.
    assert [r.db_update_time.astimezone(timezone.utc) for r in dim2.collect()] == [t1]
