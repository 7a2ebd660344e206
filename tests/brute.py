"""A plain-Python model of the snapshot rules, for checking the Spark jobs.

It walks every snapshot one at a time with ``json`` and ``decimal`` exactly as
the rules are stated, on data small enough for one process.  Tests compare the
Spark results with it.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

NAME_RE = re.compile(r"^(.+)_([0-9]+)\.json$")
ATTR_KEYS = ("symbol", "name", "algo")
# payload key, column, integer?, scale, integer digits allowed
MEASURES = (
    ("currentBlocks", "current_blocks", True, 0, 18),
    ("difficulty", "difficulty", False, 18, 20),
    ("reward", "reward", False, 18, 20),
    ("networkhashrate", "hash_rate", True, 0, 38),
    ("avgHash", "avg_hash_rate", False, 8, 30),
)
MAXLEN = {"symbol": 10, "name": 255, "algo": 255}
EPOCH = datetime(1970, 1, 1)
INT_RE = re.compile(r"^-?[0-9]+$")
DEC_RE = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def epoch_ntz(secs: int) -> datetime:
    return EPOCH + timedelta(seconds=secs)


def as_text(v):
    """A JSON value as the text the rules see."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v) if "E" not in str(v) else format(v, "f")
    return str(v)


def exact(text, integer, scale, int_digits):
    """Exact value of a measure's text, or None."""
    if text is None:
        return None
    if integer:
        if not INT_RE.match(text):
            return None
        v = int(text)
        if text.lstrip("-").lstrip("0") and len(text.lstrip("-").lstrip("0")) > 38:
            return None
        if int_digits == 18 and not (-(2 ** 63) <= v < 2 ** 63):
            return None
        return v
    m = DEC_RE.match(text)
    if not m:
        return None
    frac = m.group(1)[1:] if m.group(1) else ""
    if len(frac) > scale:
        return None
    whole = text.lstrip("-").split(".")[0].lstrip("0")
    if len(whole) > int_digits:
        return None
    return Decimal(text)


def _literal_pairs(pairs):
    return dict(pairs)


def decode(payload):
    """Records of a payload, or None when it is not a strict array of objects."""
    if payload is None:
        return None
    try:
        data = json.loads(payload, parse_float=lambda s: _Lit(s), parse_int=lambda s: _Lit(s))
    except (ValueError, RecursionError):
        return None
    if not isinstance(data, list) or any(not isinstance(r, dict) for r in data):
        return None
    return [{k: (v.text if isinstance(v, _Lit) else as_text(v) if not isinstance(v, (dict, list))
                 else json.dumps(v)) for k, v in r.items()} for r in data]


class _Lit:
    def __init__(self, text):
        self.text = text


def judge(recs):
    if recs is None:
        return "rejected", ["bad_json"], False
    codes = set()
    miss_attr = any(any(k not in r for k in ATTR_KEYS) for r in recs)
    miss_meas = any(any(m[0] not in r for m in MEASURES) for r in recs)
    if miss_attr or miss_meas:
        codes.add("missing_key")
    null_key = any(any(r.get(k) is None for k in ATTR_KEYS) for r in recs)
    if null_key:
        codes.add("null_key")
    long_ = any(any(r.get(k) is not None and len(r[k]) > n for k, n in MAXLEN.items())
                for r in recs)
    if long_:
        codes.add("too_long")
    syms = [r.get("symbol") for r in recs if r.get("symbol") is not None]
    rep = len(set(syms)) < len(syms)
    if rep:
        codes.add("repeated_symbol")
    bad = any(any(r.get(k) is not None and exact(r[k], i, s, d) is None
                  for k, _, i, s, d in MEASURES) for r in recs)
    if bad:
        codes.add("bad_number")
    nohist = not (miss_attr or any(r.get("symbol") is None for r in recs) or long_ or rep)
    if miss_attr or null_key or long_ or rep:
        v = "rejected"
    elif bad or miss_meas:
        v = "status_rejected"
    else:
        v = "accepted"
    return v, sorted(codes), nohist


class Model:
    """Snapshots judged, deduplicated and ordered, from a list of file rows."""

    def __init__(self, rows):
        # rows: dicts with path, file_name, landed_at, payload
        firsts = {}
        for r in rows:
            m = NAME_RE.match(r["file_name"] or "")
            if not m:
                continue
            key = (r["landed_at"], r["path"])
            cur = firsts.get(r["file_name"])
            if cur is None or key < (cur["landed_at"], cur["path"]):
                firsts[r["file_name"]] = r
        self.snaps = []
        for fn, r in firsts.items():
            m = NAME_RE.match(fn)
            recs = decode(r["payload"])
            verdict, reasons, nohist = judge(recs)
            self.snaps.append(dict(
                feed=m.group(1), file_name=fn, epoch=int(m.group(2)),
                scrape_time=epoch_ntz(int(m.group(2))), landed_at=r["landed_at"],
                verdict=verdict, reasons=reasons, nohist=nohist, recs=recs,
                n_records=None if recs is None else len(recs)))
        by_feed = defaultdict(list)
        for s in self.snaps:
            by_feed[s["feed"]].append(s)
        self.by_feed = {}
        for f, ss in by_feed.items():
            ss.sort(key=lambda s: (s["landed_at"], s["file_name"]))
            for i, s in enumerate(ss, 1):
                s["seq"] = i
            self.by_feed[f] = ss

    def typed(self, s):
        out = []
        for pos, r in enumerate(s["recs"] or []):
            row = dict(feed=s["feed"], file_name=s["file_name"], scrape_time=s["scrape_time"],
                       pos=pos, symbol=r.get("symbol"), name=r.get("name"), algo=r.get("algo"))
            for k, c, i, sc, d in MEASURES:
                row[c] = exact(r.get(k), i, sc, d)
            out.append(row)
        return out

    def status_log(self):
        """One-by-one status loads of every feed's accepted snapshots, from empty."""
        log = []
        for f, ss in self.by_feed.items():
            latest = {}
            for s in ss:
                if s["verdict"] != "accepted":
                    continue
                rows = self.typed(s)
                for r in rows:
                    p = latest.get(r["symbol"])
                    same = p is not None and all(
                        p[c] is not None and r[c] is not None and p[c] == r[c]
                        for _, c, _, _, _ in MEASURES)
                    if not same:
                        log.append(r)
                latest = {r["symbol"]: r for r in rows}
        return log

    def status_latest(self):
        out = []
        for f, ss in self.by_feed.items():
            acc = [s for s in ss if s["verdict"] == "accepted"]
            if acc:
                out.extend(self.typed(acc[-1]))
        return out

    def currency(self):
        """One-by-one currency loads with history on, from empty."""
        dim, hist = {}, {}
        for f, ss in self.by_feed.items():
            for s in ss:
                if s["verdict"] not in ("accepted", "status_rejected"):
                    continue
                for r in self.typed(s):
                    k = (f, r["symbol"])
                    cur = dim.get(k)
                    if cur is None or cur[0] != r["name"] or cur[1] != r["algo"]:
                        dim[k] = (r["name"], r["algo"], s["scrape_time"])
                    hk = (f, r["symbol"], r["name"], r["algo"])
                    hist.setdefault(hk, s["scrape_time"])
        return dim, hist

    def currency_without_history(self):
        dim = {}
        for f, ss in self.by_feed.items():
            for s in ss:
                if not s["nohist"]:
                    continue
                for r in self.typed(s):
                    k = (f, r["symbol"])
                    cur = dim.get(k)
                    if cur is None:
                        dim[k] = (r["name"], r["algo"], s["scrape_time"])
                        continue
                    dn = cur[0] is not None and r["name"] is not None and cur[0] != r["name"]
                    da = cur[1] is not None and r["algo"] is not None and cur[1] != r["algo"]
                    if dn or da:
                        dim[k] = (r["name"], r["algo"], s["scrape_time"])
        return dim


def utc_instant(ntz: datetime) -> datetime:
    return ntz.replace(tzinfo=timezone.utc)


def catch_up(model: Model, currency, history, status, latest, with_history=True):
    """Ingest every snapshot once per feed in arrival order onto given state.

    ``currency``: {(feed, symbol): (name, algo, time)}; ``history``: {(feed, symbol,
    name, algo): time}; ``status``: list of row dicts; ``latest``: {feed: [row dicts]}.
    Load time is each snapshot's scrape_time (naive UTC).
    """
    currency = dict(currency)
    history = dict(history)
    status = list(status)
    latest = {f: list(rows) for f, rows in latest.items()}
    appended = []
    for f, ss in model.by_feed.items():
        for s in ss:
            ok = s["verdict"] in ("accepted", "status_rejected") if with_history else s["nohist"]
            if not ok:
                continue
            t = s["scrape_time"]
            rows = model.typed(s)
            for r in rows:
                k = (f, r["symbol"])
                cur = currency.get(k)
                if cur is None:
                    currency[k] = (r["name"], r["algo"], t)
                else:
                    dn = cur[0] is not None and r["name"] is not None and cur[0] != r["name"]
                    da = cur[1] is not None and r["algo"] is not None and cur[1] != r["algo"]
                    if dn or da:
                        currency[k] = (r["name"], r["algo"], t)
                if with_history:
                    history.setdefault((f, r["symbol"], r["name"], r["algo"]), t)
            if s["verdict"] != "accepted":
                continue
            prev = {p["symbol"]: p for p in latest.get(f, [])}
            for r in rows:
                p = prev.get(r["symbol"])
                same = p is not None and all(
                    p[c] is not None and r[c] is not None and p[c] == r[c]
                    for _, c, _, _, _ in MEASURES)
                if not same:
                    appended.append(r)
            latest[f] = rows
    return currency, history, status + appended, latest, appended


# -- reports, walked one snapshot at a time ----------------------------------------
def accepted(model, feed):
    return [s for s in model.by_feed[feed] if s["verdict"] == "accepted"]


def listing_churn(model):
    out = {}
    for f in model.by_feed:
        acc = accepted(model, f)
        for prev, cur in zip(acc, acc[1:]):
            p = {r["symbol"] for r in model.typed(prev)}
            c = {r["symbol"] for r in model.typed(cur)}
            out[cur["file_name"]] = (len(c - p), len(p - c), len(c & p))
    return out


def presence_runs(model):
    out = set()
    for f in model.by_feed:
        acc = accepted(model, f)
        open_runs = {}
        sets = [{r["symbol"] for r in model.typed(s)} for s in acc]
        for i, (s, syms) in enumerate(zip(acc, sets)):
            for sym in syms:
                if sym not in open_runs:
                    open_runs[sym] = (i, s)
            for sym in list(open_runs):
                nxt = sets[i + 1] if i + 1 < len(sets) else set()
                if sym in syms and sym not in nxt:
                    j, first = open_runs.pop(sym)
                    out.add((f, sym, first["seq"], s["seq"], i - j + 1))
    return out


def stale_coins(model, k=10):
    out = {}
    for f in model.by_feed:
        acc = accepted(model, f)
        if not acc:
            continue
        last = {r["symbol"]: r for r in model.typed(acc[-1])}
        for sym, r in last.items():
            b = r["current_blocks"]
            if b is None:
                continue
            n, since = 0, None
            for s in reversed(acc):
                rr = {x["symbol"]: x for x in model.typed(s)}.get(sym)
                if rr is None or rr["current_blocks"] != b:
                    break
                n += 1
                since = s["scrape_time"]
            if n >= k:
                out[(f, sym)] = (b, since, n)
    return out


def version_intervals(model):
    out = set()
    for f in model.by_feed:
        runs = {}
        for s in model.by_feed[f]:
            if s["verdict"] not in ("accepted", "status_rejected"):
                continue
            for r in model.typed(s):
                lst = runs.setdefault(r["symbol"], [])
                pair = (r["name"], r["algo"])
                if lst and lst[-1][0] == pair:
                    lst[-1][2] += 1
                else:
                    lst.append([pair, s["scrape_time"], 1])
        for sym, lst in runs.items():
            for i, (pair, t, n) in enumerate(lst):
                nxt = lst[i + 1][1] if i + 1 < len(lst) else None
                out.add((f, sym, pair[0], pair[1], t, nxt, n))
    return out


def late_arrivals(model):
    out = {}
    for f, ss in model.by_feed.items():
        for i, s in enumerate(ss):
            n = sum(1 for t in ss[:i] if t["scrape_time"] > s["scrape_time"])
            if n:
                out[s["file_name"]] = n
    return out


def feed_gaps(model, max_gap=21600):
    out = set()
    for f, ss in model.by_feed.items():
        ts = sorted(s["epoch"] for s in ss)
        for a, b in zip(ts, ts[1:]):
            if b - a > max_gap:
                out.add((f, epoch_ntz(a), epoch_ntz(b), b - a))
    return out


def pairs(model, column):
    out = {}
    for f in model.by_feed:
        acc = accepted(model, f)
        for prev, cur in zip(acc, acc[1:]):
            p = {r["symbol"]: r for r in model.typed(prev)}
            for r in model.typed(cur):
                q = p.get(r["symbol"])
                if q is not None and q[column] is not None and r[column] is not None \
                        and q[column] != r[column]:
                    out[(f, r["symbol"], cur["scrape_time"])] = (q[column], r[column])
    return out


def log_compression(model):
    out = {}
    for f in model.by_feed:
        acc = accepted(model, f)
        if not acc:
            continue
        n = new = changed = null = 0
        prev = {}
        for s in acc:
            rows = model.typed(s)
            for r in rows:
                n += 1
                q = prev.get(r["symbol"])
                cols = [c for _, c, _, _, _ in MEASURES]
                if q is None:
                    new += 1
                elif any(q[c] is None or r[c] is None for c in cols):
                    null += 1
                elif any(q[c] != r[c] for c in cols):
                    changed += 1
            prev = {r["symbol"]: r for r in rows}
        out[f] = (n, new + changed + null, new, changed, null)
    return out
