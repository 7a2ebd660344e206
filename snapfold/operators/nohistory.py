"""The dimension as loads with history off would leave it.

With history off, NULL names and algos are loaded, and a row is updated only
when ``name <> new name OR algo <> new algo`` is true.  Whether an appearance
updates depends on the current row, which depends on earlier updates, so this
is a fold, not a comparison with the previous appearance.

The fold is split so that no task holds more than a bounded slice of one
coin's history:

1. A coin's appearances are cut into buckets of ``bucket`` consecutive arrival
   numbers.  For any incoming row, the first appearance of a bucket that updates
   it is one of at most four: the first with a non-null name, the first with a
   non-null name different from that one, and the same two for the algo.  Each
   bucket (in ``applyInPandas``, bounded size) reports those candidates and the
   row it would end with after each, plus the result of starting at its first
   appearance.
2. Per coin, the bucket summaries (one row per bucket) are folded in order.

Both steps hash-partition by their group key, sort within partitions, and
stream the sorted rows through ``mapInPandas``: a task holds one group at a
time and makes no Python call per group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.names import epoch_to_instant
from snapfold.operators.archive import Archive

# The pandas functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAGS = ("first", "n1", "n2", "a1", "a2")

SUMMARY_SCHEMA = ", ".join(
    ["feed string", "symbol string", "bucket long", "name1 string", "algo1 string"]
    + [f"{t}_{c}" for t in TAGS for c in ("seq long", "name string", "algo string",
                                          "epoch long")])
RESULT_SCHEMA = "feed string, symbol string, name string, algo string, epoch long"


def _differs(a, b) -> bool:
    return a is not None and b is not None and a != b


def _updates(state_name, state_algo, name, algo) -> bool:
    """``state_name <> name OR state_algo <> algo`` is true under three-valued logic."""
    return _differs(state_name, name) or _differs(state_algo, algo)


def _fold_from(rows: list[tuple], start: int) -> tuple:
    """The row left after starting at ``rows[start]`` and applying the rest."""
    _, sn, sa, se = rows[start]
    for _, n, a, e in rows[start + 1:]:
        if _updates(sn, sa, n, a):
            sn, sa, se = n, a, e
    return sn, sa, se


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def summarize_bucket(pdf: pd.DataFrame) -> dict:
    """One bucket of one coin, sorted by seq: the candidates that can update an incoming row."""
    rows = [(int(s), _none(n), _none(a), int(e))
            for s, n, a, e in zip(pdf["seq"], pdf["name"], pdf["algo"], pdf["epoch"])]
    out = {"feed": pdf["feed"].iloc[0], "symbol": pdf["symbol"].iloc[0],
           "bucket": int(pdf["bucket"].iloc[0])}

    def first_index(pred) -> int | None:
        for i, r in enumerate(rows):
            if pred(r):
                return i
        return None

    n1 = first_index(lambda r: r[1] is not None)
    name1 = rows[n1][1] if n1 is not None else None
    n2 = first_index(lambda r: r[1] is not None and r[1] != name1) if n1 is not None else None
    a1 = first_index(lambda r: r[2] is not None)
    algo1 = rows[a1][2] if a1 is not None else None
    a2 = first_index(lambda r: r[2] is not None and r[2] != algo1) if a1 is not None else None
    out["name1"], out["algo1"] = name1, algo1
    for tag, idx in zip(TAGS, (0, n1, n2, a1, a2)):
        if idx is None:
            out.update({f"{tag}_seq": None, f"{tag}_name": None, f"{tag}_algo": None,
                        f"{tag}_epoch": None})
            continue
        n, a, e = _fold_from(rows, idx)
        out.update({f"{tag}_seq": rows[idx][0], f"{tag}_name": n, f"{tag}_algo": a,
                    f"{tag}_epoch": e})
    return out


def fold_buckets(pdf: pd.DataFrame) -> dict:
    """All bucket summaries of one coin, sorted by bucket, folded in arrival order."""
    state = None
    for r in pdf.itertuples(index=False):
        if state is None:
            state = (_none(r.first_name), _none(r.first_algo), int(r.first_epoch))
            continue
        sn, sa, _ = state
        cands = []
        if sn is not None and _none(r.n1_seq) is not None:
            tag = "n1" if _differs(_none(r.name1), sn) else "n2"
            if _none(getattr(r, f"{tag}_seq")) is not None:
                cands.append(tag)
        if sa is not None and _none(r.a1_seq) is not None:
            tag = "a1" if _differs(_none(r.algo1), sa) else "a2"
            if _none(getattr(r, f"{tag}_seq")) is not None:
                cands.append(tag)
        if not cands:
            continue
        tag = min(cands, key=lambda t: int(getattr(r, f"{t}_seq")))
        state = (_none(getattr(r, f"{tag}_name")), _none(getattr(r, f"{tag}_algo")),
                 int(getattr(r, f"{tag}_epoch")))
    return {"feed": pdf["feed"].iloc[0], "symbol": pdf["symbol"].iloc[0],
            "name": state[0], "algo": state[1], "epoch": state[2]}


def runs_of_keys(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Split a stream of batches, sorted by ``keys``, into one frame per key.

    The rows of the last key of a batch may continue in the next batch, so
    they are held back until the key changes.
    """
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf[keys].iloc[-1]
        tail = (pdf[keys] == last).all(axis=1)
        pending = pdf[tail]
        for _, group in pdf[~tail].groupby(keys, sort=False):
            yield group
    if pending is not None and len(pending):
        yield pending


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = [summarize_bucket(g) for g in runs_of_keys(batches, ["feed", "symbol", "bucket"])]
    if out:
        yield pd.DataFrame(out)


def _folds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = [fold_buckets(g) for g in runs_of_keys(batches, ["feed", "symbol"])]
    if out:
        yield pd.DataFrame(out)


def replay_currency_without_history(archive: Archive, bucket: int = 1024) -> DataFrame:
    """Final dimension from history-off loads of every snapshot, in arrival order."""
    app = archive.records.where(F.col("nohist_valid")).select(
        "feed", "symbol", "name", "algo", F.col("seq").cast("long").alias("seq"), "epoch",
        F.floor(F.col("seq") / bucket).cast("long").alias("bucket"))
    by_bucket = app.repartition("feed", "symbol", "bucket").sortWithinPartitions(
        "feed", "symbol", "bucket", "seq")
    summaries = by_bucket.mapInPandas(_summaries, SUMMARY_SCHEMA)
    by_coin = summaries.repartition("feed", "symbol").sortWithinPartitions(
        "feed", "symbol", "bucket")
    final = by_coin.mapInPandas(_folds, RESULT_SCHEMA)
    return final.select("feed", "symbol", "name", "algo",
                        epoch_to_instant(F.col("epoch")).alias("db_update_time"))
