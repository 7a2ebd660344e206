"""Replaying a whole archive in one pass.

Loading snapshots one at a time folds each into the state tables.  These
operators give the tables that N such loads would leave, computed together:

* the change log keeps a record unless the feed's previous accepted snapshot
  holds the same symbol with all five measures non-null and equal.  That is an
  anti join on ``(feed, symbol, arank - 1)`` plus the measures: every key is
  small, so no feed or coin lands in one task, however many snapshots it has;
* the latest table is the feed's last accepted snapshot, whole;
* the dimension keeps each symbol's last (name, algo), stamped where that pair
  began; the history keeps each distinct version with its first appearance.

Load times are the snapshots' capture times, read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.functions.names import epoch_to_instant
from snapfold.operators.archive import Archive
from snapfold.operators.sequence import previous_within

KEY = ["feed", "symbol"]


def status_columns(df: DataFrame) -> list:
    """The log's columns, with ``db_update_time`` from the capture time."""
    return ["feed", "scrape_time", "symbol", *MEASURE_COLUMNS,
            epoch_to_instant(F.col("epoch")).alias("db_update_time")]


def previous_accepted(acc: DataFrame, cols: list[str], prefix: str = "p_") -> DataFrame:
    """Each record shifted forward one accepted snapshot: ``arank + 1``.

    Joining records with this on ``(feed, symbol, arank)`` pairs each record
    with the same symbol in the feed's previous accepted snapshot.
    """
    return acc.select("feed", "symbol", (F.col("arank") + 1).alias("arank"),
                      *[F.col(c).alias(prefix + c) for c in cols])


def changed_records(acc: DataFrame) -> DataFrame:
    """Accepted records the change log keeps (a left anti join on the previous snapshot)."""
    prev = previous_accepted(acc, list(MEASURE_COLUMNS))
    on = ["feed", "symbol", "arank"]
    keys = [F.col(f"c.{k}") == F.col(f"p.{k}") for k in on]
    same = [F.col(f"c.{m}") == F.col(f"p.p_{m}") for m in MEASURE_COLUMNS]
    cond = keys[0]
    for c in keys[1:] + same:
        cond = cond & c
    return acc.alias("c").join(prev.alias("p"), cond, "left_anti")


def replay_status_log(archive: Archive) -> DataFrame:
    """The whole change log that one-by-one loads of the archive would write."""
    acc = archive.accepted_records()
    return changed_records(acc).select(*status_columns(acc))


def replay_status_latest(archive: Archive) -> DataFrame:
    """The latest table after the replay: every feed's last accepted snapshot, whole."""
    acc = archive.accepted_records().where(F.col("is_last_accepted"))
    return acc.select(*status_columns(acc))


def appearances_with_previous(archive: Archive) -> DataFrame:
    """Currency-valid appearances, each with the symbol's previous appearance.

    The previous appearance is the last earlier currency-valid snapshot of
    the feed that lists the symbol, however many snapshots lie between.
    ``run_start`` marks appearances whose (name, algo) differs from it.
    """
    cv = archive.currency_valid_records().select(
        "feed", "symbol", "name", "algo", "seq", "epoch", "scrape_time")
    prev = previous_within(cv, KEY, "seq", archive.seq_bucket, ["name", "algo"], "prev")
    starts = (F.col("prev").isNull()
              | (F.col("prev.name") != F.col("name")) | (F.col("prev.algo") != F.col("algo")))
    return prev.withColumn("run_start", F.coalesce(starts, F.lit(True)))


def replay_currency(archive: Archive) -> DataFrame:
    """The dimension after the replay: last (name, algo), stamped where that pair began."""
    app = appearances_with_previous(archive)
    agg = app.groupBy(*KEY).agg(
        F.max_by(F.struct("name", "algo"), F.col("seq")).alias("last"),
        F.max(F.when(F.col("run_start"), F.struct("seq", "epoch"))).alias("began"),
    )
    return agg.select("feed", "symbol", F.col("last.name").alias("name"),
                      F.col("last.algo").alias("algo"),
                      epoch_to_instant(F.col("began.epoch")).alias("db_update_time"))


def replay_currency_history(archive: Archive) -> DataFrame:
    """Every distinct (symbol, name, algo) version with its first appearance in arrival order."""
    cv = archive.currency_valid_records()
    agg = cv.groupBy("feed", "symbol", "name", "algo").agg(
        F.min(F.struct("seq", "epoch")).alias("first"))
    return agg.select("feed", "symbol", "name", "algo",
                      epoch_to_instant(F.col("first.epoch")).alias("db_update_time"))


def replay_tables(archive: Archive) -> dict[str, DataFrame]:
    """All four tables after the replay, by name."""
    return {"currency": replay_currency(archive),
            "currency_historical": replay_currency_history(archive),
            "network_status": replay_status_log(archive),
            "network_status_latest": replay_status_latest(archive)}
