"""Folding a whole archive into existing state in one pass.

The result equals ingesting every snapshot once, per feed in arrival order,
with each load time equal to the snapshot's capture time read as UTC.  Rather
than loop over snapshots, the given state joins the one-pass replay as a
snapshot "zero":

* **log** - the given latest rows act as accepted rank 0 of their feed, so the
  first accepted snapshot is compared with them and every later one with its
  predecessor (an anti join on ``(feed, symbol, arank - 1)`` and the measures);
* **latest** - a feed with an accepted snapshot ends with its last one; other
  feeds keep their given rows;
* **dimension** - a given row changes at the first appearance ``u`` that
  differs from it under three-valued logic (a NULL attribute never differs).
  From ``u`` on, the row follows the coin's appearances: it ends with the last
  (name, algo), stamped at the last change at or after ``u``.  Found with one
  aggregation per coin;
* **history** - versions not in the given history, stamped at their first
  appearance in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.functions.names import epoch_to_instant
from snapfold.operators.archive import Archive
from snapfold.operators.replay import appearances_with_previous, changed_records, status_columns
from snapfold.operators.sequence import join_small
from snapfold.plans.loads import State
from snapfold.schemas import CURRENCY_NAMES, STATUS_NAMES

KEY = ["feed", "symbol"]


def appended_status(archive: Archive, latest: DataFrame) -> DataFrame:
    """Rows the fold appends to the log."""
    acc = archive.accepted_records().select(
        "feed", "symbol", "arank", "epoch", "scrape_time", *MEASURE_COLUMNS)
    seed = latest.select("feed", "symbol", F.lit(0).alias("arank"), F.lit(None).cast("bigint")
                         .alias("epoch"), "scrape_time", *MEASURE_COLUMNS)
    # Rank 0 rows only serve as the "previous snapshot" of rank 1.
    both = acc.unionByName(seed)
    changed = changed_records(both).where(F.col("arank") > 0)
    return changed.select(*status_columns(changed))


def final_latest(archive: Archive, latest: DataFrame) -> DataFrame:
    """Each feed's last accepted snapshot, or its given rows when it has none."""
    acc = archive.accepted_records().where(F.col("is_last_accepted"))
    loaded = archive.manifest.where(F.col("arank").isNotNull()).select("feed").distinct()
    kept = latest.join(loaded, "feed", "left_anti").select(*STATUS_NAMES)
    return kept.unionByName(acc.select(*status_columns(acc)))


def final_currency(archive: Archive, currency: DataFrame) -> DataFrame:
    """The dimension after folding every currency-valid snapshot into ``currency``."""
    app = appearances_with_previous(archive)
    seeds = currency.select(*KEY, F.col("name").alias("s_name"), F.col("algo").alias("s_algo"),
                            F.col("db_update_time").alias("s_time"), F.lit(True).alias("s_in"))
    j = join_small(app, seeds, KEY, "left", archive.broadcast_rows)
    differs = F.coalesce((F.col("s_name") != F.col("name")) | (F.col("s_algo") != F.col("algo")),
                         F.lit(False))
    agg = j.groupBy(*KEY).agg(
        F.max("s_in").alias("seeded"),
        F.max_by(F.struct("name", "algo"), F.col("seq")).alias("last"),
        F.max(F.when(F.col("run_start"), F.struct("seq", "epoch"))).alias("last_start"),
        F.min(F.when(differs, F.struct("seq", "epoch"))).alias("first_change"))
    seeded = F.coalesce(F.col("seeded"), F.lit(False))
    began = F.when(~seeded, F.col("last_start")).otherwise(
        F.greatest(F.col("last_start"), F.col("first_change")))
    moved = ~seeded | F.col("first_change").isNotNull()
    touched = agg.where(moved).select(
        *KEY, F.col("last.name").alias("name"), F.col("last.algo").alias("algo"),
        epoch_to_instant(began["epoch"]).alias("db_update_time"))
    kept = currency.join(touched.select(*KEY), KEY, "left_anti").select(*CURRENCY_NAMES)
    return kept.unionByName(touched)


def appended_versions(archive: Archive, history: DataFrame) -> DataFrame:
    """Versions first seen by the fold, stamped at their first appearance."""
    keys = ["feed", "symbol", "name", "algo"]
    cv = archive.currency_valid_records()
    first = cv.groupBy(*keys).agg(F.min(F.struct("seq", "epoch")).alias("f"))
    new = first.join(history.select(*keys), keys, "left_anti")
    return new.select(*keys, epoch_to_instant(F.col("f.epoch")).alias("db_update_time"))


def dimension_overwrites(archive: Archive, currency: DataFrame) -> DataFrame:
    """Per feed, how often the fold overwrites a row of the dimension (``changed_coins``).

    A coin that changes several times counts each time.  A new coin's first row is no
    overwrite; a given row is first overwritten where an appearance differs from it.
    """
    app = appearances_with_previous(archive)
    given = currency.select(*KEY, F.col("name").alias("s_name"), F.col("algo").alias("s_algo"),
                            F.lit(True).alias("s_in"))
    differs = (F.col("s_name") != F.col("name")) | (F.col("s_algo") != F.col("algo"))
    since = join_small(app, given, KEY, "left", archive.broadcast_rows).groupBy(*KEY).agg(
        F.when(F.max("s_in"), F.min(F.when(differs, F.col("seq"))))
        .otherwise(F.min("seq") + 1).alias("since"))
    starts = app.where("run_start").select(*KEY, "seq")
    return (join_small(starts, since, KEY, "inner", archive.broadcast_rows)
            .where(F.col("seq") >= F.col("since")).groupBy("feed")
            .agg(F.count(F.lit(1)).alias("changed_coins")))


def load_of(archive: Archive, state: State) -> dict[str, DataFrame]:
    """What one load writes to fold the archive in: rows to append, and state tables whole."""
    out = catch_up(archive, state)
    return {"currency": out["currency"], "currency_historical": out["appended_versions"],
            "network_status": out["appended_status"],
            "network_status_latest": out["network_status_latest"]}


def catch_up(archive: Archive, state: State) -> dict[str, DataFrame]:
    """The four tables after folding the archive into ``state``, and what was appended."""
    status_rows = appended_status(archive, state.network_status_latest)
    versions = appended_versions(archive, state.currency_historical)
    return {
        "appended_status": status_rows,
        "appended_versions": versions,
        "currency": final_currency(archive, state.currency),
        "currency_historical": state.currency_historical.select(*CURRENCY_NAMES)
        .unionByName(versions),
        "network_status": state.network_status.select(*STATUS_NAMES).unionByName(status_rows),
        "network_status_latest": final_latest(archive, state.network_status_latest),
    }
