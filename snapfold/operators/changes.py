"""The steps of one load: stage a batch, compare it with state, pick what to write.

Each step is a pure DataFrame function of the batch and the current tables,
with the load time ``load_time`` fixed once per load and passed to every step
(never the wall clock).  All joins are on keys scoped by ``feed``.

Comparison rules, kept exactly:

* the dimension changes only when ``name <> new name OR algo <> new algo`` is
  true; a comparison with NULL is unknown, so a change to or from NULL alone
  does not count;
* a reading is unchanged only when all five measures are non-null and equal
  (``=``), so a reading with a NULL measure is always logged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.schemas import CURRENCY_NAMES, STATUS_NAMES

KEY = ["feed", "symbol"]


def load_time_literal(load_time: datetime) -> Column:
    """A load time as a ``timestamp`` literal; naive times are taken as UTC."""
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=timezone.utc)
    micros = int(load_time.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def stage_status(batch: DataFrame, load_time: datetime) -> DataFrame:
    """Readings of a batch in the log's columns, order and types, stamped with the load time."""
    return batch.select("feed", "scrape_time", "symbol", *MEASURE_COLUMNS,
                        load_time_literal(load_time).alias("db_update_time"))


def stage_currency(batch: DataFrame, load_time: datetime) -> DataFrame:
    """Currencies of a batch in the dimension's columns, stamped with the load time."""
    return batch.select("feed", "symbol", "name", "algo",
                        load_time_literal(load_time).alias("db_update_time"))


def attributes_changed(old_name: Column, old_algo: Column, new_name: Column,
                       new_algo: Column) -> Column:
    """``old_name <> new_name OR old_algo <> new_algo`` is true (NULL counts as unknown)."""
    return F.coalesce((old_name != new_name) | (old_algo != new_algo), F.lit(False))


def filter_changed_attributes(currency: DataFrame, batch: DataFrame) -> DataFrame:
    """Pairs of dimension and batch rows whose name or algo definitely differs."""
    old = currency.select(*KEY, F.col("name").alias("old_name"), F.col("algo").alias("old_algo"))
    new = batch.select(*KEY, F.col("name").alias("new_name"), F.col("algo").alias("new_algo"))
    pairs = old.join(new, KEY, "inner")
    return pairs.where(attributes_changed(F.col("old_name"), F.col("old_algo"),
                                          F.col("new_name"), F.col("new_algo"))).select(
        *KEY, "old_name", "old_algo", "new_name", "new_algo")


def update_changed(currency: DataFrame, batch: DataFrame, load_time: datetime) -> DataFrame:
    """The dimension with changed rows overwritten (both attributes) and re-stamped."""
    changed = filter_changed_attributes(currency, batch).select(
        *KEY, "new_name", "new_algo", F.lit(True).alias("_hit"))
    j = currency.join(changed, KEY, "left")
    upd = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        *KEY,
        F.when(upd, F.col("new_name")).otherwise(F.col("name")).alias("name"),
        F.when(upd, F.col("new_algo")).otherwise(F.col("algo")).alias("algo"),
        F.when(upd, load_time_literal(load_time)).otherwise(F.col("db_update_time"))
        .alias("db_update_time"))


def anti_join_new_keys(batch: DataFrame, currency: DataFrame, load_time: datetime) -> DataFrame:
    """Batch rows whose symbol is not yet in the feed's dimension."""
    new = batch.join(currency.select(*KEY), KEY, "left_anti")
    return stage_currency(new, load_time)


def anti_join_new_versions(batch: DataFrame, history: DataFrame, load_time: datetime) -> DataFrame:
    """Batch rows whose exact (symbol, name, algo) is not yet in the feed's history."""
    keys = ["feed", "symbol", "name", "algo"]
    new = batch.join(history.select(*keys), keys, "left_anti")
    return stage_currency(new, load_time)


def anti_join_changed_status(staged: DataFrame, latest: DataFrame) -> DataFrame:
    """Staged readings with no identical row (all measures non-null and equal) in latest."""
    prev = latest.select(*KEY, *[F.col(m).alias("p_" + m) for m in MEASURE_COLUMNS])
    cond = (F.col("s.feed") == F.col("p.feed")) & (F.col("s.symbol") == F.col("p.symbol"))
    for m in MEASURE_COLUMNS:
        cond = cond & (F.col(f"s.{m}") == F.col(f"p.p_{m}"))
    return staged.alias("s").join(prev.alias("p"), cond, "left_anti").select(*STATUS_NAMES)


def append_rows(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The log with rows added; existing rows are never merged or replaced."""
    return log.select(*STATUS_NAMES).unionByName(rows.select(*STATUS_NAMES))


def replace_latest(latest: DataFrame, staged: DataFrame, loaded_feeds: DataFrame) -> DataFrame:
    """Latest with every loaded feed's rows replaced whole by its staged rows.

    ``loaded_feeds`` lists the feeds that loaded a batch, so a feed whose
    batch is empty ends with no rows; other feeds keep theirs.
    """
    kept = latest.join(loaded_feeds.select("feed").distinct(), "feed", "left_anti")
    return kept.select(*STATUS_NAMES).unionByName(staged.select(*STATUS_NAMES))


def upsert_currency(currency: DataFrame, batch: DataFrame, load_time: datetime) -> DataFrame:
    """Type-1 upsert: changed rows updated, new symbols added, all others kept."""
    updated = update_changed(currency, batch, load_time)
    new = anti_join_new_keys(batch, currency, load_time)
    return updated.select(*CURRENCY_NAMES).unionByName(new.select(*CURRENCY_NAMES))
