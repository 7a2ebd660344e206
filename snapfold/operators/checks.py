"""Data-quality checks that return the violating rows.

Parquet tables enforce no keys, lengths or NOT NULL, so each rule is a
distributed query; a load fails, or a snapshot is set aside, when any row
comes back.  Every violation is reported, not just the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURES, MEASURE_COLUMNS, measure_ok
from snapfold.functions.payload import MAX_LENGTH, USED_KEYS
from snapfold.operators.archive import Archive
from snapfold.operators.sequence import join_small


def check_payload(archive: Archive) -> DataFrame:
    """Bad JSON, missing used keys and inexact numbers, one row per violation."""
    checks = [F.when(F.col("bad_json"), F.struct(F.lit(None).cast("string").alias("field"), F.lit("bad_json").alias("kind"),
                                                 F.lit(None).cast("string").alias("raw")))]
    for k in USED_KEYS:
        missing = ~F.map_contains_key("record", F.lit(k))
        checks.append(F.when(missing, F.struct(F.lit(k).alias("field"),
                                               F.lit("missing_key").alias("kind"),
                                               F.lit(None).cast("string").alias("raw"))))
    for m in MEASURES:
        raw = F.col("record")[m.key]
        bad = F.map_contains_key("record", F.lit(m.key)) & ~measure_ok(raw, m)
        checks.append(F.when(bad, F.struct(F.lit(m.key).alias("field"),
                                           F.lit("bad_number").alias("kind"),
                                           raw.alias("raw"))))
    found = archive.decoded_maps().select("file_name", "pos", F.explode_outer(F.array_compact(F.array(*checks))).alias("v"))
    return found.where("v IS NOT NULL").select("file_name", "pos", "v.field", "v.kind", "v.raw")


def check_unique_key(archive: Archive) -> DataFrame:
    """Symbols repeated within one snapshot, compared exactly; NULL symbols excluded."""
    recs = archive.unordered_records().where(F.col("symbol").isNotNull())
    return (recs.groupBy("feed", "file_name", "symbol")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def check_not_null(archive: Archive) -> DataFrame:
    """Records whose symbol, name or algo is NULL or missing, one row per field."""
    recs = archive.unordered_records()
    fields = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k))
                                       for k in ("symbol", "name", "algo")]))
    return recs.select("file_name", "pos", F.explode(fields).alias("field"))


def check_length(archive: Archive) -> DataFrame:
    """Attributes longer than their column allows, counted in code points."""
    recs = archive.unordered_records()
    over = F.array_compact(F.array(*[
        F.when(F.char_length(k) > n, F.struct(F.lit(k).alias("field"),
                                              F.char_length(k).cast("int").alias("len")))
        for k, n in MAX_LENGTH.items()]))
    return recs.select("file_name", "pos", F.explode(over).alias("v")).select(
        "file_name", "pos", "v.field", "v.len")


def check_state_consistency(network_status: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest rows that disagree with the log: a load stopped between its writes.

    Each latest row is compared with the log row of the same feed and symbol
    with the greatest scrape_time at or before its own, NULL equal to NULL.
    The log is joined on ``(feed, symbol)`` (the latest side broadcast when its
    size allows), rows after the latest time are dropped, then reduced to one row per key with ``max_by``,
    a partial aggregate, so no key's history is gathered in one place.
    """
    lat = latest.select("feed", "symbol", F.col("scrape_time").alias("l_time"),
                        *[F.col(m).alias("l_" + m) for m in MEASURE_COLUMNS])
    log = network_status.select("feed", "symbol", "scrape_time", *MEASURE_COLUMNS)
    cand = join_small(log, lat.select("feed", "symbol", "l_time"), ["feed", "symbol"]).where(
        F.col("scrape_time") <= F.col("l_time"))
    best = cand.groupBy("feed", "symbol", "l_time").agg(
        F.max_by(F.struct(*MEASURE_COLUMNS), F.col("scrape_time")).alias("m"))
    joined = lat.join(best, ["feed", "symbol", "l_time"], "left")
    differs = F.lit(False)
    for m in MEASURE_COLUMNS:
        differs = differs | ~F.col("l_" + m).eqNullSafe(F.col("m." + m))
    issue = F.when(F.col("m").isNull(), F.lit("no_log_row")).when(differs, F.lit("values_differ"))
    return joined.select("feed", "symbol", F.col("l_time").alias("scrape_time"),
                         issue.alias("issue")).where(F.col("issue").isNotNull())



# Reference SQL (DuckDB dialect) over views network_status and
# network_status_latest: what check_state_consistency returns.
STATE_CONSISTENCY_SQL = r"""
WITH cand AS (
    SELECT l.feed, l.symbol, l.scrape_time AS l_time, n.scrape_time AS n_time,
           l.current_blocks AS lb, l.difficulty AS ld, l.reward AS lr, l.hash_rate AS lh,
           l.avg_hash_rate AS la, n.current_blocks AS nb, n.difficulty AS nd, n.reward AS nr,
           n.hash_rate AS nh, n.avg_hash_rate AS na,
           ROW_NUMBER() OVER (PARTITION BY l.feed, l.symbol
                              ORDER BY n.scrape_time DESC NULLS LAST) AS rn
    FROM network_status_latest l
    LEFT JOIN network_status n
      ON n.feed = l.feed AND n.symbol = l.symbol AND n.scrape_time <= l.scrape_time)
SELECT feed, symbol, l_time AS scrape_time,
       CASE WHEN n_time IS NULL THEN 'no_log_row' ELSE 'values_differ' END AS issue
FROM cand
WHERE rn = 1
  AND (n_time IS NULL OR lb IS DISTINCT FROM nb OR ld IS DISTINCT FROM nd
       OR lr IS DISTINCT FROM nr OR lh IS DISTINCT FROM nh OR la IS DISTINCT FROM na)
"""
