"""Feed-health and reading reports over the archive and the rebuilt tables.

All are aggregations that Spark combines map-side before shuffling, or
windows over one snapshot's records, which are small by construction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.functions.names import epoch_to_ntz, ntz_as_utc
from snapfold.functions.payload import EXPECTED_KEYS
from snapfold.operators.archive import ACCEPTED, REJECTED, STATUS_REJECTED, Archive
from snapfold.functions.decimals import exact_difference
from snapfold.operators.sequence import join_small, number_with_rank, number_within, previous_within

KEY = ["feed", "symbol"]


# -- snapshot level -----------------------------------------------------------
def feed_daily_stats(archive: Archive, late_seconds: int = 3600) -> DataFrame:
    """Per feed and UTC day: snapshots by verdict, records loaded and late deliveries."""
    m = archive.manifest
    late = F.col("landed_at") > ntz_as_utc(F.col("scrape_time")) + F.make_interval(
        secs=F.lit(late_seconds))
    return m.groupBy("feed", F.col("scrape_time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(F.col("verdict") == ACCEPTED, 1)).alias("n_accepted"),
        F.count(F.when(F.col("verdict") == STATUS_REJECTED, 1)).alias("n_status_rejected"),
        F.count(F.when(F.col("verdict") == REJECTED, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("verdict") == ACCEPTED, F.col("n_records"))),
                   F.lit(0)).cast("bigint").alias("n_records"),
        F.count(F.when(late, 1)).alias("n_late"))


def feed_gaps(archive: Archive, max_gap: int = 21600, bucket_seconds: int = 86400) -> DataFrame:
    """Stretches longer than ``max_gap`` seconds between consecutive captures of a feed."""
    m = archive.deliveries.select("feed", "epoch", "scrape_time")
    prev = previous_within(m, ["feed"], "epoch", bucket_seconds, ["scrape_time"], "prev")
    gap = F.col("epoch") - F.col("prev.epoch")
    return prev.where(gap > max_gap).select(
        "feed", F.col("prev.scrape_time").alias("gap_start"), F.col("scrape_time").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"))


def late_arrivals(archive: Archive, bucket_seconds: int = 3600) -> DataFrame:
    """Snapshots that arrived after a newer snapshot of the same feed, and after how many.

    Snapshots are numbered by capture time.  For any two, there is exactly one level at
    which halving blocks of these numbers puts the older in the lower and the newer in
    the upper half of one block.  So each snapshot counts, level by level, the earlier
    arrivals in the other half of its block: n log n rows in all, however late or
    wrongly dated a snapshot is.
    """
    m = archive.arrivals.where("epoch IS NOT NULL").select(
        "feed", "file_name", "seq", "epoch", "scrape_time", "landed_at")
    placed = number_within(m, ["feed"], ["epoch", "seq"], F.floor(F.col("epoch") / bucket_seconds), "place")
    levels = max((archive.arrivals.agg(F.max("seq")).first()[0] or 0).bit_length(), 1)
    halves = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumn(
        "block", F.expr("shiftright(place, level + 1)"))
    lower = F.expr("shiftright(place, level) % 2 = 0")
    counted = number_with_rank(halves, ["feed", "level", "block"], ["seq"],
                               F.floor(F.col("seq") / archive.seq_bucket), lower, "n", "n_lower", "n_total")
    late = counted.where(F.col("n") > F.col("n_lower")).groupBy(
        "feed", "file_name", "epoch", "scrape_time", "landed_at").agg(
        F.sum(F.col("n") - F.col("n_lower")).alias("newer_before"))
    lag = F.floor((F.unix_micros("landed_at") - F.col("epoch") * 1_000_000) / 1_000_000)
    return late.select("feed", "file_name", "scrape_time", "landed_at",
                       lag.cast("bigint").alias("lag_seconds"), "newer_before")


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all copies carry the same text.

    Payloads are compared by SHA-256 digest, computed where the file is read,
    so only digests are shuffled.
    """
    digest = F.sha2(F.col("payload"), 256)
    g = files.select("file_name", "landed_at", digest.alias("d"),
                     F.col("payload").isNull().alias("is_null")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min("d").alias("dmin"), F.max("d").alias("dmax"),
        F.count(F.when(F.col("is_null"), 1)).alias("nulls"))
    same = ((F.col("nulls") == F.col("copies"))
            | ((F.col("nulls") == 0) & (F.col("dmin") == F.col("dmax"))))
    return g.where(F.col("copies") > 1).select(
        "file_name", "copies", "first_landed", "last_landed", same.alias("same_payload"))


def payload_key_drift(archive: Archive) -> DataFrame:
    """Which keys each feed's records carry, against the 23 expected keys."""
    # Most records of a feed carry the same keys, so whole key lists are counted first.
    lists = archive.keep(archive.record_maps().groupBy("feed", F.map_keys("record").alias("keys")).agg(
        F.count(F.lit(1)).alias("n")), "key_lists")
    found = lists.select("feed", "n", F.explode("keys").alias("key")).groupBy("feed", "key").agg(
        F.sum("n").alias("n_with"))
    totals = lists.groupBy("feed").agg(F.sum("n").alias("n_total"))
    expected = totals.select("feed", F.explode(F.array(*[F.lit(k) for k in EXPECTED_KEYS]))
                             .alias("key"))
    keys = expected.unionByName(found.select("feed", "key")).distinct()
    out = keys.join(found, ["feed", "key"], "left").join(totals, "feed", "inner")
    return out.select("feed", "key", F.coalesce("n_with", F.lit(0)).cast("bigint").alias("n_with"),
                      "n_total", F.col("key").isin(*EXPECTED_KEYS).alias("expected"))


def symbol_lookalikes(archive: Archive) -> DataFrame:
    """Symbols of one feed that differ only by case or surrounding white space."""
    syms = archive.unordered_records(ACCEPTED, STATUS_REJECTED).select(*KEY).distinct()
    canonical = F.upper(F.regexp_replace("symbol", r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", ""))
    c = syms.withColumn("canonical", canonical)
    n = c.groupBy("feed", "canonical").agg(F.count(F.lit(1)).alias("n_variants")).where(
        F.col("n_variants") > 1)
    return c.join(n, ["feed", "canonical"], "inner").select("feed", "symbol", "canonical",
                                                             "n_variants")


# -- record level ---------------------------------------------------------------
def null_readings(archive: Archive) -> DataFrame:
    """Coins with NULL measures, which the change log records on every load."""
    acc = archive.unordered_records(ACCEPTED)
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for m in MEASURE_COLUMNS:
        aggs.append(F.count(F.when(F.col(m).isNull(), 1)).alias(f"n_{m}"))
        aggs.append(F.max(F.when(F.col(m).isNull(), F.col("scrape_time"))).alias(f"t_{m}"))
    per = acc.groupBy(*KEY).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n_null"),
                              F.col(f"t_{m}").alias("last_null")) for m in MEASURE_COLUMNS])
    return (per.select(*KEY, "n_records", F.explode(rows).alias("r"))
            .where(F.col("r.n_null") > 0)
            .select(*KEY, "r.measure", "r.n_null", "n_records", "r.last_null"))


def block_rate(archive: Archive) -> DataFrame:
    """Average blocks per hour of every coin, from its first and last height readings."""
    acc = archive.unordered_records(ACCEPTED).where(F.col("current_blocks").isNotNull())
    g = acc.groupBy(*KEY).agg(
        F.min_by(F.struct("scrape_time", "epoch", "current_blocks"), F.col("epoch")).alias("f"),
        F.max_by(F.struct("scrape_time", "epoch", "current_blocks"), F.col("epoch")).alias("l"))
    hours = (F.col("l.epoch") - F.col("f.epoch")).cast("double") / 3600.0
    blocks = F.col("l.current_blocks").cast("double") - F.col("f.current_blocks").cast("double")
    return g.where(F.col("l.epoch") > F.col("f.epoch")).select(
        *KEY, F.col("f.scrape_time").alias("first_time"), F.col("l.scrape_time").alias("last_time"),
        (blocks / hours).alias("blocks_per_hour"))


def daily_status_rollup(archive: Archive) -> DataFrame:
    """Per coin and UTC day: readings, difficulty range and greatest height."""
    acc = archive.unordered_records(ACCEPTED)
    return acc.groupBy(*KEY, F.col("scrape_time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("difficulty").alias("min_difficulty"),
        F.max("difficulty").alias("max_difficulty"),
        F.max("current_blocks").alias("max_blocks"))


def algo_share(archive: Archive) -> DataFrame:
    """Per snapshot and algorithm: coins and their share of the snapshot's hash rate."""
    acc = archive.unordered_records(ACCEPTED)
    g = acc.groupBy("feed", "file_name", "algo").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.try_sum("hash_rate").cast("decimal(38,0)").alias("total_hash_rate"))
    snap_total = F.sum(F.col("total_hash_rate").cast("double")).over(
        Window.partitionBy("file_name"))
    share = F.when(snap_total != 0, F.col("total_hash_rate").cast("double") / snap_total)
    return g.select("feed", "file_name", "algo", "n_coins", "total_hash_rate", share.alias("share"))


def top_hashrate_per_snapshot(archive: Archive, n: int = 5) -> DataFrame:
    """The ``n`` coins with the highest hash rate in every accepted snapshot."""
    acc = archive.unordered_records(ACCEPTED).where(F.col("hash_rate").isNotNull())
    w = Window.partitionBy("file_name").orderBy(F.col("hash_rate").desc(), F.col("symbol").asc())
    return (acc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("feed", "file_name", F.col("rank").cast("int"), "symbol", "hash_rate"))


def approx_distinct_coins_daily(archive: Archive, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (feed, symbol) pairs reported per UTC day (HyperLogLog++)."""
    acc = archive.unordered_records(ACCEPTED)
    return acc.groupBy(F.col("scrape_time").cast("date").alias("day")).agg(
        F.approx_count_distinct(F.struct(*KEY), rsd).cast("double").alias("approx_coins"))


def approx_difficulty_quantiles(archive: Archive, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of difficulty per algorithm.

    The quantile sketch (``percentile_approx``, merged map-side) runs over the
    values' double images and returns one of them; each is mapped back to the
    smallest exact difficulty with that image, so the answer is a value that
    occurs in the group.  Only the one-row-per-algo answers are broadcast.
    """
    acc = archive.unordered_records(ACCEPTED).where(F.col("difficulty").isNotNull()).select(
        "algo", "difficulty", F.col("difficulty").cast("double").alias("d"))
    sketch = acc.groupBy("algo").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q"))
    j = join_small(acc, sketch, "algo", "inner", archive.broadcast_rows, cheap_to_count=True)
    return j.groupBy("algo", "n").agg(
        F.min(F.when(F.col("d") == F.col("q")[0], F.col("difficulty"))).alias("p50"),
        F.min(F.when(F.col("d") == F.col("q")[1], F.col("difficulty"))).alias("p90"))


# -- over the change log ----------------------------------------------------
def count_by_key(log: DataFrame) -> DataFrame:
    """Logged readings per coin of every feed."""
    return log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("cnt"))


def approx_top_changers(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` coins with the most logged changes.

    Counts are combined map-side per coin, so only one row per coin is
    shuffled; the top ``n`` is then a bounded ordered take.
    """
    counts = count_by_key(log)
    return counts.orderBy(F.col("cnt").desc(), "feed", "symbol").limit(n).select(
        *KEY, F.col("cnt").cast("double").alias("approx_cnt"))


def latest_for_key(log: DataFrame) -> DataFrame:
    """The newest logged reading of every coin, by capture time."""
    row = F.struct(*[c for c in log.columns if c not in KEY])
    g = log.groupBy(*KEY).agg(F.max_by(row, F.col("scrape_time")).alias("r"))
    return g.select(*KEY, "r.*").select(*log.columns)


def status_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Last logged reading of every coin at or before ``as_of`` (a UTC wall-clock time)."""
    # From text, so neither the host's nor the session's time zone shifts it.
    t = F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    before = log.where(F.col("scrape_time") <= t)
    cols = ["feed", "scrape_time", "symbol", *MEASURE_COLUMNS]
    row = F.struct("scrape_time", *MEASURE_COLUMNS)
    g = before.groupBy(*KEY).agg(F.max_by(row, F.col("scrape_time")).alias("r"))
    return g.select(*KEY, "r.*").select(*cols)


def reading_deltas(log: DataFrame, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Every logged reading with the previous logged reading of the coin, by capture time."""
    base = log.select(*KEY, "scrape_time", "current_blocks", "difficulty").withColumn(
        "_t", F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                               F.col("scrape_time")))
    prev = previous_within(base, KEY, "_t", bucket_seconds,
                           ["scrape_time", "current_blocks", "difficulty"], "p")
    return prev.select(
        *KEY, "scrape_time", F.col("p.scrape_time").alias("prev_scrape_time"),
        F.try_subtract("current_blocks", "p.current_blocks").cast("bigint").alias("blocks_delta"),
        exact_difference(F.col("difficulty"), F.col("p.difficulty")).alias("difficulty_delta"))


def enrich_status_log(log: DataFrame, currency: DataFrame, broadcast_rows: int) -> DataFrame:
    """The change log with each coin's current name and algo."""
    dim = currency.select(*KEY, "name", "algo")
    j = join_small(log, dim, KEY, "left", broadcast_rows)
    return j.select("feed", "scrape_time", "symbol", "name", "algo", *MEASURE_COLUMNS)


def log_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Readings, by feed, capture time and symbol, that only one of two change logs holds."""
    key = ["feed", "scrape_time", "symbol"]
    rest = F.struct(*MEASURE_COLUMNS, "db_update_time")
    both = before.select(*key, rest.alias("old")).join(after.select(*key, rest.alias("new")), key, "full")
    return both.where("old IS NULL OR new IS NULL").select(
        *key, F.when(F.col("new").isNull(), "removed").otherwise("added").alias("change"),
        F.coalesce("old", "new").alias("row")).select(*key, "change", "row.*")


def dimension_difference(live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Coins that are in one of two dimensions only, or have another name or algo in the other."""
    sides = [df.dropDuplicates(KEY).select(*KEY, F.col("name").alias(f"{side}_name"), F.col("algo").alias(f"{side}_algo"),
                                           F.lit(True).alias(side))
             for df, side in ((live, "live"), (rebuilt, "rebuilt"))]
    same = F.expr("live_name <=> rebuilt_name AND live_algo <=> rebuilt_algo")
    difference = (F.when(F.col("rebuilt").isNull(), "missing").when(F.col("live").isNull(), "new")
                  .when(~same, "changed"))
    return sides[0].join(sides[1], KEY, "full").withColumn("difference", difference).where(
        "difference IS NOT NULL").select(*KEY, "difference", "live_name", "live_algo", "rebuilt_name", "rebuilt_algo")


# Reference SQL (DuckDB dialect) over a view named snapshot_files: what
# duplicate_deliveries, late_arrivals and feed_gaps (max_gap 21600) return.
DUPLICATE_DELIVERIES_SQL = r"""
SELECT file_name, COUNT(*) AS copies, MIN(landed_at) AS first_landed,
       MAX(landed_at) AS last_landed,
       (COUNT(DISTINCT payload) <= 1
        AND (COUNT(payload) = 0 OR COUNT(payload) = COUNT(*))) AS same_payload
FROM snapshot_files
GROUP BY file_name
HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = r"""
WITH s AS (
    SELECT file_name, landed_at,
           regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) AS feed,
           CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2) AS BIGINT) AS epoch,
           ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at, path) AS delivery
    FROM snapshot_files
    WHERE regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')),
m AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feed ORDER BY landed_at, file_name) AS seq
    FROM s WHERE delivery = 1)
SELECT a.feed, a.file_name, make_timestamp(a.epoch * 1000000) AS scrape_time, a.landed_at,
       CAST(floor((epoch_us(a.landed_at) - a.epoch * 1000000) / 1000000.0) AS BIGINT)
           AS lag_seconds,
       COUNT(*) AS newer_before
FROM m a JOIN m b ON a.feed = b.feed AND b.seq < a.seq AND b.epoch > a.epoch
GROUP BY a.feed, a.file_name, a.epoch, a.landed_at
"""

FEED_GAPS_SQL = r"""
WITH s AS (
    SELECT DISTINCT file_name,
           regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) AS feed,
           CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2) AS BIGINT) AS epoch
    FROM snapshot_files
    WHERE regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')),
g AS (SELECT feed, epoch, LAG(epoch) OVER (PARTITION BY feed ORDER BY epoch) AS prev FROM s)
SELECT feed, make_timestamp(prev * 1000000) AS gap_start,
       make_timestamp(epoch * 1000000) AS gap_end, epoch - prev AS gap_seconds
FROM g
WHERE epoch - prev > 21600
"""


def cross_feed_spread(archive: Archive) -> DataFrame:
    """How far feeds disagree about a coin within one capture hour.

    Accepted records grouped by exact symbol and UTC hour of capture, across
    feeds: how many feeds and readings there are, and the lowest and highest
    height and difficulty among them.  Only groups seen by at least two feeds
    are kept.  A wide range points at a feed that lags or misreports.  One
    aggregate, combined map-side; no feed is paired with another.
    """
    acc = archive.unordered_records(ACCEPTED)
    hour = epoch_to_ntz(F.floor(F.col("epoch") / 3600) * 3600)
    g = acc.groupBy("symbol", hour.alias("hour")).agg(
        F.count_distinct("feed").alias("n_feeds"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("current_blocks").alias("min_blocks"),
        F.max("current_blocks").alias("max_blocks"),
        F.min("difficulty").alias("min_difficulty"),
        F.max("difficulty").alias("max_difficulty"))
    return g.where(F.col("n_feeds") >= 2)
