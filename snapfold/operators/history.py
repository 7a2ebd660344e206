"""Reports that follow each coin from one snapshot to the next.

"Previous snapshot" always means the feed's previous accepted snapshot in
arrival order, so records are paired by an equi-join on
``(feed, symbol, arank)`` against the same records shifted by one rank.  Keys
stay small however long a feed's history is, so no task holds a whole feed or
coin.  Where a coin's own previous appearance is needed (across skipped
snapshots), :func:`~snapfold.operators.sequence.previous_within` does it in
bounded buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.operators.archive import ACCEPTED, Archive
from snapfold.operators.replay import appearances_with_previous, previous_accepted
from snapfold.operators.sequence import join_small, next_within, number_with_rank
from snapfold.session import written

KEY = ["feed", "symbol"]


def _paired(archive: Archive, cols: list[str], how: str = "inner") -> DataFrame:
    """Accepted records joined with the same symbol in the previous accepted snapshot."""
    acc = archive.accepted_records()
    prev = previous_accepted(acc, cols)
    return acc.join(prev, ["feed", "symbol", "arank"], how)


def reward_changes(archive: Archive) -> DataFrame:
    """Block reward changes between consecutive accepted snapshots (halvings and such)."""
    p = _paired(archive, ["reward"])
    return p.where(F.col("reward") != F.col("p_reward")).select(
        "feed", "symbol", "scrape_time", F.col("p_reward").alias("old_reward"),
        F.col("reward").alias("new_reward"))


def difficulty_retargets(archive: Archive) -> DataFrame:
    """Difficulty changes between consecutive accepted snapshots, with their ratio."""
    p = _paired(archive, ["difficulty"])
    ratio = F.when(F.col("p_difficulty") != 0,
                   F.col("difficulty").cast("double") / F.col("p_difficulty").cast("double"))
    return p.where(F.col("difficulty") != F.col("p_difficulty")).select(
        "feed", "symbol", "scrape_time", F.col("p_difficulty").alias("old_difficulty"),
        F.col("difficulty").alias("new_difficulty"), ratio.alias("ratio"))


def log_compression(archive: Archive) -> DataFrame:
    """Per feed: records captured against readings logged, split by why they were logged."""
    p = _paired(archive, list(MEASURE_COLUMNS) + ["arank"], "left")
    present = F.col("p_arank").isNotNull()
    any_null = F.lit(False)
    same = F.lit(True)
    for m in MEASURE_COLUMNS:
        any_null = any_null | F.col(m).isNull() | F.col("p_" + m).isNull()
        same = same & (F.col(m) == F.col("p_" + m))
    is_new = ~present
    is_null = present & any_null
    is_changed = present & ~any_null & ~same
    counts = p.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(is_new, 1)).alias("n_new"),
        F.count(F.when(is_changed, 1)).alias("n_changed"),
        F.count(F.when(is_null, 1)).alias("n_null"))
    feeds = archive.manifest.where(F.col("verdict") == ACCEPTED).select("feed").distinct()
    out = feeds.join(counts, "feed", "left").fillna(0, ["n_records", "n_new", "n_changed", "n_null"])
    n_logged = F.col("n_new") + F.col("n_changed") + F.col("n_null")
    return out.select(
        "feed", "n_records", n_logged.alias("n_logged"), "n_new", "n_changed", "n_null",
        F.when(F.col("n_records") > 0, n_logged.cast("double") / F.col("n_records"))
        .alias("ratio"))


def listing_churn(archive: Archive) -> DataFrame:
    """Coins each accepted snapshot adds, drops and keeps against the previous one."""
    acc = archive.accepted_records().select("feed", "symbol", "arank")
    prev = acc.select("feed", "symbol", (F.col("arank") + 1).alias("arank"),
                      F.lit(True).alias("in_prev"))
    cur = acc.withColumn("in_cur", F.lit(True))
    both = cur.join(prev, ["feed", "symbol", "arank"], "full")
    counts = both.groupBy("feed", "arank").agg(
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), 1)).alias("n_added"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), 1)).alias("n_dropped"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev"), 1)).alias("n_kept"))
    snaps = archive.manifest.where(F.col("arank") >= 2).select(
        "feed", "arank", "file_name", "scrape_time")
    out = snaps.join(counts, ["feed", "arank"], "left").fillna(0, ["n_added", "n_dropped", "n_kept"])
    return out.select("feed", "file_name", "scrape_time", "n_added", "n_dropped", "n_kept")


def coin_lifespans(archive: Archive) -> DataFrame:
    """First and last accepted sighting of each coin, and whether it is listed at the end."""
    acc = archive.accepted_records()
    return acc.groupBy(*KEY).agg(
        F.min("scrape_time").alias("first_seen"),
        F.max("scrape_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.bool_or("is_last_accepted").alias("listed_at_end"))


def presence_runs(archive: Archive) -> DataFrame:
    """Maximal runs of consecutive accepted snapshots that list a coin."""
    acc = archive.accepted_records().select("feed", "symbol", "arank", "seq", "scrape_time")
    shifted_fwd = acc.select("feed", "symbol", (F.col("arank") + 1).alias("arank"))
    shifted_back = acc.select("feed", "symbol", (F.col("arank") - 1).alias("arank"))
    starts = acc.join(shifted_fwd, ["feed", "symbol", "arank"], "left_anti").withColumn(
        "_kind", F.lit(0))
    ends = acc.join(shifted_back, ["feed", "symbol", "arank"], "left_anti").withColumn(
        "_kind", F.lit(1))
    # Starts and ends alternate along arank; the end of a run is the next
    # boundary after its start (the same row when the run is one snapshot).
    bounds = starts.unionByName(ends).withColumn("_ord", F.col("arank") * 2 + F.col("_kind"))
    paired = next_within(bounds, KEY, "_ord", 2 * archive.seq_bucket,
                         ["arank", "seq", "scrape_time"], "_end")
    runs = paired.where(F.col("_kind") == 0)
    return runs.select(
        "feed", "symbol", F.col("seq").alias("first_seq"), F.col("_end.seq").alias("last_seq"),
        F.col("scrape_time").alias("first_time"), F.col("_end.scrape_time").alias("last_time"),
        (F.col("_end.arank") - F.col("arank") + 1).cast("bigint").alias("n_snapshots"))


def stale_coins(archive: Archive, k: int = 10) -> DataFrame:
    """Coins in the feed's last accepted snapshot whose height has not moved for ``k`` snapshots.

    The final run starts after the latest accepted snapshot (up to the last)
    where the coin was absent or had another height.  Absences are found as
    starts of presence (no record one rank earlier); other heights by
    comparing with the final height.  Both are plain aggregates.
    """
    acc = archive.accepted_records().select(
        "feed", "symbol", "arank", "last_arank", "is_last_accepted", "current_blocks")
    final = acc.where(F.col("is_last_accepted") & F.col("current_blocks").isNotNull()).select(
        "feed", "symbol", "last_arank", F.col("current_blocks").alias("final_blocks"))
    shifted = acc.select("feed", "symbol", (F.col("arank") + 1).alias("arank"),
                         F.lit(True).alias("had_prev"))
    marked = acc.join(shifted, ["feed", "symbol", "arank"], "left")
    hist = join_small(marked, final.select("feed", "symbol", "final_blocks"), KEY, "inner",
                      archive.broadcast_rows)
    differs = ~F.coalesce(F.col("current_blocks") == F.col("final_blocks"), F.lit(False))
    agg = hist.groupBy(*KEY).agg(
        F.max(F.when(differs, F.col("arank"))).alias("last_other"),
        F.max(F.when(F.col("had_prev").isNull(), F.col("arank"))).alias("last_return"))
    start = F.greatest(F.coalesce(F.col("last_other") + 1, F.lit(1)), F.col("last_return"))
    runs = final.join(agg, KEY, "inner").withColumn("start_arank", start)
    runs = runs.withColumn("n_snapshots", (F.col("last_arank") - F.col("start_arank") + 1)
                           .cast("bigint")).where(F.col("n_snapshots") >= k)
    when = archive.manifest.where(F.col("arank").isNotNull()).select(
        "feed", F.col("arank").alias("start_arank"), F.col("scrape_time").alias("since_time"))
    return runs.join(when, ["feed", "start_arank"], "inner").select(
        "feed", "symbol", F.col("final_blocks").alias("current_blocks"), "since_time",
        "n_snapshots")


def version_intervals(archive: Archive) -> DataFrame:
    """Validity intervals of each coin's (name, algo), reverts kept as separate runs.

    Few appearances start a run.  Those are written out, numbered, before each looks
    for the next, so the records are not gone through again.
    """
    app = appearances_with_previous(archive)
    numbered = number_with_rank(app, KEY, ["seq"], F.floor(F.col("seq") / archive.seq_bucket),
                                F.lit(True), "idx", "rank", "total")
    starts = written(numbered.where(F.col("run_start")).select(
        *KEY, "name", "algo", "seq", "scrape_time", "idx", "total"), "version-starts")
    runs = next_within(starts, KEY, "seq", archive.seq_bucket, ["scrape_time", "idx"], "nxt")
    n_app = F.coalesce(F.col("nxt.idx"), F.col("total") + 1) - F.col("idx")
    return runs.select(
        "feed", "symbol", "name", "algo", F.col("scrape_time").alias("valid_from"),
        F.col("nxt.scrape_time").alias("valid_to"), n_app.cast("bigint").alias("n_appearances"))


def coin_renames(archive: Archive) -> DataFrame:
    """Every change of a coin's name or algo between its consecutive appearances.

    Appearances are the coin's records in currency-valid snapshots, in
    arrival order, however many snapshots lie between them; comparisons are
    exact.  One row per change, at the snapshot that brought it.
    """
    app = appearances_with_previous(archive)
    changed = app.where(F.col("prev").isNotNull() & F.col("run_start"))
    return changed.select(
        "feed", "symbol", "scrape_time",
        F.col("prev.name").alias("old_name"), F.col("prev.algo").alias("old_algo"),
        F.col("name").alias("new_name"), F.col("algo").alias("new_algo"))
