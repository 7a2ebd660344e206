"""Feeds that report on the same coins, compared and merged.

Each feed is first reduced to one row per coin and hour, so that what meets across
feeds is at most one row per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.functions.names import epoch_to_ntz
from snapfold.operators.archive import ACCEPTED, Archive
from snapfold.operators.components import connected_components
from snapfold.session import written

COIN_HOUR = ["symbol", "hour"]


def _with_hour(records: DataFrame) -> DataFrame:
    return records.withColumn("hour", epoch_to_ntz(F.floor(F.col("epoch") / 3600) * 3600))


def feed_lag_ranking(archive: Archive) -> DataFrame:
    """How often each feed's height trails the highest one that others report, to rank by freshness.

    A feed's height for a coin and hour is its greatest.  Only coins and hours that two
    or more feeds report are compared, and an equal height is not behind.  The feed that
    trails least often has rank 1; equal shares have equal ranks.
    """
    heights = _with_hour(archive.unordered_records(ACCEPTED)).where("current_blocks IS NOT NULL").groupBy(
        "feed", *COIN_HOUR).agg(F.max("current_blocks").alias("height"))
    tops = heights.groupBy(*COIN_HOUR).agg(F.max("height").alias("top"), F.count("*").alias("feeds"))
    # A height below the overall greatest is below another feed's.
    shares = heights.join(tops.where("feeds > 1"), COIN_HOUR).groupBy("feed").agg(
        F.count("*").alias("n_compared"), F.count_if(F.col("height") < F.col("top")).alias("n_behind"))
    shares = shares.withColumn("behind_share", F.col("n_behind") / F.col("n_compared"))
    # One row per feed is left, so one task can rank them.
    return shares.withColumn("rank", F.rank().over(Window.orderBy("behind_share")).cast("bigint"))


def merge_feeds(archive: Archive) -> DataFrame:
    """One hourly series per coin that no single faulty or lagging feed can distort.

    Each feed gives its last reading of the hour.  Each measure is then the lower median
    of the feeds' non-null values, so it was reported by some feed.
    """
    last = F.max_by(F.struct(*MEASURE_COLUMNS), F.struct("epoch", "seq"))
    readings = _with_hour(archive.accepted_records()).groupBy("feed", *COIN_HOUR).agg(last.alias("r"))
    merged = readings.select(*COIN_HOUR, "r.*").groupBy(*COIN_HOUR).agg(
        F.count("*").alias("n_feeds"), *[F.array_sort(F.collect_list(m)).alias(m) for m in MEASURE_COLUMNS])
    return merged.select(*COIN_HOUR, "n_feeds", *[
        F.get(m, (F.ceil(F.size(m) / 2) - 1).cast("int")).alias(m) for m in MEASURE_COLUMNS])


def choose_feeds(archive: Archive, target: float = 0.9) -> DataFrame:
    """The feeds worth polling: each adds most to those before it, until ``target`` is covered.

    What counts is for how many coins and hours a feed has a reading.  Coins and hours that the
    same feeds cover are counted together first, so every step reads a small table.
    """
    spark = archive.spark
    covering = _with_hour(archive.unordered_records(ACCEPTED)).groupBy(*COIN_HOUR).agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"))
    counts = written(covering.groupBy("feeds").agg(F.count("*").alias("n")), "feed-sets")
    total = counts.agg(F.sum("n")).first()[0] or 0
    chosen: list[tuple[int, str, int, float]] = []
    covered = 0
    while covered < target * total:
        taken = F.array(*[F.lit(c[1]) for c in chosen]).cast("array<string>")
        best = (counts.where(~F.arrays_overlap("feeds", taken)).select(F.explode("feeds").alias("feed"), "n")
                .groupBy("feed").agg(F.sum("n").alias("n_new")).orderBy(F.desc("n_new"), "feed").first())
        covered += best.n_new
        chosen.append((len(chosen) + 1, best.feed, best.n_new, covered / total))
    return spark.createDataFrame(chosen, "step int, feed string, n_new bigint, covered_share double")


def replacement_feeds(archive: Archive, feed: str | None = None, max_age: int = 3600) -> DataFrame:
    """How well each other feed could stand in for ``feed``, by default the one with most records.

    Each record of the feed is compared with another feed's last record of the same symbol that
    is at most ``max_age`` seconds older.  Records meet by symbol and stretch of time, so none
    is compared with a feed's whole history.
    """
    records = archive.accepted_records().select("feed", "file_name", "symbol", "epoch", "seq", "current_blocks")
    if feed is None:
        most = records.groupBy("feed").count().orderBy(F.desc("count"), "feed").first()
        feed = most.feed if most else ""
    own = records.where(F.col("feed") == feed).select("file_name", "symbol", "epoch", "current_blocks")
    others = records.where(F.col("feed") != feed)
    stretch = F.floor(F.col("epoch") / max_age)
    near = own.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).join(
        others.select(F.col("feed").alias("other"), "symbol", F.col("epoch").alias("then"), "seq", stretch.alias("stretch"),
                      F.col("current_blocks").alias("blocks")), ["symbol", "stretch"])
    pairs = near.where(F.col("then").between(F.col("epoch") - max_age, F.col("epoch"))).groupBy(
        "other", "file_name", "symbol", "current_blocks").agg(
        F.max_by(F.struct("blocks"), F.struct("then", "seq")).alias("last"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY current_blocks - last.blocks)").cast("bigint")
    judged = pairs.groupBy(F.col("other").alias("feed")).agg(F.count("*").alias("paired"), median.alias("blocks_behind"))
    shared = others.select("feed", "symbol").distinct().join(
        own.select("symbol", F.lit(1).alias("also")).distinct(), "symbol", "left").groupBy("feed").agg(
        F.count("also").alias("n_coins"))
    return shared.join(judged, "feed", "left").select(
        "feed", "n_coins", (F.coalesce("paired", F.lit(0)) / F.lit(own.count())).alias("covered_share"), "blocks_behind")


def coin_directory(archive: Archive) -> DataFrame:
    """One row for each coin of all feeds, with the ticker, name and algo that most feeds now use.

    Each feed votes with its newest record of the coin.  Ties go to the smallest value.
    """
    coin = ["coin_feed", "coin_symbol"]
    listings = match_coins(archive).drop("n_listings")
    records = archive.currency_valid_records().join(listings, ["feed", "symbol"])
    newest = F.min_by(F.struct("symbol", F.trim("name").alias("name"), "algo"), F.struct(-F.col("seq"), "symbol"))
    votes = records.groupBy(*coin, "feed").agg(newest.alias("vote"), F.max("scrape_time").alias("last_seen"))
    votes = written(votes, "coin-votes")
    fields = ("symbol", "name", "algo")
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"vote.{f}").alias("value")) for f in fields]))
    counts = votes.select(*coin, each.alias("v")).groupBy(*coin, "v.field", "v.value").agg(F.count("*").alias("n"))
    winners = counts.groupBy(*coin).agg(*[
        F.min(F.when(F.col("field") == f, F.struct(-F.col("n"), "value")))["value"].alias(f) for f in fields])
    totals = votes.groupBy(*coin).agg(F.count("*").alias("n_feeds"), F.max("last_seen").alias("last_seen"))
    return winners.join(totals, coin).select(*coin, *fields, "n_feeds", "last_seen")


def match_coins(archive: Archive) -> DataFrame:
    """Which listings of all feeds are the same coin, although tickers and names differ.

    A listing is a symbol of a feed.  Two match if both have ever had the same name and
    algo, whatever the name's case and outer spaces; a chain of matches makes one coin.
    The coin is named by its smallest listing.
    """
    named = written(archive.currency_valid_records().select(
        F.struct("feed", "symbol").alias("listing"), F.upper(F.trim("name")).alias("name"), "algo")
        .distinct(), "listings")
    # One link from each listing to the smallest of the same name, not one for every pair.
    least = named.where("name != ''").groupBy("name", "algo").agg(F.min("listing").alias("least"))
    roots = connected_components(named.join(least, ["name", "algo"]).select("listing", "least"))
    coins = named.select("listing").distinct().join(
        roots.withColumnRenamed("node", "listing"), "listing", "left").select(
        "listing", F.coalesce("root", "listing").alias("coin"))
    sizes = coins.groupBy("coin").agg(F.count("*").alias("n_listings"))
    return coins.join(sizes, "coin").select(
        "listing.*", F.col("coin.feed").alias("coin_feed"), F.col("coin.symbol").alias("coin_symbol"), "n_listings")
