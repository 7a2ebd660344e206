"""What mining would have earned over the archive's snapshots, and how hard it will be."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.archive import ACCEPTED, Archive
from snapfold.operators.sequence import join_small, next_within, previous_within
from snapfold.session import written

DAY = 86400                   # seconds of capture time in one bucket of a feed

LEVEL_DAYS, TREND_DAYS = 3, 30    # in which a reading's weight halves
CAUTION = 30.0                # pulls the trend of a short history towards none, in square days
TREND_SHARE = 0.6             # of the trend is expected to go on


def difficulty_forecast(archive: Archive, cutoff: datetime, days: int = 28) -> DataFrame:
    """The mining difficulty expected of every coin on each day from ``cutoff``'s on.

    Learned for each coin from its positive readings before ``cutoff`` (UTC): its level is the
    weighted mean of their logarithms, its trend their weighted slope over time.  Both are sums
    that tasks combine before the shuffle, so a long history costs no more than its scan.
    """
    end = int(cutoff.replace(tzinfo=timezone.utc).timestamp())
    age = F.least((F.lit(end) - F.col("epoch")) / DAY, F.lit(2000.0))
    readings = archive.unordered_records(ACCEPTED).where((F.col("epoch") < end) & (F.col("difficulty") > 0)).select(
        "feed", "symbol", (-age).alias("x"), F.log(F.col("difficulty").cast("double")).alias("y"),
        F.pow(F.lit(0.5), age / LEVEL_DAYS).alias("w"), F.pow(F.lit(0.5), age / TREND_DAYS).alias("v"))

    def mean(value: str, weight: str):
        return F.sum(F.expr(value) * F.col(weight)) / F.sum(weight)

    coins = readings.groupBy("feed", "symbol").agg(
        mean("y", "w").alias("level"), (mean("x", "w") - F.max("x")).alias("level_at"),
        ((mean("x * y", "v") - mean("x", "v") * mean("y", "v"))
         / (mean("x * x", "v") - mean("x", "v") * mean("x", "v") + CAUTION)).alias("trend"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    expected = F.exp(F.col("level") + TREND_SHARE * F.col("trend") * (F.col("ahead") + 0.5 - F.col("level_at")))
    return coins.withColumn("ahead", ahead).select(
        "feed", "symbol", F.date_add(F.lit(cutoff.date()), F.col("ahead")).alias("day"), expected.alias("forecast"))


def captured_snapshots(archive: Archive) -> DataFrame:
    """Accepted snapshots by capture time; of a feed's with the same time, the one that arrived last."""
    return archive.manifest.where((F.col("verdict") == ACCEPTED) & F.col("epoch").isNotNull()).groupBy(
        "feed", "epoch").agg(F.max_by("file_name", "seq").alias("file_name"), F.max_by("path", "seq").alias("path"))


def coin_incomes(archive: Archive) -> DataFrame:
    """What each coin would have paid a miner from one accepted snapshot to the next.

    Snapshots follow each other by capture time; of several with the same time, the one
    that arrived last counts.  Coins without a positive reward, difficulty and price are
    left out, as is a feed's last snapshot.
    """
    lasting = next_within(captured_snapshots(archive), ["feed"], "epoch", DAY, [], "next").where("next IS NOT NULL").select(
        "path", "epoch", ((F.col("next.epoch") - F.col("epoch")) / 3600).alias("hours"))
    minable = archive.flat.select("path", "feed", "algo", "symbol", "reward", "difficulty", "price").where(
        "reward > 0 AND difficulty > 0 AND price > 0")
    income = F.col("reward").cast("double") * F.col("price") / F.col("difficulty").cast("double") * F.col("hours")
    return join_small(minable, lasting, "path", "inner", archive.broadcast_rows, cheap_to_count=True).select(
        "feed", "algo", "symbol", "epoch", income.alias("income"))


def mining_backtest(archive: Archive) -> DataFrame:
    """A miner who always mines an algorithm's best-paying coin, against one who stays with one coin.

    One row per feed and algorithm: both incomes, how often the first miner switches, and
    the coin that pays most in total.  Of equal incomes, the smallest symbol's counts.
    """
    incomes = written(coin_incomes(archive), "incomes")
    top = F.min(F.struct((-F.col("income")).alias("minus"), "symbol"))
    group = ["feed", "algo"]
    mined = incomes.groupBy(*group, "epoch").agg(top.alias("top")).select(
        *group, "epoch", "top.symbol", (-F.col("top.minus")).alias("income"))
    switching = previous_within(mined, group, "epoch", DAY, ["symbol"], "before").groupBy(*group).agg(
        F.sum("income").alias("switching"), F.count_if(F.col("before.symbol") != F.col("symbol")).alias("n_switches"))
    single = incomes.groupBy(*group, "symbol").agg(F.sum("income").alias("income")).groupBy(*group).agg(
        top.alias("top")).select(*group, F.col("top.symbol").alias("best_symbol"),
                                 (-F.col("top.minus")).alias("single_income"))
    # Where both mine the same coin, sums in another order may differ in the last digit.
    return switching.join(single, group).select(
        *group, F.greatest("switching", "single_income").alias("switching_income"), "n_switches",
        "best_symbol", "single_income")
