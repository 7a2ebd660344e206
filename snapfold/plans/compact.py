"""A compact store of all readings, and the readings rebuilt from it.

The change log leaves out readings that equal those of the snapshot before, and it doesn't
say when a coin disappears.  With the departures beside it, nothing is lost: a logged
reading holds until the coin's next logged one or its departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.operators.archive import Archive
from snapfold.operators.replay import changed_records
from snapfold.operators.sequence import join_small, next_within

SNAPSHOTS = "feed string, arank int, file_name string, scrape_time timestamp_ntz"
COIN = ["feed", "symbol"]


def write_store(archive: Archive, path: str) -> None:
    """Write the accepted snapshots' names, the change log and the departures under ``path``.

    A departure is the first accepted snapshot of its feed that no longer holds a coin.
    """
    records = archive.accepted_records()
    last = archive.manifest.where("is_last_accepted").select("feed", F.col("arank").alias("last"))
    archive.manifest.where("arank IS NOT NULL").select("feed", "arank", "file_name", "scrape_time") \
        .write.parquet(f"{path}/snapshots")
    changed_records(records).select(*COIN, "arank", *MEASURE_COLUMNS).write.parquet(f"{path}/log")
    following = records.select(*COIN, (F.col("arank") + 1).alias("arank"))
    gone = following.join(records.select(*COIN, "arank"), [*COIN, "arank"], "left_anti")
    join_small(gone, last, "feed", cheap_to_count=True).where("arank <= last").drop("last") \
        .write.parquet(f"{path}/departures")


def rebuild_readings(spark: SparkSession, path: str, bucket: int = 4096) -> DataFrame:
    """Every reading of every accepted snapshot, from a store alone."""
    snapshots = spark.read.schema(SNAPSHOTS).parquet(f"{path}/snapshots")
    log = spark.read.parquet(f"{path}/log").withColumn("listed", F.lit(True))
    gone = spark.read.parquet(f"{path}/departures").withColumn("listed", F.lit(False))
    events = next_within(log.unionByName(gone, allowMissingColumns=True), COIN, "arank", bucket, [], "next")
    last = snapshots.groupBy("feed").agg(F.max("arank").alias("last"))
    held = join_small(events.where("listed"), last, "feed", cheap_to_count=True).withColumn(
        "arank", F.explode(F.sequence("arank", F.coalesce(F.col("next.arank") - 1, F.col("last")))))
    return join_small(held, snapshots, ["feed", "arank"], cheap_to_count=True).select(
        "feed", "file_name", "scrape_time", "symbol", *MEASURE_COLUMNS)
