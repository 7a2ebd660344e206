"""Loading landed snapshots in monthly runs.

A run folds the snapshots that landed in one calendar month (UTC) into the tables
the run before left, writes all four tables, and notes per feed what it changed.
Every run remembers the names of its snapshots, and the next ones load only what is
new.  So repeating finished runs changes nothing, a month that is loaded before it is
over gets another run for the rest, and a run that was stopped is done again from the
same tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.archive import ACCEPTED, Archive
from snapfold.operators.sequence import join_small
from snapfold.plans import catchup, sinks
from snapfold.plans.loads import State
from snapfold.session import written
from snapfold.streaming.ingest import commit, fresh_snapshots, state_before

JOURNAL = "journal"
COUNTS = ("log_rows", "new_versions", "new_coins", "changed_coins", "latest_rows")
JOURNAL_DDL = "month date, feed string, n_snapshots bigint, n_accepted bigint, " + \
    ", ".join(f"{c} bigint" for c in COUNTS)


def months_landed(deliveries: DataFrame) -> list[date]:
    """First days of the UTC months in which snapshots landed, in order."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    return sorted(r.month for r in deliveries.select(F.trunc(day, "month").alias("month")).distinct().collect())


def landed_in(files: DataFrame, month: date) -> DataFrame:
    """Rows that landed in a UTC month."""
    start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
    return files.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end)))


def files_landed_in(files: DataFrame, new: DataFrame, month: date) -> DataFrame:
    """The files of new snapshots that landed in a month, with their payloads.

    A run reads payloads of its own month only, and does not shuffle them to find them.
    """
    return join_small(landed_in(files, month), landed_in(new, month).select("path"), "path", "left_semi",
                      cheap_to_count=True)


def load_month(archive: Archive, month: date, seed: State, root: str, load_id: int) -> None:
    """Fold one month's snapshots into the tables left under ``root``, and write its journal."""
    spark = archive.spark
    before = state_before(spark, root, load_id, seed)
    sinks.write_tables(root, load_id, catchup.load_of(archive, before))

    def rows(table: str) -> DataFrame:
        return spark.read.parquet(sinks.load_dir(root, table, load_id))

    def per_feed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("feed").agg(F.count(F.lit(1)).alias(name))

    new_coins = rows("currency").join(before.currency, ["feed", "symbol"], "left_anti")
    journal = archive.manifest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.count_if(F.col("verdict") == ACCEPTED).alias("n_accepted"))
    for counted in (per_feed(rows("network_status"), "log_rows"),
                    per_feed(rows("currency_historical"), "new_versions"),
                    per_feed(new_coins, "new_coins"),
                    catchup.dimension_overwrites(archive, before.currency),
                    per_feed(rows("network_status_latest"), "latest_rows")):
        journal = journal.join(counted, "feed", "left")
    journal.fillna(0, list(COUNTS)).select(
        F.lit(month).alias("month"), "feed", "n_snapshots", "n_accepted", *COUNTS).write.mode(
        "overwrite").parquet(f"{root}/{JOURNAL}/load_id={load_id}")
    commit(spark, root, load_id, archive.manifest)


def load_by_month(files: DataFrame, seed: State, root: str) -> DataFrame:
    """Load by month what no earlier load under ``root`` has seen; the journal of all runs.

    A snapshot belongs to the month of its earliest delivery; later ones add nothing.  A month
    with several runs has one row for each feed: what they changed together, and the last
    run's number of latest rows.
    """
    spark = files.sparkSession
    load_id = sinks.last_committed(spark, root) + 1
    new = written(fresh_snapshots(Archive(files).deliveries, root, load_id), "new-deliveries")
    for load_id, month in enumerate(months_landed(new), load_id):
        landed = files_landed_in(files, new, month)
        load_month(Archive(landed, staging_dir=f"{root}/_staging/load_id={load_id}"), month, seed, root, load_id)
    runs = sinks.read_loads(spark, root, JOURNAL, JOURNAL_DDL)
    summed = [F.sum(c).alias(c) for c in ("n_snapshots", "n_accepted", *COUNTS[:-1])]
    return runs.groupBy("month", "feed").agg(*summed, F.max_by("latest_rows", "load_id").alias("latest_rows"))
