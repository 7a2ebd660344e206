"""Reading landed snapshots.

Snapshots reach the jobs as rows ``(path, file_name, landed_at, payload)``:
either a table of landed files (Parquet) or a landing directory of raw
``<feed>_<epoch>.json`` files read whole.  Every later step starts from that
shape, so both sources are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions import names


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed snapshot files."""
    return spark.read.parquet(path).select("path", "file_name", "landed_at", "payload")


def read_landing_dir(spark: SparkSession, landing_dir: str, recursive: bool = True) -> DataFrame:
    """Raw JSON files of a landing directory, one row per file, read whole.

    ``landed_at`` is the file's modification time, the arrival order.  Files
    are split across tasks, so parallelism follows the number of files.
    """
    df = (spark.read.option("wholetext", "true")
          .option("recursiveFileLookup", str(recursive).lower())
          .text(landing_dir))
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def with_snapshot_name(files: DataFrame) -> DataFrame:
    """Add feed, epoch digits, epoch seconds and scrape_time from the file name."""
    return (files
            .withColumn("feed", names.feed_of(F.col("file_name")))
            .withColumn("epoch_digits", names.epoch_digits_of(F.col("file_name")))
            .withColumn("epoch", names.epoch_of(F.col("file_name")))
            .withColumn("scrape_time", names.epoch_to_ntz(F.col("epoch"))))


def epoch_file_name(files: DataFrame) -> DataFrame:
    """Split every file name into feed and capture time, and format it back.

    One row per landed file.  Names that are not ``<feed>_<digits>.json``
    (partial ``.tmp`` uploads, for instance) get NULL feed, time and name.
    """
    named = with_snapshot_name(files.select("path", "file_name"))
    return named.select(
        "path", "file_name", "feed", "scrape_time",
        names.format_snapshot_name(F.col("feed"), F.col("epoch_digits")).alias("formatted"),
    )


def scan_snapshots(files: DataFrame) -> DataFrame:
    """Every landed snapshot file with its feed, capture time and size.

    Repeated deliveries are kept; this is the parallel input of every load.
    ``n_bytes`` is the UTF-8 size of the payload.
    """
    named = with_snapshot_name(files).where(names.is_snapshot_name(F.col("file_name")))
    return named.select(
        "path", "file_name", "feed", "scrape_time", "landed_at",
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
    )


# Reference SQL (DuckDB dialect) over a view named snapshot_files: what
# scan_snapshots and epoch_file_name return.
SCAN_SNAPSHOTS_SQL = r"""
SELECT path, file_name,
       regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) AS feed,
       make_timestamp(CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2) AS BIGINT)
                      * 1000000) AS scrape_time,
       landed_at,
       CAST(strlen(payload) AS BIGINT) AS n_bytes
FROM snapshot_files
WHERE regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')
"""

EPOCH_FILE_NAME_SQL = r"""
SELECT path, file_name,
       CASE WHEN regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')
            THEN regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) END AS feed,
       CASE WHEN regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')
            THEN make_timestamp(CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2)
                                     AS BIGINT) * 1000000) END AS scrape_time,
       CASE WHEN regexp_matches(file_name, '^(.+)_([0-9]+)\.json$')
            THEN regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) || '_'
                 || CAST(CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2) AS HUGEINT)
                         AS VARCHAR) || '.json' END AS formatted
FROM snapshot_files
"""
