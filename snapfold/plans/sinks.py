"""Writing the change-capture tables.

Parquet files cannot be updated in place, and a load writes several tables
with no transaction around them.  Every load therefore has a number and writes
each table to its own directory ``<root>/<table>/load_id=<n>/`` with a static
overwrite: the log and the history receive the rows that load appends, the
dimension and the latest table receive their whole new state.  A marker
``<root>/_committed/load_id=<n>`` is written last; readers only see committed
loads.  Rerunning load ``n`` after a stop rewrites the same directories, so it
never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.schemas import TABLES, conform, ddl
from snapfold.session import path_exists

ARCHIVE_DDL = ("feed string, scrape_time timestamp_ntz, file_name string, landed_at timestamp, "
               "payload string, scrape_date date")

WITHDRAWN = "withdrawn"
APPEND_TABLES = ("currency_historical", "network_status")
STATE_TABLES = ("currency", "network_status_latest")


def load_dir(root: str, table: str, load_id: int) -> str:
    return f"{root}/{table}/load_id={load_id}"


def write_tables(root: str, load_id: int, tables: dict[str, DataFrame]) -> None:
    """Write one load's tables: appended rows first, then whole state."""
    for name in APPEND_TABLES + STATE_TABLES:
        if name in tables:
            conform(tables[name], name).write.mode("overwrite").parquet(
                load_dir(root, name, load_id))


def mark_committed(spark: SparkSession, root: str, load_id: int) -> None:
    """Write the marker that makes a load visible to readers; always the last write."""
    marker = spark.createDataFrame([(load_id,)], "load_id int")
    marker.write.mode("overwrite").parquet(f"{root}/_committed/load_id={load_id}")


def write_load(spark: SparkSession, root: str, load_id: int,
               tables: dict[str, DataFrame]) -> None:
    """Write one load: appended rows first, then whole state, then the commit marker."""
    write_tables(root, load_id, tables)
    mark_committed(spark, root, load_id)


def last_committed(spark: SparkSession, root: str, below: int | None = None) -> int:
    """The highest committed load number under ``root`` (and under ``below``); 0 if there is none.

    Loads are numbered and committed in order, so every load up to it is committed.
    """
    if not path_exists(spark, f"{root}/_committed"):
        return 0
    marks = spark.read.schema("load_id int").parquet(f"{root}/_committed")
    if below is not None:
        marks = marks.where(F.col("load_id") < below)
    return marks.agg(F.max("load_id")).first()[0] or 0


def read_loads(spark: SparkSession, root: str, sub: str, columns: str,
               below: int | None = None) -> DataFrame:
    """Rows that committed loads wrote under ``root/sub``, with their ``load_id``; empty if none did."""
    last = last_committed(spark, root, below)
    schema = f"{columns}, load_id int"
    if not last or not path_exists(spark, f"{root}/{sub}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{sub}").where(F.col("load_id") <= last)


def read_state(spark: SparkSession, root: str, sub: str, columns: str,
               below: int | None = None) -> DataFrame | None:
    """What the last committed load that wrote ``root/sub`` left there, be it no rows.

    None if no committed load wrote it.
    """
    if path_exists(spark, f"{root}/{sub}"):
        for load_id in range(last_committed(spark, root, below), 0, -1):
            if path_exists(spark, load_dir(root, sub, load_id)):
                return spark.read.schema(columns).parquet(load_dir(root, sub, load_id))
    return None


def read_table(spark: SparkSession, root: str, table: str, below: int | None = None) -> DataFrame | None:
    """A table as committed loads left it, or None if nothing is committed.

    Appended tables are the union of all committed loads; state tables are
    the state written by the last committed load that wrote them.
    """
    columns = ddl(TABLES[table])
    if table in STATE_TABLES:
        return read_state(spark, root, table, columns, below)
    if not last_committed(spark, root, below):
        return None
    return read_loads(spark, root, table, columns, below).drop("load_id")


def without_withdrawn(files: DataFrame, root: str) -> DataFrame:
    """Landed files without the snapshots that were withdrawn under ``root``."""
    spark = files.sparkSession
    if not path_exists(spark, f"{root}/{WITHDRAWN}"):
        return files
    withdrawn = spark.read.schema("file_name string").parquet(f"{root}/{WITHDRAWN}")
    return files.join(withdrawn, "file_name", "left_anti").select(*files.columns)


def write_by_date(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows partitioned by ``scrape_date``, a day's rows together.

    Otherwise every task would write a file for every day that it has rows of.  Spark
    splits days that are too large for one task.
    """
    rows.hint("rebalance", "scrape_date").write.mode(mode).partitionBy("scrape_date").parquet(path)


def write_archive(new_snapshots: DataFrame, archive_dir: str) -> None:
    """Append snapshots to the raw archive, partitioned by scrape date.

    Rows whose file name is already archived are skipped first (a left anti
    join on the archive's file names), so a retry or rerun adds nothing twice.
    """
    spark = new_snapshots.sparkSession
    fresh = new_snapshots
    if path_exists(spark, archive_dir):
        existing = spark.read.schema(ARCHIVE_DDL).parquet(archive_dir).select("file_name")
        fresh = new_snapshots.join(existing, "file_name", "left_anti")
    fresh = fresh.select("feed", "scrape_time", "scrape_date", "file_name", "landed_at",
                         "payload")
    write_by_date(fresh, archive_dir, "append")


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
               batch_size: int = 1000, measures_as_text: bool = False) -> None:
    """Deliver tables to a relational database over JDBC.

    The log and the history are appended; the dimension and the latest table
    are replaced (truncated, so the target keeps its definition).  With
    ``measures_as_text``, decimals travel as exact text, for databases whose
    decimals are narrower than 38 digits.
    """
    for name, df in tables.items():
        mode = "append" if name in APPEND_TABLES else "overwrite"
        out = conform(df, name)
        if measures_as_text:
            out = out.select(*[F.col(c).cast("string").alias(c) if t.startswith("decimal")
                               else F.col(c) for c, t in TABLES[name]])
        (out.write.mode(mode)
         .option("batchsize", str(batch_size)).option("truncate", "true")
         .jdbc(url, name, properties=properties))


# Reference SQL (DuckDB dialect) over a view named snapshot_files: the archive
# rows, one per snapshot name from its earliest delivery, payload verbatim.
ARCHIVE_SNAPSHOTS_SQL = r"""
WITH d AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at, path) AS delivery
    FROM snapshot_files
    WHERE regexp_matches(file_name, '^(.+)_([0-9]+)\.json$'))
SELECT regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 1) AS feed,
       make_timestamp(CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2) AS BIGINT)
                      * 1000000) AS scrape_time,
       CAST(make_timestamp(CAST(regexp_extract(file_name, '^(.+)_([0-9]+)\.json$', 2)
                                AS BIGINT) * 1000000) AS DATE) AS scrape_date,
       file_name, landed_at, payload
FROM d
WHERE delivery = 1
"""
