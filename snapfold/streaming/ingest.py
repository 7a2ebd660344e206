"""Following a landing area with Structured Streaming.

Landed files arrive as a file stream, either raw ``<feed>_<epoch>.json`` files
(:func:`landing_stream`) or a Parquet table of landed files
(:func:`landed_table_stream`).  Every micro-batch is handed to a
``foreachBatch`` handler that works like a load: it numbers its outputs with
``load_id = batch_id + 1`` and writes them with static overwrites under one
root folder (see :mod:`snapfold.plans.sinks`), marking the load committed last.

A batch reads only what *earlier* committed loads left: the snapshot names
already seen and the state tables.  A batch that is delivered again after a
failure therefore recomputes the same result and overwrites the same folders,
so nothing is applied twice, and the stream's checkpoint makes a restart
resume with the next file.  No watermark is used: late files are applied in
arrival order, exactly as one-at-a-time loads would apply them.

State is kept in the tables, not in a per-key state store: a load must see
that a coin is *absent* from a snapshot, which a per-key operator would not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions import names
from snapfold.functions.names import epoch_to_ntz
from snapfold.operators.archive import ACCEPTED, Archive, first_deliveries, named_snapshots
from snapfold.operators.sequence import join_small, next_within
from snapfold.plans import catchup, sinks
from snapfold.plans.loads import State
from snapfold.schemas import SNAPSHOT_FILES_DDL, TABLES, empty_table
from snapfold.session import is_folder, path_exists

SEEN = "_seen"
HOURLY_DDL = "feed string, window_start timestamp_ntz, n_snapshots bigint, n_records bigint"
LAST_DELIVERIES_DDL = "feed string, at bigint, raised boolean, now bigint"
ALERTS_DDL = "feed string, silent_since timestamp, alert_at timestamp"
RESUMPTIONS_DDL = "feed string, silent_since timestamp, resumed_at timestamp"
VALIDATION_DDL = ("feed string, file_name string, scrape_time timestamp_ntz, verdict string, "
                  "reasons array<string>")


def landing_stream(spark: SparkSession, landing_dir: str, max_files: int = 1000) -> DataFrame:
    """Raw snapshot files of a landing directory as a stream, read whole, oldest first."""
    df = (spark.readStream.format("text").option("wholetext", "true")
          .option("maxFilesPerTrigger", str(max_files))
          .option("recursiveFileLookup", "true").load(landing_dir))
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value").alias("payload"))


def landed_table_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of a landed-files table as a stream.

    The table is a folder of part files, as Spark writes it, or a single file.  A micro-batch
    is put in order of arrival, but batches follow each other by the part files' own times.
    So one batch takes all that is there, unless ``max_files`` limits it; set that only for
    tables whose part files are written in order of arrival.
    """
    reader = spark.readStream.schema(SNAPSHOT_FILES_DDL)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_folder(spark, table):
        return reader.parquet(table)
    folder, name = table.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def fresh_snapshots(batch: DataFrame, root: str, load_id: int) -> DataFrame:
    """Files of a batch whose names no earlier committed load has seen, and that aren't withdrawn.

    Names seen are kept by capture date, and only the batch's range of dates is read, besides
    the names that tell no date.
    """
    batch = sinks.without_withdrawn(batch, root)
    date = names.epoch_to_ntz(names.epoch_of(F.col("file_name"))).cast("date")
    first, last = batch.where(names.is_snapshot_name(F.col("file_name"))).agg(
        F.min(date), F.max(date)).first()
    seen = sinks.read_loads(batch.sparkSession, root, SEEN, "file_name string, scrape_date date", load_id)
    seen = seen.where(F.col("scrape_date").isNull() | F.col("scrape_date").between(F.lit(first), F.lit(last)))
    return join_small(batch, seen.select("file_name"), "file_name", "left_anti", cheap_to_count=True)


def state_before(spark: SparkSession, root: str, load_id: int, seed: State | None) -> State:
    """The four tables as left by committed loads numbered below ``load_id``."""
    tables = {}
    for name in TABLES:
        base = getattr(seed, name) if seed is not None else empty_table(spark, name)
        written = sinks.read_table(spark, root, name, load_id)
        if written is None:
            tables[name] = base
        elif name in sinks.STATE_TABLES:
            tables[name] = written.select(*base.columns)
        else:
            tables[name] = base.unionByName(written.select(*base.columns))
    return State(**tables)


def commit(spark: SparkSession, root: str, load_id: int, seen: DataFrame) -> None:
    """Remember the names of a load's snapshots, then make the load visible."""
    sinks.write_by_date(seen.select("file_name", F.col("scrape_time").cast("date").alias("scrape_date")),
                        f"{root}/{SEEN}/load_id={load_id}")
    sinks.mark_committed(spark, root, load_id)


def archive_handler(root: str) -> Callable[[DataFrame, int], None]:
    """Archive each new snapshot once, partitioned by capture date."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1
        a = Archive(fresh_snapshots(batch, root, load_id))
        sinks.write_by_date(a.payloads(), f"{root}/archive/load_id={load_id}")
        commit(batch.sparkSession, root, load_id, a.deliveries)
    return handle


def validation_handler(root: str) -> Callable[[DataFrame, int], None]:
    """Judge each new snapshot; write verdicts, and quarantine the ones not accepted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1
        a = Archive(fresh_snapshots(batch, root, load_id))
        verdicts = a.manifest.select("feed", "file_name", "scrape_time", "verdict", "reasons")
        verdicts.write.mode("overwrite").parquet(f"{root}/validation/load_id={load_id}")
        bad = a.manifest.where(F.col("verdict") != ACCEPTED).select(
            "path", "feed", "file_name", "landed_at", "verdict", "reasons")
        q = join_small(a.files.select("path", "payload"), bad, "path", "inner", a.broadcast_rows,
                       cheap_to_count=True)
        q.drop("path").write.mode("overwrite").parquet(f"{root}/quarantine/load_id={load_id}")
        commit(batch.sparkSession, root, load_id, a.manifest)
        a.unpersist()
    return handle


def ingest_handler(root: str, seed: State | None) -> Callable[[DataFrame, int], None]:
    """Archive, then fold each batch's new snapshots into the state, in arrival order.

    They are read back from the archive, so the batch itself is read and sifted only once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = batch_id + 1
        archived = f"{root}/archive/load_id={load_id}"
        sinks.write_by_date(Archive(fresh_snapshots(batch, root, load_id)).payloads(), archived)
        a = Archive(spark.read.schema(sinks.ARCHIVE_DDL).parquet(archived).select(
            F.col("file_name").alias("path"), "file_name", "landed_at", "payload"))
        out = catchup.catch_up(a, state_before(spark, root, load_id, seed))
        a.manifest.select("feed", "file_name", "verdict", "reasons").where(
            F.col("verdict") != ACCEPTED).write.mode("overwrite").parquet(
            f"{root}/rejections/load_id={load_id}")
        sinks.write_tables(root, load_id, {
            "currency_historical": out["appended_versions"],
            "network_status": out["appended_status"],
            "currency": out["currency"],
            "network_status_latest": out["network_status_latest"]})
        commit(spark, root, load_id, a.manifest)
        a.unpersist()
    return handle


def hourly_counts_handler(root: str) -> Callable[[DataFrame, int], None]:
    """Add each batch's new snapshots to per-feed, per-hour counts kept as a state table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = batch_id + 1
        a = Archive(fresh_snapshots(batch, root, load_id))
        hour = epoch_to_ntz(F.floor(F.col("epoch") / 3600) * 3600)
        counts = a.manifest.groupBy("feed", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.coalesce(F.sum(F.when(F.col("verdict") == ACCEPTED, F.col("n_records"))),
                       F.lit(0)).cast("bigint").alias("n_records"))
        prior = sinks.read_state(spark, root, "hourly", HOURLY_DDL, load_id)
        if prior is not None:
            counts = prior.unionByName(counts).groupBy("feed", "window_start").agg(
                F.sum("n_snapshots").cast("bigint").alias("n_snapshots"),
                F.sum("n_records").cast("bigint").alias("n_records"))
        counts.write.mode("overwrite").parquet(f"{root}/hourly/load_id={load_id}")
        commit(spark, root, load_id, a.manifest)
        a.unpersist()
    return handle


def silence_handler(root: str, max_silence: int = 21600) -> Callable[[DataFrame, int], None]:
    """Raise an alert once a feed has been silent too long, and note when it delivers again.

    Time is what ``landed_at`` tells, over all rows.  Between batches a table keeps each feed's
    last delivery and whether its silence has been raised, so that none is raised twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, load_id = batch.sparkSession, batch_id + 1
        fresh = first_deliveries(named_snapshots(fresh_snapshots(
            batch.select("path", "file_name", "landed_at"), root, load_id)))
        before = sinks.read_state(spark, root, "last_deliveries", LAST_DELIVERIES_DDL, load_id)
        if before is None:
            before = spark.createDataFrame([], LAST_DELIVERIES_DDL)
        now = max(t for t in (batch.agg(F.max(F.unix_micros("landed_at"))).first()[0],
                              before.agg(F.max("now")).first()[0], 0) if t is not None)
        at = fresh.select("feed", F.unix_micros("landed_at").alias("at"), F.lit(False).alias("raised"))
        events = before.drop("now").unionByName(at).groupBy("feed", "at").agg(F.max("raised").alias("raised"))
        events = next_within(events, ["feed"], "at", 86_400_000_000, [], "next")
        until = F.coalesce("next.at", F.lit(now))
        silent = events.withColumn("silent", until - F.col("at") > max_silence * 1_000_000).persist()
        moment = F.timestamp_micros
        silent.where("silent AND NOT raised").select(
            "feed", moment("at").alias("silent_since"), moment(F.col("at") + max_silence * 1_000_000).alias("alert_at")) \
            .write.mode("overwrite").parquet(f"{root}/alerts/load_id={load_id}")
        silent.where("silent AND next IS NOT NULL").select(
            "feed", moment("at").alias("silent_since"), moment("next.at").alias("resumed_at")) \
            .write.mode("overwrite").parquet(f"{root}/resumptions/load_id={load_id}")
        silent.where("next IS NULL").select("feed", "at", F.col("silent").alias("raised"), F.lit(now).alias("now")) \
            .write.mode("overwrite").parquet(f"{root}/last_deliveries/load_id={load_id}")
        silent.unpersist()
        commit(spark, root, load_id, fresh)
    return handle


def silences(spark: SparkSession, root: str) -> DataFrame:
    """Every silence raised under ``root``, with its end if there is one."""
    alerts = sinks.read_loads(spark, root, "alerts", ALERTS_DDL).drop("load_id")
    ends = sinks.read_loads(spark, root, "resumptions", RESUMPTIONS_DDL).drop("load_id")
    return alerts.join(ends, ["feed", "silent_since"], "left")


def loads_before(spark: SparkSession, root: str) -> int:
    """How many loads had been committed under ``root`` when its stream first started."""
    note = f"{root}/_stream_start"
    if not path_exists(spark, f"{note}/_SUCCESS"):
        start = spark.createDataFrame([(sinks.last_committed(spark, root),)], "loads int")
        start.write.mode("overwrite").parquet(note)
    return spark.read.schema("loads int").parquet(note).first().loads


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, loads: int = 0) -> None:
    """Process everything that has landed, then stop; a rerun resumes from the checkpoint.

    ``loads`` is the number of loads under the handler's root that came before the stream
    (:func:`loads_before`).
    """
    q = (stream.writeStream.foreachBatch(lambda batch, batch_id: handler(batch, batch_id + loads))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
