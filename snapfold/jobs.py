"""Ready-to-run jobs: each takes a session and a folder of tables.

The folder holds ``snapshot_files.parquet`` (landed snapshot files) and, for
jobs that continue from existing state, ``currency.parquet``,
``currency_historical.parquet``, ``network_status.parquet`` and
``network_status_latest.parquet``.  Every job returns a DataFrame; jobs that
also write tables write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions import names
from snapfold.functions.casts import MEASURE_COLUMNS
from snapfold.operators import archive as arch
from snapfold.operators import (changes, checks, hashrates, history, mining, nohistory, parse, peers,
                                replay, reports)
from snapfold.operators.sequence import join_small
from snapfold.plans import catalog, catchup, compact, loads, schedule, sinks
from snapfold.plans.loads import State
from snapfold.session import new_run_dir, written
from snapfold.sources import snapshots
from snapfold.streaming import ingest as stream
from snapfold import schemas


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed snapshot files table of a folder."""
    return snapshots.read_snapshot_table(spark, f"{tables_dir}/snapshot_files.parquet")


def state_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the four state tables of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archive_of(spark: SparkSession, tables_dir: str,
               staging_dir: str | None = None) -> arch.Archive:
    """The judged, ordered archive of a folder's landed snapshots.

    With ``staging_dir``, its decoded records and manifest are written there
    once and read back; jobs that write several tables use this.
    """
    return arch.Archive(snapshot_files(spark, tables_dir), staging_dir=staging_dir)


# A fixed load time for the single-step jobs, so results never follow the clock.
DEFAULT_LOAD_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)


# -- sources ----------------------------------------------------------------
def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot files with feed, capture time and byte size."""
    return snapshots.scan_snapshots(snapshot_files(spark, tables_dir))


def epoch_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names split into feed and capture time, and formatted back."""
    return snapshots.epoch_file_name(snapshot_files(spark, tables_dir))


# -- validation and parsing -------------------------------------------------
def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and reasons of every snapshot."""
    return arch.validate_snapshots(archive_of(spark, tables_dir))


def snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots numbered per feed in arrival order."""
    return arch.snapshot_manifest(archive_of(spark, tables_dir))


def explode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payload array element, keys as text."""
    return parse.explode_payload(archive_of(spark, tables_dir))


def parse_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """symbol, name, algo of currency-valid snapshots."""
    return parse.parse_currencies(archive_of(spark, tables_dir))


def parse_network_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed measures of accepted snapshots."""
    return parse.parse_network_status(archive_of(spark, tables_dir))


def stamp_scrape_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its snapshot's capture time."""
    return parse.stamp_scrape_time(archive_of(spark, tables_dir))


def cast_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact integer conversion of currentBlocks and networkhashrate."""
    return parse.cast_integer(archive_of(spark, tables_dir))


def cast_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal conversion of difficulty, reward and avgHash."""
    return parse.cast_decimal(archive_of(spark, tables_dir))


# -- checks -----------------------------------------------------------------
def check_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad JSON, missing key and inexact number."""
    return checks.check_payload(archive_of(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols repeated within a snapshot."""
    return checks.check_unique_key(archive_of(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or missing symbol, name or algo."""
    return checks.check_not_null(archive_of(spark, tables_dir))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-long symbols, names and algos."""
    return checks.check_length(archive_of(spark, tables_dir))


def check_state_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rows that disagree with the log."""
    return checks.check_state_consistency(state_table(spark, tables_dir, "network_status"),
                                          state_table(spark, tables_dir, "network_status_latest"))


# -- replay -----------------------------------------------------------------
def replay_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of a full replay."""
    return replay.replay_status_log(archive_of(spark, tables_dir))


def replay_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest table of a full replay."""
    return replay.replay_status_latest(archive_of(spark, tables_dir))


def replay_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension of a full replay."""
    return replay.replay_currency(archive_of(spark, tables_dir))


def replay_currency_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history of a full replay."""
    return replay.replay_currency_history(archive_of(spark, tables_dir))


# -- reads over the replayed tables ---------------------------------------------
def lookup_by_key(spark: SparkSession, tables_dir: str, feed: str = "api",
                  symbol: str | None = None) -> DataFrame:
    """Current name and algo of one coin of one feed, matched exactly.

    Without a symbol, the feed's first symbol in binary order is looked up.
    """
    files = snapshot_files(spark, tables_dir)
    cur = replay.replay_currency(arch.Archive(files.where(names.feed_of(F.col("file_name")) == feed)))
    if symbol is None:
        row = cur.where(F.col("feed") == feed).agg(F.min("symbol").alias("s")).first()
        symbol = row.s if row is not None else None
    return cur.where((F.col("feed") == feed) & (F.col("symbol") == F.lit(symbol))).select(
        "feed", "symbol", "name", "algo")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four rebuilt tables."""
    a = archive_of(spark, tables_dir)
    tables = [("currency", replay.replay_currency(a)),
              ("currency_historical", replay.replay_currency_history(a)),
              ("network_status", replay.replay_status_log(a)),
              ("network_status_latest", replay.replay_status_latest(a))]
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table_name"), "cnt")
             for n, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged readings per coin."""
    return reports.count_by_key(replay.replay_status_log(archive_of(spark, tables_dir)))


def latest_for_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest logged reading per coin, by capture time."""
    return reports.latest_for_key(replay.replay_status_log(archive_of(spark, tables_dir)))


# A fixed point in time for the as-of report when none is given.
DEFAULT_AS_OF = datetime(2024, 5, 1)


def status_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last logged reading of every coin at a point in time."""
    return reports.status_as_of(replay.replay_status_log(archive_of(spark, tables_dir)), as_of)


def reading_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged reading against the coin's previous logged reading."""
    return reports.reading_deltas(replay.replay_status_log(archive_of(spark, tables_dir)))


def enrich_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with current names and algos."""
    a = archive_of(spark, tables_dir)
    return reports.enrich_status_log(replay.replay_status_log(a), replay.replay_currency(a),
                                     a.broadcast_rows)


def approx_top_changers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty coins with the most logged changes."""
    return reports.approx_top_changers(replay.replay_status_log(archive_of(spark, tables_dir)))


# -- archive reports --------------------------------------------------------------
def feed_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of every feed."""
    return reports.feed_daily_stats(archive_of(spark, tables_dir))


def feed_gaps(spark: SparkSession, tables_dir: str, max_gap: int = 21600) -> DataFrame:
    """Outages longer than ``max_gap`` seconds."""
    return reports.feed_gaps(archive_of(spark, tables_dir), max_gap)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that arrived after a newer one of the same feed."""
    return reports.late_arrivals(archive_of(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once."""
    return reports.duplicate_deliveries(snapshot_files(spark, tables_dir))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys each feed's records carry."""
    return reports.payload_key_drift(archive_of(spark, tables_dir))


def symbol_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols differing only by case or blanks."""
    return reports.symbol_lookalikes(archive_of(spark, tables_dir))


def null_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins whose readings carry NULLs."""
    return reports.null_readings(archive_of(spark, tables_dir))


def block_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average blocks per hour of every coin."""
    return reports.block_rate(archive_of(spark, tables_dir))


def daily_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary of every coin's readings."""
    return reports.daily_status_rollup(archive_of(spark, tables_dir))


def algo_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-rate share of each algorithm per snapshot."""
    return reports.algo_share(archive_of(spark, tables_dir))


def top_hashrate_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five coins by hash rate per snapshot."""
    return reports.top_hashrate_per_snapshot(archive_of(spark, tables_dir))


def approx_distinct_coins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct coins per day."""
    return reports.approx_distinct_coins_daily(archive_of(spark, tables_dir))


def approx_difficulty_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate difficulty median and 90th percentile per algorithm."""
    return reports.approx_difficulty_quantiles(archive_of(spark, tables_dir))


# -- coin histories ---------------------------------------------------------------
def reward_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block reward changes between consecutive accepted snapshots."""
    return history.reward_changes(archive_of(spark, tables_dir))


def difficulty_retargets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difficulty changes between consecutive accepted snapshots."""
    return history.difficulty_retargets(archive_of(spark, tables_dir))


def log_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept by the change log against readings captured, per feed."""
    return history.log_compression(archive_of(spark, tables_dir))


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins added, dropped and kept by each accepted snapshot."""
    return history.listing_churn(archive_of(spark, tables_dir))


def coin_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of every coin."""
    return history.coin_lifespans(archive_of(spark, tables_dir))


def presence_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken listing periods of every coin."""
    return history.presence_runs(archive_of(spark, tables_dir))


def stale_coins(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Listed coins whose height has not moved for ``k`` snapshots."""
    return history.stale_coins(archive_of(spark, tables_dir), k)


def version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every coin's name and algo."""
    return history.version_intervals(archive_of(spark, tables_dir))


# -- one load, step by step -------------------------------------------------------
def _state(spark: SparkSession, tables_dir: str) -> State:
    return State(*[state_table(spark, tables_dir, t) for t in
                   ("currency", "currency_historical", "network_status", "network_status_latest")])


def first_batches(a: arch.Archive) -> DataFrame:
    """Each feed's next batch: its accepted snapshot with the lowest arrival number."""
    return a.records.where(F.col("arank") == 1)


def stage_batch(spark: SparkSession, tables_dir: str,
                load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each feed's next batch in the log's shape, stamped with one load time."""
    a = archive_of(spark, tables_dir)
    return changes.stage_status(first_batches(a), load_time)


def stamp_update_time(spark: SparkSession, tables_dir: str,
                      load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each feed's next batch of currencies, stamped with one load time."""
    return changes.stage_currency(first_batches(archive_of(spark, tables_dir)), load_time)


def filter_changed_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows whose name or algo definitely changes in the next batch."""
    batch = first_batches(archive_of(spark, tables_dir))
    return changes.filter_changed_attributes(state_table(spark, tables_dir, "currency"), batch)


def update_changed(spark: SparkSession, tables_dir: str,
                   load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The dimension after overwriting changed rows."""
    batch = first_batches(archive_of(spark, tables_dir))
    return changes.update_changed(state_table(spark, tables_dir, "currency"), batch, load_time)


def anti_join_new_keys(spark: SparkSession, tables_dir: str,
                       load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Batch rows with symbols new to the dimension."""
    batch = first_batches(archive_of(spark, tables_dir))
    return changes.anti_join_new_keys(batch, state_table(spark, tables_dir, "currency"), load_time)


def anti_join_new_versions(spark: SparkSession, tables_dir: str,
                           load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Batch rows with versions new to the history."""
    batch = first_batches(archive_of(spark, tables_dir))
    return changes.anti_join_new_versions(
        batch, state_table(spark, tables_dir, "currency_historical"), load_time)


def anti_join_changed_status(spark: SparkSession, tables_dir: str,
                             load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Batch readings that differ from the feed's latest snapshot."""
    staged = changes.stage_status(first_batches(archive_of(spark, tables_dir)), load_time)
    return changes.anti_join_changed_status(
        staged, state_table(spark, tables_dir, "network_status_latest"))


def append_rows(spark: SparkSession, tables_dir: str,
                load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The log with the next batches' changed readings appended.

    The added rows are written as their own load directory next to the
    existing log, which is never rewritten.
    """
    added = anti_join_changed_status(spark, tables_dir, load_time)
    root = new_run_dir(spark, "append-rows")
    sinks.write_load(spark, root, 1, {"network_status": added})
    written = spark.read.parquet(sinks.load_dir(root, "network_status", 1))
    return changes.append_rows(state_table(spark, tables_dir, "network_status"), written)


def replace_latest(spark: SparkSession, tables_dir: str,
                   load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Latest with each loaded feed replaced whole by its next batch, after the log append."""
    a = archive_of(spark, tables_dir)
    staged = changes.stage_status(first_batches(a), load_time)
    loaded = a.manifest.where(F.col("arank") == 1).select("feed")
    old = state_table(spark, tables_dir, "network_status_latest")
    root = new_run_dir(spark, "replace-latest")
    sinks.write_load(spark, root, 1, {
        "network_status": changes.anti_join_changed_status(staged, old),
        "network_status_latest": changes.replace_latest(old, staged, loaded)})
    return sinks.read_table(spark, root, "network_status_latest")


# -- whole loads ------------------------------------------------------------------
def one_snapshot(spark: SparkSession, tables_dir: str, file_name: str | None, root: str,
                 feed: str = "api") -> tuple[arch.Archive, str]:
    """An archive of one snapshot alone, so that a load decodes nothing else.

    Without a name, it is the most recently arrived snapshot of ``feed`` (else of any feed).
    Snapshots withdrawn under ``root`` are never loaded.
    """
    files = snapshot_files(spark, tables_dir)
    rest = sinks.without_withdrawn(files, root)
    if file_name is not None and rest is not files:
        named = F.col("file_name") == file_name
        if files.where(named).count() and not rest.where(named).count():
            raise ValueError(f"snapshot {file_name} was withdrawn")
    files = rest
    if file_name is None:
        arrived = arch.Archive(files).deliveries
        row = arrived.orderBy((F.col("feed") == feed).desc(), F.col("landed_at").desc(),
                              F.col("file_name").desc()).select("file_name").first()
        if row is None:
            raise ValueError("no snapshot has landed")
        file_name = row.file_name
    return arch.Archive(files.where(F.col("file_name") == file_name)), file_name


def state_for_load(spark: SparkSession, tables_dir: str, root: str) -> tuple[State, int]:
    """The tables that the next load under ``root`` starts from, and that load's number.

    They are what earlier loads under ``root`` left, on top of the folder's tables.
    """
    load_id = sinks.last_committed(spark, root) + 1
    return stream.state_before(spark, root, load_id, _state(spark, tables_dir)), load_id


def load_currencies(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                    load_time: datetime = DEFAULT_LOAD_TIME,
                    with_history: bool = True, root: str | None = None) -> DataFrame:
    """Upsert one snapshot's currencies; writes the whole dimension and the new versions.

    Returns the feed's dimension.  Loads given the same ``root`` continue from each other.
    """
    root = root or new_run_dir(spark, "load-currencies")
    a, file_name = one_snapshot(spark, tables_dir, file_name, root)
    state, load_id = state_for_load(spark, tables_dir, root)
    out = loads.ingest_currencies(a, state, file_name, load_time, with_history)
    sinks.write_load(spark, root, load_id, {"currency": out["currency"],
                                            "currency_historical": out["appended_versions"]})
    return sinks.read_table(spark, root, "currency").where(F.col("feed") == out["feed"])


def load_network_status(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                        load_time: datetime = DEFAULT_LOAD_TIME, root: str | None = None) -> DataFrame:
    """Append one snapshot's changed readings, then replace its feed's latest.

    Returns the feed's latest rows.  If an appended reading's key is already in the
    log, neither table changes and the refused rows go to ``status_failures``.
    """
    root = root or new_run_dir(spark, "load-status")
    a, file_name = one_snapshot(spark, tables_dir, file_name, root)
    state, load_id = state_for_load(spark, tables_dir, root)
    out = loads.ingest_status(a, state, file_name, load_time)
    _write_status(spark, root, load_id, state, out)
    sinks.mark_committed(spark, root, load_id)
    latest = sinks.read_table(spark, root, "network_status_latest")
    return latest.where(F.col("feed") == out["feed"])


def _write_status(spark: SparkSession, root: str, load_id: int, state: State, out: dict) -> None:
    """Write a status load's two tables, unchanged if a key is already in the log."""
    collisions = loads.status_key_collisions(out["appended_status"], state.network_status)
    if collisions.limit(1).count():
        collisions.write.mode("overwrite").parquet(f"{root}/status_failures/load_id={load_id}")
        out = {"appended_status": schemas.empty_table(spark, "network_status"),
               "network_status_latest": state.network_status_latest}
    sinks.write_tables(root, load_id, {"network_status": out["appended_status"],
                                       "network_status_latest": out["network_status_latest"]})


def ingest_snapshot(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                    load_time: datetime = DEFAULT_LOAD_TIME, root: str | None = None) -> DataFrame:
    """Archive one snapshot, then load its currencies and readings; the appended log rows.

    The payload is archived before anything is decoded.  The currency tables are
    written first.  Every rule that the snapshot breaks goes to ``violations``.  If an
    appended reading's key is already in the log, the status load fails and the log
    and the latest table stay as they were; the refused rows go to ``status_failures``.
    Loads given the same ``root`` continue from each other.
    """
    root = root or new_run_dir(spark, "ingest")
    a, file_name = one_snapshot(spark, tables_dir, file_name, root)
    sinks.write_archive(a.payloads(), f"{root}/archive")
    state, load_id = state_for_load(spark, tables_dir, root)
    a.manifest.select("feed", "file_name", "verdict", F.explode("reasons").alias("reason")).write.mode(
        "overwrite").parquet(f"{root}/violations/load_id={load_id}")
    out = loads.ingest_currencies(a, state, file_name, load_time)
    sinks.write_tables(root, load_id, {"currency_historical": out["appended_versions"],
                                       "currency": out["currency"]})
    _write_status(spark, root, load_id, state, loads.ingest_status(a, state, file_name, load_time))
    sinks.mark_committed(spark, root, load_id)
    return spark.read.parquet(sinks.load_dir(root, "network_status", load_id))


def archive_snapshots(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Every snapshot's payload verbatim, written partitioned by capture date, before any parsing.

    A rerun with the same ``archive_dir`` adds only snapshots that are not there yet.
    """
    archive_dir = archive_dir or new_run_dir(spark, "archive")
    sinks.write_archive(arch.Archive(snapshot_files(spark, tables_dir)).payloads(), archive_dir)
    return spark.read.schema(sinks.ARCHIVE_DDL).parquet(archive_dir).select(*ARCHIVE_COLUMNS)


def catch_up_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole archive into the given state; the whole log afterwards.

    Only the rows added to the log and the history are written, next to the given ones.
    """
    root = new_run_dir(spark, "catch-up")
    a = archive_of(spark, tables_dir, f"{root}/_staging")
    state = _state(spark, tables_dir)
    rejected = a.manifest.where(F.col("verdict") != arch.ACCEPTED).select(
        "feed", "file_name", "verdict", "reasons")
    rejected.write.mode("overwrite").parquet(f"{root}/rejections")
    sinks.write_load(spark, root, 1, catchup.load_of(a, state))
    return schemas.conform(stream.state_before(spark, root, 2, state).network_status, "network_status")


def scheduled_loads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the archive month by month of landing; what every run changed, per feed.

    Given the same ``root``, only snapshots that no earlier run has loaded are.
    """
    root = root or new_run_dir(spark, "scheduled")
    return schedule.load_by_month(snapshot_files(spark, tables_dir), _state(spark, tables_dir), root)


def snapshot_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of all accepted snapshots, rebuilt from the change log and departures alone."""
    root = new_run_dir(spark, "compact-store")
    compact.write_store(archive_of(spark, tables_dir), root)
    return compact.rebuild_readings(spark, root)


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four tables from the archive alone; per-feed report of what went in."""
    root = new_run_dir(spark, "replay")
    a = archive_of(spark, tables_dir, f"{root}/_staging")
    tables = replay.replay_tables(a)
    a.manifest_view().join(a.manifest.select("file_name", "reasons"), "file_name").write.mode(
        "overwrite").parquet(f"{root}/manifest")
    sinks.write_load(spark, root, 1, tables)
    report = a.manifest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(F.col("verdict") == arch.ACCEPTED, 1)).alias("n_accepted"),
        F.count(F.when(F.col("verdict") == arch.STATUS_REJECTED, 1)).alias("n_status_rejected"),
        F.count(F.when(F.col("verdict") == arch.REJECTED, 1)).alias("n_rejected"))
    for name, col in (("currency", "currency_rows"), ("currency_historical", "history_rows"),
                      ("network_status", "log_rows"), ("network_status_latest", "latest_rows")):
        counts = spark.read.parquet(sinks.load_dir(root, name, 1)).groupBy("feed").agg(
            F.count(F.lit(1)).alias(col))
        report = report.join(counts, "feed", "left")
    return report.fillna(0, ["currency_rows", "history_rows", "log_rows", "latest_rows"])


def quarantine_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside snapshots that cannot fully load; the rest are loaded by a replay."""
    root = new_run_dir(spark, "quarantine")
    a = archive_of(spark, tables_dir, f"{root}/_staging")
    bad = a.manifest.where(F.col("verdict") != arch.ACCEPTED).select(
        "path", "feed", "file_name", "landed_at", "verdict", "reasons")
    files = a.files.select("path", "payload")
    q = join_small(files, bad, "path", "inner", a.broadcast_rows, cheap_to_count=True).select(
        "feed", "file_name", "landed_at", "verdict", "reasons", "payload")
    q.write.mode("overwrite").parquet(f"{root}/quarantine")
    sinks.write_load(spark, root, 1, replay.replay_tables(a))
    return spark.read.parquet(f"{root}/quarantine")


def reload_last_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every feed's last accepted snapshot over the replayed state.

    Returns the rows that reload would append: exactly those with a NULL
    measure.  Their keys are already in the log, so the status load is
    refused and no status table is written.
    """
    a = archive_of(spark, tables_dir)
    last = a.accepted_records().where(F.col("is_last_accepted"))
    staged = last.select("feed", "scrape_time", "symbol", *MEASURE_COLUMNS,
                         names.epoch_to_instant(F.col("epoch")).alias("db_update_time"))
    appended = changes.anti_join_changed_status(staged, replay.replay_status_latest(a))
    log = replay.replay_status_log(a)
    if loads.status_key_collisions(appended, log).limit(1).count() == 0:
        root = new_run_dir(spark, "reload")
        sinks.write_load(spark, root, 1, {"network_status": appended,
                                          "network_status_latest": staged})
    return appended.select("feed", "scrape_time", "symbol")


def withdraw_snapshots(spark: SparkSession, tables_dir: str, feeds: list[str] | None = None,
                       start: datetime = datetime(2024, 4, 1), end: datetime = datetime(2024, 5, 1),
                       root: str | None = None) -> DataFrame:
    """Rebuild the tables without snapshots captured by mistake; how the change log differs.

    Snapshots of ``feeds`` (all by default) captured from ``start`` until before ``end``
    (UTC) go.  Their payloads stay in the archive, and their names are kept so that later loads
    under the same ``root``, which must be new, skip them.  Streams and monthly runs under it
    go on from the tables written here.
    """
    root = root or new_run_dir(spark, "withdraw")
    a = archive_of(spark, tables_dir, f"{root}/_staging")
    first, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end))
    unwanted = (F.col("scrape_time") >= first) & (F.col("scrape_time") < last)
    if feeds is not None:
        unwanted = unwanted & F.col("feed").isin(feeds)
    sinks.write_archive(a.payloads(), f"{root}/archive")
    a.manifest.where(unwanted).select("feed", "file_name", "scrape_time").write.parquet(
        f"{root}/{sinks.WITHDRAWN}")
    rest = a.excluding(unwanted, f"{root}/_staging_rest")
    sinks.write_tables(root, 1, replay.replay_tables(rest))
    stream.commit(spark, root, 1, a.manifest)
    return reports.log_difference(replay.replay_status_log(a), sinks.read_table(spark, root, "network_status"))


def shadow_rebuild(spark: SparkSession, tables_dir: str, suffix: str = "_test",
                   database: str = "change_capture") -> DataFrame:
    """Rebuild the tables under other names, and list where the live dimension disagrees.

    The live tables are only read.  The rebuilt ones are dropped after the comparison.
    """
    root = new_run_dir(spark, "shadow")
    a = archive_of(spark, tables_dir, f"{root}/_staging")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    made = []
    try:
        for table, rows in replay.replay_tables(a).items():
            shadow = f"{database}.{table}{suffix}"
            catalog.create_empty_table(spark, table, shadow, f"{root}/{table}")
            made.append(shadow)
            schemas.conform(rows, table).write.insertInto(shadow)
        rebuilt = spark.table(f"{database}.currency{suffix}")
        return written(reports.dimension_difference(state_table(spark, tables_dir, "currency"), rebuilt), "differences")
    finally:
        for shadow in made:
            catalog.drop_table(spark, shadow)


# -- streams ----------------------------------------------------------------------
ARCHIVE_COLUMNS = ("feed", "scrape_time", "scrape_date", "file_name", "landed_at", "payload")


def _stream(spark: SparkSession, tables_dir: str, max_files: int | None):
    return stream.landed_table_stream(spark, f"{tables_dir}/snapshot_files.parquet", max_files)


def stream_archive(spark: SparkSession, tables_dir: str, root: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Archive newly landed snapshots as they arrive, exactly once."""
    root = root or new_run_dir(spark, "stream-archive")
    stream.run_available(_stream(spark, tables_dir, max_files), stream.archive_handler(root),
                         f"{root}/_checkpoint", stream.loads_before(spark, root))
    return sinks.read_loads(spark, root, "archive", sinks.ARCHIVE_DDL).select(*ARCHIVE_COLUMNS)


def stream_validation(spark: SparkSession, tables_dir: str, root: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Verdicts of newly landed snapshots, quarantining the bad ones as they arrive."""
    root = root or new_run_dir(spark, "stream-validation")
    stream.run_available(_stream(spark, tables_dir, max_files), stream.validation_handler(root),
                         f"{root}/_checkpoint", stream.loads_before(spark, root))
    return sinks.read_loads(spark, root, "validation", stream.VALIDATION_DDL).drop("load_id")


def _stream_ingest_root(spark: SparkSession, tables_dir: str, root: str | None, max_files: int | None) -> str:
    root = root or new_run_dir(spark, "stream-ingest")
    stream.run_available(_stream(spark, tables_dir, max_files),
                         stream.ingest_handler(root, _state(spark, tables_dir)),
                         f"{root}/_checkpoint", stream.loads_before(spark, root))
    return root


def stream_change_log(spark: SparkSession, tables_dir: str, root: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Rows the stream appended to the log."""
    root = _stream_ingest_root(spark, tables_dir, root, max_files)
    log = sinks.read_table(spark, root, "network_status")
    return schemas.empty_table(spark, "network_status") if log is None else log


def stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Apply every landed snapshot to the state tables as it arrives; the final latest table."""
    root = _stream_ingest_root(spark, tables_dir, root, max_files)
    latest = sinks.read_table(spark, root, "network_status_latest")
    return state_table(spark, tables_dir, "network_status_latest") if latest is None else latest


def stream_hourly_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Per feed and hour of capture: snapshots and loaded records, kept while files land."""
    root = root or new_run_dir(spark, "stream-hourly")
    stream.run_available(_stream(spark, tables_dir, max_files), stream.hourly_counts_handler(root),
                         f"{root}/_checkpoint", stream.loads_before(spark, root))
    counts = sinks.read_state(spark, root, "hourly", stream.HOURLY_DDL)
    return spark.createDataFrame([], stream.HOURLY_DDL) if counts is None else counts


def feed_silence_alerts(spark: SparkSession, tables_dir: str, root: str | None = None,
                        max_files: int | None = None, max_silence: int = 21600) -> DataFrame:
    """Follow the landing area; one alert for each time a feed stopped delivering."""
    root = root or new_run_dir(spark, "feed-silences")
    stream.run_available(_stream(spark, tables_dir, max_files), stream.silence_handler(root, max_silence),
                         f"{root}/_checkpoint", stream.loads_before(spark, root))
    return stream.silences(spark, root)


# -- history-off replay, catalog and JDBC -----------------------------------------
def replay_currency_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension from loads with history off (NULL attributes kept)."""
    return nohistory.replay_currency_without_history(archive_of(spark, tables_dir))


def create_tables(spark: SparkSession, tables_dir: str, database: str = "change_capture") -> DataFrame:
    """Create the four tables (if absent) from the given ones; clone and drop a copy.

    A table created here is filled with the folder's rows; one that already
    exists keeps its rows.
    """
    location = new_run_dir(spark, "tables")
    existing = {t.name for t in spark.catalog.listTables(database)} if \
        spark.catalog.databaseExists(database) else set()
    names = catalog.create_tables(spark, database, location)
    for qualified in names:
        table = qualified.split(".")[-1]
        if table not in existing:
            schemas.conform(state_table(spark, tables_dir, table), table).write.insertInto(
                qualified)
    catalog.clone_table(spark, f"{database}.currency", f"{database}.currency_trial")
    catalog.drop_table(spark, f"{database}.currency_trial")
    return catalog.describe_tables(spark, names)


def jdbc_sink(spark: SparkSession, tables_dir: str, url: str | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Deliver the replayed tables to a database over JDBC and read back the row counts.

    Without a URL an embedded Derby database is created in the shared work
    folder; it runs inside this process and opens no port.  Derby holds at
    most 31 decimal digits, so measures travel as text there.
    """
    a = archive_of(spark, tables_dir)
    tables = replay.replay_tables(a)
    as_text = url is None
    if url is None:
        url = f"jdbc:derby:{new_run_dir(spark, 'derby')}/db;create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.write_jdbc(tables, url, properties or {}, measures_as_text=as_text)
    counts = None
    for name in tables:
        back = spark.read.jdbc(url, name, properties=properties or {})
        c = back.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("table_name"), "cnt")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def coin_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a coin's name or algo, with old and new values."""
    return history.coin_renames(archive_of(spark, tables_dir))


def cross_feed_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and capture hour, the spread of readings across feeds."""
    return reports.cross_feed_spread(archive_of(spark, tables_dir))


# -- feeds that share coins ---------------------------------------------------------
def peer_archive(spark: SparkSession, tables_dir: str) -> arch.Archive:
    """The archive of feeds that report on one common set of coins."""
    return arch.Archive(snapshots.read_snapshot_table(spark, f"{tables_dir}/peer_snapshot_files.parquet"))


def feed_lag_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds ranked by how often their heights trail those of other feeds."""
    return peers.feed_lag_ranking(peer_archive(spark, tables_dir))


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One robust hourly series per coin from all feeds."""
    return peers.merge_feeds(peer_archive(spark, tables_dir))


def match_coins_across_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listings of different feeds are the same coin."""
    return peers.match_coins(peer_archive(spark, tables_dir))


def choose_feeds(spark: SparkSession, tables_dir: str, target: float = 0.9) -> DataFrame:
    """The fewest feeds, chosen one by one, that cover most coins and hours."""
    return peers.choose_feeds(peer_archive(spark, tables_dir), target)


def coin_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean directory of all feeds' coins."""
    return peers.coin_directory(peer_archive(spark, tables_dir))


def replacement_feed(spark: SparkSession, tables_dir: str, feed: str | None = None,
                     max_age: int = 3600) -> DataFrame:
    """Which feed could replace one that shuts down, by coverage and freshness."""
    return peers.replacement_feeds(peer_archive(spark, tables_dir), feed, max_age)


def difficulty_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Every coin's mining difficulty in the four weeks after ``cutoff``, from what came before."""
    return mining.difficulty_forecast(archive_of(spark, tables_dir), cutoff)


def mining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switching between an algorithm's best-paying coins against staying with one."""
    return mining.mining_backtest(archive_of(spark, tables_dir))


def hashrate_regimes(spark: SparkSession, tables_dir: str, penalty: float = 0.5) -> DataFrame:
    """Periods of steady hash rate of every coin, to see when mining power arrived or left."""
    return hashrates.hashrate_regimes(archive_of(spark, tables_dir), penalty)


def coins_moving_together(spark: SparkSession, tables_dir: str, min_changes: int = 20,
                          min_correlation: float = 0.5) -> DataFrame:
    """Pairs of coins of one algorithm between which miners seem to switch, or which they mine alike."""
    return hashrates.coins_moving_together(archive_of(spark, tables_dir), min_changes, min_correlation)
