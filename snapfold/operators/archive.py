"""The archive of landed snapshots: verdicts, arrival order and typed records.

Everything downstream reads an :class:`Archive`, built from rows
``(path, file_name, landed_at, payload)``:

``flat``
    one row per record of every delivered snapshot file, with typed values
    and the flags of the validation rules; decoded once, per file, with
    code-generated expressions, and persisted.
``verdicts``
    one row per delivered file: flags combined map-side, then verdict.
``manifest``
    one row per snapshot name (its earliest delivery), numbered per feed in
    arrival order (``seq``) and, among accepted snapshots, by ``arank``.
    Only file metadata is shuffled to build it, never payloads.
``records``
    one row per record of every winning delivery, with attributes and exact
    measures, joined to the manifest by path.

Verdicts
--------
``rejected``: bad_json, a missing symbol/name/algo key, a NULL symbol/name/algo,
an over-long attribute, or a repeated symbol.  ``status_rejected``: only bad
numbers or missing measure keys, so the currency tables still load.  Otherwise
``accepted``.  ``[]`` is accepted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions import names, payload
from snapfold.functions.casts import MEASURES, measure_value, price_value
from snapfold.operators.sequence import DEFAULT_BROADCAST_ROWS, join_small, number_with_rank
from snapfold.sources.snapshots import with_snapshot_name

ACCEPTED = "accepted"
STATUS_REJECTED = "status_rejected"
REJECTED = "rejected"

# Reason codes, in the sorted order in which they are reported.
REASON_CODES = ("bad_json", "bad_number", "missing_key", "null_key",
                "repeated_symbol", "too_long")

MANIFEST_COLUMNS = ("path", "file_name", "feed", "epoch", "scrape_time", "landed_at",
                    "verdict", "reasons", "n_records", "nohist_valid")


FILE_COLUMNS = ("path", "file_name", "feed", "epoch", "scrape_time", "landed_at")

SNAPSHOT = ("feed", "file_name", "scrape_time")

FILES_PER_TASK = 1000         # most landed files that a task decodes, on average if they are dealt out


def spread(df: DataFrame) -> DataFrame:
    """Deal landed files out by path when their scan has fewer tasks than decoding needs.

    Decoding is the costly step.  Snapshots repeat most of their text, so a small Parquet
    file may hold thousands of them and a scan cut by file size too many for one task.
    Such cuts may also leave tasks without rows, so what counts is the rows of each.
    Scans that are wide enough are left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    held = df.select(F.spark_partition_id().alias("task")).groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    tasks, most, files = held.agg(F.count("n"), F.max("n"), F.sum("n")).first()
    if tasks and (tasks < cores or most > FILES_PER_TASK):
        return df.repartition(max(cores, -(-files // FILES_PER_TASK)), "path")
    return df


def named_snapshots(files: DataFrame) -> DataFrame:
    """Landed files with a snapshot's name, with the feed and capture time it tells."""
    return with_snapshot_name(files).where(names.is_snapshot_name(F.col("file_name")))


def decode_files(files: DataFrame, literal_text: str = "measures",
                 check_elements: bool = True) -> DataFrame:
    """Every delivered snapshot file with its decoded records, payload dropped.

    Files whose names are not snapshot names are dropped.  ``records`` is
    NULL when the payload is not a strict JSON array of objects (with
    ``check_elements`` off, null elements are left for the caller to flag).
    """
    decoded = spread(named_snapshots(files)).withColumn(
        "records", payload.parse_records(F.col("payload"), literal_text, check_elements))
    return decoded.select(*FILE_COLUMNS, "records")


def record_flags(rec: F.Column, present: F.Column) -> dict[str, F.Column]:
    """Typed values and rule flags of one decoded record (plain column expressions)."""
    def has(key: str) -> F.Column:
        return F.map_contains_key(rec, F.lit(key))

    cols = {k: payload.field(rec, k) for k in payload.ATTRIBUTE_KEYS}
    bad = F.lit(False)
    for m in MEASURES:
        raw = payload.field(rec, m.key)
        value = measure_value(raw, m)
        cols[m.column] = value
        bad = bad | (raw.isNotNull() & value.isNull())
    attrs_present = has("symbol") & has("name") & has("algo")
    measures_present = F.lit(True)
    for m in MEASURES:
        measures_present = measures_present & has(m.key)
    too_long = F.lit(False)
    for k, n in payload.MAX_LENGTH.items():
        too_long = too_long | F.coalesce(F.char_length(cols[k]) > n, F.lit(False))
    null_key = cols["symbol"].isNull() | cols["name"].isNull() | cols["algo"].isNull()
    cols["price"] = price_value(payload.field(rec, "price"))
    cols.update({
        "f_miss_attr": present & ~attrs_present,
        "f_miss_measure": present & ~measures_present,
        "f_null_key": present & null_key,
        "f_null_symbol": present & cols["symbol"].isNull(),
        "f_too_long": present & too_long,
        "f_bad_number": present & bad,
        "f_null_element": present & rec.isNull(),
    })
    return cols


def judge(flags: dict[str, F.Column]) -> dict[str, F.Column]:
    """Verdict, sorted reason codes and history-off validity from per-file flags.

    A null array element makes the whole payload bad JSON, whatever else the
    other records hold.
    """
    bad_json = flags["bad_json"] | flags["f_null_element"]
    clean = ~bad_json
    repeated = flags["repeated"] & clean
    flags = {k: (v & clean if k.startswith("f_") else v) for k, v in flags.items()}
    miss_attr, miss_measure = flags["f_miss_attr"], flags["f_miss_measure"]
    codes = {
        "bad_json": bad_json,
        "bad_number": flags["f_bad_number"],
        "missing_key": miss_attr | miss_measure,
        "null_key": flags["f_null_key"],
        "repeated_symbol": repeated,
        "too_long": flags["f_too_long"],
    }
    reasons = F.array_compact(F.array(*[F.when(codes[c], F.lit(c)) for c in REASON_CODES]))
    hard = bad_json | miss_attr | flags["f_null_key"] | flags["f_too_long"] | repeated
    verdict = (F.when(hard, F.lit(REJECTED))
               .when(flags["f_bad_number"] | miss_measure, F.lit(STATUS_REJECTED))
               .otherwise(F.lit(ACCEPTED)))
    # With history off, NULL names and algos do not reject; NULL symbols still do.
    nohist_valid = ~(bad_json | miss_attr | flags["f_null_symbol"] | flags["f_too_long"]
                     | repeated)
    return {"verdict": verdict, "reasons": reasons, "nohist_valid": nohist_valid}


FLAG_COLUMNS = ("f_miss_attr", "f_miss_measure", "f_null_key", "f_null_symbol", "f_too_long",
                "f_bad_number", "f_null_element")


def first_deliveries(meta: DataFrame) -> DataFrame:
    """One row per file name: the delivery with the earliest landed_at, then path."""
    cols = [c for c in meta.columns]
    winner = F.min_by(F.struct(*cols), F.struct("landed_at", "path"))
    return meta.groupBy("file_name").agg(winner.alias("_w")).select("_w.*")


class Archive:
    """Snapshots of one or many feeds, judged, ordered and decoded.

    Parameters
    ----------
    files:
        ``(path, file_name, landed_at, payload)`` rows.
    arrival_ranges:
        number of even ranges that the order of arrival is cut into, so that no
        task numbers a whole feed; by default the session's shuffle partitions.
    seq_bucket:
        bucket size, in snapshots, for orderings along ``seq``.
    broadcast_rows:
        largest manifest (in rows) that is broadcast into record joins.
    staging_dir:
        a folder on shared storage.  When given, the decoded records and the
        manifest are written there as Parquet and read back, which cuts their
        lineage: a lost executor costs a re-read, not a re-decode.  Otherwise
        they are cached on the executors (memory, then disk).
    """

    def __init__(self, files: DataFrame, arrival_ranges: int | None = None,
                 seq_bucket: int = 4096, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                 staging_dir: str | None = None):
        self.files = files
        self.spark = files.sparkSession
        self.arrival_ranges = arrival_ranges
        self.seq_bucket = seq_bucket
        self.broadcast_rows = broadcast_rows
        self.storage_level = storage_level
        self.staging_dir = staging_dir
        self._cached: list[DataFrame] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Stage ``df`` as Parquet under ``staging_dir``, or cache it."""
        if self.staging_dir is None:
            self._cached.append(df.persist(self.storage_level))
            return df
        path = f"{self.staging_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- per file ---------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        """Every delivered snapshot file with its decoded records."""
        return decode_files(self.files, "measures", check_elements=False)

    @cached_property
    def flat(self) -> DataFrame:
        """Typed records and rule flags from a single decoding pass.

        One row per record, plus one row with NULL ``pos`` for files without
        records (``[]`` or bad JSON), so no snapshot is lost.  Persisted: the
        verdicts and the records both read it.
        """
        d = self.decoded
        exploded = d.select(
            *FILE_COLUMNS, F.col("records").isNull().alias("bad_json"),
            F.size("records").cast("int").alias("n_records"),
            F.posexplode_outer("records").alias("pos", "rec"))
        flags = record_flags(F.col("rec"), F.col("pos").isNotNull())
        typed = exploded.select(
            *FILE_COLUMNS, "bad_json", "n_records", "pos",
            *[c.alias(k) for k, c in flags.items()])
        return self.keep(typed, "records")

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per delivered file: verdict, reasons and record count.

        Record flags are combined per file with a partial aggregate, so about
        one row per file crosses the shuffle.  A repeated symbol shows as fewer
        distinct symbols than non-null ones (the set holds one file's symbols).
        """
        per_file = self.flat.groupBy(*FILE_COLUMNS, "bad_json", "n_records").agg(
            *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS],
            (F.count("symbol") > F.size(F.collect_set("symbol"))).alias("repeated"))
        flags = {c: F.col(c) for c in ("bad_json", "repeated", *FLAG_COLUMNS)}
        j = judge(flags)
        return per_file.select(
            *FILE_COLUMNS, j["verdict"].alias("verdict"), j["reasons"].alias("reasons"),
            F.when(~F.col("bad_json") & ~F.col("f_null_element"), F.col("n_records"))
            .alias("n_records"),
            j["nohist_valid"].alias("nohist_valid"))

    # -- per snapshot, from names alone -------------------------------------
    @cached_property
    def deliveries(self) -> DataFrame:
        """The earliest delivery of every snapshot name; no payload is read."""
        return first_deliveries(named_snapshots(self.files.select("path", "file_name", "landed_at")))

    def first_files(self, files: DataFrame) -> DataFrame:
        """Landed files, payloads and all, without repeated deliveries and other names.

        Few deliveries are repeated.  So these are listed and left out, rather than all
        others looked up, which would shuffle the payloads of a large archive.
        """
        named = named_snapshots(files)
        delivered = named_snapshots(self.files.select("path", "file_name", "landed_at")).select("path")
        repeated = delivered.join(self.deliveries.select("path"), "path", "left_anti")
        return join_small(named, repeated, "path", "left_anti", self.broadcast_rows, cheap_to_count=True)

    @cached_property
    def arrivals(self) -> DataFrame:
        """The earliest deliveries numbered per feed in arrival order (``seq``)."""
        return self.keep(self._numbered(self.deliveries, F.lit(False), "arrivals")
                          .drop("arank", "last_arank"), "arrivals")

    def _numbered(self, snapshots: DataFrame, flag: F.Column, name: str) -> DataFrame:
        """Number snapshots per feed in arrival order, and the flagged ones among them.

        A backfill may land a whole feed within a second, so the order is cut by number of
        rows, not by time.  The cuts are drawn from a sample; keeping their result makes
        every later step see the same ones.
        """
        order = ["feed", "landed_at", "file_name"]
        width = [] if self.arrival_ranges is None else [self.arrival_ranges]
        cut = self.keep(snapshots.repartitionByRange(*width, *order)
                         .withColumn("_range", F.spark_partition_id()), f"{name}_ranges")
        return number_with_rank(cut, ["feed"], order[1:], F.col("_range"), flag,
                                "seq", "arank", "last_arank").drop("_range")

    def payloads(self) -> DataFrame:
        """Earliest deliveries with their verbatim payloads, in the raw archive's shape."""
        return self.first_files(self.files).select(
            "feed", "scrape_time", F.col("scrape_time").cast("date").alias("scrape_date"),
            "file_name", "landed_at", "payload")

    # -- per snapshot -----------------------------------------------------
    @cached_property
    def judged(self) -> DataFrame:
        """The verdict on every snapshot's earliest delivery, without its place in the order."""
        return self.keep(first_deliveries(self.verdicts), "judged")

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per snapshot name, numbered in arrival order per feed.

        Columns: path (of the earliest delivery), file_name, feed, epoch,
        scrape_time, landed_at, verdict, reasons, n_records, nohist_valid,
        seq, arank (rank among the feed's accepted snapshots), last_arank
        (the feed's highest arank) and is_last_accepted.
        """
        out = self._numbered(self.judged, F.col("verdict") == ACCEPTED, "manifest")
        out = out.withColumn("is_last_accepted",
                             F.coalesce(F.col("arank") == F.col("last_arank"), F.lit(False)))
        return self.keep(out, "manifest")

    def manifest_view(self) -> DataFrame:
        """The manifest in its reporting shape."""
        return self.manifest.select(
            "feed", "file_name", "scrape_time", "landed_at", "seq", "verdict", "n_records")

    # -- per record ---------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Typed records of every snapshot's earliest delivery, with its order.

        Columns: feed, file_name, epoch, scrape_time, seq, arank, verdict,
        nohist_valid, is_last_accepted, pos, symbol, name, algo and the five
        measures.  Empty and undecodable snapshots contribute no rows.
        """
        return self._records_of(self.manifest, "seq", "arank", "last_arank", "nohist_valid", "is_last_accepted")

    def unordered_records(self, *verdicts: str) -> DataFrame:
        """Like :attr:`records`, for work that needs no order of arrival: nothing is numbered.

        With ``verdicts``, only records of snapshots with one of these.
        """
        snapshots = self.judged.where(F.col("verdict").isin(*verdicts)) if verdicts else self.judged
        return self._records_of(snapshots)

    def _records_of(self, snapshots: DataFrame, *columns: str) -> DataFrame:
        recs = self.flat.where(F.col("pos").isNotNull()).select(
            "path", "pos", "symbol", "name", "algo", *[m.column for m in MEASURES])
        snap = snapshots.where(F.col("n_records").isNotNull()).select(
            "path", "feed", "file_name", "epoch", "scrape_time", "verdict", *columns)
        return join_small(recs, snap, "path", "inner", self.broadcast_rows,
                          cheap_to_count=True).drop("path")

    def accepted_records(self) -> DataFrame:
        """Records of accepted snapshots: what the status tables load."""
        return self.records.where(F.col("verdict") == ACCEPTED)

    def currency_valid_records(self) -> DataFrame:
        """Records of accepted and status-rejected snapshots: what the currency tables load."""
        return self.records.where(F.col("verdict").isin(ACCEPTED, STATUS_REJECTED))

    # -- decoded maps ---------------------------------------------------------
    def decoded_maps(self) -> DataFrame:
        """``(feed, file_name, scrape_time, bad_json, pos, record)`` of every winning delivery.

        Only these deliveries are decoded, and nothing is judged: names alone tell which
        they are.  Maps are too wide to keep or to shuffle, so they come last.  Snapshots
        without records, be it for bad JSON, have one row without ``pos``.
        """
        files = self.first_files(spread(self.files.select("path", "file_name", "payload")))
        return files.select(*SNAPSHOT, payload.parse_records(F.col("payload")).alias("records")).select(
            *SNAPSHOT, F.col("records").isNull().alias("bad_json"), F.posexplode_outer("records").alias("pos", "record")
        ).withColumn("record", payload.without_repeated_keys(F.col("record")))

    def record_maps(self) -> DataFrame:
        """``(feed, file_name, scrape_time, pos, record)`` of every winning delivery."""
        return self.decoded_maps().where("pos IS NOT NULL").drop("bad_json")

    def excluding(self, unwanted: F.Column, staging_dir: str | None = None) -> Archive:
        """This archive as if some snapshots had never landed.

        ``unwanted`` is a condition on ``feed``, ``file_name`` or ``scrape_time``.  Records
        decoded here are used again; only the order of arrival is numbered anew.
        """
        keep = ~F.coalesce(unwanted, F.lit(False))
        files = named_snapshots(self.files).where(keep).select(*self.files.columns)
        rest = Archive(files, self.arrival_ranges, self.seq_bucket, self.broadcast_rows,
                       self.storage_level, staging_dir)
        rest.flat = self.flat.where(keep)
        return rest

    def unpersist(self) -> None:
        """Release the cached per-file and per-snapshot tables."""
        while self._cached:
            self._cached.pop().unpersist()


def validate_snapshots(archive: Archive) -> DataFrame:
    """Verdict and sorted reason codes of every snapshot (earliest delivery)."""
    return archive.judged.select("feed", "file_name", "scrape_time", "verdict", "reasons")


def snapshot_manifest(archive: Archive) -> DataFrame:
    """Every snapshot numbered per feed in arrival order, with its verdict."""
    return archive.manifest_view()
