"""Streams and monthly runs on tables of many part files, and after a withdrawal."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_dir, landed
from snapfold import jobs
from snapfold.schemas import SNAPSHOT_FILES_DDL, conform
from snapfold.streaming import ingest
from test_continued_loads import payload

STATE = ("currency", "currency_historical", "network_status", "network_status_latest")


def folder_of(spark, files, parts: int) -> str:
    """A folder with the landed files dealt over many part files, and the given state tables."""
    folder = tempfile.mkdtemp(prefix="arrival-test-")
    files.repartition(parts, F.md5("path")).write.parquet(f"{folder}/snapshot_files.parquet")
    for table in STATE:
        jobs.state_table(spark, data_dir("sf0.001"), table).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df, table):
    return sorted(map(str, conform(df, table).collect()))


def test_a_stream_over_many_part_files_equals_one_fold(spark):
    files = spark.read.schema(SNAPSHOT_FILES_DDL).parquet(data_dir("sf0.001") + "/snapshot_files.parquet")
    folder = folder_of(spark, files, 150)
    root = tempfile.mkdtemp(prefix="arrival-test-")
    log = rows(jobs.stream_change_log(spark, folder, root), "network_status")
    given = rows(jobs.state_table(spark, folder, "network_status"), "network_status")
    assert sorted(log + given) == rows(jobs.catch_up_archive(spark, folder), "network_status")


def test_a_name_without_a_valid_date_counts_once(spark):
    name = "f_1709251200000.json"          # milliseconds, in the year 56134
    root = tempfile.mkdtemp(prefix="arrival-test-")
    handle = ingest.archive_handler(root)
    for batch_id in range(2):
        handle(landed(spark, [(name, "[]"), (f"g_{1709251200 + batch_id}.json", "[]")]), batch_id)
    archived = spark.read.parquet(f"{root}/archive").groupBy("feed").count().collect()
    assert sorted(map(tuple, archived)) == [("f", 1), ("g", 2)]


def test_later_loads_skip_withdrawn_snapshots(spark):
    good = [("f_1709251200.json", payload(("A", "one", 1))), ("f_1714564800.json", payload(("A", "one", 3)))]
    wrong = ("f_1711972800.json", payload(("A", "wrong", 2)))
    root = tempfile.mkdtemp(prefix="arrival-test-")
    folder = folder_of(spark, landed(spark, [good[0], wrong, good[1]]), 2)
    jobs.withdraw_snapshots(spark, folder, start=datetime(2024, 4, 1), end=datetime(2024, 5, 1), root=root)
    before = [rows(jobs.sinks.read_table(spark, root, t), t) for t in STATE]
    assert jobs.scheduled_loads(spark, folder, root).count() == 0
    jobs.stream_ingest(spark, folder, root)
    assert [rows(jobs.sinks.read_table(spark, root, t), t) for t in STATE] == before
    assert "wrong" not in str(before)
