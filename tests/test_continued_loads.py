"""Loads that continue from each other, and streams over a landed table in several shapes.

All snapshots here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest

from snapfold import jobs
from snapfold.plans import sinks
from snapfold.schemas import SNAPSHOT_FILES_DDL, TABLES, empty_table

T0 = 1_709_251_200


def payload(*coins):
    """A snapshot of (symbol, name, blocks) coins."""
    return json.dumps([{"symbol": s, "name": n, "algo": "x", "currentBlocks": str(b), "difficulty": "1",
                        "reward": "1", "networkhashrate": "1", "avgHash": "1"} for s, n, b in coins])


def tables(spark, snapshots, one_file_each):
    """A folder of tables with these (file name, payload) snapshots and empty state."""
    root = tempfile.mkdtemp(prefix="loads-test-")
    for name in TABLES:
        empty_table(spark, name).write.parquet(f"{root}/{name}.parquet")
    rows = [(f"landing/{n}", n, datetime.fromtimestamp(T0 + i, tz=timezone.utc), p)
            for i, (n, p) in enumerate(snapshots)]
    for i, row in enumerate(rows):
        part = spark.createDataFrame([row], SNAPSHOT_FILES_DDL).coalesce(1)
        part.write.mode("append").parquet(f"{root}/snapshot_files.parquet")
        if one_file_each:                      # a stream takes older files first
            for f in os.scandir(f"{root}/snapshot_files.parquet"):
                if f.name.startswith("part-") and f.stat().st_mtime > T0 + 1000:
                    os.utime(f.path, (T0 + i, T0 + i))
    return root


A = payload(("A", "a", 1))


def test_an_emptied_feed_stays_empty_between_micro_batches(spark):
    folder = tables(spark, [(f"f_{T0}.json", A), (f"f_{T0 + 60}.json", "[]"),
                            (f"f_{T0 + 120}.json", A), (f"f_{T0 + 180}.json", "[]")], one_file_each=True)
    root = tempfile.mkdtemp(prefix="stream-test-")
    log = jobs.stream_change_log(spark, folder, root, max_files=1)
    assert [r.symbol for r in log.collect()] == ["A", "A"]
    assert sinks.last_committed(spark, root) == 4
    assert jobs.stream_ingest(spark, folder, root).count() == 0


def test_streams_read_a_folder_and_a_single_file_alike(spark):
    snapshots = [(f"f_{T0}.json", A), (f"f_{T0 + 60}.json", payload(("A", "a", 2), ("B", "b", 1))),
                 (f"f_{T0 + 90}.json", "[{]")]
    folder = tables(spark, snapshots, one_file_each=True)
    single = tables(spark, [], one_file_each=False)
    whole = tempfile.mkdtemp(prefix="single-test-")
    spark.read.schema(SNAPSHOT_FILES_DDL).parquet(f"{folder}/snapshot_files.parquet").coalesce(1) \
        .write.mode("overwrite").parquet(whole)
    part = next(f.path for f in os.scandir(whole) if f.name.startswith("part-"))
    os.link(part, f"{single}/snapshot_files.parquet")
    for job in (jobs.stream_archive, jobs.stream_validation, jobs.stream_change_log, jobs.stream_ingest,
                jobs.stream_hourly_counts):
        drop = "db_update_time"
        got = [sorted(map(str, job(spark, f, max_files=1).drop(drop).collect())) for f in (folder, single)]
        assert got[0] == got[1] and got[0], job.__name__


def test_streams_over_nothing_are_empty(spark):
    folder = tables(spark, [], one_file_each=False)
    empty = spark.createDataFrame([], SNAPSHOT_FILES_DDL)
    empty.write.parquet(f"{folder}/snapshot_files.parquet")
    for job in (jobs.stream_archive, jobs.stream_validation, jobs.stream_change_log, jobs.stream_ingest,
                jobs.stream_hourly_counts):
        assert job(spark, folder).count() == 0


def test_single_loads_continue_and_keep_other_feeds(spark):
    names = [f"f_{T0}.json", f"g_{T0}.json", f"f_{T0 + 60}.json"]
    folder = tables(spark, list(zip(names, [A, payload(("G", "g", 1)), payload(("A", "new", 2))])), False)
    root = tempfile.mkdtemp(prefix="ingest-test-")
    for name in names:
        jobs.ingest_snapshot(spark, folder, name, root=root)

    def rows(table, *columns):
        return sorted(map(tuple, sinks.read_table(spark, root, table).select(*columns).collect()))

    assert rows("currency", "feed", "symbol", "name") == [("f", "A", "new"), ("g", "G", "g")]
    assert rows("currency_historical", "symbol", "name") == [("A", "a"), ("A", "new"), ("G", "g")]
    assert rows("network_status", "symbol", "current_blocks") == [("A", 1), ("A", 2), ("G", 1)]
    assert rows("network_status_latest", "symbol", "current_blocks") == [("A", 2), ("G", 1)]
    assert spark.read.parquet(f"{root}/archive").count() == 3
    # The same snapshot again: nothing is archived twice, and no reading has changed.
    assert jobs.ingest_snapshot(spark, folder, names[2], root=root).count() == 0
    assert spark.read.parquet(f"{root}/archive").count() == 3


def test_a_status_load_with_a_known_key_changes_nothing(spark):
    first = payload(("A", "a", 1))
    folder = tables(spark, [(f"f_{T0}.json", first), (f"f_{T0 + 60}.json", "[]")], False)
    root = tempfile.mkdtemp(prefix="status-test-")
    jobs.load_network_status(spark, folder, f"f_{T0}.json", root=root)
    assert jobs.load_network_status(spark, folder, f"f_{T0 + 60}.json", root=root).count() == 0
    assert jobs.load_network_status(spark, folder, f"f_{T0}.json", root=root).count() == 0
    assert sinks.read_table(spark, root, "network_status").count() == 1
    assert spark.read.parquet(f"{root}/status_failures").count() == 1


def test_archive_rerun_adds_nothing(spark):
    folder = tables(spark, [(f"f_{T0}.json", A), (f"f_{T0 + 60}.json", "[{")], False)
    archive = tempfile.mkdtemp(prefix="archive-test-") + "/raw"
    assert jobs.archive_snapshots(spark, folder, archive).count() == 2
    assert jobs.archive_snapshots(spark, folder, archive).count() == 2


def test_names_alone_answer_gaps_and_lateness(spark):
    folder = tables(spark, [(f"f_{T0 + 90_000}.json", A), (f"f_{T0}.json", "[{")], False)
    for job in (jobs.feed_gaps, jobs.late_arrivals):
        df = job(spark, folder)
        assert df.count() == 1
        assert "payload" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_read_error_stops_the_load(spark):
    root = tempfile.mkdtemp(prefix="broken-test-")
    os.makedirs(f"{root}/_committed/load_id=1")
    with open(f"{root}/_committed/load_id=1/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        sinks.last_committed(spark, root)
