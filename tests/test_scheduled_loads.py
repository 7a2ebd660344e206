"""Monthly runs against one fold of the whole archive.  All snapshots are made up."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

from conftest import data_dir, landed
from snapfold import jobs
from snapfold.operators.archive import Archive
from snapfold.plans import schedule, sinks
from snapfold.plans.catchup import catch_up
from snapfold.plans.loads import State
from snapfold.schemas import TABLES, conform, empty_table
from test_continued_loads import payload


def rows(df, table):
    return sorted(map(str, conform(df, table).collect()))


def test_monthly_runs_end_where_one_fold_ends(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="monthly-test-")
    journal = sorted(map(tuple, jobs.scheduled_loads(spark, folder, root).collect()))
    state = State(*[jobs.state_table(spark, folder, t) for t in
                    ("currency", "currency_historical", "network_status", "network_status_latest")])
    whole = catch_up(jobs.archive_of(spark, folder), state)
    left = schedule.state_before(spark, root, sinks.last_committed(spark, root) + 1, state)
    for table in TABLES:
        assert rows(getattr(left, table), table) == rows(whole[table], table)
    assert sum(r[4] for r in journal) == whole["appended_status"].count()
    # Finished runs are not repeated.
    assert sorted(map(tuple, jobs.scheduled_loads(spark, folder, root).collect())) == journal


def test_journal_counts_every_change_and_no_repeated_delivery(spark):
    def at(month, day):
        return datetime(2024, month, day, tzinfo=timezone.utc)

    first = payload(("A", "one", 1), ("B", "b", 1))
    files = landed(spark, [
        ("f_1709251200.json", first, at(3, 1)),
        ("f_1709254800.json", payload(("A", "two", 1), ("B", "b", 1)), at(3, 2)),
        ("f_1709258400.json", payload(("A", "one", 2)), at(3, 31)),
        ("f_1709251200.json", first, at(4, 1)),
        ("f_1709262000.json", payload(("A", "three", 2), ("C", "c", 1)), at(4, 2)),
        ("f_1709265600.json", "[", at(4, 3)),
    ])
    seed = State(**{t: empty_table(spark, t) for t in TABLES})
    journal = schedule.load_by_month(files, seed, tempfile.mkdtemp(prefix="monthly-test-"))
    assert sorted(map(tuple, journal.collect())) == [
        (date(2024, 3, 1), "f", 3, 3, 3, 3, 2, 2, 1),
        (date(2024, 4, 1), "f", 2, 1, 1, 2, 1, 1, 2)]


def test_a_feed_landed_in_one_instant_is_numbered_by_name(spark):
    at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    names = [f"f_{1709251200 + i}.json" for i in range(60)]
    archive = Archive(landed(spark, [(n, "[]", at) for n in reversed(names)]), arrival_ranges=7)
    got = archive.manifest.select("file_name", "seq", "arank").collect()
    assert sorted(map(tuple, got)) == [(n, i + 1, i + 1) for i, n in enumerate(names)]
    archive.unpersist()


def test_a_month_loaded_before_it_is_over_gets_the_rest_later(spark):
    def at(day):
        return datetime(2024, 3, day, tzinfo=timezone.utc)

    files = [("f_1709251200.json", payload(("A", "one", 1)), at(1)),
             ("f_1709254800.json", payload(("A", "two", 2)), at(9)),
             ("f_1709258400.json", payload(("B", "b", 1)), at(30))]
    seed = State(**{t: empty_table(spark, t) for t in TABLES})
    root, whole = (tempfile.mkdtemp(prefix="monthly-test-") for _ in range(2))
    assert schedule.load_by_month(landed(spark, files[:1]), seed, root).count() == 1
    journal = schedule.load_by_month(landed(spark, files), seed, root).collect()
    assert [tuple(r) for r in journal] == [(date(2024, 3, 1), "f", 3, 3, 3, 3, 2, 1, 1)]
    assert schedule.load_by_month(landed(spark, files), seed, root).collect() == journal
    schedule.load_by_month(landed(spark, files), seed, whole)
    for table in TABLES:
        assert rows(sinks.read_table(spark, root, table), table) == rows(sinks.read_table(spark, whole, table), table)


def test_a_run_finds_its_payloads_without_shuffling_them(spark):
    def at(month, day):
        return datetime(2024, month, day, tzinfo=timezone.utc)

    files = landed(spark, [("f_1709251200.json", "[]", at(3, 1)), ("f_1709254800.json", "[]", at(3, 2)),
                           ("f_1711929600.json", "[]", at(4, 1)), ("f_1709251200.json", "[]", at(4, 2))])
    new = Archive(files).deliveries
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        march = schedule.files_landed_in(files, new, date(2024, 3, 1))
        plan = march._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.file_name for r in march.collect()) == ["f_1709251200.json", "f_1709254800.json"]
        april = schedule.files_landed_in(files, new, date(2024, 4, 1))
        assert [r.file_name for r in april.collect()] == ["f_1711929600.json"]
    finally:
        spark.conf.set(threshold, before)
