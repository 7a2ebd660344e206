"""Payloads are the bulk of an archive, so every job decodes them once."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import landed
from snapfold.functions import payload
from snapfold.operators import archive as arch
from snapfold.operators import checks, mining, parse, reports

RECORD = {"symbol": "A", "name": "a", "algo": "x", "currentBlocks": "12", "difficulty": "1.5", "reward": "2",
          "networkhashrate": "3", "avgHash": "4", "price": 0.00012}


def files(spark):
    return landed(spark, [(f"f_{1709251200 + 3600 * i}.json", json.dumps([RECORD])) for i in range(3)])


@pytest.mark.parametrize("job", [reports.payload_key_drift, mining.mining_backtest, parse.cast_decimal,
                                 parse.cast_integer, parse.explode_payload, checks.check_payload])
def test_a_job_decodes_payloads_once(spark, monkeypatch, job):
    calls = []
    decode = payload.parse_records
    monkeypatch.setattr(payload, "parse_records", lambda *args: calls.append(args) or decode(*args))
    archive = arch.Archive(files(spark))
    assert job(archive).count() == {"check_payload": 0, "payload_key_drift": 23, "mining_backtest": 1,
                                    "cast_integer": 6, "cast_decimal": 9}.get(job.__name__, 3)
    assert len(calls) == 1
    archive.unpersist()


def test_the_json_reader_runs_once_for_a_payload(spark):
    plan = parse.explode_payload(arch.Archive(files(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_many_files_in_a_small_scan_are_spread(spark, monkeypatch):
    monkeypatch.setattr(arch, "FILES_PER_TASK", 2)
    many = landed(spark, [(f"f_{i}.json", "[]") for i in range(100)]).coalesce(1)
    assert arch.spread(many).rdd.getNumPartitions() == 50


def test_one_row_group_is_spread_however_often_its_scan_is_cut(spark, tmp_path, monkeypatch):
    """Only one of the many tasks of such a scan has rows."""
    monkeypatch.setattr(arch, "FILES_PER_TASK", 10)
    one = str(tmp_path / "files")
    landed(spark, [(f"f_{i}.json", "[]") for i in range(100)]).coalesce(1).write.parquet(one)
    settings = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in settings:
        spark.conf.set(k, "100")
    try:
        rows = spark.read.parquet(one)
        assert rows.rdd.getNumPartitions() > 10
        held = arch.spread(rows).groupBy(F.spark_partition_id()).count().collect()
        assert len(held) > 5 and max(r["count"] for r in held) < 50
    finally:
        for k, value in settings.items():
            spark.conf.set(k, value)


@pytest.mark.parametrize("job", [parse.cast_decimal, parse.cast_integer, parse.explode_payload])
def test_payloads_are_not_sorted_to_find_first_deliveries(spark, job):
    """However many snapshots there are: only the repeated deliveries are looked up."""
    again = landed(spark, [(f"f_{1709251200 + 3600 * i}.json", json.dumps([RECORD])) for i in (0, 1, 2, 0)])
    found = job(arch.Archive(again, broadcast_rows=1))
    assert found.count() == {"cast_integer": 6, "cast_decimal": 9}.get(job.__name__, 3)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
