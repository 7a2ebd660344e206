"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from datetime import timezone
from decimal import Decimal

import duckdb
import pytest

from conftest import data_dir
from snapfold import jobs
from snapfold.operators.checks import STATE_CONSISTENCY_SQL
from snapfold.operators.reports import DUPLICATE_DELIVERIES_SQL, FEED_GAPS_SQL, LATE_ARRIVALS_SQL
from snapfold.plans.sinks import ARCHIVE_SNAPSHOTS_SQL
from snapfold.sources.snapshots import EPOCH_FILE_NAME_SQL, SCAN_SNAPSHOTS_SQL

CASES = {
    "scan_snapshots": SCAN_SNAPSHOTS_SQL,
    "epoch_file_name": EPOCH_FILE_NAME_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "feed_gaps": FEED_GAPS_SQL,
    "check_state_consistency": STATE_CONSISTENCY_SQL,
    "archive_snapshots": ARCHIVE_SNAPSHOTS_SQL,
    "stream_archive": ARCHIVE_SNAPSHOTS_SQL,
}
TABLES = ("snapshot_files", "currency", "currency_historical", "network_status",
          "network_status_latest")


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    cols, expected = duck(folder, CASES[name])
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == cols
    rows = sorted((tuple(norm(v) for v in r) for r in got.collect()), key=repr)
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert rows == exp
