"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from snapfold import jobs

JOBS = ["replay_status_log", "replay_currency", "feed_daily_stats", "late_arrivals",
        "status_as_of", "stream_hourly_counts", "daily_status_rollup", "feed_gaps"]


def portable(df):
    """Instants as epoch microseconds, everything else as is."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_any_zone(spark, name):
    folder = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.catalog.clearCache()
        utc = portable(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        spark.catalog.clearCache()
        other = portable(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
