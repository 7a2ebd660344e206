"""The rows that each step of a single load gives, value by value."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from snapfold import jobs, schemas
from test_against_model import MEASURES, model_of

LOAD_TIME = datetime(2024, 8, 1, 12, tzinfo=timezone.utc)
STAMP = int(LOAD_TIME.timestamp())
STATUS = ["feed", "scrape_time", "symbol", *MEASURES]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def batches():
    """Each feed's first accepted snapshot, as rows."""
    model = model_of("sf0.001")
    first = {feed: brute.accepted(model, feed) for feed in model.by_feed}
    return {feed: model.typed(snaps[0]) for feed, snaps in first.items() if snaps}


def rows(df):
    """Sorted rows, with load times as seconds."""
    return ordered(tuple(r) for r in df.withColumn("db_update_time", F.unix_seconds("db_update_time")).collect())


def ordered(found):
    return sorted(found, key=lambda r: [(v is not None, v) for v in r])


def test_status_steps(spark, folder, batches):
    staged = [(*[r[c] for c in STATUS], STAMP) for own in batches.values() for r in own]
    assert staged and rows(jobs.stage_batch(spark, folder, LOAD_TIME).select(*STATUS, "db_update_time")) == ordered(staged)

    latest = rows(jobs.state_table(spark, folder, "network_status_latest").select(*STATUS, "db_update_time"))
    before = {(r[0], r[2]): r[3:-1] for r in latest}
    changed = [r for r in staged if None in r[3:] or before.get((r[0], r[2])) != r[3:-1]]
    log = rows(jobs.state_table(spark, folder, "network_status").select(*STATUS, "db_update_time"))
    assert rows(jobs.append_rows(spark, folder, LOAD_TIME).select(*STATUS, "db_update_time")) == ordered(log + changed)

    kept = [r for r in latest if r[0] not in batches]
    assert rows(jobs.replace_latest(spark, folder, LOAD_TIME).select(*STATUS, "db_update_time")) == ordered(kept + staged)


def test_currency_steps(spark, folder, batches):
    new = {(r["feed"], r["symbol"]): (r["name"], r["algo"]) for own in batches.values() for r in own}
    stamped = jobs.stamp_update_time(spark, folder, LOAD_TIME)
    assert rows(stamped) == ordered((*coin, *values, STAMP) for coin, values in new.items())

    expected = []
    for feed, symbol, *old, stamp in rows(jobs.state_table(spark, folder, "currency")):
        values = new.get((feed, symbol), old)
        differs = any(None not in pair and pair[0] != pair[1] for pair in zip(old, values))
        expected.append((feed, symbol, *values, STAMP) if differs else (feed, symbol, *old, stamp))
    assert STAMP in {r[-1] for r in expected}
    assert rows(jobs.update_changed(spark, folder, LOAD_TIME)) == ordered(expected)


def test_one_coin_is_looked_up_exactly(spark, folder):
    current = {(feed, symbol): values[:2] for (feed, symbol), values in model_of("sf0.001").currency()[0].items()}
    first = min(symbol for feed, symbol in current if feed == "api")
    assert [tuple(r) for r in jobs.lookup_by_key(spark, folder).collect()] == [("api", first, *current["api", first])]
    assert not jobs.lookup_by_key(spark, folder, symbol=first + " ").collect()


def test_created_tables_hold_the_given_rows(spark, folder):
    described = jobs.create_tables(spark, folder, "created_tables_test").collect()
    for name in ("currency", "currency_historical", "network_status", "network_status_latest"):
        created, given = spark.table(f"created_tables_test.{name}"), jobs.state_table(spark, folder, name)
        assert [(r.position, r.column_name) for r in described if r.table_name == name] == list(enumerate(created.columns, 1))
        assert rows(created) == rows(schemas.conform(given, name))
    assert {t.name for t in spark.catalog.listTables("created_tables_test")} == {r.table_name for r in described}
