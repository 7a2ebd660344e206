"""Loading one snapshot into the state tables.

``load_currencies`` is the type-1 upsert of the dimension plus, with history
on, the new versions; ``load_network_status`` appends the changed readings and
then replaces the feed's latest snapshot; ``ingest_snapshot`` archives the
payload, then runs both in that order.  Loads are pure: they return the new
tables, and :mod:`snapfold.plans.sinks` writes them.  Only the one snapshot's
verdict is brought to the driver, to decide which steps run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators import changes
from snapfold.operators.archive import ACCEPTED, STATUS_REJECTED, Archive
from snapfold.schemas import CURRENCY_NAMES, STATUS_NAMES


@dataclass
class State:
    """The four change-capture tables."""

    currency: DataFrame
    currency_historical: DataFrame
    network_status: DataFrame
    network_status_latest: DataFrame


@dataclass
class SnapshotInfo:
    """What the driver needs to know about one snapshot to plan its load."""

    file_name: str
    feed: str
    verdict: str
    nohist_valid: bool
    reasons: list[str]


def snapshot_info(archive: Archive, file_name: str) -> SnapshotInfo | None:
    """The verdict of one snapshot (a single manifest row), or None if unknown."""
    row = archive.manifest.where(F.col("file_name") == file_name).select(
        "file_name", "feed", "verdict", "nohist_valid", "reasons").first()
    if row is None:
        return None
    return SnapshotInfo(row.file_name, row.feed, row.verdict, bool(row.nohist_valid),
                        list(row.reasons))


def snapshot_records(archive: Archive, file_name: str) -> DataFrame:
    """Typed records of one snapshot."""
    return archive.records.where(F.col("file_name") == file_name)


def _feed(df: DataFrame, feed: str) -> DataFrame:
    return df.where(F.col("feed") == feed)


def load_currencies(archive: Archive, state: State, file_name: str, load_time: datetime,
                    with_history: bool = True,
                    info: SnapshotInfo | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert one snapshot's currencies; returns (feed's new dimension, appended versions).

    A rejected snapshot leaves the dimension as it was and appends nothing.
    With history off, NULL names or algos do not reject the snapshot and
    no versions are appended.
    """
    info = info or snapshot_info(archive, file_name)
    spark = archive.spark
    no_versions = spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in (("feed", "string"), ("symbol", "string"), ("name", "string"),
                                ("algo", "string"), ("db_update_time", "timestamp"))))
    if info is None:
        raise ValueError(f"no snapshot named {file_name!r}")
    current = _feed(state.currency, info.feed).select(*CURRENCY_NAMES)
    valid = (info.verdict in (ACCEPTED, STATUS_REJECTED)) if with_history else info.nohist_valid
    if not valid:
        return current, no_versions
    batch = snapshot_records(archive, file_name).select("feed", "symbol", "name", "algo")
    new_dim = changes.upsert_currency(current, batch, load_time)
    if not with_history:
        return new_dim, no_versions
    versions = changes.anti_join_new_versions(
        batch, _feed(state.currency_historical, info.feed), load_time)
    return new_dim, versions


def load_network_status(archive: Archive, state: State, file_name: str,
                        load_time: datetime,
                        info: SnapshotInfo | None = None) -> tuple[DataFrame, DataFrame]:
    """Append changed readings, then replace latest; returns (appended rows, feed's new latest).

    Only an accepted snapshot loads; times are never compared, so an older
    snapshot still replaces a newer latest.
    """
    info = info or snapshot_info(archive, file_name)
    if info is None:
        raise ValueError(f"no snapshot named {file_name!r}")
    old_latest = _feed(state.network_status_latest, info.feed).select(*STATUS_NAMES)
    if info.verdict != ACCEPTED:
        return old_latest.limit(0), old_latest
    staged = changes.stage_status(snapshot_records(archive, file_name), load_time)
    appended = changes.anti_join_changed_status(staged, old_latest)
    return appended, staged


def status_key_collisions(appended: DataFrame, log: DataFrame) -> DataFrame:
    """Rows to append whose (feed, scrape_time, symbol) is already in the log.

    Any such row makes the status load fail as a whole: the log keeps one row
    per key, so the load must write neither the log nor the latest table.
    """
    keys = ["feed", "scrape_time", "symbol"]
    return appended.join(log.select(*keys), keys, "left_semi")


def ingest_currencies(archive: Archive, state: State, file_name: str, load_time: datetime,
                      with_history: bool = True) -> dict:
    """One snapshot's currency load: ``feed``, ``appended_versions`` and the dimension of all feeds."""
    info = _known(archive, file_name)
    dim, versions = load_currencies(archive, state, file_name, load_time, with_history, info)
    others = state.currency.where(F.col("feed") != info.feed)
    return {"feed": info.feed, "appended_versions": versions,
            "currency": others.select(*CURRENCY_NAMES).unionByName(dim)}


def ingest_status(archive: Archive, state: State, file_name: str, load_time: datetime) -> dict:
    """One snapshot's status load: ``feed``, ``appended_status`` and the latest table of all feeds."""
    info = _known(archive, file_name)
    appended, latest = load_network_status(archive, state, file_name, load_time, info)
    others = state.network_status_latest.where(F.col("feed") != info.feed)
    return {"feed": info.feed, "appended_status": appended,
            "network_status_latest": others.select(*STATUS_NAMES).unionByName(latest.select(*STATUS_NAMES))}


def _known(archive: Archive, file_name: str) -> SnapshotInfo:
    info = snapshot_info(archive, file_name)
    if info is None:
        raise ValueError(f"no snapshot named {file_name!r}")
    return info


def ingest_snapshot(archive: Archive, state: State, file_name: str, load_time: datetime,
                    with_history: bool = True) -> dict[str, DataFrame]:
    """One snapshot's load: its new tables for all feeds and the rows it appends."""
    out = (ingest_currencies(archive, state, file_name, load_time, with_history)
           | ingest_status(archive, state, file_name, load_time))
    return {k: v for k, v in out.items() if k != "feed"} | {
        "currency_historical": state.currency_historical.select(*CURRENCY_NAMES)
        .unionByName(out["appended_versions"].select(*CURRENCY_NAMES)),
        "network_status": changes.append_rows(state.network_status, out["appended_status"])}
