"""Snapshot file names and capture times.

A landed snapshot is named ``<feed>_<epoch seconds>.json``; the epoch seconds
are the capture time in UTC.  All conversions here are independent of the
session time zone: ``scrape_time`` is a ``timestamp_ntz`` holding the UTC wall
clock, and load times are ``timestamp`` instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed snapshot file name: feed, then the last underscore, then whole
# epoch seconds, then ".json".
SNAPSHOT_NAME_PATTERN = r"^(.+)_([0-9]+)\.json\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the timestamp range.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def is_snapshot_name(file_name: Column) -> Column:
    """True when ``file_name`` is a well-formed snapshot name."""
    return F.coalesce(file_name.rlike(SNAPSHOT_NAME_PATTERN), F.lit(False))


def feed_of(file_name: Column) -> Column:
    """Everything before the last underscore of a snapshot name, else NULL."""
    return F.when(is_snapshot_name(file_name),
                  F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, 1))


def epoch_digits_of(file_name: Column) -> Column:
    """The epoch-seconds digits of a snapshot name as text, else NULL."""
    return F.when(is_snapshot_name(file_name),
                  F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, 2))


def epoch_of(file_name: Column) -> Column:
    """Epoch seconds of a snapshot name as a bigint; NULL if out of range."""
    secs = epoch_digits_of(file_name).try_cast("bigint")
    return F.when(secs.between(_MIN_EPOCH, _MAX_EPOCH), secs)


def epoch_to_ntz(epoch: Column) -> Column:
    """Epoch seconds as the UTC wall clock, a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ))


def epoch_to_instant(epoch: Column) -> Column:
    """Epoch seconds as a ``timestamp`` instant."""
    return F.timestamp_seconds(epoch)


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a ``timestamp_ntz`` as a UTC wall clock and return the instant."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts_ntz)
    return F.timestamp_micros(micros)


def ntz_epoch_seconds(ts_ntz: Column) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz`` read as UTC."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), ts_ntz)


def scrape_time_of(file_name: Column) -> Column:
    """Capture time of a snapshot name as a UTC ``timestamp_ntz``."""
    return epoch_to_ntz(epoch_of(file_name))


def format_snapshot_name(feed: Column, epoch_digits: Column) -> Column:
    """``<feed>_<whole epoch seconds>.json``, dropping leading zeros."""
    whole = F.regexp_replace(epoch_digits, r"^0+(?=[0-9])", "")
    return F.concat(feed, F.lit("_"), whole, F.lit(".json"))
