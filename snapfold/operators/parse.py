"""Records out of payloads: explode, project, type and stamp.

Every function takes an :class:`~snapfold.operators.archive.Archive`, so the
snapshots are the earliest deliveries of well-formed names and the verdicts are
those of the validation rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURE_BY_KEY, MEASURE_COLUMNS, measure_value
from snapfold.operators.archive import ACCEPTED, STATUS_REJECTED, Archive


def explode_payload(archive: Archive) -> DataFrame:
    """One row per array element of every decodable snapshot, every key as text."""
    return archive.record_maps().select("feed", "file_name", "scrape_time", "pos", "record")


def parse_currencies(archive: Archive) -> DataFrame:
    """symbol, name and algo of every record of every currency-valid snapshot."""
    return archive.unordered_records(ACCEPTED, STATUS_REJECTED).select(
        "feed", "file_name", "pos", "symbol", "name", "algo")


def parse_network_status(archive: Archive) -> DataFrame:
    """The five exact measures of every record of every accepted snapshot."""
    return archive.unordered_records(ACCEPTED).select(
        "feed", "file_name", "scrape_time", "symbol", *MEASURE_COLUMNS)


def stamp_scrape_time(archive: Archive) -> DataFrame:
    """Every record with its snapshot's one UTC capture time from the file name."""
    return archive.unordered_records().select("file_name", "pos", "symbol", "scrape_time")


def _field_rows(archive: Archive, keys: tuple[str, ...]) -> DataFrame:
    """One row per record and present key among ``keys``, with its raw text."""
    maps = archive.record_maps()
    entries = F.filter(
        F.array(*[F.struct(F.lit(k).alias("field"), F.col("record")[k].alias("raw"),
                           F.map_contains_key("record", F.lit(k)).alias("present"))
                  for k in keys]),
        lambda e: e["present"])
    return maps.select("file_name", "pos", F.explode(entries).alias("e")).select(
        "file_name", "pos", F.col("e.field").alias("field"), F.col("e.raw").alias("raw"))


def cast_integer(archive: Archive) -> DataFrame:
    """Integer measures converted exactly, with text that is not a whole number flagged."""
    rows = _field_rows(archive, ("currentBlocks", "networkhashrate"))
    value = (F.when(F.col("field") == "currentBlocks",
                    measure_value(F.col("raw"), MEASURE_BY_KEY["currentBlocks"]))
             .otherwise(measure_value(F.col("raw"), MEASURE_BY_KEY["networkhashrate"]))
             .cast("decimal(38,0)"))
    return rows.select("file_name", "pos", "field", "raw", value.alias("value"),
                       (F.col("raw").isNull() | value.isNotNull()).alias("ok"))


def cast_decimal(archive: Archive) -> DataFrame:
    """Decimal measures converted exactly, with text that would round or overflow flagged."""
    rows = _field_rows(archive, ("difficulty", "reward", "avgHash"))
    v18 = F.when(F.col("field") != "avgHash",
                 measure_value(F.col("raw"), MEASURE_BY_KEY["difficulty"]))
    v8 = F.when(F.col("field") == "avgHash", measure_value(F.col("raw"), MEASURE_BY_KEY["avgHash"]))
    ok = F.col("raw").isNull() | v18.isNotNull() | v8.isNotNull()
    return rows.select("file_name", "pos", "field", "raw", v18.alias("value18"),
                       v8.alias("value8"), ok.alias("ok"))
