"""The four change-capture tables and their column types.

``currency`` and ``currency_historical`` hold the dimension and its versions;
``network_status`` is the sparse change log and ``network_status_latest`` the
last accepted snapshot.  Every table carries ``feed`` first, so that many feeds
share one set of tables and every key is scoped to its feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENCY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("feed", "string"),
    ("symbol", "string"),
    ("name", "string"),
    ("algo", "string"),
    ("db_update_time", "timestamp"),
)

STATUS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("feed", "string"),
    ("scrape_time", "timestamp_ntz"),
    ("symbol", "string"),
    ("current_blocks", "bigint"),
    ("difficulty", "decimal(38,18)"),
    ("reward", "decimal(38,18)"),
    ("hash_rate", "decimal(38,0)"),
    ("avg_hash_rate", "decimal(38,8)"),
    ("db_update_time", "timestamp"),
)

TABLES: dict[str, tuple[tuple[str, str], ...]] = {
    "currency": CURRENCY_COLUMNS,
    "currency_historical": CURRENCY_COLUMNS,
    "network_status": STATUS_COLUMNS,
    "network_status_latest": STATUS_COLUMNS,
}

# Keys each table must keep unique.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "currency": ("feed", "symbol"),
    "currency_historical": ("feed", "symbol", "name", "algo"),
    "network_status": ("feed", "scrape_time", "symbol"),
    "network_status_latest": ("feed", "symbol"),
}

SNAPSHOT_FILES_DDL = "path string, file_name string, landed_at timestamp, payload string"

CURRENCY_NAMES = tuple(c for c, _ in CURRENCY_COLUMNS)
STATUS_NAMES = tuple(c for c, _ in STATUS_COLUMNS)


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """Columns as a Spark DDL string."""
    return ", ".join(f"{c} {t}" for c, t in columns)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order, cast to its types."""
    return df.select(*[df[c].cast(t).alias(c) for c, t in TABLES[table]])


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    return spark.createDataFrame([], ddl(TABLES[table]))
