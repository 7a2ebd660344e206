"""Creating, cloning and dropping the four tables in the session catalog.

Tables are Parquet data-source tables at a given location.  Creating a table
that already exists keeps it and its rows; a clone copies a table's columns
(``CREATE TABLE ... LIKE``) under another name, for trial loads that must not
touch the real tables, and is dropped by name afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.schemas import TABLES, ddl


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the four tables if absent; returns their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for name, cols in TABLES.items():
        qualified = f"{database}.{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl(cols)}) USING parquet "
                  f"LOCATION '{location}/{name}'")
        names.append(qualified)
    return names


def clone_table(spark: SparkSession, source: str, target: str) -> None:
    """Create ``target`` with ``source``'s columns, if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} LIKE {source} USING parquet")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each table: name, position from 1, column and type."""
    rows = []
    for qualified in names:
        table = qualified.split(".")[-1]
        for pos, field in enumerate(spark.table(qualified).schema.fields, 1):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def create_empty_table(spark: SparkSession, table: str, qualified: str, location: str) -> None:
    """Create an empty table with the columns of one of the four; fails if the name is taken."""
    spark.sql(f"CREATE TABLE {qualified} ({ddl(TABLES[table])}) USING parquet LOCATION '{location}'")
