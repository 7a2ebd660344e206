"""Reading the tables of a corpus, and groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Each run of rows with the same number in ``key``, from rows sorted by it.

    Only one run and one batch are held at a time.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        table = pa.Table.from_batches([batch])
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for first, last in zip([0, *cuts.tolist()], cuts.tolist()):
            yield pa.concat_tables([*held, table.slice(first, last - first)])
            held = []
        held.append(table.slice(int(cuts[-1]) if len(cuts) else 0))
    if held:
        yield pa.concat_tables(held)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by the numbers in ``key``, cut only between different numbers.

    As :func:`runs`, but with many short runs in one table.
    """
    held: list[pa.Table] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        table, last = pa.Table.from_batches([batch]), int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1][key][-1].as_py() != keys[-1]:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held, table = [], table.slice(last)
        held.append(table)
    if held:
        yield pa.concat_tables(held)
