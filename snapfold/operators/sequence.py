"""Ordering primitives that hold up under skewed groups.

A plain ``row_number()`` or ``lag()`` over ``Window.partitionBy(feed)`` puts a
whole feed in one task; one busy feed may hold a third of all rows.  These
helpers split every group into buckets of bounded size along a column that is
monotone in the sort order, work inside each bucket, and carry what crosses a
bucket boundary through a small per-bucket summary.  Results are exact.

Also here: :func:`join_small`, a join that broadcasts one side only when its
size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows at or below which a side is broadcast; above it the join shuffles.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, cheap_to_count: bool = False) -> DataFrame:
    """Join, broadcasting ``small`` only when its size is proven small.

    A side that is cached, or that the caller marks ``cheap_to_count`` (a
    narrow view of cached or staged data), is counted and broadcast at or
    below ``max_rows``; the payload-bearing joins rely on this so that the
    big side is never shuffled.  Any other side is not counted, which would
    compute it twice: the join is left to adaptive execution, which measures
    the side's actual size at run time and broadcasts it only below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; above that it
    sort-merges, splitting skewed partitions.
    """
    if (cheap_to_count or small.is_cached) and small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def number_within(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                  bucket: Column, out_col: str) -> DataFrame:
    """Number rows 1..n within each partition, in ``order_cols`` order.

    ``bucket`` must be non-decreasing in that order.  Rows are counted per
    (partition, bucket); a running sum over those counts, a table of one row
    per bucket, gives each bucket's offset; ``row_number`` then runs inside a
    bucket only.  No task ever holds more than one bucket of one partition.
    """
    part = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*part, "_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_rn", F.row_number().over(inner))
    out = numbered.join(offsets, [*part, "_bucket"], "inner")
    return (out.withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_offset", "_rn"))


def number_with_rank(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                     bucket: Column, flag: Column, seq_col: str, rank_col: str,
                     total_col: str) -> DataFrame:
    """Number rows 1..n (``seq_col``) and flagged rows 1..m (``rank_col``) in one pass.

    Like :func:`number_within`, with a running count of ``flag`` alongside:
    flagged rows get their rank among flagged rows, others NULL, and every row
    gets ``total_col``, the partition's number of flagged rows (NULL if none).
    """
    part = list(partition_cols)
    b = df.withColumn("_bucket", bucket).withColumn("_f", F.when(flag, 1).otherwise(0))
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                              F.sum("_f").alias("_nf"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    offsets = counts.select(
        *part, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_nf").over(before), F.lit(0)).alias("_offf"),
        F.sum("_nf").over(whole).alias("_total"))
    inner = Window.partitionBy(*part, "_bucket").orderBy(*order_cols)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (b.withColumn("_rn", F.row_number().over(inner))
                .withColumn("_rf", F.sum("_f").over(running)))
    out = numbered.join(offsets, [*part, "_bucket"], "inner")
    return (out.withColumn(seq_col, (F.col("_off") + F.col("_rn")).cast("int"))
            .withColumn(rank_col, F.when(F.col("_f") == 1,
                                         (F.col("_offf") + F.col("_rf")).cast("int")))
            .withColumn(total_col, F.when(F.col("_total") > 0, F.col("_total").cast("int")))
            .drop("_bucket", "_f", "_off", "_offf", "_total", "_rn", "_rf"))


def previous_within(df: DataFrame, keys: Sequence[str], order_col: str, bucket_size: int,
                    value_cols: Sequence[str], out_col: str) -> DataFrame:
    """Attach the previous row's values within ``keys`` by ``order_col``.

    ``order_col`` is an integer, unique within a key.  The result column
    ``out_col`` is a struct of ``value_cols`` plus ``order_col`` of the previous
    row, NULL for the first row of a key.  Groups are cut into buckets of
    ``bucket_size`` order values; the first row of a bucket takes the last row
    of the nearest earlier non-empty bucket, found on a one-row-per-bucket table.
    """
    keys = list(keys)
    fields = [*value_cols, order_col]
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    row = F.struct(*[F.col(c) for c in fields])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    local = b.withColumn("_local_prev", F.lag(row).over(inner))
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(row, F.col(order_col)).alias("_last"))
    carry = last.select(
        *keys, "_bucket",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"))
    out = local.join(carry, [*keys, "_bucket"], "inner")
    return (out.withColumn(out_col, F.coalesce("_local_prev", "_carry"))
            .drop("_bucket", "_local_prev", "_carry"))


def next_within(df: DataFrame, keys: Sequence[str], order_col: str, bucket_size: int,
                value_cols: Sequence[str], out_col: str) -> DataFrame:
    """Attach the next row's values within ``keys``; mirror of :func:`previous_within`."""
    neg = f"_neg_{order_col}"
    flipped = df.withColumn(neg, -F.col(order_col))
    out = previous_within(flipped, keys, neg, bucket_size, [*value_cols, order_col], out_col)
    kept = [F.col(f"{out_col}.{c}").alias(c) for c in [*value_cols, order_col]]
    return (out.withColumn(out_col, F.when(F.col(out_col).isNotNull(), F.struct(*kept)))
            .drop(neg))
