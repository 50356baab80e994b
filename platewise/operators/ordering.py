"""Numbering and running totals per group that do not put a whole group into one task.

A plain ``row_number().over(Window.partitionBy(user))`` sorts each user's rows in one task; one
shared account can own a large share of all rows, so that task would hold it all. Here rows are
cut into bounded blocks of the order key: each block is numbered (or summed) on its own, block
sizes are aggregated into a small table whose prefix sums give each block's offset, and the
offset is joined back. Windows then only ever see one block, and the offset table has one row
per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.storage import fresh_dir

DEFAULT_BLOCK = 100_000


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str,
    descending: bool = False,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col`` = 1..n per group in order of ``order_col`` (an integer that is unique
    within its group, such as an arrival sequence). ``descending`` numbers the largest first.

    Blocks are ranges of the order value, so a block never holds more than ``block_size`` rows
    of a group whatever the skew between groups."""
    blk = F.floor(F.col(order_col) / F.lit(block_size)).alias("_blk")
    with_blk = df.withColumn("_blk", blk)
    counts = with_blk.groupBy(*group_cols, "_blk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols,
        "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_total"),
    )
    local = F.row_number().over(Window.partitionBy(*group_cols, "_blk").orderBy(order_col))
    numbered = with_blk.withColumn("_local", local).join(offsets, [*group_cols, "_blk"])
    ascending_no = F.col("_off") + F.col("_local")
    value = (F.col("_total") - ascending_no + 1) if descending else ascending_no
    return numbered.withColumn(out_col, value.cast("bigint")).drop("_blk", "_local", "_off", "_total")


def range_blocks(df: DataFrame, order_cols: list[str], out_col: str) -> DataFrame:
    """The rows with the number of their block, ``out_col``, where blocks are ranges of the whole
    table in the order of ``order_cols``.

    Spark draws the borders from the rows themselves, so blocks are about equally large, however many
    rows one group has in a short time. They are written once: borders drawn again after a lost
    executor could differ from those that block sums were made with."""
    path = fresh_dir(df.sparkSession, "range-blocks")
    df.repartitionByRange(*order_cols).withColumn(out_col, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    block: Column,
    order_cols: list[str],
    value_col: str,
    number_col: str,
    total_col: str,
) -> DataFrame:
    """Add a 1-based entry number and the running sum of ``value_col`` per group in the order
    of ``order_cols``. ``block`` must be non-decreasing in that order within a group (such as
    the number that `range_blocks` gives), so each block is processed alone and only
    per-block counts and sums cross blocks."""
    with_blk = df.withColumn("_blk", block)
    sums = with_blk.groupBy(*group_cols, "_blk").agg(F.count("*").alias("_n"), F.sum(value_col).alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *group_cols,
        "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_off_s"),
    )
    w = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_blk.withColumn("_local_n", F.row_number().over(w)).withColumn(
        "_local_s", F.sum(value_col).over(upto)
    )
    joined = local.join(offsets, [*group_cols, "_blk"])
    return (
        joined.withColumn(number_col, (F.col("_off_n") + F.col("_local_n")).cast("bigint"))
        .withColumn(total_col, F.col("_off_s") + F.col("_local_s"))
        .drop("_blk", "_local_n", "_local_s", "_off_n", "_off_s")
    )
