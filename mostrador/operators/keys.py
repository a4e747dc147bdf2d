"""Ordered numbering and ranking without funnelling all rows through one task.

A global ``row_number()`` or ``rank()`` window moves every row into a
single partition, and ``monotonically_increasing_id`` is neither dense nor
stable.  The operators here range-partition the rows on the ordering
columns, compute running sums inside
each range with a window partitioned by the range, and add the totals of the
earlier ranges from a table holding one row per range.  The range
assignment is written once to the shared checkpoint folder, so a lost
executor recomputes exactly the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .joins import broadcast_if_small
from .materialize import materialize


def _columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def exclusive_prefix_sum(
    df: DataFrame,
    order_by: list[str | Column],
    weight: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each
    row in ``order_by`` order (rows must be unique in that order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _columns(order_by)
    ranged = materialize(
        df.withColumn("_weight", weight)
        .repartitionByRange(max(1, partitions), *cols)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    ).df
    # One row per range: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            "_range",
            F.coalesce(
                F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
        )
    )
    before = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_before", F.coalesce(F.sum("_weight").over(before), F.lit(0)))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + F.col("_before"))
        .drop("_range", "_weight", "_before", "_offset")
    )


def prefix_sum_within(df: DataFrame, group: str, order_by: list[str | Column], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before each row in its group.

    Rows must be unique in ``order_by`` within their group.  One running sum covers all
    groups and each group's first value is taken off it, so a large group is spread over
    several tasks.
    """
    running = exclusive_prefix_sum(df, [group, *_columns(order_by)], F.col(weight).cast("bigint"), "_running")
    starts = materialize(running.groupBy(group).agg(F.min("_running").alias("_start")), "group_starts")
    return (
        running.join(broadcast_if_small(starts.df, starts.rows), group)
        .withColumn(out, F.col("_running") - F.col("_start"))
        .drop("_running", "_start")
    )


def dense_keys(
    df: DataFrame,
    order_by: list[str | Column],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    The ordering must be unique per row.  The numbering does not depend on
    how the input is partitioned or read.  The rows are shuffled once, into sorted
    ranges that are stored; what follows reads them as they lie.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _columns(order_by)
    # The built-in id counts the rows of each sorted range from 0, above the range's number.
    ranged = materialize(
        df.repartitionByRange(max(1, partitions), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_place", F.monotonically_increasing_id()),
        "ranges",
    ).df.withColumn("_range", F.shiftright("_place", 33))
    # One row per range: bounded by the partition count, so broadcasting it is safe.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(key, (F.col("_offset") + place + F.lit(start)).cast("bigint"))
        .drop("_range", "_place", "_offset")
    )


def rows_before(df: DataFrame, value: str, ascending: bool = True, out: str = "rows_before") -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly smaller value
    (strictly larger when ``ascending`` is False); NULL values get NULL.

    Rows are first counted per distinct value with a map-side combine, so a
    value held by a large share of the rows is one row of the ranking, and
    the prefix sums run over distinct values only.
    """
    counts = materialize(
        df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n")), "value_counts"
    )
    order = F.col(value).asc() if ascending else F.col(value).desc()
    ranked = exclusive_prefix_sum(counts.df, [order], F.col("_n"), out).drop("_n")
    return df.join(ranked, value, "left")
