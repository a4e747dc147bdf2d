"""Shared pieces of the corpus operators: word patterns, readers, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def uniform(*cols: Column) -> Column:
    """A repeatable number in (0, 1) drawn from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + F.lit(0.5)) / F.lit(float(2**52))


def running_total(
    df: DataFrame, group: list[str], position: str, ties: list[str], weight: str, out: str, slices: int
) -> DataFrame:
    """Add ``out``: the total ``weight`` of the rows ahead of each row in its group.

    Rows are ordered by ``position``, a number in [0, 1), then by ``ties``.  Each
    group is cut into ``slices`` equal intervals of ``position``.  Totals of whole
    intervals are summed in a table with one row per group and interval, and only
    the rows of one interval are ordered together, so a group that holds most
    rows is still spread over many tasks.  ``df`` is read twice: store it first.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(position) * slices))
    keys = [*group, "_slice"]
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys)
        .agg(F.sum(weight).alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    ahead = Window.partitionBy(*keys).orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_ahead", F.coalesce(F.sum(weight).over(ahead), F.lit(0)))
        .join(starts, keys)
        .withColumn(out, F.col("_start") + F.col("_ahead"))
        .drop("_slice", "_start", "_ahead")
    )


def portions(batches: Iterator[pa.RecordBatch], size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, with about ``size`` bytes of ``text`` at a time; longer texts stay whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def slices_for(rows: int, rows_per_slice: int = 2_000) -> int:
    """How many intervals keep about ``rows_per_slice`` rows of a uniform position in each."""
    return max(1, -(-rows // rows_per_slice))
