"""Customer versions kept across warehouse loads.

The history is stored by the month in which versions ended, with the current ones in a
part of their own.  A load rewrites that part and the month of its date; a stop part
way leaves the history as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.monthly import UNDATED, MonthlyTable

ATTRIBUTES = ["name", "email", "phone", "address"]
SCHEMA = (
    "customer_id bigint, name string, email string, phone string, address string, valid_from date, valid_to date"
)


def _table(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, folder, SCHEMA, "valid_to")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version with the dates between which it was valid."""
    return _table(spark, folder).read().withColumn("is_current", F.col("valid_to").isNull())


def merge_customers(spark: SparkSession, folder: str, load: DataFrame, day: str) -> DataFrame:
    """Merge the customers loaded on ``day`` into the history in ``folder``; returns the history.

    ``load`` has one row per customer id.  A customer that is new or differs in any
    attribute gets a version from ``day``; the version it replaces, and those of customers
    absent from the load, end on that day.  Merging a load again changes nothing, and a
    corrected load of the same day takes the place of the first.  Loads must come in date
    order.  An empty load leaves the history as it is.
    """
    table = _table(spark, folder)
    date = F.lit(day).cast("date")
    current = table.read([UNDATED])
    newest = current.agg(F.max("valid_from").cast("string")).first()[0]
    if newest and newest > day:
        raise ValueError(f"the history already holds a load of {newest}, later than {day}")
    if load.isEmpty():
        return customer_history(spark, folder)
    old = current.select("customer_id", F.struct(*ATTRIBUTES).alias("old"), F.col("valid_from").alias("since"))
    new = load.select("customer_id", F.struct(*ATTRIBUTES).alias("new"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))

    def version(attributes: str, start, end):
        return F.struct(F.col(attributes).alias("a"), start.alias("valid_from"), end.alias("valid_to"))

    kept = F.when(
        F.col("new").isNotNull(),
        version("new", F.when(same, F.col("since")).otherwise(date), F.lit(None).cast("date")),
    )
    ended = F.when(F.col("old").isNotNull() & ~same & (F.col("since") < date), version("old", F.col("since"), date))
    merged = (
        old.join(new, "customer_id", "full_outer")
        .select("customer_id", F.explode(F.array_compact(F.array(kept, ended))).alias("v"))
        .select("customer_id", "v.a.*", "v.valid_from", "v.valid_to")
    )
    table.write(merged.unionByName(table.read([day[:7]])))
    return customer_history(spark, folder)
