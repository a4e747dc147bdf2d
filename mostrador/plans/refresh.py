"""Warehouse refresh, CSV export and incremental merge of late shipments.

``refresh_warehouse`` replaces the six stored tables, dimensions before the
fact.  A table whose new contents are empty is left as it is stored (an
empty overwrite would otherwise wipe it).  Rows written are observed during
the write itself, so counting costs no extra pass.

``merge_late_shipments`` folds shipments that arrive after a refresh into a
stored calendar and fact.  Calendar keys are ranks of the observed dates, so
a new date renumbers later keys.  The stored fact therefore keeps order dates,
and readers add the keys; it is stored by order month, and a merge rewrites
only the months with affected orders.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.concurrent import run_together
from ..operators.materialize import materialize
from ..sources.files import read_file
from ..sources.monthly import MonthlyTable, month_of
from ..sources.replaced import publish, stage
from ..sources.tables import Sources
from ..sources.versioned import VersionedTable
from .warehouse import FACT_COLUMNS, WAREHOUSE_SOURCES, Warehouse, number_dates

log = logging.getLogger(__name__)

# Write order: dimensions first, then the fact that refers to them.
WAREHOUSE_TABLES = ["dim_date", "dim_location", "dim_product", "dim_employee", "dim_customer", "fact_sales"]
# Source tables the refresh may run without (they count as empty).
OPTIONAL_SOURCES = ("shipments", "purchase_lines")


def write_table(df: DataFrame, path: str) -> int:
    """Store ``df`` as the new current version of the table at ``path``."""
    return VersionedTable(df.sparkSession, path).write(df)


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``write_table``."""
    return VersionedTable(spark, path).current()


def refresh_warehouse(
    spark: SparkSession, source_folder: str, target_folder: str, built: Warehouse | None = None
) -> DataFrame:
    """Rebuild and replace the warehouse tables; one (table, status, rows) row per table.

    Each table is plain Parquet at ``target_folder/<table>``.  All new tables are
    written first and then put in place, dimensions before the fact; an empty result
    leaves the stored table as it is.  ``built`` may pass a warehouse already built
    over the same unchanged source files."""
    wh = built or Warehouse(Sources(spark, source_folder, optional=OPTIONAL_SOURCES))
    tables = wh.tables()
    root = target_folder.rstrip("/")
    staged = run_together([lambda n=name: stage(tables[n], root, n) for name in WAREHOUSE_TABLES])
    report = []
    for name, new in zip(WAREHOUSE_TABLES, staged):
        if new.rows:
            publish(spark, new, root, name)
        report.append((name, "written" if new.rows else "skipped", new.rows))
    for missing in wh.sources.missing:
        log.warning("source table %s is absent and was treated as empty", missing)
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def refresh_from_files(spark: SparkSession, files: str, target_folder: str, sep: str = ",") -> DataFrame:
    """Rebuild and replace the warehouse tables from one ``<table>.csv`` per source table.

    Returns the stored fact.  Parsing text costs more than reading a stored table, so each
    file is read once and stored.
    """
    read = [
        lambda t=table: materialize(read_file(spark, f"{files.rstrip('/')}/{t}.csv", t, sep), t).df
        for table in WAREHOUSE_SOURCES
    ]
    frames = dict(zip(WAREHOUSE_SOURCES, run_together(read)))
    refresh_warehouse(spark, files, target_folder, built=Warehouse(Sources.from_frames(spark, frames)))
    return spark.read.parquet(f"{target_folder.rstrip('/')}/fact_sales")


# ------------------------------------------------------------------ export


@F.arrow_udf(T.StringType())
def plain_decimal(x: pa.Array) -> pa.Array:
    """The fewest digits that read back to the same double, without exponent and with at
    least one digit after the point; NULL for values that are no number."""
    text = pc.if_else(pc.is_finite(x), x.cast(pa.string()), pa.scalar(None, pa.string()))
    text = pc.if_else(pc.match_substring_regex(text, "[.e]"), text, pc.binary_join_element_wise(text, "0", "."))
    # Only very large and very small values are written with an exponent.
    long = pc.fill_null(pc.match_substring(text, "e"), False)
    plain = [np.format_float_positional(v, trim="0") for v in x.filter(long).to_pylist()]
    return pc.replace_with_mask(text, long, pa.array(plain, pa.string()))


def _field(col: str, dtype: T.DataType, timestamp_dates: set[str]) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, "t").otherwise("f")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
        if col in timestamp_dates:
            text = F.concat(text, F.lit(" 00:00:00"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_decimal(c.cast("double"))
    elif isinstance(dtype, T.StringType):
        text = F.when(
            c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        ).otherwise(c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("")).otherwise(text)


# Date columns exported with a midnight time, as the warehouse stores them.
TIMESTAMP_DATES = {"calendar_date", "delivery_date"}


def export_lines(df: DataFrame) -> DataFrame:
    """One comma-separated text line per row, in the warehouse export format."""
    fields = [_field(f.name, f.dataType, TIMESTAMP_DATES) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def export_warehouse_csv(tables: dict[str, DataFrame], target_folder: str) -> DataFrame:
    """Write each table as headerless text and return its records as (table, line) rows.

    A record with a line break inside a field is one row, though it takes two lines of text.
    """
    spark = next(iter(tables.values())).sparkSession

    def dump(name: str) -> DataFrame:
        version = VersionedTable(spark, f"{target_folder.rstrip('/')}/{name}")
        lines = export_lines(tables[name])
        version.write(lines, fmt="text")
        return lines.select(F.lit(name).alias("table"), "line")

    frames = run_together([lambda n=name: dump(n) for name in WAREHOUSE_TABLES])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ incremental merge

# The stored fact keeps the order date, from which date_id follows on reading, and the
# shipment that its delivery date comes from.
STORED_FACT = (
    "line_id bigint, order_date date, customer_id bigint, product_id bigint, employee_id bigint, "
    "location_id bigint, order_id bigint, quantity int, unit_price double, revenue double, unit_cost double, "
    "margin double, order_status string, shipment_id bigint, delivery_date date, delivery_days int"
)


def monthly_fact(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, f"{folder}/fact_sales", STORED_FACT, "order_date")


def first_shipment(shipments: DataFrame) -> DataFrame:
    """Id and delivery date of each order's shipment with the lowest id."""
    return (
        shipments.where(F.col("order_id").isNotNull() & F.col("shipment_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min_by(F.struct("shipment_id", "delivery_date"), "shipment_id").alias("s"))
        .select("order_id", "s.shipment_id", "s.delivery_date")
    )


def stored_state(wh: Warehouse, folder: str) -> None:
    """Store the calendar and the fact in the form that ``merge_late_shipments`` keeps current."""
    write_table(wh.dim_date, f"{folder}/dim_date")
    # One row per calendar day, so always small enough to broadcast.
    days = F.broadcast(wh.dim_date.select("date_id", F.col("calendar_date").alias("order_date")))
    shipped = first_shipment(wh.sources["shipments"]).select("order_id", "shipment_id")
    fact = wh.fact_sales_with_line.join(days, "date_id", "left").join(shipped, "order_id", "left")
    monthly_fact(wh.sources.spark, folder).write(fact)


def read_merged_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact with the date keys of the stored calendar."""
    calendar = read_table_version(spark, f"{folder}/dim_date")
    days = F.broadcast(calendar.select("date_id", F.col("calendar_date").alias("order_date")))
    return monthly_fact(spark, folder).read().join(days, "order_date", "left").select(FACT_COLUMNS)


def merge_late_shipments(spark: SparkSession, folder: str, late: DataFrame) -> DataFrame:
    """Merge a batch of shipments into the stored calendar and fact; returns the merged fact.

    A late shipment counts for its order if its id is lower than the one in use, or if
    it repeats that id with another delivery date.  Only months with such orders are
    rewritten.  The calendar and the fact do not depend on each other's stored state, so
    a merge that was cut off is completed by merging the batch again, and merging a
    batch twice changes nothing.
    """
    calendar = read_table_version(spark, f"{folder}/dim_date")
    dates = (
        late.select(F.explode(F.array("ship_date", "delivery_date")).alias("calendar_date"))
        .where(F.col("calendar_date").isNotNull())
        .distinct()
    )
    if not dates.join(calendar, "calendar_date", "left_anti").isEmpty():
        all_dates = calendar.select("calendar_date").unionByName(dates).distinct()
        write_table(number_dates(all_dates), f"{folder}/dim_date")

    fact = monthly_fact(spark, folder)
    arrived = first_shipment(late).withColumnsRenamed({"shipment_id": "late_id", "delivery_date": "late_delivery"})
    first = F.col("shipment_id").isNull() | (F.col("late_id") < F.col("shipment_id"))
    corrected = (F.col("late_id") == F.col("shipment_id")) & F.col("late_delivery").isNotNull()
    corrected = corrected & ~F.col("late_delivery").eqNullSafe(F.col("delivery_date"))
    changed = (
        fact.read()
        .join(arrived, "order_id")
        .where(first | corrected)
        .select("order_id", "late_id", "late_delivery", month_of(F.col("order_date")).alias("month"))
        .distinct()
    )
    changed = materialize(changed, "late_orders").df
    months = [row["month"] for row in changed.select("month").distinct().collect()]
    if months:
        late_days = F.coalesce(F.datediff("late_delivery", "order_date"), F.lit(0))
        is_late = F.col("late_id").isNotNull()
        merged = fact.read(months).join(changed.drop("month").distinct(), "order_id", "left")
        fact.write(
            merged.withColumns(
                {
                    "delivery_days": F.when(is_late, late_days).otherwise(F.col("delivery_days")),
                    "delivery_date": F.when(is_late, F.col("late_delivery")).otherwise(F.col("delivery_date")),
                    "shipment_id": F.coalesce("late_id", "shipment_id"),
                }
            )
        )
    return read_merged_fact(spark, folder)


__all__ = [
    "refresh_warehouse",
    "export_warehouse_csv",
    "export_lines",
    "stored_state",
    "merge_late_shipments",
]
