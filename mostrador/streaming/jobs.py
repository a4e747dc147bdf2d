"""Structured Streaming jobs that keep warehouse tables current.

All read Parquet file streams (one or more files per micro-batch, in
arrival order) and write through ``foreachBatch`` into tables from
``streaming.tables``, whose per-batch commit records make a replayed batch
change nothing.  Per-key aggregates live in the checkpoint location, so a restart
resumes without loss or double counting.  Lateness is unbounded by design (a line
may arrive long after its order), so nothing that arrived is ever forgotten.  Rows to
be joined or recognised later are therefore kept in stored tables, of which a batch
reads the range of ids that it needs; on a cluster use the RocksDB state store
provider for the aggregates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import text_key
from ..plans.operations import balances
from ..plans.warehouse import FACT_COLUMNS, Warehouse, sales_lines
from ..schemas import TABLES
from ..session import scratch_path
from ..sources.tables import Sources, conform
from .tables import AppendTable, KeyedTable

# How many parts the orders are stored in, for batches of order lines to read singly.
ORDER_SLICES = 200

FACT_SCHEMA = (
    "line_id bigint, date_id bigint, customer_id bigint, product_id bigint, employee_id bigint, "
    "location_id bigint, order_id bigint, quantity int, unit_price double, revenue double, unit_cost double, "
    "margin double, order_status string, delivery_date date, delivery_days int"
)
ARRIVED_ORDERS_SCHEMA = "order_id bigint, order_date date"
ARRIVED_LINES_SCHEMA = "line_id bigint, order_id bigint, revenue decimal(38,2)"
MONTHLY_SCHEMA = "year int, month int, lines bigint, revenue decimal(38,2)"
LATEST_SHIPMENT_SCHEMA = (
    "order_id bigint, shipment_id bigint, ship_date date, delivery_date date, status string, shipments bigint"
)
FOLLOWED_SCHEMA = "order_id bigint, order_date date, cancelled boolean, ship_date date"
BALANCE_SCHEMA = (
    "invoice_id bigint, order_id bigint, invoice_date date, total double, payments bigint, paid double, "
    "balance double, state string"
)


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A Parquet file stream of an operational table, in file arrival order."""
    return conform(
        spark.readStream.schema(TABLES[table].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path),
        table,
    )


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _in_range_of(stored: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The stored rows between the lowest and highest ``column`` of ``rows``.

    Ids mostly arrive in order, so the files of most earlier batches hold none of these
    and are passed over by their statistics.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return stored.where(F.col(column).between(F.lit(low), F.lit(high)))


def _first_seen(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Each line id of ``lines`` once, unless ``stored`` has it already."""
    known = _in_range_of(stored, lines, "line_id").select("line_id")
    return lines.dropDuplicates(["line_id"]).join(known, "line_id", "left_anti")


def stream_fact_sales(
    spark: SparkSession,
    lines_path: str,
    sources_folder: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> AppendTable:
    """Append fact rows for order lines as they stream in, each line id once.

    Lines that came before are recognised by the stored fact itself.  Order attributes and product costs come from the other tables as they
    are, stored once when the stream starts.
    """
    wh = Warehouse(Sources(spark, sources_folder))
    # Stored in slices of the order ids: a batch reads only the slices that its lines
    # refer to, so one late line costs one slice more.
    low, high = wh.sources["sales_orders"].agg(F.min("order_id"), F.max("order_id")).first()
    slice_of = lambda order: F.width_bucket(order, F.lit(low or 0), F.lit((high or 0) + 1), F.lit(ORDER_SLICES))
    sliced = wh.orders.withColumn("slice", slice_of(F.col("order_id")).cast("int"))
    path = scratch_path(spark, "tables", f"order_slices-{uuid.uuid4().hex}")
    sliced.repartitionByRange("slice").write.partitionBy("slice").parquet(path)
    orders = spark.read.schema(sliced.schema).parquet(path)
    costs = wh.cost_lookup()
    table = AppendTable(spark, out, FACT_SCHEMA)
    lines = read_stream(spark, lines_path, "order_lines", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _first_seen(batch, table.read(before=batch_id)).persist()
        wanted = batch.select(slice_of(F.col("order_id")).cast("int")).distinct().collect()
        some = orders.where(F.col("slice").isin([row[0] for row in wanted if row[0] is not None])).drop("slice")
        table.write_batch(sales_lines(batch, some, costs, keep_line_id=True), batch_id)
        batch.unpersist()

    _run(lines.writeStream.foreachBatch(write), checkpoint, available_now)
    return table


def stored_fact(table: AppendTable) -> DataFrame:
    return table.read().select(*FACT_COLUMNS)


def stream_monthly_revenue(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> KeyedTable:
    """Monthly line count and revenue from two streams joined on order id.

    Both sides are kept in stored tables, so a line meets its order whichever arrives
    first: a micro-batch joins its lines to all orders so far, and its orders to the
    lines that came before it.  These newly joined lines are summed per month and added
    to the totals that the batches before it left; only months with new lines are written.
    """
    is_line, nothing = F.col("line_id").isNotNull(), F.lit(None)
    orders = (
        read_stream(spark, orders_path, "sales_orders", files_per_batch)
        .where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "order_date", nothing.cast("bigint").alias("line_id"), nothing.cast("decimal(38,2)").alias("revenue"))
    )
    lines = (
        read_stream(spark, lines_path, "order_lines", files_per_batch)
        .where(F.col("unit_price").isNotNull() & F.col("order_id").isNotNull() & is_line)
        .select(
            "order_id",
            nothing.cast("date").alias("order_date"),
            "line_id",
            (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
        )
    )
    seen_orders = AppendTable(spark, f"{out}/orders", ARRIVED_ORDERS_SCHEMA, snapshot_every=20)
    seen_lines = AppendTable(spark, f"{out}/lines", ARRIVED_LINES_SCHEMA, snapshot_every=20)
    totals = KeyedTable(spark, out, MONTHLY_SCHEMA, ["year", "month"])

    def write(batch: DataFrame, batch_id: int) -> None:
        seen_orders.write_batch(batch.where(~is_line).select("order_id", "order_date"), batch_id)
        arrived = batch.where(is_line).select("line_id", "order_id", "revenue")
        seen_lines.write_batch(_first_seen(arrived, seen_lines.read(before=batch_id)), batch_id)
        all_orders, all_lines = seen_orders.read(before=batch_id + 1), seen_lines.read(before=batch_id + 1)
        now = F.col("_batch") == batch_id
        new_orders, new_lines = all_orders.where(now), all_lines.where(now)
        old_lines = _in_range_of(all_lines.where(~now), new_orders, "order_id")
        joined = (
            new_lines.join(_in_range_of(all_orders, new_lines, "order_id").drop("_batch"), "order_id")
            .unionByName(old_lines.join(new_orders.drop("_batch"), "order_id"))
        )
        delta = joined.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        )
        so_far = totals.current(before=batch_id).withColumnsRenamed({"lines": "old_lines", "revenue": "old_revenue"})
        month_totals = delta.join(so_far, ["year", "month"], "left").select(
            "year",
            "month",
            (F.col("lines") + F.coalesce("old_lines", F.lit(0))).alias("lines"),
            (F.col("revenue") + F.coalesce("old_revenue", F.lit(0))).cast("decimal(38,2)").alias("revenue"),
        )
        totals.write_batch(month_totals, batch_id)

    _run(orders.unionByName(lines).writeStream.foreachBatch(write), checkpoint, available_now)
    return totals


def monthly_revenue(totals: KeyedTable) -> DataFrame:
    return totals.current().select(
        "year", "month", F.col("lines").cast("bigint").alias("lines"), F.col("revenue").cast("double").alias("revenue")
    )


def stream_latest_shipment(
    spark: SparkSession,
    shipments_path: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> KeyedTable:
    """Latest shipment (highest shipment id) and shipment count per order.

    A streaming aggregation in update mode keeps one state row per order;
    each micro-batch upserts the orders it changed.
    """
    ships = read_stream(spark, shipments_path, "shipments", files_per_batch).where(F.col("order_id").isNotNull())
    latest = ships.groupBy("order_id").agg(
        F.max(F.struct("shipment_id", "ship_date", "delivery_date", "status")).alias("s"),
        F.count(F.lit(1)).alias("shipments"),
    )
    table = KeyedTable(spark, out, LATEST_SHIPMENT_SCHEMA, ["order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(
            batch.select(
                "order_id", "s.shipment_id", "s.ship_date", "s.delivery_date", "s.status",
                F.col("shipments").cast("bigint").alias("shipments"),
            ),
            batch_id,
        )

    _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)
    return table


def stream_invoice_balances(
    spark: SparkSession,
    payments_path: str,
    sources_folder: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> KeyedTable:
    """Invoice balances upserted as payments stream in.

    Payments are deduplicated on payment id in streaming state and summed
    per invoice in update mode; each micro-batch recomputes the balance of
    the invoices it touched.  An initial snapshot gives every invoice its
    unpaid row, so invoices that never receive a payment are present.
    """
    invoices = Sources(spark, sources_folder)["invoices"]
    table = KeyedTable(spark, out, BALANCE_SCHEMA, ["invoice_id"])
    if not table.batches():
        none_paid = spark.createDataFrame([], "invoice_id bigint, payments bigint, paid decimal(22,2)")
        table.write_batch(balances(invoices, none_paid), -1)
    paid = (
        read_stream(spark, payments_path, "payments", files_per_batch)
        .dropDuplicates(["payment_id"])
        .where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = invoices.join(batch.select("invoice_id"), "invoice_id", "left_semi")
        table.write_batch(balances(touched, batch), batch_id)

    _run(paid.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)
    return table


def stream_overdue_orders(
    spark: SparkSession,
    orders_path: str,
    shipments_path: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> KeyedTable:
    """Follow every order to its first shipment, while orders and shipments arrive in any order.

    One state row per order holds what is known of it from both streams.  All of it is a
    highest or lowest value, so neither the order of arrival nor a repeated row matters.
    Each micro-batch upserts the orders it touched; ``overdue_orders`` reads the reports.
    """
    nothing = F.lit(None)
    orders = read_stream(spark, orders_path, "sales_orders", files_per_batch).select(
        "order_id", "order_date", (text_key(F.col("status")) == "cancelado").alias("cancelled"), nothing.cast("date").alias("ship_date")
    )
    shipments = read_stream(spark, shipments_path, "shipments", files_per_batch).select(
        "order_id", nothing.cast("date").alias("order_date"), nothing.cast("boolean").alias("cancelled"), "ship_date"
    )
    known = (
        orders.unionByName(shipments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("order_date").alias("order_date"), F.max("cancelled").alias("cancelled"), F.min("ship_date").alias("ship_date"))
    )
    table = KeyedTable(spark, out, FOLLOWED_SCHEMA, ["order_id"])
    _run(known.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint, available_now)
    return table


def overdue_orders(table: KeyedTable, days_allowed: int = 5) -> DataFrame:
    """Orders not shipped within ``days_allowed`` days, as far as both streams have been read.

    The latest order date is the clock: an order is reported once its deadline lies before
    that day.  A shipment that arrives later and was in time withdraws the report.
    """
    rows = table.current().where(F.col("order_date").isNotNull())
    today = rows.agg(F.max("order_date")).first()[0]
    due = F.date_add("order_date", days_allowed)
    return (
        rows.withColumn("due_date", due)
        .where((F.col("due_date") < F.lit(today).cast("date")) & ~F.coalesce("cancelled", F.lit(False)))
        .where(F.col("ship_date").isNull() | (F.col("ship_date") > F.col("due_date")))
        .select("order_id", "order_date", "due_date", "ship_date")
    )
