"""Goods received from suppliers: lead times, costs of sales, stock-outs and reorder plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import text_key
from ..operators.joins import bounded_broadcast
from ..operators.keys import prefix_sum_within
from .warehouse import FALLBACK_COST_RATIO

# Days of sales that a reorder plan looks back on.
SALES_WINDOW_DAYS = 90
# Units of a product that are matched to receipts together.
UNITS_PER_SLICE = 256


def _arrivals(purchase_receipts: DataFrame) -> DataFrame:
    """Dated receipts of goods; units sent back to the supplier are left out."""
    return purchase_receipts.where((F.col("quantity") > 0) & F.col("receipt_date").isNotNull())


def supplier_lead_times(
    purchase_receipts: DataFrame, purchase_lines: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Days from purchase order to receipt, over each supplier's deliveries.

    Lines of one purchase order that arrive on the same day are one delivery.
    """
    lines = purchase_lines.select(F.col("line_id").alias("purchase_line_id"), "purchase_order_id")
    deliveries = (
        _arrivals(purchase_receipts)
        .join(lines, "purchase_line_id")
        .select("purchase_order_id", "receipt_date")
        .distinct()
        .join(purchase_orders.select("purchase_order_id", "supplier_id", "order_date"), "purchase_order_id")
        .select("supplier_id", F.datediff("receipt_date", "order_date").alias("days"))
    )
    return deliveries.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def _sliced(units: DataFrame, first: str, count: str) -> DataFrame:
    """One row for each slice of ``UNITS_PER_SLICE`` units that a run of units touches."""
    last = F.col(first) + F.col(count) - 1
    return units.withColumn(
        "slice",
        F.explode(F.sequence(F.floor(F.col(first) / UNITS_PER_SLICE), F.floor(last / UNITS_PER_SLICE))),
    )


def fifo_cost_of_sales(fact_lines: DataFrame, purchase_receipts: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Cost of each sale when the units received first are sold first.

    ``fact_lines`` is the sales fact with its line ids.  The units sold and the units
    received of a product are both numbered from 0, and equal numbers belong together.
    Units sold beyond those received cost the fact's ``unit_cost``.  Sales and receipts
    meet in short slices of these numbers, so a product with most of the sales is
    spread over many tasks.
    """
    sales = fact_lines.where(
        (F.col("quantity") > 0) & F.col("product_id").isNotNull() & F.col("date_id").isNotNull()
    ).select("line_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost", "date_id")
    costed = purchase_lines.where(F.col("product_id").isNotNull() & F.col("unit_cost").isNotNull())
    received = (
        _arrivals(purchase_receipts)
        .join(costed.select(F.col("line_id").alias("purchase_line_id"), "product_id", "unit_cost"), "purchase_line_id")
        .select(
            "product_id", "receipt_date", "receipt_id",
            F.col("quantity").alias("units"), F.col("unit_cost").alias("paid"),
        )
    )
    # Date keys follow the calendar, so they order the sales by day.
    sold = prefix_sum_within(sales, "product_id", ["date_id", "line_id"], "quantity", "sold_before")
    stocked = prefix_sum_within(received, "product_id", ["receipt_date", "receipt_id"], "units", "stocked_before")
    slice_start = F.col("slice") * UNITS_PER_SLICE
    matched = F.least(
        F.col("sold_before") + F.col("quantity"),
        F.col("stocked_before") + F.col("units"),
        slice_start + UNITS_PER_SLICE,
    ) - F.greatest("sold_before", "stocked_before", slice_start)
    right = _sliced(stocked, "stocked_before", "units").select("product_id", "slice", "stocked_before", "units", "paid")
    overlap = (F.col("sold_before") < F.col("stocked_before") + F.col("units")) & (
        F.col("stocked_before") < F.col("sold_before") + F.col("quantity")
    )
    left = _sliced(sold, "sold_before", "quantity").alias("s")
    pairs = left.join(
        right.alias("r"),
        (F.col("s.product_id") == F.col("r.product_id")) & (F.col("s.slice") == F.col("r.slice")) & overlap,
        "left",
    ).select("s.*", "stocked_before", "units", "paid")
    # Two runs may share a slice they do not both reach within: such a match is empty.
    per_sale = (
        pairs.withColumn("matched", F.when(F.col("units").isNotNull(), F.greatest(matched, F.lit(0))).otherwise(0))
        .groupBy("line_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost")
        .agg(
            F.sum("matched").alias("received_units"),
            F.coalesce(F.sum(F.col("matched") * F.col("paid")), F.lit(0)).cast("double").alias("received_cost"),
        )
    )
    missing = F.col("quantity") - F.col("received_units")
    cost = F.col("received_cost") + F.when(missing > 0, missing * F.col("unit_cost")).otherwise(0.0)
    return per_sale.select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "received_units",
        cost.alias("cost"),
        (F.col("quantity") * F.col("unit_price") - cost).alias("margin"),
    )


def units_on_order(
    purchase_orders: DataFrame, purchase_lines: DataFrame, purchase_receipts: DataFrame
) -> DataFrame:
    """Units per product that pending purchase orders still have to bring."""
    pending = purchase_orders.where(text_key(F.col("status")) == "pendiente").select("purchase_order_id")
    arrived = (
        purchase_receipts.where(F.col("purchase_line_id").isNotNull())
        .groupBy(F.col("purchase_line_id").alias("line_id"))
        .agg(F.sum("quantity").alias("arrived"))
    )
    return (
        purchase_lines.where(F.col("product_id").isNotNull())
        .join(pending, "purchase_order_id", "left_semi")
        .join(arrived, "line_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum(F.greatest(F.col("quantity") - F.coalesce("arrived", F.lit(0)), F.lit(0))).alias("on_order_units")
        )
    )


def reorder_plan(
    products: DataFrame, fact_dated: DataFrame, lead_times: DataFrame, on_order: DataFrame, last_day: str = "2025-12-31"
) -> DataFrame:
    """Units of each product to order now, so that stock lasts until the supplier delivers.

    Expected sales over the supplier's mean lead time continue at the pace of the
    ``SALES_WINDOW_DAYS`` days that end on ``last_day``.  The plan is NULL where the
    stock or the lead time is unknown.
    """
    end = F.lit(last_day).cast("date")
    sold = (
        fact_dated.where(F.col("calendar_date").between(F.date_sub(end, SALES_WINDOW_DAYS - 1), end))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    lead = lead_times.select("supplier_id", F.ceil("avg_days").cast("int").alias("lead_days"))
    needed = F.ceil(F.col("sold_units") * F.col("lead_days") / SALES_WINDOW_DAYS)
    short = needed - F.col("stock") - F.col("on_order_units")
    return (
        products.select("product_id", "supplier_id", "stock")
        .join(sold, "product_id", "left")
        .join(on_order, "product_id", "left")
        .join(bounded_broadcast(lead), "supplier_id", "left")
        .select(
            "product_id",
            "supplier_id",
            "stock",
            F.greatest(F.coalesce("sold", F.lit(0)), F.lit(0)).cast("bigint").alias("sold_units"),
            "lead_days",
            F.coalesce("on_order_units", F.lit(0)).cast("bigint").alias("on_order_units"),
        )
        .withColumn("reorder_units", F.when(short > 0, short).when(short <= 0, 0).cast("bigint"))
    )


def cost_as_of_sale(sales: DataFrame, purchase_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Cost and margin of each sale at the latest purchase price known on its day.

    ``sales`` holds line_id, order_id, product_id, quantity, unit_price and order_date.
    Among the prices of one day the one with the highest purchase line counts.  A sale with no
    earlier price costs a fixed share of its own price.

    Prices are looked up once for every product and day with sales.  A product then has no
    more rows than the calendar has days, however often it sells, and its sales are
    joined back by product and day, which spreads them over many tasks.
    """
    known = purchase_lines.where(F.col("product_id").isNotNull() & F.col("unit_cost").isNotNull())
    prices = (
        known.join(purchase_orders.select("purchase_order_id", "order_date"), "purchase_order_id")
        .where(F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.max_by(F.struct(F.col("unit_cost").cast("double").alias("cost"), "order_date"), "line_id").alias("price"))
    )
    so_far = Window.partitionBy("product_id").orderBy("order_date")
    days = (
        sales.where(F.col("product_id").isNotNull())
        .select("product_id", "order_date")
        .distinct()
        .join(prices, ["product_id", "order_date"], "full")
        .withColumn("price", F.last("price", ignorenulls=True).over(so_far))
        .where(F.col("price").isNotNull())
    )
    cost = F.coalesce(F.col("price.cost"), F.col("unit_price") * float(FALLBACK_COST_RATIO))
    return (
        sales.join(days, ["product_id", "order_date"], "left")
        .withColumn("unit_cost", cost)
        .select(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_cost",
            F.col("price.order_date").alias("cost_date"),
            (F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))).alias("margin"),
        )
    )


def stockout_periods(
    sales: DataFrame, purchase_receipts: DataFrame, purchase_lines: DataFrame, closing_day: str = "2025-12-31"
) -> DataFrame:
    """Unbroken periods at whose days' ends a product had no stock, up to ``closing_day``.

    ``sales`` holds product_id, order_date, quantity and order_status; cancelled orders do not
    count.  A product's record starts with its first receipt.  Stock never falls below zero, so
    it is the sum of all movements less the lowest sum so far, where that is negative.

    Movements are summed per product and day first, so a product has at most one row a day.
    """
    end = F.lit(closing_day).cast("date")
    lines = purchase_lines.where(F.col("product_id").isNotNull())
    received = (
        purchase_receipts.where(F.col("receipt_date") <= end)
        .join(lines.select(F.col("line_id").alias("purchase_line_id"), "product_id"), "purchase_line_id")
        .groupBy("product_id", F.col("receipt_date").alias("day"))
        .agg(F.sum("quantity").alias("received"))
    )
    sold = (
        sales.where(F.col("product_id").isNotNull() & (F.col("order_date") <= end))
        .where(F.coalesce(text_key(F.col("order_status")) != "cancelado", F.lit(True)))
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("sold"))
    )
    product = Window.partitionBy("product_id")
    so_far = product.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stock = (
        received.join(sold, ["product_id", "day"], "full")
        .withColumn("opened", F.min(F.when(F.col("received").isNotNull(), F.col("day"))).over(product))
        .where(F.col("day") >= F.col("opened"))
        .withColumn("moved", F.sum(F.coalesce("received", F.lit(0)) - F.coalesce("sold", F.lit(0))).over(so_far))
        .withColumn("stock", F.col("moved") - F.least(F.min("moved").over(so_far), F.lit(0)))
        .withColumn("next_day", F.coalesce(F.lead("day").over(product.orderBy("day")), F.date_add(end, 1)))
        .withColumn("refills", F.sum((F.col("stock") > 0).cast("int")).over(so_far))
    )
    return (
        stock.where(F.col("stock") == 0)
        .groupBy("product_id", "refills")
        .agg(F.min("day").alias("first_day"), F.date_sub(F.max("next_day"), 1).alias("last_day"))
        .select("product_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"))
    )
