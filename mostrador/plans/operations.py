"""Billing, fulfilment and purchasing reports over the operational tables.

These read the source tables directly (not the star schema).  Repeated rows
that the sources allow (order lines and payments copied under the same id)
are removed on a key that shares the partitioning of the following
aggregation, so one shuffle serves both steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import text_key
from ..operators.joins import tasks_for
from ..operators.materialize import materialize

# Order states whose orders should carry an invoice and a shipment.
DOCUMENTED_STATES = ["confirmado", "en transito", "entregado"]
# (order state, shipment state) pairs that agree with each other.
CONSISTENT_SHIPMENT_STATES = [
    ("entregado", "entregado"),
    ("en transito", "en transito"),
    ("confirmado", "pendiente"),
    ("pendiente", "pendiente"),
    ("cancelado", "devuelto"),
]
# Age buckets of receivables: (label, lowest age in days).
AGING_BUCKETS = [("0-30", 0), ("31-60", 31), ("61-90", 61), ("91+", 91)]

CENT = 0.01


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact copies removed, partitioned by order id."""
    return order_lines.repartition(tasks_for(order_lines), "order_id").distinct()


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments once per payment id (copies are exact), partitioned by invoice id."""
    return payments.repartition(tasks_for(payments), "invoice_id").distinct()


def invoice_reconciliation(invoices: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Invoiced orders whose invoices disagree with their lines or repeat."""
    inv = invoices.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.when(F.count("total") == F.count(F.lit(1)), F.sum("total")).alias("invoiced"),
    )
    lines = (
        distinct_lines(order_lines)
        .where(F.col("unit_price").isNotNull() & F.col("order_id").isNotNull())
        .join(inv.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_total"))
    )
    joined = inv.join(lines, "order_id", "left").withColumn(
        "lines_total", F.coalesce("lines_total", F.lit(0).cast("decimal(25,2)"))
    )
    diff = F.col("invoiced") - F.col("lines_total")
    return joined.where(
        (F.col("invoices") > 1) | F.col("invoiced").isNull() | (F.abs(diff) >= F.lit(CENT))
    ).select(
        "order_id",
        "invoices",
        F.col("invoiced").cast("double").alias("invoiced"),
        F.col("lines_total").cast("double").alias("lines_total"),
        diff.cast("double").alias("difference"),
    )


def invoice_payment_totals(payments: DataFrame) -> DataFrame:
    return (
        distinct_payments(payments)
        .where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    )


def balances(invoices: DataFrame, paid: DataFrame) -> DataFrame:
    """Invoice rows with their payment count, amount paid, balance and state.

    ``paid`` holds one row per invoice id: payments and paid (decimal).
    """
    j = invoices.join(paid, "invoice_id", "left")
    paid_amount = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(22,2)"))
    state = (
        F.when(F.col("total").isNull(), F.lit(None).cast("string"))
        .when(F.coalesce("payments", F.lit(0)) == 0, "unpaid")
        .when(paid_amount == F.col("total"), "paid")
        .when(paid_amount < F.col("total"), "partial")
        .otherwise("overpaid")
    )
    return j.select(
        "invoice_id",
        "order_id",
        "invoice_date",
        F.col("total").cast("double").alias("total"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        paid_amount.cast("double").alias("paid"),
        (F.col("total") - paid_amount).cast("double").alias("balance"),
        state.alias("state"),
    )


def invoice_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount paid, balance and payment state of every invoice."""
    return balances(invoices, invoice_payment_totals(payments))


def receivables_aging(invoices: DataFrame, payments: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Outstanding balances as of a date, grouped by invoice age."""
    day = F.lit(as_of).cast("date")
    paid = (
        distinct_payments(payments)
        .where(F.col("invoice_id").isNotNull() & (F.col("payment_date") <= day))
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("paid"))
    )
    open_items = (
        invoices.where((F.col("invoice_date") <= day) & F.col("total").isNotNull())
        .join(paid, "invoice_id", "left")
        .withColumn("outstanding", F.col("total") - F.coalesce("paid", F.lit(0)))
        .where(F.col("outstanding") >= F.lit(CENT))
        .withColumn("age", F.datediff(day, F.col("invoice_date")))
    )
    bucket = F.when(F.col("age") >= AGING_BUCKETS[-1][1], AGING_BUCKETS[-1][0])
    for label, low in reversed(AGING_BUCKETS[:-1]):
        bucket = bucket.when(F.col("age") >= low, label)
    bucket = bucket.otherwise(AGING_BUCKETS[0][0])
    return open_items.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("outstanding").cast("double").alias("outstanding")
    )


def customer_statements(invoices: DataFrame, payments: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Monthly account statement per customer: opening balance, movements, closing balance.

    Movements of invoices whose order is missing or has no customer belong to the
    account with a NULL customer id.  They are summed per account and month first, so
    the running balance covers one row per month however busy the account is.
    """
    tasks = tasks_for(invoices)
    accounts = sales_orders.select("order_id", "customer_id").repartition(tasks, "order_id")
    owner = invoices.repartition(tasks, "order_id").join(accounts, "order_id", "left")
    none = F.lit(0).cast("decimal(22,2)")
    invoiced = owner.where(F.col("total").isNotNull()).select(
        "customer_id", F.col("invoice_date").alias("day"), F.col("total").alias("invoiced"), none.alias("paid")
    )
    paid = (
        distinct_payments(payments)
        .join(owner.select("invoice_id", "customer_id"), "invoice_id")
        .select("customer_id", F.col("payment_date").alias("day"), none.alias("invoiced"), F.col("amount").alias("paid"))
    )
    monthly = (
        invoiced.unionByName(paid)
        .groupBy("customer_id", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid"))
    )
    change = F.col("invoiced") - F.col("paid")
    so_far = Window.partitionBy("customer_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(change).over(so_far)
    return monthly.select("*", closing.alias("closing")).select(
        "customer_id",
        "year",
        "month",
        (F.col("closing") - change).cast("double").alias("opening_balance"),
        F.col("invoiced").cast("double").alias("invoiced"),
        F.col("paid").cast("double").alias("paid"),
        F.col("closing").cast("double").alias("closing_balance"),
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per month and normalised method."""
    return (
        payments.dropDuplicates(["payment_id"])
        .groupBy(
            F.year("payment_date").alias("year"),
            F.month("payment_date").alias("month"),
            text_key(F.col("method")).alias("method"),
        )
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("amount"))
    )


def orders_missing_documents(sales_orders: DataFrame, invoices: DataFrame, shipments: DataFrame) -> DataFrame:
    """Confirmed, shipped or delivered orders lacking an invoice or a shipment."""
    invoiced = invoices.select("order_id").distinct().withColumn("has_invoice", F.lit(True))
    shipped = (
        shipments.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("has_shipment", F.lit(True))
    )
    considered = sales_orders.where(text_key(F.col("status")).isin(DOCUMENTED_STATES))
    return (
        considered.join(invoiced, "order_id", "left")
        .join(shipped, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "status",
            F.coalesce("has_invoice", F.lit(False)).alias("has_invoice"),
            F.coalesce("has_shipment", F.lit(False)).alias("has_shipment"),
        )
        .where(~(F.col("has_invoice") & F.col("has_shipment")))
    )


def shipment_issues(shipments: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Shipments contradicting their order's status or with inconsistent dates."""
    orders = sales_orders.select(
        "order_id", F.col("order_date"), text_key(F.col("status")).alias("order_key")
    )
    s = shipments.join(orders, "order_id", "left").withColumn("ship_key", text_key(F.col("status")))
    pair = F.concat_ws("|", "order_key", "ship_key")
    allowed = [f"{a}|{b}" for a, b in CONSISTENT_SHIPMENT_STATES]
    rules = [
        ("delivered_without_date", (F.col("ship_key") == "entregado") & F.col("delivery_date").isNull()),
        ("delivery_before_ship", F.col("delivery_date") < F.col("ship_date")),
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("status_mismatch", F.col("order_key").isNotNull() & ~pair.isin(allowed)),
    ]
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    )
    return (
        s.select("shipment_id", "order_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def shipping_lead_times(shipments: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Dispatch and transit days per order month, over every shipment."""
    dated = sales_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    s = shipments.join(dated, "order_id").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.datediff("ship_date", "order_date").alias("dispatch"),
        F.datediff("delivery_date", "ship_date").alias("transit"),
    )
    return s.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("dispatch").alias("avg_dispatch_days"),
        F.max("dispatch").alias("max_dispatch_days"),
        F.avg("transit").alias("avg_transit_days"),
        F.max("transit").alias("max_transit_days"),
    )


def _purchased(purchase_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    po = purchase_orders.select(
        "purchase_order_id", "supplier_id", "order_date", text_key(F.col("status")).alias("po_state")
    )
    return purchase_lines.join(po, "purchase_order_id")


def purchase_spend_by_supplier(purchase_orders: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Purchase orders, lines, units and spend per supplier and year, cancelled excluded."""
    live = _purchased(purchase_lines, purchase_orders).where(
        F.col("po_state").isNull() | (F.col("po_state") != "cancelado")
    )
    return live.groupBy("supplier_id", F.year("order_date").alias("year")).agg(
        F.count_distinct("purchase_order_id").alias("purchase_orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_cost")).cast("double").alias("spend"),
        F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"),
    )


def purchase_cost_trend(purchase_orders: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Plain and quantity-weighted mean purchase cost per product and month."""
    costed = purchase_lines.where(F.col("product_id").isNotNull() & F.col("unit_cost").isNotNull())
    return (
        _purchased(costed, purchase_orders)
        .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            # Decimal division would cut the mean after a few places.
            (F.sum("unit_cost").cast("double") / F.count(F.lit(1))).alias("avg_unit_cost"),
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("_spend"),
        )
        .withColumn(
            "weighted_unit_cost",
            F.col("_spend").cast("double") / F.nullif(F.col("units"), F.lit(0)),
        )
        .drop("_spend")
    )


def stock_flow(
    products: DataFrame,
    purchase_orders: DataFrame,
    purchase_lines: DataFrame,
    order_lines: DataFrame,
    sales_orders: DataFrame,
) -> DataFrame:
    """Units received and sold per product beside the recorded stock."""
    received = (
        _purchased(purchase_lines, purchase_orders)
        .where(F.col("po_state") == "recibido")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("received_units"))
    )
    live_orders = sales_orders.select("order_id", text_key(F.col("status")).alias("state")).where(
        F.col("state").isNull() | (F.col("state") != "cancelado")
    )
    sold = (
        distinct_lines(order_lines)
        .join(live_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold_units"))
    )
    r = F.coalesce("received_units", F.lit(0)).cast("bigint")
    s = F.coalesce("sold_units", F.lit(0)).cast("bigint")
    return (
        products.select("product_id", "stock")
        .join(received, "product_id", "left")
        .join(sold, "product_id", "left")
        .select("product_id", "stock", r.alias("received_units"), s.alias("sold_units"), (r - s).alias("net_units"))
    )


def order_status_mix(sales_orders: DataFrame) -> DataFrame:
    """Orders per month and normalised status, with the raw spellings counted."""
    return (
        sales_orders.where(F.col("order_date").isNotNull())
        .groupBy(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            text_key(F.col("status")).alias("status"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("status").alias("variants"))
    )


def cancellation_rate_by_product(order_lines: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Share of the orders containing each product that were cancelled."""
    orders = sales_orders.select(
        "order_id", (F.coalesce(text_key(F.col("status")), F.lit("")) == "cancelado").alias("cancelled")
    )
    pairs = (
        order_lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(orders, "order_id")
    )
    return (
        pairs.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("cancelled").alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("orders"))
    )


def unallocated_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payments that name no invoice, each with the open invoice it most likely settles.

    A payment fits an open invoice of exactly its amount that is not younger.  The pair with the
    fewest days between them is matched first (ties: lower payment, then lower invoice), then
    the next among the rest.  That is the same as giving each payment, in order of time, the
    last invoice of its amount that is still open: the invoices of one amount form a stack.

    The height of each stack follows from the counts per day, so it is computed over one row
    for each amount and day.  An invoice is then matched by the payment that takes the stack
    back to the height below it.  At one height there are at most two rows a day, so an amount
    on which many invoices are open is spread over many tasks.
    """
    cents = lambda amount: F.round(amount * 100).cast("bigint")
    tasks = tasks_for(payments)
    # Those that name no invoice are dealt by their own id, since they may be many.
    nameless = payments.where(F.col("invoice_id").isNull()).repartition(tasks, "payment_id").distinct()
    known = invoices.select("invoice_id").repartition(tasks, "invoice_id")
    unknown = distinct_payments(payments).where(F.col("invoice_id").isNotNull()).join(known, "invoice_id", "left_anti")
    stray = materialize(
        nameless.unionByName(unknown).select("payment_id", "payment_date", "amount", cents(F.col("amount")).alias("cents")),
        "stray_payments",
    ).df
    open_invoices = materialize(
        invoice_balances(invoices, payments).where(F.col("balance") > 0).select("invoice_id", "invoice_date", "balance"),
        "open_invoices",
    ).df
    nothing = F.lit(None).cast("bigint")
    events = open_invoices.select(
        cents(F.col("balance")).alias("cents"), F.col("invoice_date").alias("day"), "invoice_id", nothing.alias("payment_id")
    ).unionByName(stray.select("cents", F.col("payment_date").alias("day"), nothing.alias("invoice_id"), "payment_id"))
    dealt = tasks_for(events)
    days = Window.partitionBy("cents").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    heights = (
        events.groupBy("cents", "day")
        .agg(F.count("invoice_id").alias("opened"), F.count("payment_id").alias("paid"))
        .withColumn("change", F.col("opened") - F.col("paid"))
        .repartition(dealt, "cents")
        .withColumn("total", F.sum("change").over(days))
        .withColumn("height", F.col("total") - F.least(F.min("total").over(days), F.lit(0)))
        .select("cents", "day", "opened", F.coalesce(F.lag("height").over(Window.partitionBy("cents").orderBy("day")), F.lit(0)).alias("before"))
    )
    # Of one day's invoices the lowest id lies on top, and the lowest payment takes it.
    is_invoice = F.col("invoice_id").isNotNull()
    in_day = Window.partitionBy("cents", "day", is_invoice).orderBy(F.desc("invoice_id"), "payment_id")
    place = F.row_number().over(in_day)
    placed = events.repartition(dealt, "cents", "day").withColumn("place", place)
    levelled = placed.join(heights, ["cents", "day"]).withColumn(
        "level", F.col("before") + F.when(is_invoice, F.col("place")).otherwise(F.col("opened") - F.col("place") + 1)
    )
    level = Window.partitionBy("cents", "level").orderBy("day", F.desc(is_invoice))
    settled = (
        levelled.where(F.col("level") > 0)
        .repartition(dealt, "cents", "level")
        .withColumns({"settles": F.lag("invoice_id").over(level), "invoice_day": F.lag("day").over(level)})
        .where(F.col("payment_id").isNotNull())
        .select("payment_id", F.col("settles").alias("invoice_id"), F.datediff("day", "invoice_day").alias("days"))
    )
    return stray.join(settled, "payment_id", "left").select(
        "payment_id", "payment_date", F.col("amount").cast("double").alias("amount"), "invoice_id", "days"
    )


# What happens to an order, in the order in which events of one day are listed.
ORDER_EVENTS = ["ordered", "invoiced", "shipped", "delivered", "paid"]


def order_process_paths(
    sales_orders: DataFrame, invoices: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    """The sequences of events that orders go through, with their number and mean duration.

    Payments reach their order through the invoice.  All events are gathered by order, which
    holds a handful of them, and orders are then counted by path.
    """
    dated = sales_orders.where(F.col("order_date").isNotNull())
    tasks = tasks_for(sales_orders)

    def events(df: DataFrame, date: str, kind: str) -> DataFrame:
        return df.where(F.col(date).isNotNull()).select(
            "order_id", F.struct(F.col(date).alias("day"), F.lit(ORDER_EVENTS.index(kind)).alias("kind")).alias("event")
        )

    paid = distinct_payments(payments).join(invoices.select("invoice_id", "order_id"), "invoice_id")
    happened = (
        events(invoices, "invoice_date", "invoiced")
        .unionByName(events(shipments, "ship_date", "shipped"))
        .unionByName(events(shipments, "delivery_date", "delivered"))
        .unionByName(events(paid, "payment_date", "paid"))
        .where(F.col("order_id").isNotNull())
        .repartition(tasks, "order_id")
        .join(dated.select("order_id").repartition(tasks, "order_id"), "order_id", "left_semi")
        .unionByName(events(dated, "order_date", "ordered"))
    )
    orders = happened.groupBy("order_id").agg(F.sort_array(F.collect_list("event")).alias("events"))
    names = F.array(*map(F.lit, ORDER_EVENTS))
    first, last = F.col("events")[0]["day"], F.element_at("events", -1)["day"]
    paths = orders.select(
        F.transform("events", lambda e: F.get(names, e["kind"])).alias("path"), F.datediff(last, first).alias("days")
    )
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"))
    # One row per path, so far fewer than orders.
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy())
    return counted.select("path", "orders", share.alias("share"), "avg_days")
