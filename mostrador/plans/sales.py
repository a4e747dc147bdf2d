"""Sales analytics over the star schema.

Each function takes the warehouse tables it needs and returns one
DataFrame.  Money is summed as double at the fact's grain; counts are
``bigint``.  Aggregations are declared once and Catalyst adds the map-side
partial aggregate, so even a customer or product holding a large share of
the rows is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.materialize import materialize
from ..operators.keys import exclusive_prefix_sum, rows_before


def monthly_sales_trend(fact_dated: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order date, oldest month first."""
    return (
        fact_dated.groupBy("year", "month")
        .agg(F.sum("revenue").alias("total_sales"))
        .orderBy("year", "month")
    )


def top_products_by_margin(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest mean line margin.

    Products sharing a name form one group; the top-k is the feature here.
    """
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (
        fact.join(names, "product_id")
        .groupBy("product_name")
        .agg(F.avg("margin").alias("avg_margin"))
        .where(F.col("avg_margin").isNotNull())
        .orderBy(F.desc("avg_margin"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def _trend(fact_dated: DataFrame, key: str) -> DataFrame:
    return fact_dated.groupBy("year", "month", key).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def sales_trend_by_customer(fact_dated: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per customer id (NULL is its own group)."""
    return _trend(fact_dated, "customer_id")


def sales_trend_by_employee(fact_dated: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per employee id (NULL is its own group)."""
    return _trend(fact_dated, "employee_id")


def sales_trend_by_product(fact_dated: DataFrame) -> DataFrame:
    """Monthly units, revenue and line count per product id."""
    return fact_dated.groupBy("year", "month", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_profitability(fact: DataFrame) -> DataFrame:
    """Units, revenue, cost, margin and margin ratio per product over all sales."""
    return (
        fact.groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
            F.sum("margin").alias("margin"),
        )
        .withColumn("margin_ratio", F.col("margin") / F.nullif(F.col("revenue"), F.lit(0.0)))
    )


def delivery_performance(fact_dated: DataFrame) -> DataFrame:
    """Min, mean and max delivery days per order month, each delivered order once."""
    per_order = (
        fact_dated.where(F.col("delivery_date").isNotNull())
        .select("year", "month", "order_id", "delivery_days")
        .distinct()
    )
    return per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("delivery_days").alias("min_days"),
        F.avg("delivery_days").alias("avg_days"),
        F.max("delivery_days").alias("max_days"),
    )


def fulfilment_rate(fact_dated: DataFrame) -> DataFrame:
    """Share of each order month's sold orders that have a delivery date."""
    per_order = fact_dated.groupBy("year", "month", "order_id").agg(
        F.max(F.col("delivery_date").isNotNull().cast("int")).alias("delivered")
    )
    return (
        per_order.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("delivered").cast("bigint").alias("delivered"))
        .withColumn("rate", F.col("delivered") / F.col("orders"))
    )


def _with_product(fact: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return fact.join(bounded_broadcast(products.select("product_id", *cols)), "product_id")


def category_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, units, revenue and margin per (category id, category name)."""
    return (
        _with_product(fact, products, "category_id", "category_name")
        .groupBy("category_id", "category_name")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
        )
    )


def supplier_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, units, revenue and margin per (supplier id, supplier name)."""
    return (
        _with_product(fact, products, "supplier_id", "supplier_name")
        .groupBy("supplier_id", "supplier_name")
        .agg(
            F.count_distinct("product_id").alias("products_sold"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
        )
    )


def customer_patterns(fact: DataFrame) -> DataFrame:
    """Orders, units, spend and mean order value per customer id."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("spend"),
        )
        .withColumn("avg_order_value", F.col("spend") / F.col("orders"))
        .select("customer_id", "orders", "units", "spend", "avg_order_value")
    )


def customer_loyalty(fact_dated: DataFrame) -> DataFrame:
    """First and last order, repeat flag and mean days between orders per customer."""
    return (
        fact_dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("calendar_date").alias("first_order"),
            F.max("calendar_date").alias("last_order"),
            F.count_distinct("order_id").alias("orders"),
        )
        .withColumn("is_repeat", F.col("orders") > 1)
        .withColumn(
            "avg_days_between",
            F.when(
                F.col("orders") > 1,
                F.datediff("last_order", "first_order") / (F.col("orders") - 1),
            ).cast("double"),
        )
    )


def employee_performance(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders, revenue, margin and revenue per order for every employee."""
    per_employee = (
        fact.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
            F.lit(True).alias("_sold"),
        )
    )
    sold = F.col("_sold").isNotNull()
    return employees.select("employee_id", "name", "job_title").join(
        per_employee, "employee_id", "left"
    ).select(
        "employee_id",
        "name",
        "job_title",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.when(sold, F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"),
        F.when(sold, F.col("margin")).otherwise(F.lit(0.0)).alias("margin"),
        (F.col("revenue") / F.nullif(F.coalesce("orders", F.lit(0)), F.lit(0))).alias("revenue_per_order"),
    )


# Grains of the seasonal report and the calendar attribute behind each.
SEASONAL_GRAINS = [
    ("semester", "semester"),
    ("quarter", "quarter"),
    ("month", "month"),
    ("iso_week", "iso_week"),
    ("weekday", "weekday_name"),
    ("weekend", "is_weekend"),
]


def seasonal_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and lines by semester, quarter, month, ISO week, weekday and
    weekend flag, all years pooled.

    The fact is first reduced to one row per date key, so the six groupings
    run over at most one row per calendar day.
    """
    per_day = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .join(bounded_broadcast(calendar), "date_id")
    )
    buckets = F.explode(
        F.array(
            *[
                F.struct(F.lit(grain).alias("grain"), F.col(attr).cast("string").alias("bucket"))
                for grain, attr in SEASONAL_GRAINS
            ]
        )
    ).alias("b")
    return (
        per_day.select(buckets, "revenue", "lines")
        .groupBy(F.col("b.grain").alias("grain"), F.col("b.bucket").alias("bucket"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))
    )


def price_realization(fact_dated: DataFrame, products: DataFrame) -> DataFrame:
    """Mean price charged per product and month against the current list price."""
    listed = products.where(F.col("price") > 0).select("product_id", F.col("price").alias("list_price"))
    return (
        fact_dated.where(F.col("unit_price").isNotNull())
        .join(bounded_broadcast(listed), "product_id")
        .groupBy("product_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("unit_price").alias("avg_unit_price"),
            F.max("list_price").alias("list_price"),
        )
        .withColumn("realization", F.col("avg_unit_price") / F.col("list_price"))
    )


def running_revenue(fact_dated: DataFrame) -> DataFrame:
    """Daily revenue with the running year-to-date total.

    The window is partitioned by year over one row per day.
    """
    daily = fact_dated.groupBy("calendar_date", "year").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue")
    )
    ytd = Window.partitionBy("year").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("calendar_date", "daily_revenue", F.sum("daily_revenue").over(ytd).alias("ytd_revenue"))


def moving_average_daily_sales(fact_dated: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of every calendar day in the sales period and its trailing mean.

    The day sequence and the window hold one row per calendar day of the
    period, so the single ordered window over it stays small.
    """
    daily = fact_dated.groupBy("calendar_date").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    span = daily.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    every_day = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("calendar_date")
    )
    trailing = Window.orderBy("calendar_date").rowsBetween(-(days - 1), 0)
    return (
        every_day.join(daily, "calendar_date", "left")
        .select("calendar_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
        .withColumn("avg_7d", F.avg("revenue").over(trailing))
    )


def employee_monthly_rank(fact_dated: DataFrame, top: int = 3) -> DataFrame:
    """Employees ranked by revenue within each month; ranks up to ``top``, ties shared."""
    per = (
        fact_dated.where(F.col("employee_id").isNotNull())
        .groupBy("year", "month", "employee_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("revenue"))
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def top_products_per_category(fact: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """Products ranked by revenue within their category; ranks up to ``top``."""
    per = (
        _with_product(fact, products, "category_id")
        .groupBy("category_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Monthly revenue against the same month one year earlier."""
    prev = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_sales").alias("prev_year_revenue")
    )
    return (
        monthly.select("year", "month", F.col("total_sales").alias("revenue"))
        .join(prev, ["year", "month"], "left")
        .withColumn("growth", F.col("revenue") / F.nullif(F.col("prev_year_revenue"), F.lit(0.0)) - 1)
    )


def abc_product_classes(fact: DataFrame, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """Classify products A, B or C by cumulative share of revenue.

    Ranks and running revenue come from range-partitioned prefix sums, so
    no step holds every product in one task.
    """
    per = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    stored = materialize(per, "product_revenue")
    total = stored.df.agg(F.sum("revenue")).collect()[0][0] or 0.0
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    ranked = exclusive_prefix_sum(stored.df, order, F.lit(1).cast("bigint"), "_before_rows")
    ranked = exclusive_prefix_sum(ranked, order, F.col("revenue"), "_before_revenue")
    before = F.col("_before_revenue") / F.lit(total)
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("_before_rows") + 1).cast("int").alias("rank"),
        (F.col("revenue") / F.lit(total)).alias("share"),
        ((F.col("_before_revenue") + F.col("revenue")) / F.lit(total)).alias("cumulative_share"),
        F.when(before < a_limit, "A").when(before < b_limit, "B").otherwise("C").alias("class"),
    )


def sales_cube(fact_dated: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units over all subsets of (category, year, quarter).

    The fact is reduced to one row per (category, year, quarter) before the
    cube expands it eightfold.
    """
    base = (
        _with_product(fact_dated, products, "category_name")
        .groupBy("category_name", "year", "quarter")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    rolled = F.concat_ws(
        ",",
        *[F.when(F.grouping(c) == 1, F.lit(c)) for c in ["category_name", "quarter", "year"]],
    )
    return base.cube("category_name", "year", "quarter").agg(
        rolled.alias("rolled_up"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    ).select("rolled_up", "category_name", "year", "quarter", "revenue", "units")


def _customer_months(fact_dated: DataFrame) -> DataFrame:
    """One row per (customer, month) with revenue, plus the customer's first month."""
    per = (
        fact_dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "year", "month")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("ym", F.col("year") * 12 + F.col("month") - 1)
    )
    return per.withColumn("first_ym", F.min("ym").over(Window.partitionBy("customer_id")))


def new_vs_returning_revenue(fact_dated: DataFrame) -> DataFrame:
    """Monthly customers and revenue split into first-time and returning."""
    cm = _customer_months(fact_dated)
    new = F.col("ym") == F.col("first_ym")
    return cm.groupBy("year", "month").agg(
        F.count_if(new).alias("new_customers"),
        F.count_if(~new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(new, F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~new, F.col("revenue"))), F.lit(0.0)).alias("returning_revenue"),
    )


def cohort_retention(fact_dated: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active k months later."""
    cm = _customer_months(fact_dated)
    active = cm.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active")
    )
    size = active.where(F.col("month_offset") == 0).select("first_ym", F.col("active").alias("cohort_size"))
    cohort = F.format_string(
        "%04d-%02d", F.floor(F.col("first_ym") / 12).cast("int"), (F.col("first_ym") % 12 + 1).cast("int")
    )
    return active.join(size, "first_ym").select(
        cohort.alias("cohort"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def loss_making_products(fact: DataFrame) -> DataFrame:
    """Products with at least one line sold below cost, and the size of those losses."""
    loss = F.col("margin") < 0
    return (
        fact.groupBy("product_id")
        .agg(
            F.count_if(loss).alias("loss_lines"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(loss, F.col("margin"))).alias("loss"),
        )
        .where(F.col("loss_lines") > 0)
        .withColumn("loss_share", F.col("loss_lines") / F.col("lines"))
    )


def order_value_distribution(fact: DataFrame) -> DataFrame:
    """Orders and revenue per order-value band (0, then powers of ten)."""
    per_order = (
        fact.groupBy("order_id").agg(F.sum("revenue").alias("value")).where(F.col("value").isNotNull())
    )
    band = F.when(F.col("value") < 1, F.lit(0.0)).otherwise(
        F.pow(F.lit(10.0), F.floor(F.log10("value")))
    )
    return per_order.groupBy(band.alias("band_floor")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue")
    )


def completed_years(start: str, end: str):
    """Whole years from ``start`` to ``end`` (anniversary included, rounded down)."""
    s, e = F.col(start), F.col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)


def employee_tenure_sales(fact_dated: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders and revenue by the seller's completed years of service.

    Orders without a date, and sellers without a hire date, count under NULL, so
    ``fact_dated`` should hold undated rows too.
    """
    staff = bounded_broadcast(employees.select("employee_id", "hire_date"))
    return (
        fact_dated.join(staff, "employee_id")
        .withColumn("tenure_years", completed_years("hire_date", "calendar_date").cast("int"))
        .groupBy("tenure_years")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def customer_rfm(fact_dated: DataFrame, as_of: str = "2026-01-01", bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..``bands``.

    A score is ``1 + floor(bands * w / n)`` where ``w`` counts the customers
    with a strictly worse value.  ``w`` comes from prefix sums over the
    distinct values, so no global window is needed.
    """
    per = (
        fact_dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("calendar_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"),
        )
    )
    stored = materialize(per, "rfm")
    per, customers = stored.df, stored.rows
    per = rows_before(per, "recency_days", ascending=False, out="w_r")
    per = rows_before(per, "frequency", ascending=True, out="w_f")
    per = rows_before(per, "monetary", ascending=True, out="w_m")

    def score(w: str):
        return (F.lit(1) + F.floor(F.lit(bands) * F.col(w) / F.lit(max(customers, 1)))).cast("int")

    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("w_r").alias("r_score"),
        score("w_f").alias("f_score"),
        score("w_m").alias("m_score"),
    )


def geographic_sales(fact: DataFrame, locations: DataFrame, customer_location: DataFrame) -> DataFrame:
    """Revenue and buying customers by country, region and city with subtotals.

    Fact rows are reduced to one row per customer before the location join,
    so the rollup runs over at most one row per customer.
    """
    per_customer = fact.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    placed = (
        per_customer.join(customer_location, "customer_id", "left")
        .withColumn("location_id", F.coalesce("location_id", F.lit(0).cast("bigint")))
        .join(bounded_broadcast(locations), "location_id")
    )
    rolled = placed.rollup("country", "region", "location_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.first("city").alias("_city"),
    )
    level = (
        F.when(F.col("_gid") == 0, "city")
        .when(F.col("_gid") == 1, "region")
        .when(F.col("_gid") == 3, "country")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "country",
        "region",
        F.when(F.col("_gid") == 0, F.col("_city")).alias("city"),
        "revenue",
        "customers",
    )


def sales_star(
    fact: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Every fact row widened with its dimension attributes; none added or lost.

    Dimensions are broadcast after a size check.  Those that grow most with the
    data are joined first: if they need a shuffle, the fact's rows do not yet
    carry the texts of the others.
    """
    cal = calendar.select("date_id", "calendar_date", "year", "month")
    prod = products.select(
        "product_id", F.col("name").alias("product_name"), "category_name", "supplier_name"
    )
    cust = customers.select("customer_id", F.col("name").alias("customer_name"))
    emp = employees.select("employee_id", F.col("name").alias("employee_name"))
    loc = locations.select("location_id", "city", "region", "country")
    return (
        fact.join(bounded_broadcast(loc), "location_id", "left")
        .join(bounded_broadcast(cust), "customer_id", "left")
        .join(bounded_broadcast(prod), "product_id", "left")
        .join(bounded_broadcast(emp), "employee_id", "left")
        .join(bounded_broadcast(cal), "date_id", "left")
        .select(
            "date_id", "customer_id", "product_id", "employee_id", "location_id", "order_id",
            "quantity", "unit_price", "revenue", "unit_cost", "margin", "order_status",
            "delivery_date", "delivery_days", "calendar_date", "year", "month",
            "product_name", "category_name", "supplier_name", "customer_name", "employee_name",
            "city", "region", "country",
        )
    )
