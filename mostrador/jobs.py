"""Runnable jobs.

Each ``*_job`` takes a session and the folder holding the operational tables
(one Parquet file per table, named after the table) and returns a
DataFrame.  Jobs that also write tables take their output folder as an
optional argument and otherwise write below the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .operators.materialize import materialize
from .plans import customers as cust
from .plans import mining, models, purchasing, quality, refresh, sales
from .plans import operations as ops
from .plans.warehouse import WAREHOUSE_SOURCES, Warehouse, holiday_calendar, product_average_cost
from .session import scratch_path
from .sources.files import fingerprint, path_exists
from .sources.tables import Sources, table_path


# Warehouses already built in this process, keyed by session and by the
# identity (path, size, change time) of every source file they read.
_BUILT: dict[tuple, Warehouse] = {}


def _source_identity(spark: SparkSession, folder: str) -> tuple:
    ids = []
    for name in WAREHOUSE_SOURCES:
        path = table_path(folder, name)
        ids.append(fingerprint(spark, path) if path_exists(spark, path) else None)
    return tuple(ids)


def warehouse(spark: SparkSession, folder: str, optional: tuple[str, ...] = ()) -> Warehouse:
    """The star schema over ``folder``, stored once per session and reused by
    later queries while the source files are unchanged."""
    key = (spark.sparkContext.applicationId, folder, optional, _source_identity(spark, folder))
    if key not in _BUILT:
        _BUILT[key] = Warehouse(Sources(spark, folder, optional), stored=True)
    return _BUILT[key]


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or scratch_path(spark, job, uuid.uuid4().hex)


# ------------------------------------------------------------ warehouse tables


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_date


def dim_date_holidays_job(spark: SparkSession, folder: str) -> DataFrame:
    return holiday_calendar(warehouse(spark, folder).dim_date)


def dim_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_location


def dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_product


def dim_employee_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_employee


def dim_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_customer


def product_average_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return product_average_cost(src["purchase_lines"]).selectExpr(
        "product_id", "cast(avg_cost as double) as avg_cost", "lines"
    )


def fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_sales


def fact_sales_with_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_sales_with_ids()


def sales_star_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.sales_star(
        wh.fact_sales, wh.dim_date, wh.dim_product, wh.dim_customer, wh.dim_employee, wh.dim_location
    )


def dim_location_parsed_job(spark: SparkSession, folder: str) -> DataFrame:
    return cust.dim_location_parsed(warehouse(spark, folder).dim_customer)[0]


# ------------------------------------------------------------ sales analytics


def monthly_sales_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales_trend(warehouse(spark, folder).fact_dated())


def top_products_by_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.top_products_by_margin(wh.fact_sales, wh.dim_product)


def sales_trend_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_trend_by_customer(warehouse(spark, folder).fact_dated())


def sales_trend_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_trend_by_product(warehouse(spark, folder).fact_dated())


def sales_trend_by_employee_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_trend_by_employee(warehouse(spark, folder).fact_dated())


def product_profitability_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_profitability(warehouse(spark, folder).fact_sales)


def delivery_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.delivery_performance(warehouse(spark, folder).fact_dated())


def fulfilment_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.fulfilment_rate(warehouse(spark, folder).fact_dated())


def category_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.category_performance(wh.fact_sales, wh.dim_product)


def supplier_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.supplier_performance(wh.fact_sales, wh.dim_product)


def customer_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_patterns(warehouse(spark, folder).fact_sales)


def customer_loyalty_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_loyalty(warehouse(spark, folder).fact_dated())


def employee_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.employee_performance(wh.fact_sales, wh.dim_employee)


def seasonal_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.seasonal_sales(wh.fact_sales, wh.dim_date)


def price_realization_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.price_realization(wh.fact_dated(), wh.dim_product)


def customer_rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_rfm(warehouse(spark, folder).fact_dated())


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cohort_retention(warehouse(spark, folder).fact_dated())


def running_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.running_revenue(warehouse(spark, folder).fact_dated())


def moving_average_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.moving_average_daily_sales(warehouse(spark, folder).fact_dated())


def employee_monthly_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.employee_monthly_rank(warehouse(spark, folder).fact_dated())


def top_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.top_products_per_category(wh.fact_sales, wh.dim_product)


def year_over_year_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.year_over_year_growth(sales.monthly_sales_trend(warehouse(spark, folder).fact_dated()))


def abc_product_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.abc_product_classes(warehouse(spark, folder).fact_sales)


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.sales_cube(wh.fact_dated(), wh.dim_product)


def new_vs_returning_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.new_vs_returning_revenue(warehouse(spark, folder).fact_dated())


def loss_making_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.loss_making_products(warehouse(spark, folder).fact_sales)


def order_value_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_value_distribution(warehouse(spark, folder).fact_sales)


def employee_tenure_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return sales.employee_tenure_sales(wh.fact_sales.join(wh.calendar_lookup(), "date_id", "left"), wh.dim_employee)


def geographic_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    locations, mapping = cust.dim_location_parsed(wh.dim_customer)
    return sales.geographic_sales(wh.fact_sales, locations, mapping)


# ------------------------------------------------------------ operations


def invoice_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.invoice_reconciliation(s["invoices"], s["order_lines"])


def invoice_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.invoice_balances(s["invoices"], s["payments"])


def receivables_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.receivables_aging(s["invoices"], s["payments"])


def customer_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.customer_statements(s["invoices"], s["payments"], s["sales_orders"])


def payment_method_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.payment_method_mix(Sources(spark, folder)["payments"])


def orders_missing_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.orders_missing_documents(s["sales_orders"], s["invoices"], s["shipments"])


def shipment_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.shipment_issues(s["shipments"], s["sales_orders"])


def shipping_lead_times_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.shipping_lead_times(s["shipments"], s["sales_orders"])


def purchase_spend_by_supplier_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.purchase_spend_by_supplier(s["purchase_orders"], s["purchase_lines"])


def purchase_cost_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.purchase_cost_trend(s["purchase_orders"], s["purchase_lines"])


def stock_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.stock_flow(s["products"], s["purchase_orders"], s["purchase_lines"], s["order_lines"], s["sales_orders"])


def supplier_lead_times_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return purchasing.supplier_lead_times(s["purchase_receipts"], s["purchase_lines"], s["purchase_orders"])


def fifo_cost_of_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    lines = warehouse(spark, folder).fact_sales_with_line
    return purchasing.fifo_cost_of_sales(lines, s["purchase_receipts"], s["purchase_lines"])


def reorder_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    on_order = purchasing.units_on_order(s["purchase_orders"], s["purchase_lines"], s["purchase_receipts"])
    lead_times = supplier_lead_times_job(spark, folder)
    return purchasing.reorder_plan(s["products"], warehouse(spark, folder).fact_dated(), lead_times, on_order)


def cost_as_of_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    sold = warehouse(spark, folder).sales_dated()
    return purchasing.cost_as_of_sale(sold, s["purchase_lines"], s["purchase_orders"])


def stockout_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    sold = warehouse(spark, folder).sales_dated()
    return purchasing.stockout_periods(sold, s["purchase_receipts"], s["purchase_lines"])


def unallocated_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.unallocated_payments(s["payments"], s["invoices"])


def order_process_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.order_process_paths(s["sales_orders"], s["invoices"], s["payments"], s["shipments"])


def order_status_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_status_mix(Sources(spark, folder)["sales_orders"])


def cancellation_rate_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return ops.cancellation_rate_by_product(s["order_lines"], s["sales_orders"])


def customer_contact_cleanup_job(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_contact_cleanup(warehouse(spark, folder).dim_customer)


def customer_identity_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_identity_components(Sources(spark, folder)["customers"])


# ------------------------------------------------------------ data quality


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(quality.read_tables(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(quality.read_tables(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(quality.read_tables(spark, folder))


def check_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_types(quality.read_tables(spark, folder))


def apply_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.default_report(quality.read_tables(spark, folder))


def quarantine_bad_rows_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return quality.quarantine(quality.read_tables(spark, folder), _out(spark, "quarantine", out))


def deduplicate_source_rows_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return quality.deduplicate(quality.read_tables(spark, folder), _out(spark, "deduplicated", out))


def warehouse_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warehouse_integrity(warehouse(spark, folder).tables())


# ------------------------------------------------------------ sketches and mining


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.approx_distinct_customers_by_month(Sources(spark, folder)["sales_orders"])


def approx_delivery_days_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.approx_delivery_days_quantiles(warehouse(spark, folder).fact_dated())


def approx_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.approx_top_products(Sources(spark, folder)["order_lines"])


def basket_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.basket_pairs(warehouse(spark, folder).fact_sales)


def frequent_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.frequent_itemsets(warehouse(spark, folder).fact_sales)


def purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    return mining.purchase_sequences(warehouse(spark, folder).fact_dated())


def daily_sketches_job(spark: SparkSession, folder: str) -> DataFrame:
    sketches = materialize(mining.daily_customers(Sources(spark, folder)["sales_orders"]), "daily_customers").df
    return mining.customers_in_spans(sketches)


# ------------------------------------------------------------ models


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.demand_forecast(warehouse(spark, folder).fact_dated())


def coherent_forecasts_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.coherent_forecasts(warehouse(spark, folder).fact_dated(), Sources(spark, folder)["products"])


def delivery_days_model_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    _, city_map = cust.dim_location_parsed(wh.dim_customer)
    return models.delivery_days_model(wh.fact_dated(), city_map)


def repeat_purchase_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.repeat_purchase_model(warehouse(spark, folder).fact_dated())


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return models.customer_segments(wh.fact_dated(), wh.dim_product)


def margin_by_customer_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = warehouse(spark, folder).fact_dated()
    return models.margin_by_customer_segment(fact, customer_segments_job(spark, folder))


def product_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(warehouse(spark, folder).fact_dated())


# ------------------------------------------------------------ refresh and export


def refresh_warehouse_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return refresh.refresh_warehouse(spark, folder, _out(spark, "warehouse", out))


def export_warehouse_csv_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return refresh.export_warehouse_csv(warehouse(spark, folder).tables(), _out(spark, "export", out))
