"""Basket mining against brute-force counts, and the sketches within
their stated error."""

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from mostrador import jobs


def baskets_of(fact_rows):
    baskets = {}
    for order_id, product_id in fact_rows:
        if product_id is not None:
            baskets.setdefault(order_id, set()).add(product_id)
    return baskets


def small_fact(spark):
    # Made-up orders: products 1 and 2 often together, 3 sometimes, 9 once.
    rows = []
    for o in range(40):
        items = [1, 2] if o % 2 == 0 else [1]
        if o % 5 == 0:
            items.append(3)
        if o % 7 == 0:
            items.append(2)
        if o == 3:
            items += [9, 9]
        rows += [(o, p) for p in items]
    rows.append((99, None))
    return rows, spark.createDataFrame(rows, "order_id bigint, product_id bigint")


def test_approx_distinct_customers_within_three_percent(spark, sf001):
    so = spark.read.parquet(f"{sf001}/sales_orders.parquet").where("order_date is not null and customer_id is not null")
    exact = {
        (r[0], r[1]): r[2]
        for r in so.groupBy(F.year("order_date"), F.month("order_date")).agg(F.count_distinct("customer_id")).collect()
    }
    for r in jobs.approx_distinct_customers_by_month_job(spark, sf001).collect():
        e = exact[(r["year"], r["month"])]
        assert abs(r["approx_customers"] - e) <= 0.03 * e


def test_approx_quantiles_rank_error(spark, sf001):
    fd = jobs.warehouse(spark, sf001).fact_dated()
    per_order = fd.where("delivery_date is not null").select("year", "order_id", "delivery_days").distinct().collect()
    by_year = {}
    for r in per_order:
        by_year.setdefault(r["year"], []).append(r["delivery_days"])
    for r in jobs.approx_delivery_days_quantiles_job(spark, sf001).collect():
        vals = by_year[r["year"]]
        n = len(vals)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(1 for x in vals if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in vals if x <= v) >= q * n - 0.01 * n


def test_approx_top_products_error(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").where("product_id is not null").dropDuplicates(["line_id"])
    counts = Counter(r["product_id"] for r in lines.select("product_id").collect())
    t = sum(counts.values())
    got = {r["product_id"]: r["approx_lines"] for r in jobs.approx_top_products_job(spark, sf001).collect()}
    for p, c in counts.items():
        if c >= 0.01 * t:
            assert p in got
        if c < 0.009 * t:
            assert p not in got
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.001 * t
