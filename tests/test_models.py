"""Predictive jobs meet their accuracy targets on held-out months."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from mostrador import jobs

from .compare import duck_over

CUT = dt.date(2025, 7, 1)


FORECAST_SQL = """
SELECT l.product_id, year(o.order_date) = 2025 AND month(o.order_date) <= 6 AS recent, o.order_date >= DATE '2025-07-01' AS ahead,
       month(o.order_date) AS month, p.category_id, p.product_id IS NOT NULL AS listed, l.quantity::DOUBLE AS units,
       (l.quantity * l.unit_price)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN sales_orders o USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
WHERE o.order_date IS NOT NULL AND l.product_id IS NOT NULL
"""


def _errors(forecasts, lines, series, value):
    """Error of the forecasts, and of each series' mean month of January to June, over all series and months."""
    actual, mean = defaultdict(float), defaultdict(float)
    for line in lines:
        if line[value] is not None:
            actual[line[series], line["month"]] += line[value] * line["ahead"]
            mean[line[series]] += line[value] * line["recent"] / 6
    error = sum(abs(f - actual[key]) for key, f in forecasts.items())
    return error, sum(abs(mean[name] - actual[name, month]) for name, month in forecasts)


def _chance(lines, value):
    """What single large lines alone can move the months' totals."""
    squares = defaultdict(float)
    for line in lines:
        if line["ahead"] and line[value] is not None:
            squares[line["month"]] += line[value] ** 2
    return sum(total**0.5 for total in squares.values())


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_forecasts_beat_each_series_mean_month(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    found = duck_over(folder).execute(FORECAST_SQL)
    names = [column[0] for column in found.description]
    lines = [dict(zip(names, row), store=None) for row in found.fetchall()]

    forecast = {(r["product_id"], r["month"]): r["forecast_units"] for r in jobs.demand_forecast_job(spark, folder).collect()}
    products = {product for product, _ in forecast}
    sold = [line for line in lines if line["product_id"] in products]
    error, flat = _errors(forecast, sold, "product_id", "units")
    assert min(forecast.values()) >= 0 and error <= 1.05 * flat
    totals = {(None, m): sum(f for (_, month), f in forecast.items() if month == m) for m in range(7, 13)}
    error, flat = _errors(totals, sold, "store", "units")
    assert error <= 0.25 * flat + 1.5 * _chance(sold, "units")

    levels = defaultdict(dict)
    for r in jobs.coherent_forecasts_job(spark, folder).collect():
        levels[r["level"]][r["id"], r["month"]] = r["forecast_revenue"]
    products = {product for product, _ in levels["product"]}
    sold = [line for line in lines if line["product_id"] in products and line["listed"]]
    category = {line["product_id"]: line["category_id"] for line in sold}
    summed = defaultdict(float)
    for (product, month), revenue in levels["product"].items():
        summed[None, month] += revenue
    assert levels["store"] == pytest.approx(summed)
    for (product, month), revenue in levels["product"].items():
        if product in category:
            levels["category"][category[product], month] -= revenue
    assert max(map(abs, levels["category"].values())) < 1e-6 * max(summed.values()) or len(category) < len(products)
    error, flat = _errors(levels["product"], sold, "product_id", "revenue")
    assert error <= 1.05 * flat
    error, flat = _errors(levels["store"], sold, "store", "revenue")
    assert error <= 0.25 * flat + 1.5 * _chance(sold, "revenue")


def test_delivery_model_beats_median(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    orders = (
        wh.fact_dated().where("delivery_date is not null")
        .select("order_id", "calendar_date", "delivery_days").distinct().collect()
    )
    train = [r["delivery_days"] for r in orders if r["calendar_date"] < CUT]
    truth = {r["order_id"]: r["delivery_days"] for r in orders if r["calendar_date"] >= CUT}
    pred = {r["order_id"]: r["predicted_days"] for r in jobs.delivery_days_model_job(spark, sf001).collect()}
    assert set(pred) == set(truth)
    m = median(train)
    mae = sum(abs(pred[o] - t) for o, t in truth.items()) / len(truth)
    base = sum(abs(m - t) for t in truth.values()) / len(truth)
    assert mae <= 0.95 * base


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    ranked = sorted((s, y) for s, y in zip(scores, labels))
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_repeat_purchase_model_ranks_and_calibrates(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    rows = wh.fact_dated().where("customer_id is not null").select("customer_id", "calendar_date").collect()
    before = {r["customer_id"] for r in rows if r["calendar_date"] < CUT}
    later = {r["customer_id"] for r in rows if CUT <= r["calendar_date"] <= dt.date(2025, 9, 30)}
    probs = {r["customer_id"]: r["probability"] for r in jobs.repeat_purchase_model_job(spark, sf001).collect()}
    assert set(probs) == before
    ids = sorted(probs)
    labels = [1 if c in later else 0 for c in ids]
    scores = [probs[c] for c in ids]
    assert all(0 <= s <= 1 for s in scores)
    assert auc(scores, labels) >= 0.6
    assert abs(sum(scores) / len(scores) - sum(labels) / len(labels)) <= 0.05


def test_segments_cover_every_buying_customer(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    buyers = {r[0] for r in wh.fact_dated().where("customer_id is not null").select("customer_id").distinct().collect()}
    seg = jobs.customer_segments_job(spark, sf001).collect()
    assert {r["customer_id"] for r in seg} == buyers
    assert len({r["segment"] for r in seg}) > 1
