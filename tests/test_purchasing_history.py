"""First-in first-out costs, customer history and recommendations on small rows made up for the test."""

import datetime as dt
import decimal

import pytest

from mostrador.plans import history, purchasing
from mostrador.schemas import TABLES

FACT = (
    "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, unit_cost double, "
    "date_id bigint"
)
CUSTOMER = "customer_id bigint, name string, email string, phone string, address string"


def test_fifo_cost_unit_by_unit(spark):
    """Every unit is costed singly here, with runs that cross several slices and ties in the dates."""
    day = dt.date(2025, 1, 1)
    receipts = [(1, 10, day, 300), (2, 11, day, 5), (3, 10, None, 50), (4, 11, day + dt.timedelta(1), 400), (5, 12, day, -4)]
    costs = {10: "2.00", 11: "3.50", 12: "9.00"}
    lines = [(k, 1, 7, 1, v) for k, v in costs.items()]
    sales = [(3, 1, 7, 250, 5.0, 4.0, 2), (1, 2, 7, 200, 5.0, 4.0, 2), (2, 3, 7, 1, None, 4.0, 1), (4, 4, 7, 600, 5.0, None, 3),
             (5, 5, 8, 2, 5.0, 4.0, 1), (6, 6, 7, 0, 5.0, 4.0, 1)]
    got = purchasing.fifo_cost_of_sales(
        spark.createDataFrame(sales, FACT),
        spark.createDataFrame(receipts, TABLES["purchase_receipts"].schema),
        spark.createDataFrame([(*r[:4], decimal.Decimal(r[4])) for r in lines], TABLES["purchase_lines"].schema),
    )
    stock = {7: [2.0] * 300 + [3.5] * 405, 8: []}
    want = {}
    for line, _, product, quantity, price, unit_cost, _ in sorted(sales, key=lambda s: (s[6], s[0])):
        if quantity <= 0:
            continue
        taken, stock[product] = stock[product][:quantity], stock[product][quantity:]
        short = quantity - len(taken)
        cost = None if short and unit_cost is None else sum(taken) + short * (unit_cost or 0)
        want[line] = (len(taken), cost, None if cost is None or price is None else quantity * price - cost)
    assert {r["line_id"]: (r["received_units"], r["cost"], r["margin"]) for r in got.collect()} == want


def _versions(df):
    return sorted((r["customer_id"], r["phone"], str(r["valid_from"]), str(r["valid_to"])) for r in df.collect())


def test_history_of_repeated_corrected_and_empty_loads(spark, tmp_out):
    def load(*rows):
        return spark.createDataFrame([(i, "n", None, phone, None) for i, phone in rows], CUSTOMER)

    first = load((1, "a"), (2, None), (3, "c"))
    second = load((1, "b"), (2, None), (4, "d"))
    history.merge_customers(spark, tmp_out, first, "2025-01-01")
    merged = _versions(history.merge_customers(spark, tmp_out, second, "2025-01-20"))
    assert merged == [
        (1, "a", "2025-01-01", "2025-01-20"),
        (1, "b", "2025-01-20", "None"),
        (2, None, "2025-01-01", "None"),
        (3, "c", "2025-01-01", "2025-01-20"),
        (4, "d", "2025-01-20", "None"),
    ]
    assert _versions(history.merge_customers(spark, tmp_out, second, "2025-01-20")) == merged
    assert _versions(history.merge_customers(spark, tmp_out, first.limit(0), "2025-01-25")) == merged
    with pytest.raises(ValueError):
        history.merge_customers(spark, tmp_out, first, "2025-01-01")
    corrected = load((1, "e"), (2, None), (4, "d"))
    fixed = _versions(history.merge_customers(spark, tmp_out, corrected, "2025-01-20"))
    assert fixed == [(1, "e", "2025-01-20", "None") if v == (1, "b", "2025-01-20", "None") else v for v in merged]
    # A later end in the same month keeps the earlier ones.
    later = _versions(history.merge_customers(spark, tmp_out, load((2, None)), "2025-01-30"))
    assert len(later) == 5 and sum(v[3] == "None" for v in later) == 1
