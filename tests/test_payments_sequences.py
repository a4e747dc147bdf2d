"""Payment matching, purchase sequences, daily sketches, similar customers and extract changes,
against plain versions on rows made up for the test or on the small stored tables."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from mostrador import jobs
from mostrador.plans import changes, customers, operations
from mostrador.schemas import TABLES
from mostrador.sources.tables import read_table

DAY = dt.date(2025, 1, 1)


def test_payments_settle_the_nearest_open_invoice(spark):
    rng = random.Random(8)
    day = lambda: DAY + dt.timedelta(rng.randrange(25))
    amount = lambda: Decimal(rng.choice(["10.00", "10.01", "99.90"]))
    invoices = [(i, i, day(), amount()) for i in range(1, 120)] + [(500, 500, DAY, None)]
    payments = [(i, rng.choice([None, 900 + i]), day(), amount(), None) for i in range(1, 130)]
    payments += [(200, 7, DAY, invoices[6][3], None), (201, None, DAY, Decimal("-10.00"), None), payments[3], payments[3]]
    open_invoices = {i: (d, total) for i, _, d, total in invoices if total is not None and i != 7}
    waiting = {p[0]: p for p in payments if p[1] != 7}
    fitting = sorted(
        ((p[2] - d).days, p[0], i) for p in waiting.values() for i, (d, total) in open_invoices.items() if total == p[3] and d <= p[2]
    )
    matched = {}
    for days, payment, invoice in fitting:
        if payment not in matched and invoice not in {i for i, _ in matched.values()}:
            matched[payment] = (invoice, days)
    found = operations.unallocated_payments(
        spark.createDataFrame(payments, TABLES["payments"].schema), spark.createDataFrame(invoices, TABLES["invoices"].schema)
    ).collect()
    assert {r["payment_id"]: (r["invoice_id"], r["days"]) for r in found} == {p: matched.get(p, (None, None)) for p in waiting}
    assert len(found) == len(waiting)


def test_spans_from_daily_sketches(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bought = defaultdict(set)
    for row in read_table(spark, folder, "sales_orders").where("order_date is not null and customer_id is not null").collect():
        bought[row["order_date"]].add(row["customer_id"])
    found = jobs.daily_sketches_job(spark, folder).collect()
    assert len(found) == 5 * ((max(bought) - min(bought)).days + 1)
    for row in random.Random(1).sample(found, 400):
        exact = len(set().union(*[bought.get(row["day"] - dt.timedelta(k), set()) for k in range(row["span_days"])]))
        assert abs(row["approx_customers"] - exact) <= 0.05 * exact


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_customers_misses_no_pair(spark):
    rng = random.Random(5)

    def altered(text):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "a", "e"]) + text[i + rng.randrange(2) :]
        return text

    # Invented people, most of them at one address.
    people = ["ana paz", "jo", "eva maria lopez", "", "luis"]
    rows = [(i, altered(rng.choice(people)), altered(rng.choice(["calle 12 norte", "calle 12 norte", "x 3", "ruta"]))) for i in range(160)]
    rows += [(900, None, "x 3"), (901, "ana paz", None), (902, "  ÁNA--Paz", "Calle 12, NORTE")]
    key = lambda text: " ".join(text.lower().replace("á", "a").replace("-", " ").replace(",", " ").split())
    digits = lambda text: "".join(c for c in text if c.isdigit())
    expected = set()
    for (a, name_a, address_a), (b, name_b, address_b) in combinations([r for r in rows if None not in r], 2):
        names, addresses = _edits(key(name_a), key(name_b)), _edits(key(address_a), key(address_b))
        if names <= 2 and addresses <= 2 and digits(address_a) == digits(address_b):
            expected.add((a, b, names, addresses))
    found = customers.similar_customers(spark.createDataFrame(rows, "customer_id bigint, name string, address string")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_a_change_set_turns_one_extract_into_the_next(spark):
    schema = "id bigint, name string, size int"
    earlier = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d", 4)], schema)
    later = spark.createDataFrame([(2, None, 2), (3, "C", 3), (4, "d", None), (5, None, None)], schema)
    found = changes.table_changes(earlier, later)
    listed = {r["key"]: (r["change"], r["changed_columns"]) for r in found.collect()}
    assert listed == {1: ("removed", None), 3: ("changed", ["name", "size"]), 4: ("changed", ["size"]), 5: ("added", None)}
    assert set(changes.apply_changes(earlier, found).collect()) == set(later.collect())
    assert changes.table_changes(later, later).count() == 0


def test_similar_customers_at_a_busy_address(spark):
    crowd = [(i, f"Cliente numero {i:03d}", "Calle Larga 100, Puerto") for i in range(1, 61)]
    rows = [*crowd, (900, "Cliente numero 007", "Calle Larga 100, Puerta")]
    got = customers.similar_customers(spark.createDataFrame(rows, "customer_id bigint, name string, address string"))
    expected = {(a, b) for (a, m, _), (b, n, _) in combinations(rows, 2) if _edits(m, n) <= 2}
    assert {(r["customer_a"], r["customer_b"]) for r in got.collect()} == expected


def test_open_invoices_are_stored_before_payments_are_matched(spark):
    invoices = spark.createDataFrame([(1, 1, DAY, Decimal("5.00"))], TABLES["invoices"].schema)
    payments = spark.createDataFrame([(1, None, DAY, Decimal("5.00"), None)], TABLES["payments"].schema)
    matched = operations.unallocated_payments(payments, invoices)
    assert [tuple(r) for r in matched.collect()] == [(1, DAY, 5.0, 1, 0)]
    assert all("stray_payments" in f or "open_invoices" in f for f in matched.inputFiles())
