"""Streaming jobs end equal to their batch counterparts after a stop and
restart; the refresh keeps stored tables on empty input; the export format;
the late-shipment merge equals a full rebuild."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mostrador import jobs
from mostrador.plans import refresh
from mostrador.sources.replaced import publish, stage
from mostrador.sources.tables import Sources, conform, read_table
from mostrador.streaming import jobs as sj
from mostrador.streaming.tables import AppendTable, KeyedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def pieces(spark, folder, table, out, n=4):
    df = read_table(spark, folder, table).withColumn("_pos", F.monotonically_increasing_id())
    df = df.withColumn("_piece", F.ntile(n).over(Window.orderBy("_pos")))
    for k in range(1, n + 1):
        df.where(F.col("_piece") == k).drop("_pos", "_piece").coalesce(1).write.parquet(f"{out}/{k:03d}")
    return f"{out}/*"


def test_fact_stream_with_restart_equals_batch(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "odd")
    lines = pieces(spark, folder, "order_lines", os.path.join(tmp_out, "lines"))
    out, cp = os.path.join(tmp_out, "fact"), os.path.join(tmp_out, "cp")
    sj.stream_fact_sales(spark, lines.replace("*", "00[12]"), folder, out, cp)
    table = sj.stream_fact_sales(spark, lines, folder, out, cp)
    assert rows(sj.stored_fact(table)) == rows(jobs.fact_sales_job(spark, folder))
    # Lines seen before are recognised by the stored fact, not by streaming state.
    assert not os.path.exists(f"{cp}/state")


def test_monthly_revenue_stream_equals_batch(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "odd")
    orders = pieces(spark, folder, "sales_orders", os.path.join(tmp_out, "orders"), n=3)
    lines = pieces(spark, folder, "order_lines", os.path.join(tmp_out, "lines"), n=2)
    totals = sj.stream_monthly_revenue(spark, orders, lines, os.path.join(tmp_out, "m"), os.path.join(tmp_out, "cp"))
    s = Sources(spark, folder)
    ln = s["order_lines"].dropDuplicates(["line_id"]).where("unit_price is not null")
    od = s["sales_orders"].where("order_date is not null")
    want = ln.join(od, "order_id").groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("revenue")
    )
    assert rows(sj.monthly_revenue(totals)) == rows(want)


def test_latest_shipment_and_balances_streams(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "odd")
    ships = pieces(spark, folder, "shipments", os.path.join(tmp_out, "ships"))
    latest = sj.stream_latest_shipment(spark, ships, os.path.join(tmp_out, "latest"), os.path.join(tmp_out, "cp1")).current()
    s = read_table(spark, folder, "shipments").where("order_id is not null")
    want = s.groupBy("order_id").agg(
        F.max(F.struct("shipment_id", "ship_date", "delivery_date", "status")).alias("s"), F.count(F.lit(1)).alias("shipments")
    ).select("order_id", "s.*", "shipments")
    assert rows(latest) == rows(want)
    pays = pieces(spark, folder, "payments", os.path.join(tmp_out, "pays"))
    bal = sj.stream_invoice_balances(spark, pays, folder, os.path.join(tmp_out, "bal"), os.path.join(tmp_out, "cp2"))
    assert rows(bal.current()) == rows(jobs.invoice_balances_job(spark, folder))


def test_refresh_skips_empty_tables(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "sf0.001")
    first = {r["table"]: (r["status"], r["rows"]) for r in refresh.refresh_warehouse(spark, folder, tmp_out).collect()}
    assert all(status == "written" and n > 0 for status, n in first.values())
    empty_src = os.path.join(tmp_out, "empty_src")
    for name in ["customers", "employees", "categories", "suppliers", "products", "sales_orders", "order_lines"]:
        read_table(spark, folder, name).limit(0).write.parquet(f"{empty_src}/{name}.parquet")
    second = {r["table"]: (r["status"], r["rows"]) for r in refresh.refresh_warehouse(spark, empty_src, tmp_out).collect()}
    assert second["fact_sales"] == ("skipped", 0)
    assert second["dim_date"] == ("written", 1)
    assert spark.read.parquet(f"{tmp_out}/fact_sales").count() == first["fact_sales"][1]


def test_refresh_leaves_foreign_folders_alone(spark, tmp_out):
    spark.range(3).write.parquet(f"{tmp_out}/dim_date")
    with pytest.raises(FileExistsError):
        publish(spark, stage(spark.range(5), tmp_out, "dim_date"), tmp_out, "dim_date")
    assert spark.read.parquet(f"{tmp_out}/dim_date").count() == 3


def test_export_format(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), True, 0.1, 1e7, 'a,"b"', None), (2, None, False, 2.0, 1.5e-7, "plain", dt.date(2020, 5, 6))],
        "id bigint, calendar_date date, flag boolean, x double, y double, t string, hire_date date",
    )
    lines = sorted(r["line"] for r in refresh.export_lines(df).collect())
    assert lines == [
        '1,2024-01-02 00:00:00,t,0.1,10000000.0,"a,""b""",',
        "2,,f,2.0,0.00000015,plain,2020-05-06",
    ]


def test_keyed_table_reads_one_scan_at_any_age(spark, tmp_out):
    table = KeyedTable(spark, tmp_out, "k int, v int", ["k"], snapshot_every=3)
    for batch in range(8):
        table.write_batch(spark.createDataFrame([(batch % 3, batch), (9, batch)], "k int, v int"), batch)
    assert rows(table.current()) == [(0, 6), (1, 7), (2, 5), (9, 7)]
    assert rows(table.current(before=5)) == [(0, 3), (1, 4), (2, 2), (9, 4)]
    assert len(table.batches()) <= 4
    assert "Union" not in table.current()._jdf.queryExecution().toString()


def test_unreadable_delivery_dates_become_null(spark):
    # Made-up text dates.
    texts = spark.createDataFrame([(1, "2024-01-31"), (2, "soon")], "shipment_id bigint, delivery_date string")
    found = conform(texts, "shipments").select("shipment_id", "delivery_date")
    assert rows(found) == [(1, dt.date(2024, 1, 31)), (2, None)]


def test_export_keeps_line_breaks_and_shortest_numbers(spark, tmp_out):
    # The customer and the numbers are made up for the test.
    customer = spark.createDataFrame([(1, "Ana", "Calle 1,\nCórdoba")], "customer_id bigint, name string, address string")
    numbers = spark.createDataFrame([(v,) for v in [0.1 + 0.2, 1e-7, -1234.5, 3e22, 0.0, None]], "x double")
    tables = {name: numbers for name in refresh.WAREHOUSE_TABLES} | {"dim_customer": customer}
    lines = refresh.export_warehouse_csv(tables, tmp_out).collect()
    assert [r["line"] for r in lines if r["table"] == "dim_customer"] == ['1,Ana,"Calle 1,\nCórdoba"']
    written = sorted(r["line"] for r in lines if r["table"] == "fact_sales")
    assert written == sorted(["0.30000000000000004", "0.0000001", "-1234.5", "30000000000000000000000.0", "0.0", ""])


def test_unclear_dates_in_text_columns_are_unknown(spark):
    dates = spark.createDataFrame([("2024",), ("2024-01-31 junk",), ("2024-01-31",), (None,)], "delivery_date string")
    read = conform(dates, "shipments").collect()
    assert [r["delivery_date"] for r in read] == [None, None, dt.date(2024, 1, 31), None]


def test_monthly_revenue_keeps_rows_in_tables(spark, tmp_out):
    """Lines come before or after their order and repeat; no streaming state holds them."""
    order, line = "order_id bigint, order_date date", "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)"
    price = Decimal("1.50")
    for k in range(3):
        # Order k comes with a line of the next order and, again, a line of the first.
        spark.createDataFrame([(k, dt.date(2024, 1 + k % 2, 5))], order).coalesce(1).write.parquet(f"{tmp_out}/orders/{k}")
        lines = [(10 * k + 10, k + 1, 1, 2, price), (5, 0, 1, 1, price)]
        spark.createDataFrame(lines, line).coalesce(1).write.parquet(f"{tmp_out}/lines/{k}")
    run = lambda part: sj.stream_monthly_revenue(spark, f"{tmp_out}/orders/{part}", f"{tmp_out}/lines/{part}", f"{tmp_out}/m", f"{tmp_out}/cp")
    run("[01]")
    assert rows(sj.monthly_revenue(run("*"))) == [(2024, 1, 2, 4.5), (2024, 2, 1, 3.0)]
    assert not os.path.exists(f"{tmp_out}/cp/state")


def test_append_table_reads_from_its_snapshot(spark, tmp_out):
    table = AppendTable(spark, tmp_out, "id bigint", snapshot_every=2)
    for k in range(4):
        table.write_batch(spark.range(k, k + 1), k)
    assert [k for k, _ in table.batches()] == [2, 3]
    assert rows(table.read()) == [(k, k) for k in range(4)]
    assert rows(table.read(before=2)) == [(0, 0), (1, 1)]


def test_plain_decimals_are_shortest(spark):
    values = [0.1, 1e7, 1.5e-7, 2e-3, 1e22, 123456789012345680.0, -0.1 - 0.2, 2.0**-30, 0.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, x double").coalesce(1)
    assert [r[0] for r in df.orderBy("k").select(refresh.plain_decimal("x")).collect()] == [
        "0.1", "10000000.0", "0.00000015", "0.002", "10000000000000000000000.0", "123456789012345680.0",
        "-0.30000000000000004", "0.0000000009313225746154785", "0.0", None, None, None,
    ]
