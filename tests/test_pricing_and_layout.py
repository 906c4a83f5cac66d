"""Prices worked out by hand, and joins and lookups on tables laid out by key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from cartwright.plans.key_layout import layout_by_key
from cartwright.plans.pricing import price_orders
from cartwright.plans.reports import product_sales_performance
from cartwright.schemas import STORE_SCHEMAS
from cartwright.sources.tables import read_store


def test_prices_at_the_steps_of_the_tariff(spark):
    day, D = dt.datetime(2025, 1, 1), Decimal
    stored = {1: ("100.00", "8.00", "10.00", "0.00", "118.00"), 2: ("100.01", "8.00", "10.00", None, "118.00"),
              3: ("150.00",) * 5, 4: ("150.01",) * 5, 5: ("1.00",) * 5}
    orders = spark.createDataFrame([(k, f"#{k}", None, None, day, "paid", "fulfilled", *[v and D(v) for v in row]) for k, row in stored.items()],
                                   STORE_SCHEMAS["orders"])
    lines = [(1, 1, 1, 4, D("25.00"), D(9)), (2, 2, 1, 1, D("0.01"), None), (3, 2, 1, 2, D("50.00"), None), (4, 3, 1, 3, D("50.00"), None),
             (5, 4, 1, 1, D("150.01"), None), (6, None, 1, 1, D(1), None), (7, 99, 1, 1, D(1), None)]
    got = {r.order_id: tuple(r)[2:] for r in price_orders(orders, spark.createDataFrame(lines, STORE_SCHEMAS["order_items"])).collect()}
    assert got == {
        1: (D("100.00"), D("8.00"), D("10.00"), D("0.00"), D("118.00"), []),
        2: (D("100.01"), D("8.00"), D("0.00"), D("0.00"), D("108.01"), ["shipping_fee", "total_discount", "total_price"]),
        3: (D("150.00"), D("12.00"), D("0.00"), D("0.00"), D("162.00"), ["tax_amount", "shipping_fee", "total_discount", "total_price"]),
        4: (D("150.01"), D("12.00"), D("0.00"), D("5.00"), D("157.01"), ["tax_amount", "shipping_fee", "total_discount", "total_price"]),
        5: (None,) * 6}


def test_tables_by_key_join_without_moving_rows(spark, sf0001, tmp_path):
    store = read_store(spark, sf0001)
    names = layout_by_key(store, str(tmp_path), buckets=4)
    laid = {table: spark.table(name) for table, name in names.items()}
    for table, rows in laid.items():
        assert_same_rows(rows_of_spark(rows.select(*store.table(table).columns)), rows_of_spark(store.table(table)))
    report = [product_sales_performance(s["products"], s["order_items"], s["orders"]) for s in (laid, dict(store.items()))]
    assert_same_rows(*map(rows_of_spark, report))

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = laid["order_items"].join(laid["orders"], "order_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    month = laid["orders"].where("order_month = '2025-01'").select(F.input_file_name()).distinct().count()
    assert 0 < month < laid["orders"].select(F.input_file_name()).distinct().count()
