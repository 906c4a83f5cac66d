"""A store written as CSV files and loaded from them alone is the same store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.plans import ingest
from cartwright.plans.round_trip import compare_stores, export_round_trip
from cartwright.sources.tables import empty_store, read_store, read_written_store

#: Made-up texts that CSV files hold only if they are quoted well.
ODD_TEXTS = ["", " ", 'a "b"', '"', ",", "a,\nb", "a\r\nb", "\\", 'a\\"', "\\n", " x ", "é 漢", "#1", "null", None]


def small_store(spark):
    """One order per odd text; the text is its customer's name and address, and its product's variant."""
    store, day, one = empty_store(spark), dt.datetime(2025, 1, 1), Decimal(1)
    rows = {"channels": [(1, "web, \"new\"", day)], "customers": [], "addresses": [], "products": [], "orders": [], "order_items": []}
    for k, text in enumerate(ODD_TEXTS, 1):
        rows["customers"].append((k, None, f"{k}@x", text, text, None, day))
        rows["addresses"].append((k, k, "Road 1", text, "Town", None, "DE", "01234"))
        rows["products"].append((k, f"S{k}", f"t {text}", text, one, day))
        rows["orders"].append((k, f"#{k}", k, 1, day, "paid", "fulfilled", one, one, one, one, one))
        rows["order_items"] += [(2 * k, k, k, k, one, None), (2 * k + 1, k, k, k, one, None)]
    rows["order_items"][0] = (2, 1, 1, 0, one, None)  # refused, so the whole order 1 is left out
    return store.replace(**{t: spark.createDataFrame(r, store.table(t).schema) for t, r in rows.items()})


def by_table(compared):
    return {r.table_name: tuple(r)[1:] for r in compared.collect()}


@pytest.mark.parametrize("rows", [1_000_000, 3])
def test_odd_texts_come_back(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(ingest, "BATCH_ROWS", rows)  # with 3, rows are numbered in ranges
    n = len(ODD_TEXTS) - 1
    assert by_table(export_round_trip(small_store(spark), str(tmp_path))) == {
        "channels": (1, 1, 0, 0), "order_items": (2 * n, 2 * n, 0, 0),
        **{t: (n, n, 0, 0) for t in ("customers", "addresses", "products", "orders")}}
    left_out = spark.read.parquet(f"{tmp_path}/left_out").collect()
    assert [(r.order_name, [tuple(x) for x in r.broken_rules]) for r in left_out] == [("#1", [("line_quantity", "range")])]
    ids = [r[0] for r in read_written_store(spark, f"{tmp_path}/store").order_items.select("order_item_id").collect()]
    assert sorted(ids) == list(range(1, 2 * n + 1))


def test_comparison_counts_repeated_and_changed_rows(spark):
    store = small_store(spark)
    other = store.replace(channels=store.channels.unionByName(store.channels),
                          customers=store.customers.withColumn("phone", F.when(F.col("customer_id") < 3, "1")))
    found = by_table(compare_stores(store, other))
    assert found["channels"] == (1, 2, 0, 1) and found["customers"] == (15, 15, 2, 2) and found["orders"] == (15, 15, 0, 0)


def test_stored_tables_come_back(spark, sf0001, tmp_path):
    store = read_store(spark, sf0001)
    once = store.products.groupBy("sku").count().where("count = 1")
    found = by_table(export_round_trip(store.replace(products=store.products.join(once, "sku", "left_semi")), str(tmp_path)))
    assert all(source > 0 and (missing, extra) == (0, 0) for source, _, missing, extra in found.values())
