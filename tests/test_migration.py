"""Moving a store into tables with rules: refusals worked out by hand, and laws on whole tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, rows_of_spark

from cartwright.plans.migration import migrate_store
from cartwright.schemas import STORE_SCHEMAS
from cartwright.sources.tables import Store, read_store, read_written_store

DAY = dt.datetime(2025, 1, 1)


def make_store(spark, **rows):
    return Store(**{t: spark.createDataFrame(rows.get(t, []), schema) for t, schema in STORE_SCHEMAS.items()})


def order(order_id, name, customer, channel=1, total=1):
    return (order_id, name, customer, channel, DAY, "paid", "fulfilled", *map(Decimal, (1, 0, 0, 0, total)))


def test_refusals_spread_along_references_and_free_their_values(spark, tmp_path):
    money = Decimal(1)
    store = make_store(
        spark,
        channels=[(1, "web", DAY), (2, "x" * 51, DAY), (3, "x" * 50 + "  ", DAY), (4, "web", None)],
        # 11 would hold the address of 12 first, but has a phone that is too long.
        customers=[(11, None, "a@x", None, None, "1" * 51, DAY), (12, "s1", "a@x", None, None, None, DAY),
                   (13, None, "a@x", None, None, None, DAY), (14, "s1", None, None, None, None, DAY), (15, "s1", "b@x", None, None, None, DAY)],
        addresses=[(21, 11, "Road 1", None, "Town", None, "DE", None), (22, None, "Road 1", None, "Town", None, "DE", None)],
        products=[(31, "A", "t", None, money, DAY), (32, "A", "t", None, -money, DAY), (33, "A", "t", None, money, DAY)],
        orders=[order(41, "#1", 11), order(42, "#1", 12), order(43, "#2", None, 2), order(44, "#2", 99, None, -1), order(45, "#1", 12)],
        order_items=[(51, 41, 31, 1, money, None), (52, 42, 31, 1, money, money), (53, 42, 32, 0, money, None), (54, None, None, None, money, None),
                     (55, 45, 31, 1, money, None)])
    refused = migrate_store(store, str(tmp_path), prefix="old_")
    assert sorted((r.table_name, r.row_id, r.rules) for r in refused.collect()) == [
        ("old_addresses", 21, ["foreign_key"]),
        ("old_channels", 2, ["length"]), ("old_channels", 4, ["unique"]),
        ("old_customers", 11, ["length"]), ("old_customers", 13, ["unique"]), ("old_customers", 14, ["not_null", "unique"]),
        ("old_customers", 15, ["unique"]),
        ("old_order_items", 51, ["foreign_key"]), ("old_order_items", 53, ["foreign_key", "range"]), ("old_order_items", 54, ["not_null"]),
        ("old_order_items", 55, ["foreign_key"]),
        ("old_orders", 41, ["foreign_key"]), ("old_orders", 43, ["foreign_key"]), ("old_orders", 44, ["foreign_key", "range"]),
        ("old_orders", 45, ["unique"]),
        ("old_products", 32, ["range", "unique"]), ("old_products", 33, ["unique"])]


def test_rows_with_one_id_are_all_refused(spark, tmp_path):
    store = make_store(spark, channels=[(1, "web", DAY), (1, "shop", DAY), (2, "app", DAY), (None, "fax", DAY)])
    refused = migrate_store(store, str(tmp_path)).collect()
    assert sorted((r.row_id or 0, r.rules) for r in refused) == [(0, ["not_null"]), (1, ["unique"]), (1, ["unique"])]


def test_moved_rows_keep_all_rules_and_no_row_is_lost(spark, odd, tmp_path):
    store = read_store(spark, odd)
    refused = migrate_store(store, f"{tmp_path}/first")
    assert refused.count() > 0
    moved = read_written_store(spark, f"{tmp_path}/first/store")
    for table, rows in store.items():
        quarantine = spark.read.parquet(f"{tmp_path}/first/quarantine/{table}").drop("rules")
        assert_same_rows(rows_of_spark(moved.table(table).unionByName(quarantine)), rows_of_spark(rows))
    assert migrate_store(moved, f"{tmp_path}/second").count() == 0
