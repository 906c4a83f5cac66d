"""The set-based load equals applying the accepted batches one by one, in order.

The brute-force side runs in DuckDB: for each accepted batch in ascending id order it
inserts and updates the six tables exactly as a transactional store would, numbering
new rows after the current maximum id, and counts what the batch added. The Spark load
computes all batches at once.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartwright.plans.ingest import plan_load
from cartwright.sources.tables import read_export_lines, read_store
from conftest import assert_same_rows, data_root, norm

LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

STEPS = """
INSERT INTO channels
SELECT (SELECT coalesce(max(channel_id), 0) FROM channels) + row_number() OVER (ORDER BY name), name, $lt
FROM (SELECT DISTINCT sales_channel AS name FROM b WHERE sales_channel NOT IN (SELECT channel_name FROM channels));

CREATE OR REPLACE TEMP TABLE chosen_c AS
SELECT DISTINCT ON (email) email, first_name, last_name, phone FROM b ORDER BY email, created_at DESC, line_no;
UPDATE customers SET first_name = c.first_name, last_name = c.last_name FROM chosen_c c WHERE customers.email = c.email;
INSERT INTO customers
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY email),
       NULL, email, first_name, last_name, phone, $lt
FROM chosen_c WHERE email NOT IN (SELECT email FROM customers);

INSERT INTO addresses
SELECT (SELECT coalesce(max(address_id), 0) FROM addresses)
         + row_number() OVER (ORDER BY email, address1 NULLS FIRST, address2 NULLS FIRST, city NULLS FIRST,
                              province_code NULLS FIRST, country_code NULLS FIRST, zip NULLS FIRST),
       (SELECT min(customer_id) FROM customers c WHERE c.email = t.email),
       address1, address2, city, province_code, country_code, zip
FROM (SELECT DISTINCT email, address1, address2, city, province_code, country_code, zip FROM b) t;

CREATE OR REPLACE TEMP TABLE chosen_p AS
SELECT DISTINCT ON (line_sku) line_sku, line_title, line_variant, line_price FROM b ORDER BY line_sku, created_at DESC, line_no;
UPDATE products SET unit_price = p.line_price FROM chosen_p p WHERE products.sku = p.line_sku;
INSERT INTO products
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY line_sku),
       line_sku, line_title, line_variant, line_price, $lt
FROM chosen_p WHERE line_sku NOT IN (SELECT sku FROM products);

CREATE OR REPLACE TEMP TABLE chosen_o AS
SELECT DISTINCT ON (order_name) * FROM b ORDER BY order_name, created_at DESC, line_no;
INSERT INTO orders
SELECT (SELECT coalesce(max(order_id), 0) FROM orders) + row_number() OVER (ORDER BY order_name),
       order_name,
       (SELECT min(customer_id) FROM customers c WHERE c.email = o.email),
       (SELECT min(channel_id) FROM channels ch WHERE ch.channel_name = o.sales_channel),
       created_at, financial_status, fulfillment_status, subtotal, tax, shipping, discount, total
FROM chosen_o o WHERE order_name NOT IN (SELECT shopify_order_name FROM orders);

INSERT INTO order_items
SELECT (SELECT coalesce(max(order_item_id), 0) FROM order_items) + row_number() OVER (ORDER BY line_no),
       (SELECT min(order_id) FROM orders o WHERE o.shopify_order_name = b.order_name),
       (SELECT min(product_id) FROM products p WHERE p.sku = b.line_sku),
       line_quantity, line_price, line_discount
FROM b;
"""


def sequential_load(folder: str, accepted_rows):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["channels", "customers", "addresses", "products", "orders", "order_items"]:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/shop_{t}.parquet')")
    con.register("staged_df", accepted_rows)
    con.execute("CREATE TABLE staged AS SELECT * FROM staged_df")
    batches = [r[0] for r in con.execute("SELECT DISTINCT batch_id FROM staged ORDER BY batch_id").fetchall()]
    steps = STEPS.replace("$lt", "TIMESTAMPTZ '2026-07-01 00:00:00+00'")
    counted = ["orders", "customers", "products", "channels"]

    def sizes():
        return [con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in counted]

    report = []
    for batch in batches:
        con.execute("CREATE OR REPLACE TEMP TABLE b AS SELECT * FROM staged WHERE batch_id = ?", [batch])
        before = sizes()
        for stmt in [s for s in steps.split(";") if s.strip()]:
            con.execute(stmt)
        orders, *others = [after - b for after, b in zip(sizes(), before, strict=True)]
        lines, names = con.execute("SELECT count(*), count(DISTINCT order_name) FROM b").fetchone()
        report.append((batch, True, lines, orders, names - orders, *others))
    return con, report


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_set_based_load_equals_batch_by_batch(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    result = plan_load(read_store(spark, folder), read_export_lines(spark, folder), LOAD_TIME)
    accepted = result.staged.toPandas()
    con, report = sequential_load(folder, accepted)
    for table, df in result.store.items():
        expected = [tuple(norm(v) for v in r) for r in con.execute(f"SELECT * FROM {table}").fetchall()]
        actual = [tuple(norm(v) for v in r) for r in df.collect()]
        assert_same_rows(actual, expected)
    batches = [tuple(r) for r in result.batches.orderBy("batch_id").collect()]
    assert [r for r in batches if r[1]] == report
    assert all(r[2:] == (0,) * 6 for r in batches if not r[1])
    assert len(batches) == read_export_lines(spark, folder).select("batch_id").distinct().count()


def test_partial_load_builds_the_same_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    store, lines = read_store(spark, folder), read_export_lines(spark, folder)
    full = plan_load(store, lines, LOAD_TIME).store
    part = plan_load(store, lines, LOAD_TIME, tables=["orders"]).store
    assert part.addresses is None and part.order_items is None and part.products is None
    for name in ["orders", "customers", "channels"]:
        a = sorted(map(tuple, part.table(name).collect()), key=repr)
        b = sorted(map(tuple, full.table(name).collect()), key=repr)
        assert a == b, name
