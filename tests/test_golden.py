"""A hand-checked ten-line export (batch A), a second batch (B), reloads, rejections, deletes.

The rows are made up for the test. They cover identical lines, a NULL name, NULL line
discounts, a half-cent mean, a spend tie, a month without paid orders and a month with
zero revenue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwright.operators import integrity as I
from cartwright.plans import reports as R
from cartwright.plans.ingest import plan_load
from cartwright.plans.staging import batch_acceptance, typed_staging
from cartwright.schemas import EXPORT_FIELDS, RAW_EXPORT_SCHEMA
from cartwright.sources.tables import empty_store
from conftest import split_records

LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
HEADER = ",".join(EXPORT_FIELDS)

BATCH_A = """#1,ann@example.com,Ann,Lee,111,1 Oak St,,Reno,NV,US,08901,2025-01-05 10:00:00,paid,fulfilled,110.00,8.80,0,0,118.80,2,45.00,0,TEE,Tee,S,Online
#1,ann@example.com,Ann,Lee,111,1 Oak St,,Reno,NV,US,08901,2025-01-05 10:00:00,paid,fulfilled,110.00,8.80,0,0,118.80,1,20.00,0,MUG,Mug,White,Online
#2,bob@example.com,Bob,,222,2 Elm St,,Reno,NV,US,08901,2025-01-31 23:59:59,paid,fulfilled,40.00,3.20,10,0,53.20,1,20.00,0,MUG,Mug,White,Market
#2,bob@example.com,Bob,,222,2 Elm St,,Reno,NV,US,08901,2025-01-31 23:59:59,paid,fulfilled,40.00,3.20,10,0,53.20,1,20.00,0,MUG,Mug,White,Market
#3,ann@example.com,Ann,Lee,111,"9 Bay Rd, Rear",,Reno,NV,US,08901,2025-02-10 09:00:00,refunded,unfulfilled,35.00,2.80,10,0,47.80,1,35.00,0,HAT,Hat,Black,Online
#4,ann@example.com,Ann,Lee,111,1 Oak St,,Reno,NV,US,08901,2025-03-01 00:00:00,paid,fulfilled,180.00,14.41,0,5,189.41,1,180.00,2.50,JKT,Jacket,XL,Online
#5,cy@example.com,Cy,Fox,333,3 Ash St,,Reno,NV,US,08901,2025-03-15 12:00:00,pending,unfulfilled,45.00,3.60,10,0,58.60,1,45.00,0,TEE,Tee,S,Wholesale
#6,di@example.com,Di,Ng,444,4 Fir St,,Reno,NV,US,08901,2025-04-02 08:00:00,paid,fulfilled,50.00,0,0,50,0.00,1,45.00,,TEE,Tee,S,Market
#6,di@example.com,Di,Ng,444,4 Fir St,,Reno,NV,US,08901,2025-04-02 08:00:00,paid,fulfilled,50.00,0,0,50,0.00,1,5.00,,PIN,Pin,,Market
#7,di@example.com,Di,Ng,444,4 Fir St,,Reno,NV,US,08901,2025-05-20 18:30:00,paid,fulfilled,40.00,3.20,10,0,53.20,2,20.00,0,MUG,Mug,White,Market
"""

BATCH_B = """#5,cy@example.com,Cyrus,,999,3 Ash St,,Reno,NV,US,08901,2025-03-15 12:00:00,paid,fulfilled,48.00,3.84,10,0,61.84,1,48.00,0,TEE,New Tee,S,Wholesale
#8,ed@example.com,Ed,Oz,555,5 Yew St,,Reno,NV,US,08901,2025-05-25 11:00:00,paid,fulfilled,50.00,4.00,10,0,64.00,1,50.00,0,TEE,New Tee,S,POS
"""


def export_rows(batch_id: str, text: str) -> list[tuple]:
    return [(batch_id, i + 2, *fields) for i, fields in enumerate(split_records(HEADER + "\n" + text))]


def lines_df(spark, *batches):
    rows = []
    for batch_id, text in batches:
        rows += export_rows(batch_id, text)
    return spark.createDataFrame(rows, RAW_EXPORT_SCHEMA)


def load(spark, store, *batches, **kwargs):
    return plan_load(store, lines_df(spark, *batches), LOAD_TIME, **kwargs)


def counts(store):
    return {name: df.count() for name, df in store.items()}


@pytest.fixture(scope="module")
def after_a(spark):
    return load(spark, empty_store(spark), ("a.csv", BATCH_A))


def test_batch_a_channel_performance(after_a):
    s = after_a.store
    rows = [tuple(r) for r in R.channel_performance(s.channels, s.orders).collect()]
    assert rows == [("Online", 2, D("308.21"), D("154.11"), D("5.00")),
                    ("Market", 3, D("106.40"), D("35.47"), D("50.00"))]


def test_batch_a_customer_lifetime_value(after_a):
    s = after_a.store
    rows = sorted(tuple(r) for r in R.customer_lifetime_value(s.customers, s.orders).collect())
    ts = dt.datetime
    assert rows == [
        (1, "ann@example.com", "Ann Lee", 2, D("308.21"), ts(2025, 1, 5, 10), ts(2025, 3, 1), 1),
        (2, "bob@example.com", None, 1, D("53.20"), ts(2025, 1, 31, 23, 59, 59), ts(2025, 1, 31, 23, 59, 59), 2),
        (4, "di@example.com", "Di Ng", 2, D("53.20"), ts(2025, 4, 2, 8), ts(2025, 5, 20, 18, 30), 3),
    ]


def test_batch_a_product_sales(after_a):
    s = after_a.store
    rows = [tuple(r) for r in R.product_sales_performance(s.products, s.order_items, s.orders).collect()]
    assert rows == [("PIN", "Pin", None, 1, D("5.00"), None, None),
                    ("JKT", "Jacket", "XL", 1, D("180.00"), D("2.50"), D("177.50")),
                    ("MUG", "Mug", "White", 5, D("100.00"), D("0.00"), D("100.00")),
                    ("TEE", "Tee", "S", 3, D("135.00"), D("0.00"), D("90.00"))]


def test_batch_a_monthly_growth(after_a):
    rows = [tuple(r) for r in R.monthly_revenue_growth(after_a.store.orders).collect()]
    assert rows == [("2025-01", 2, D("172.00"), None, None),
                    ("2025-03", 1, D("189.41"), D("172.00"), D("10.12")),
                    ("2025-04", 1, D("0.00"), D("189.41"), D("-100.00")),
                    ("2025-05", 1, D("53.20"), D("0.00"), None)]


def test_batch_a_table_sizes(after_a):
    assert counts(after_a.store) == {"channels": 3, "customers": 4, "addresses": 5, "products": 5,
                                     "orders": 7, "order_items": 10}


def test_reload_same_batch_doubles_lines_and_addresses(spark, after_a):
    again = load(spark, after_a.store, ("a.csv", BATCH_A))
    assert counts(again.store) == {"channels": 3, "customers": 4, "addresses": 10, "products": 5,
                                   "orders": 7, "order_items": 20}
    s = again.store
    before = {r.sku: r for r in R.product_sales_performance(after_a.store.products, after_a.store.order_items,
                                                            after_a.store.orders).collect()}
    for r in R.product_sales_performance(s.products, s.order_items, s.orders).collect():
        assert r.total_units_sold == 2 * before[r.sku].total_units_sold
        assert r.gross_revenue == 2 * before[r.sku].gross_revenue


def test_batch_b_after_a(spark, after_a):
    after_b = load(spark, after_a.store, ("b.csv", BATCH_B))
    s = after_b.store
    assert counts(s) == {"channels": 4, "customers": 5, "addresses": 7, "products": 5, "orders": 8,
                         "order_items": 12}
    cy = s.customers.where("email = 'cy@example.com'").first()
    assert (cy.customer_id, cy.first_name, cy.last_name, cy.phone) == (3, "Cyrus", None, "333")
    tee = s.products.where("sku = 'TEE'").first()
    assert (tee.unit_price, tee.title) == (D("50.00"), "Tee")
    o5 = s.orders.where("shopify_order_name = '#5'").first()
    assert (o5.financial_status, o5.total_price) == ("pending", D("58.60"))
    assert s.order_items.where(f"order_id = {o5.order_id}").count() == 2


def test_both_batches_in_one_load_equal_two_loads(spark, after_a):
    two = load(spark, after_a.store, ("b.csv", BATCH_B)).store
    one = load(spark, empty_store(spark), ("a.csv", BATCH_A), ("b.csv", BATCH_B)).store
    for name, df in one.items():
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, two.table(name).collect())), name


def test_replay_safe_reloads(spark):
    a = load(spark, empty_store(spark), ("a.csv", BATCH_A), replay_safe=True)
    aa = load(spark, a.store, ("a.csv", BATCH_A), replay_safe=True)
    assert counts(aa.store) == {"channels": 3, "customers": 4, "addresses": 5, "products": 5,
                                "orders": 7, "order_items": 10}
    ab = load(spark, a.store, ("b.csv", BATCH_B), replay_safe=True)
    assert counts(ab.store) == {"channels": 4, "customers": 5, "addresses": 6, "products": 5,
                                "orders": 8, "order_items": 11}


def _changed_line(line_no: int, column: str, value: str | None) -> str:
    fields = list(next(iter(split_records(HEADER + "\n" + BATCH_A.splitlines()[line_no - 2] + "\n"))))
    fields[EXPORT_FIELDS.index(column)] = value
    quoted = ['' if f is None else ('"' + f.replace('"', '""') + '"' if (',' in f or f == '') else f)
              for f in fields]
    return ",".join(quoted)


def _with_change(column, value):
    lines = BATCH_A.splitlines()
    lines[5] = _changed_line(7, column, value)  # order #4, the batch's sixth line
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("column,value", [
    ("sales_channel", None), ("email", None), ("line_sku", None), ("order_name", None), ("city", None),
    ("financial_status", None), ("tax", None), ("line_quantity", "0"), ("total", "-0.01"),
    ("total", "100000000.00"), ("total", "1,5"), ("line_quantity", "2.0"), ("province_code", "ABCDEFGHIJK"),
])
def test_rejected_batch_changes_nothing(spark, column, value):
    verdict = batch_acceptance(lines_df(spark, ("a.csv", _with_change(column, value)))).first()
    assert verdict.accepted is False and verdict.violations >= 1
    result = load(spark, empty_store(spark), ("a.csv", _with_change(column, value)))
    assert sum(counts(result.store).values()) == 0
    assert result.batches.first().lines_loaded == 0


def test_accepted_changes(spark):
    typed = typed_staging(lines_df(spark, ("a.csv", _with_change("line_price", "1.005"))))
    assert typed.where("order_name = '#4'").first().line_price == D("1.01")
    paid_upper = load(spark, empty_store(spark), ("a.csv", _with_change("financial_status", "Paid")))
    assert paid_upper.batches.first().accepted
    rows = {r.channel_name: r.total_orders
            for r in R.channel_performance(paid_upper.store.channels, paid_upper.store.orders).collect()}
    assert rows["Online"] == 1
    upper_email = load(spark, empty_store(spark), ("a.csv", _with_change("email", "Ann@example.com")))
    assert upper_email.store.customers.count() == 5


def test_integrity_checks_find_injected_faults(spark, after_a):
    s = after_a.store
    dup = s.products.where("sku = 'TEE'").withColumn("product_id", s.products.product_id + 100)
    bad = s.replace(products=s.products.unionByName(dup))
    found = I.check_unique(bad).where("column_name = 'sku'").collect()
    assert [(r.key_value, r.occurrences) for r in found] == [("TEE", 2)]
    line = s.order_items.limit(1)
    orphan = line.withColumn("order_id", line.order_id + 1000).withColumn("order_item_id", line.order_item_id + 1000)
    null_order = line.withColumn("order_id", line.order_id * 0 + None).withColumn(
        "order_item_id", line.order_item_id + 2000)
    bad = s.replace(order_items=s.order_items.unionByName(orphan).unionByName(null_order.select(*s.order_items.columns)))
    found = I.check_foreign_keys(bad).collect()
    assert len(found) == 1 and found[0].column_name == "order_id"


def test_deletes(spark, after_a):
    s = after_a.store
    one = s.orders.where("shopify_order_name = '#1'").select("order_id")
    after = I.delete_orders(s, one)
    assert (after.orders.count(), after.order_items.count()) == (6, 8)
    blocked = {(r.entity, r.row_id): r.blocked for r in I.blocked_deletes(s).collect()}
    online = s.channels.where("channel_name = 'Online'").first().channel_id
    hat = s.products.where("sku = 'HAT'").first().product_id
    assert blocked[("customer", 3)] and blocked[("channel", online)] and blocked[("product", hat)]
    five = s.orders.where("shopify_order_name = '#5'").select("order_id")
    after5 = I.delete_orders(s, five)
    gone = I.delete_customers(after5, after5.customers.where("customer_id = 3").select("customer_id"))
    assert (gone.customers.count(), gone.addresses.count()) == (3, 4)
