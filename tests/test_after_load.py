"""Reports and corrections on the store as it stands after a load.

The order rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cartwright import jobs
from cartwright.plans import audits as A
from cartwright.plans import reports as R
from cartwright.plans.customers import merge_customers
from cartwright.plans.ingest import plan_load
from cartwright.sources.tables import empty_store, read_export_lines, read_store
from conftest import assert_same_rows, rows_of_spark
from test_golden import BATCH_A, BATCH_B, load

SAME_PERSON = ("#9,ANN@example.com ,Ann,Lee,111,1 Oak St,,Reno,NV,US,08901,2025-06-01 10:00:00,paid,fulfilled,"
               "10.00,0,0,0,10.00,1,10.00,0,TEE,Tee,S,Online\n")


@pytest.fixture(scope="module")
def loaded(spark, odd):
    return plan_load(read_store(spark, odd), read_export_lines(spark, odd), jobs.REPORT_LOAD_TIME,
                     tables=["channels", "orders"]).store


def test_channel_report_equals_report_on_loaded_tables(spark, odd, loaded):
    expected = R.channel_performance(loaded.channels, loaded.orders)
    assert_same_rows(rows_of_spark(jobs.channel_performance_after_load(spark, odd)), rows_of_spark(expected), ordered=True)


def test_month_reports_equal_reports_on_loaded_tables(spark, odd, loaded):
    after = R.monthly_revenue_growth(loaded.orders)
    assert_same_rows(rows_of_spark(jobs.monthly_revenue_after_load(spark, odd)), rows_of_spark(after), ordered=True)
    before = R.monthly_revenue_growth(read_store(spark, odd).orders)
    assert_same_rows(rows_of_spark(jobs.months_restated_by_load(spark, odd)), rows_of_spark(A.restated_months(before, after)))


def test_latest_statuses_restate_revenue(spark):
    result = load(spark, empty_store(spark), ("a", BATCH_A), ("b", BATCH_B))
    updated = A.with_latest_statuses(result.store.orders, result.staged)
    months = {r.month: tuple(r)[1:] for r in A.revenue_restated_by_status(updated).collect()}
    assert months == {"2025-01": (D("172.00"), D("172.00"), 0, 0), "2025-03": (D("189.41"), D("248.01"), 1, 0),
                      "2025-04": (D("0.00"), D("0.00"), 0, 0), "2025-05": (D("117.20"), D("117.20"), 0, 0)}
    again = A.with_latest_statuses(updated.drop("status_before"), result.staged)
    assert again.where("NOT financial_status <=> status_before").count() == 0


def test_merged_customer_keeps_all_orders_and_addresses(spark, tmp_path):
    store = load(spark, empty_store(spark), ("a", BATCH_A), ("b", SAME_PERSON)).store
    people = {r.normalized_email: tuple(r)[1:] for r in merge_customers(store, str(tmp_path / "merged")).collect()}
    assert people["ann@example.com"] == (2, 4, 3, D("318.21"), 2)
    assert people["cy@example.com"] == (1, 1, 0, D("0.00"), 1)
    assert sum(p[0] for p in people.values()) == store.customers.count()
    kept = spark.read.parquet(str(tmp_path / "merged/customers")).select("customer_id")
    for table in ("orders", "addresses"):
        moved = spark.read.parquet(str(tmp_path / "merged" / table))
        assert moved.columns == store.table(table).columns
        assert moved.join(kept, "customer_id", "left_anti").count() == 0
