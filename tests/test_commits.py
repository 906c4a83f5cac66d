"""Commits of changes, feeds without some columns, and how the load joins frequent keys."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.jobs import load_partial_feed
from cartwright.operators.integrity import delete_orders
from cartwright.plans.commits import (
    _write_changes, commit_batches, commit_changes, commit_deletes, delete_orders_by_commit, fold_commits, read_log,
    with_commits)
from cartwright.plans.ingest import plan_load
from cartwright.schemas import EXPORT_FIELDS, FEED_DEFAULTS, RAW_EXPORT_SCHEMA
from cartwright.sources.tables import empty_store, read_export_lines, read_store, read_written_store
from conftest import assert_same_rows, data_root, rows_of_spark

LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

#: One valid order line, made up for these tests.
LINE = {"order_name": "#1", "email": "a@example.org", "address1": "1 Road", "city": "Town", "country_code": "GB",
        "created_at": "2026-01-02 03:04:05", "financial_status": "paid", "fulfillment_status": "fulfilled",
        "subtotal": "5", "tax": "0", "shipping": "0", "discount": "0", "total": "5", "line_quantity": "1",
        "line_price": "5", "line_sku": "S", "line_title": "Thing", "sales_channel": "Web"}


def _lines(spark, rows):
    made = [("b", n + 2, *[{**LINE, **row}.get(c) for c in EXPORT_FIELDS]) for n, row in enumerate(rows)]
    return spark.createDataFrame(made, RAW_EXPORT_SCHEMA)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_committed_changes_give_the_loaded_store(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    store = read_store(spark, folder)
    result = plan_load(store, read_export_lines(spark, folder), LOAD_TIME)
    target = tempfile.mkdtemp(prefix="commits-")
    changes = commit_changes(spark, result, target).collect()
    after = with_commits(spark, store, target)
    for table, expected in result.store.items():
        assert_same_rows(rows_of_spark(after.table(table)), rows_of_spark(expected))
        inserts = sum(r.row_count for r in changes if r.table_name == table and r.change == "insert")
        assert expected.count() == store.table(table).count() + inserts
    assert {r.table_name for r in changes if r.change == "update"} <= {"customers", "products"}
    before = {tuple(r) for r in store.customers.select("customer_id", "first_name", "last_name").collect()}
    renamed = Counter(r.email for r in result.store.customers.join(store.customers.select("customer_id").distinct(),
                                                                   "customer_id", "left_semi").collect()
                      if (r.customer_id, r.first_name, r.last_name) not in before)
    if folder_name != "odd":  # there ids repeat, so that rows can't be told apart by them
        assert renamed == {r.natural_key: r.row_count for r in changes if (r.table_name, r.change) == ("customers", "update")}


def test_each_batch_is_a_commit_and_commits_can_be_folded(spark, sf0001):
    store, lines = read_store(spark, sf0001), read_export_lines(spark, sf0001)
    target = tempfile.mkdtemp(prefix="commits-")
    result = plan_load(store, lines, LOAD_TIME)
    commit_batches(spark, result, target)
    log = read_log(spark, target).orderBy("seq").collect()
    assert [r.batch_id for r in log] == sorted(r.batch_id for r in result.batches.collect())
    half = log[len(log) // 2]
    earlier = plan_load(store, lines.where(F.col("batch_id") <= half.batch_id), LOAD_TIME).store
    for table, rows in with_commits(spark, store, target, half.seq).items():
        assert_same_rows(rows_of_spark(rows), rows_of_spark(earlier.table(table)))

    doomed = result.store.orders.where("order_id % 100 = 7")
    delete_orders_by_commit(spark, store, target, doomed)
    expected = delete_orders(result.store, doomed)
    written = spark.read.parquet(f"{target}/changes/orders").where("change = 'delete'")
    assert 0 < written.count() == doomed.count() < result.store.orders.count() / 50
    commit_deletes(spark, target, {"addresses": store.addresses.limit(0)})
    for after in (with_commits(spark, store, target), fold_commits(spark, store, target), with_commits(spark, store, target)):
        for table, rows in after.items():
            assert_same_rows(rows_of_spark(rows), rows_of_spark(expected.table(table).select(*rows.columns)))
    # A row that is added again after it was deleted is there.
    commit_batches(spark, plan_load(with_commits(spark, store, target), lines, LOAD_TIME), target)
    again = with_commits(spark, store, target).orders
    assert again.join(doomed, "shopify_order_name", "left_semi").count() >= doomed.join(
        result.added["orders"], "order_id", "left_semi").count() > 0


def test_feed_without_columns_takes_defaults(spark):
    feed = _lines(spark, [{"line_price": "2"}, {"order_name": "#2", "line_quantity": "3"}, {}]).drop(*FEED_DEFAULTS)
    out = load_partial_feed(spark, empty_store(spark), feed, tempfile.mkdtemp(prefix="feed-") + "/store", LOAD_TIME)
    rows = {r.shopify_order_name: r for r in out.collect()}
    assert {n: (r.line_count, str(r.net_revenue)) for n, r in rows.items()} == {"#1": (2, "7.00"), "#2": (1, "15.00")}
    for r in rows.values():
        assert (r.financial_status, r.fulfillment_status, str(r.tax_amount), r.email) == (
            "pending", "unfulfilled", "0.00", "a@example.org")


def test_load_splits_a_product_that_holds_a_third_of_all_lines(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.shuffle.partitions": "40",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name, None) for name in settings}
    rows = [{"order_name": f"#{n}", "line_sku": "S" if n % 3 == 0 else f"S{n}"} for n in range(6000)]
    lines = _lines(spark, rows).repartition(8)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        items = plan_load(empty_store(spark), lines, LOAD_TIME).added["order_items"]
        assert len(items.collect()) == len(rows)
        assert "skew=true" in items._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_single_commit_is_written_where_its_rows_are(spark, tmp_path):
    """A shuffle by commit would bring all of them into one file."""
    rows = spark.range(0, 300, 1, 3).selectExpr("id AS channel_id", "'insert' AS change", "'c' AS commit")
    _write_changes(str(tmp_path), {"channels": rows})
    assert len(list(tmp_path.glob("changes/channels/commit=c/*.parquet"))) == 3


def test_rows_are_looked_up_by_id_only_after_deletes(spark, tmp_path):
    store = empty_store(spark)
    commit_changes(spark, plan_load(store, _lines(spark, [{}, {"order_name": "#2"}]), LOAD_TIME), str(tmp_path))

    def joins(table):
        return with_commits(spark, store, str(tmp_path)).table(table)._jdf.queryExecution().analyzed().toString().count("LeftAnti")

    assert joins("orders") == 0
    commit_deletes(spark, str(tmp_path), {"orders": spark.createDataFrame([(1,)], "order_id long")})
    assert joins("orders") == 1 and joins("customers") == 0
    assert [r.order_id for r in with_commits(spark, store, str(tmp_path)).orders.collect()] == [2]


def test_added_orders_are_read_from_the_written_table(spark, tmp_path, monkeypatch):
    """Making them again would repeat their joins."""
    load = jobs.P.ingest_batches

    def written_only(*args, **kwargs):
        return None, load(*args, **kwargs)[1]

    monkeypatch.setattr(jobs.P, "ingest_batches", written_only)
    first = load_partial_feed(spark, empty_store(spark), _lines(spark, [{}]), f"{tmp_path}/one", LOAD_TIME)
    assert [r.shopify_order_name for r in first.collect()] == ["#1"]
    stored = read_written_store(spark, f"{tmp_path}/one")
    more = load_partial_feed(spark, stored, _lines(spark, [{}, {"order_name": "#2"}]), f"{tmp_path}/two", LOAD_TIME)
    assert [(r.shopify_order_name, r.line_count) for r in more.collect()] == [("#2", 1)]
