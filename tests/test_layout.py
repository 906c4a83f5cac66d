"""The month layout writes one folder per month with rows sorted inside every file."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq

from cartwright.plans.publish import layout_orders_by_month
from cartwright.sources.tables import read_store
from conftest import data_root


def test_month_folders_and_sorted_files(spark):
    folder = os.path.join(data_root(), "sf0.01")
    orders = read_store(spark, folder).orders
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "orders")
    layout_orders_by_month(orders, out, partitions=6)
    months = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "order_month=*")))
    assert months and all(len(m) == len("order_month=2024-01") for m in months)
    total = 0
    for path in glob.glob(os.path.join(out, "order_month=*", "*.parquet")):
        table = pq.read_table(path, columns=["customer_id", "order_date"]).to_pylist()
        keys = [((r["customer_id"] is not None, r["customer_id"] or 0), r["order_date"]) for r in table]
        assert keys == sorted(keys), path
        total += len(table)
    assert total == orders.count()
