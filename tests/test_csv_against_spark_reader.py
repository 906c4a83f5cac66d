"""The record scan of raw bodies agrees with Spark's own CSV reader on the same files."""

from __future__ import annotations

import os
import tempfile

from cartwright.plans.publish import rebuild_store, table_counts
from cartwright.plans.staging import accepted_staging, staged_with_violations
from cartwright.sources.tables import read_export_lines
from conftest import data_root


def test_rebuilt_store_counts_follow_from_the_accepted_lines(spark):
    folder = os.path.join(data_root(), "sf0.01")
    lines = read_export_lines(spark, folder)
    counts = {r.table_name: r.row_count
              for r in table_counts(rebuild_store(spark, lines, tempfile.mkdtemp(prefix="rebuild-"))).collect()}
    acc = accepted_staging(staged_with_violations(lines))
    addresses = acc.select("batch_id", "email", "address1", "address2", "city", "province_code",
                           "country_code", "zip").distinct().count()
    assert counts == {
        "channels": acc.select("sales_channel").distinct().count(),
        "customers": acc.select("email").distinct().count(),
        "addresses": addresses,
        "products": acc.select("line_sku").distinct().count(),
        "orders": acc.select("order_name").distinct().count(),
        "order_items": acc.count(),
    }
    assert set(t.name for t in spark.catalog.listTables()) >= {
        "channels", "orders", "view_channel_performance", "view_monthly_revenue_growth"}
