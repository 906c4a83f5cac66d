"""Generic merge steps against plain-Python versions, on rows with NULLs and repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwright.operators.merge import (
    column_defaults, distinct_rows, insert_if_absent, pick_per_key, upsert_columns)
from cartwright.plans.ingest import per_order_rows
from cartwright.schemas import FEED_DEFAULTS, RAW_EXPORT_SCHEMA

ROWS = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", None, None), ("b", 2, "z"), (None, 5, "n"),
        (None, 5, "n")]
SCHEMA = "k string, n int, v string"


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, distinct_rows(df, ["k", "n", "v"]).collect()), key=repr) == \
        sorted(set(ROWS), key=repr)


def test_pick_per_key_keeps_one_whole_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.k: (r.n, r.v) for r in pick_per_key(df, ["k"], [F.col("n")], ["n", "v"]).collect()}
    expected = {}
    for k, n, v in ROWS:
        if k not in expected or (n is not None and (expected[k][0] is None or n > expected[k][0])):
            expected[k] = (n, v)
    assert got == expected


def test_insert_if_absent_and_upsert(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], SCHEMA)
    batch = spark.createDataFrame([("a", 9, None), ("c", 3, "new")], SCHEMA)
    inserted = sorted(map(tuple, insert_if_absent(target, batch, ["k"]).collect()))
    assert inserted == [("a", 1, "old"), ("b", 2, "keep"), ("c", 3, "new")]
    upserted = sorted(map(tuple, upsert_columns(target, batch, ["k"], ["v"]).collect()))
    # A NULL in the batch replaces the stored value; other columns stay.
    assert upserted == [("a", 1, None), ("b", 2, "keep"), ("c", 3, "new")]


def test_column_defaults_fill_only_omitted_columns(spark):
    given = spark.createDataFrame([("#1", None)], "order_name string, tax string")
    row = column_defaults(given, FEED_DEFAULTS, RAW_EXPORT_SCHEMA).first()
    assert row.tax is None
    assert (row.financial_status, row.fulfillment_status, row.shipping, row.email) == ("pending", "unfulfilled", "0.00", None)


def test_time_of_an_order_is_aggregated_once(spark):
    """It ranks the lines of an order, so it need not be among the values as well."""
    fields = ["order_name string", "batch_id string", "line_no long", "email string", "sales_channel string", "created_at timestamp",
              "financial_status string", "fulfillment_status string", *[f"{c} decimal(10,2)" for c in ("subtotal", "tax", "shipping", "discount", "total")]]
    time = dt.datetime(1969, 12, 31, 23, 59, 58, 7)
    rows = per_order_rows(spark.createDataFrame([("#1", "a", 1, "x", "web", time, "paid", "fulfilled", *[None] * 5)], ", ".join(fields)))
    assert rows.first().f_created_at == time
    assert "created_at, created_at#" not in rows._jdf.queryExecution().analyzed().toString().split("Aggregate")[1].split("\n")[0]
