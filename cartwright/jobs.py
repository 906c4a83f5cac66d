"""Ready-to-run jobs over a folder of store and export tables.

Every function takes a Spark session and the folder that holds the Parquet tables
``shop_channels``, ``shop_customers``, ``shop_addresses``, ``shop_products``,
``shop_orders``, ``shop_order_items``, ``export_lines`` and ``export_files`` (each as
``<name>.parquet``), and returns a DataFrame. Jobs that write put their output in a
new folder below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import integrity as I
from cartwright.operators.lookup import landed_lookup
from cartwright.operators.merge import column_defaults
from cartwright.plans import audits as A
from cartwright.plans import publish as P
from cartwright.plans import reports as R
from cartwright.plans.approx import approx_spend_deciles
from cartwright.plans.commits import commit_changes
from cartwright.plans.customers import merge_customers
from cartwright.plans.ingest import added_order_headers, land, plan_load
from cartwright.plans.migration import migrate_store
from cartwright.plans.key_layout import layout_by_key, profile_keys
from cartwright.plans.live_revenue import revenue_after_each_batch
from cartwright.plans.pricing import price_orders
from cartwright.plans.replay import load_twice
from cartwright.plans.round_trip import export_round_trip
from cartwright.plans.staging import (
    accepted_staging, batch_acceptance, batch_violations, staged_with_violation_counts, typed_staging)
from cartwright.schemas import FEED_DEFAULTS, RAW_EXPORT_SCHEMA
from cartwright.session import fresh_dir
from cartwright.sources.csv_files import (
    files_with_bad_width, scan_export_bodies, scanned_to_export_lines, write_export_csv)
from cartwright.sources.tables import Store, read_export_lines, read_parquet_table, read_store

# One fixed load instant for jobs that only report on a load, so repeated runs give
# identical rows.
REPORT_LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _store(spark, folder):
    return read_store(spark, folder)


def _lines(spark, folder):
    return read_export_lines(spark, folder)


def _accepted(spark, folder):
    # Written once, as verdicts and rows both need the converted lines.
    return accepted_staging(land(staged_with_violation_counts(_lines(spark, folder)), spark, "staging"))


def _loaded(spark, folder, **kwargs):
    return plan_load(_store(spark, folder), _lines(spark, folder), REPORT_LOAD_TIME, **kwargs)


# --- reports -----------------------------------------------------------------------

def channel_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders, revenue, average order value and discounts per sales channel."""
    s = _store(spark, folder)
    return R.channel_performance(s.channels, s.orders)


def customer_lifetime_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Paid spend, order count, first and latest order and spend decile per customer."""
    s = _store(spark, folder)
    return R.customer_lifetime_value(s.customers, s.orders)


def product_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units, gross revenue, line discounts and net revenue per product from paid orders' lines."""
    s = _store(spark, folder)
    return R.product_sales_performance(s.products, s.order_items, s.orders)


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue per UTC month with growth against the previous month that had paid orders."""
    return R.monthly_revenue_growth(_store(spark, folder).orders)


def channel_monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue per channel and month, with growth against that channel's previous paid month."""
    s = _store(spark, folder)
    return R.channel_monthly_revenue(s.channels, s.orders)


def cohort_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and their spend."""
    s = _store(spark, folder)
    return R.cohort_retention(s.customers, s.orders)


def clv_decile_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size and spend range of each customer spend decile."""
    s = _store(spark, folder)
    return R.clv_decile_summary(R.customer_lifetime_value(s.customers, s.orders))


def revenue_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the channel, customer and month reports cover the same paid revenue, and what each leaves out."""
    s = _store(spark, folder)
    return R.revenue_reconciliation(s.channels, s.customers, s.orders)


def approx_clv_deciles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer spend deciles with a bounded rank error, computed without a global sort."""
    s = _store(spark, folder)
    return approx_spend_deciles(R.customer_spend(s.customers, s.orders))


# --- reports after loading the export batches --------------------------------------

def channel_performance_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Channel performance on the store after loading every accepted export batch."""
    s = _store(spark, folder)
    return R.channel_performance(s.channels, s.orders, added_order_headers(s.orders, _accepted(spark, folder)))


def customer_lifetime_value_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lifetime value on the store after loading every accepted export batch."""
    s = _loaded(spark, folder, tables=["customers", "orders"]).store
    return R.customer_lifetime_value(s.customers, s.orders)


def product_sales_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Product sales on the store after loading; re-exported orders count their lines again."""
    s = _loaded(spark, folder, tables=["products", "order_items", "orders"]).store
    return R.product_sales_performance(s.products, s.order_items, s.orders)


def monthly_revenue_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue growth on the store after loading, late orders included in their own months."""
    return R.monthly_revenue_growth(_dated_orders_after_load(spark, folder))


def _dated_orders_after_load(spark, folder):
    """What the monthly reports need of every order, stored or added by the load."""
    orders = _store(spark, folder).orders
    used = ["order_date", "financial_status", "total_price"]
    return orders.select(*used).unionByName(added_order_headers(orders, _accepted(spark, folder)).select(*used))


def months_restated_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose paid order count or revenue the load changes."""
    before = R.monthly_revenue_growth(_store(spark, folder).orders)
    after = R.monthly_revenue_growth(_dated_orders_after_load(spark, folder))
    return A.restated_months(before, after)


# --- staging and acceptance --------------------------------------------------------

def typed_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines converted to typed staging rows, with the columns that cannot be stored."""
    return typed_staging(_lines(spark, folder))


def export_batch_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule an export line breaks that makes its batch fail to load."""
    return batch_violations(_lines(spark, folder))


def export_batch_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Per export batch: lines, orders, violations and whether it loads."""
    return batch_acceptance(_lines(spark, folder))


# --- the load, step by step --------------------------------------------------------

def channels_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The channels table after loading: stored channels plus names first seen in accepted batches."""
    return _loaded(spark, folder, tables=["channels"]).store.channels


def customers_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table after loading: new emails inserted, names of known ones overwritten."""
    return _loaded(spark, folder, tables=["customers"]).store.customers.drop("created_at")


def addresses_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The addresses table after loading, each address with its customer's email."""
    s = _loaded(spark, folder, tables=["addresses"]).store
    emails = landed_lookup(s.customers, "customer_id", "email")
    return s.addresses.join(emails, "customer_id", "left").select(
        "address_id", "email", "address1", "address2", "city", "province_code", "country_code", "zip_code")


def products_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The products table after loading: new SKUs inserted, prices of known ones overwritten."""
    return _loaded(spark, folder, tables=["products"]).store.products.drop("created_at")


def orders_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table after loading, with customer email and channel name; stored names are skipped."""
    return P.orders_with_names(_loaded(spark, folder, tables=["orders"]).store)


def order_lines_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines after loading, each with its order's name and product's SKU."""
    return P.order_lines_by_name(_loaded(spark, folder, tables=["order_items"]).store)


def new_customer_ids_of_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ids given to customers first seen in the accepted batches, after the stored ones."""
    return _loaded(spark, folder, tables=["customers"]).new_customers


def ingest_export_batches_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all batches, write the six tables, register the report views; per-batch report."""
    out_dir = out_dir or fresh_dir(spark, "store")
    result, _ = P.ingest_batches(spark, _store(spark, folder), _lines(spark, folder), out_dir)
    return result.batches


def commit_store_changes_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all batches by writing only new and changed rows; how many rows changed per table and natural key."""
    out_dir = out_dir or fresh_dir(spark, "store_changes")
    return commit_changes(spark, _loaded(spark, folder), out_dir)


def load_partial_feed(spark: SparkSession, store: Store, feed: DataFrame, out_dir: str,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Load export lines that lack columns and write the six tables; returns the orders this adds.

    Missing columns take the defaults of the store, a NULL in a column that is there stays.
    Each order comes with the number of its lines and their revenue less discounts.
    """
    lines = column_defaults(feed, FEED_DEFAULTS, RAW_EXPORT_SCHEMA)
    _, written = P.ingest_batches(spark, store, lines, out_dir, load_time)
    # New orders have ids after the stored ones, so they are read from the written table and not made again.
    last = store.orders.agg(F.coalesce(F.max("order_id"), F.lit(0))).first()[0]
    added = written.orders.where(F.col("order_id") > last)
    revenue = F.col("quantity") * F.col("unit_price") - F.coalesce("item_discount", F.lit(0))
    per_order = (written.order_items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"), F.sum(revenue).cast("decimal(22,2)").alias("net_revenue")))
    totals = added.select("order_id", "shopify_order_name").join(per_order, "order_id", "left").drop("order_id")
    return P.orders_with_names(written.replace(orders=added)).join(totals, "shopify_order_name")


def ingest_csv_files_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw CSV files, load each as one all-or-nothing batch, write the six tables."""
    out_dir = out_dir or fresh_dir(spark, "store")
    files = read_parquet_table(spark, folder, "export_files")
    scanned = scan_export_bodies(files)
    scanned = land(scanned, spark, "csv_scan")
    lines = scanned_to_export_lines(scanned)
    result, _ = P.ingest_batches(spark, _store(spark, folder), lines, out_dir,
                                 reject_batches=files_with_bad_width(scanned))
    all_files = files.select(F.col("file_name").alias("batch_id"))
    zero = F.lit(0).cast("long")
    # A file without records is in no batch report: it loads nothing, and nothing is wrong with it.
    report = all_files.join(result.batches, "batch_id", "left")
    return report.select("batch_id", F.coalesce(F.col("accepted"), F.lit(True)).alias("accepted"),
                         *[F.coalesce(F.col(c), zero).alias(c) for c in
                           ["lines_loaded", "orders_added", "orders_skipped", "customers_added",
                            "products_added", "channels_added"]])


def restart_safe_order_lines(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Replay-safe, restartable load; returns every order line afterwards."""
    state_dir = state_dir or fresh_dir(spark, "restartable")
    final = P.restart_safe_ingest(spark, _store(spark, folder), _lines(spark, folder), state_dir,
                                  load_time=REPORT_LOAD_TIME)
    return P.order_lines_by_name(final)


def orders_after_loading_twice(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all batches twice without adding anything twice; which batch added each order, and its lines."""
    out_dir = out_dir or fresh_dir(spark, "loaded_twice")
    return load_twice(spark, _store(spark, folder), _lines(spark, folder), out_dir, REPORT_LOAD_TIME)


def rebuild_store_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Create the six tables empty, load every accepted batch into them; row count per table."""
    out_dir = out_dir or fresh_dir(spark, "rebuild")
    return P.table_counts(P.rebuild_store(spark, _lines(spark, folder), out_dir))


def publish_reports_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four reports as tables and register them under their view names; row counts."""
    out_dir = out_dir or fresh_dir(spark, "reports")
    return P.publish_reports(spark, _store(spark, folder), out_dir)


def export_flat_csv_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the store back out as the flat 26-column CSV export; returns its text rows."""
    out_dir = out_dir or fresh_dir(spark, "flat_export")
    flat = land(P.flat_export(_store(spark, folder)), spark, "flat_rows")
    write_export_csv(flat, out_dir)
    return flat


def export_round_trip_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as CSV files, load them into empty tables and compare both stores table by table."""
    out_dir = out_dir or fresh_dir(spark, "round_trip")
    return export_round_trip(_store(spark, folder), out_dir, REPORT_LOAD_TIME)


def layout_orders_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite orders partitioned by UTC month, sorted by customer and date; returns the rows as written."""
    out_dir = out_dir or fresh_dir(spark, "orders_by_month")
    P.layout_orders_by_month(_store(spark, folder).orders, out_dir)
    return spark.read.parquet(out_dir).select(
        "order_id", "shopify_order_name", "customer_id", "channel_id", "order_date", "financial_status",
        "fulfillment_status", "subtotal", "tax_amount", "shipping_fee", "total_discount", "total_price",
        F.col("order_month").cast("string"))


def layout_store_by_key_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write orders, lines and products laid out for joins and lookups by key; a profile of these keys."""
    out_dir = out_dir or fresh_dir(spark, "store_by_key")
    return profile_keys(spark, layout_by_key(_store(spark, folder), out_dir), prefix="shop_")


def scan_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export files split into records of 26 text fields, flagging wrong widths."""
    return scan_export_bodies(read_parquet_table(spark, folder, "export_files"))


# --- integrity ---------------------------------------------------------------------

def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells among the store's required columns."""
    return I.check_not_null(_store(spark, folder), prefix="shop_")


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values held more than once in the store's primary and unique key columns."""
    return I.check_unique(_store(spark, folder), prefix="shop_")


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Negative money values and non-positive quantities in the store."""
    return I.check_ranges(_store(spark, folder), prefix="shop_")


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows whose reference points to a missing parent row."""
    return I.check_foreign_keys(_store(spark, folder), prefix="shop_")


def migrate_store_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Move the store into tables that keep all rules; the refused rows and the rules they break."""
    out_dir = out_dir or fresh_dir(spark, "migrated_store")
    return migrate_store(_store(spark, folder), out_dir, prefix="shop_")


def delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """For every customer, channel and product, whether deleting it must be refused."""
    return I.blocked_deletes(_store(spark, folder))


def delete_voided_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete voided orders with their lines; write both tables; return the remaining lines."""
    out_dir = out_dir or fresh_dir(spark, "delete_orders")
    s = _store(spark, folder)
    voided = s.orders.where(F.col("financial_status") == "voided").select("order_id")
    after = I.delete_orders(s, voided)
    after.orders.write.parquet(f"{out_dir}/orders")
    after.order_items.write.parquet(f"{out_dir}/order_items")
    return spark.read.parquet(f"{out_dir}/order_items").select("order_item_id", "order_id")


def delete_customers_without_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete customers with no orders and their addresses; write both; return remaining addresses."""
    out_dir = out_dir or fresh_dir(spark, "delete_customers")
    s = _store(spark, folder)
    after = I.delete_customers(s, s.customers.select("customer_id"))
    after.customers.write.parquet(f"{out_dir}/customers")
    after.addresses.write.parquet(f"{out_dir}/addresses")
    return spark.read.parquet(f"{out_dir}/addresses").select("address_id", "customer_id")


# --- audits ------------------------------------------------------------------------

def fulfillment_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per payment and fulfilment status pair, flagging pairs that break 'fulfilled exactly when paid'."""
    return A.fulfillment_audit(_store(spark, folder).orders)


def order_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's subtotal against its lines and its total against its own header amounts."""
    s = _store(spark, folder)
    return A.order_total_reconciliation(s.orders, s.order_items)


def priced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order priced from its lines by the tariff, and the stored amounts that differ."""
    s = _store(spark, folder)
    return price_orders(s.orders, s.order_items)


def stale_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders whose latest export shows another payment status, which the load keeps."""
    return A.stale_order_statuses(_accepted(spark, folder), _store(spark, folder).orders)


def update_statuses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all batches, bring order statuses up to date, write the orders; effect on monthly revenue."""
    out_dir = out_dir or fresh_dir(spark, "updated_orders")
    loaded = _loaded(spark, folder, tables=["orders"])
    updated = land(A.with_latest_statuses(loaded.store.orders, loaded.staged), spark, "order_statuses")
    updated.drop("status_before").write.parquet(f"{out_dir}/orders")
    return A.revenue_restated_by_status(updated)


def revenue_log(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep monthly revenue current after every batch, status changes included; what each batch changed."""
    state_dir = state_dir or fresh_dir(spark, "live_revenue")
    return revenue_after_each_batch(spark, _store(spark, folder).orders, _accepted(spark, folder), state_dir)


def merge_equal_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all batches, merge customers whose emails differ only by case or outer spaces; one row per person."""
    out_dir = out_dir or fresh_dir(spark, "merged_customers")
    loaded = _loaded(spark, folder, tables=["customers", "addresses", "orders"]).store
    return merge_customers(loaded, out_dir)


def price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs sold at several prices in accepted batches, beside the stored price."""
    return A.sku_price_conflicts(_accepted(spark, folder), _store(spark, folder).products)


def order_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Export order names used with more than one channel or email."""
    return A.order_name_collisions(_lines(spark, folder))


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines in one file disagree on fields that repeat on every line."""
    return A.header_disagreements(_lines(spark, folder))


def email_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Emails kept as separate customers that differ only by case or surrounding spaces."""
    return A.email_case_collisions(_store(spark, folder).customers, _lines(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files delivered more than once."""
    return A.redelivered_batches(_lines(spark, folder))


def reloaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders exported again: stored lines and the lines a load appends again."""
    s = _store(spark, folder)
    return A.reexport_line_duplicates(_accepted(spark, folder), s.orders, s.order_items)


def title_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Exported titles or variants of stored SKUs that the load never updates."""
    return A.product_title_drift(_accepted(spark, folder), _store(spark, folder).products)


def name_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers whose names the load overwrites, NULL included."""
    return A.customer_name_overwrites(_accepted(spark, folder), _store(spark, folder).customers)


def price_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products whose price the load replaces, with old and new price."""
    return A.product_price_overwrites(_accepted(spark, folder), _store(spark, folder).products)


def deduplicated_addresses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Collapse repeated addresses; write the deduplicated table and return it."""
    out_dir = out_dir or fresh_dir(spark, "addresses_deduplicated")
    A.dedupe_addresses(_store(spark, folder).addresses).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def table_sizes_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the six tables after loading every accepted batch onto the store."""
    return P.table_counts(_loaded(spark, folder).store)


def changed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers whose latest exported address matches none of their stored addresses."""
    s = _store(spark, folder)
    return A.address_changes(_accepted(spark, folder), s.customers, s.addresses)
