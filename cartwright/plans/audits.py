"""Audits of the stored orders and of the export batches before and after a load.

They explain what the load does with dirty input: statuses it leaves stale, prices
and names it overwrites, titles it never updates, lines it adds again, order names
that collide. Each is a handful of aggregations on natural keys; repeated deliveries
of a file count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.money import utc_month
from cartwright.plans.reports import MONEY_SUM, PAID
from cartwright.plans.staging import dedupe_lines

HEADER_COLUMNS = ["email", "first_name", "last_name", "phone", "address1", "address2", "city",
                  "province_code", "country_code", "zip", "created_at", "financial_status",
                  "fulfillment_status", "subtotal", "tax", "shipping", "discount", "total",
                  "sales_channel"]


def fulfillment_audit(orders: DataFrame) -> DataFrame:
    """Orders per (payment, fulfilment) status pair; flag pairs breaking 'fulfilled exactly when paid'."""
    fs, ff = F.col("financial_status"), F.col("fulfillment_status")
    consistent = F.coalesce(((fs == "paid") & (ff == "fulfilled")) | ((fs != "paid") & (ff == "unfulfilled")),
                            F.lit(False))
    return (orders.groupBy("financial_status", "fulfillment_status")
            .agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("consistent", consistent))


def order_total_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order's subtotal against its lines, and its total against its own header amounts."""
    per_order = (order_items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(22,2)").alias("lines_subtotal")))
    joined = orders.join(per_order, "order_id", "left")
    expected_total = F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee") - F.col("total_discount")
    return joined.select(
        F.col("order_id").cast("long"), "shopify_order_name",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        "lines_subtotal",
        F.coalesce(F.col("lines_subtotal") == F.col("subtotal"), F.lit(False)).alias("subtotal_matches"),
        F.coalesce(F.col("total_price") == expected_total, F.lit(False)).alias("total_matches"))


def header_disagreements(export_lines: DataFrame) -> DataFrame:
    """Orders whose lines in one file disagree on fields that should repeat on every line.

    A column disagrees when it holds two different values, or NULL beside a value; that
    is decided from min, max and non-NULL counts, so no group's values are collected. Only
    orders with two different headers are looked at; repeated deliveries add none.
    """
    order = ["batch_id", "order_name"]
    headers = (export_lines.where(F.col("order_name").isNotNull()).select(*order, *HEADER_COLUMNS)
               .repartition(*order).distinct())
    several = headers.groupBy(*order).count().where("count > 1").select(*order)
    lines = headers.join(several, order, "left_semi")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in HEADER_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_order = lines.groupBy("batch_id", "order_name").agg(*aggs)
    flags = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                    | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))), F.lit(c))
             for c in HEADER_COLUMNS]
    cols = F.array_except(F.array(*flags), F.array(F.lit(None).cast("string")))
    return (per_order.select("batch_id", "order_name", cols.alias("columns"))
            .where(F.size("columns") > 0))


def order_name_collisions(export_lines: DataFrame) -> DataFrame:
    """Order names used with two or more channels or emails across all export files."""
    used = ["order_name", "sales_channel", "email", "batch_id"]
    lines = dedupe_lines(export_lines.where(F.col("order_name").isNotNull()).select(*used, "line_no"))
    uses = lines.groupBy(*used).agg(F.count(F.lit(1)).alias("_lines"))
    # Most names have one use, so that only the others are counted by distinct values, which repeats rows.
    several = uses.groupBy("order_name").count().where("count > 1")
    per_name = (uses.join(several, "order_name", "left_semi").groupBy("order_name")
                .agg(F.count_distinct("sales_channel").alias("channels"),
                     F.count_distinct("email").alias("emails"),
                     F.count_distinct("batch_id").alias("batches"),
                     F.sum("_lines").alias("lines")))
    return per_name.where((F.col("channels") >= 2) | (F.col("emails") >= 2))


def normal_email(email: Column) -> Column:
    """An email without white space around it, in lower case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def email_case_collisions(customers: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Emails kept as separate customers that differ only by letter case or surrounding spaces.

    Raw values are reduced to distinct values (with a stored flag) before they are
    grouped by normal form: white space trimmed at both ends, then lower case.
    """
    stored = customers.select("email", F.lit(1).alias("_stored")).where(F.col("email").isNotNull())
    exported = export_lines.select("email", F.lit(0).alias("_stored")).where(F.col("email").isNotNull())
    raw = stored.unionByName(exported).groupBy("email").agg(F.max("_stored").alias("_stored"))
    return (raw.groupBy(normal_email(F.col("email")).alias("normalized_email"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_stored").cast("long").alias("stored_variants"))
            .where(F.col("variants") >= 2))


def redelivered_batches(export_lines: DataFrame) -> DataFrame:
    """Export files that arrived more than once: copies, distinct lines and all rows."""
    per_line = export_lines.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_line.groupBy("batch_id")
            .agg(F.max("_copies").alias("copies"), F.count(F.lit(1)).alias("lines"),
                 F.sum("_copies").cast("long").alias("rows"))
            .where(F.col("copies") >= 2))


def reexport_line_duplicates(acc: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """For stored orders exported again: stored lines and the lines a default load appends again."""
    reloaded = (acc.groupBy(F.col("order_name").alias("shopify_order_name"))
                .agg(F.count(F.lit(1)).alias("reloaded_lines"), F.count_distinct("batch_id").alias("batches")))
    stored_lines = (order_items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                    .agg(F.count(F.lit(1)).alias("stored_lines")))
    hit = orders.select("order_id", "shopify_order_name").join(reloaded, "shopify_order_name")
    return hit.join(stored_lines, "order_id", "left").select(
        "shopify_order_name", F.coalesce(F.col("stored_lines"), F.lit(0)).cast("long").alias("stored_lines"),
        F.col("reloaded_lines").cast("long"), F.col("batches").cast("long"))


def sku_price_conflicts(acc: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs sold at two or more prices in accepted batches, beside the stored catalogue price."""
    per_sku = (acc.groupBy(F.col("line_sku").alias("sku"))
               .agg(F.count_distinct("line_price").alias("prices"),
                    F.min("line_price").alias("min_price"), F.max("line_price").alias("max_price"),
                    F.count(F.lit(1)).alias("lines"))
               .where(F.col("prices") >= 2))
    stored = (products.where(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.min(F.struct("product_id", "unit_price")).alias("_p"))
              .select("sku", F.col("_p.unit_price").alias("stored_price")))
    return per_sku.join(stored, "sku", "left").select(
        "sku", "prices", "min_price", "max_price", "lines", "stored_price")


def latest_export_per_order(acc: DataFrame) -> DataFrame:
    """Per order name, its row in the greatest batch, latest ``created_at``, smallest line."""
    latest = F.max(F.struct(F.col("batch_id").alias("b"), F.unix_micros("created_at").alias("t"),
                            (-F.col("line_no")).alias("n"), F.col("financial_status").alias("s")))
    return (acc.groupBy("order_name").agg(latest.alias("_l"))
            .select(F.col("order_name").alias("shopify_order_name"), F.col("_l.b").alias("batch_id"),
                    F.col("_l.s").alias("exported_status")))


def with_latest_statuses(orders: DataFrame, acc: DataFrame) -> DataFrame:
    """Orders with both statuses from their latest export, and ``status_before``, the payment status they had.

    The latest export of a name is its line in the greatest accepted batch, latest
    ``created_at``, then smallest line number. Orders that were never exported stay as they are.
    """
    latest = F.max(F.struct(F.col("batch_id").alias("b"), F.unix_micros("created_at").alias("t"),
                            (-F.col("line_no")).alias("n"), "financial_status", "fulfillment_status"))
    exported = acc.groupBy(F.col("order_name").alias("shopify_order_name")).agg(latest.alias("_latest"))

    def current(c: str):
        return F.when(F.col("_latest").isNotNull(), F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c)

    statuses = ["financial_status", "fulfillment_status"]
    return orders.join(exported, "shopify_order_name", "left").select(
        *[current(c) if c in statuses else F.col(c) for c in orders.columns],
        F.col("financial_status").alias("status_before"))


def revenue_restated_by_status(orders: DataFrame) -> DataFrame:
    """Paid revenue per UTC month before and after a status update (see :func:`with_latest_statuses`)."""
    before = F.coalesce(F.col("status_before") == PAID, F.lit(False))
    after = F.coalesce(F.col("financial_status") == PAID, F.lit(False))

    def revenue(paid):
        return F.sum(F.when(paid, F.col("total_price")).otherwise(0)).cast(MONEY_SUM)

    return (orders.where(before | after).groupBy(utc_month(F.col("order_date")).alias("month"))
            .agg(revenue(before).alias("revenue_before"), revenue(after).alias("revenue_after"),
                 F.count_if(after & ~before).alias("became_paid"), F.count_if(before & ~after).alias("no_longer_paid")))


def stale_order_statuses(acc: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored orders whose latest export shows another payment status, which the load keeps."""
    latest = latest_export_per_order(acc)
    joined = orders.select("shopify_order_name", F.col("financial_status").alias("stored_status")).join(
        latest, "shopify_order_name")
    return (joined.where(~F.col("stored_status").eqNullSafe(F.col("exported_status")))
            .select("shopify_order_name", "stored_status", "exported_status", "batch_id"))


def product_title_drift(acc: DataFrame, products: DataFrame) -> DataFrame:
    """Exported title/variant pairs of stored SKUs that no stored row of that SKU carries."""
    combos = (acc.groupBy("line_sku", "line_title", "line_variant").agg(F.count(F.lit(1)).alias("lines")))
    stored = products.select(F.col("sku").alias("line_sku"), "title", "variant_title")
    known = combos.join(stored.select("line_sku").distinct(), "line_sku", "left_semi")
    same = ((known["line_sku"] == stored["line_sku"]) & known["line_title"].eqNullSafe(stored["title"])
            & known["line_variant"].eqNullSafe(stored["variant_title"]))
    drift = known.join(stored, same, "left_anti")
    return drift.select(F.col("line_sku").alias("sku"), F.col("line_title").alias("exported_title"),
                        F.col("line_variant").alias("exported_variant"), F.col("lines").cast("long"))


def customer_name_overwrites(acc: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers whose names the load overwrites, NULL replacing a name included."""
    last = F.max(F.struct(F.col("batch_id").alias("b"), F.unix_micros("created_at").alias("t"),
                          (-F.col("line_no")).alias("n"), F.col("first_name").alias("f"),
                          F.col("last_name").alias("l")))
    final = (acc.groupBy("email").agg(last.alias("_l"))
             .select("email", F.col("_l.b").alias("batch_id"), F.col("_l.f").alias("new_first_name"),
                     F.col("_l.l").alias("new_last_name")))
    joined = customers.select("email", F.col("first_name").alias("old_first_name"),
                              F.col("last_name").alias("old_last_name")).join(final, "email")
    changed = (~F.col("old_first_name").eqNullSafe(F.col("new_first_name"))) | \
              (~F.col("old_last_name").eqNullSafe(F.col("new_last_name")))
    return joined.where(changed).select("email", "old_first_name", "old_last_name", "new_first_name",
                                        "new_last_name", "batch_id")


def product_price_overwrites(acc: DataFrame, products: DataFrame) -> DataFrame:
    """Stored catalogue rows whose price the load replaces, with the old and new price."""
    last = F.max(F.struct(F.col("batch_id").alias("b"), F.unix_micros("created_at").alias("t"),
                          (-F.col("line_no")).alias("n"), F.col("line_price").alias("p")))
    final = (acc.groupBy(F.col("line_sku").alias("sku")).agg(last.alias("_l"))
             .select("sku", F.col("_l.b").alias("batch_id"), F.col("_l.p").alias("new_price")))
    joined = products.select(F.col("product_id").cast("long"), "sku",
                             F.col("unit_price").alias("old_price")).join(final, "sku")
    return (joined.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("product_id", "sku", "old_price", "new_price", "batch_id"))


def dedupe_addresses(addresses: DataFrame) -> DataFrame:
    """One row per (customer, six address fields), NULLs equal: the smallest id and the copies."""
    keys = ["customer_id", "address1", "address2", "city", "province_code", "country_code", "zip_code"]
    return (addresses.groupBy(*keys)
            .agg(F.min("address_id").alias("address_id"), F.count(F.lit(1)).alias("copies"))
            .select("address_id", *keys, "copies"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose paid order count or revenue differs between two monthly reports."""
    b = before.select("month", F.col("total_orders").alias("orders_before"),
                      F.col("monthly_revenue").alias("revenue_before"))
    a = after.select("month", F.col("total_orders").alias("orders_after"),
                     F.col("monthly_revenue").alias("revenue_after"))
    joined = b.join(a, "month", "full")
    differs = (~F.col("orders_before").eqNullSafe(F.col("orders_after"))) | \
              (~F.col("revenue_before").eqNullSafe(F.col("revenue_after")))
    return (joined.where(differs)
            .select("month", "orders_before", "revenue_before", "orders_after", "revenue_after")
            .orderBy("month"))


_SIX = ["address1", "address2", "city", "province_code", "country_code", "zip"]


def address_changes(acc: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Stored customers whose latest exported address matches none of their stored addresses.

    The latest export of an email is its line in the greatest accepted batch, latest
    ``created_at``, then smallest line number. Addresses compare on all six fields,
    NULLs equal; case and spaces count. ``stored_addresses`` counts the customer's rows.
    """
    latest = F.max(F.struct(F.col("batch_id").alias("b"), F.unix_micros("created_at").alias("t"),
                            (-F.col("line_no")).alias("n"), *[F.col(c).alias(c) for c in _SIX]))
    per_email = (acc.groupBy("email").agg(latest.alias("_l"))
                 .select("email", F.col("_l.b").alias("batch_id"), *[F.col(f"_l.{c}").alias(c) for c in _SIX])
                 .withColumnRenamed("zip", "zip_code"))
    stored = customers.select(F.col("customer_id").cast("long"), "email").join(per_email, "email")
    six = [c if c != "zip" else "zip_code" for c in _SIX]
    same = [stored["customer_id"] == addresses["customer_id"]] + [stored[c].eqNullSafe(addresses[c]) for c in six]
    changed = stored.join(addresses, same, "left_anti")
    counts = (addresses.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("stored_addresses")))
    return changed.join(counts, "customer_id", "left").select(
        "email", "customer_id", *six, "batch_id",
        F.coalesce(F.col("stored_addresses"), F.lit(0)).cast("long").alias("stored_addresses"))
