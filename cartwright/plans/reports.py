"""The four revenue reports and the reports derived from them.

Only orders whose ``financial_status`` is exactly ``paid`` count; refunds are left out,
not subtracted, and a group without paid orders has no row. Every report aggregates
the order or line facts on their own keys first (partial aggregation before the
shuffle, so a heavy customer or channel costs one row per partition) and joins the
dimension tables to the aggregated rows only. Sums are exact decimals; means and
percentages are rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.money import growth_percentage, mean_money, round_ratio, utc_month
from cartwright.operators.sequence import ntile_of_position, with_global_position

PAID = "paid"
MONEY_SUM = "decimal(20,2)"


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose payment status is exactly 'paid' ('Paid' is not)."""
    return orders.where(F.col("financial_status") == PAID)


def _channel_sums(orders: DataFrame, key: str) -> DataFrame:
    return (paid_orders(orders).where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("total_price").alias("revenue"),
                 F.sum("total_discount").alias("discounts")))


def channel_performance(channels: DataFrame, orders: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Paid orders, revenue, average order value and discounts per sales channel.

    Orders with a NULL or unknown channel drop out. ``added`` holds further orders, which
    carry their ``channel_name`` instead of an id. Sorted by revenue descending, then
    channel name.
    """
    named = (_channel_sums(orders, "channel_id").join(channels.select("channel_id", "channel_name"), "channel_id")
             .drop("channel_id"))
    if added is not None:
        named = named.unionByName(_channel_sums(added, "channel_name"))
    out = (named.groupBy("channel_name")
           .agg(F.sum("n").alias("total_orders"),
                F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                F.sum("discounts").cast(MONEY_SUM).alias("total_discounts_given")))
    return (out.select("channel_name", F.col("total_orders").cast("long").alias("total_orders"),
                       "total_revenue",
                       mean_money(F.col("total_revenue"), F.col("total_orders")).cast(MONEY_SUM)
                       .alias("average_order_value"),
                       "total_discounts_given")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("channel_name").asc()))


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with paid orders: order count, spend, first and latest order date."""
    per_customer = (paid_orders(orders).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("order_id").alias("total_orders"),
                         F.sum("total_price").cast(MONEY_SUM).alias("total_spent"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("latest_order_date")))
    return per_customer.join(
        customers.select("customer_id", "email", "first_name", "last_name"), "customer_id")


def with_spend_deciles(spend: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``clv_decile``: 10 near-equal buckets over spend descending, ties by customer id.

    Decile 1 holds the highest spenders; larger buckets come first. The order is
    global, so positions come from a range-partitioned numbering, not a single-task window.
    """
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    ranked = with_global_position(spend, order, name="_pos", total_name="_n", partitions=partitions)
    return ranked.withColumn("clv_decile", ntile_of_position(F.col("_pos"), F.col("_n"), 10)) \
        .drop("_pos", "_n")


def customer_lifetime_value(customers: DataFrame, orders: DataFrame,
                            partitions: int | None = None) -> DataFrame:
    """Past paid spend, order count, first and latest order and spend decile per customer."""
    spend = customer_spend(customers, orders)
    ranked = with_spend_deciles(spend, partitions)
    return ranked.select(
        F.col("customer_id").cast("long"), "email",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("total_orders").cast("long"), "total_spent", "first_order_date",
        "latest_order_date", "clv_decile")


def product_sales_performance(products: DataFrame, order_items: DataFrame,
                              orders: DataFrame) -> DataFrame:
    """Units, gross revenue, line discounts and net revenue per product, from paid orders' lines.

    Lines join their order by ``order_id`` and their product by ``product_id``; lines
    without either drop out. Gross revenue uses each line's own price. Net revenue sums
    only lines with a discount, and is NULL when no line has one; such rows sort first.
    """
    paid_ids = paid_orders(orders).select("order_id")
    lines = order_items.join(paid_ids, "order_id", "left_semi")
    gross = F.col("quantity") * F.col("unit_price")
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(gross).alias("gross"),
                        F.sum("item_discount").alias("discounts"),
                        F.sum(gross - F.col("item_discount")).alias("net")))
    named = per_product.join(products.select("product_id", "sku", "title", "variant_title"), "product_id")
    out = (named.groupBy("sku", "title", "variant_title")
           .agg(F.sum("units").cast("long").alias("total_units_sold"),
                F.sum("gross").cast("decimal(22,2)").alias("gross_revenue"),
                F.sum("discounts").cast(MONEY_SUM).alias("total_discounts"),
                F.sum("net").cast("decimal(22,2)").alias("net_revenue")))
    return (out.select("sku", F.col("title").alias("product_name"), "variant_title",
                       "total_units_sold", "gross_revenue", "total_discounts", "net_revenue")
            .orderBy(F.col("net_revenue").desc_nulls_first(), F.col("sku").asc_nulls_last(),
                     F.col("product_name").asc_nulls_last(), F.col("variant_title").asc_nulls_last()))


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Paid order count and revenue per UTC calendar month ('yyyy-MM')."""
    return (paid_orders(orders).groupBy(utc_month(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_price").cast(MONEY_SUM).alias("monthly_revenue")))


def growth_over_previous(totals: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Add the previous row's revenue and the growth percentage, in month order.

    Only months with paid orders have rows, so the previous row may be several months
    back. The window holds one row per month (per partition key), not per order.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy("month")
    prev = F.lag("monthly_revenue", 1).over(w)
    return (totals.withColumn("previous_month_revenue", prev.cast(MONEY_SUM))
            .withColumn("mom_growth_percentage",
                        growth_percentage(F.col("monthly_revenue"), F.col("previous_month_revenue"))
                        .cast(MONEY_SUM)))


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Paid revenue per month with the change against the previous month that had paid orders."""
    out = growth_over_previous(monthly_totals(orders))
    return (out.select("month", F.col("total_orders").cast("long"), "monthly_revenue",
                       "previous_month_revenue", "mom_growth_percentage")
            .orderBy("month"))


def channel_monthly_revenue(channels: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid revenue per channel and month, with growth against that channel's previous paid month."""
    per_key = (paid_orders(orders).where(F.col("channel_id").isNotNull())
               .groupBy("channel_id", utc_month(F.col("order_date")).alias("month"))
               .agg(F.count("order_id").alias("n"), F.sum("total_price").alias("revenue")))
    named = per_key.join(channels.select("channel_id", "channel_name"), "channel_id")
    totals = (named.groupBy("channel_name", "month")
              .agg(F.sum("n").cast("long").alias("total_orders"),
                   F.sum("revenue").cast(MONEY_SUM).alias("monthly_revenue")))
    out = growth_over_previous(totals, ["channel_name"])
    return (out.select("channel_name", "month", "total_orders", "monthly_revenue",
                       "previous_month_revenue", "mom_growth_percentage")
            .orderBy("channel_name", "month"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend.

    Orders are summed per customer and month first, so a customer with very many orders
    costs no more than any other. Customers that are not stored don't count.
    """
    per_month = (paid_orders(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("customer_id", utc_month(F.col("order_date")).alias("month"))
                 .agg(F.sum("total_price").alias("revenue"))
                 .join(customers.select("customer_id"), "customer_id", "left_semi"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    totals = (per_month.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))

    def months(label: str):
        return F.split_part(label, F.lit("-"), F.lit(1)).cast("int") * 12 + F.split_part(label, F.lit("-"), F.lit(2)).cast("int")

    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    sized = totals.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month", (months("month") - months("cohort_month")).alias("months_since"), "cohort_size",
        "active_customers", "revenue",
        round_ratio(F.col("active_customers"), F.col("cohort_size"), numerator_scale=0, factor=100)
        .cast("decimal(5,2)").alias("retention_percentage"))


def clv_decile_summary(clv: DataFrame) -> DataFrame:
    """Size and spend range of each spend decile of a customer lifetime value report."""
    return (clv.groupBy("clv_decile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_spent").cast("decimal(30,2)").alias("total_spent"),
                 F.min("total_spent").cast(MONEY_SUM).alias("min_spent"),
                 F.max("total_spent").cast(MONEY_SUM).alias("max_spent"))
            .orderBy("clv_decile"))


def revenue_reconciliation(channels: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row proving the channel, customer and month reports cover the same paid revenue.

    Paid orders are first summed per (channel_id, customer_id) pair, so the two lookups
    join aggregated rows; ``no_channel_revenue`` and ``no_customer_revenue`` are the
    paid revenue whose channel or customer is NULL or unknown.
    """
    per_pair = (paid_orders(orders)
                .groupBy("channel_id", "customer_id", F.col("order_date").isNotNull().alias("_dated"))
                .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("rows")))
    known_channels = channels.select("channel_id").where(F.col("channel_id").isNotNull()).distinct() \
        .withColumn("_has_channel", F.lit(True))
    known_customers = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_has_customer", F.lit(True))
    flagged = per_pair.join(known_channels, "channel_id", "left").join(known_customers, "customer_id", "left")
    zero = F.lit(0).cast(MONEY_SUM)

    def total(cond=None):
        value = F.col("revenue") if cond is None else F.when(cond, F.col("revenue"))
        return F.coalesce(F.sum(value), zero).cast(MONEY_SUM)

    has_ch = F.col("_has_channel").isNotNull()
    has_cu = F.col("_has_customer").isNotNull()
    return flagged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("paid_orders"),
        total().alias("paid_revenue"),
        total(has_ch).alias("channel_revenue"),
        total(has_cu).alias("customer_revenue"),
        total(F.col("_dated")).alias("month_revenue"),
        total(~has_ch).alias("no_channel_revenue"),
        total(~has_cu).alias("no_customer_revenue"))
