"""Merging customers that are one person under differently written emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.plans.audits import normal_email
from cartwright.plans.reports import MONEY_SUM, PAID
from cartwright.sources.tables import Store

_ADDRESS = ["address1", "address2", "city", "province_code", "country_code", "zip_code"]


def _moved(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with the customers that stay in place of those merged into them."""
    stays = F.coalesce("merged_into", "customer_id").alias("customer_id")
    return table.join(merged, "customer_id", "left").select(*[stays if c == "customer_id" else c for c in table.columns])


def merge_customers(store: Store, out_dir: str) -> DataFrame:
    """Merge customers whose emails are equal without outer white space and in lower case.

    The smallest ``customer_id`` of a person stays and takes over the orders and addresses
    of the others. Writes ``customers``, ``orders``, ``addresses`` and ``merged`` (which id
    went into which) below ``out_dir``, and returns one row per person: how many customers
    became one, and their orders, paid orders, spend and distinct addresses.
    """
    spark = store.customers.sparkSession
    people = store.customers.groupBy(normal_email(F.col("email")).alias("normalized_email")).agg(
        F.min("customer_id").alias("merged_into"), F.count(F.lit(1)).alias("merged_customers"))
    named = store.customers.select("customer_id", normal_email(F.col("email")).alias("normalized_email"))
    (named.join(people.where("merged_customers > 1"), "normalized_email").where("customer_id <> merged_into")
     .select("customer_id", "merged_into").write.parquet(f"{out_dir}/merged"))
    merged = spark.read.parquet(f"{out_dir}/merged")
    store.customers.join(merged, "customer_id", "left_anti").select(*store.customers.columns).write.parquet(f"{out_dir}/customers")
    _moved(store.orders, merged).write.parquet(f"{out_dir}/orders")
    _moved(store.addresses, merged).write.parquet(f"{out_dir}/addresses")

    paid = F.col("financial_status") == PAID
    orders = spark.read.parquet(f"{out_dir}/orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(paid).alias("paid_orders"),
        F.sum(F.when(paid, F.col("total_price"))).alias("total_spent"))
    addresses = (spark.read.parquet(f"{out_dir}/addresses").select("customer_id", *_ADDRESS).distinct()
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("addresses")))
    return (people.withColumnRenamed("merged_into", "customer_id")
            .join(orders, "customer_id", "left").join(addresses, "customer_id", "left")
            .select("normalized_email", "merged_customers",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "paid_orders")],
                    F.coalesce("total_spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
                    F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses")))
