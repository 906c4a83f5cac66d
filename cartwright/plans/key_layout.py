"""The sales tables laid out for joins by order and for lookups by key."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import utc_month
from cartwright.sources.tables import Store

#: Keys by which the tables are looked up.
KEYS = {"orders": ["customer_id", "order_date", "channel_id"], "order_items": ["order_id", "product_id"], "products": ["sku"]}


def layout_by_key(store: Store, out_dir: str, buckets: int | None = None) -> dict[str, str]:
    """Write orders, order lines and products anew; returns the names of their tables in the session's catalog.

    Orders and lines are dealt to the same buckets by order, so joining them moves no rows. Use about
    as many buckets as it takes for one of each to fit into a task. Orders are also divided by month, which
    ``order_month`` names. Files are sorted by customer, product or SKU, so that readers skip what a key
    can't be in.

    Another session finds the files below ``out_dir``; to join without a shuffle it must declare
    the same buckets.
    """
    spark = store.orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    names = {table: f"{table}_by_key_{uuid.uuid4().hex}" for table in KEYS}

    def save(writer, table: str) -> None:
        writer.format("parquet").option("path", f"{out_dir}/{table}").saveAsTable(names[table])

    # Dealing rows as buckets does gives each bucket one file, of each month for orders.
    orders = store.orders.withColumn("order_month", utc_month(F.col("order_date"))).repartition(buckets, "order_id")
    save(orders.write.partitionBy("order_month").bucketBy(buckets, "order_id").sortBy("customer_id", "order_date"), "orders")
    lines = store.order_items.repartition(buckets, "order_id")
    save(lines.write.bucketBy(buckets, "order_id").sortBy("product_id"), "order_items")
    save(store.products.repartitionByRange("sku").sortWithinPartitions("sku").write, "products")
    return names


def profile_keys(spark: SparkSession, names: dict[str, str], prefix: str = "") -> DataFrame:
    """For each key of the written tables: rows, NULLs, distinct values and rows of the most frequent value."""
    def profile(table: str, key: str) -> DataFrame:
        counts = spark.table(names[table]).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = F.col(key).isNotNull()

        def total(value):
            return F.coalesce(value, F.lit(0)).cast("long")

        return counts.agg(total(F.sum("n")).alias("row_count"), total(F.sum(F.when(~known, F.col("n")))).alias("null_rows"),
                          F.count_if(known).alias("distinct_keys"), total(F.max(F.when(known, F.col("n")))).alias("largest_key_rows")
                          ).select(F.lit(prefix + table).alias("table_name"), F.lit(key).alias("key_column"), "*")

    return reduce(DataFrame.unionByName, [profile(table, key) for table, keys in KEYS.items() for key in keys])
