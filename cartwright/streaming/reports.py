"""Revenue reports kept current while order headers arrive as a stream.

The stream aggregates paid orders per key (month, or channel id) with Spark's state
store, in ``update`` mode: each micro-batch emits only the keys whose totals changed.
The sink appends those rows, tagged with the micro-batch id, to a table; the current
value of a key is its row with the greatest id. A micro-batch replayed after a
failure appends the same rows again, which changes no key's latest value, so the
output is exactly-once in effect. No watermark is set: a late order is never dropped,
and the state holds one row per month or channel, not per order.

The final report (previous month, growth, channel names) is derived from the small
table of current totals when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import mean_money, utc_month
from cartwright.plans.reports import MONEY_SUM, growth_over_previous, paid_orders
from cartwright.schemas import STORE_SCHEMAS
from cartwright.sources.tables import stream_parquet_table


def orders_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ``shop_orders`` table of a folder as a stream of order headers."""
    return stream_parquet_table(spark, folder, "shop_orders", STORE_SCHEMAS["orders"], files_per_trigger)


def _append_changes(path: str):
    def sink(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("_epoch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return sink


def current_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest emitted row of every key in a change table written by the stream sink."""
    changes = spark.read.parquet(path)
    latest = F.max(F.struct(F.col("_epoch").alias("_e"), *[F.col(v).alias(v) for v in values]))
    return changes.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def run_totals_stream(totals: DataFrame, state_dir: str, available_now: bool = True):
    """Start the aggregation stream writing changed keys to ``<state_dir>/totals``."""
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(_append_changes(f"{state_dir}/totals")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_totals_stream(orders: DataFrame) -> DataFrame:
    """Streaming paid order count and revenue per UTC month."""
    return (paid_orders(orders).groupBy(utc_month(F.col("order_date")).alias("month"))
            .agg(F.count("order_id").alias("total_orders"), F.sum("total_price").alias("monthly_revenue")))


def channel_totals_stream(orders: DataFrame) -> DataFrame:
    """Streaming paid order count, revenue and discounts per channel id."""
    return (paid_orders(orders).where(F.col("channel_id").isNotNull()).groupBy("channel_id")
            .agg(F.count("order_id").alias("n"), F.sum("total_price").alias("revenue"),
                 F.sum("total_discount").alias("discounts")))


def monthly_report_from_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly revenue and growth report from the stream's current month totals."""
    totals = current_values(spark, f"{state_dir}/totals", ["month"], ["total_orders", "monthly_revenue"])
    totals = totals.select("month", F.col("total_orders").cast("long"),
                           F.col("monthly_revenue").cast(MONEY_SUM))
    return (growth_over_previous(totals)
            .select("month", "total_orders", "monthly_revenue", "previous_month_revenue", "mom_growth_percentage")
            .orderBy("month"))


def channel_report_from_totals(spark: SparkSession, state_dir: str, channels: DataFrame) -> DataFrame:
    """The channel performance report from the stream's current per-channel totals."""
    totals = current_values(spark, f"{state_dir}/totals", ["channel_id"], ["n", "revenue", "discounts"])
    named = totals.join(channels.select("channel_id", "channel_name"), "channel_id")
    out = (named.groupBy("channel_name")
           .agg(F.sum("n").cast("long").alias("total_orders"),
                F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                F.sum("discounts").cast(MONEY_SUM).alias("total_discounts_given")))
    return (out.select("channel_name", "total_orders", "total_revenue",
                       mean_money(F.col("total_revenue"), F.col("total_orders")).cast(MONEY_SUM)
                       .alias("average_order_value"), "total_discounts_given")
            .orderBy(F.col("total_revenue").desc_nulls_first(), "channel_name"))
