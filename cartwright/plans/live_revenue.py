"""The monthly revenue report kept current batch by batch, status changes included.

An order that turns paid adds to its month, one that is paid no longer is taken back. So a run
reads only the lines of new batches, the orders that they name and the report as last written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.money import utc_month
from cartwright.plans.ingest import added_order_headers, land
from cartwright.plans.reports import MONEY_SUM, PAID, monthly_totals

_KEY = ["shopify_order_name", "order_id"]
_RUNS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("run", T.StringType())])


def _runs(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of the finished runs, the oldest first."""
    try:
        return [r.run for r in spark.read.schema(_RUNS).parquet(f"{state_dir}/runs").orderBy("seq").collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise


def _known_orders(spark: SparkSession, orders: DataFrame, runs: list[str]) -> DataFrame:
    """Name, month, total and current status of all orders, stored or added by earlier runs."""
    stored = orders.select(*_KEY, "order_date", "total_price", "financial_status")
    if not runs:
        return stored
    seen = spark.read.parquet(*[f"{run}/orders" for run in runs])
    newest = seen.groupBy(*_KEY).agg(F.max_by(F.struct("order_date", "total_price", "financial_status"), "last_batch").alias("_o"))
    rest = stored.join(newest.where("order_id IS NOT NULL").select("order_id"), "order_id", "left_anti").select(*stored.columns)
    return rest.unionByName(newest.select(*_KEY, "_o.*"))


def revenue_after_each_batch(spark: SparkSession, orders: DataFrame, accepted_lines: DataFrame, state_dir: str) -> DataFrame:
    """Follow all batches that ``state_dir`` doesn't know yet; returns what each batch changed so far.

    A batch first adds its new orders. Then all orders that it names take the status of the batch's row
    with the latest ``created_at``, then the smallest ``line_no``. One row per batch and UTC month whose number or revenue of
    paid orders it changes, with both before and after. New batches must come after those followed, by name.

    The last run's folder holds the report after its last batch as ``totals``. A run counts once its row
    stands in ``<state_dir>/runs``, so one that was interrupted is done anew.
    """
    runs, run = _runs(spark, state_dir), f"{state_dir}/{uuid.uuid4().hex}"
    if runs:
        done = spark.read.parquet(*[f"{r}/batches" for r in runs])
        accepted_lines = accepted_lines.join(done, "batch_id", "left_anti")
    lines = land(accepted_lines, spark, "followed_lines")
    known = _known_orders(spark, orders, runs)
    chosen = F.max(F.struct(F.unix_micros("created_at").alias("t"), (-F.col("line_no")).alias("n"), F.col("financial_status").alias("status")))
    exported = lines.groupBy("batch_id", F.col("order_name").alias("shopify_order_name")).agg(chosen.alias("_row")).select(
        "batch_id", "shopify_order_name", F.col("_row.status").alias("status"))
    new = added_order_headers(known, lines).select("shopify_order_name", F.lit(None).cast("long").alias("order_id"), "order_date",
                                                   "total_price", F.lit(None).cast("string").alias("financial_status"))
    steps = known.unionByName(new).join(exported, "shopify_order_name")
    by_order = Window.partitionBy(*_KEY).orderBy("batch_id")
    before = F.when(F.row_number().over(by_order) == 1, F.col("financial_status")).otherwise(F.lag("status").over(by_order))
    steps = land(steps.withColumn("before", before), spark, "order_statuses")

    turned = (F.coalesce(F.col("status") == PAID, F.lit(False)).cast("int") - F.coalesce(F.col("before") == PAID, F.lit(False)).cast("int"))
    changes = (steps.withColumn("_turned", turned).where("_turned <> 0").groupBy("batch_id", utc_month(F.col("order_date")).alias("month"))
               .agg(F.sum("_turned").alias("orders"), F.sum(F.col("_turned") * F.col("total_price")).cast(MONEY_SUM).alias("revenue"))
               .where("orders <> 0 OR revenue <> 0"))
    totals = spark.read.parquet(f"{runs[-1]}/totals") if runs else monthly_totals(orders)
    # One row per batch and month from here on.
    earlier = Window.partitionBy("month").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)

    def both(change: str, total: str, kind: str):
        first = F.coalesce(F.col(total), F.lit(0)) + F.coalesce(F.sum(change).over(earlier), F.lit(0))
        return [first.cast(kind).alias(f"{change}_before"), (first + F.col(change)).cast(kind).alias(f"{change}_after")]

    (changes.join(totals, "month", "left")
     .select("batch_id", "month", *both("orders", "total_orders", "long"), *both("revenue", "monthly_revenue", "decimal(20,2)"))
     .write.parquet(f"{run}/log"))
    written = changes.groupBy("month").agg(F.sum("orders").alias("_orders"), F.sum("revenue").alias("_revenue"))

    def sum_of(*columns: str):
        return sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0))

    (totals.join(written, "month", "full")
     .select("month", sum_of("total_orders", "_orders").cast("long").alias("total_orders"),
             sum_of("monthly_revenue", "_revenue").cast(MONEY_SUM).alias("monthly_revenue"))
     .where("total_orders > 0").write.parquet(f"{run}/totals"))
    (steps.groupBy(*_KEY).agg(F.max_by(F.struct("order_date", "total_price", F.col("status").alias("financial_status")), "batch_id").alias("_o"),
                              F.max("batch_id").alias("last_batch"))
     .select(*_KEY, "_o.*", "last_batch").write.parquet(f"{run}/orders"))
    lines.select("batch_id").distinct().write.parquet(f"{run}/batches")
    spark.createDataFrame([(len(runs), run)], _RUNS).coalesce(1).write.mode("append").parquet(f"{state_dir}/runs")
    return spark.read.parquet(*[f"{r}/log" for r in [*runs, run]])
