"""Jobs that write: loads, report publishing, table layouts and the flat export.

Plain Parquet has no transactions, so a load never overwrites the tables it reads:
it validates everything first, writes all six tables to a new folder and only then
hands them out. A failed run leaves the previous folder untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.money import utc_month, utc_text
from cartwright.operators.lookup import landed_lookup
from cartwright.operators.sequence import number_rows
from cartwright.operators.skew import hot_keys, salted_join
from cartwright.plans import reports as R
from cartwright.plans.ingest import LoadResult, plan_load
from cartwright.schemas import REPORT_VIEWS
from cartwright.sources.tables import Store, empty_store, read_written_store, write_store


def report_frames(store: Store, partitions: int | None = None) -> dict[str, DataFrame]:
    """The four revenue reports of a store, keyed by their registered view names."""
    return {
        REPORT_VIEWS["channel_performance"]: R.channel_performance(store.channels, store.orders),
        REPORT_VIEWS["customer_lifetime_value"]: R.customer_lifetime_value(
            store.customers, store.orders, partitions),
        REPORT_VIEWS["product_sales_performance"]: R.product_sales_performance(
            store.products, store.order_items, store.orders),
        REPORT_VIEWS["monthly_revenue_growth"]: R.monthly_revenue_growth(store.orders),
    }


def register_report_views(spark: SparkSession, store: Store) -> list[str]:
    """Register the four reports as temporary views over ``store``, replacing older ones."""
    for name, df in report_frames(store).items():
        df.createOrReplaceTempView(name)
    return list(REPORT_VIEWS.values())


def register_store_views(store: Store, prefix: str = "") -> None:
    """Register the six tables as temporary views named ``<prefix><table>``."""
    for name, df in store.items():
        df.createOrReplaceTempView(prefix + name)


def publish_reports(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Write each report as a table, register it under its name, and return row counts.

    A report's row order is kept by writing it range-partitioned on its sort order
    (each file holds a contiguous, sorted slice; file names follow the order) and by
    registering the view with the report's ``ORDER BY``.
    """
    rows = []
    for name, df in report_frames(store).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        ordered = _reorder(name, written)
        ordered.createOrReplaceTempView(name)
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def _reorder(name: str, df: DataFrame) -> DataFrame:
    if name == REPORT_VIEWS["channel_performance"]:
        return df.orderBy(F.col("total_revenue").desc_nulls_first(), "channel_name")
    if name == REPORT_VIEWS["product_sales_performance"]:
        return df.orderBy(F.col("net_revenue").desc_nulls_first(), F.col("sku").asc_nulls_last(),
                          F.col("product_name").asc_nulls_last(), F.col("variant_title").asc_nulls_last())
    if name == REPORT_VIEWS["monthly_revenue_growth"]:
        return df.orderBy("month")
    return df


def layout_orders_by_month(orders: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Rewrite orders partitioned by UTC order month, sorted by customer and date in each file.

    Date-range queries prune whole month folders and key lookups skip files and row
    groups by their min/max statistics. Rows are range partitioned on (month, customer,
    date), so a busy month is spread over several files, each holding a contiguous
    customer range, and a customer with very many orders is split by date. The rows
    are unchanged; ``order_month`` is added.
    """
    laid = orders.withColumn("order_month", utc_month(F.col("order_date")))
    n = partitions or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (laid.repartitionByRange(n, "order_month", "customer_id", "order_date")
     .sortWithinPartitions("order_month", "customer_id", "order_date")
     .write.mode("errorifexists").partitionBy("order_month").parquet(out_dir))
    return laid


def flat_export(store: Store, ids: tuple[str, ...] = ()) -> DataFrame:
    """The store as the flat 26-column export: one text row per order line.

    Lines whose order, product, customer or channel is missing are left out, as are
    customers without an address; a customer's address is the one with the smallest
    id. Money is written with two decimals, times in UTC as 'yyyy-MM-dd HH:mm:ss'.
    ``ids`` names id columns of the store's tables to add to the rows.
    """
    first_address = (store.addresses.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                     .agg(F.min(F.struct("address_id", "address1", "address2", "city", "province_code",
                                         "country_code", "zip_code")).alias("_a"))
                     .select("customer_id", *[F.col(f"_a.{c}").alias(c) for c in
                                              ["address_id", "address1", "address2", "city", "province_code",
                                               "country_code", "zip_code"]]))
    customers = store.customers.select("customer_id", "email", "first_name", "last_name", "phone").join(
        first_address, "customer_id")
    lines = store.order_items.withColumnRenamed("unit_price", "line_unit_price").join(store.orders, "order_id")
    lines = lines.join(store.products.select("product_id", "sku", "title", "variant_title"), "product_id")
    # A few customers (a marketplace relay) hold a large share of all orders: split them.
    lines = salted_join(lines, customers, "customer_id", spread_by=[F.col("order_item_id")],
                        hot=hot_keys(store.orders, "customer_id"))
    lines = lines.join(store.channels.select("channel_id", "channel_name"), "channel_id")

    def money(c):
        return F.col(c).cast("decimal(10,2)").cast("string")

    return lines.select(
        *ids, F.col("shopify_order_name").alias("order_name"), "email", "first_name", "last_name", "phone",
        "address1", "address2", "city", "province_code", "country_code", F.col("zip_code").alias("zip"),
        utc_text(F.col("order_date"), "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        "financial_status", "fulfillment_status",
        money("subtotal").alias("subtotal"), money("tax_amount").alias("tax"),
        money("shipping_fee").alias("shipping"), money("total_discount").alias("discount"),
        money("total_price").alias("total"), F.col("quantity").cast("string").alias("line_quantity"),
        money("line_unit_price").alias("line_price"), money("item_discount").alias("line_discount"),
        F.col("sku").alias("line_sku"), F.col("title").alias("line_title"),
        F.col("variant_title").alias("line_variant"), F.col("channel_name").alias("sales_channel"))


def ingest_batches(spark: SparkSession, store: Store, export_lines: DataFrame, out_dir: str,
                   load_time: dt.datetime | None = None, **kwargs) -> tuple[LoadResult, Store]:
    """Load all accepted batches onto ``store``, write the six tables to ``out_dir``.

    Returns the load plan and the written tables (read back), on which the four report
    views are registered.
    """
    result = plan_load(store, export_lines, load_time, **kwargs)
    write_store(result.store, out_dir)
    written = read_written_store(spark, out_dir)
    register_report_views(spark, written)
    return result, written


def rebuild_store(spark: SparkSession, export_lines: DataFrame, out_dir: str,
                  load_time: dt.datetime | None = None) -> Store:
    """Create the six tables empty with fixed schemas, then load every accepted batch.

    The empty tables are written first (``<out_dir>/empty``) so the load starts from
    real, typed tables; the result goes to ``<out_dir>/loaded`` and replaces the
    registered table and report views.
    """
    empty_dir = f"{out_dir.rstrip('/')}/empty"
    write_store(empty_store(spark), empty_dir)
    start = read_written_store(spark, empty_dir)
    _, written = ingest_batches(spark, start, export_lines, f"{out_dir.rstrip('/')}/loaded", load_time)
    register_store_views(written)
    return written


def table_counts(store: Store) -> DataFrame:
    """Row count of each of the six tables."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in store.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- restartable load -------------------------------------------------------------


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path)
    except Exception as exc:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def restart_safe_ingest(spark: SparkSession, store: Store, export_lines: DataFrame, state_dir: str,
                        batches_per_commit: int | None = None, stop_after: int | None = None,
                        load_time: dt.datetime | None = None, replay_safe: bool = True,
                        expected_lines: DataFrame | None = None) -> Store:
    """Load batches so that redeliveries, re-exports and restarts never count lines twice.

    Batches are taken in ascending id order in commits of ``batches_per_commit`` (all
    remaining ones by default). Each commit loads replay-safely (loaded batches are
    skipped, a batch adds lines only for orders it adds, and an address only when not
    stored), writes the six tables to a new folder and then appends one row per loaded
    batch to the commit log ``<state_dir>/log`` (seq, tables folder, batch_id, lines). The
    rows of a commit are one file, which appears whole or not at all. A restart
    reads the newest commit from the log and resumes with the first batch not in it; a
    commit whose log rows were never written is simply redone in a new folder.
    ``stop_after`` ends the run after that many commits. With ``replay_safe=False`` the
    batches follow the default load rules (the log still keeps each batch to one load).

    With ``expected_lines`` (``batch_id``, ``lines``) only batches with that many lines are
    loaded; the others wait. A loaded batch that has more lines than were loaded raises an
    error: its other lines must not be lost silently, and loading it again would repeat some.
    """
    base = state_dir.rstrip("/")
    log_path = f"{base}/log"
    log = _read_log(spark, log_path)
    if log is not None and log.take(1):
        last = log.orderBy(F.col("seq").desc()).select("seq", "tables").first()
        seq, current = last.seq + 1, read_written_store(spark, last.tables)
        loaded = log.select("batch_id", "lines")
    else:
        seq, current = 0, store
        loaded = spark.createDataFrame([], "batch_id string, lines long")
    arrived = export_lines.groupBy("batch_id").agg(F.count_distinct("line_no").alias("lines"))
    late = (arrived.join(loaded.withColumnRenamed("lines", "loaded"), "batch_id")
            .where(F.col("lines") > F.col("loaded")).orderBy("batch_id").first())
    if late:
        raise ValueError(f"batch {late.batch_id} was loaded with {late.loaded} lines and now has {late.lines}; "
                         "name its number of lines in expected_lines so that it is loaded when complete")
    pending = arrived.join(loaded, "batch_id", "left_anti")
    if expected_lines is not None:
        pending = pending.join(expected_lines.select("batch_id", "lines"), ["batch_id", "lines"], "left_semi")
    total = pending.count()
    step = batches_per_commit or max(total, 1)
    numbered = number_rows(pending, [F.col("batch_id")], "_n")
    numbered = numbered.withColumn("_chunk", F.call_function("div", F.col("_n") - 1, F.lit(step)))
    chunks = (total + step - 1) // step
    for chunk in range(chunks):
        if stop_after is not None and chunk >= stop_after:
            break
        chunk_ids = numbered.where(F.col("_chunk") == chunk).select("batch_id", "lines")
        lines = export_lines.join(F.broadcast(chunk_ids), "batch_id", "left_semi")  # one row per file, so lines need no shuffle
        result = plan_load(current, lines, load_time, replay_safe=replay_safe, skip_batches=loaded.select("batch_id"))
        tables = f"{base}/tables/{seq:08d}-{uuid.uuid4().hex}"
        write_store(result.store, tables)
        (chunk_ids.select(F.lit(seq).cast("long").alias("seq"), F.lit(tables).alias("tables"), "batch_id", "lines").coalesce(1)
         .write.mode("append").parquet(log_path))
        current = read_written_store(spark, tables)
        loaded = spark.read.parquet(log_path).select("batch_id", "lines")
        seq += 1
    return current


def order_lines_by_name(store: Store) -> DataFrame:
    """Every order line with its order's name and its product's SKU (NULL when unknown)."""
    orders = landed_lookup(store.orders, "order_id", "shopify_order_name")
    products = landed_lookup(store.products, "product_id", "sku")
    return (store.order_items.join(orders, "order_id", "left").join(products, "product_id", "left")
            .select("shopify_order_name", "sku", "quantity", "unit_price", "item_discount"))


def orders_with_names(store: Store) -> DataFrame:
    """Orders with the customer's email and the channel's name in place of their ids."""
    emails = landed_lookup(store.customers, "customer_id", "email")
    names = landed_lookup(store.channels, "channel_id", "channel_name")
    return (store.orders.join(emails, "customer_id", "left").join(names, "channel_id", "left")
            .select("shopify_order_name", "email", "channel_name", "order_date", "financial_status",
                    "fulfillment_status", "subtotal", "tax_amount", "shipping_fee", "total_discount",
                    "total_price"))
