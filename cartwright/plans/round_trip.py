"""Proof that a flat CSV export holds the store: load it into empty tables and compare."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.lookup import landed_lookup
from cartwright.plans.ingest import STORE_ADDRESS_FIELDS, land
from cartwright.plans.publish import flat_export, ingest_batches, order_lines_by_name, orders_with_names
from cartwright.plans.staging import batch_violations, count_violations
from cartwright.schemas import EXPORT_FIELDS, ID_COLUMN
from cartwright.sources.csv_files import read_export_csv, write_export_csv
from cartwright.sources.tables import Store, empty_store

#: The batch that holds all lines of an export.
BATCH = "export"


def contents(store: Store) -> dict[str, DataFrame]:
    """The rows of each table as people know them, without ids and load times."""
    emails = landed_lookup(store.customers, "customer_id", "email")
    return {
        "channels": store.channels.select("channel_name"),
        "customers": store.customers.select("email", "first_name", "last_name", "phone"),
        "addresses": store.addresses.join(emails, "customer_id", "left").select("email", *STORE_ADDRESS_FIELDS),
        "products": store.products.select("sku", "title", "variant_title"),
        "orders": orders_with_names(store),
        "order_items": order_lines_by_name(store),
    }


def compare_stores(source: Store, rebuilt: Store) -> DataFrame:
    """How many rows of each table two stores don't share; repeated rows count each time, NULLs are equal.

    Returns ``table_name``, ``source_rows``, ``rebuilt_rows``, ``missing_rows`` (in the source only)
    and ``extra_rows``. Both sides are counted in one aggregation over all columns.
    """
    found, other = contents(source), contents(rebuilt)

    def compare(table: str) -> DataFrame:
        sides = found[table].withColumn("_side", F.lit(1)).unionByName(other[table].withColumn("_side", F.lit(-1)))
        counts = sides.groupBy(*found[table].columns).agg(F.count_if(F.col("_side") > 0).alias("_source"), F.count_if(F.col("_side") < 0).alias("_rebuilt"))

        def total(rows: str, name: str):
            return F.coalesce(F.sum(F.expr(rows)), F.lit(0)).alias(name)

        return counts.agg(total("_source", "source_rows"), total("_rebuilt", "rebuilt_rows"),
                          total("greatest(_source - _rebuilt, 0)", "missing_rows"),
                          total("greatest(_rebuilt - _source, 0)", "extra_rows")).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(compare, found))


def export_round_trip(store: Store, out_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the store as CSV files, load these alone into empty tables and compare both stores.

    Orders with a line that the load would refuse are left out and listed, with the rules that
    they break, in ``<out_dir>/left_out``. The files go to ``<out_dir>/csv``, the rebuilt tables to
    ``<out_dir>/store``. The comparison, as :func:`compare_stores` returns it, is with the rows that
    the written lines came from.

    Both stores are equal, unless a channel name, email, SKU or order name is stored twice or an order's
    time has fractions of a second.
    """
    spark = store.orders.sparkSession
    flat = land(flat_export(store, tuple(ID_COLUMN.values())), spark, "flat_rows")
    lines = flat.select("order_id", F.lit(BATCH).alias("batch_id"), F.col("order_item_id").alias("line_no"), *EXPORT_FIELDS)
    broken = (batch_violations(lines.drop("order_id")).join(lines.select("line_no", "order_id", "order_name"), "line_no")
              .groupBy("order_id", "order_name")
              .agg(F.array_sort(F.collect_set(F.struct("column_name", "rule"))).alias("broken_rules")))
    broken.write.parquet(f"{out_dir}/left_out")
    written = flat.join(spark.read.schema(broken.schema).parquet(f"{out_dir}/left_out"), "order_id", "left_anti")
    write_export_csv(written.select(*EXPORT_FIELDS), f"{out_dir}/csv")

    read = read_export_csv(spark, f"{out_dir}/csv").withColumn("line_no", F.monotonically_increasing_id())
    # Landed as typed rows, which the load takes as they are: line numbers are unique here.
    read = land(count_violations(read.withColumn("batch_id", F.lit(BATCH))), spark, "read_lines")
    _, rebuilt = ingest_batches(spark, empty_store(spark), read, f"{out_dir}/store", load_time)
    source = Store(**{table: rows.join(land(written.select(ID_COLUMN[table]).distinct(), spark, f"written_{table}"),
                                       ID_COLUMN[table], "left_semi") for table, rows in store.items()})
    return compare_stores(source, rebuilt)
