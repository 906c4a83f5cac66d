"""Integrity rules of the store, checked table-wide, and deletes that respect them.

Plain Parquet enforces no keys, so the rules are jobs: each check returns one row per
violation. NOT NULL and range checks read each table once, gathering all failing
columns of a row into an array that is exploded; uniqueness and reference checks are
aggregations and anti-joins on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.schemas import FOREIGN_KEYS, ID_COLUMN, NON_NEGATIVE, POSITIVE, REQUIRED, UNIQUE
from cartwright.sources.tables import Store


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _failing_cells(df: DataFrame, table: str, checks: list[tuple[str, object]], label: str) -> DataFrame:
    """One row per (row, column) whose check fails: table_name (``label``), column_name, row_id."""
    # Column names are distinct, so removing the NULL entries keeps one name per failure.
    flags = F.array_except(F.array(*[F.when(cond, F.lit(col)) for col, cond in checks]),
                           F.array(F.lit(None).cast("string")))
    id_col = ID_COLUMN[table]
    return (df.select(F.col(id_col).cast("long").alias("row_id"), flags.alias("_cols"))
            .where(F.size("_cols") > 0)
            .select(F.lit(label).alias("table_name"), F.explode("_cols").alias("column_name"), "row_id"))


def check_not_null(store: Store, prefix: str = "") -> DataFrame:
    """NULL cells among the columns the store requires (the empty string is not NULL)."""
    frames = [_failing_cells(store.table(t), t, [(c, F.col(c).isNull()) for c in cols], prefix + t)
              for t, cols in REQUIRED.items()]
    return _union(frames)


def check_ranges(store: Store, prefix: str = "") -> DataFrame:
    """Negative money values and quantities of 0 or less; NULL passes."""
    frames = []
    for t in ["products", "orders", "order_items"]:
        checks = [(c, F.col(c) < 0) for c in NON_NEGATIVE.get(t, [])]
        checks += [(c, F.col(c) <= 0) for c in POSITIVE.get(t, [])]
        frames.append(_failing_cells(store.table(t), t, checks, prefix + t))
    return _union(frames)


def check_unique(store: Store, prefix: str = "") -> DataFrame:
    """Key values held by two or more rows: table_name, column_name, key_value, occurrences.

    Values compare exactly and NULLs are never duplicates of each other. Counting is an
    aggregation with partial counts before the shuffle.
    """
    frames = []
    for t, cols in UNIQUE.items():
        df = store.table(t)
        for c in cols:
            frames.append(df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("occurrences"))
                          .where(F.col("occurrences") > 1)
                          .select(F.lit(prefix + t).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("string").alias("key_value"), "occurrences"))
    return _union(frames)


def check_foreign_keys(store: Store, prefix: str = "") -> DataFrame:
    """Non-NULL references with no parent row: table_name, column_name, row_id, missing_id."""
    frames = []
    for child, col, parent, parent_col, _ in FOREIGN_KEYS:
        refs = store.table(child).where(F.col(col).isNotNull()).select(
            F.col(ID_COLUMN[child]).cast("long").alias("row_id"), F.col(col).cast("long").alias("missing_id"))
        keys = store.table(parent).select(F.col(parent_col).cast("long").alias("missing_id"))
        frames.append(refs.join(keys, "missing_id", "left_anti")
                      .select(F.lit(prefix + child).alias("table_name"), F.lit(col).alias("column_name"),
                              "row_id", "missing_id"))
    return _union(frames)


def blocked_deletes(store: Store) -> DataFrame:
    """For every customer, channel and product: must deleting it be refused?

    A customer or channel is blocked while an order names it, a product while an order
    line names it. The referencing ids are reduced to distinct values first.
    """
    def flag(parent: DataFrame, id_col: str, child: DataFrame, fk: str, entity: str) -> DataFrame:
        used = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias(id_col)).distinct() \
            .withColumn("_used", F.lit(True))
        return (parent.select(id_col).join(used, id_col, "left")
                .select(F.lit(entity).alias("entity"), F.col(id_col).cast("long").alias("row_id"),
                        F.col("_used").isNotNull().alias("blocked")))

    return _union([
        flag(store.customers, "customer_id", store.orders, "customer_id", "customer"),
        flag(store.channels, "channel_id", store.orders, "channel_id", "channel"),
        flag(store.products, "product_id", store.order_items, "product_id", "product"),
    ])


def delete_orders(store: Store, doomed_orders: DataFrame) -> Store:
    """Delete orders and, by cascade, all their lines. ``doomed_orders`` holds ``order_id``.

    Lines with a NULL or unknown ``order_id`` stay.
    """
    ids = doomed_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return store.replace(orders=store.orders.join(ids, "order_id", "left_anti"),
                         order_items=store.order_items.join(ids, "order_id", "left_anti"))


def deletable_customers(store: Store, candidates: DataFrame) -> DataFrame:
    """Candidate customer ids that no order names (orders restrict customer deletes)."""
    buyers = store.orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return candidates.select("customer_id").join(buyers, "customer_id", "left_anti")


def delete_customers(store: Store, candidates: DataFrame) -> Store:
    """Delete customers that no order names, and by cascade their addresses."""
    ids = deletable_customers(store, candidates).distinct()
    return store.replace(customers=store.customers.join(ids, "customer_id", "left_anti"),
                         addresses=store.addresses.join(ids, "customer_id", "left_anti"))
