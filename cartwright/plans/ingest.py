"""Loading export batches into the six store tables.

Batches are applied in ascending ``batch_id`` (byte) order, each to the result of
the previous one, and a batch with any rule violation changes nothing. Because a
batch's acceptance depends only on its own lines, the whole sequence can be computed
at once instead of batch by batch:

- a channel, customer, product or order is *added* by the first accepted batch that
  names it and is not stored already;
- the values an insert takes come from that first batch's chosen row, and values a
  later batch overwrites (customer names, product prices) come from the last batch's
  chosen row, where a batch's chosen row for a key is its line with the latest
  ``created_at``, then the smallest ``line_no``;
- addresses and order lines are appended per batch, so they are plain projections.

Each of these is one aggregation over the accepted lines, keyed by the natural key,
with ``min``/``max`` over structs (partially aggregated before the shuffle). Stored
rows keep their ids. New rows get ids after their table's stored maximum, ordered by
first batch, then natural key (lines by line number). A batch is one export file as a
rule, so its rows are numbered by a window of their own; only one row of counts per batch
takes part in a total order over all batches. A very large batch is numbered in ranges.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.operators.lookup import smallest_id_per_key
from cartwright.operators.merge import overwrite_columns
from cartwright.operators.sequence import number_rows, with_totals_before
from cartwright.plans.staging import accepted_staging, batch_summary, staged_with_violation_counts
from cartwright.schemas import ID_COLUMN, STORE_SCHEMAS
from cartwright.session import fresh_dir
from cartwright.sources.tables import Store, conform

#: Tables in the order in which a batch is applied to them.
LOAD_ORDER = ["channels", "customers", "addresses", "products", "orders", "order_items"]
ADDRESS_FIELDS = ["address1", "address2", "city", "province_code", "country_code", "zip"]
#: Rows of one batch and table that a single task may sort to number them.
BATCH_ROWS = 1_000_000
#: The column of the rows to append that tells people what each is about.
NATURAL_KEY = {"channels": "channel_name", "customers": "email", "addresses": "email", "products": "sku",
               "orders": "shopify_order_name", "order_items": "order_name"}
STORE_ADDRESS_FIELDS = ["address1", "address2", "city", "province_code", "country_code", "zip_code"]


@dataclass
class LoadResult:
    """Everything one load produces; all DataFrames are lazy unless noted."""

    store: Store               # the six tables after the last accepted batch
    batches: DataFrame         # one row per batch: verdict and what it changed
    staged: DataFrame          # typed lines of accepted batches (landed as a table)
    added: dict[str, DataFrame]    # per table: rows the load appends, with their natural_key and batch_id
    changed: dict[str, DataFrame]  # stored customers and products with new values, likewise
    new_customers: DataFrame   # email, customer_id, batch_id of customers the load adds
    load_time: dt.datetime


def _max_ids(store: Store, tables: list[str]) -> dict[str, int]:
    """The largest stored id of each table (0 when empty), in one job."""
    parts = [store.table(t).agg(F.max(ID_COLUMN[t]).cast("long").alias("m")).select(F.lit(t).alias("t"), "m")
             for t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r.t: r.m for r in union.collect()}
    return {t: int(found.get(t) or 0) for t in tables}


def _micros(ts: str):
    return F.unix_micros(F.col(ts))


def first_and_last(acc: DataFrame, key: str, first_payload: list[str], last_payload: list[str]) -> DataFrame:
    """Per key: the chosen row of the first batch holding it and of the last one.

    Within a batch the chosen row has the latest ``created_at``, then the smallest
    ``line_no``. Returns ``key``, ``first_batch``, ``f_<col>`` for ``first_payload`` and
    ``l_<col>`` for ``last_payload``.
    """
    first = F.min(F.struct(F.col("batch_id").alias("b"), (-_micros("created_at")).alias("t"),
                           F.col("line_no").alias("n"),
                           *[F.col(c).alias(c) for c in first_payload if c != "created_at"]))  # that is in t
    last = F.max(F.struct(F.col("batch_id").alias("b"), _micros("created_at").alias("t"),
                          (-F.col("line_no")).alias("n"),
                          *[F.col(c).alias(c) for c in last_payload]))
    agg = acc.groupBy(key).agg(first.alias("_f"), *([last.alias("_l")] if last_payload else []))
    return agg.select(key, F.col("_f.b").alias("first_batch"),
                      *[(F.timestamp_micros(-F.col("_f.t")) if c == "created_at" else F.col(f"_f.{c}")).alias(f"f_{c}")
                        for c in first_payload],
                      *[F.col(f"_l.{c}").alias(f"l_{c}") for c in last_payload])


def land(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: tasks that read it again after an executor loss read the
    files instead of recomputing the plan. They are compressed well, as a load lands most
    of its lines several times.
    """
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _anti(df: DataFrame, stored: DataFrame, key: str, stored_key: str) -> DataFrame:
    return df.join(stored.select(F.col(stored_key).alias(key)), key, "left_anti")


def per_channel_rows(acc: DataFrame) -> DataFrame:
    """Per channel name: the first batch naming it."""
    return acc.groupBy(F.col("sales_channel").alias("channel_name")).agg(F.min("batch_id").alias("first_batch"))


_ORDER_PAYLOAD = ["email", "sales_channel", "created_at", "financial_status", "fulfillment_status",
                  "subtotal", "tax", "shipping", "discount", "total"]


def per_email_rows(acc: DataFrame) -> DataFrame:
    """Per email: first batch and its phone, last batch and its names."""
    return first_and_last(acc, "email", ["phone"], ["first_name", "last_name"])


def per_sku_rows(acc: DataFrame) -> DataFrame:
    """Per SKU: first batch with its title and variant, last batch with its price."""
    return first_and_last(acc.withColumnRenamed("line_sku", "sku"), "sku",
                          ["line_title", "line_variant"], ["line_price"])


def per_order_rows(acc: DataFrame) -> DataFrame:
    """Per order name: the first batch naming it and that batch's chosen header."""
    return first_and_last(acc.withColumnRenamed("order_name", "shopify_order_name"),
                          "shopify_order_name", _ORDER_PAYLOAD, [])


def with_stored_ids(per_key: DataFrame, stored: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add whether each key is ``stored`` and the smallest id it is stored under, as ``stored_id``."""
    known = smallest_id_per_key(stored, key, id_column).select(
        key, F.col(id_column).alias("stored_id"), F.lit(True).alias("stored"))
    return per_key.join(known, key, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


#: What a load overwrites in stored rows: the key, and the columns with the source of their values.
#: Names and prices are those of the last batch that has the key, NULL included.
OVERWRITTEN = {"customers": ("email", {"first_name": "l_first_name", "last_name": "l_last_name"}),
               "products": ("sku", {"unit_price": "l_line_price"})}


def updated_rows(stored: DataFrame, per_key: DataFrame, table: str) -> DataFrame:
    """Stored customers or products after the load, and whether each is ``changed``.

    A key stored under several ids is overwritten in each of its rows.
    """
    key, columns = OVERWRITTEN[table]
    last = per_key.where("stored").select(key, *[F.col(source).alias(c) for c, source in columns.items()])
    return overwrite_columns(stored, last, [key], list(columns), changed="changed")


def values_per_batch(acc: DataFrame, table: str) -> DataFrame:
    """What each batch writes to the customers or products that it names: ``batch_id``, key and values.

    The values are those of the batch's chosen row, as in :func:`first_and_last`.
    """
    key, columns = OVERWRITTEN[table]
    values = [F.col(source.removeprefix("l_")).alias(c) for c, source in columns.items()]
    chosen = F.min(F.struct((-_micros("created_at")).alias("t"), "line_no", *values)).alias("_c")
    named = acc.groupBy("batch_id", F.col("line_sku" if key == "sku" else key).alias(key)).agg(chosen)
    return named.select("batch_id", key, F.col(key).alias("natural_key"), *[F.col(f"_c.{c}").alias(c) for c in columns])


def new_orders(orders: DataFrame, per_name: DataFrame) -> DataFrame:
    """One header per order name not stored yet, from the first batch naming it.

    Totals are copied from that batch's chosen line, never summed; a stored name is
    skipped even when its status or totals changed.
    """
    return _anti(per_name, orders, "shopify_order_name", "shopify_order_name")


# Columns of an order and where :func:`per_order_rows` holds their values.
_ORDER_VALUES = {"order_date": "f_created_at", "financial_status": "f_financial_status",
                 "fulfillment_status": "f_fulfillment_status", "subtotal": "f_subtotal", "tax_amount": "f_tax",
                 "shipping_fee": "f_shipping", "total_discount": "f_discount", "total_price": "f_total"}


def added_order_headers(orders: DataFrame, acc: DataFrame) -> DataFrame:
    """The orders that accepted lines add, with their channel's name and without any ids.

    Enough for reports by channel or date, which so need no numbering and no lookups.
    """
    return new_orders(orders, per_order_rows(acc)).select(
        "shopify_order_name", F.col("f_sales_channel").alias("channel_name"),
        *[F.col(source).alias(c) for c, source in _ORDER_VALUES.items()])


def new_address_tuples(addresses: DataFrame, customers: DataFrame, acc: DataFrame,
                       replay_safe: bool = False) -> DataFrame:
    """Each batch's distinct (email, six address fields) tuples, NULLs equal.

    By default a tuple is appended again even when an equal row is stored. With
    ``replay_safe`` a tuple is added once, by the first batch holding it, and only when
    no stored address of that (stored) customer has the same six fields.
    """
    if not replay_safe:
        return acc.select(F.col("batch_id").alias("first_batch"), "email", *ADDRESS_FIELDS).distinct()
    tuples = acc.groupBy("email", *ADDRESS_FIELDS).agg(F.min("batch_id").alias("first_batch"))
    stored_ids = smallest_id_per_key(customers, "email", "customer_id").withColumn("_stored", F.lit(True))
    known = tuples.join(stored_ids, "email", "left").withColumnRenamed("zip", "zip_code")
    cond = [known[c].eqNullSafe(addresses[c]) for c in ["customer_id", *STORE_ADDRESS_FIELDS]]
    return (known.join(addresses, [known["_stored"], *cond], "left_anti").withColumnRenamed("zip_code", "zip")
            .select("first_batch", "email", *ADDRESS_FIELDS))


def new_line_rows(acc: DataFrame, added_orders: DataFrame | None = None) -> DataFrame:
    """Lines to append: every accepted line, or with ``added_orders`` only lines of orders
    the batch itself adds (which makes reloading a batch harmless)."""
    lines = acc.select(F.col("batch_id").alias("first_batch"), "line_no", "order_name", "line_sku",
                       "line_quantity", "line_price", "line_discount")
    if added_orders is not None:
        lines = lines.join(added_orders.select(F.col("shopify_order_name").alias("order_name"), "first_batch"),
                           ["order_name", "first_batch"], "left_semi")
    return lines


# Tables that hold a natural key once: the key and how its rows follow from accepted lines.
_KEYED = {"channels": ("channel_name", per_channel_rows), "customers": ("email", per_email_rows),
          "products": ("sku", per_sku_rows), "orders": ("shopify_order_name", per_order_rows)}


def additions_per_batch(added: dict[str, DataFrame]) -> DataFrame:
    """Per ``batch_id`` and table: the rows it adds (``<table>``) and those of all batches before (``<table>_before``)."""
    union = None
    for table, rows in added.items():
        part = rows.select(F.col("first_batch").alias("batch_id"), F.lit(table).alias("_table"))
        union = part if union is None else union.unionByName(part)
    counts = union.groupBy("batch_id").agg(*[F.count_if(F.col("_table") == t).alias(t) for t in added])
    return with_totals_before(counts, [F.col("batch_id")], list(added))


def with_new_ids(rows: DataFrame, totals: DataFrame, table: str, order: list[str], start: int, most: int = 0) -> DataFrame:
    """Number rows after ``start`` without gaps, by first batch and then by ``order``.

    Each batch is sorted on its own and continues after the rows of the batches before it. If a
    batch has more than ``BATCH_ROWS`` rows (``most`` is the largest), all are sorted in ranges instead.
    """
    order = [F.col(c).asc_nulls_first() for c in order]
    if most > BATCH_ROWS:
        return number_rows(rows, [F.col("first_batch").asc(), *order], ID_COLUMN[table], start)
    before = totals.select(F.col("batch_id").alias("first_batch"), F.col(f"{table}_before").alias("_before"))
    place = F.row_number().over(Window.partitionBy("first_batch").orderBy(*order))
    return (rows.join(before, "first_batch")
            .withColumn(ID_COLUMN[table], (F.lit(start) + F.col("_before") + place).cast("long")).drop("_before"))


# Tables whose new rows refer to rows of other tables.
_NEEDS = {"order_items": {"orders", "products"}, "orders": {"customers", "channels"},
          "addresses": {"customers"}}


def _with_dependencies(tables) -> set[str]:
    wanted = set(tables)
    while True:
        more = set().union(*[_NEEDS.get(t, set()) for t in wanted]) - wanted
        if not more:
            return wanted
        wanted |= more


def plan_load(store: Store, export_lines: DataFrame, load_time: dt.datetime | None = None,
              replay_safe: bool = False, skip_batches: DataFrame | None = None,
              reject_batches: DataFrame | None = None, tables=None) -> LoadResult:
    """Apply every accepted export batch to ``store``; see the module notes for the rules.

    ``replay_safe`` makes reloading safe: a batch adds lines only for orders it adds,
    and an address is added only when not stored. Batches in ``skip_batches`` are
    ignored (already loaded). ``reject_batches`` names batches to refuse whatever their
    lines (files that could not be read cleanly). Lines are converted and validated
    before anything is derived from them, and rejected batches contribute nothing.

    Lines that have ``violations`` are taken as typed rows, one per line, that
    :func:`~cartwright.plans.staging.count_violations` made and the caller has landed.

    ``tables`` limits the work to the tables a caller needs (and the tables their new
    rows refer to); the others are None in the result and count 0 in the batch report.
    """
    wanted = [t for t in LOAD_ORDER if t in _with_dependencies(tables or LOAD_ORDER)]
    spark = export_lines.sparkSession
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    stamp = F.lit(load_time).cast("timestamp")
    lines = export_lines
    if skip_batches is not None:
        lines = lines.join(F.broadcast(skip_batches.select("batch_id")), "batch_id", "left_anti")  # names of files
    staged = lines if "violations" in lines.columns else land(staged_with_violation_counts(lines), spark, "staging")
    summary = batch_summary(staged)
    if reject_batches is not None:
        forced = reject_batches.select("batch_id").distinct().withColumn("_forced", F.lit(True))
        summary = (summary.join(forced, "batch_id", "left")
                   .withColumn("accepted", F.col("accepted") & F.col("_forced").isNull())
                   .drop("_forced"))
    summary = land(summary, spark, "batches")
    acc = accepted_staging(staged, summary)

    # What the batches hold of each table. Independent tables are landed side by side.
    def landed_rows(table):
        if table == "addresses":
            found = new_address_tuples(store.addresses, store.customers, acc, replay_safe)
        else:
            key, build = _KEYED[table]
            found = with_stored_ids(build(acc), store.table(table), key, ID_COLUMN[table])
        return land(found, spark, f"batch_{table}")

    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        largest = pool.submit(_max_ids, store, wanted)
        first = [t for t in wanted if t != "order_items"]
        rows = dict(zip(first, pool.map(landed_rows, first), strict=True))
        start = largest.result()
    added = {t: df.where("NOT stored") if t in _KEYED else df for t, df in rows.items()}
    if "order_items" in wanted:
        added["order_items"] = new_line_rows(acc)
        if replay_safe:  # counted and numbered below, so the join is done once
            added["order_items"] = land(new_line_rows(acc, added["orders"]), spark, "batch_order_items")
    totals = land(additions_per_batch(added), spark, "additions")
    most = totals.agg(*[F.coalesce(F.max(t), F.lit(0)).alias(t) for t in added]).first()

    # Every key of the batches with its id. As tables of their own, these lookups let Spark
    # measure them and split the rows of a frequent key when it joins them.
    def landed_ids(table):
        key, _ = _KEYED[table]
        new = with_new_ids(added[table], totals, table, [key], start[table], most[table])
        known = rows[table].where("stored").withColumn(ID_COLUMN[table], F.col("stored_id"))
        return land(known.unionByName(new), spark, f"numbered_{table}")

    keyed = [t for t in wanted if t in _KEYED]
    with ThreadPoolExecutor(max_workers=len(_KEYED)) as pool:
        numbered = dict(zip(keyed, pool.map(landed_ids, keyed), strict=True))

    def ids(table, name):
        key, _ = _KEYED[table]
        return numbered[table].select(F.col(key).alias(name), ID_COLUMN[table])

    def new_rows(table):
        if table == "addresses":
            tuples = with_new_ids(added[table], totals, table, ["email", *ADDRESS_FIELDS], start[table], most[table])
            return tuples.join(ids("customers", "email"), "email", "left").withColumnRenamed("zip", "zip_code")
        if table == "order_items":
            items = with_new_ids(added[table], totals, table, ["line_no"], start[table], most[table])
            items = items.join(ids("orders", "order_name"), "order_name", "left")
            return items.join(ids("products", "line_sku"), "line_sku", "left").withColumnsRenamed(
                {"line_quantity": "quantity", "line_price": "unit_price", "line_discount": "item_discount"})
        new = numbered[table].where("NOT stored").withColumn("created_at", stamp)
        if table == "customers":
            return new.withColumns({"shopify_customer_id": F.lit(None), "first_name": F.col("l_first_name"),
                                    "last_name": F.col("l_last_name"), "phone": F.col("f_phone")})
        if table == "products":
            return new.withColumnsRenamed(
                {"f_line_title": "title", "f_line_variant": "variant_title", "l_line_price": "unit_price"})
        if table == "orders":
            new = new.join(ids("customers", "f_email"), "f_email", "left")
            new = new.join(ids("channels", "f_sales_channel"), "f_sales_channel", "left")
            return new.withColumnsRenamed({source: c for c, source in _ORDER_VALUES.items()})
        return new

    def with_key(df, table, *more):
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STORE_SCHEMAS[table]]
        return df.select(*fields, F.col(NATURAL_KEY[table]).alias("natural_key"), *more)

    appended = {t: with_key(new_rows(t), t, F.col("first_batch").alias("batch_id")) for t in wanted}
    updated = {t: updated_rows(store.table(t), numbered[t], t) for t in wanted if t in OVERWRITTEN}
    kept = {t: updated[t].drop("changed") if t in updated else store.table(t) for t in wanted}
    result = Store(**{t: kept[t].unionByName(conform(appended[t], t)) if t in wanted else None for t in LOAD_ORDER})

    counts = summary.withColumnRenamed("orders", "orders_named").join(totals, "batch_id", "left")

    def when_ok(c):
        return F.when(F.col("accepted"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long")

    def count(table):
        return F.col(table) if table in wanted else F.lit(0)

    report = counts.select(
        "batch_id", "accepted",
        when_ok(count("order_items") if replay_safe else F.col("lines")).alias("lines_loaded"),
        when_ok(count("orders")).alias("orders_added"),
        when_ok(F.col("orders_named") - F.coalesce(count("orders"), F.lit(0))).alias("orders_skipped"),
        *[when_ok(count(t)).alias(f"{t}_added") for t in ["customers", "products", "channels"]])
    new_customers = None
    if "customers" in wanted:
        new_customers = numbered["customers"].where("NOT stored").select(
            "email", "customer_id", F.col("first_batch").alias("batch_id"))
    return LoadResult(store=result, batches=report, staged=acc, added=appended,
                      changed={t: with_key(df.where("changed"), t) for t, df in updated.items()},
                      new_customers=new_customers, load_time=load_time)
