"""Loads and deletes that write only the rows they add, change or remove.

Changes are kept per store table below ``<folder>/changes``, one partition for each commit.
Its size depends on the change and not on the store. A commit counts once its row stands in
the log ``<folder>/log``. The log rows of one write are one file, which appears whole or not
at all, so readers see the changes of all six tables or none.

Readers merge the changes with the stored tables: one aggregation and one join for each
table, however many commits there are. Folding writes the merged tables, from which later
reads then start.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.sequence import number_rows
from cartwright.plans.ingest import OVERWRITTEN, LoadResult, values_per_batch
from cartwright.schemas import ID_COLUMN, STORE_SCHEMAS, STORE_TABLES
from cartwright.sources.tables import Store, read_written_store, write_store

#: ``seq`` orders the commits. ``batch_id`` names the export file that one loaded, ``tables`` the folder of folded tables.
LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("commit", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("tables", T.StringType()), T.StructField("committed_at", T.TimestampType())])
_CHANGE_COLUMNS = [T.StructField("natural_key", T.StringType()), T.StructField("change", T.StringType())]


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The commits in a folder; none if nothing was committed there yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/log")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _write_changes(folder: str, changes: dict[str, DataFrame], several: bool = False) -> None:
    """Write rows with their ``change`` and ``commit``. Columns that they lack are NULL.

    Rows of ``several`` commits are shuffled by commit; those of a single one are written where they are.
    """
    def write(item):
        table, rows = item
        fields = [*STORE_SCHEMAS[table].fields, *_CHANGE_COLUMNS]
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        rows = rows.select(*columns, "commit")
        if several:  # Spark gives each commit few files, and several tasks if it is large.
            rows = rows.hint("rebalance", "commit")
        (rows.write.mode("append").partitionBy("commit").parquet(f"{folder.rstrip('/')}/changes/{table}"))

    with ThreadPoolExecutor(max_workers=len(STORE_TABLES)) as pool:
        list(pool.map(write, changes.items()))


def _log(spark: SparkSession, folder: str, commits: DataFrame) -> None:
    """Add commits, numbered from 0 in ``place``, to the log."""
    after = (read_log(spark, folder).agg(F.max("seq")).first()[0] or 0) + 1
    rows = commits.withColumn("seq", F.col("place") + after).withColumn("committed_at", F.current_timestamp())
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in LOG_SCHEMA.fields]
    rows.select(*columns).coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/log")


def _changes_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All written changes of a table, those of unfinished commits included."""
    fields = [*STORE_SCHEMAS[table].fields, *_CHANGE_COLUMNS, T.StructField("commit", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(f"{folder.rstrip('/')}/changes/{table}")


def commit_changes(spark: SparkSession, result: LoadResult, folder: str) -> DataFrame:
    """Write what a load of all tables changes as one commit; returns the list of its changes.

    One row per table, natural key (channel name, email, SKU or order name) and change
    (``insert`` or ``update``) with the number of rows. The list is part of the commit.
    """
    commit, changes = uuid.uuid4().hex, {}
    for table in STORE_TABLES:
        rows = result.added[table].drop("batch_id").withColumn("change", F.lit("insert"))
        if table in result.changed:
            rows = rows.unionByName(result.changed[table].withColumn("change", F.lit("update")))
        changes[table] = rows.withColumn("commit", F.lit(commit))
    _write_changes(folder, changes)
    counts = [_changes_of(spark, folder, table).where(F.col("commit") == commit).groupBy("natural_key", "change")
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "natural_key", "change", "row_count")
              for table in STORE_TABLES]
    listed = f"{folder.rstrip('/')}/lists/{commit}"
    reduce(DataFrame.unionByName, counts).write.parquet(listed)
    _log(spark, folder, spark.range(1).select(F.col("id").alias("place"), F.lit(commit).alias("commit")))
    return spark.read.parquet(listed)


def commit_batches(spark: SparkSession, result: LoadResult, folder: str) -> None:
    """Write what a load of all tables changes, each batch as a commit of its own.

    Readers can so see the store as it was after any batch, though all are written at once.
    Batches that were refused get a commit without changes.
    """
    run = uuid.uuid4().hex
    batches = number_rows(result.batches.select("batch_id"), [F.col("batch_id")], "place", -1)
    batches = batches.withColumn("commit", F.concat(F.lit(f"{run}-"), "place"))
    names = F.broadcast(batches.select("batch_id", "commit"))  # one row per export file
    changes = {}
    for table in STORE_TABLES:
        rows = result.added[table].withColumn("change", F.lit("insert"))
        if table in OVERWRITTEN:
            rows = rows.unionByName(values_per_batch(result.staged, table).withColumn("change", F.lit("update")), allowMissingColumns=True)
        changes[table] = rows.join(names, "batch_id")
    _write_changes(folder, changes, several=True)
    _log(spark, folder, batches)


def commit_deletes(spark: SparkSession, folder: str, ids: dict[str, DataFrame]) -> None:
    """Delete rows by their ids, given for each table, in one commit. Only the ids are written."""
    commit = uuid.uuid4().hex
    _write_changes(folder, {table: rows.select(ID_COLUMN[table]).distinct().withColumns({"change": F.lit("delete"), "commit": F.lit(commit)})
                            for table, rows in ids.items()})
    _log(spark, folder, spark.range(1).select(F.col("id").alias("place"), F.lit(commit).alias("commit")))


def delete_orders_by_commit(spark: SparkSession, store: Store, folder: str, doomed_orders: DataFrame) -> None:
    """Delete orders (``order_id``) and, by cascade, their lines, without writing the tables anew."""
    lines = with_commits(spark, store, folder).order_items.join(doomed_orders.select("order_id"), "order_id", "left_semi")
    commit_deletes(spark, folder, {"orders": doomed_orders, "order_items": lines})


def with_commits(spark: SparkSession, store: Store, folder: str, last: int | None = None) -> Store:
    """The tables of ``store`` after the commits in ``folder``, or after those up to number ``last``."""
    log = read_log(spark, folder).where(F.lit(True) if last is None else F.col("seq") <= last)
    folded = log.where("tables IS NOT NULL").orderBy(F.desc("seq")).first()
    if folded:
        store, log = read_written_store(spark, folded.tables), log.where(F.col("seq") > folded.seq)
    if log.where("commit IS NOT NULL").isEmpty():
        return store
    numbers = log.select("commit", "seq")
    deletes = [_changes_of(spark, folder, t).where("change = 'delete'").select(F.lit(t)).limit(1) for t in STORE_TABLES]
    with_deletes = {r[0] for r in reduce(DataFrame.unionByName, (d.toDF("table") for d in deletes)).collect()}

    def merged(table: str, stored: DataFrame) -> DataFrame:
        columns, row_id = STORE_SCHEMAS[table].names, ID_COLUMN[table]
        changes = _changes_of(spark, folder, table).join(numbers, "commit")
        rows = stored.withColumn("seq", F.lit(-1).cast("long")).unionByName(changes.where("change = 'insert'").select(*columns, "seq"))
        if table in OVERWRITTEN:
            # A row gets the newest values of its key, unless it was added after them.
            key, overwritten = OVERWRITTEN[table]
            newest = changes.where("change = 'update'").groupBy(key).agg(F.max(F.struct("seq", *overwritten)).alias("_new"))
            later = F.coalesce(F.col("_new.seq") >= F.col("seq"), F.lit(False))
            rows = rows.join(newest, key, "left").withColumns(
                {c: F.when(later, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in overwritten})
        if table not in with_deletes:  # the usual case, in which no row has to be looked up by its id
            return rows.select(*columns)
        deleted = changes.where("change = 'delete'").groupBy(F.col(row_id).alias("_id")).agg(F.max("seq").alias("_deleted"))
        return rows.join(deleted, (F.col(row_id) == F.col("_id")) & (F.col("_deleted") > F.col("seq")), "left_anti").select(*columns)

    return Store(**{table: merged(table, stored) for table, stored in store.items()})


def fold_commits(spark: SparkSession, store: Store, folder: str) -> Store:
    """Write the tables as they are after all commits; later reads start from them."""
    tables = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    write_store(with_commits(spark, store, folder), tables)
    _log(spark, folder, spark.range(1).select(F.col("id").alias("place"), F.lit(tables).alias("tables")))
    return read_written_store(spark, tables)
