"""Moving a store that was written without rules into tables that keep all of them.

Tables are moved in the order of their references, parents first: a row whose parent was
refused is refused as well. Rows are read in place for each step; only keys are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.plans.ingest import land
from cartwright.schemas import FOREIGN_KEYS, ID_COLUMN, NON_NEGATIVE, POSITIVE, REQUIRED, STORE_SCHEMAS, STORE_TEXT_LIMITS, UNIQUE
from cartwright.sources.tables import Store

#: Parents before the tables that refer to them.
MIGRATION_ORDER = ["channels", "customers", "products", "addresses", "orders", "order_items"]


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _own_rules(table: str) -> dict[str, Column]:
    """The rules that a row can break by itself, and whether it does."""
    return {
        "length": _any([F.length(F.rtrim(c)) > n for c, n in STORE_TEXT_LIMITS[table].items()]),
        "not_null": _any([F.col(c).isNull() for c in [ID_COLUMN[table], *REQUIRED[table]]]),
        "range": _any([F.col(c) < 0 for c in NON_NEGATIVE.get(table, [])] + [F.col(c) <= 0 for c in POSITIVE.get(table, [])]),
    }


def _with_orphans(rows: DataFrame, table: str, moved: dict[str, DataFrame]) -> DataFrame:
    """Flag rows with a reference to a row that was not moved, as ``_orphan``.

    Only distinct references are compared with the parents; what remains are few keys as a rule.
    """
    flags = []
    for child, column, parent, parent_id, _ in FOREIGN_KEYS:
        if child == table:
            used = rows.where(F.col(column).isNotNull()).select(column).distinct()
            lost = used.join(moved[parent].select(F.col(parent_id).alias(column)), column, "left_anti")
            flags.append(f"_lost_{column}")
            rows = rows.join(land(lost, rows.sparkSession, "lost_references").withColumn(flags[-1], F.lit(True)), column, "left")
    return rows.withColumn("_orphan", _any([F.col(c) for c in flags])).drop(*flags)


def _with_repeats(rows: DataFrame, table: str) -> DataFrame:
    """Flag rows that repeat a unique value of a row with a smaller id, as ``_repeated``.

    Only rows that break no rule so far claim a value. Of rows with the same id none can be
    preferred, so all of them are flagged.
    """
    row_id, flags = ID_COLUMN[table], []
    for column in UNIQUE[table]:
        flags.append(f"_first_{column}")
        claims = rows.where(F.col(column).isNotNull()).groupBy(column)
        if column == row_id:
            repeated = claims.count().where("count > 1").select(column, (F.col(column) - 1).alias(flags[-1]))
        else:
            first = F.min(F.when(F.size("_rules") == 0, F.col(row_id))).alias(flags[-1])
            repeated = claims.agg(first, F.count(F.lit(1)).alias("_n")).where(f"_n > 1 AND {flags[-1]} IS NOT NULL").drop("_n")
        rows = rows.join(land(repeated, rows.sparkSession, "repeated_values"), column, "left")
    return rows.withColumn("_repeated", _any([F.col(c) < F.col(row_id) for c in flags])).drop(*flags)


def _broken(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]))


def migrate_store(store: Store, out_dir: str, prefix: str = "") -> DataFrame:
    """Move all rows that keep the rules of the store to ``<out_dir>/store``, the others to ``<out_dir>/quarantine``.

    Rules are ``not_null``, ``range``, ``length``, ``foreign_key`` (the row referred to is missing
    or refused itself) and ``unique`` (a row with a smaller id that breaks none of the other rules
    has the value; rows that share their id break it all). Both folders get six tables with the columns
    of the store; those in quarantine also name the ``rules`` that each row breaks.

    Returns one row per refused row: ``table_name`` (with ``prefix``), ``row_id`` and ``rules``.
    """
    moved, refused = {}, []
    for table in MIGRATION_ORDER:
        rows, own = store.table(table), _own_rules(table)
        if any(child == table for child, *_ in FOREIGN_KEYS):
            rows = _with_orphans(rows, table, moved)
            own["foreign_key"] = F.col("_orphan")
        rows = _with_repeats(rows.withColumn("_rules", _broken(own)), table)
        rules = F.when(F.col("_repeated"), F.array_append("_rules", F.lit("unique"))).otherwise(F.col("_rules"))
        judged = rows.select(*STORE_SCHEMAS[table].names, rules.alias("rules"))
        kept, quarantine = f"{out_dir}/store/{table}", f"{out_dir}/quarantine/{table}"
        judged.where(F.size("rules") == 0).drop("rules").write.parquet(kept)
        judged.where(F.size("rules") > 0).write.parquet(quarantine)
        moved[table] = rows.sparkSession.read.schema(STORE_SCHEMAS[table]).parquet(kept)
        refused.append(rows.sparkSession.read.schema(judged.schema).parquet(quarantine).select(
            F.lit(prefix + table).alias("table_name"), F.col(ID_COLUMN[table]).alias("row_id"), "rules"))
    return reduce(DataFrame.unionByName, refused)
