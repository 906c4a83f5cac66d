"""Deduplication and merge steps of the load, as set operations.

All of them are joins and aggregations on the natural key; none keeps a whole key
group in memory. Picking one row per key uses a ``max``/``min`` over a struct, which
Spark aggregates partially on each partition before the shuffle, so a key that holds
a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_picked"


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULLs count as equal to each other."""
    return df.select(*cols).distinct()


def pick_per_key(df: DataFrame, keys: list[str], rank: list[Column], payload: list[str],
                 largest: bool = True) -> DataFrame:
    """Keep one whole row per key: the one whose ``rank`` struct is largest (or smallest).

    ``rank`` lists the ordering fields, most significant first; build descending or
    ascending orders by negating numbers (for example ``-line_no`` to prefer the smallest
    line number under ``largest=True``). Returns ``keys`` plus ``payload`` columns.
    """
    fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)] + [F.col(c).alias(c) for c in payload]
    agg = F.max if largest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload])


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` yet, appended to ``target``."""
    new = batch.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def overwrite_columns(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str],
                      changed: str | None = None) -> DataFrame:
    """Rows of ``target`` with the batch's values of ``update_cols`` where it has the key, NULL included.

    ``batch`` must hold one row per key (see :func:`pick_per_key`). With ``changed`` a column
    of that name tells which rows got another value than they had.
    """
    joined = target.join(batch.select(*keys, F.struct(*update_cols).alias(_PICK)), keys, "left")
    found = F.col(_PICK).isNotNull()
    out = [F.when(found, F.col(f"{_PICK}.{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
           for c in target.columns]
    if changed:
        differs = [~F.col(c).eqNullSafe(F.col(f"{_PICK}.{c}")) for c in update_cols]
        out.append((found & reduce(Column.__or__, differs)).alias(changed))
    return joined.select(*out)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: list[str],
                   update_cols: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite ``update_cols`` with the batch's value, NULL included."""
    updated = overwrite_columns(target, batch, keys, update_cols)
    return insert_if_absent(updated, batch, keys)


def column_defaults(df: DataFrame, defaults: dict[str, object], schema) -> DataFrame:
    """Fill columns the input omits with their store default; present columns stay as they are."""
    out = df
    for field in schema.fields:
        if field.name not in df.columns:
            value = defaults.get(field.name)
            out = out.withColumn(field.name, F.lit(value).cast(field.dataType))
    return out.select(*[f.name for f in schema.fields])
