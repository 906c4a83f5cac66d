"""Lookups from a key to one value, for joins whose facts may repeat a key very often.

Spark splits the rows of a frequent key in a join only if both sides come straight from
a shuffle. A lookup is an aggregate, so it is written to the work folder before the join;
its real size also decides whether it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.session import fresh_dir


def smallest_id_per_key(table: DataFrame, key: str, id_col: str) -> DataFrame:
    """One row per non-NULL key with its smallest id (a key stored twice resolves to one id)."""
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias(id_col))


def landed_lookup(table: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-NULL key with its smallest value, as a table in the work folder."""
    path = fresh_dir(table.sparkSession, f"lookup_{value}")
    smallest_id_per_key(table, key, value).write.parquet(path)
    return table.sparkSession.read.parquet(path)
