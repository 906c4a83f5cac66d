"""Joins that split hot keys instead of sending all their rows to one task.

A key holding a large share of a fact table (a marketplace relay customer, a
best-selling SKU) makes one partition of a shuffle join as large as that share. Here
the hot keys are found first: keys above ``share`` of the rows, so at most ``1/share``
of them. Their fact rows are spread over ``buckets`` salt values by a hash of the row
(deterministic, so a retried task salts the same way), and only their dimension rows
are repeated once per salt value. Every other key joins as usual, with salt 0. By
default a key is hot when it holds more than an even partition would, and is spread
over as many buckets as there are shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(facts: DataFrame, key: str, share: float | None = None) -> list:
    """Keys holding more than ``share`` of the rows; at most ``1/share`` values.

    Two aggregate jobs: the row count, and the per-key counts (partially aggregated),
    of which only the keys above the threshold reach the driver.
    """
    limit = (share or 1 / _partitions(facts)) * facts.count()
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in per_key.where(F.col("_n") > F.lit(limit)).select(key).collect()]


def salted_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner", buckets: int | None = None,
                share: float | None = None, spread_by: list[Column] | None = None, hot: list | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key``, splitting each hot key over ``buckets`` tasks.

    ``how`` is 'inner' or 'left' (facts kept). ``spread_by`` are fact columns hashed to
    pick a row's salt (all fact columns by default). ``hot`` names the hot keys where a
    smaller table than ``facts`` tells them.
    """
    hot = hot_keys(facts, key, share) if hot is None else hot
    buckets = buckets or _partitions(facts)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    spread = spread_by or [F.col(c) for c in facts.columns]
    salt = F.pmod(F.xxhash64(*spread), F.lit(buckets)).cast("int")
    salted_facts = facts.withColumn(_SALT, F.when(is_hot, salt).otherwise(F.lit(0)))
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(_SALT, F.explode(replicas))
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)
