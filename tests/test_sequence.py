"""Global numbering and NTILE buckets against brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cartwright.operators.sequence import ntile_of_position, number_rows, with_global_position


def ntile_by_hand(n: int, buckets: int) -> list[int]:
    q, r = divmod(n, buckets)
    out = []
    for b in range(1, buckets + 1):
        out += [b] * (q + 1 if b <= r else q)
    return out


@pytest.mark.parametrize("n", [1, 3, 9, 10, 11, 23, 99, 1007])
def test_ntile_formula(spark, n):
    df = spark.range(n).select(F.col("id").alias("pos"), F.lit(n).cast("long").alias("n"))
    bucket = ntile_of_position(F.col("pos"), F.col("n"), 10).alias("bucket")
    got = [r.bucket for r in df.select("pos", bucket).orderBy("pos").collect()]
    assert got == ntile_by_hand(n, 10)[:n]


def test_positions_follow_the_order_across_partitions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), i) for i in range(3000)]  # many ties on the first key
    df = spark.createDataFrame(rows, "score int, id long").repartition(7)
    ranked = with_global_position(df, [F.col("score").desc(), F.col("id")], name="pos", total_name="n",
                                  partitions=5)
    got = {(r.score, r.id): (r.pos, r.n) for r in ranked.collect()}
    expected = sorted(rows, key=lambda t: (-t[0], t[1]))
    assert {k: v[0] for k, v in got.items()} == {k: i for i, k in enumerate(expected)}
    assert {v[1] for v in got.values()} == {3000}


def test_number_rows_continues_after_start(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = sorted((r.k, r.row_id) for r in number_rows(df, [F.col("k")], "row_id", 41).collect())
    assert got == [("a", 42), ("b", 43), ("c", 44)]


def test_ranges_are_kept_compressed(spark):
    """Numbering large tables must not write them many times larger than they are."""
    def kept():
        folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = kept()
    numbered = number_rows(spark.range(20_000).withColumn("text", F.repeat(F.lit("word "), 40)), [F.col("id")], "row_id")
    assert numbered.where("row_id = id + 1").count() == 20_000
    assert kept() - before < 1_000_000  # the texts alone have 4,000,000 bytes
