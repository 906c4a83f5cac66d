"""The salted join returns exactly the rows of a plain join, however hot a key is."""

from __future__ import annotations

from cartwright.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds half of all facts, key 9 has no dimension row.
    facts = spark.createDataFrame([(i, 1 if i % 2 == 0 else (i % 7) + 2) for i in range(4000)]
                                  + [(5000, 9), (5001, None)], "fact_id long, k long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 9)], "k long, name string")
    assert hot_keys(facts, "k", 0.2) == [1]
    for how in ["inner", "left"]:
        got = sorted(map(tuple, salted_join(facts, dim, "k", how, buckets=8, share=0.2).collect()), key=repr)
        want = sorted(map(tuple, facts.join(dim, "k", how).collect()), key=repr)
        assert got == want
