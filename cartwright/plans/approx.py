"""Customer spend deciles with a bounded rank error and no global sort.

The exact deciles need every customer's position in one total order. Here positions
are estimated within a known error instead:

1. 199 approximate quantiles of spend (relative rank error 1/``accuracy``), fetched as
   one fixed-size list, cut the spend axis into cells: values strictly between two
   cuts, or equal to a cut.
2. A cell equal to a cut can be huge (many customers with the same spend); it is cut
   again by approximate quantiles of ``customer_id``, the tie-breaker.
3. Rows per (cell, sub-cell) are counted exactly; the counts give each sub-cell's
   exact first position, and a row's position is estimated as its sub-cell's middle.

Each sub-cell holds about 1/200 of its group, so the estimate is off by at most about
0.3% of all rows, and estimates never go down as spend goes up. Every step is a
partial aggregation or a broadcast of a table whose size is set by the number of
quantiles, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.sequence import ntile_of_position

QUANTILES = [k / 200 for k in range(1, 200)]


def approx_spend_deciles(spend: DataFrame, accuracy: int = 20000) -> DataFrame:
    """``customer_id``, ``total_spent`` and an estimated ``clv_decile`` (1 = top spenders)."""
    rows = spend.select(F.col("customer_id").cast("long").alias("customer_id"),
                        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    # At most 199 cut values, whatever the row count: fetched once and used as a literal.
    found = rows.agg(F.percentile_approx("total_spent", probs, accuracy).alias("cuts")).first().cuts or []
    cut_values = sorted(set(found), reverse=True)
    cuts = F.array(*[F.lit(v).cast("decimal(20,2)") for v in cut_values]) if cut_values \
        else F.array().cast("array<decimal(20,2)>")
    x = F.col("total_spent")
    above = F.size(F.filter(cuts, lambda c: c > x))
    equal = F.array_contains(cuts, x)
    celled = rows.withColumn("cell", above * 2 + F.when(equal, 1).otherwise(0))
    # Ties on a cut value are split by customer id quantiles, per tied value.
    tie_cuts = (celled.where(F.col("cell") % 2 == 1).groupBy("cell")
                .agg(F.array_sort(F.array_distinct(
                    F.percentile_approx("customer_id", probs, accuracy))).alias("id_cuts")))
    cid = F.col("customer_id")
    sub = F.coalesce(F.size(F.filter("id_cuts", lambda c: c < cid)), F.lit(0))
    located = (celled.join(F.broadcast(tie_cuts), "cell", "left")
               .withColumn("sub", sub).drop("id_cuts"))
    counts = located.groupBy("cell", "sub").agg(F.count(F.lit(1)).alias("size"))
    order = Window.orderBy("cell", "sub")
    starts = counts.select(
        "cell", "sub", "size",
        (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("size")).alias("start"),
        F.sum("size").over(Window.partitionBy()).alias("n"))
    est = F.col("start") + F.call_function("div", F.col("size") - 1, F.lit(2))
    return (located.join(F.broadcast(starts), ["cell", "sub"])
            .select("customer_id", "total_spent",
                    ntile_of_position(est, F.col("n"), 10).alias("clv_decile")))
