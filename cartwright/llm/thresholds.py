"""Thresholds on a key below which a wanted total of weights lies, found without a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.storage import land


def find_thresholds(rows: DataFrame, budgets: DataFrame, bits: int, levels: int) -> DataFrame:
    """For each group the key below which its rows weigh about ``budget``.

    ``rows`` has ``group``, ``key`` (long, of ``bits * levels`` bits) and ``weight``;
    ``budgets`` has ``group`` (a null group is a group too), ``budget`` and ``slack``,
    one row per group. Returns ``group`` and ``threshold``. A larger budget never has a
    smaller threshold, so selections by ``key < threshold`` are nested.

    Weights are summed in ``2 ** bits`` buckets of the key. Only the bucket in which the
    budget runs out is divided further, until it weighs no more than ``slack`` or holds a
    single key; it is then taken whole if this comes closer to the budget.
    """
    state = land(budgets.select("group", F.col("budget").cast("double"), F.col("slack").cast("double"),
                                F.lit(0).cast("long").alias("start"), F.lit(False).alias("found")), "thresholds")
    for level in reversed(range(levels)):
        width = 2 ** (bits * level)
        aim = state.where("NOT found").withColumnRenamed("group", "_group")
        inside = rows.join(aim, rows["group"].eqNullSafe(aim["_group"])
                           & rows["key"].between(F.col("start"), F.col("start") + width * 2**bits - 1))
        bucket = F.floor((F.col("key") - F.col("start")) / width).cast("long")
        sums = inside.groupBy("group", "budget", "slack", "start", bucket.alias("bucket")).agg(
            F.sum("weight").cast("double").alias("weight"))
        so_far = F.sum("weight").over(Window.partitionBy("group").orderBy("bucket"))
        cut = (sums.withColumn("until", so_far).where(F.col("until") > F.col("budget"))
               .groupBy("group", "slack", "start")
               .agg(F.min(F.struct("bucket", "weight", (F.col("budget") - F.col("until") + F.col("weight")).alias("rest")))
                    .alias("at")))
        last = (F.col("at.weight") <= F.col("slack")) | F.lit(level == 0)
        whole = last & (F.col("at.rest") * 2 > F.col("at.weight"))
        moved = cut.select(F.col("group"), F.col("at.rest").alias("budget"), "slack",
                           (F.col("start") + (F.col("at.bucket") + whole.cast("long")) * width).alias("start"),
                           last.alias("found"))
        # A group that weighs less than its budget is in no row of moved: all of it is taken.
        rest = (aim.join(moved.select(F.col("group").alias("_moved"), F.lit(1).alias("_hit")),
                         F.col("_group").eqNullSafe(F.col("_moved")), "left").where("_hit IS NULL")
                .select(F.col("_group").alias("group"), "budget", "slack",
                        (F.col("start") + width * 2**bits).alias("start"), F.lit(True).alias("found")))
        state = land(state.where("found").unionByName(moved).unionByName(rest), "thresholds")
        if not state.where("NOT found").take(1):
            break
    return state.select("group", F.col("start").alias("threshold"))
