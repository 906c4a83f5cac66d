"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.storage import land

#: Names of the columns that identify a task.
TASK = ["_bundle", "_first", "_second"]


def comparison_tasks(members: DataFrame, group: str, member: str, weight: str, task_weight: int) -> DataFrame:
    """Deal the members of each group to tasks so that any two members of a group meet.

    ``members`` has a long ``group``, a long ``member`` id and a ``weight`` (memory it
    takes, in any unit). Groups lighter than ``task_weight`` stay whole, many to a task.
    A heavier group is cut into blocks by a hash of the member id, and each pair of its
    blocks becomes a task of about ``task_weight``, so a group that holds a third of all
    rows spreads over the cluster.

    Adds the columns of :data:`TASK`, the member's block ``_own`` and the number of ``_blocks``. Members of two
    blocks meet in one task only, those of the same block in all tasks of that block.
    """
    sizes = land(members.groupBy(group).agg(F.sum(weight).alias("_weight")), "group_sizes")
    blocks = F.when(F.col("_weight") > task_weight, F.ceil(F.col("_weight") * 2 / task_weight)).otherwise(1).cast("int")
    light = sizes.where(F.col("_weight") <= task_weight).agg(F.sum("_weight")).first()[0] or 0
    bundles = int(light // task_weight + 1)
    block = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    dealt = (members.join(sizes.select(group, blocks.alias("_blocks")), group)
             .withColumn("_own", block)
             .withColumn("_other", F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0)))
                                             .otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1))))
             .where((F.col("_blocks") == 1) | (F.col("_own") != F.col("_other"))))
    whole = F.col("_blocks") == 1
    return (dealt.withColumn("_bundle", F.when(whole, F.pmod(F.xxhash64(group), F.lit(bundles))).otherwise(F.col(group)))
            .withColumn("_first", F.when(whole, F.lit(-1)).otherwise(F.least("_own", "_other")))
            .withColumn("_second", F.when(whole, F.lit(-1)).otherwise(F.greatest("_own", "_other")))
            .drop("_other"))
