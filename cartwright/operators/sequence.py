"""Positions in one total order over all rows, without moving every row to one task.

Serial ids, spend deciles and running sums need a global order. A window without a
partition would sort every row in a single task, so instead the rows are range
partitioned on the order, numbered inside each partition, and shifted by the row
counts of the partitions before them. Only one row per partition (the counts) is
combined in one place, and that table is broadcast: its size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import fresh_dir

_PART = "_range_part"
_IDX = "_range_idx"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """The rows range partitioned and sorted by ``order``, with each one's partition and place in it.

    They are written to the work folder so that the counting pass and the numbering pass see
    the same partitions, and lineage stops there. As a compressed table they take a fraction of
    the room of checkpointed rows, and the counting pass reads only what it counts.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "ranged")
    part = F.spark_partition_id()
    ranged = (df.repartitionByRange(_partition_count(df, partitions), *order)
            .sortWithinPartitions(*order)
            .withColumn(_PART, part)
            # monotonically_increasing_id is (partition << 33) + row index in the partition
            .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
    ranged.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         total_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which should be a total order).

    With ``total_name`` the row count of the whole input is added as well.
    """
    ranged = _ranged(df, order, partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    out = ranged.join(F.broadcast(offsets), _PART).withColumn(name, F.col("_offset") + F.col(_IDX))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop(_PART, _IDX, "_offset", "_total")


def with_totals_before(df: DataFrame, order: list[Column], columns: list[str],
                       partitions: int | None = None) -> DataFrame:
    """Add ``<column>_before``, the sum of each count column over all earlier rows in ``order``."""
    ranged = _ranged(df, order, partitions)
    parts = ranged.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(_PART, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in columns])
    inside = Window.partitionBy(_PART).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(offsets), _PART).select(*df.columns, *[
        (F.col(f"_offset_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).cast("long").alias(f"{c}_before")
        for c in columns])


def number_rows(df: DataFrame, order: list[Column], name: str, start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... in ``order``, without gaps."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = with_global_position(df, order, name="_position", partitions=partitions)
    return out.withColumn(name, (start_col + F.col("_position") + 1).cast("long")).drop("_position")


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """The NTILE bucket (1-based) of a 0-based position among ``total`` ordered rows.

    Buckets differ in size by at most one and the larger ones come first: with
    q, r = divmod(total, buckets), the first r buckets hold q + 1 rows.
    """
    q = F.call_function("div", total, F.lit(buckets))
    r = total - q * buckets
    big = r * (q + 1)
    first = F.call_function("div", position, q + 1) + 1
    rest = r + F.call_function("div", position - big, F.when(q > 0, q)) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")
