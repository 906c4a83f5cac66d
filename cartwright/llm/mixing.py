"""Mixing sources to target weights with thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.storage import land
from cartwright.llm.thresholds import find_thresholds

#: Buckets of 12 bits, refined twice: a document's place is a hash of 36 bits.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    The sources, in code point order with null last, have the given weights in turn and
    share ``share`` times all sizes. No target is above ``most`` times the source's size;
    what it would have beyond that goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in this order while the common level (target / weight) rises.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((total - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    ranked = limited.withColumn("_level", level).withColumn("_place", F.row_number().over(order))
    free = F.col("_most") > F.col("_level") * F.col("_weight")
    common = F.min(F.when(free, F.struct("_place", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_most"), F.coalesce(common * F.col("_weight"), F.col("_most")))
    return ranked.withColumn("target", target).select("source", "source_size", "target")


def _place(id_column: str, text_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.col(text_column)), 64 - BITS * LEVELS)


def _copies(place: Column) -> Column:
    return F.col("_mix_whole") + (place < F.col("_mix_threshold")).cast("int")


def _plan_mix(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: how often its documents are taken, and below which place once more."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")
    targets = land(source_targets(sizes, weights, share, most).withColumn("whole", whole), "source_targets")
    budgets = targets.select(F.col("source").alias("group"),
                             (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"),
                             F.lit(0).alias("slack"))
    thresholds = find_thresholds(rows.select(F.col("source").alias("group"), F.col("place").alias("key"),
                                             F.col("size").alias("weight")), budgets, BITS, LEVELS)
    return land(targets.join(thresholds, targets["source"].eqNullSafe(thresholds["group"]))
                .select(F.col("source").alias("_mix_source"), F.col("source_size").alias("_mix_size"),
                        F.col("target").alias("_mix_target"), F.col("whole").alias("_mix_whole"),
                        # Where whole copies meet the target, nothing more is taken, not even texts without words.
                        F.when((F.col("whole") > 0) & (F.col("target") <= F.col("whole") * F.col("source_size")), 0)
                        .otherwise(F.col("threshold")).alias("_mix_threshold")), "source_plan")


def _sizes(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return land(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                            _place(id_column, text_column).alias("place"),
                            word_count(F.col(text_column)).alias("size")), "document_sizes")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: one row per input row.

    Returns the id, ``source``, ``size`` in words, ``source_size``, ``target`` (see
    :func:`source_targets`) and ``copies``.

    Every document is taken as often as fits its source's target as a whole; what is left
    goes to the documents whose hash (of id and text) lies below the source's threshold. A
    later, larger mix therefore keeps all that a smaller one took, and a rerun takes the same.

    A null text has size 0, and null is a source like any other. Rows with equal id and
    text are taken alike. Other columns are ignored.
    """
    rows = _sizes(docs, id_column, text_column, source_column)
    plan = _plan_mix(rows, weights, share, most)
    return (rows.join(plan, rows["source"].eqNullSafe(plan["_mix_source"]))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size",
                    F.col("_mix_size").alias("source_size"), F.col("_mix_target").alias("target"),
                    _copies(F.col("place")).alias("copies")))


def take_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    See :func:`mix_sources`. Texts are neither sorted nor shuffled: each row is judged by
    its own hash and its source's row of the plan. Column names beginning with ``_mix_``
    are reserved.
    """
    plan = _plan_mix(_sizes(docs, id_column, text_column, source_column), weights, share, most)
    taken = docs.join(plan, docs[source_column].eqNullSafe(plan["_mix_source"]))
    repeats = F.explode(F.array_repeat(F.lit(1), _copies(_place(id_column, text_column))))
    return taken.withColumn("_mix_copy", repeats).select(*docs.columns)
