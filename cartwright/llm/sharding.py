"""Shards of equal bytes that keep like documents together: a k-d tree over metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.storage import land
from cartwright.llm.thresholds import find_thresholds

#: A coordinate has 15 bits; 30 bits of a hash of the text and 15 of the id's hash order rows
#: that share it, so that a cut falls between different texts where it can.
BITS, LEVELS = 15, 4
#: A cut may miss its weighted median by this share of a shard.
SLACK = 0.005
#: Rows of a shard are numbered in so many independent slices.
SLICES = 256


def _top_bits(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits)


def _scaled(value: Column, low: Column, high: Column) -> Column:
    """A number between ``low`` and ``high`` on a scale of 15 bits."""
    share = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    return F.floor(share * (2**BITS - 1)).cast("long")


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard, from 0 without gaps.

    All rows begin in one node. Each node is cut at the weighted median of the dimension
    in which it is widest, in proportion to the shards it still has to fill, until every
    node is one shard. Dimensions are the logarithm of the text's size and the
    ``categories``, placed by a hash. Rows with equal texts take the category values of
    the least of them and so stay in one shard, unless they outweigh the slack of a cut.

    A null text has size 1; null is a category like any other. Repeated rows are kept.
    An empty table gives an empty result.
    """
    text = F.col(text_column)
    read = land(docs.select(
        F.col(id_column), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        *[F.col(c).cast("string").alias(f"_category{k}") for k, c in enumerate(categories)]), "shard_sizes")
    names = [f"_category{k}" for k in range(len(categories))]
    alike = land(read.groupBy("_text").agg(*[F.min(c).alias(c) for c in names]), "equal_texts")
    low, high = read.agg(F.min(F.log("size")), F.max(F.log("size"))).first()
    order = (F.shiftleft(_top_bits(F.xxhash64("_text"), 2 * BITS), BITS)
             + _top_bits(F.xxhash64(F.col(id_column), F.lit(1)), BITS))
    axes = [_scaled(F.log("size"), F.lit(low), F.lit(high)), *[_top_bits(F.xxhash64(c), BITS) for c in names]]
    rows = land(read.drop(*names).join(alike, "_text").select(
        id_column, "size", "text_crc32", F.array(*axes).alias("_axes"), order.alias("_order"),
        F.lit(0).alias("_first"), F.lit(shards).alias("_count")), "shard_nodes")

    slack = SLACK * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    widest_node = shards
    while widest_node > 1:
        rows = _cut_nodes(rows, len(axes), slack)
        widest_node = (widest_node + 1) // 2
    return _number(rows, id_column)


def _cut_nodes(rows: DataFrame, axes: int, slack: float) -> DataFrame:
    """One more level of the tree: every node with several shards to fill becomes two."""
    spread = [(F.max(F.col("_axes")[k]) - F.min(F.col("_axes")[k])).alias(f"_spread{k}") for k in range(axes)]
    nodes = rows.where("_count > 1").groupBy("_first", "_count").agg(F.sum("size").alias("_size"), *spread)
    widest = F.array_max(F.array(*[F.struct(F.col(f"_spread{k}").alias("spread"), F.lit(-k).alias("k")) for k in range(axes)]))["k"]
    left = F.floor(F.col("_count") / 2).cast("int")
    nodes = land(nodes.select("_first", "_count", (-widest).alias("_axis"), left.alias("_left"),
                              (F.col("_size") * left / F.col("_count")).alias("budget")), "shard_cuts")
    placed = rows.join(nodes.select("_first", "_axis", "_left"), "_first", "left").withColumn(
        "_key", F.shiftleft(F.get("_axes", F.coalesce("_axis", F.lit(0))), 3 * BITS) + F.col("_order"))
    placed = land(placed, "shard_keys")
    cuts = find_thresholds(
        placed.where("_axis IS NOT NULL").select(F.col("_first").alias("group"), F.col("_key").alias("key"),
                                                 F.col("size").alias("weight")),
        nodes.select(F.col("_first").alias("group"), "budget", F.lit(slack).alias("slack")), BITS, LEVELS)
    right = F.coalesce(F.col("_key") >= F.col("threshold"), F.lit(False))
    divided = F.coalesce("_left", F.lit(0))
    return land(placed.join(cuts, placed["_first"] == cuts["group"], "left").select(
        *[c for c in rows.columns if c not in ("_first", "_count")],
        (F.col("_first") + F.when(right, divided).otherwise(0)).alias("_first"),
        F.when(F.col("_left").isNull(), F.col("_count")).when(right, F.col("_count") - divided)
        .otherwise(divided).alias("_count")), "shard_nodes")


def _number(rows: DataFrame, id_column: str) -> DataFrame:
    """Number the rows of each shard from 0, in slices that need no common sort."""
    sliced = land(rows.select(id_column, "size", "text_crc32", F.col("_first").alias("shard"),
                              F.pmod(F.xxhash64(id_column, "text_crc32"), F.lit(SLICES)).alias("_slice")), "shard_rows")
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_rows")).select(
        "shard", "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(id_column, "text_crc32"))
    return (sliced.withColumn("_inside", inside).join(starts, ["shard", "_slice"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_inside") - 1).cast("long").alias("slot")))
