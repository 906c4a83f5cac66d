"""Pricing orders from their lines by a tariff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNTS = ["subtotal", "tax_amount", "shipping_fee", "total_discount", "total_price"]


@dataclass(frozen=True)
class Tariff:
    """A tax rate, and steps for shipping and discount.

    A step ``(above, amount)`` holds for subtotals greater than ``above``, up to the next step; the
    first one holds for all smaller ones too.
    """

    tax: Decimal = Decimal("0.08")
    shipping: Sequence[tuple[Decimal, Decimal]] = ((Decimal(0), Decimal(10)), (Decimal(100), Decimal(0)))
    discount: Sequence[tuple[Decimal, Decimal]] = ((Decimal(0), Decimal(0)), (Decimal(150), Decimal(5)))


def _step(steps: Sequence[tuple[Decimal, Decimal]], subtotal: Column) -> Column:
    """The amount of the step that a subtotal is on."""
    (_, first), *later = sorted(steps)
    amount = reduce(lambda below, step: F.when(subtotal > F.lit(step[0]), F.lit(step[1])).otherwise(below), later, F.lit(first))
    return F.when(subtotal.isNotNull(), amount).cast("decimal(10,2)")


def price_orders(orders: DataFrame, order_items: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """What each order should cost by its lines, and which stored amounts are ``differing``.

    The tax is rounded once, half away from zero. A stored amount differs if it is NULL or another
    number. An order without lines has NULL in all amounts and in ``differing``; lines without an
    order are ignored. Lines are added up before the join, so an order's lines never meet in one task.
    """
    subtotals = (order_items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(22,2)").alias("_subtotal")))
    subtotal = F.col("_subtotal")
    priced = (orders.join(subtotals, "order_id", "left")
              .withColumns({"_tax_amount": F.round(subtotal * F.lit(tariff.tax), 2).cast("decimal(22,2)"),
                            "_shipping_fee": _step(tariff.shipping, subtotal), "_total_discount": _step(tariff.discount, subtotal)})
              .withColumn("_total_price", (subtotal + F.col("_tax_amount") + F.col("_shipping_fee") - F.col("_total_discount")).cast("decimal(22,2)")))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in AMOUNTS]))
    return priced.select("order_id", "shopify_order_name", *[F.col(f"_{c}").alias(c) for c in AMOUNTS],
                         F.when(subtotal.isNotNull(), differing).alias("differing"))
