"""Column expressions that convert export text to typed values.

A value either converts exactly or becomes NULL; callers compare the NULL with the
raw text to tell a missing value from one that could not be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.schemas import MONEY

# Money text: optional surrounding white space, optional minus, digits with at most
# one decimal point (at least one digit in all).
_MONEY_PATTERN = r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_QUANTITY_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Largest absolute money value the store holds is 99,999,999.99.
_MONEY_LIMIT = 100000000


def parse_money(raw: Column) -> Column:
    """Text to ``decimal(10,2)``, rounded half away from zero; NULL when it cannot be stored.

    Only the third decimal decides a half-away-from-zero rounding to two places, so a
    valid text is cut after its third decimal before the exact decimal cast (rounding
    the full text to three places first could round twice). Values of 10^9 or more do
    not fit the cast and are out of range anyway.
    """
    dot = F.instr(raw, ".")
    head = F.when(dot > 0, F.left(raw, dot + 3)).otherwise(raw)
    value = F.round(head.try_cast("decimal(12,3)"), 2)
    return F.when(raw.rlike(_MONEY_PATTERN) & (F.abs(value) < F.lit(_MONEY_LIMIT)), value.cast(MONEY)).cast(MONEY)


def parse_quantity(raw: Column) -> Column:
    """Text to int: optional surrounding white space and sign, digits only."""
    return F.when(raw.rlike(_QUANTITY_PATTERN), F.regexp_replace(raw, r"^\s+|\s+$", "").try_cast("int")).cast("int")


def parse_export_time(raw: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock time in UTC to an instant (any session zone)."""
    return F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
