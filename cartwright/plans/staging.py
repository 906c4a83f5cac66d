"""Export text to typed staging rows, the rules each line breaks, and batch acceptance.

A batch is one export file (``batch_id``). Files delivered twice repeat their rows
with the same ``(batch_id, line_no)``; those copies are identical, so they collapse to
one row. Everything a line can break is decided from the line alone, so conversion,
validation and the per-batch verdict are one scan plus one aggregation, with no
dependence on the store tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.parsing import parse_export_time, parse_money, parse_quantity
from cartwright.schemas import (
    CONVERTED, EXPORT_COLUMNS, EXPORT_FIELDS, NON_NEGATIVE_EXPORT, REQUIRED_EXPORT, TEXT_LIMITS)

_PARSERS = {"money": parse_money, "int": parse_quantity, "timestamp": parse_export_time}


def line_blocks(raw: DataFrame) -> DataFrame:
    """Per batch and block of 64 line numbers: how many ``lines`` there are and how many different ``numbers``.

    The numbers of a block are collected as the bits of one integer, so that no task holds a
    row for every line.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 AS int))")
    blocks = (raw.groupBy("batch_id", F.shiftright("line_no", 6).alias("block"))
              .agg(F.count(F.lit(1)).alias("lines"), F.bit_or(bit).alias("_bits")))
    return blocks.select("batch_id", "block", "lines", F.coalesce(F.bit_count("_bits"), F.lit(1)).alias("numbers"))  # NULL is one


def split_repeated(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of batches that hold each line number once, and lines of the others.

    Few files arrive twice, so whole lines need a shuffle only if they are theirs.
    """
    key = F.col("batch_id")
    repeated = F.broadcast(line_blocks(raw).where("lines > numbers").select(key.alias("_repeated")).distinct())  # names of files
    same = key.eqNullSafe(F.col("_repeated"))
    return raw.join(repeated, same, "left_anti"), raw.join(repeated, same, "left_semi")


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(batch_id, line_no)``: repeated deliveries are exact copies.

    Because copies are equal in every column, a distinct over all columns removes them;
    hash partitioning on the keys brings copies together, so it runs inside each partition.
    """
    once, repeated = split_repeated(raw)
    return once.unionByName(repeated.repartition("batch_id", "line_no").distinct())


def _bad_type(c: str):
    return F.col(c).isNotNull() & F.col(f"_t_{c}").isNull()


def _too_long(c: str):
    return F.length(F.rtrim(F.col(c))) > TEXT_LIMITS[c]


def _violation_checks() -> list[tuple[str, str, object]]:
    """Every (column, rule, condition) a line can break, in file order within each rule."""
    checks = []
    for c, _, kind, _ in EXPORT_COLUMNS:
        if kind == "text":
            checks.append((c, "length", _too_long(c)))
        else:
            checks.append((c, "type", _bad_type(c)))
    for c in REQUIRED_EXPORT:
        value = F.col(f"_t_{c}") if c in CONVERTED else F.col(c)
        failed_type = _bad_type(c) if c in CONVERTED else F.lit(False)
        checks.append((c, "not_null", value.isNull() & ~failed_type))
    for c in NON_NEGATIVE_EXPORT:
        checks.append((c, "range", F.col(f"_t_{c}") < 0))
    checks.append(("line_quantity", "range", F.col("_t_line_quantity") <= 0))
    return checks


def _violation_array():
    """Per line, the (column, rule) pairs it breaks."""
    items = [F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
             for c, rule, cond in _violation_checks()]
    return _drop_nulls(items, "struct<column_name:string,rule:string>")


def _violation_count():
    """Per line, the number of rules it breaks: a sum of 0/1 flags, no array built."""
    flags = [F.coalesce(cond, F.lit(False)).cast("int") for _, _, cond in _violation_checks()]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total


def _drop_nulls(items, element_type: str):
    """An array of the non-NULL items, in order (the items are distinct)."""
    return F.array_except(F.array(*items), F.array(F.lit(None).cast(element_type)))


def _with_conversions(lines: DataFrame) -> DataFrame:
    return lines.select("*", *[_PARSERS[kind](F.col(c)).alias(f"_t_{c}") for c, kind in CONVERTED.items()])


def _bad_columns():
    flags = []
    for c, _, kind, _ in EXPORT_COLUMNS:
        bad = _too_long(c) if kind == "text" else _bad_type(c)
        flags.append(F.when(bad, F.lit(c)))
    return _drop_nulls(flags, "string")


def _typed_columns():
    return [F.col(f"_t_{c}").alias(c) if c in CONVERTED else F.col(c) for c in EXPORT_FIELDS]


def typed_staging(export_lines: DataFrame) -> DataFrame:
    """One typed row per ``(batch_id, line_no)`` with ``bad_columns``, the columns it cannot store.

    Text is copied unchanged. Money becomes ``decimal(10,2)`` (rounded half away from
    zero, below 100,000,000 in size), the quantity an int and ``created_at`` a UTC
    instant; a value that does not convert becomes NULL and is named in ``bad_columns``,
    as is any text longer than its limit once trailing spaces are removed.
    """
    conv = _with_conversions(dedupe_lines(export_lines))
    return conv.select("batch_id", "line_no", *_typed_columns(), _bad_columns().alias("bad_columns"))


def staged_with_violations(export_lines: DataFrame) -> DataFrame:
    """Typed rows plus ``violations``, an array of (column_name, rule) structs per line."""
    conv = _with_conversions(dedupe_lines(export_lines))
    return conv.select("batch_id", "line_no", *_typed_columns(), _violation_array().alias("violations"))


def batch_violations(export_lines: DataFrame) -> DataFrame:
    """Every (batch_id, line_no, column_name, rule) that makes a batch fail to load.

    Rules: ``type`` (a value did not convert), ``length`` (text over its limit),
    ``not_null`` (a required value is missing; a failed conversion counts only as
    ``type``) and ``range`` (negative money, quantity 0 or less; NULL passes).
    """
    staged = staged_with_violations(export_lines)
    return (staged.select("batch_id", "line_no", F.explode("violations").alias("v"))
            .select("batch_id", "line_no", "v.column_name", "v.rule"))


def staged_with_violation_counts(export_lines: DataFrame) -> DataFrame:
    """Typed rows plus ``violations``, the number of rules each line breaks."""
    return count_violations(dedupe_lines(export_lines))


def count_violations(lines: DataFrame, *more: str) -> DataFrame:
    """As :func:`staged_with_violation_counts`, for lines of which none is repeated; ``more`` names columns to keep."""
    return _with_conversions(lines).select("batch_id", "line_no", *_typed_columns(), _violation_count().alias("violations"), *more)


def batch_summary(staged: DataFrame) -> DataFrame:
    """Per batch: distinct lines, distinct order names, violations and the verdict.

    ``staged`` carries ``violations`` per line, either the array of broken rules or
    their number.
    """
    per_line = F.size("violations") if isinstance(staged.schema["violations"].dataType, T.ArrayType) \
        else F.col("violations")
    return (staged.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_name").alias("orders"),
                 F.sum(per_line).cast("long").alias("violations"))
            .withColumn("accepted", F.col("violations") == 0))


def batch_acceptance(export_lines: DataFrame) -> DataFrame:
    """Decide per batch whether it loads: a batch with any violation is rejected whole."""
    return batch_summary(staged_with_violation_counts(export_lines))


def accepted_staging(staged: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Typed rows of accepted batches only (a batch is accepted when no line breaks a rule)."""
    summary = summary if summary is not None else batch_summary(staged)
    ok = F.broadcast(summary.where("accepted").select("batch_id"))  # names of files, so that lines need no shuffle
    return staged.join(ok, "batch_id", "left_semi").drop("violations")
