"""Export text conversion against a plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.functions.parsing import parse_export_time, parse_money, parse_quantity

_MONEY = re.compile(r"\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")
_QTY = re.compile(r"\s*[+-]?[0-9]+\s*")


def money_by_hand(text):
    if text is None or not _MONEY.fullmatch(text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < 100000000 else None


def quantity_by_hand(text):
    if text is None or not _QTY.fullmatch(text):
        return None
    value = int(text.strip())
    return value if -2**31 <= value < 2**31 else None


money_texts = st.one_of(
    st.from_regex(r"\A ?-?[0-9]{0,10}(\.[0-9]{0,5})? ?\Z"),
    st.sampled_from(["12,50", "1.005", "-0.005", "0.004999", "100000000.00", "99999999.994", "99999999.995",
                     ".5", "5.", "", " ", ".", "-", "+5", "1e3", "NaN", "00000000000000000012.5", None]),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(money_texts, min_size=1, max_size=40))
def test_money_matches_by_hand(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_money(df.raw)).collect()]
    assert got == [money_by_hand(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"\A ?[+-]?[0-9]{0,11} ?\Z"),
                          st.sampled_from(["2.0", "0", " 3", "3 ", "", "x", None])), min_size=1, max_size=30))
def test_quantity_matches_by_hand(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_quantity(df.raw)).collect()]
    assert got == [quantity_by_hand(t) for t in texts]


def test_export_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2026-01-01 01:00:24",), ("2026-02-30 10:00:00",), ("2026-1-1 1:0:0",)], "raw string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(parse_export_time(df.raw).cast("double")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = dt.datetime(2026, 1, 1, 1, 0, 24, tzinfo=dt.timezone.utc).timestamp()
    assert micros == [expected, None, None]
