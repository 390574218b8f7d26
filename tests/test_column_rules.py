"""Column rules against plain-Python statements of the same rules, on
generated values that include padding, line breaks and non-ASCII digits."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.columns import size_is_invalid, trim_spaces, utc_date

SIZE_CHARS = st.sampled_from(list("0123456789SMLX \n\t\u00a0\u0663sm"))
SIZES = st.one_of(st.none(), st.text(SIZE_CHARS, max_size=4), st.sampled_from(["42", "XL", "S", " 42", "42\n", "xl"]))
CATEGORIES = st.one_of(st.none(), st.sampled_from(["shoes", "Shoes", "t-shirts", "shoes ", "bags", ""]))


def expected_invalid(category, size) -> bool:
    if category is None or size is None:
        return False
    if category == "shoes":
        return not (len(size) > 0 and all(c in "0123456789" for c in size))
    return size not in ("S", "M", "L", "XL")


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(CATEGORIES, SIZES), min_size=50, max_size=200))
def test_size_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "category string, size string")
    got = [r[0] for r in df.select(size_is_invalid("category", "size")).collect()]
    assert got == [expected_invalid(c, s) for c, s in pairs]


PADDED = st.text(st.sampled_from(list("ab@. \t\n\u00a0\u2003")), max_size=8)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), PADDED), min_size=50, max_size=200))
def test_trim_only_spaces_and_no_break_spaces(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(trim_spaces("v")).collect()]
    assert got == [None if v is None else v.strip(" \u00a0") for v in values]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2090, 1, 1)), min_size=20, max_size=100))
def test_utc_date(spark, moments):
    aware = [m.replace(tzinfo=dt.timezone.utc) for m in moments]
    df = spark.createDataFrame([(m,) for m in aware], "t timestamp")
    got = [r[0] for r in df.select(utc_date("t")).collect()]
    assert got == [m.date() for m in moments]


def test_size_rule_named_cases(spark):
    rows = [("shoes", "42"), ("shoes", "42\n"), ("shoes", " 42"), ("shoes", "XL"), ("Shoes", "42"), ("t-shirts", "XL"),
            ("t-shirts", "xl"), (None, "42"), ("shoes", None), ("shoes", "")]
    df = spark.createDataFrame(rows, "category string, size string")
    got = [r[0] for r in df.select(size_is_invalid(F.col("category"), F.col("size"))).collect()]
    assert got == [False, True, True, True, True, False, True, False, False, True]
