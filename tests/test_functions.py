"""Scalar expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stakeflow.functions import text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,expected", [(None, ""), ("\n Dec 2020\t", "Dec 2020"), (" x ", "x")])
def test_strip_text(spark, value, expected):
    assert one(spark, text.strip_text, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("", None), (None, None), ("Dec 2020", "2020-12"), (" Dec\t2020 ", "2020-12"), ("Dec 20", "20-12")])
def test_month_year_to_iso(spark, value, expected):
    assert one(spark, text.month_year_to_iso, value) == expected


@pytest.mark.parametrize("value", ["december 2020", "dec 2020", " ", "1 Dec 2020"])
def test_month_year_to_iso_rejects(spark, value):
    with pytest.raises(Exception):
        one(spark, text.month_year_to_iso, value)
    assert one(spark, lambda c: text.month_year_to_iso(c, on_error="null"), value) is None


@pytest.mark.parametrize("value,expected", [
    ("Dec 2020", dt.date(2020, 12, 1)), (" Aug 2019 ", dt.date(2019, 8, 1)),
    ("Sept 2019", None), ("dec 2020", None), ("2019", None), ("Dec 20", None)])
def test_month_year_to_date(spark, value, expected):
    assert one(spark, text.month_year_to_date, value) == expected


def test_split_tags_keeps_pieces(spark):
    assert one(spark, text.split_tags, "a, b,") == ["a", " b", ""]


@pytest.mark.parametrize("value,expected", [
    ("2011", dt.date(2011, 1, 1)), ("2011-04", dt.date(2011, 4, 1)), ("2011-04-09", dt.date(2011, 4, 9)),
    (" 2011 ", None), ("", None), ("2011-02-30", None), ("2011-04-09 10:00:00", None)])
def test_partial_date(spark, value, expected):
    assert one(spark, text.partial_date, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("12.5", 13), ("2.5", 3), ("1,000", 1000), ("12345678901", None), ("abc", None), ("9999999999.5", None)])
def test_amount_rounds_half_up_within_precision(spark, value, expected):
    got = one(spark, lambda c: text.amount(c, 10), value)
    assert (None if got is None else int(got)) == expected


def test_investor_list(spark):
    assert one(spark, text.investor_list, " Ash, Oak,,Ash ,  ") == ["Ash", "Oak"]
