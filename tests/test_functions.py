"""Column expressions on small hand-made values, including awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnlake.functions import (
    flatten_lines,
    normalize_text,
    parse_flag,
    rate_pct,
    round2,
    text_to_money,
    to_int,
    to_money,
    trim_text,
)


def _strings(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", StringType())]))


def test_trim_removes_unicode_spaces_but_not_tabs(spark):
    values = ["  ks ", " ks　", " ks ", "\tks", None]
    got = [r[0] for r in _strings(spark, values).select(trim_text("v")).collect()]
    assert got == ["ks", "ks", "ks", "\tks", None]


def test_trim_keeps_case(spark):
    got = [r[0] for r in _strings(spark, [" KS", "ks "]).select(trim_text("v")).collect()]
    assert got == ["KS", "ks"]


def test_normalize_lower_cases_after_trimming(spark):
    got = [r[0] for r in _strings(spark, ["  Ann@Example.COM ", "n/a"]).select(normalize_text("v")).collect()]
    assert got == ["ann@example.com", "n/a"]


def test_flatten_lines(spark):
    values = [" 1 Elm St\nTown ", "x\n", "a\r\nb"]
    got = [r[0] for r in _strings(spark, values).select(flatten_lines("v")).collect()]
    assert got == ["1 Elm St, Town", "x, ", "a\r, b"]


@pytest.mark.parametrize("label", ["True", "True.", " TRUE ", "trueish", "true."])
def test_churn_labels_read_as_churned(spark, label):
    assert _strings(spark, [label]).select(parse_flag("v")).first()[0] is True


@pytest.mark.parametrize("label", ["False.", "yes", "1", "untrue", "", "T", None])
def test_other_labels_read_as_retained(spark, label):
    assert _strings(spark, [label]).select(parse_flag("v")).first()[0] is False


def test_money_rounds_half_away_from_zero_on_the_product(spark):
    schema = StructType([StructField("v", DoubleType())])
    df = spark.createDataFrame([(0.285,), (2.675,), (1.005,), (None,), (-2.675,)], schema)
    got = [r[0] for r in df.select(to_money("v")).collect()]
    assert got == [Decimal("0.28"), Decimal("2.68"), Decimal("1.00"), None, Decimal("-2.68")]


@pytest.mark.parametrize("bad", [1e9, float("nan"), float("inf")])
def test_money_stops_on_values_it_cannot_hold(spark, bad):
    df = spark.createDataFrame([(bad,)], StructType([StructField("v", DoubleType())]))
    with pytest.raises(Exception):
        df.select(to_money("v")).collect()


def test_money_from_text_casts_exactly(spark):
    got = [r[0] for r in _strings(spark, ["1.005", "0.285", None]).select(text_to_money("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.29"), None]


def test_int_cast_is_strict(spark):
    with pytest.raises(Exception):
        _strings(spark, ["abc"]).select(to_int("v")).collect()


def test_rate_of_23_in_4000_is_057(spark):
    df = spark.createDataFrame([(23, 4000)], "p long, w long")
    assert df.select(rate_pct(F.col("p"), F.col("w"))).first()[0] == 0.57


def test_rate_is_null_for_an_empty_whole(spark):
    df = spark.createDataFrame([(0, 0)], "p long, w long")
    assert df.select(rate_pct(F.col("p"), F.col("w"))).first()[0] is None


def test_round2_matches_python_half_away_on_products(spark):
    values = [0.575, 1.005, 2.5, 487.025, 0.125, 13.145]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]

    def expected(v):
        product = v * 100
        whole = int(product)
        frac = product - whole
        return (whole + (1 if frac >= 0.5 else 0)) / 100

    assert got == [expected(v) for v in values]
