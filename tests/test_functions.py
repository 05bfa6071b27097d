"""Tests for clock time, date and decimal column expressions."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwing.functions import clocks, dates, decimals
from tests.compare import day, collect_rows
from tests.tables import make_df


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in df.select(expression(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "expression, data_type, cases",
    [
        (clocks.minute_of_day, "int", {0: 0, 5: 5, 1345: 825, 2359: 1439, 2400: 1440}),
        (
            clocks.minute_of_day,
            "int",
            dict.fromkeys([60, 999, 2401, -1, 2**31 - 1, None]),
        ),
        (
            clocks.unchecked_minutes,
            "int",
            {999: 639, -1: -1, -130: -90, 2400: 1440, None: None},
        ),
        (
            clocks.offset_minutes,
            "double",
            {5.75: 345, -3.5: -210, 0.125: 8, -0.125: -8},
        ),
        (
            clocks.offset_minutes,
            "double",
            dict.fromkeys([math.nan, math.inf, 1e300, None]),
        ),
        (clocks.wrap_day, "long", {-30: 1410, 1440: 0, 1439: 1439, -2880: 0}),
        (clocks.wrap_offset, "long", {719: 719, 720: -720, -720: -720, -721: 719}),
        (clocks.rolled_over, "int", {-1200: 240, 0: 0, 1440: 1440, -1440: 0}),
        (
            clocks.minutes_interval,
            "int",
            {m: dt.timedelta(minutes=m) for m in (-45, 0, 1781)},
        ),
    ],
)
def test_clock_expression(spark, expression, data_type, cases):
    assert evaluate(spark, expression, data_type, cases) == list(cases.values())


@pytest.mark.parametrize("scale", [0, 2, 5])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, scale):
    cases = [
        ("0.01", 2100),
        ("2.01", 2),
        ("-2.01", 2),
        ("1.00", 2),
        ("49999999999.99", 10**13),
        ("-49999999999.99", 10**13),
        ("99999999999999999999999.99", 7),
    ]
    rounded = decimals.rounded_ratio(F.col("total"), F.col("n"), DecimalType(38, scale))
    expected = []
    for total, count in cases:
        exact = Fraction(total) / count * 10**scale
        unscaled = math.floor(abs(exact) + Fraction(1, 2))
        expected.append((Decimal(f"{'-' if exact < 0 else ''}{unscaled}e-{scale}"),))
    assert (
        collect_rows(
            make_df(spark, "total decimal(38,2), n long", cases).select(rounded)
        )
        == expected
    )


def test_ratios_with_zero_denominator_are_null(spark):
    zero = F.col("id")
    ratios = spark.range(1).select(
        decimals.percent(zero, zero), decimals.ratio(zero, zero)
    )
    assert collect_rows(ratios) == [(None, None)]


def test_months_before_clamps_to_end_of_shorter_month(spark):
    cutoff = spark.range(1).select(dates.months_before(day("2025-12-31"), 6))
    assert collect_rows(cutoff) == [(day("2025-06-30"),)]


@pytest.mark.parametrize("months", [1, 6])
def test_first_day_outside_lookback_is_earliest_date_excluding_order(spark, months):
    order_date = F.date_add(F.lit(day("2023-01-01")), F.col("id").cast("int"))
    expiry_date = dates.first_day_outside_lookback(order_date, months)
    excluded_at_expiry = F.add_months(expiry_date, -months) > order_date
    included_day_before = (
        F.add_months(F.date_sub(expiry_date, 1), -months) <= order_date
    )
    assert (
        spark.range(800).filter(excluded_at_expiry & included_day_before).count() == 800
    )
