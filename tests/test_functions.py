"""Test column expressions where a naive Spark implementation would give a different result."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import array

from tests.support.awkward import AMOUNTS, EXTREME_AMOUNTS
from tests.support.plain_star import calendar_row, cents
from tests.support.tables import assert_same_rows
from tillhouse.functions import money, people
from tillhouse.session import create_summary_df
from tillhouse.star.dimensions import build_calendar_rows


def evaluate(spark, expression, ddl, rows):
    return [
        row[0]
        for row in create_summary_df(spark, rows, ddl).select(expression).collect()
    ]


def test_calendar_attributes_over_fifty_years(spark):
    days = [date(1990, 1, 1) + timedelta(days=n) for n in range(51 * 366)]
    calendar_df = build_calendar_rows(
        create_summary_df(spark, zip(days), "full_date date")
    )
    assert_same_rows(calendar_df, map(calendar_row, days))


def test_age_segment_boundaries(spark):
    ages = [None, -1, 24, 25, 39, 40, 54, 55]
    assert evaluate(spark, people.age_segment("age"), "age int", zip(ages)) == [
        "Unknown",
        *["Gen Z (<25)"] * 2,
        *["Millennial (25-39)"] * 2,
        *["Gen X (40-54)"] * 2,
        "Boomer+ (55+)",
    ]


def test_full_name_is_null_when_either_part_is_null(spark):
    parts = [("Io", "Vale"), ("Io", None), (None, "Vale"), ("", "")]
    names = evaluate(spark, people.full_name("a", "b"), "a string, b string", parts)
    assert names == ["Io Vale", None, None, " "]


def test_to_money_rounds_using_decimal_representation(spark):
    rng = random.Random(6)
    half_cent_amounts = [
        float(f"{rng.randrange(-(10**n), 10**n)}5e-3")
        for n in range(1, 19)
        for _ in range(500)
    ]
    amounts = [*AMOUNTS, *EXTREME_AMOUNTS, *half_cent_amounts]
    rounded = evaluate(spark, money.to_money("amount"), "amount double", zip(amounts))
    assert rounded == list(map(cents, amounts))


def test_divide_money_rounds_half_away_from_zero(spark):
    rng = random.Random(7)
    cases = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8)) for _ in range(500)
    ]
    cases += [(Decimal("49999999.99"), 10**10), (Decimal("9" * 25 + ".99"), 2)]
    averages = evaluate(
        spark, money.divide_money("a", "n"), "a decimal(28,2), n bigint", cases
    )
    with localcontext(prec=60):
        assert averages == [
            (a / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, n in cases
        ]


def test_division_by_zero_returns_null(spark):
    quotients = array(money.divide_money("a", "n"), money.ratio("a", "n"))
    assert evaluate(
        spark, quotients, "a decimal(28,2), n bigint", [(Decimal(1), 0)]
    ) == [[None, None]]
