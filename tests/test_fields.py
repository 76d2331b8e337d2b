import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from dealtally.functions.fields import MISSING_MARKERS, read_day, read_money, read_text
from dealtally.functions.money import ratio
from dealtally.runtime import session_settings
from tests.support import collect_tuples

# The malformed values in these lists are synthetic.
VALID_AMOUNTS = {
    "$1,234.50": "1234.50",
    "-$1,200.5": "-1200.50",
    " $-7.5 ": "-7.50",
    "$ 5": "5",
    "+.5": "0.50",
    "5.": "5",
    "$0": "0",
    "1.25E+04": "12500",
    "1e00002": "100",
    "7.005": "7.01",
    "-7.005": "-7.01",
    "9999999999999999.994": "9999999999999999.99",
    "0e99": "0",
    "1e-999999999": "0",
}
INVALID_AMOUNTS = [
    "$-",
    "-",
    ".",
    "",
    "($5)",
    "12k",
    "1 000",
    "--5",
    "5\n",
    "\t5",
    "\N{FULLWIDTH DIGIT FIVE}",
    "1e",
    "NaN",
    "Infinity",
    "0x10",
    "5d",
    "9999999999999999.995",
    "1e2147483647",
    None,
]
APRIL_FIFTH_VARIANTS = [
    "2025-04-05",
    " 2025-04-05 ",
    "2025-04-05 10:11:12",
    "2025-04-05T23:59:59-08:00",
    "4/5/2025",
    "04/05/2025",
    " 4/5/25 ",
]
INVALID_DATES = [
    "2/30/2025",
    "2/29/2025",
    "13/1/2025",
    "0/5/2025",
    "4/5/202",
    "4/5/20255",
    "1/1/0000",
    "2025-4-5",
    "2025-04",
    "2025",
    "2025-04-05x",
    "2025-04-05 or so",
    "4/5/2025 10:00",
    "4/5/2025\n",
    "45752",
    "TBD",
    "",
    None,
]


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "`a field` string")
    return dict(collect_tuples(df, "a field", parser("a field")))


@pytest.mark.parametrize("ansi", [True, False])
def test_read_money_parses_valid_amounts_and_returns_null_otherwise(spark, ansi):
    expected = {text: Decimal(value) for text, value in VALID_AMOUNTS.items()}
    expected |= dict.fromkeys(INVALID_AMOUNTS)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, read_money, expected) == expected


def test_read_day_parses_valid_dates_and_returns_null_otherwise(spark):
    expected = dict.fromkeys(APRIL_FIFTH_VARIANTS, date(2025, 4, 5)) | dict.fromkeys(
        INVALID_DATES
    )
    expected |= {"2/29/00": date(2000, 2, 29), "12/31/99": date(2099, 12, 31)}
    assert read(spark, read_day, expected) == expected


def test_only_exact_missing_markers_become_null(spark):
    expected = dict.fromkeys(MISSING_MARKERS) | {
        text: text for text in [" ", " NA", "na", "NONE"]
    }
    assert read(spark, read_text, expected) == expected


@pytest.mark.parametrize("places", [2, 3, 4])
def test_ratio_rounds_once_with_ties_away_from_zero(spark, places):
    rng = random.Random(places)
    just_below_tie = (10**15 + 5 * 10 ** (14 - places) - 1, 10**15)
    cents = [(583, 200), (-201, 200), (201, -200), (201, 200), (0, 5), (10**22, 3)]
    cents.append(just_below_tie)
    for _ in range(300):
        cents.append((rng.randint(-9999, 9999), rng.choice([7, 200, -2000, 20000])))
    pairs = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents]
    df = spark.createDataFrame(pairs, "n decimal(28,2), d decimal(28,2)")

    for n, d, rounded in collect_tuples(df, "n", "d", ratio("n", "d", places)):
        exact = Fraction(n) / Fraction(d) * 10**places
        nearest = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        assert Fraction(rounded) == Fraction(nearest, 10**places)


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "n int, d int")
    assert collect_tuples(df, ratio("n", "d", 2)) == [(None,)] * 3
