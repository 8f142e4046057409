import random
import struct
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, money, text
from starloom.operators.frames import create_literal_df
from starloom.warehouse.countries import standardise_country
from starloom.warehouse.dimensions import INCOME_BANDS, TOP_INCOME_BAND


def evaluate_column(spark, values, value_type, column):
    """Evaluate ``column`` for each of ``values``, supplied in an input column named ``value``."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [result for (result,) in df.select(column).collect()]


def test_easter_matches_known_dates_including_edge_cases(spark):
    sundays = [
        *(date(1818, 3, 22), date(1943, 4, 25), date(1954, 4, 18), date(1981, 4, 19)),
        *(date(2000, 4, 23), date(2008, 3, 23), date(2026, 4, 5), date(2049, 4, 18)),
        *(date(2076, 4, 19), date(2100, 3, 28), date(2285, 3, 22)),
    ]
    years = [sunday.year for sunday in sundays]
    assert (
        evaluate_column(spark, years, "int", dates.easter_sunday(F.col("value")))
        == sundays
    )


def test_date_keys_round_trip(spark):
    days = [date(1996, 1, 1), date(2024, 2, 29), None]
    keys = [19960101, 20240229, None]
    assert evaluate_column(spark, days, "date", dates.date_key("value")) == keys
    assert evaluate_column(spark, keys, "int", dates.from_date_key("value")) == days
    assert evaluate_column(
        spark, [202402, None], "int", dates.month_label("value")
    ) == ["2024-02", None]


def test_strict_date_parses_only_valid_full_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
    ]
    parsed = evaluate_column(
        spark, date_strings, "string", dates.strict_date(F.col("value"))
    )
    assert parsed == [date(2024, 2, 29), None, None, None, None, None]


def test_float_to_decimal_rounds_to_six_significant_digits(spark):
    rng = random.Random(3)
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-3, 14) for _ in range(3000)
    ]
    values = [
        32.38,
        0.15,
        0.0,
        1234.125,
        -1234.125,
        99999.95,
        1234565.0,
        *random_values,
    ]
    float32_values = [
        struct.unpack("f", struct.pack("f", value))[0] for value in values
    ]
    expected = [
        Context(prec=6, rounding=ROUND_HALF_UP)
        .create_decimal_from_float(value)
        .quantize(Decimal("1e-10"), ROUND_HALF_UP)
        for value in float32_values
    ]
    decimal_col = money.float_to_decimal("value", "decimal(25,10)")
    assert evaluate_column(spark, float32_values, "float", decimal_col) == expected
    assert expected[:2] == [Decimal("32.38"), Decimal("0.15")]


def test_float_to_decimal_returns_null_for_non_finite_or_out_of_range_values(spark):
    values = [float("nan"), float("inf"), float("-inf"), 1e30, None]
    decimal_col = money.float_to_decimal("value", "decimal(25,10)")
    assert evaluate_column(spark, values, "float", decimal_col) == [None] * 5


def test_currency_conversion_is_exact_across_magnitudes_and_rates(spark):
    rng = random.Random(5)
    pairs = [
        (2e15, 1),
        (9.99999e15, 1),
        (1e16, 1),
        (1.23457e-7, 10**12 - 1),
        (-0.125, 10**6),
    ]
    pairs += [(0.0, 1), (3e38, 0), (1e-45, 10**12 - 1)]
    pairs += [
        (
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 18),
            rng.randrange(10 ** rng.randint(1, 12)),
        )
        for _ in range(3000)
    ]
    pairs = [
        (struct.unpack("f", struct.pack("f", x))[0], Decimal(n) / 10**6)
        for x, n in pairs
    ]
    round_to_six_digits = Context(
        prec=6, rounding=ROUND_HALF_UP
    ).create_decimal_from_float
    exact_amounts = [
        (round_to_six_digits(x) * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for x, rate in pairs
    ]
    expected = [amount if abs(amount) < 10**10 else None for amount in exact_amounts]
    assert expected[:5] == [
        2_000_000_000,
        9_999_990_000,
        None,
        Decimal("0.12"),
        Decimal("-0.13"),
    ]

    pairs += [(price, Decimal(1)) for price in (float("nan"), float("-inf"), None)] + [
        (1.0, None)
    ]
    df = spark.createDataFrame(pairs, f"price float, rate {money.RATE_TYPE}")
    df = df.withColumns(money.float_to_fraction("price"))
    amounts = df.selectExpr(
        money.convert_currency_sql("rate", money.PRICE_TYPE)
    ).collect()
    assert [amount for (amount,) in amounts] == [*expected, None, None, None, None]


@pytest.mark.parametrize("scale", [1, 2])
def test_quotients_are_rounded_once_with_ties_away_from_zero(spark, scale):
    rng = random.Random(scale)
    near_tie_pair = (Decimal("49999999999999999.99"), Decimal(10**19))
    pairs = [
        near_tie_pair,
        (Decimal("0.25"), Decimal(-2)),
        (Decimal("-0.10"), Decimal(2)),
    ]
    pairs += [
        (Decimal(rng.randint(-(10**5), 10**5)) / 100, Decimal(rng.randint(1, 400)) / 10)
        for _ in range(500)
    ]

    def divide_and_round(dividend, divisor):
        quotient = Fraction(dividend) / Fraction(divisor) * 10**scale
        magnitude = int(abs(quotient) + Fraction(1, 2))
        return Decimal(magnitude if quotient > 0 else -magnitude).scaleb(-scale)

    df = create_literal_df(
        spark, [*pairs, (1, 0), (None, 1)], "a decimal(24,2), b decimal(24,2)"
    )
    quotients = df.select(
        money.rounded_quotient(F.col("a"), F.col("b"), 24, scale)
    ).collect()
    assert [row[0] for row in quotients] == [
        *(divide_and_round(*pair) for pair in pairs),
        None,
        None,
    ]


def test_normalize_text_folds_case_accents_and_ligatures(spark):
    names = [
        "São Paulo",
        "SAO PAULO",
        "São Paulo",
        " São  Paulo",
        "Straße",
        "ŒUVRE Æ",
        None,
    ]
    expected = [
        "sao paulo",
        "sao paulo",
        "sao paulo",
        " sao  paulo",
        "strasse",
        "oeuvre ae",
        None,
    ]
    assert (
        evaluate_column(spark, names, "string", text.normalize_text("value"))
        == expected
    )


def test_normalize_text_matches_canonical_decomposition_in_every_script(spark):
    def normalize_char(character):
        decomposed = unicodedata.normalize("NFD", character.lower())
        letters = (
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return "".join(text.LIGATURES.get(letter, letter) for letter in letters)

    # Use only Unicode 3.2 characters, which every Python and JVM version supports.
    unicode_3_2 = unicodedata.ucd_3_2_0
    letters = [
        c for c in map(chr, range(0x30000)) if unicode_3_2.normalize("NFD", c) != c
    ]
    assert evaluate_column(
        spark, letters, "string", text.normalize_text("value")
    ) == list(map(normalize_char, letters))


def test_standardise_country_requires_exact_match(spark):
    labels = ["Brazil", "brazil", "USA ", "UK", "Atlantis", None]
    expected = ["Brasil", "brazil", "USA ", "Reino Unido", "Atlantis", None]
    assert (
        evaluate_column(spark, labels, "string", standardise_country("value"))
        == expected
    )


def test_mask_keeps_only_trailing_characters(spark):
    # The tax ID is synthetic test data.
    ids = ["000.111.222-34", "7", "", None]
    masked = evaluate_column(spark, ids, "string", text.mask("value", "*-", 2))
    assert masked == ["*-34", "*-7", "*-", None]


def test_income_bands_include_their_upper_bound(spark):
    incomes = [
        "-1",
        "0",
        "0.01",
        "3000",
        "3000.01",
        "7500",
        "7500.01",
        "15000",
        "15000.01",
    ]
    expected = [
        *(name for _, name in INCOME_BANDS for _ in range(2)),
        TOP_INCOME_BAND,
        None,
    ]
    band_col = text.bucketize(F.col("value"), INCOME_BANDS, TOP_INCOME_BAND)
    assert (
        evaluate_column(
            spark, [*map(Decimal, incomes), None], "decimal(12,2)", band_col
        )
        == expected
    )
