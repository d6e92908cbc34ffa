"""Test the shared SQL expressions against exact arithmetic and explicit expected values."""

import math
import random
import re
import string
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from wardlight.functions import arithmetic, conversions
from wardlight.functions.bands import (
    AGE_GROUPS,
    COST_BANDS,
    DEBT_AGING_BANDS,
    QUALITY_TIERS,
    VALUE_TIERS,
)
from wardlight.functions.dates import month_boundaries


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def assert_cases(spark, expression, sql_type, cases):
    results = evaluate(
        spark, expression, f"x {sql_type}", [(value,) for value in cases]
    )
    assert dict(zip(cases, results)) == cases


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)


@pytest.mark.parametrize(
    "expression, exact",
    [
        (arithmetic.integer_quotient("n", "d"), math.trunc),
        (
            arithmetic.truncated_quotient("n", "d", 6),
            lambda value: Decimal(math.trunc(value * 10**6)).scaleb(-6),
        ),
        (
            arithmetic.rounded_quotient("n", "d", 2),
            lambda value: round_half_away_from_zero(value, 2),
        ),
        (
            arithmetic.percentage("n", "d", 1),
            lambda value: round_half_away_from_zero(100 * value, 1),
        ),
    ],
    ids=["whole", "truncated", "rounded", "percentage"],
)
def test_quotients_are_exact(spark, expression, exact):
    rng = random.Random(0)
    divisors = [-400, -7, 3, 200, 2_000]
    pairs = [(rng.randint(-5_000, 5_000), rng.choice(divisors)) for _ in range(500)]
    # Values at or near a rounding tie expose floating-point and double-rounding errors.
    pairs += [
        (201, 200),
        (-201, 200),
        (12_449, 99_995),
        (-7, 2),
        (10**16 - 1, 2 * 10**18),
    ]
    results = evaluate(
        spark, expression, "n bigint, d bigint", [*pairs, (1, 0), (None, 1)]
    )
    assert results == [*(exact(Fraction(n, d)) for n, d in pairs), None, None]


def test_format_percentage(spark):
    cases = {
        (2, 5): "40.00 %",
        (1, 200): "0.50 %",
        (-1, 80): "-1.25 %",
        (-1, 10**6): "0.00 %",
    }
    cases |= {(None, 5): " %", (5, 0): " %", (50, 1): "5000.00 %"}
    expression = arithmetic.format_percentage("n", "d", 2)
    assert evaluate(spark, expression, "n bigint, d bigint", list(cases)) == list(
        cases.values()
    )


def test_counts_month_boundaries_crossed(spark):
    cases = {date(2024, 1, 31): 1, date(2024, 2, 29): 0}
    cases |= {date(2022, 12, 1): 14, date(2024, 3, 1): -1}
    assert_cases(spark, month_boundaries("x", "DATE '2024-02-01'"), "date", cases)


@pytest.mark.parametrize(
    "bands, cases",
    [
        (COST_BANDS, {-1.0: "A. Under 250", 250.0: "B. 250-499", 1000.0: "E. 1000+"}),
        (COST_BANDS, {None: "E. 1000+"}),
        (
            AGE_GROUPS,
            {5.0: "18-29", 30.0: "30-39", 59.0: "50-59", 60.0: "60+", None: "60+"},
        ),
        (VALUE_TIERS, {749.0: "Low value", 750.0: "Mid value", 1500.0: "High value"}),
        (QUALITY_TIERS, {4.496: "Mid satisfaction", 4.5: "High satisfaction"}),
        (
            DEBT_AGING_BANDS,
            {-3.0: "0-30", 30.0: "0-30", 31.0: "31-90", 365.0: "91-365", 366.0: "366+"},
        ),
    ],
)
def test_band_boundaries(spark, bands, cases):
    assert_cases(spark, bands.label("x"), "double", cases)


# The fields below are synthetic, and most are intentionally malformed.
@pytest.mark.parametrize(
    "expression, readable, unreadable",
    [
        (
            conversions.to_number("x", "int"),
            {" 12 ": 12, "+5": 5, "12\r": 12, "007": 7, "-2147483648": -(2**31)},
            [
                "",
                " ",
                "12.5",
                "40.0",
                "1e3",
                "abc",
                "2147483648",
                "1 2",
                "5\x01",
                "\u0663",
                None,
            ],
        ),
        (
            conversions.to_number("x", "decimal(10,2)"),
            {
                "12.345": Decimal("12.35"),
                "-.005": Decimal("-0.01"),
                "99999999.99": Decimal("99999999.99"),
            },
            ["100000000", "99999999.995", "N/A", "1e3", ".", "NaN"],
        ),
        (
            conversions.to_score("x"),
            {"0": 0, "200": 200, "255": 255},
            ["256", "-1", "4.0"],
        ),
        (
            conversions.to_date("x"),
            dict.fromkeys(["1/5/2024", "01/05/2024", " 1/05/2024\r"], date(2024, 1, 5)),
            [
                "2/30/2024",
                "13/1/2024",
                "1/5/24",
                "2024-01-05",
                "1/5/2024 9:00",
                "1/1/0000",
                "N/A",
            ],
        ),
        (
            conversions.to_text("x", ends_line=True),
            {"\r": "", 'a "b" \r': 'a "b" '},
            [""],
        ),
        (
            conversions.to_text("x", ends_line=False),
            {"N/A": "N/A", " ": " ", "a\r": "a\r"},
            [""],
        ),
    ],
    ids=["integer", "decimal", "score", "date", "last text", "text"],
)
def test_conversions(spark, expression, readable, unreadable):
    assert_cases(spark, expression, "string", readable | dict.fromkeys(unreadable))


def read_integer(text):
    if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def read_decimal(text):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**8 else None


def read_date(text):
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text)
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


@pytest.mark.parametrize(
    "expression, read",
    [
        (conversions.to_number("x", "int"), read_integer),
        (conversions.to_number("x", "decimal(10,2)"), read_decimal),
        (conversions.to_date("x"), read_date),
        (conversions.is_blank("x"), lambda text: not text),
    ],
    ids=["integer", "decimal", "date", "blank"],
)
def test_conversions_match_python_reference_on_fuzzed_fields(spark, expression, read):
    rng, fields = random.Random(0), []
    noise = ["", *string.digits, *string.whitespace, *"+-./eT:\x00\x1f\x7f\x85"]
    for _ in range(20_000):
        field = rng.choice(
            ["", "7", "2147483647", "99999999.99", ".005", "2/29/2024", "1/1/0001"]
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(field))
            field = field[:pos] + rng.choice(noise) + field[pos + rng.randrange(2) :]
        fields.append(field)
    expected = {field: read(field.strip(string.whitespace)) for field in fields}
    assert_cases(spark, expression, "string", expected)
