"""Tests for message text parsing. All texts, including the malformed ones, are synthetic."""

import math
from decimal import Decimal
from itertools import product

from daytally.operators.entries import parse_texts
from tests.support import make_df, rows

EXPECTED_PARSES = {
    "💪 gym ✅": ("gym", 1, "ok"),
    "💪 gym ❌": ("gym", 0, "ok"),
    "leer ❌ ✅": ("leer", 1, "ok"),
    "ingles": ("ingles", 0, "ok"),
    "gymnasio ✅": ("gym", 1, "ok"),
    "dormir 8 ingles leer gym": ("gym", 0, "ok"),
    "dormir 8 ingles leer": ("leer", 0, "ok"),
    "dormir nan ingles": ("ingles", 0, "ok"),
    "dormir 7.5 ✅": ("dormir", 7, "ok"),
    "dormir -7.9": ("dormir", -7, "ok"),
    "dormir 1_0": ("dormir", 10, "ok"),
    "dormir 999.99": ("dormir", 999, "ok"),
    "hoy 6 dormir": ("dormir", 6, "ok"),
    "dormir": ("dormir", 0, "zero_fallback"),
    "dormir  7": ("dormir", 0, "zero_fallback"),
    "dormir\t7": ("dormir", 0, "zero_fallback"),
    "dormir 7,5": ("dormir", 0, "zero_fallback"),
    "dormir 0x1p3": ("dormir", 0, "zero_fallback"),
    "dormir ٧": ("dormir", 0, "zero_fallback"),
    "yo dormir 8": ("dormir", 0, "zero_fallback"),
    "dormir -NaN": ("dormir", None, "non_finite"),
    "dormir 1e400": ("dormir", None, "non_finite"),
    "dormir -1000": ("dormir", None, "value_out_of_range"),
    "dormir 3e9": ("dormir", None, "value_out_of_range"),
    "Gym ✅": (None, None, "unrecognised"),
    "inglés ✅": (None, None, "unrecognised"),
    "": (None, None, "unrecognised"),
    "x" * 5000 + " leer ✅": ("leer", 1, "ok"),
}


def read(texts, *columns, keep_fraction=False):
    parsed_df = parse_texts(
        make_df("text string", [(text,) for text in texts]), keep_fraction
    )
    return {text: tuple(values) for text, *values in rows(parsed_df, "text", *columns)}


def test_parses_known_texts(spark):
    assert read(EXPECTED_PARSES, "keyword", "value", "outcome") == EXPECTED_PARSES


def test_number_parsing_matches_python_float(spark):
    fragments = [
        "",
        "7",
        "05",
        ".",
        "_",
        "e",
        "E3",
        "-",
        "+",
        "d",
        "f",
        "\t",
        "nan",
        "INF",
        "inity",
    ]
    tokens = {"".join(parts) for parts in product(fragments, repeat=4)}

    def parse_with_python(token):
        try:
            number = float(token)
        except ValueError:
            return 0, "zero_fallback"
        if not math.isfinite(number):
            return None, "non_finite"
        return (
            (int(number), "ok") if abs(number) < 1000 else (None, "value_out_of_range")
        )

    expected = {f"dormir {token}": parse_with_python(token) for token in tokens}
    assert read(expected, "value", "outcome") == expected


def test_fractions_are_rounded_from_exact_decimal_value(spark):
    hours_by_text = {
        "dormir 6.125": "6.13",
        "dormir -6.125": "-6.13",
        "dormir 1.005": "1.01",
        "dormir 1.00499999999999999999999999999999999999999999": "1.00",
        "dormir 725e-2": "7.25",
        "dormir 1e-999999999": "0",
        "dormir 999.994": "999.99",
        "dormir 999.995": None,
        "dormir mal": "0",
        "gym ✅": "1",
    }
    expected = {
        text: (value and Decimal(value),) for text, value in hours_by_text.items()
    }
    assert read(hours_by_text, "value", keep_fraction=True) == expected
