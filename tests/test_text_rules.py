"""Field rules on hand-written texts, including awkward spellings and spacing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R


def _eval(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(rule(F.col("t"))).collect()]


ROOMS_CASES = [
    ("Apartament 3 camere, Titan", "3 camere"),
    ("Apartament 2-camere decomandat", "2 camere"),
    ("apartament 4 cam. Militari", "4 camere"),
    ("Numărul de camere: 5", "5 camere"),
    ("NUMARUL DE CAMERE 6", "6 camere"),
    # The studio pattern knows two misspellings only; the usual spelling is not matched.
    ("Garsonieră Drumul Taberei", None),
    ("GARSONIERA mobilata", None),
    ("GARSONERA mobilata", "1 camera"),
    ("garsonera ieftina", "1 camera"),
    ("garsionera ieftina", "1 camera"),
    ("Apartament 03 camere", "03 camere"),
    ("Apartament spatios, Vitan", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", ROOMS_CASES)
def test_rooms_from_text(spark, text, expected):
    assert _eval(spark, [text], R.rooms_from_text) == [expected]


def test_rooms_from_text_ignores_case(spark):
    texts = [t for t, _ in ROOMS_CASES if t]
    lower = _eval(spark, [t.lower() for t in texts], R.rooms_from_text)
    upper = _eval(spark, [t.upper() for t in texts], R.rooms_from_text)
    assert lower == upper


AMOUNT_CASES = [
    ("112 500 €", Decimal("112500.00")),
    ("112.500 €", Decimal("112500.00")),
    ("112 500 €", Decimal("112500.00")),
    ("112 500 €", Decimal("112500.00")),
    ("1 234 567,5 €", Decimal("1234567.50")),
    ("99,99€", Decimal("99.99")),
    ("1234 €", Decimal("1234.00")),
    ("1,234 €", None),
    ("12 34 €", None),
    ("1234567890123 €", None),
    ("Pret la cerere", None),
    ("112 500 EUR", None),
    (" 112 500 €", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", AMOUNT_CASES)
def test_price_grammar(spark, text, expected):
    assert _eval(spark, [text], R.price_eur) == [expected]


def test_area_grammar(spark):
    got = _eval(spark, ["52 m²", "52,5 m²", "52 mp", "1.200 m²"], R.area_sqm)
    assert got == [Decimal("52.00"), Decimal("52.50"), None, Decimal("1200.00")]


def test_rooms_number(spark):
    got = _eval(spark, ["3 camere", "1 camera", "1 camere", "3 Camere", "camere", "3 camere\n", None], R.rooms_number)
    assert got == [3, 1, 1, None, None, None, None]


def test_normalize_missing_keeps_lookalikes(spark):
    got = _eval(spark, ["N/A", "", " ", "n/a", "NA", "None", "x"], R.normalize_missing)
    assert got == [None, None, " ", "n/a", "NA", "None", "x"]
