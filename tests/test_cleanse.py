from decimal import Decimal
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import cleanse as C
from martforge.plans.prepare import cleanse
from martforge.schemas import FEED_COLUMNS


def _one(spark, text, expr_fn):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(*expr_fn(F.col("t"))).first()


@pytest.mark.parametrize("text,expected", [
    ("01.02.2023", date(2023, 2, 1)), ("1.2.2023", date(2023, 2, 1)), ("29.02.2024", date(2024, 2, 29)),
    ("31.02.2023", None), ("2023-02-01", None), ("01.02.23", None), ("15/03/2024", None),
    (" 01.02.2026", None), ("01.02.2026 ", None), ("", None), (None, None), ("1.1.1850", date(1850, 1, 1)),
])
def test_dates(spark, text, expected):
    assert _one(spark, text, lambda c: [C.parse_date(c)])[0] == expected


@pytest.mark.parametrize("text,value,bad", [
    ("$1 234,56", Decimal("1234.56"), False), ("-$12,50", Decimal("-12.50"), False),
    ("$-12,50", Decimal("-12.50"), False), ("1,234", Decimal("1.23"), False), ("2,675", Decimal("2.68"), False),
    ("-0,125", Decimal("-0.13"), False), ("1e3", Decimal("1000.00"), False), ("17,95", Decimal("17.95"), False),
    ("nan", None, False), ("", None, False), ("$", None, False), (None, None, False),
    ("1,234.56", None, True), ("(5,00)", None, True), ("N/A", None, True), ("-", None, True),
    ("NaN", None, True), ("1 234,56", None, True), ("12\t3", None, True),
    ("12345678901,00", None, True), ("9999999999,994", Decimal("9999999999.99"), False),
])
def test_money(spark, text, value, bad):
    row = _one(spark, text, lambda c: C.parse_money(c, T.DecimalType(12, 2)))
    assert (row[0], row[1]) == (value, bad)


def test_shipping_cost_narrower_type(spark):
    row = _one(spark, "123456789,00", lambda c: C.parse_money(c, T.DecimalType(10, 2)))
    assert (row[0], row[1]) == (None, True)


@pytest.mark.parametrize("text,value,overflow", [
    ("0,15", Decimal("0.15"), False), ("0.15", Decimal("0.15"), False), ("0", Decimal("0.00"), False),
    ("15%", None, False), ("n/a", None, False), ("nan", None, False), ("", None, False), ("0,1,5", None, False),
    ("-", None, False), (None, None, False), ("$0,15", None, False), (" 0,15", None, False),
    ("1000", None, True), ("999,999", None, True), ("999,994", Decimal("999.99"), False),
])
def test_discount(spark, text, value, overflow):
    row = _one(spark, text, lambda c: C.parse_discount(c))
    assert (row[0], row[1]) == (value, overflow)


@pytest.mark.parametrize("text,value,bad", [
    ("3", 3, False), ("3.0", 3, False), ("-2", -2, False), ("2.5", None, True), ("x", None, False),
    ("2,0", None, False), ("ten", None, False), ("", None, False), (None, None, False), ("-", None, False),
    ("3000000000", None, True), ("1e2", 100, False),
])
def test_quantity(spark, text, value, bad):
    row = _one(spark, text, lambda c: C.parse_quantity(c))
    assert (row[0], row[1]) == (value, bad)


def test_display_name_keeps_spaces(spark):
    df = spark.createDataFrame([(None, "B"), (None, None), ("A ", " B")], "f string, l string")
    got = [r[0] for r in df.select(C.display_name("f", "l")).collect()]
    assert got == [" B", " ", "A   B"]


def test_total_cost(spark):
    df = spark.createDataFrame([(Decimal("100.00"), Decimal("-20.00"), Decimal("5.00")),
                                (Decimal("1.00"), None, Decimal("1.00"))],
                               "s decimal(12,2), p decimal(12,2), c decimal(10,2)")
    got = [r[0] for r in df.select(C.total_cost("s", "p", "c")).collect()]
    assert got == [Decimal("125.00"), None]


def test_month_start_and_key(spark):
    df = spark.createDataFrame([(date(2024, 2, 29),)], "d date")
    row = df.select(C.date_key("d").alias("k")).select("k", C.month_start("k")).first()
    assert row[0] == 20240229 and row[1] == date(2024, 2, 1)


def test_cleansing_is_not_compiled_as_one_method(spark, capsys):
    rows = spark.range(3).select(F.lit("online").alias("feed"), *[F.col("id").cast("string").alias(c) for c in FEED_COLUMNS])
    cleanse(rows).explain()
    # Spark marks what it compiles as one method with a star.
    projections = [line for line in capsys.readouterr().out.splitlines() if "Project [" in line]
    assert any("*(" not in line for line in projections)
