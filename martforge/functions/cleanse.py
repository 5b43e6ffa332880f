"""Parsers for the feeds' text values, as Spark column expressions.

Three error policies coexist in the feeds: dates and discounts turn junk
into NULL, money text that is not a number must be rejected, and a
fractional quantity must be rejected while other junk is NULL.  Each parser
therefore returns the value and, where needed, a flag that tells a missing
value from a bad one.  Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# day.month.year with one or two digits of day and month and four of year.
DATE_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

# A number: optional sign, digits with at most one point (at least one
# digit), then an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact decimal used to parse before rounding to the declared scale.
_WIDE = T.DecimalType(38, 18)
# Digits beyond the wide type's scale.  They are cut, not rounded, so that a
# value is rounded once; any that isn't 0 makes the number fractional.
_LONG_FRACTION = r"(\.[0-9]{18})[0-9]+"
_LATE_FRACTION = r"\.[0-9]{18}[0-9]*[1-9]"
_SHORT_WHOLE = r"^[+-]?[0-9]{1,9}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column) -> Column:
    """day.month.year text to a date; anything else is NULL, never an error."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "d.M.yyyy"))


def date_key(date: str | Column) -> Column:
    """yyyyMMdd as an integer."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def _exact(number_text: Column) -> Column:
    return F.regexp_replace(number_text, _LONG_FRACTION, "$1").try_cast(_WIDE)


def _rounded(number_text: Column) -> Column:
    """The number rounded half away from zero to 2 decimals (NULL if huge)."""
    return F.round(_exact(number_text), 2)


def _fits(value: Column, dtype: T.DecimalType) -> Column:
    limit = 10 ** (dtype.precision - dtype.scale)
    return value.isNotNull() & (F.abs(value) < F.lit(limit))


def _stored(number: Column, text: Column, dtype: T.DecimalType) -> Column:
    """``text`` as ``dtype`` where it is a number that fits, else NULL.

    The flags are derived from this value, so that each text is parsed once.
    """
    return F.when(number, _rounded(text).try_cast(dtype))


def money_text(text: str | Column) -> Column:
    """Money text with '$' and ordinary spaces removed and ',' read as '.'."""
    t = _col(text)
    return F.translate(t, ",$ ", ".")


def parse_money(text: str | Column, dtype: T.DecimalType) -> tuple[Column, Column]:
    """Money text to (value, bad).

    NULL, '' and 'nan' after cleaning are NULL and not bad; other text that
    is not a number, or a number beyond ``dtype``, is NULL and bad.
    """
    cleaned = money_text(text)
    missing = cleaned.isNull() | (cleaned == "") | (cleaned == "nan")
    value = _stored(is_number(cleaned), cleaned, dtype)
    return value, ~missing & value.isNull()


def money_overflow(text: str | Column, dtype: T.DecimalType) -> Column:
    """True when money text is a number but too large for ``dtype``."""
    cleaned = money_text(text)
    missing = cleaned.isNull() | (cleaned == "") | (cleaned == "nan")
    rounded = _rounded(cleaned)
    return F.coalesce(~missing & is_number(cleaned) & ~_fits(rounded, dtype), F.lit(False))


def parse_discount(text: str | Column, dtype: T.DecimalType = T.DecimalType(5, 2)) -> tuple[Column, Column]:
    """Discount text to (value, overflow).

    ',' is read as '.', nothing else is removed.  Text that is not a number
    is NULL without a flag; a number too large to store is NULL and flagged.
    """
    cleaned = F.translate(_col(text), ",", ".")
    number = F.coalesce(is_number(cleaned), F.lit(False))
    value = _stored(number, cleaned, dtype)
    return value, number & value.isNull()


def parse_quantity(text: str | Column) -> tuple[Column, Column]:
    """Quantity text to (value, bad).

    A number that is whole and fits 32 bits is its integer; a fractional or
    out-of-range number is NULL and bad; anything else is NULL, not bad.
    """
    t = _col(text)
    number = F.coalesce(is_number(t), F.lit(False))
    exact = _exact(t)
    whole = exact.isNotNull() & (exact == F.floor(exact)) & ~t.rlike(_LATE_FRACTION)
    in_range = whole & (exact >= F.lit(-(2 ** 31))) & (exact <= F.lit(2 ** 31 - 1))
    # Short whole numbers, nearly all there are, need no exact decimal.
    value = F.when(t.rlike(_SHORT_WHOLE), t.try_cast("int")).otherwise(F.when(number & in_range, exact.cast("int")))
    return value, number & value.isNull()


def display_name(first: str | Column, last: str | Column) -> Column:
    """first + ' ' + last with a NULL part taken as empty; nothing trimmed."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def total_cost(sales: str | Column, profit: str | Column, shipping: str | Column) -> Column:
    """shipping + (sales - profit) in exact decimal arithmetic, stored as (12,2)."""
    return (_col(shipping) + (_col(sales) - _col(profit))).cast(T.DecimalType(12, 2))


def month_start(date_id: str | Column) -> Column:
    """First day of the calendar month of a yyyyMMdd key."""
    d = _col(date_id)
    return F.make_date((d / 10000).cast("int"), ((d / 100).cast("int") % 100), F.lit(1))


def text_too_long(value: Column, limit: int) -> Column:
    """True when the value without trailing spaces exceeds ``limit`` characters."""
    # Characters are only counted where the bytes leave it open.
    return F.coalesce((F.octet_length(value) > F.lit(limit)) & (F.length(F.rtrim(value)) > F.lit(limit)), F.lit(False))
