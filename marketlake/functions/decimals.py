"""Exact decimal conversions, as built-in column expressions.

Money never passes through binary floating point: text is cast straight to
a decimal type, and base units are scaled by moving the decimal point in the
text rather than by dividing, so no digit is lost or rounded away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import PRICE, TOKEN_AMOUNT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text: Column | str) -> Column:
    """Decimal text (plain or exponent form) as decimal(20,8), or NULL.

    Rounds half-up to 8 places. NaN, infinity, letters, empty text and
    values with more than 12 integer digits after rounding give NULL.
    """
    return _col(text).try_cast(PRICE)


def price_or_zero(text: Column | str) -> Column:
    """``parse_price`` with invalid or missing values turned into zero."""
    return F.coalesce(parse_price(text), F.lit(0).cast(PRICE))


def has_exponent(text: Column | str) -> Column:
    """True when the text is written in exponent notation ('E' or 'e')."""
    return _col(text).rlike("[eE]")


def repair_exponent_text(text: Column | str) -> Column:
    """Fixed-point text with 8 decimals for a valid exponent-notation cell.

    Any other cell, including invalid exponent text, is returned unchanged.
    """
    value = parse_price(text)
    return F.when(has_exponent(text) & value.isNotNull(), value.cast("string")).otherwise(_col(text))


def scale_base_units(digits: Column | str) -> Column:
    """On-chain base units (integer digit text) / 10^18 as decimal(36,18).

    The decimal point is moved in the text, so the result is exact. NULL when
    the text is NULL, not all digits, or has more than 36 significant digits.
    """
    text = _col(digits)
    significant = F.regexp_replace(text, "^0+", "")
    ok = text.rlike("^[0-9]+$") & (F.length(significant) <= 36)
    return F.when(ok, F.concat(text, F.lit("E-18")).try_cast(TOKEN_AMOUNT))


def plain_decimal_text(value: Column | str) -> Column:
    """Decimal as plain text without exponent or trailing zeros ('0' for zero)."""
    text = _col(value).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed.isin("-0", ""), F.lit("0")).otherwise(trimmed)


def fixed_text(value: Column | str, places: int) -> Column:
    """Decimal rounded half-even to ``places`` and shown with exactly that many."""
    return F.bround(_col(value), places).cast(f"decimal(38,{places})").cast("string")


def percent_of(part: Column, base: Column) -> Column:
    """``part / base * 100`` of two decimals with 8 places, rounded half-even
    to 8 places; NULL when ``base`` is 0.

    Decimal division rounds to fewer digits than an exact half needs, so the
    last digit is settled by comparing the remainder with half of ``base``."""
    whole = "decimal(38,0)"
    top = (part * F.lit(10 ** 18).cast("decimal(19,0)")).cast(whole)
    bottom = F.when(base != 0, (base * F.lit(10 ** 8)).cast("decimal(20,0)"))
    rest = top % bottom
    cut = ((top - rest) / bottom).cast(whole)
    twice = F.abs(rest) * 2
    up = (twice > F.abs(bottom)) | ((twice == F.abs(bottom)) & (cut % 2 != 0))
    away = F.when((top < 0) == (bottom < 0), F.lit(1)).otherwise(F.lit(-1))
    rounded = (cut + F.when(up, away).otherwise(F.lit(0))).cast(whole)
    return F.concat(rounded.cast("string"), F.lit("E-8")).cast("decimal(30,8)")
