"""Integer typing and exact integer arithmetic on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def safe_int(col: Column, type_name: str = "bigint") -> Column:
    """Text to ``int``/``bigint``: null unless it is a plain signed decimal integer.

    Surrounding ASCII spaces are ignored. Decimals, exponents, hex, digit
    separators and out-of-range values give null instead of an error, so a junk
    code never fails a job (ANSI mode included).
    """
    text = F.trim(col)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact floor division of integers, as ``bigint``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the division that
    follows is exact as long as the quotient fits a double mantissa.
    """
    b_col = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, b_col)) / b_col).cast("bigint")


def percent(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``100 * numerator / denominator`` rounded to ``digits`` decimals, exact halves up.

    Computed on integers, so 9/2000 gives 0.5 and no binary rounding of the
    ratio can move a result. Null when the denominator is zero or null.
    """
    scale = 10 ** digits
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    scaled = floor_div(num * (2 * 100 * scale) + den, den * 2)
    return F.when(den > 0, scaled / F.lit(float(scale)))
