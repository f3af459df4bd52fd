"""Dates from wrapped epoch-millisecond text, without any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.numbers import floor_div

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
#: The first run of digits with its sign.
EPOCH_MS = r"-?[0-9]+"
# Day number (since 1970-01-01) of 10000-01-01, the first day past the date range.
_END_OF_RANGE_DAY = 2_932_897


def extract_epoch_ms(col: Column) -> Column:
    """First run of digits, with a directly preceding minus sign, as ``bigint``.

    ``/Date(1737428400000)/`` and ``/Date(1737428400000-0300)/`` both give
    1737428400000; text without digits, or a number past ``bigint``, gives null.
    """
    return F.regexp_extract(col, EPOCH_MS, 0).try_cast("bigint")


def epoch_ms_to_date(ms: Column, offset_hours: int = -3) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Values <= 0 (the year-1 sentinel, ``/Date(0)/``) and instants past
    9999-12-31 give null. Integer arithmetic only: daylight saving and the
    session time zone play no part.
    """
    shifted = ms + F.lit(offset_hours * HOUR_MS)
    in_range = (ms > 0) & (shifted < F.lit(_END_OF_RANGE_DAY * DAY_MS))
    return F.when(in_range, F.date_from_unix_date(floor_div(shifted, DAY_MS).cast("int")))


def month_key(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date; null stays null."""
    return F.date_format(date_col, "yyyy-MM")
