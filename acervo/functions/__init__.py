"""Column -> Column expressions used by the cleaning rules."""

from acervo.functions.dates import epoch_ms_to_date, extract_epoch_ms, month_key
from acervo.functions.numbers import floor_div, percent, safe_int
from acervo.functions.text import (
    collapse_spaces,
    contains_text,
    normalize_text,
    strip_accents,
    strip_parenthetical,
    trim_spaces,
    upper_text,
)

__all__ = [
    "collapse_spaces",
    "contains_text",
    "epoch_ms_to_date",
    "extract_epoch_ms",
    "floor_div",
    "month_key",
    "normalize_text",
    "percent",
    "safe_int",
    "strip_accents",
    "strip_parenthetical",
    "trim_spaces",
    "upper_text",
]
