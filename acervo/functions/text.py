"""Text cleaning expressions, all built from native Spark functions.

Every function maps a ``Column`` to a ``Column`` so that it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs: the ASCII space, no-break space,
# thin spaces, ...), generated from the Unicode database. Tabs and newlines are
# not Zs, so they survive a trim, which is the behaviour the cleaning rules rely on.
_SPACE_SEPARATORS = "".join(
    chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Zs"
)

# Runs of whitespace other than a single space. Most texts hold none, so nothing is replaced.
_SPACE_RUN = "[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+"


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for all scripts.

    Generated by a rule rather than written out: every letter whose canonical
    decomposition (NFD) is one base letter plus combining marks maps to that
    base letter. Letters without such a decomposition (ª º ß Ø ...) are left out.
    """
    src, dst = [], []
    for ch in map(chr, range(0x110000)):
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and unicodedata.category(ch).startswith("L"):
            base = [c for c in parts if not unicodedata.category(c).startswith("M")]
            if len(base) == 1:
                src.append(ch)
                dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing Unicode space separators (not tabs).

    ``btrim`` with the separator set: a character scan, no regular expression.
    """
    return F.btrim(col, F.lit(_SPACE_SEPARATORS))


def collapse_spaces(col: Column) -> Column:
    """Make every run of space, tab, newline, carriage return or form feed one space."""
    return F.regexp_replace(col, _SPACE_RUN, " ")


def strip_accents(col: Column) -> Column:
    """Remove diacritics from Latin letters; ª º ° and other symbols stay.

    Precomposed letters are mapped to their base letter with ``translate``;
    stray combining marks (already decomposed text) are then dropped.
    """
    return F.regexp_replace(F.translate(col, _ACCENTED, _BASE), r"\p{M}+", "")


def upper_text(col: Column) -> Column:
    """Upper-case; the sharp s becomes the capital sharp s rather than "SS"."""
    return F.upper(F.replace(col, F.lit("ß"), F.lit("ẞ")))


def normalize_text(
    col: Column,
    *,
    collapse: bool = True,
    accents: bool = True,
    blank_to_null: bool = False,
) -> Column:
    """Trim, optionally collapse whitespace runs and strip accents, upper-case.

    With ``blank_to_null`` an empty result becomes null. Null stays null.
    """
    out = trim_spaces(col)
    if collapse:
        out = collapse_spaces(out)
    if accents:
        out = strip_accents(out)
    out = upper_text(out)
    if blank_to_null:
        out = F.nullif(out, F.lit(""))
    return out


def strip_parenthetical(col: Column) -> Column:
    """Cut from the first '(' to the end, even if never closed, then trim."""
    return trim_spaces(F.substring_index(col, "(", 1))


def contains_text(col: Column, needle: str) -> Column:
    """Substring test that is null-safe: a null input gives false."""
    return F.coalesce(col.contains(needle), F.lit(False))
