"""Scalar functions against independent Python implementations on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from acervo.functions import (
    collapse_spaces,
    epoch_ms_to_date,
    extract_epoch_ms,
    normalize_text,
    percent,
    safe_int,
    strip_accents,
    strip_parenthetical,
    trim_spaces,
)

ALPHABET = (
    list("abcABC xyz()-/0123456789")
    + ["\t", "\n", "\r", "\f", " ", " ", "　", "\u000b"]
    + list("áàâãäçéêíóôõúüÁÀÂÃÇÉÊÍÓÔÕÚÜñÑªº°ßĀăŁøØǅ")
    + ["é", "̧"]
)


def _texts(seed: int, n: int = 3000) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


ZS = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Zs")


def py_trim(s):
    return None if s is None else s.strip(ZS)


def py_collapse(s):
    return None if s is None else re.sub(r"[ \t\n\f\r]+", " ", s)


def py_strip_accents(s):
    if s is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFC", bare)


def py_normalize(s):
    if s is None:
        return None
    return py_strip_accents(py_collapse(py_trim(s))).replace("ß", "ẞ").upper()


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return {r.i: r.o for r in df.select("i", expr(F.col("v")).alias("o")).collect()}


@pytest.mark.parametrize(
    "spark_fn, py_fn",
    [
        (trim_spaces, py_trim),
        (collapse_spaces, py_collapse),
        (strip_accents, py_strip_accents),
        (normalize_text, py_normalize),
        (strip_parenthetical, lambda s: None if s is None else py_trim(s.split("(", 1)[0])),
    ],
)
def test_text_functions(spark, spark_fn, py_fn):
    values = _texts(7)
    got = _run(spark, values, spark_fn)
    for i, v in enumerate(values):
        assert got[i] == py_fn(v), (v, got[i], py_fn(v))


def test_safe_int(spark):
    rng = random.Random(3)
    values = [None, "", " 12 ", "+5", "-0", "1.0", "1e2", "0x1F", "1_000", "٣", "9223372036854775807",
              "9223372036854775808", "2147483648", " -2147483648"]
    values += ["".join(rng.choice("0123456789+- .a") for _ in range(rng.randint(0, 8))) for _ in range(2000)]

    def py_int(s, bits):
        if s is None:
            return None
        t = s.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    big = _run(spark, values, lambda c: safe_int(c, "bigint"))
    small = _run(spark, values, lambda c: safe_int(c, "int"))
    for i, v in enumerate(values):
        assert big[i] == py_int(v, 64), v
        assert small[i] == py_int(v, 32), v


def test_epoch_dates(spark):
    rng = random.Random(5)
    ms = [rng.choice([0, -1, 1, 10_799_999, 10_800_000, -62135589600000]) for _ in range(20)]
    ms += [rng.randint(-10**13, 3 * 10**14) for _ in range(3000)]
    values = [f"/Date({m})/" for m in ms] + ["", None, "2025-01-21", "/Date(99999999999999999999)/"]

    def py_date(s, offset_h):
        if s is None:
            return None
        m = re.search(r"-?[0-9]+", s)
        if not m:
            return None
        v = int(m.group(0))
        if not -(2**63) <= v < 2**63 or v <= 0:
            return None
        days = (v + offset_h * 3_600_000) // 86_400_000
        day = dt.date(1970, 1, 1) + dt.timedelta(days=days) if days <= 2932896 else None
        return day

    for offset in (-3, 0):
        got = _run(spark, values, lambda c: epoch_ms_to_date(extract_epoch_ms(c), offset_hours=offset))
        for i, v in enumerate(values):
            assert got[i] == py_date(v, offset), (v, offset)


def test_percent_rounds_exact_halves_up(spark):
    rng = random.Random(11)
    pairs = [(9, 2000), (1, 8), (3, 8), (0, 5), (5, 0)] + [
        (rng.randint(0, 500), rng.randint(1, 700)) for _ in range(3000)
    ]
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "m long, d long")
    got = [r.p for r in df.select(percent(F.col("m"), F.col("d")).alias("p")).collect()]
    for (m, d), p in zip(pairs, got):
        if d == 0:
            assert p is None
            continue
        exact = Fraction(1000 * m, d)
        want = (exact + Fraction(1, 2)).numerator // (exact + Fraction(1, 2)).denominator / 10
        assert p == want, (m, d, p, want)


def test_only_runs_of_whitespace_are_replaced():
    import itertools
    import re

    from acervo.functions import text

    for length in range(1, 6):
        for given in map("".join, itertools.product("a \t\n", repeat=length)):
            assert re.sub(text._SPACE_RUN, " ", given) == re.sub("[ \t\n\f\r]+", " ", given)
    assert not re.search(text._SPACE_RUN, "single spaces stay as they are")


def test_upper_case_looks_for_the_sharp_s_without_going_through_all_letters(spark):
    from acervo.functions.text import upper_text

    assert "translate" not in str(upper_text(F.col("x")))
    row = spark.createDataFrame([("Straße é",)], "x string").select(upper_text(F.col("x"))).first()
    assert row[0] == "STRAẞE É"
