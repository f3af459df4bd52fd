"""Exact order statistics of a bigint column without sorting or buffering it.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive billions of distinct keys. Here the value at a
given rank is found by histogram refinement: each pass counts the rows that
fall in each of ``buckets`` equal-width ranges of the current window (a
partial aggregate, so one small row per bucket and task crosses the shuffle),
then narrows the window to the bucket holding the rank. A 64-bit range needs
at most four passes with 65,536 buckets; only bucket counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.numbers import floor_div

DEFAULT_BUCKETS = 1 << 16


def search_ranks(
    df: DataFrame, wanted: Mapping[str, Callable[[int], Iterable[int]]], buckets: int = DEFAULT_BUCKETS
) -> dict[str, dict[int, int]]:
    """For several bigint columns at once, the value at each wanted 0-based rank of the sorted non-null values.

    ``wanted`` maps a column to a function from its number of values to ranks. ``df`` is
    scanned once for all ranges and once per refinement pass, whatever the number of
    columns; materialise it first if it is expensive to recompute. Without values, a
    column has no ranks.
    """
    keyed = df.select(*wanted)
    stats = keyed.agg(*[
        measure(name).alias(f"{label}_{i}") for i, name in enumerate(wanted) for label, measure in (("lo", F.min), ("hi", F.max), ("n", F.count))
    ]).first()
    # Per column and pending rank: (lo, hi, rows below lo). Ranks sharing a window share its histogram.
    state: dict[tuple[str, int], tuple[int, int, int]] = {}
    found: dict[str, dict[int, int]] = {name: {} for name in wanted}
    for i, (name, ranks) in enumerate(wanted.items()):
        for r in ranks(n) if (n := stats[f"n_{i}"]) else ():
            if not 0 <= r < n:
                raise ValueError(f"rank {r} outside 0..{n - 1}")
            state[name, r] = (stats[f"lo_{i}"], stats[f"hi_{i}"], 0)
    while state:
        windows = sorted({(name, lo, hi) for (name, _), (lo, hi, _) in state.items()})
        tags = []
        for i, (name, lo, hi) in enumerate(windows):
            width = max(1, -(-(hi - lo + 1) // buckets))
            # Offsets can exceed the bigint range (a full 64-bit window), so
            # bucket arithmetic runs on exact decimals.
            offset = F.col(name).cast("decimal(21,0)") - F.lit(lo).cast("decimal(21,0)")
            bucket = floor_div(offset, F.lit(width).cast("decimal(21,0)"))
            tags.append(F.when(F.col(name).between(lo, hi), F.struct(F.lit(i).alias("w"), bucket.alias("b"))))
        tagged = keyed.select(F.explode(F.array(*tags)).alias("t")).where(F.col("t").isNotNull())
        counts = tagged.groupBy("t.w", "t.b").agg(F.count(F.lit(1)).alias("c")).collect()
        hist: dict[int, list[tuple[int, int]]] = {}
        for row in counts:
            hist.setdefault(row.w, []).append((row.b, row.c))
        for (name, r), (lo, hi, seen) in list(state.items()):
            width = max(1, -(-(hi - lo + 1) // buckets))
            for b, c in sorted(hist[windows.index((name, lo, hi))]):
                if seen + c > r:
                    first = lo + b * width
                    state[name, r] = (first, min(hi, first + width - 1), seen)
                    if width == 1:
                        found[name][r] = first
                        del state[name, r]
                    break
                seen += c
    return found


def values_at_ranks(
    df: DataFrame, key: Column, ranks: Sequence[int], buckets: int = DEFAULT_BUCKETS
) -> dict[int, int]:
    """The value at each 0-based rank of the sorted non-null ``key`` values."""
    return search_ranks(df.select(key.cast("bigint").alias("k")), {"k": lambda n: ranks}, buckets)["k"]


def exact_quantile(df: DataFrame, key: Column, q: float | Fraction) -> Fraction | None:
    """The interpolated quantile ``q`` of ``key``, or None without values.

    With the n values sorted as k0 <= ... <= k(n-1) and p = q (n - 1), the
    quantile is k[floor p] + (p - floor p)(k[ceil p] - k[floor p]), computed
    exactly as a fraction.
    """
    share, place = Fraction(q).limit_denominator(10**9), Fraction(0)

    def around(n: int) -> set[int]:
        nonlocal place
        place = share * (n - 1)
        return {math.floor(place), math.ceil(place)}

    values = search_ranks(df.select(key.cast("bigint").alias("k")), {"k": around})["k"]
    if not values:
        return None
    low, high = values[math.floor(place)], values[math.ceil(place)]
    return low + (place - math.floor(place)) * (high - low)


def quantile_cut(df: DataFrame, key: Column, q: float = 0.8) -> tuple[DataFrame, Fraction]:
    """Rows whose ``key`` is at most the exact interpolated quantile ``q``.

    Ties at the cut stay. Returns (rows, cut). An empty input gives no rows.
    """
    cut = exact_quantile(df, key, q)
    if cut is None:
        return df.where(key.isNotNull()), Fraction(0)
    bound = cut.numerator // cut.denominator  # integer keys: k <= cut iff k <= floor(cut)
    return df.where(key <= F.lit(bound)), cut


def approximate_cut(df: DataFrame, key: Column, q: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """One row (corte, linhas): an approximate quantile of ``key`` and the rows at
    or below it. ``percentile_approx`` keeps a bounded sketch per task (rank
    error about 1/accuracy of the rows), merged into one; only the cut, a
    single number, comes back to the driver before the counting pass.
    """
    keyed = df.select(key.cast("bigint").alias("k"))
    cut = keyed.agg(F.percentile_approx("k", q, accuracy).alias("corte")).first().corte
    return keyed.agg(
        F.lit(cut).cast("bigint").alias("corte"),
        F.count_if(F.col("k") <= F.lit(cut)).cast("bigint").alias("linhas"),
    )
