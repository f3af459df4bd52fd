"""Declarative rule helpers: closed vocabularies, first-match classification,
rejection reasons and the valid / quarantine split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Map a closed vocabulary; anything not listed (null included) gives null."""
    out = None
    for source, target in mapping.items():
        out = F.when(col == source, target) if out is None else out.when(col == source, target)
    return out if out is not None else F.lit(None).cast("string")


def classify(rules: Sequence[tuple[Column, str]], default: str | Column | None) -> Column:
    """First matching ``(predicate, label)`` wins; otherwise ``default``.

    A predicate that evaluates to null counts as not matching.
    """
    if not rules:
        return F.lit(default) if not isinstance(default, Column) else default
    out = F.when(rules[0][0], rules[0][1])
    for predicate, label in rules[1:]:
        out = out.when(predicate, label)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def tag_invalid(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing rule, or null when every rule passes."""
    return classify(rules, F.lit(None).cast("string"))


def indicator(predicate: Column) -> Column:
    """1 when the predicate is true, else 0 (null gives 0)."""
    return F.when(predicate, 1).otherwise(0)


def split_quarantine(df: DataFrame, reason_col: str) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split into (valid rows without the reason, rejected rows).

    Materialise ``df`` first (a published table or a checkpoint) when both sides
    are written, so the input is computed once.
    """
    valid = df.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = df.where(F.col(reason_col).isNotNull())
    return valid, rejected


def conform(df: DataFrame, spec: Mapping[str, Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and type columns in one projection.

    ``spec`` maps each output name to its expression (or a source column name);
    ``keep`` columns pass through first, unchanged.
    """
    cols = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in spec.items()]
    return df.select(*keep, *cols)
