"""Named expression lists as they appear in recipes: ``{expression, alias?, data_type?}``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.scalar import as_expr


@dataclass(frozen=True)
class Named:
    expression: str | Column
    alias: str | None = None
    data_type: str | None = None

    def column(self) -> Column:
        c = as_expr(self.expression)
        if self.data_type:
            c = c.cast(self.data_type)
        return c.alias(self.alias) if self.alias else c


def named(items) -> list[Named]:
    """Accept dicts, (expression, alias) pairs, Named, or bare expression strings.

    Aliases are stripped of stray white space.
    """
    out = []
    for it in items or ():
        if isinstance(it, Named):
            out.append(it)
        elif isinstance(it, dict):
            unknown = set(it) - {"expression", "alias", "data_type"}
            if unknown:
                raise ValueError(f"unknown expression fields {sorted(unknown)}")
            alias = it.get("alias")
            out.append(Named(it["expression"], alias.strip() if alias else None, it.get("data_type")))
        elif isinstance(it, (tuple, list)):
            out.append(Named(*it))
        else:
            out.append(Named(it))
    return out


def extract_expressions(df: DataFrame, items) -> DataFrame:
    """Compute the listed expressions; columns not listed are dropped."""
    return df.select(*[n.column() for n in named(items)])


def derive_outer(df: DataFrame, items) -> DataFrame:
    """Append expressions over the current columns; they cannot see each other."""
    new = [n.column() for n in named(items)]
    return df.select("*", *new) if new else df


def filter_conjunctions(df: DataFrame, predicates) -> DataFrame:
    """Keep rows for which every predicate is true; each predicate stands alone."""
    for p in predicates or ():
        df = df.where(as_expr(p))
    return df


def filter_date_window(df: DataFrame, column: str | Column, start=None, end=None) -> DataFrame:
    """Keep ``start <= column < end``; a bound that is None doesn't apply, NULL values drop."""
    c = as_expr(column)
    df = df.where(c.isNotNull())
    if start is not None:
        df = df.where(c >= F.to_date(F.lit(str(start))))
    if end is not None:
        df = df.where(c < F.to_date(F.lit(str(end))))
    return df
