"""Regroup rows to a fact's grain: user aggregates, maxima and one-hot presence flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.fact import split_names
from factloom.functions.scalar import as_expr

# Characters that become "_" in a one-hot column name (after lower-casing the value).
ONE_HOT_REPLACED = " -./+!@#$%^&*()<>?:;{}[]|\\\"'`~="


def one_hot_name(prefix: str, value: str) -> str:
    """Column name for a one-hot flag: prefix + lower-cased value, punctuation as ``_``."""
    return prefix + "".join("_" if ch in ONE_HOT_REPLACED else ch for ch in value.lower())


def one_hot_flags(cat_column: str | Column, values, prefix: str) -> list[Column]:
    """0/1 presence flag per listed value; matching is exact and case-sensitive."""
    cat = as_expr(cat_column)
    return [F.max(F.when(cat == F.lit(v), 1).otherwise(0)).alias(one_hot_name(prefix, v))
            for v in values]


def _aggregations(df: DataFrame, group_names: list[str], aggregations) -> list[Column]:
    if isinstance(aggregations, str):
        if aggregations.strip().lower() != "arbitrary":
            raise ValueError(f"unknown coarsening aggregation {aggregations!r}")
        return [F.max(c).alias(c) for c in df.columns if c not in group_names]
    out: list[Column] = []
    for agg in aggregations:
        if isinstance(agg, Column):
            out.append(agg)
            continue
        apply = agg.get("apply")
        if apply is None:
            unknown = set(agg) - {"expression", "alias"}
            if unknown:
                raise ValueError(f"unknown aggregation fields {sorted(unknown)}")
            c = as_expr(agg["expression"])
            out.append(c.alias(agg["alias"].strip()) if agg.get("alias") else c)
        elif apply.lower() == "arbitrary":
            out.extend(F.max(c).alias(c) for c in split_names(agg["column_list"]))
        elif apply.lower() == "unpivot":
            out.extend(one_hot_flags(agg["cat_column"], agg["val_list"], agg.get("alias_prefix", "")))
        else:
            raise ValueError(f"unknown aggregation apply {apply!r}")
    return out


def coarsen(df: DataFrame, entity_and_dims, aggregations="arbitrary", date_expression=None,
            date_alias: str | None = None, expire_expression=None,
            expire_alias: str | None = None) -> DataFrame:
    """Group by entity and dimensions, the (optionally derived) date and expiry, and aggregate.

    ``aggregations`` is ``"arbitrary"`` (maximum of every other column) or a list
    mixing ``{expression, alias}``, ``{apply: "arbitrary", column_list}`` and
    ``{apply: "unpivot", cat_column, val_list, alias_prefix}`` items.
    """
    groups: list[Column] = [F.col(c) for c in split_names(entity_and_dims)]
    for expression, alias in ((date_expression, date_alias), (expire_expression, expire_alias)):
        if expression is None:
            continue
        c = as_expr(expression)
        if alias:
            c = c.alias(alias.strip())
        groups.append(c)
    return df.groupBy(*groups).agg(*_aggregations(df, df.select(*groups).columns, aggregations))


def coarsen_grain(df: DataFrame, entity_and_dims, date_expression=None, date_alias=None,
                  expire_expression=None, expire_alias=None) -> tuple[str, ...]:
    """Names of the grouping columns :func:`coarsen` produces."""
    groups = [F.col(c) for c in split_names(entity_and_dims)]
    for expression, alias in ((date_expression, date_alias), (expire_expression, expire_alias)):
        if expression is not None:
            c = as_expr(expression)
            groups.append(c.alias(alias.strip()) if alias else c)
    return tuple(df.select(*groups).columns)
