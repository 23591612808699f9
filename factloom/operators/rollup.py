"""chop_rollup: aggregate a fact to entity by time bucket, in full or for touched groups only.

Stages: touched groups (groups holding a row of this run), aggregate, having,
derived columns, filter. Touched groups are recomputed from all of their rows,
so non-additive aggregates (distinct counts, medians) stay exact; a group that
stops passing the filter keeps its old stored row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact, FactSpec, split_names
from factloom.functions.scalar import as_expr
from factloom.operators.expressions import named


def filter_texts(items) -> list[str]:
    out = []
    for it in items or ():
        if isinstance(it, dict):
            unknown = set(it) - {"filter_expression"}
            if unknown:
                raise ValueError(f"unknown filter fields {sorted(unknown)}")
            out.append(it["filter_expression"])
        else:
            out.append(it)
    return out


def group_columns(entity, date_expression, date_alias, expire_expression=None, expire_alias=None):
    cols = [F.col(c) for c in split_names(entity)]
    names = list(split_names(entity))
    for e, a in ((date_expression, date_alias), (expire_expression, expire_alias)):
        if e is None:
            continue
        alias = (a or str(e)).strip()
        cols.append(as_expr(e).alias(alias))
        names.append(alias)
    return cols, names


def touched_groups(source: DataFrame, group_cols, names, run_id: int) -> DataFrame:
    """All rows of every group holding a row stamped ``run_id``; NULL keys drop out."""
    keyed = source.select("*", *[c.alias(f"_g_{n}") for c, n in zip(group_cols, names)])
    delta = (keyed.where(F.col(RUN_ID) == F.lit(int(run_id)))
             .select(*[f"_g_{n}" for n in names]).distinct())
    return keyed.join(delta, [f"_g_{n}" for n in names], "left_semi")


def chop_rollup(source: Fact | DataFrame, spec: FactSpec, entity, date_expression, date_alias,
                aggregations, expire_expression=None, expire_alias=None, having_filter=(),
                expression_extract=(), filter=(), run_id: int | None = None,
                full: bool = False) -> Fact:
    """Roll ``source`` up to one row per (entity, date bucket[, expiry]).

    With ``full=False`` only groups holding a row of ``run_id`` are recomputed;
    the result is meant to be upserted into the stored rollup fact.
    """
    df = source.df if isinstance(source, Fact) else source
    cols, names = group_columns(entity, date_expression, date_alias, expire_expression, expire_alias)
    if full or run_id is None:
        keyed = df.select("*", *[c.alias(f"_g_{n}") for c, n in zip(cols, names)])
        keyed = keyed.where(reduce(lambda a, b: a & b, [F.col(f"_g_{n}").isNotNull() for n in names]))
    else:
        keyed = touched_groups(df, cols, names, run_id)
    aggs = [n.column() for n in named(aggregations)]
    havings = [as_expr(h).alias(f"_having_{i}") for i, h in enumerate(filter_texts(having_filter))]
    out = keyed.groupBy(*[F.col(f"_g_{n}").alias(n) for n in names]).agg(*aggs, *havings)
    for i in range(len(havings)):
        out = out.where(F.col(f"_having_{i}"))
    out = out.drop(*[f"_having_{i}" for i in range(len(havings))])
    derived = [n.column() for n in named(expression_extract)]
    if derived:
        out = out.select("*", *derived)
    for p in filter_texts(filter):
        out = out.where(as_expr(p))
    return Fact(out, spec, unique_on=tuple(names))
