"""collect_union: several facts to one, by position, with an optional merge of overlapping keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact, FactSpec, split_names
from factloom.operators.dedupe import deduplicate
from factloom.operators.expressions import named
from factloom.operators.rollup import filter_texts


def project_branch(df: DataFrame, expression_list) -> DataFrame:
    """Project one branch; the alias defaults to the expression text, the cast is optional."""
    cols = []
    for n in named(expression_list):
        c = n.column()
        if not n.alias and isinstance(n.expression, str):
            c = c.alias(n.expression.strip())
        cols.append(c)
    return df.alias("s").select(*cols)


def union_all(branches: list[DataFrame]) -> DataFrame:
    """N-way UNION ALL by position; the first branch names the columns."""
    return reduce(lambda a, b: a.union(b), branches)


def collect_union(branches, spec: FactSpec, filter=(), deduplicate_spec: dict | None = None,
                  run_id: int | None = None, full: bool = False) -> Fact:
    """Union this run's rows of several facts into one fact.

    ``branches`` is a list of ``(fact or DataFrame, expression_list)``. With
    ``full=False`` each branch contributes only rows stamped ``run_id``.
    """
    projected = []
    for src, exprs in branches:
        df = src.df if isinstance(src, Fact) else src
        if not full and run_id is not None:
            df = df.where(F.col(RUN_ID) == F.lit(int(run_id)))
        projected.append(project_branch(df, exprs))
    df = union_all(projected)
    for p in filter_texts(filter):
        df = df.where(F.expr(p))
    unique_on = None
    if deduplicate_spec:
        df = deduplicate(df, deduplicate_spec["grouping_key"], deduplicate_spec.get("preference", "arbitrary"))
        unique_on = split_names(deduplicate_spec["grouping_key"])
    return Fact(df, spec, unique_on=unique_on)
