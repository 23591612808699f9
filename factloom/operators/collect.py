"""collect_fact: a raw table to a keyed fact.

Stages run in a fixed order: normalise types, extract, derive, filter, date
window, dedupe, coarsen. Stamping and the upsert are the store's job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.fact import Fact, FactSpec, split_names
from factloom.functions.normalize import normalize_types
from factloom.operators.coarsen import coarsen, coarsen_grain
from factloom.operators.dedupe import deduplicate
from factloom.operators.expressions import (
    derive_outer, extract_expressions, filter_conjunctions, filter_date_window,
)

# An extracted time of the form timestamp_seconds(<raw column>).
_EPOCH_SECONDS = re.compile(r"^\s*timestamp_seconds\(\s*`?([A-Za-z_][A-Za-z0-9_]*)`?\s*\)\s*$", re.I)


def raw_window_filter(raw: DataFrame, expression_list, column: str, start, end) -> DataFrame:
    """Restate the run window on the raw epoch column when the windowed time is derived from one.

    ``timestamp_seconds(c) >= start`` cannot reach the Parquet reader, while
    ``c >= seconds(start)`` can; both keep exactly the same rows.
    """
    for item in expression_list:
        if isinstance(item, dict) and (item.get("alias") or "").strip() == column:
            m = _EPOCH_SECONDS.match(item["expression"]) if isinstance(item["expression"], str) else None
            if m and m.group(1) in raw.columns:
                seconds = F.col(m.group(1))
                if start is not None:
                    raw = raw.where(seconds >= F.unix_seconds(F.to_timestamp(F.lit(str(start)))))
                if end is not None:
                    raw = raw.where(seconds < F.unix_seconds(F.to_timestamp(F.lit(str(end)))))
                return raw
    return raw


def collect_fact(raw: DataFrame, spec: FactSpec, expression_list, expression_list_outer=(),
                 filters=(), incremental_update_on: str | None = None,
                 start=None, end=None, deduplication: dict | None = None,
                 coarsening: dict | None = None, normalize: bool = True) -> Fact:
    """Build a fact from a raw table.

    ``deduplication`` is ``{grouping_key, preference}`` where ``preference`` is
    ``"arbitrary"`` (column-wise maximum) or an order list (whole preferred row).
    ``coarsening`` is ``{entity_and_dims, date_expression?, date_alias?,
    expire_expression?, expire_alias?, aggregations}``. The date window keeps
    ``start <= incremental_update_on < end`` and runs before the dedupe; a bound that
    is None doesn't apply, and rows without a date always drop.
    """
    if incremental_update_on:
        raw = raw_window_filter(raw, expression_list, incremental_update_on, start, end)
    df = normalize_types(raw) if normalize else raw
    df = extract_expressions(df, expression_list)
    df = derive_outer(df, expression_list_outer)
    df = filter_conjunctions(df, filters)
    if incremental_update_on:
        df = filter_date_window(df, incremental_update_on, start, end)
    unique_on = None
    if deduplication:
        df = deduplicate(df, deduplication["grouping_key"], deduplication.get("preference", "arbitrary"))
        unique_on = split_names(deduplication["grouping_key"])
        if set(unique_on) >= set(df.columns):
            unique_on = tuple(df.columns)
    if coarsening:
        grain = dict(entity_and_dims=coarsening["entity_and_dims"],
                     date_expression=coarsening.get("date_expression"),
                     date_alias=coarsening.get("date_alias"),
                     expire_expression=coarsening.get("expire_expression"),
                     expire_alias=coarsening.get("expire_alias"))
        unique_on = coarsen_grain(df, **grain)
        df = coarsen(df, aggregations=coarsening.get("aggregations", "arbitrary"), **grain)
    return Fact(df, spec, unique_on=unique_on)
