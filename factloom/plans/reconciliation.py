"""Where the raw rows of a load went: dropped, merged into another row, or a row of the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.plans import contact_centre as cc
from factloom.plans import crm_analytics as cr
from factloom.plans.recipes import collect_rows, load_packaged
from factloom.sources.raw import RawTables

LOADS = ((cc.RECIPES, cc.CALLS), (cc.RECIPES, cc.DISPOSITIONS), (cc.RECIPES, cc.OUTCOMES), (cc.RECIPES, cc.CRM), cr.HOLDINGS)
IDS = ("customer_id", "agent_id")
# The steps of a collect recipe that make one row of several.
MERGING = ("deduplication", "coarsening")


def reconcile(recipe: dict, tables: RawTables) -> DataFrame:
    """One row for a collect recipe: fact_id, raw_rows, no_id_rows, rule_rows, merged_rows, fact_rows.

    A raw row without one of its ids counts in no_id_rows, whatever else is wrong with it; rule_rows
    are the others that the recipe drops. A blank id is an id. The fact isn't written.
    """
    raw = tables(recipe["ingredients"]["expression_extract"]["source_raw"])
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in IDS if c in raw.columns], F.lit(False))
    unmerged = {**recipe, "ingredients": {k: v for k, v in recipe["ingredients"].items() if k not in MERGING}}
    counts = [raw.agg(F.count("*").alias("raw_rows"), F.count_if(missing).alias("no_id_rows")),
              collect_rows(unmerged, tables).df.agg(F.count("*").alias("kept")),
              collect_rows(recipe, tables).df.agg(F.count("*").alias("fact_rows"))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    counted = together.agg(*[F.sum(c).alias(c) for c in together.columns])
    return counted.select(F.lit(recipe["target_fact"]["id"]).alias("fact_id"), "raw_rows", "no_id_rows",
                          (F.col("raw_rows") - F.col("no_id_rows") - F.col("kept")).alias("rule_rows"),
                          (F.col("kept") - F.col("fact_rows")).alias("merged_rows"), "fact_rows")


def load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The account of a full load of calls, dispositions, outcomes, customer snapshots and holdings."""
    tables = RawTables(spark, raw_dir)
    return reduce(DataFrame.union, [reconcile(load_packaged(*load), tables) for load in LOADS])


LOAD_RECONCILIATION_SQL = f"""
with kept(fact_id, raw_rows, no_id_rows, rule_rows) as (
  select 'calls', count(*), count(*) filter (customer_id is null or agent_id is null),
         count(*) filter (customer_id is not null and agent_id is not null
                          and not coalesce(call_duration > 10 and call_start_epoch is not null, false)) from calltable
  union all
  select 'dispositions', count(*), count(*) filter (customer_id is null or agent_id is null),
         count(*) filter (customer_id is not null and agent_id is not null
                          and not coalesce(lower(trim(disp_code, ' ')) in ('k', 'm', 'a'), false)) from calldispositions
  union all
  select 'outcomes', count(*), count(*) filter (customer_id is null),
         count(*) filter (customer_id is not null and not coalesce(
           case when regexp_matches(trim(outcome_code, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                then cast(trim(outcome_code, ' ') as decimal(38,10)) > 0 end, false)) from outcomes
  union all
  select 'crm', count(*), count(*) filter (customer_id is null), 0 from crm
  union all
  select 'holdings', count(*), count(*) filter (customer_id is null),
         count(*) filter (customer_id is not null and subscription_date is null) from product_ownership),
facts(fact_id, fact_rows) as (
  select 'calls', count(*) from ({cc.CALLS_FACT_SQL})
  union all select 'dispositions', count(*) from ({cc.DISPOSITIONS_FACT_SQL})
  union all select 'outcomes', count(*) from ({cc.OUTCOMES_FACT_SQL})
  union all select 'crm', count(*) from ({cc.CRM_FACT_SQL})
  union all select 'holdings', count(*) from ({cr.HOLDINGS_FACT_SQL}))
select fact_id, raw_rows, no_id_rows, rule_rows, raw_rows - no_id_rows - rule_rows - fact_rows as merged_rows, fact_rows
from kept join facts using (fact_id)
"""
