"""The contact-centre facts: calls, dispositions, outcomes and customer snapshots.

Each ``*_fact`` job reads the raw tables under ``raw_dir``, runs the packaged
recipe as run 1 over the whole time range and returns the stored fact. Jobs
that take ``store`` write into it; otherwise a fresh store is created in the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factloom.fact import Fact
from factloom.operators.blend_join import blend_join
from factloom.operators.blend_window import blend_window
from factloom.plans.recipe_graph import run_by_dependency, run_directory
from factloom.plans.recipes import (
    RunContext, collect_rows, load_directory, load_packaged, packaged, run_recipe,
)
from factloom.session import fresh_folder
from factloom.sources.raw import RawTables
from factloom.sources.store import FactStore

RECIPES = "contact_centre"
CALLS = "01_collect_calls.json"
DISPOSITIONS = "02_collect_dispositions.json"
OUTCOMES = "03_collect_outcomes.json"
CRM = "04_collect_crm.json"
NEIGHBOURS = "05_window_agent_neighbours.json"
BLEND_DISPOSITIONS = "06_blend_dispositions_to_calls.json"
BLEND_OUTCOMES = "07_blend_outcomes_to_calls.json"
ROLLUP_AGENT = "08_rollup_agent_calls.json"

CALL_COLUMNS = ["call_id", "time_call_start", "time_call_end", "num_duration_seconds", "customer_id",
                "agent_id", "num_duration_minutes"]
DISPOSITION_COLUMNS = ["agent_id", "time_disposition_made", "customer_id", "flg_k_disp_made",
                       "flg_m_disp_made", "flg_a_disp_made"]
OUTCOME_COLUMNS = ["customer_id", "date_outcome", "sum_outcome_amount"]
CRM_COLUMNS = ["customer_id", "date_data", "num_attrib", "cat_attrib"]


def new_store(spark: SparkSession, label: str = "facts") -> FactStore:
    return FactStore(spark, fresh_folder(spark, label))


def context(spark: SparkSession, raw_dir: str, store: FactStore | None = None, run_id: int = 1,
            start: str | None = None, end: str | None = None, overrides=None) -> RunContext:
    return RunContext(store or new_store(spark), RawTables(spark, raw_dir, overrides), run_id, start, end)


def rows(spark: SparkSession, raw_dir: str, file: str, run_id: int = 1, start: str | None = None,
         end: str | None = None, overrides=None) -> Fact:
    """Rows a packaged collect recipe produces, stamped with ``run_id`` but not stored."""
    recipe = load_packaged(RECIPES, file)
    return collect_rows(recipe, RawTables(spark, raw_dir, overrides), run_id, start, end)


def calls_rows(spark: SparkSession, raw_dir: str, **kw) -> Fact:
    return rows(spark, raw_dir, CALLS, **kw)


def dispositions_rows(spark: SparkSession, raw_dir: str, **kw) -> Fact:
    return rows(spark, raw_dir, DISPOSITIONS, **kw)


def outcomes_rows(spark: SparkSession, raw_dir: str, **kw) -> Fact:
    return rows(spark, raw_dir, OUTCOMES, **kw)


def crm_rows(spark: SparkSession, raw_dir: str, **kw) -> Fact:
    return rows(spark, raw_dir, CRM, **kw)


def blend_patch(file: str, target: Fact, source: Fact, run_id: int = 1, full: bool = True):
    """Patch a packaged blend_join recipe computes for ``target`` (not written)."""
    ing = load_packaged(RECIPES, file)["ingredients"]
    return blend_join(target, source, ing["conjunctions"], ing.get("match_preferences", ()),
                      ing.get("matched_expressions", ()), ing.get("from_source_to_target_mapping"),
                      ing.get("at_target_choose_sources"), ing.get("target_collapse_aggregations", ()),
                      run_id, full)


def with_patch(target: Fact, patch: DataFrame, cols: list[str]) -> Fact:
    """The target with the patch's columns; unmatched rows get NULL (a full run onto a fresh fact)."""
    df = target.df.drop(*[c for c in cols if c in target.df.columns])
    body = [c for c in df.columns if c != "run_id"]
    return target.with_df(df.join(patch, list(target.key), "left").select(*body, *cols, "run_id"))


def enriched_rows(spark: SparkSession, raw_dir: str) -> Fact:
    """The enriched calls of a single full run, computed without writing intermediate facts."""
    calls = calls_rows(spark, raw_dir)
    neighbours = load_packaged(RECIPES, NEIGHBOURS)["ingredients"]["window_expression_list"]
    out = blend_window(calls, neighbours)
    dp, dcols = blend_patch(BLEND_DISPOSITIONS, calls, dispositions_rows(spark, raw_dir))
    op, ocols = blend_patch(BLEND_OUTCOMES, calls, outcomes_rows(spark, raw_dir))
    return with_patch(with_patch(out, dp, dcols), op, ocols)


def step(ctx: RunContext, file: str) -> Fact:
    """Run one packaged contact-centre recipe."""
    return run_recipe(load_packaged(RECIPES, file), ctx)


def select(fact: Fact, columns: list[str]) -> DataFrame:
    return fact.df.select(*columns, "run_id")


def calls_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calls fact: cleaned ids, call times, whole minutes, one row per call, run 1."""
    return select(step(context(spark, raw_dir), CALLS), CALL_COLUMNS)


def dispositions_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dispositions fact: tracked wrap-up codes per agent and second, with per-code counts."""
    return select(step(context(spark, raw_dir), DISPOSITIONS), DISPOSITION_COLUMNS)


def outcomes_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The outcomes fact: positive parsed amounts, identical outcomes once, summed per customer and day."""
    return select(step(context(spark, raw_dir), OUTCOMES), OUTCOME_COLUMNS)


def crm_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer snapshot fact: one row per customer and snapshot date, merged column by column."""
    return select(step(context(spark, raw_dir), CRM), CRM_COLUMNS)


def enriched_calls(ctx: RunContext) -> Fact:
    """Collect the four facts, then add neighbour calls, dispositions and outcomes to calls in one write."""
    run_by_dependency([load_packaged(RECIPES, file) for file in (
        CALLS, DISPOSITIONS, OUTCOMES, CRM, NEIGHBOURS, BLEND_DISPOSITIONS, BLEND_OUTCOMES)], ctx)
    return ctx.store.read("calls")


ENRICHED_COLUMNS = CALL_COLUMNS + [
    "time_agent_next_call", "time_agent_prev_call", "flg_k_disp_made", "flg_m_disp_made",
    "flg_a_disp_made", "time_first_disposition_made", "time_last_disposition_made",
    "sum_outcome_amount"]
AGENT_CALLS_COLUMNS = ["agent_id", "date_call", "flg_k_disp_made", "flg_m_disp_made", "flg_a_disp_made",
                       "cnt_calls"]


def enriched_calls_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole run from raw tables to the enriched calls fact (run 1, whole time range)."""
    return select(enriched_calls(context(spark, raw_dir)), ENRICHED_COLUMNS)


def agent_daily_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole run to the agent-by-day rollup: the enriched calls, then the daily agent rollup."""
    ctx = context(spark, raw_dir)
    enriched_calls(ctx)
    return select(step(ctx, ROLLUP_AGENT), AGENT_CALLS_COLUMNS)


def agent_outcomes_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The agent-by-day rollup with credited amounts, from recipes listed in no useful order.

    The rollup comes first and the raw tables last; what each recipe reads and writes puts them right.
    """
    recipes = [r for name, r in reversed(load_directory(packaged(RECIPES))) if name != ROLLUP_AGENT]
    ctx = run_by_dependency([load_packaged("agent_outcomes", "rollup_agent_outcomes.json"), *recipes], context(spark, raw_dir))
    return select(ctx.store.read("agent_calls"), [*AGENT_CALLS_COLUMNS, "sum_outcome_amount"])


def recipe_directory_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the packaged recipe folder in file-name order; one report row per fact written."""
    return run_directory(spark, packaged(RECIPES), context(spark, raw_dir))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over views
# named like the raw tables. Tests compare each job with its statement.
CALL_ROWS_SQL = """
select call_id,
       make_timestamp(call_start_epoch * 1000000) as time_call_start,
       make_timestamp((call_start_epoch + call_duration) * 1000000) as time_call_end,
       call_duration as num_duration_seconds,
       trim(customer_id, ' ') as customer_id,
       lower(trim(agent_id, ' ')) as agent_id
from calltable
"""

CALLS_FACT_SQL = f"""
with r as ({CALL_ROWS_SQL})
select call_id, max(time_call_start) as time_call_start, max(time_call_end) as time_call_end,
       max(num_duration_seconds) as num_duration_seconds, max(customer_id) as customer_id,
       max(agent_id) as agent_id, (max(num_duration_seconds) // 60)::bigint as num_duration_minutes,
       1::bigint as run_id
from r
where agent_id is not null and customer_id is not null and num_duration_seconds > 10
  and time_call_start is not null
group by call_id
"""

DISPOSITIONS_FACT_SQL = """
with r as (
    select make_timestamp(disposition_epoch * 1000000) as t, trim(customer_id, ' ') as customer_id,
           lower(trim(agent_id, ' ')) as agent_id, lower(trim(disp_code, ' ')) as code
    from calldispositions),
c as (
    select agent_id, code, t, max(customer_id) as customer_id from r
    where agent_id is not null and customer_id is not null and code in ('k', 'm', 'a')
    group by agent_id, code, t)
select agent_id, t as time_disposition_made, max(customer_id) as customer_id,
       sum(case when code = 'k' then 1 else 0 end)::bigint as flg_k_disp_made,
       sum(case when code = 'm' then 1 else 0 end)::bigint as flg_m_disp_made,
       sum(case when code = 'a' then 1 else 0 end)::bigint as flg_a_disp_made,
       1::bigint as run_id
from c group by agent_id, t
"""

OUTCOMES_FACT_SQL = """
with r as (
    select outcome_date as date_outcome, trim(customer_id, ' ') as customer_id,
           case when regexp_matches(trim(outcome_code, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                then cast(trim(outcome_code, ' ') as decimal(38,10)) end as amount
    from outcomes),
d as (select distinct customer_id, date_outcome, amount from r where customer_id is not null and amount > 0)
select customer_id, date_outcome, cast(sum(amount) as decimal(38,2)) as sum_outcome_amount, 1::bigint as run_id
from d group by customer_id, date_outcome
"""

CRM_FACT_SQL = """
select trim(customer_id, ' ') as customer_id, data_date as date_data,
       max(customer_num_attrib) as num_attrib, max(customer_cat_attrib) as cat_attrib, 1::bigint as run_id
from crm where trim(customer_id, ' ') is not null
group by 1, 2
"""

DISPOSITION_CREDIT_SQL = f"""
with calls as ({CALLS_FACT_SQL}), disp as ({DISPOSITIONS_FACT_SQL}),
pairs as (
    select s.agent_id as s_agent, s.time_disposition_made as s_time, t.call_id, t.time_call_end,
           t.time_call_start,
           case when s.time_disposition_made between t.time_call_start and t.time_call_end then 1 else 0 end as p1,
           greatest(epoch(s.time_disposition_made) - epoch(t.time_call_end),
                    epoch(t.time_call_start) - epoch(s.time_disposition_made)) as p2,
           s.flg_k_disp_made, s.flg_m_disp_made, s.flg_a_disp_made,
           count(*) over (partition by s.agent_id, s.time_disposition_made) as n_candidates
    from calls t join disp s
      on s.agent_id = t.agent_id and s.customer_id = t.customer_id
     and cast(s.time_disposition_made as date) = cast(t.time_call_start as date)
     and s.time_disposition_made >= t.time_call_start - interval 120 second
     and s.time_disposition_made <= t.time_call_end + interval 120 second)
select * from pairs
qualify row_number() over (partition by s_agent, s_time
                           order by p1 desc, p2 desc, call_id desc, time_call_end desc) = 1
"""

OUTCOME_CREDIT_SQL = f"""
with calls as ({CALLS_FACT_SQL}), outc as ({OUTCOMES_FACT_SQL}),
pairs as (
    select s.customer_id as s_customer, s.date_outcome, s.sum_outcome_amount, t.call_id, t.time_call_end,
           t.time_call_start, count(*) over (partition by s.customer_id, s.date_outcome) as n_candidates
    from calls t join outc s
      on s.customer_id = t.customer_id and s.date_outcome >= cast(t.time_call_start as date))
select * from pairs
qualify row_number() over (partition by s_customer, date_outcome
                           order by cast(time_call_start as date) desc, time_call_start asc,
                                    call_id desc, time_call_end desc) = 1
"""

ENRICHED_CALLS_SQL = f"""
with calls as ({CALLS_FACT_SQL}),
dc as (select call_id, max(flg_k_disp_made) as flg_k_disp_made, max(flg_m_disp_made) as flg_m_disp_made,
              max(flg_a_disp_made) as flg_a_disp_made, min(s_time) as time_first_disposition_made,
              max(s_time) as time_last_disposition_made
       from ({DISPOSITION_CREDIT_SQL}) group by call_id),
oc as (select call_id, cast(sum(sum_outcome_amount) as decimal(38,2)) as sum_outcome_amount
       from ({OUTCOME_CREDIT_SQL}) group by call_id)
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes,
       lead(c.time_call_start) over w as time_agent_next_call,
       lag(c.time_call_start) over w as time_agent_prev_call,
       dc.flg_k_disp_made, dc.flg_m_disp_made, dc.flg_a_disp_made,
       dc.time_first_disposition_made, dc.time_last_disposition_made, oc.sum_outcome_amount,
       1::bigint as run_id
from calls c left join dc using (call_id) left join oc using (call_id)
window w as (partition by c.agent_id order by c.time_call_start, c.call_id)
"""

AGENT_DAILY_SQL = f"""
select agent_id, cast(time_call_start as date) as date_call,
       sum(flg_k_disp_made)::bigint as flg_k_disp_made, sum(flg_m_disp_made)::bigint as flg_m_disp_made,
       sum(flg_a_disp_made)::bigint as flg_a_disp_made, count(*)::bigint as cnt_calls, 1::bigint as run_id
from ({ENRICHED_CALLS_SQL}) group by 1, 2
"""

AGENT_OUTCOMES_SQL = f"""
select agent_id, cast(time_call_start as date) as date_call,
       sum(flg_k_disp_made)::bigint as flg_k_disp_made, sum(flg_m_disp_made)::bigint as flg_m_disp_made,
       sum(flg_a_disp_made)::bigint as flg_a_disp_made, count(*)::bigint as cnt_calls,
       cast(sum(sum_outcome_amount) as decimal(38,2)) as sum_outcome_amount, 1::bigint as run_id
from ({ENRICHED_CALLS_SQL}) group by 1, 2
"""

RECIPE_DIRECTORY_REPORT_SQL = f"""
select 'calls' as fact_id, count(*)::bigint as record_count, 1::bigint as max_run_id from ({CALLS_FACT_SQL})
union all select 'dispositions', count(*), 1 from ({DISPOSITIONS_FACT_SQL})
union all select 'outcomes', count(*), 1 from ({OUTCOMES_FACT_SQL})
union all select 'crm', count(*), 1 from ({CRM_FACT_SQL})
union all select 'agent_calls', count(*), 1 from ({AGENT_DAILY_SQL})
"""
