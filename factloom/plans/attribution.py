"""Attribution jobs: who gets credit for a disposition or an outcome, and lookups onto calls.

The two credit rules of the contact centre:

* a disposition goes to one call of the same agent and customer, on the call's
  start day, within 120 s of either end; a call containing it wins, then the
  larger gap, then the larger call id;
* an outcome goes to the customer's latest call day on or before it, to the
  earliest call of that day.

Stored jobs (``blend_*``, ``rollup_agent_daily_calls``) write facts through the
packaged recipes; audit and lookup jobs compute on unstored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.fact import Fact
from factloom.operators.asof import as_of_rule, latest_targets
from factloom.operators.blend_join import blend_join, candidate_pairs, rank_struct
from factloom.plans import contact_centre as cc
from factloom.plans.recipes import load_packaged

DISPOSITION_MATCH = load_packaged(cc.RECIPES, cc.BLEND_DISPOSITIONS)["ingredients"]
OUTCOME_MATCH = load_packaged(cc.RECIPES, cc.BLEND_OUTCOMES)["ingredients"]


# -- stored blends ---------------------------------------------------------------
def blend_agent_prev_next_call(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calls with the start of the same agent's previous and next call, recomputed over the whole fact."""
    ctx = cc.context(spark, raw_dir)
    cc.step(ctx, cc.CALLS)
    out = cc.step(ctx, cc.NEIGHBOURS)
    return cc.select(out, cc.CALL_COLUMNS + ["time_agent_next_call", "time_agent_prev_call"])


DISPOSITION_BLEND_COLUMNS = ["flg_k_disp_made", "flg_m_disp_made", "flg_a_disp_made",
                             "time_first_disposition_made", "time_last_disposition_made"]


def blend_dispositions_into_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calls with the flags and first/last time of the dispositions credited to them."""
    ctx = cc.context(spark, raw_dir)
    cc.step(ctx, cc.CALLS)
    cc.step(ctx, cc.DISPOSITIONS)
    return cc.select(cc.step(ctx, cc.BLEND_DISPOSITIONS), cc.CALL_COLUMNS + DISPOSITION_BLEND_COLUMNS)


def blend_outcomes_into_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calls with the summed amount of the outcomes credited to them."""
    ctx = cc.context(spark, raw_dir)
    cc.step(ctx, cc.CALLS)
    cc.step(ctx, cc.OUTCOMES)
    return cc.select(cc.step(ctx, cc.BLEND_OUTCOMES), cc.CALL_COLUMNS + ["sum_outcome_amount"])


def rollup_agent_daily_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Disposition-enriched calls rolled up to agent and call day, written as the agent_calls fact."""
    ctx = cc.context(spark, raw_dir)
    for file in (cc.CALLS, cc.DISPOSITIONS, cc.BLEND_DISPOSITIONS):
        cc.step(ctx, file)
    return cc.select(cc.step(ctx, cc.ROLLUP_AGENT), cc.AGENT_CALLS_COLUMNS)


# -- audits of the credit rules -----------------------------------------------------
def _assignment(target: Fact, source: Fact, match: dict, extra: dict[str, str]) -> DataFrame:
    """Per source: chosen target key, candidate count and chosen-pair expressions.

    ``extra`` maps output names to expressions over the pair (``s.``/``t.``).
    """
    pairs, t_keys, s_keys, scores, values = candidate_pairs(
        target, source, match["conjunctions"], match["match_preferences"],
        [{"expression": e, "alias": a} for a, e in extra.items()])
    won = F.max_by(F.struct(*t_keys, *values), rank_struct(scores, t_keys)).alias("_win")
    per_source = pairs.groupBy(*s_keys).agg(won, F.count(F.lit(1)).alias("n_candidates"))
    return per_source.select(*[F.col(k).alias(k[3:]) for k in s_keys],
                             *[F.col(f"_win.{k}").alias(k[3:]) for k in t_keys],
                             *[F.col(f"_win.{v}").alias(v) for v in values], "n_candidates")


def disposition_call_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every disposition with the call it is credited to, the competing calls and containment."""
    calls, disp = cc.calls_rows(spark, raw_dir), cc.dispositions_rows(spark, raw_dir)
    contained = ("case when s.time_disposition_made between t.time_call_start and t.time_call_end "
                 "then 1 else 0 end")
    a = _assignment(calls, disp, DISPOSITION_MATCH, {"contained": contained})
    a = a.select("agent_id", "time_disposition_made", "call_id", "n_candidates",
                 F.col("contained").cast("int").alias("contained"))
    return (disp.df.drop("run_id").join(a, ["agent_id", "time_disposition_made"], "left")
            .select(*cc.DISPOSITION_COLUMNS, "call_id",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), "contained"))


def outcome_call_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every outcome with the call credited with it, the days from that call to it, and how many calls competed.

    Calls and outcomes of a customer form one sequence, along which the best call so far is carried
    to each outcome, and the calls up to it are counted.
    """
    calls, outc = cc.calls_rows(spark, raw_dir), cc.outcomes_rows(spark, raw_dir)
    rule = as_of_rule(OUTCOME_MATCH["conjunctions"], OUTCOME_MATCH["match_preferences"])
    won, _, _, _ = latest_targets(calls, outc, rule)
    a = won.select(F.col("_s_customer_id").alias("customer_id"), F.col("_s_date_outcome").alias("date_outcome"),
                   F.col("_t_call_id").alias("call_id"), F.col("_targets").alias("n_candidates"),
                   F.datediff("_s_date_outcome", "_since").alias("days_after_call"))
    return (outc.df.join(a, ["customer_id", "date_outcome"], "left")
            .select(*cc.OUTCOME_COLUMNS, "run_id", "call_id",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
                    "days_after_call"))


def unmatched_dispositions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dispositions no call can take under the disposition credit rule."""
    calls, disp = cc.calls_rows(spark, raw_dir), cc.dispositions_rows(spark, raw_dir)
    pairs, _, s_keys, _, _ = candidate_pairs(calls, disp, DISPOSITION_MATCH["conjunctions"])
    matched = pairs.select(*[F.col(k).alias(k[3:]) for k in s_keys]).distinct()
    return disp.df.join(matched, list(disp.key), "left_anti").select(*cc.DISPOSITION_COLUMNS, "run_id")


def unattributed_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcomes of customers with no call on or before the outcome day.

    Only the customer's first call day matters, so calls are reduced to one row
    per customer before the join.
    """
    calls, outc = cc.calls_rows(spark, raw_dir), cc.outcomes_rows(spark, raw_dir)
    first = calls.df.groupBy("customer_id").agg(F.min(F.to_date("time_call_start")).alias("_first_day"))
    o = outc.df.alias("o")
    credited = o.join(first.alias("f"), (F.col("o.customer_id") == F.col("f.customer_id"))
                      & (F.col("f._first_day") <= F.col("o.date_outcome")), "left_anti")
    return credited.select(*cc.OUTCOME_COLUMNS, "run_id")


# -- other attribution rules --------------------------------------------------------
def _onto_calls(calls: Fact, patch: DataFrame, cols: list[str]) -> DataFrame:
    return cc.with_patch(calls, patch, cols).df.select(*cc.CALL_COLUMNS, *cols, "run_id")


def calls_any_disposition_code(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every tracked code entered for a call's customer by its agent within 120 s marks the call."""
    calls, disp = cc.calls_rows(spark, raw_dir), cc.dispositions_rows(spark, raw_dir)
    patch, cols = blend_join(
        calls, disp, DISPOSITION_MATCH["conjunctions"], (),
        ["s.flg_k_disp_made", "s.flg_m_disp_made", "s.flg_a_disp_made", "s.time_disposition_made"],
        "all", "collapse_any")
    return _onto_calls(calls, patch, cols)


def calls_single_best_disposition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each disposition to its best call, then each call takes its single best-scoring disposition."""
    calls, disp = cc.calls_rows(spark, raw_dir), cc.dispositions_rows(spark, raw_dir)
    m = DISPOSITION_MATCH
    patch, cols = blend_join(
        calls, disp, m["conjunctions"], m["match_preferences"],
        ["s.flg_k_disp_made", "s.flg_m_disp_made", "s.flg_a_disp_made", "s.time_disposition_made"],
        "best", "best")
    return _onto_calls(calls, patch, cols)


def outcomes_to_all_recent_calls(spark: SparkSession, raw_dir: str, days: int = 7) -> DataFrame:
    """Credit every outcome to each call of the customer in the ``days`` days up to it.

    Each outcome is spread over the call days it can reach and summed per
    (customer, call day) before joining the calls, so no call-outcome pair is
    ever materialised and a customer with many calls costs no more than one row
    per call day.
    """
    calls, outc = cc.calls_rows(spark, raw_dir), cc.outcomes_rows(spark, raw_dir)
    spread = outc.df.select("customer_id", "sum_outcome_amount",
                            F.explode(F.sequence(F.date_sub("date_outcome", days), F.col("date_outcome")))
                            .alias("call_day"))
    per_day = spread.groupBy("customer_id", "call_day").agg(
        F.sum("sum_outcome_amount").cast("decimal(38,2)").alias("recent_outcome_sum"),
        F.count(F.lit(1)).alias("recent_outcome_days"))
    c = calls.df.withColumn("call_day", F.to_date("time_call_start"))
    return (c.join(per_day, ["customer_id", "call_day"], "left")
            .select(*cc.CALL_COLUMNS, "recent_outcome_sum", "recent_outcome_days", "run_id"))


def crm_validity(crm: Fact) -> DataFrame:
    """Snapshots as validity intervals [date_data, next snapshot date) per customer.

    A customer has at most one snapshot per date, so each window partition is
    bounded by the number of snapshot dates, however many calls the customer makes.
    """
    w = Window.partitionBy("customer_id").orderBy("date_data")
    return crm.df.select("customer_id", "date_data", "cat_attrib", "num_attrib",
                         F.lead("date_data").over(w).alias("_valid_to"))


def crm_asof_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each call with the customer's latest snapshot dated on or before the call day."""
    calls, crm = cc.calls_rows(spark, raw_dir), cc.crm_rows(spark, raw_dir)
    v = crm_validity(crm).alias("v")
    c = calls.df.withColumn("_day", F.to_date("time_call_start")).alias("c")
    on = ((F.col("c.customer_id") == F.col("v.customer_id")) & (F.col("v.date_data") <= F.col("c._day"))
          & (F.col("v._valid_to").isNull() | (F.col("c._day") < F.col("v._valid_to"))))
    return c.join(v, on, "left").select(
        *[F.col(f"c.{k}") for k in cc.CALL_COLUMNS], F.col("v.date_data").alias("crm_date"),
        F.col("v.cat_attrib"), F.col("v.num_attrib"), F.col("c.run_id"))


def calls_with_month_crm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-to-one lookup of the snapshot of the call's month; fails if a call finds two."""
    calls, crm = cc.calls_rows(spark, raw_dir), cc.crm_rows(spark, raw_dir)
    patch, cols = blend_join(
        calls, crm, ["s.customer_id = t.customer_id",
                     "s.date_data = trunc(to_date(t.time_call_start), 'MM')"],
        (), ["s.cat_attrib", "s.num_attrib"], "all", "one_to_one")
    return _onto_calls(calls, patch, cols)


# Expected-result SQL (DuckDB) for the jobs above.
DISPOSITION_CALL_ASSIGNMENT_SQL = f"""
with d as ({cc.DISPOSITIONS_FACT_SQL}), a as ({cc.DISPOSITION_CREDIT_SQL})
select d.agent_id, d.time_disposition_made, d.customer_id, d.flg_k_disp_made, d.flg_m_disp_made,
       d.flg_a_disp_made, a.call_id, coalesce(a.n_candidates, 0)::bigint as n_candidates,
       a.p1::int as contained
from d left join a on a.s_agent = d.agent_id and a.s_time = d.time_disposition_made
"""

OUTCOME_CALL_ASSIGNMENT_SQL = f"""
with o as ({cc.OUTCOMES_FACT_SQL}), a as ({cc.OUTCOME_CREDIT_SQL})
select o.customer_id, o.date_outcome, o.sum_outcome_amount, o.run_id, a.call_id,
       coalesce(a.n_candidates, 0)::bigint as n_candidates,
       (o.date_outcome - cast(a.time_call_start as date))::int as days_after_call
from o left join a on a.s_customer = o.customer_id and a.date_outcome = o.date_outcome
"""

BLEND_DISPOSITIONS_SQL = f"""
select call_id, time_call_start, time_call_end, num_duration_seconds, customer_id, agent_id,
       num_duration_minutes, flg_k_disp_made, flg_m_disp_made, flg_a_disp_made,
       time_first_disposition_made, time_last_disposition_made, run_id
from ({cc.ENRICHED_CALLS_SQL})
"""

BLEND_OUTCOMES_SQL = f"""
select call_id, time_call_start, time_call_end, num_duration_seconds, customer_id, agent_id,
       num_duration_minutes, sum_outcome_amount, run_id
from ({cc.ENRICHED_CALLS_SQL})
"""

BLEND_NEIGHBOURS_SQL = f"""
select call_id, time_call_start, time_call_end, num_duration_seconds, customer_id, agent_id,
       num_duration_minutes, time_agent_next_call, time_agent_prev_call, run_id
from ({cc.ENRICHED_CALLS_SQL})
"""

UNMATCHED_DISPOSITIONS_SQL = f"""
with d as ({cc.DISPOSITIONS_FACT_SQL}), a as ({cc.DISPOSITION_CREDIT_SQL})
select d.* from d anti join a on a.s_agent = d.agent_id and a.s_time = d.time_disposition_made
"""

UNATTRIBUTED_OUTCOMES_SQL = f"""
with o as ({cc.OUTCOMES_FACT_SQL}), a as ({cc.OUTCOME_CREDIT_SQL})
select o.* from o anti join a on a.s_customer = o.customer_id and a.date_outcome = o.date_outcome
"""

_DISP_PAIRS_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}), disp as ({cc.DISPOSITIONS_FACT_SQL})
select t.call_id, s.*,
       case when s.time_disposition_made between t.time_call_start and t.time_call_end then 1 else 0 end as p1,
       greatest(epoch(s.time_disposition_made) - epoch(t.time_call_end),
                epoch(t.time_call_start) - epoch(s.time_disposition_made)) as p2,
       count(*) over (partition by s.agent_id, s.time_disposition_made) as n
from calls t join disp s
  on s.agent_id = t.agent_id and s.customer_id = t.customer_id
 and cast(s.time_disposition_made as date) = cast(t.time_call_start as date)
 and s.time_disposition_made >= t.time_call_start - interval 120 second
 and s.time_disposition_made <= t.time_call_end + interval 120 second
"""

CALLS_ANY_DISPOSITION_CODE_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}),
p as (select call_id, max(flg_k_disp_made) as flg_k_disp_made, max(flg_m_disp_made) as flg_m_disp_made,
             max(flg_a_disp_made) as flg_a_disp_made, max(time_disposition_made) as time_disposition_made
      from ({_DISP_PAIRS_SQL}) group by call_id)
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes, p.flg_k_disp_made, p.flg_m_disp_made, p.flg_a_disp_made,
       p.time_disposition_made, c.run_id
from calls c left join p using (call_id)
"""

CALLS_SINGLE_BEST_DISPOSITION_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}),
pairs as ({_DISP_PAIRS_SQL}),
carried as (
    select agent_id, time_disposition_made, flg_k_disp_made, flg_m_disp_made, flg_a_disp_made,
           max(p1) over s as cp1, max(p2) over s as cp2, call_id,
           row_number() over (partition by agent_id, time_disposition_made
                              order by p1 desc, p2 desc, call_id desc) as pick
    from pairs window s as (partition by agent_id, time_disposition_made)),
won as (select * from carried where pick = 1),
top as (select * from won qualify row_number() over (partition by call_id
                                   order by cp1 desc, cp2 desc, time_disposition_made desc) = 1)
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes, top.flg_k_disp_made, top.flg_m_disp_made, top.flg_a_disp_made,
       top.time_disposition_made, c.run_id
from calls c left join top using (call_id)
"""

OUTCOMES_TO_ALL_RECENT_CALLS_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}), o as ({cc.OUTCOMES_FACT_SQL}),
p as (select t.call_id, cast(sum(s.sum_outcome_amount) as decimal(38,2)) as recent_outcome_sum,
             count(*)::bigint as recent_outcome_days
      from calls t join o s on s.customer_id = t.customer_id
       and cast(t.time_call_start as date) between s.date_outcome - 7 and s.date_outcome
      group by t.call_id)
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes, p.recent_outcome_sum, p.recent_outcome_days, c.run_id
from calls c left join p using (call_id)
"""

CRM_ASOF_CALLS_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}), crm as ({cc.CRM_FACT_SQL}),
m as (select t.call_id, s.date_data, s.cat_attrib, s.num_attrib from calls t join crm s
        on s.customer_id = t.customer_id and s.date_data <= cast(t.time_call_start as date)
      qualify row_number() over (partition by t.call_id order by s.date_data desc) = 1)
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes, m.date_data as crm_date, m.cat_attrib, m.num_attrib, c.run_id
from calls c left join m using (call_id)
"""

CALLS_WITH_MONTH_CRM_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}), crm as ({cc.CRM_FACT_SQL})
select c.call_id, c.time_call_start, c.time_call_end, c.num_duration_seconds, c.customer_id, c.agent_id,
       c.num_duration_minutes, s.cat_attrib, s.num_attrib, c.run_id
from calls c left join crm s on s.customer_id = c.customer_id
 and s.date_data = date_trunc('month', cast(c.time_call_start as date))
"""
