"""What was known about a caller when a call began, beside what the call later earned.

This is the table behind agent-caller pairing: every column but the credited amount could have
been computed at the moment of the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.operators.asof import as_known
from factloom.plans import attribution as at
from factloom.plans import contact_centre as cc
from factloom.plans import crm_analytics as cr


def product_spells(holdings: DataFrame) -> DataFrame:
    """Unbroken times in which a customer held a product: overlapping holdings of it count once.

    Returns customer_id, product_id, held_from and held_until (the first day without it). Holdings
    that end before they start are left out.
    """
    order = Window.partitionBy("customer_id", "product_id").orderBy("date_subscribed", "date_expire")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("date_subscribed") > F.max("date_expire").over(before), F.lit(True)).cast("int")
    spells = holdings.where("date_subscribed < date_expire").withColumn("_starts", starts).withColumn("_spell", F.sum("_starts").over(order))
    return spells.groupBy("customer_id", "product_id", "_spell").agg(
        F.min("date_subscribed").alias("held_from"), F.max("date_expire").alias("held_until")).drop("_spell")


def pairing_call_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every call: the caller's latest snapshot, products, earlier calls and outcomes, and the amount credited to the call.

    Snapshots, product starts and ends, outcomes and earlier calls are events in one sequence for
    each customer, and their running totals are read off where a call begins. A call becomes an
    earlier one right after it begins, an outcome on the day after its own.
    """
    ctx = cc.context(spark, raw_dir)
    stored, outcomes = cc.step(ctx, cc.CALLS), cc.step(ctx, cc.OUTCOMES)
    calls = stored.df.select("call_id", "customer_id", "agent_id", "time_call_start", "time_call_end")
    spells = product_spells(cr.holdings_rows(spark, raw_dir).df)
    started, right_after = F.col("time_call_start"), F.expr("time_call_start + interval 1 microsecond")
    events = [
        cc.crm_rows(spark, raw_dir).df.select("customer_id", F.col("date_data").cast("timestamp").alias("at"),
                                              F.struct("date_data", "cat_attrib", "num_attrib").alias("_snapshot")),
        outcomes.df.select("customer_id", F.date_add("date_outcome", 1).cast("timestamp").alias("at"), F.col("sum_outcome_amount").alias("prior_outcome_amount")),
        spells.select("customer_id", F.explode(F.array(
            F.struct(F.col("held_from").cast("timestamp").alias("at"), F.lit(1).alias("n_active_products")),
            F.struct(F.col("held_until").cast("timestamp").alias("at"), F.lit(-1).alias("n_active_products")))).alias("_e")).select("customer_id", "_e.*"),
        calls.select("customer_id", right_after.alias("at"), F.lit(1).alias("n_prior_calls")),
    ]
    known = as_known(calls, started, events, ["customer_id"],
                     {"_snapshot": "max", "prior_outcome_amount": "sum", "n_active_products": "sum", "n_prior_calls": "sum"})
    same_agent = calls.select("customer_id", "agent_id", right_after.alias("at"), F.lit(1).alias("n_prior_calls_same_agent"))
    known = as_known(known, started, [same_agent], ["customer_id", "agent_id"], {"n_prior_calls_same_agent": "sum"})
    credit, _ = cc.blend_patch(cc.BLEND_OUTCOMES, stored, outcomes)
    return known.join(credit, list(stored.key), "left").select(
        "call_id", "customer_id", "agent_id", "time_call_start", "_snapshot.cat_attrib", "_snapshot.num_attrib",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_active_products", "n_prior_calls", "n_prior_calls_same_agent")],
        F.col("prior_outcome_amount").cast("decimal(38,2)").alias("prior_outcome_amount"), F.col("sum_outcome_amount").alias("credited_amount"))


# Expected-result SQL (DuckDB).
PAIRING_CALL_CONTEXT_SQL = f"""
with calls as ({cc.CALLS_FACT_SQL}), outc as ({cc.OUTCOMES_FACT_SQL}),
prior as (select c.call_id, sum(o.sum_outcome_amount) as amount
          from calls c join outc o on o.customer_id = c.customer_id and o.date_outcome < cast(c.time_call_start as date)
          group by 1)
select c.call_id, c.customer_id, c.agent_id, c.time_call_start, s.cat_attrib, s.num_attrib, p.n_active_products,
       count(*) over (partition by c.customer_id order by c.time_call_start
                      range between unbounded preceding and interval 1 microsecond preceding) as n_prior_calls,
       count(*) over (partition by c.customer_id, c.agent_id order by c.time_call_start
                      range between unbounded preceding and interval 1 microsecond preceding) as n_prior_calls_same_agent,
       cast(coalesce(prior.amount, 0) as decimal(38,2)) as prior_outcome_amount, b.sum_outcome_amount as credited_amount
from calls c join ({at.CRM_ASOF_CALLS_SQL}) s using (call_id) join ({cr.ACTIVE_PRODUCTS_AT_CALL_SQL}) p using (call_id)
join ({at.BLEND_OUTCOMES_SQL}) b using (call_id) left join prior using (call_id)
"""
