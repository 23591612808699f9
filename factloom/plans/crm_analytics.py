"""Customer snapshots and product holdings: preferred and latest snapshots, quarterly
coarsening, tier flags, tier runs and migrations, holdings and their use around calls.

A customer has at most one snapshot per date in the crm fact, so windows
partitioned by customer over snapshots are bounded by the number of snapshot
dates. Joins of calls with holdings first reduce calls to distinct
(customer, day) pairs.
"""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.operators.coarsen import coarsen
from factloom.operators.dedupe import dedup_preferred
from factloom.operators.asof import as_known
from factloom.plans import contact_centre as cc
from factloom.plans.recipes import RunContext, collect_rows, load_packaged, run_recipe
from factloom.session import fresh_folder
from factloom.sources.raw import RawTables, read_raw
from factloom.sources.store import FactStore

TIERS = ["bronze", "silver", "gold", "premium"]
HOLDINGS = ("holdings", "collect_holdings.json")


def crm_dedupe_preferred(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot fact keeping, per customer and date, the whole row with the highest value (NULL highest)."""
    recipe = copy.deepcopy(load_packaged(cc.RECIPES, cc.CRM))
    recipe["ingredients"]["deduplication"]["preference"] = "num_attrib desc, cat_attrib desc"
    fact = collect_rows(recipe, RawTables(spark, raw_dir))
    return fact.df.select(*cc.CRM_COLUMNS, "run_id")


def latest_crm_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    crm = cc.crm_rows(spark, raw_dir).df.select(*cc.CRM_COLUMNS)
    return dedup_preferred(crm, "customer_id", "date_data desc")


def latest_crm_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's most recent snapshot row, as it is."""
    return latest_crm_rows(spark, raw_dir).select(*cc.CRM_COLUMNS)


def crm_quarterly_max(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshots coarsened to customer by calendar quarter, maximum of each attribute."""
    crm = cc.crm_rows(spark, raw_dir).df
    quarters = crm.select("customer_id", F.trunc("date_data", "quarter").alias("quarter_start"), "num_attrib", "cat_attrib")
    out = coarsen(quarters, "customer_id, quarter_start", "arbitrary")
    return out.select("*", F.lit(1).cast("bigint").alias("run_id"))


def crm_category_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer and quarter, a 0/1 flag per tier held in any snapshot (exact match)."""
    crm = cc.crm_rows(spark, raw_dir).df
    out = coarsen(crm, "customer_id",
                  [{"apply": "unpivot", "cat_column": "cat_attrib", "val_list": TIERS, "alias_prefix": "tier_"}],
                  date_expression="trunc(date_data, 'quarter')", date_alias="quarter_start")
    return out.select("*", F.lit(1).cast("bigint").alias("run_id"))


def crm_category_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tier validity intervals: one row per unbroken run of the same tier (NULL equals NULL)."""
    crm = cc.crm_rows(spark, raw_dir).df
    w = Window.partitionBy("customer_id").orderBy("date_data")
    change = F.when(F.lag("date_data").over(w).isNull()
                    | ~F.lag("cat_attrib").over(w).eqNullSafe(F.col("cat_attrib")), 1).otherwise(0)
    runs = crm.withColumn("_new", change).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_run = runs.groupBy("customer_id", "_run").agg(
        F.min("date_data").alias("valid_from"), F.max_by("cat_attrib", "date_data").alias("cat_attrib"), F.count(F.lit(1)).alias("n_snapshots"))
    wr = Window.partitionBy("customer_id").orderBy("valid_from")
    return per_run.select("customer_id", "valid_from", "cat_attrib",
                          F.lead("valid_from").over(wr).alias("valid_to"), "n_snapshots")


def tier_migration_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers moving between tiers from one snapshot to their next, per month of the earlier one."""
    crm = cc.crm_rows(spark, raw_dir).df
    w = Window.partitionBy("customer_id").orderBy("date_data")
    pairs = crm.select(F.col("date_data").alias("from_month"), F.col("cat_attrib").alias("from_tier"),
                       F.lead("cat_attrib").over(w).alias("to_tier"),
                       F.lead("date_data").over(w).alias("_next"))
    return (pairs.where(F.col("_next").isNotNull()).groupBy("from_month", "from_tier", "to_tier")
            .agg(F.count(F.lit(1)).alias("n_customers")))


def holdings_rows(spark: SparkSession, raw_dir: str):
    return collect_rows(load_packaged(*HOLDINGS), RawTables(spark, raw_dir))


HOLDING_COLUMNS = ["customer_id", "product_id", "date_subscribed", "date_expire", "n_records"]


def product_holdings_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Holdings fact keyed by customer, product, start and end of validity; written to a fresh store."""
    store = FactStore(spark, fresh_folder(spark, "holdings"), month_partitioned=("holdings",))
    ctx = RunContext(store, RawTables(spark, raw_dir))
    fact = run_recipe(load_packaged(*HOLDINGS), ctx)
    return fact.df.select(*HOLDING_COLUMNS, "run_id")


def product_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Holdings and holders of each product by the months in which holdings start and end, written as a fact."""
    store = FactStore(spark, fresh_folder(spark, "cohorts"), month_partitioned=("holdings", "cohorts"))
    ctx = RunContext(store, RawTables(spark, raw_dir))
    run_recipe(load_packaged(*HOLDINGS), ctx)
    return run_recipe(load_packaged(HOLDINGS[0], "rollup_cohorts.json"), ctx).df


def customer_monthly_tier_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every month of every customer since their first snapshot, with the last known tier and value.

    Tier and value are carried forward separately, each from the latest snapshot that has one.
    """
    crm = cc.crm_rows(spark, raw_dir).df
    last = crm.agg(F.max(F.trunc("date_data", "month"))).first()[0]
    first = crm.groupBy("customer_id").agg(F.min(F.trunc("date_data", "month")).alias("_first"))
    months = first.select("customer_id", F.explode(F.sequence("_first", F.lit(last), F.expr("interval 1 month"))).alias("month_start"))
    event = lambda column: F.when(F.col(column).isNotNull(), F.struct("date_data", column)).alias(f"_{column}")
    snapshots = crm.select("customer_id", F.col("date_data").alias("at"), event("cat_attrib"), event("num_attrib"), F.col("date_data").alias("_latest"))
    known = as_known(months, F.last_day("month_start"), [snapshots], ["customer_id"], {"_cat_attrib": "max", "_num_attrib": "max", "_latest": "max"})
    return known.select("customer_id", "month_start", F.coalesce("_cat_attrib.cat_attrib", F.lit("unknown")).alias("cat_attrib"), "_num_attrib.num_attrib",
                        F.months_between("month_start", F.trunc("_latest", "month")).cast("int").alias("months_since_snapshot"))


def active_products_at_call(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct products each caller held on the day of the call."""
    calls = cc.calls_rows(spark, raw_dir).df.withColumn("_day", F.to_date("time_call_start"))
    days = calls.select("customer_id", "_day").distinct().alias("d")
    h = holdings_rows(spark, raw_dir).df.alias("h")
    on = ((F.col("d.customer_id") == F.col("h.customer_id")) & (F.col("h.date_subscribed") <= F.col("d._day"))
          & (F.col("d._day") < F.col("h.date_expire")))
    held = (days.join(h, on).groupBy(F.col("d.customer_id").alias("customer_id"), F.col("d._day").alias("_day"))
            .agg(F.countDistinct("h.product_id").alias("n_active_products")))
    return (calls.join(held, ["customer_id", "_day"], "left")
            .select("call_id", "customer_id", "time_call_start",
                    F.coalesce("n_active_products", F.lit(0)).cast("bigint").alias("n_active_products")))


def churn_after_call(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    """Per agent and month: calls, and calls followed within 30 days by the caller ending a product.

    Each product end is spread over the call days it follows (the 30 days before
    it), so the flag is an equi-join on (customer, day) with no pair comparison.
    """
    calls = cc.calls_rows(spark, raw_dir).df.withColumn("_day", F.to_date("time_call_start"))
    po = read_raw(spark, raw_dir, "product_ownership")
    ends = po.select(F.trim("customer_id").alias("customer_id"), "deactivation_date").where(
        F.col("customer_id").isNotNull() & F.col("deactivation_date").isNotNull()).distinct()
    followed = ends.select("customer_id", F.explode(F.sequence(F.date_sub("deactivation_date", days),
                                                               F.date_sub("deactivation_date", 1))).alias("_day")
                           ).distinct().withColumn("_churn", F.lit(1))
    j = calls.join(followed, ["customer_id", "_day"], "left")
    return j.groupBy("agent_id", F.trunc("_day", "MM").alias("month_start")).agg(
        F.count(F.lit(1)).alias("cnt_calls"),
        F.count("_churn").alias("cnt_followed_by_churn"))


def active_holdings_by_month(holdings: DataFrame, first_month, last_month) -> DataFrame:
    """Active holdings and holders per product at each month start from ``first_month`` to ``last_month``.

    The bounds are dates, date strings or scalar Columns. Each holding is spread
    over the month starts it covers (at most the number of months asked for),
    then counted per (month, product).
    """
    def as_date(v):
        return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))
    lo, hi = as_date(first_month), as_date(last_month)
    m0 = F.when(F.dayofmonth("date_subscribed") == 1, F.col("date_subscribed")).otherwise(
        F.add_months(F.trunc("date_subscribed", "MM"), 1))
    start = F.greatest(m0, lo)
    months = F.when(start <= hi, F.sequence(start, hi, F.expr("interval 1 month")))
    active = (holdings.select("customer_id", "product_id", "date_expire", F.explode(months).alias("month_start"))
              .where(F.col("month_start") < F.col("date_expire")))
    return active.groupBy("month_start", "product_id").agg(
        F.count(F.lit(1)).alias("n_holdings"), F.countDistinct("customer_id").alias("n_customers"))


def monthly_active_holdings(spark: SparkSession, raw_dir: str, first: str = "2025-01-01",
                            last: str = "2025-07-01") -> DataFrame:
    """Active holdings per product at the start of each month from ``first`` to ``last``."""
    return active_holdings_by_month(holdings_rows(spark, raw_dir).df, F.to_date(F.lit(first)), F.to_date(F.lit(last)))


# Expected-result SQL (DuckDB) for the jobs above.
_CRM = f"({cc.CRM_FACT_SQL})"

CRM_DEDUPE_PREFERRED_SQL = """
select trim(customer_id, ' ') as customer_id, data_date as date_data, customer_num_attrib as num_attrib,
       customer_cat_attrib as cat_attrib, 1::bigint as run_id
from crm where trim(customer_id, ' ') is not null
qualify row_number() over (partition by trim(customer_id, ' '), data_date
                           order by customer_num_attrib desc nulls first,
                                    customer_cat_attrib desc nulls first) = 1
"""

LATEST_CRM_PER_CUSTOMER_SQL = f"""
select customer_id, date_data, num_attrib, cat_attrib from {_CRM}
qualify row_number() over (partition by customer_id order by date_data desc) = 1
"""

CRM_QUARTERLY_MAX_SQL = f"""
select customer_id, date_trunc('quarter', date_data)::date as quarter_start, max(num_attrib) as num_attrib,
       max(cat_attrib) as cat_attrib, 1::bigint as run_id
from {_CRM} group by 1, 2
"""

CRM_CATEGORY_FLAGS_SQL = f"""
select customer_id, date_trunc('quarter', date_data)::date as quarter_start,
       max(case when cat_attrib = 'bronze' then 1 else 0 end)::int as tier_bronze,
       max(case when cat_attrib = 'silver' then 1 else 0 end)::int as tier_silver,
       max(case when cat_attrib = 'gold' then 1 else 0 end)::int as tier_gold,
       max(case when cat_attrib = 'premium' then 1 else 0 end)::int as tier_premium,
       1::bigint as run_id
from {_CRM} group by 1, 2
"""

CRM_CATEGORY_HISTORY_SQL = f"""
with s as (select *, case when lag(date_data) over w is null
                            or lag(cat_attrib) over w is distinct from cat_attrib then 1 else 0 end as nw
           from {_CRM} window w as (partition by customer_id order by date_data)),
r as (select *, sum(nw) over (partition by customer_id order by date_data) as run from s),
g as (select customer_id, run, min(date_data) as valid_from, arg_max(cat_attrib, date_data) as cat_attrib,
             count(*) as n_snapshots from r group by 1, 2)
select customer_id, valid_from, cat_attrib,
       lead(valid_from) over (partition by customer_id order by valid_from) as valid_to, n_snapshots
from g
"""

TIER_MIGRATION_MATRIX_SQL = f"""
with p as (select date_data as from_month, cat_attrib as from_tier,
                  lead(cat_attrib) over w as to_tier, lead(date_data) over w as nxt
           from {_CRM} window w as (partition by customer_id order by date_data))
select from_month, from_tier, to_tier, count(*) as n_customers from p where nxt is not null group by 1, 2, 3
"""

HOLDINGS_FACT_SQL = """
select trim(customer_id, ' ') as customer_id, product_id, subscription_date as date_subscribed,
       coalesce(deactivation_date, date '2100-01-01') as date_expire, count(*) as n_records, 1::bigint as run_id
from product_ownership
where trim(customer_id, ' ') is not null and subscription_date is not null
group by 1, 2, 3, 4
"""

ACTIVE_PRODUCTS_AT_CALL_SQL = f"""
with c as (select * from ({cc.CALLS_FACT_SQL})), h as ({HOLDINGS_FACT_SQL}),
n as (select c.call_id, count(distinct h.product_id) as n from c join h on h.customer_id = c.customer_id
        and h.date_subscribed <= cast(c.time_call_start as date)
        and cast(c.time_call_start as date) < h.date_expire group by 1)
select c.call_id, c.customer_id, c.time_call_start, coalesce(n.n, 0)::bigint as n_active_products
from c left join n using (call_id)
"""

CHURN_AFTER_CALL_SQL = f"""
with c as (select *, cast(time_call_start as date) as d from ({cc.CALLS_FACT_SQL})),
e as (select distinct trim(customer_id, ' ') as customer_id, deactivation_date from product_ownership
      where trim(customer_id, ' ') is not null and deactivation_date is not null),
f as (select distinct c.call_id from c join e on e.customer_id = c.customer_id
        and e.deactivation_date > c.d and e.deactivation_date <= c.d + 30)
select c.agent_id, date_trunc('month', c.d)::date as month_start, count(*) as cnt_calls,
       count(f.call_id) as cnt_followed_by_churn
from c left join f using (call_id) group by 1, 2
"""

MONTHLY_ACTIVE_HOLDINGS_SQL = f"""
with h as ({HOLDINGS_FACT_SQL}),
m as (select unnest(generate_series(date '2025-01-01', date '2025-07-01', interval 1 month))::date as month_start)
select m.month_start, h.product_id, count(*) as n_holdings, count(distinct h.customer_id) as n_customers
from m join h on h.date_subscribed <= m.month_start and m.month_start < h.date_expire
group by 1, 2
"""

PRODUCT_RETENTION_COHORTS_SQL = f"""
select product_id, cast(date_trunc('month', date_subscribed) as date) as month_subscribed,
       cast(date_trunc('month', date_expire) as date) as month_expired, count(*) as n_holdings,
       count(distinct customer_id) as n_customers, 1::bigint as run_id
from ({HOLDINGS_FACT_SQL}) group by 1, 2, 3
"""

CUSTOMER_MONTHLY_TIER_PANEL_SQL = f"""
with s as (select *, cast(date_trunc('month', date_data) as date) as m from ({cc.CRM_FACT_SQL})),
p as (select customer_id, cast(unnest(generate_series(min(m), (select max(m) from s), interval 1 month)) as date) as month_start from s group by 1)
select p.customer_id, p.month_start, coalesce(max_by(cat_attrib, date_data) filter (where cat_attrib is not null), 'unknown') as cat_attrib,
       max_by(num_attrib, date_data) filter (where num_attrib is not null) as num_attrib,
       date_diff('month', max(m), p.month_start)::int as months_since_snapshot
from p join s on s.customer_id = p.customer_id and s.m <= p.month_start group by 1, 2
"""
