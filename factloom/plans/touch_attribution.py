"""Last-touch revenue: each purchase is credited to the user's latest click or view in the day before it.

Four packaged recipes, run in file-name order under one run id: collect the
touches and the purchases from the event stream, blend each purchase onto its
latest preceding touch (within one day), and roll the touches up to user by
touch day with touch counts, credited purchases and revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.contact_centre import new_store
from factloom.plans.recipe_graph import run_directory
from factloom.plans.recipes import RunContext, packaged
from factloom.sources.raw import RawTables

RECIPES = "touch_attribution"


def last_touch_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase revenue earned by each user's daily browsing, by last-touch attribution.

    Of the records of one event the latest counts, as a whole; events without an id, a user or a
    time are left out.
    """
    ctx = RunContext(new_store(spark, "touches"), RawTables(spark, raw_dir), 1)
    run_directory(spark, packaged(RECIPES), ctx)
    return ctx.store.read("user_touch_days").df


LAST_TOUCH_REVENUE_SQL = """
with t as (select event_id, ts, user_id from events
           where event_type in ('click', 'view') and user_id is not null and ts is not null and event_id is not null
           qualify row_number() over (partition by event_id order by ts desc, user_id desc) = 1),
p as (select event_id, ts, user_id, cast(value as decimal(18,2)) as amount from events
      where event_type = 'purchase' and cast(value as decimal(18,2)) > 0 and user_id is not null
        and ts is not null and event_id is not null
      qualify row_number() over (partition by event_id order by ts desc, user_id desc, amount desc) = 1),
best as (select p.event_id, p.amount, t.event_id as touch from p join t on p.user_id = t.user_id
           and p.ts >= t.ts and p.ts <= t.ts + interval 1 day
         qualify row_number() over (partition by p.event_id order by t.ts desc, t.event_id desc) = 1),
credit as (select touch, sum(amount) as revenue, count(*) as purchases from best group by 1)
select t.user_id, cast(t.ts as date) as touch_date, count(*) as n_touches,
       coalesce(sum(c.purchases), 0)::bigint as n_purchases,
       coalesce(sum(c.revenue), 0)::decimal(38,2) as revenue, 1::bigint as run_id
from t left join credit c on c.touch = t.event_id
group by 1, 2
"""
