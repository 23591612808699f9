"""Landing-quality checks and quick looks at raw tables.

Profiles, quarantines, spelling audits, key checks, late-landing windows, a
preview, an ad-hoc select, a user function in an extraction and surrogate row ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.functions.scalar import parse_amount
from factloom.functions.udfs import register_in_hours
from factloom.operators.checks import adhoc_extract, check_not_null, check_unique, key_repeats, preview_rows
from factloom.operators.collect import collect_fact
from factloom.operators.expressions import derive_outer
from factloom.fact import FactSpec
from factloom.plans import contact_centre as cc
from factloom.plans.recipes import load_packaged
from factloom.sources.raw import read_raw
from factloom.sources.store import stamp


def calltable_quality_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw call column: rows, NULLs, blanks, padded values and exact distinct values.

    The table is unpivoted to (column, value) once and counted per distinct
    value, so a value repeated in a third of all rows is combined before the
    shuffle and every column is profiled in the same pass.
    """
    raw = read_raw(spark, raw_dir, "calltable")
    strings = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"),
                 F.lit(f.name in strings).alias("is_string"))
        for f in raw.schema.fields])).alias("c")
    per_value = (raw.select(cells).select("c.*").groupBy("column_name", "is_string", "v")
                 .agg(F.count(F.lit(1)).alias("n")))
    trimmed = F.trim("v")
    prof = per_value.groupBy("column_name", "is_string").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(trimmed == "", F.col("n")).otherwise(0)).alias("_blank"),
        F.sum(F.when(F.col("v").isNotNull() & (trimmed != F.col("v")), F.col("n")).otherwise(0)).alias("_padded"),
        F.count("v").alias("n_distinct"))
    return prof.select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                       F.when(F.col("is_string"), F.col("_blank")).cast("bigint").alias("n_blank"),
                       F.when(F.col("is_string"), F.col("_padded")).cast("bigint").alias("n_padded"),
                       F.col("n_distinct").cast("bigint"))


def quarantine_reason(outcomes: DataFrame) -> DataFrame:
    """Raw outcomes the outcomes load drops, each with the first reason it fails."""
    amount = parse_amount("outcome_code")
    reason = (F.when(F.trim("customer_id").isNull(), "no_customer")
              .when(F.col("outcome_code").isNull(), "no_amount")
              .when(amount.isNull(), "not_a_number")
              .when(amount <= 0, "not_positive"))
    return outcomes.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_invalid_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw outcome row the outcomes load drops, written apart from the fact and returned."""
    bad = quarantine_reason(read_raw(spark, raw_dir, "outcomes"))
    where = cc.new_store(spark, "quarantine").root + "/outcomes"
    bad.write.parquet(where)
    return spark.read.schema(bad.schema).parquet(where)


def agent_id_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw spellings behind each cleaned agent id, with how many rows of each table carry them."""
    calls = read_raw(spark, raw_dir, "calltable").select("agent_id", F.lit(1).alias("_c"), F.lit(0).alias("_d"))
    disp = read_raw(spark, raw_dir, "calldispositions").select("agent_id", F.lit(0).alias("_c"),
                                                               F.lit(1).alias("_d"))
    both = calls.unionByName(disp).where(F.col("agent_id").isNotNull())
    return both.groupBy(F.col("agent_id").alias("raw_agent_id")).agg(
        F.sum("_c").cast("bigint").alias("n_calltable"), F.sum("_d").cast("bigint").alias("n_calldispositions")
    ).select(F.lower(F.trim("raw_agent_id")).alias("clean_agent_id"), "raw_agent_id", "n_calltable",
             "n_calldispositions")


def check_unique_call_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Call ids occurring more than once in the raw call records, with how often."""
    return check_unique(read_raw(spark, raw_dir, "calltable"), "call_id", "n_records")


def check_not_null_agent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw call records whose agent id is missing."""
    return check_not_null(read_raw(spark, raw_dir, "calltable"), "agent_id")


def calls_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys (call_id, time_call_end) held by several calls rows when the one-row-per-call step is left out."""
    recipe = load_packaged(cc.RECIPES, cc.CALLS)
    ing = recipe["ingredients"]
    spec = FactSpec.of("calls", "call_id", "time_call_end")
    rows = collect_fact(read_raw(spark, raw_dir, "calltable"), spec, ing["expression_extract"]["expression_list"],
                        ing["expression_extract_outer"]["expression_list"], ing["filter_conjunctions"],
                        ing["incremental_update_on"])
    return key_repeats(rows.df, "call_id, time_call_end", "row_count")


# Load cutoff of the late-landing example: rows landing from this instant on are "late".
LOAD_CUTOFF = "2025-04-01 00:00:00"


def late_windows_to_rerun(spark: SparkSession, raw_dir: str, cutoff: str = LOAD_CUTOFF) -> DataFrame:
    """Call days touched by rows landing at or after ``cutoff`` (a UTC timestamp)."""
    raw = read_raw(spark, raw_dir, "calltable")
    late = raw.where((F.col("loaded_at") >= F.to_timestamp(F.lit(cutoff))) & F.col("call_start_epoch").isNotNull())
    return late.groupBy(F.to_date(F.timestamp_seconds("call_start_epoch")).alias("call_day")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def preview_calltable(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Up to 100 raw call records, in no particular order."""
    return preview_rows(read_raw(spark, raw_dir, "calltable"), 100)


def adhoc_extract_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``call_id as id, agent_id as agent, call_start_epoch as started_epoch`` over the raw calls."""
    return adhoc_extract(read_raw(spark, raw_dir, "calltable"),
                         [("call_id", "id"), ("agent_id", "agent"), ("call_start_epoch", "started_epoch")])


def calls_business_hours_udf(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calls fact with ``in_hours(time_call_start)``, a registered SQL function of each call's start."""
    register_in_hours(spark)
    calls = derive_outer(cc.calls_rows(spark, raw_dir).df,
                         [{"expression": "in_hours(time_call_start)", "alias": "in_business_hours"}])
    return calls.select(*cc.CALL_COLUMNS, "in_business_hours", "run_id")


def calls_row_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calls fact written with a surrogate row id on every row."""
    store = cc.new_store(spark, "calls-row-ids")
    fact = store.upsert(cc.calls_rows(spark, raw_dir), 1, row_ids=True)
    return fact.df.select(*cc.CALL_COLUMNS, "run_id", "row_id")


# Expected-result SQL (DuckDB) for the checks above.
CALLTABLE_QUALITY_PROFILE_SQL = " union all ".join(
    f"""select '{c}' as column_name, count(*) as n_rows, count(*) - count({c}) as n_null,
       {"count(*) filter (where trim(" + c + ", ' ') = '')" if s else "null::bigint"} as n_blank,
       {"count(*) filter (where trim(" + c + ", ' ') <> " + c + ")" if s else "null::bigint"} as n_padded,
       count(distinct {c}) as n_distinct from calltable"""
    for c, s in [("call_id", True), ("call_start_epoch", False), ("call_duration", False),
                 ("customer_id", True), ("agent_id", True), ("loaded_at", False)])

QUARANTINE_INVALID_OUTCOMES_SQL = """
select *, case when trim(customer_id, ' ') is null then 'no_customer'
               when outcome_code is null then 'no_amount'
               when not regexp_matches(trim(outcome_code, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                    then 'not_a_number'
               when cast(trim(outcome_code, ' ') as decimal(38,10)) <= 0 then 'not_positive' end as reason
from outcomes
where trim(customer_id, ' ') is null or outcome_code is null
   or not regexp_matches(trim(outcome_code, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
   or cast(trim(outcome_code, ' ') as decimal(38,10)) <= 0
"""

AGENT_ID_SPELLINGS_SQL = """
with a as (select agent_id, 1 as c, 0 as d from calltable union all select agent_id, 0, 1 from calldispositions)
select lower(trim(agent_id, ' ')) as clean_agent_id, agent_id as raw_agent_id, sum(c)::bigint as n_calltable,
       sum(d)::bigint as n_calldispositions
from a where agent_id is not null group by agent_id
"""

CHECK_UNIQUE_CALL_ID_SQL = """
select call_id, count(*) as n_records from calltable where call_id is not null group by 1 having count(*) > 1
"""

CHECK_NOT_NULL_AGENT_SQL = "select * from calltable where agent_id is null"

CALLS_KEY_VIOLATIONS_SQL = f"""
with r as ({cc.CALL_ROWS_SQL})
select call_id, time_call_end, count(*) as row_count from r
where agent_id is not null and customer_id is not null and num_duration_seconds > 10
  and time_call_start is not null
group by 1, 2 having count(*) > 1
"""

LATE_WINDOWS_TO_RERUN_SQL = """
select cast(make_timestamp(call_start_epoch * 1000000) as date) as call_day, count(*) as late_rows,
       min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
from calltable where loaded_at >= timestamptz '2025-04-01 00:00:00+00' and call_start_epoch is not null
group by 1
"""

ADHOC_EXTRACT_CALLS_SQL = "select call_id as id, agent_id as agent, call_start_epoch as started_epoch from calltable"

CALLS_BUSINESS_HOURS_UDF_SQL = f"""
select *, case when isodow(time_call_start) between 1 and 5 and hour(time_call_start) between 8 and 17
               then 1 else 0 end as in_business_hours
from ({cc.CALLS_FACT_SQL})
"""
