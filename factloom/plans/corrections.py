"""One current row for each call as corrected records land, and the rows that it replaced.

A correction may move a call to another end time, and so to another folder of the calls fact. A
table of places tells where each call is stored, so a run reads and writes only the folders that
its calls leave or enter. What is replaced goes to a fact of its own with the days between which it
held; the current fact is read without it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact, FactSpec
from factloom.plans import contact_centre as cc
from factloom.plans.recipes import load_packaged
from factloom.plans.runs import month_windows
from factloom.sources.raw import read_raw
from factloom.sources.store import FactStore
from factloom.streaming.micro_batches import LANDING_RUN, landed_versions

CALLS, REPLACED = "calls", "replaced_calls"
REPLACED_SPEC = FactSpec.of(REPLACED, "call_id", "valid_from")


def _places(store: FactStore) -> str:
    return f"{store.root}/_places/{CALLS}"


def stored_places(store: FactStore, calls: DataFrame) -> DataFrame:
    """Where each of some calls is stored: call_id and time_call_end. Reads the table of places, not the calls."""
    if not store.exists(CALLS):
        return store.spark.createDataFrame([], "call_id string, time_call_end timestamp")
    places = store.spark.read.schema(f"call_id string, time_call_end timestamp, {RUN_ID} long").parquet(_places(store))
    return places.join(calls.select("call_id"), "call_id", "left_semi").groupBy("call_id").agg(F.max_by("time_call_end", RUN_ID).alias("time_call_end"))


def load_landed(store: FactStore, landed: DataFrame) -> None:
    """Load records that landed after all earlier ones, every landing day as a run of its own.

    A run's id is its landing day, counted from 1970. The last day that gives a call a row wins; rows
    of earlier days are kept as replaced. Loading the same records again changes nothing.
    """
    batch = landed.withColumn(LANDING_RUN, F.unix_date(F.to_date("loaded_at")).cast("bigint"))
    versions = landed_versions(load_packaged(cc.RECIPES, cc.CALLS), batch)
    new = versions.df.persist()
    try:
        if first := new.agg(F.min(RUN_ID)).first()[0]:
            _replace(store, versions.spec, new, first)
    finally:
        new.unpersist()


def _replace(store: FactStore, spec: FactSpec, new: DataFrame, first: int) -> None:
    places = stored_places(store, new.select("call_id").distinct()).checkpoint()
    days = [r[0].isoformat() for r in places.select(F.to_date("time_call_end")).distinct().collect()]
    rows = new
    if days:
        rows = new.unionByName(store.read(CALLS, days).df.where(F.col(RUN_ID) < first).join(places, ["call_id", "time_call_end"], "left_semi"))
    # Written down, as the folders that the rows come from are about to change.
    rows = rows.withColumn("_until", F.lead(RUN_ID).over(Window.partitionBy("call_id").orderBy(RUN_ID))).checkpoint()
    closed = rows.where("_until is not null").withColumns({
        "valid_from": F.expr(f"date_from_unix_date(cast({RUN_ID} as int))"), "valid_to": F.expr("date_from_unix_date(cast(_until as int))")}).drop("_until")
    store.upsert(Fact(closed, REPLACED_SPEC, REPLACED_SPEC.key), None, read_back=False)
    current = rows.where("_until is null").drop("_until")
    moved = places.join(current.select("call_id", "time_call_end"), ["call_id", "time_call_end"], "left_anti")
    store.upsert(Fact(current, spec, ("call_id",)), None, read_back=False, moved_from=moved)
    # Last, so that a run stopped before this still finds the old places when it is repeated.
    current.select("call_id", "time_call_end", RUN_ID).write.mode("append").parquet(_places(store))


def load_history(spark: SparkSession, raw_dir: str) -> FactStore:
    """Load all call records in the order in which they landed, a month of landing days at a time."""
    store, raw = cc.new_store(spark, "corrections"), read_raw(spark, raw_dir, "calltable")
    first, last = raw.agg(F.min(F.to_date("loaded_at")), F.max(F.to_date("loaded_at"))).first()
    for start, end in month_windows(first or dt.date.today(), last or dt.date.min):
        load_landed(store, raw.where((F.col("loaded_at") >= F.lit(start).cast("timestamp")) & (F.col("loaded_at") < F.lit(end).cast("timestamp"))))
    return store


def call_versions(store: FactStore) -> DataFrame:
    """Every version of every call, with the landing days between which it held; valid_to is NULL for current ones."""
    current = store.read(CALLS).df.withColumns({
        "valid_from": F.expr(f"date_from_unix_date(cast({RUN_ID} as int))"), "valid_to": F.lit(None).cast("date")})
    return current.unionByName(store.read(REPLACED).df).select(*cc.CALL_COLUMNS, "valid_from", "valid_to")


def calls_as_of(store: FactStore, day: str) -> DataFrame:
    """The calls fact as it stood once everything landed up to a day was loaded."""
    versions, at = call_versions(store), F.to_date(F.lit(day))
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def calls_with_corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row for each call, and the day on which it landed."""
    calls = load_history(spark, raw_dir).read(CALLS).df
    return calls.select(*cc.CALL_COLUMNS, F.expr(f"date_from_unix_date(cast({RUN_ID} as int))").alias("landed_on"))


def calls_fact_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every row that the calls fact has held for a call, with the landing days between which it held."""
    return call_versions(load_history(spark, raw_dir))


# Expected-result SQL (DuckDB).
CALLS_FACT_VERSIONS_SQL = f"""
with r as ({cc.CALL_ROWS_SQL.replace('from calltable', ', cast(loaded_at as date) as valid_from from calltable')})
select call_id, max(time_call_start) as time_call_start, max(time_call_end) as time_call_end,
       max(num_duration_seconds) as num_duration_seconds, max(customer_id) as customer_id,
       max(agent_id) as agent_id, (max(num_duration_seconds) // 60)::bigint as num_duration_minutes, valid_from,
       lead(valid_from) over (partition by call_id order by valid_from) as valid_to
from r
where agent_id is not null and customer_id is not null and num_duration_seconds > 10 and time_call_start is not null
group by call_id, valid_from
"""

CALLS_WITH_CORRECTIONS_SQL = f"""
select * exclude (valid_from, valid_to), valid_from as landed_on from ({CALLS_FACT_VERSIONS_SQL}) where valid_to is null
"""
